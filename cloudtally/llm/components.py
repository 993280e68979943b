"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """Label every end of the links ``a, b`` with one member of its connected component.

    Returns ``node, component``. In each round every node joins its first
    neighbour, links inside a merged node disappear, and the rest are
    de-duplicated. Nodes stand in the order of a hash, whatever their ids, so
    even a chain in order of id loses a good share of its links per round. Each
    round's tables are written to the shared folder. Without links the result is empty.
    """
    places = [F.struct(F.xxhash64(end).alias("place"), F.col(end).alias("id")).alias(end) for end in ("a", "b")]
    links = stored(links.where("a != b").select(*places).distinct(), "links")
    members = None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        chosen = ends.groupBy(F.col("a").alias("from")).agg(F.least(F.col("from"), F.min("b")).alias("to"))
        chosen = stored(chosen, "chosen")
        onward = chosen.select(F.col("from").alias("to"), F.col("to").alias("next"))
        merged = stored(chosen.join(onward, "to").select("from", F.col("next").alias("to")), "merged")
        if members is None:
            members = merged.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            members = members.join(merged, F.col("component") == F.col("from"), "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        members = stored(members, "members")
        a, b = merged.select(F.col("from").alias("a"), F.col("to").alias("to_a")), merged.select(F.col("from").alias("b"), F.col("to").alias("to_b"))
        links = stored(
            links.join(a, "a").join(b, "b").where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "links",
        )
    if members is None:
        members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.select(F.col("node.id").alias("node"), F.col("component.id").alias("component"))
