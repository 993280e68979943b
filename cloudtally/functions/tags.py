"""Resource tags: a JSON object held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VPC_TAG = "user_vpc"


def tag_value(key: str, tags_col: str = "resourcetags") -> Column:
    """Text value of a top-level key of the tag object; NULL when the text is not a JSON object or lacks the key.

    ``get_json_object`` parses lazily inside generated code and returns NULL for
    malformed input, so untagged and broken rows need no special case.
    """
    tags = F.col(tags_col)
    value = F.get_json_object(tags, f"$.{key}")
    bare = F.btrim(tags, F.lit(" \t\r\n"))
    is_object = bare.startswith("{") & bare.endswith("}")
    return F.when(is_object, value)


def vpc() -> Column:
    """VPC id from the resource tags; NULL when absent or empty."""
    v = tag_value(VPC_TAG)
    return F.when(v != "", v)
