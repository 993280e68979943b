"""Repair the turns of conversations with the cheapest edits, and report on what was wrong.

Turns are sorted once and numbered. Their kinds, a few bytes each, are then solved
in blocks of consecutive turns (see ``turn_edits``). A conversation that crosses
the border of a block is solved in pieces: each piece first tells what it costs
from state to state, the pieces of a conversation are chained from the last to
the first, and once every piece is solved for each state it may begin in, they are
chained from the first to the last. So a conversation of any length is spread over
tasks, and texts are only needed again when the repaired turns are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudtally.llm import turn_edits as te
from cloudtally.llm.corpus import stored

# Blocks hold 2 ** 16 turns at most.
BLOCK_BITS = 16
WHITE = " \t\n\x0b\f\r"
LEGAL = [(1, 2), (2, 3), (3, 2)]
UNDECIDED = -1
SOLVED = "piece long, entry int, at long, place int, edit int, state int, cost long, illegal long, rank long"


def numbered_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All turns with their number ``at``, stored twice: without texts but with their first fault, and as they are."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_order = ["conv_id", "turn", "role", "text"]
    ordered = stored(
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartitionByRange(*in_order)
        .sortWithinPartitions(*in_order)
        .withColumn("at", F.monotonically_increasing_id()),
        "turns",
    )
    seen = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    firsts = ordered.groupBy("conv_id", seen.alias("seen")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    said = F.rtrim(F.col("text"), F.lit(WHITE))
    faults = stored(
        ordered.select(
            "conv_id",
            "turn",
            "at",
            F.coalesce(*[F.when(F.col("role").startswith(i), n) for i, n in te.INITIALS.items()], F.lit(0)).alias("initial"),
            (said == "").alias("blank"),
            (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("unfinished"),
        )
        .join(firsts, "at", "left")
        .withColumn("duplicate", ~F.col("blank") & F.col("first").isNull())
        .withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("unfinished"))
        .drop("first", "unfinished"),
        "turn-faults",
    )
    return faults, ordered


def spans(turns: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of each conversation's turns in a block."""
    conversation = pd.factorize(turns["conv_id"], use_na_sentinel=False)[0]
    last = np.flatnonzero(np.diff(conversation, append=-1))
    return np.concatenate([[0], last[:-1] + 1]), last


def border_costs(turns: pd.DataFrame) -> pd.DataFrame:
    """What the first and the last piece of a block cost from state to state. Others cross no border."""
    turns = turns.sort_values("at", ignore_index=True)
    first, last = spans(turns)
    rows = []
    for piece in sorted({0, len(first) - 1}):
        part = turns.iloc[first[piece] : last[piece] + 1]
        costs = te.span_costs(part["kind"].to_numpy(), np.full(len(part), len(part) - 1))[0]
        rows.append((part["at"].iloc[0], part["conv_id"].iloc[0], costs.ravel(), part["initial"].iloc[-1]))
    return pd.DataFrame(rows, columns=["piece", "conv_id", "costs", "tail"])


def chain_costs(pieces: pd.DataFrame) -> pd.DataFrame:
    """What is left to pay after each piece of a conversation, for those in several pieces."""
    pieces = pieces.sort_values("piece")
    onward, rows, tails = te.AT_END, [], [UNDECIDED, *pieces["tail"]]
    for number in reversed(range(len(pieces) if len(pieces) > 1 else 0)):
        rows.append((pieces["piece"].iloc[number], onward, number == len(pieces) - 1, tails[number]))
        onward = (pieces["costs"].iloc[number].reshape(te.STATES, te.STATES) + onward).min(axis=1)
    return pd.DataFrame(rows, columns=["piece", "onward", "final", "tail"])


def solve_block(turns: pd.DataFrame, borders: pd.DataFrame) -> pd.DataFrame:
    """The edits of all conversations in a block; for pieces of longer ones, those for each state they may begin in.

    Such pieces also get a row without an edit, with the state they end in.
    """
    turns = turns.sort_values("at", ignore_index=True)
    at, kinds, initials = (turns[c].to_numpy() for c in ("at", "kind", "initial"))
    first, last = spans(turns)
    onward, final = np.tile(te.AT_END, (len(first), 1)), np.ones(len(first), dtype=bool)
    before = np.concatenate([[0], initials[:-1]])
    before[first] = UNDECIDED
    crossing = np.searchsorted(at[first], borders["piece"].to_numpy(dtype=np.int64))
    for piece, left, ends, tail in zip(crossing.tolist(), borders["onward"], borders["final"], borders["tail"], strict=True):
        onward[piece], final[piece], before[first[piece]] = left, ends, tail
    edits = te.Edits(kinds, first, last, onward, final)
    whole = np.setdiff1d(np.arange(len(first)), crossing)
    start = np.concatenate([edits.start()[whole], (first[crossing][:, None] * te.STATES + np.arange(te.STATES)).ravel()])
    entry = np.concatenate([np.full(len(whole), UNDECIDED), np.tile(np.arange(te.STATES), len(crossing))])
    piece = np.concatenate([whole, np.repeat(crossing, te.STATES)])
    node, owner, place = edits.walk(start)
    turn, state, edit = node // te.STATES, node % te.STATES, edits.edit[node]
    # Turns inserted at the end of a conversation follow its last turn.
    own = np.where(turn < len(turns), turn, last[piece[owner]])
    legal = np.logical_or.reduce([(before[own] == a) & (initials[own] == b) for a, b in LEGAL]) | (before[own] == UNDECIDED)
    found = pd.DataFrame(
        {
            "piece": at[first[piece[owner]]], "entry": entry[owner], "at": at[own], "place": place, "edit": edit,
            "state": edits.ahead[0][node] % te.STATES,
            "cost": np.where(edit == te.INSERT, te.COSTS[te.INSERT], te.EDIT_COST[kinds[own], state, edit]).clip(max=99),
            "illegal": (edit != te.INSERT) & ~legal, "rank": 0,
        }
    )
    open_ = start[len(whole) :]
    ends = pd.DataFrame(
        {
            "piece": at[open_ // te.STATES], "entry": open_ % te.STATES, "at": at[open_ // te.STATES], "place": 0, "edit": te.END,
            "state": edits.exit(open_), "cost": edits.cost.ravel()[open_].clip(max=1 << 60), "illegal": False, "rank": edits.rank[open_],
        }
    )
    return pd.concat([found, ends]).astype({"illegal": np.int64, "cost": np.int64})


def chain_entries(pieces: pd.DataFrame) -> pd.DataFrame:
    """The state in which each piece of a conversation begins: the cheaper of both starts, then the least audit."""
    table = {(p, e): (s, c, r) for p, e, s, c, r in pieces[["piece", "entry", "state", "cost", "rank"]].itertuples(index=False)}
    order = sorted(set(pieces["piece"]))
    ways = []
    for state in (te.EMPTY, te.OPEN):
        cost, ranks, entries = table[order[0], state][1], [], []
        for piece in order:
            entries.append(state)
            state, _, rank = table[piece, state]
            ranks.append(rank)
        ways.append((cost, ranks, entries))
    return pd.DataFrame({"piece": order, "entry": min(ways)[2]})


def plan_edits(faults: DataFrame) -> DataFrame:
    """One row per edit: the turn ``at`` which it is made, its ``place`` in the audit, and the state it leads to."""
    kind = 3 * F.col("initial") + F.when(F.col("blank") | F.col("duplicate"), te.UNUSABLE).when(F.col("truncated"), te.TRUNCATED).otherwise(te.SOUND)
    block = F.shiftright("at", BLOCK_BITS)
    turns = faults.select("conv_id", "at", "initial", kind.alias("kind"), block.alias("block"))
    conv = dict(faults.dtypes)["conv_id"]
    costs = turns.groupBy("block").applyInPandas(border_costs, f"piece long, conv_id {conv}, costs array<double>, tail int")
    borders = stored(
        costs.groupBy("conv_id").applyInPandas(chain_costs, "piece long, onward array<double>, final boolean, tail int"), "borders"
    ).withColumn("block", F.shiftright("piece", BLOCK_BITS))
    solved = stored(turns.groupBy("block").cogroup(borders.groupBy("block")).applyInPandas(solve_block, SOLVED), "edits")
    ends = solved.where(F.col("edit") == te.END).join(faults.select(F.col("at").alias("piece"), "conv_id"), "piece")
    entries = ends.groupBy("conv_id").applyInPandas(chain_entries, "piece long, entry int")
    edits = solved.where(F.col("edit") != te.END)
    chosen = edits.where(F.col("entry") == UNDECIDED).unionByName(edits.join(entries, ["piece", "entry"], "left_semi"))
    return chosen.select("at", "place", "edit", "state", "cost", "illegal")


def edited_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits with the conversation they belong to and the role and text that they leave; none for a deleted turn."""
    edit = F.col("edit")
    due: Column = F.coalesce(*[F.when(F.col("state") == s, r) for s, r in te.ROLES.items()])
    letter = F.element_at(F.array(*map(F.lit, te.LETTERS)), edit + 1)
    return edits.join(ordered, "at").select(
        "conv_id",
        "at",
        "place",
        letter.alias("edit"),
        F.when(edit == te.KEEP, F.col("role")).when(edit != te.DELETE, due).alias("role"),
        F.when(edit == te.INSERT, "").when(edit != te.DELETE, F.col("text")).alias("text"),
        "cost",
        "illegal",
    )


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``conv_id, at, place, edit, role, text``.

    ``at`` and ``place`` put a conversation's turns in order. ``edit`` says
    whether a turn was kept (K), given another role (R) or inserted (I). Input
    turns are taken by ``turn``, nulls first, then by role and text. Null roles
    and texts count as empty, a null ``conv_id`` is a conversation of its own,
    and columns besides these four are left out. A conversation without a turn
    worth keeping, like an empty table, gives no rows.
    """
    faults, ordered = numbered_turns(turns)
    repaired = edited_turns(ordered, plan_edits(faults))
    return repaired.where("edit <> 'D'").select("conv_id", "at", "place", "edit", "role", "text")


def report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost of its repair, all edits in order, and a digest of the result.

    Missing turn numbers (``gaps``), ``blank``, ``duplicate`` and ``truncated``
    turns, and neighbours whose roles do not follow each other (``illegal``). The
    same rules for odd rows hold as in ``repair``. A digest needs the turns one
    after another, so each conversation's are streamed through one task,
    which holds no more than a batch of them.
    """
    faults, ordered = numbered_turns(turns)
    kinds = ["blank", "duplicate", "truncated"]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *[F.count_if(k).alias(k) for k in kinds])
    edited = edited_turns(ordered, plan_edits(faults)).repartition("conv_id").sortWithinPartitions("conv_id", "at", "place")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, audit, sums, sha, turns_left = None, [], [0, 0], hashlib.sha256(), 0

        def row() -> tuple:
            return (current[0], *sums, "".join(audit), sha.hexdigest())

        for batch in batches:
            done = []
            for conv, edit, role, text, cost, illegal in batch.itertuples(index=False):
                key = (None if pd.isna(conv) else conv,)
                if key != current:
                    if current:
                        done.append(row())
                    current, audit, sums, sha, turns_left = key, [], [0, 0], hashlib.sha256(), 0
                audit.append(edit)
                sums[0] += illegal
                sums[1] += cost
                if edit != "D":
                    sha.update(("\n" * (turns_left > 0) + role + ":" + text).encode())
                    turns_left += 1
            yield pd.DataFrame(done, columns=REPORTED)
        if current:
            yield pd.DataFrame([row()], columns=REPORTED)

    conv = dict(turns.dtypes)["conv_id"]
    digests = edited.select("conv_id", "edit", "role", "text", "cost", "illegal").mapInPandas(
        digest, f"conv_id {conv}, illegal long, cost long, audit string, repaired_sha256 string"
    )
    same = counts["conv_id"].eqNullSafe(digests["conv_id"])
    return counts.join(digests, same).select(counts["conv_id"], "gaps", *kinds, *REPORTED[1:])


REPORTED = ["conv_id", "illegal", "cost", "audit", "repaired_sha256"]
