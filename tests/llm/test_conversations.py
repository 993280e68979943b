"""Conversation repair against a search through all possible edits. Roles and texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from cloudtally.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
WELL_FORMED = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, edits and result of the best repair: every sequence of edits is tried, up to the cost of the best so far."""
    seen, kinds = set(), []
    for role, text in turns:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        kinds.append("bad" if not said or (role, text) in seen else "cut" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    best = (10**6, "", [])

    def search(i: int, cost: int, audit: str, out: list[str]):
        nonlocal best
        initials = "".join(o[:1] or " " for o in out)
        if cost > best[0] or not any(WELL_FORMED.fullmatch(initials + rest) for rest in ("", "a", "ua", "uaua")):
            return
        if i == len(turns) and WELL_FORMED.fullmatch(initials):
            best = min(best, (cost, audit, out))
        for role in ("user", "assistant"):
            if not audit.endswith("II"):
                search(i, cost + 3, audit + "I", [*out, f"{role}:"])
        if i < len(turns):
            role, text = turns[i]
            search(i + 1, cost + 4, audit + "D", out)
            if kinds[i] != "bad":
                more = 3 * (kinds[i] == "cut")
                search(i + 1, cost + more, audit + "K", [*out, f"{role}:{text}"])
                for other in ("user", "assistant"):
                    search(i + 1, cost + 3 + more, audit + "R", [*out, f"{other}:{text}"])

    search(0, 0, "", [])
    return best


def made_up_turns() -> list[tuple]:
    rng = random.Random(6)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 6)):
            role = rng.choices(["user", "assistant", "system", "tool", None, ""], [8, 8, 3, 1, 1, 1])[0]
            rows.append((conv, rng.choice([turn, turn, turn, None]), role, rng.choice(["Yes.", "No!", "So what? \n", "cut off", " \t", "", None, "é."])))
    return rows


@pytest.mark.parametrize("block_bits", [0, 1, 16])
def test_cheapest_repair(spark, monkeypatch, block_bits):
    # Small blocks cut most conversations into pieces.
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rows = made_up_turns()
    got = {r.conv_id: r for r in conversations.report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 60
    for conv, row in got.items():
        mine = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        cost, audit, out = cheapest([m[2:] for m in mine])
        assert (row.cost, row.audit) == (cost, audit), mine
        assert row.repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()
        initials = [m[2][:1] for m in mine]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        known = [m[1] for m in mine if m[0]]
        assert row.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert row.blank == sum(not m[3].strip() for m in mine)


def test_repaired_turns_in_order(spark):
    long = "Once more. " * 200_000
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", long), (1, 2, "assistant", "Yes."), (None, 0, "user", "Hello!"), (2, 0, "tool", "")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "turn AS at", "turn AS place", "text AS kind")
    got = [tuple(r) for r in conversations.repair(turns).orderBy("conv_id", "at", "place").drop("at", "place").collect()]
    assert got == [
        (None, "K", "user", "Hello!"), (None, "I", "assistant", ""),
        (1, "K", "system", "Be kind."), (1, "R", "user", long), (1, "K", "assistant", "Yes."),
    ]
    assert conversations.repair(turns.limit(0)).count() == conversations.report(turns.limit(0)).count() == 0
