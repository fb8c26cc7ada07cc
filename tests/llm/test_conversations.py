"""Conversation repair against a plain search over all edit sequences."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from loglens.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(initials: str, marks: str) -> tuple[int, str]:
    """Least (cost, letters) by trying every edit in order of cost, then letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, row, last = heapq.heappop(heap)
        if row == len(marks) and last in ("", "a"):
            return cost, letters
        if (row, last) in done:
            continue
        done.add((row, last))
        for role in FOLLOWS[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 2, letters + "I", row, role))
        if row < len(marks):
            heapq.heappush(heap, (cost + 3, letters + "D", row + 1, last))
            extra = int(marks[row] == "t")
            for role in FOLLOWS[last] if marks[row] in "-t" else ():
                if role == initials[row]:
                    heapq.heappush(heap, (cost + extra, letters + "K", row + 1, role))
                if role != "s":
                    heapq.heappush(heap, (cost + extra + 2, letters + "R", row + 1, role))


@pytest.mark.parametrize("block", [1, 2, 3, 64])
def test_edits_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK_ROWS", block)
    rng = random.Random(block)
    for n in [*range(9)] * 60 + [150]:
        initials = "".join(rng.choice("suuaa?") for _ in range(n))
        marks = "".join(rng.choice("---tbd") for _ in range(n))
        assert C.best_edits(initials, marks) == cheapest(initials, marks), (initials, marks)


def expected(rows: list[tuple]) -> dict:
    """All result columns for one conversation's rows, by plain Python."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    marks, seen = "", set()
    for _, role, text in rows:
        shown = text.strip(C.WHITE)
        marks += "b" if not shown else "d" if (role, text) in seen else "-" if shown[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(r[1][:1] if r[1][:1] in ("s", "u", "a") else "?" for r in rows)
    cost, audit = cheapest(initials, marks)
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        row = next(left) if edit != "I" else None
        if edit != "D":
            last = row[1][0] if edit == "K" else "a" if last == "u" else "u"
            name = row[1] if edit == "K" else {"u": "user", "a": "assistant"}[last]
            lines.append(f"{name}:{row[2] if row else ''}")
    turns = {r[0] for r in rows if r[0] is not None}
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        "blank": marks.count("b"), "duplicate": marks.count("d"), "truncated": marks.count("t"),
        "illegal": sum(p not in ("su", "ua", "au") for p in map("".join, zip(initials, initials[1:]))),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def test_whole_conversations(spark):
    # Made-up turns: nulls, repeats, gaps, negative numbers, a long conversation and one without rows.
    rng = random.Random(8)
    texts = ["Yes.", "No", " ", None, "Why?\n", "über. ", "A longer answer, cut", "Fine!\t", ""]
    rows = []
    for conv in [*range(40), None]:
        for _ in range(rng.randrange(1, 12)):
            turn = rng.choice([None, *range(-2, 12)])
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", None, "tool"]), rng.choice(texts), "clash"))
    rows += [(77, t, ("user", "assistant")[t % 2], f"Turn {t}" + "." * (t % 5 > 0), "clash") for t in range(9000) if t % 97]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    every = turns.select("conv_id").unionByName(spark.createDataFrame([(99,)], "conv_id long"))
    got = {r["conv_id"]: r.asDict() for r in C.repair_report(turns, every).collect()}
    assert len(got) == 43
    for conv in got:
        assert got[conv] == {"conv_id": conv, **expected([r for r in rows if r[0] == conv])}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert C.repair_report(none, none).count() == 0
