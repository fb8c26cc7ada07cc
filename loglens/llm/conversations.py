"""Repair of damaged conversations with the fewest and smallest edits.

A conversation is right if its roles are an optional system turn and then user and
assistant in turn, any number of times, or if it is empty.  Rows may be kept, given
another role or deleted, and empty turns inserted.  The edits come from a shortest
path through (row, role before it), taken from the last row to the first.  A path's
weight is one integer: its cost in the high digits and one digit for each edit,
first edit first and filled up with zeros, in the low ones.  The least integer is
therefore the cheapest path and, of equally cheap ones, the first by its letters.

Rows are ordered by turn (null first), then role and text.  Null roles and texts
count as one space.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglens.llm.common import stored

WHITE = " \t\n\x0b\x0c\r"
SPAN_BITS = 12  # rows of 4,096 turns are gathered at a time
BLOCK_ROWS = 64

DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4  # digits in the order of their letters
LETTERS = str.maketrans("1234", "DIKR")
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
# Roles so far: none, system only, ending in user, ending in assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = [USER, USER, ASSISTANT, USER]  # the role that an inserted or changed turn gets
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def _read_back(digits: int, width: int) -> str:
    """The edits of a block; its last digit ranks what follows the block."""
    return f"{digits:0{width}o}".rstrip("0")[:-1].translate(LETTERS)


def best_edits(initials: str, marks: str) -> tuple[int, str]:
    """The least cost and the edits' letters for rows with these role initials and marks.

    A mark is ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) or ``-``.  Integers
    span ``BLOCK_ROWS`` rows; across blocks only the order of the four ways on is kept,
    so the time grows in proportion to the rows.
    """
    # After the last row an open system or user turn is completed by inserts: "", "II", "I" and "".
    costs, ranks, ending = [0, 4, 2, 0], [1, 3, 2, 1], ["", "II", "I", ""]
    blocks = []
    for first in range((len(marks) - 1) // BLOCK_ROWS * BLOCK_ROWS, -1, -BLOCK_ROWS):
        rows = list(zip(initials[first : first + BLOCK_ROWS], marks[first : first + BLOCK_ROWS]))
        width = 3 * len(rows) + 1  # at most two inserts before each row
        bits, top = 3 * width, 3 * (width - 1)
        low = (1 << bits) - 1

        def put(edit: int, extra: int, way: int) -> int:
            return (way >> bits) + COST[edit] + extra << bits | edit << top | (way & low) >> 3

        ways = [c << bits | r << top for c, r in zip(costs, ranks)]
        for initial, mark in reversed(rows):
            before = [put(DELETE, 0, w) for w in ways]
            if mark in "-t":
                extra = TRUNCATED_COST if mark == "t" else 0
                for state in range(4):
                    before[state] = min(before[state], put(REROLE, extra, ways[NEXT[state]]))
                    if (state, initial) in AFTER:
                        before[state] = min(before[state], put(KEEP, extra, ways[AFTER[state, initial]]))
            for _ in range(2):
                before = [min(w, put(INSERT, 0, before[NEXT[state]])) for state, w in enumerate(before)]
            ways = before
        costs = [w >> bits for w in ways]
        order = sorted({w & low for w in ways})
        ranks = [order.index(w & low) + 1 for w in ways]
        blocks.append((first, [_read_back(w & low, width) for w in ways]))
    state, edits = START, []
    for first, letters in reversed(blocks):
        edits.append(letters[state])
        row = first
        for edit in letters[state]:
            state = AFTER[state, initials[row]] if edit == "K" else state if edit == "D" else NEXT[state]
            row += edit != "I"
    return costs[START], "".join(edits) + ending[state]


def _rows(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, with a digest of the text for order and comparison."""
    text, role = (F.coalesce(turns[c].cast("string"), F.lit(" ")) for c in ("text", "role"))
    named = turns.select(turns["conv_id"], turns["turn"].cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return named.withColumn("digest", F.md5("text"))


def _mark(text: Column, copy: Column) -> Column:
    shown = F.rtrim(text, F.lit(WHITE))
    closed = F.right(shown, F.lit(1)).isin(".", "!", "?")
    return F.when(shown == "", "b").when(copy, "d").when(~closed, "t").otherwise("-")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: gaps, blank, duplicate, truncated, illegal, cost and audit.

    The first four count missing turn numbers and each row's first fault, illegal the
    neighbours whose roles do not follow each other; audit holds the edits' letters
    (Delete, Insert, Keep, Rerole).  Only a few bytes a row are gathered, first by
    spans of turns, so that no task sorts all rows of a long conversation.
    """
    rows = _rows(turns)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    small = rows.select("conv_id", "turn", "role", "digest", _mark(F.col("text"), F.lit(False)).alias("mark"))
    small = small.withColumn("mark", F.when((F.col("mark") != "b") & seen, "d").otherwise(F.col("mark")))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    row = F.struct("turn", "role", "digest", initial.alias("initial"), "mark")
    spans = small.groupBy("conv_id", F.shiftright("turn", SPAN_BITS).alias("span")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high")
    )
    different = F.size(F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull())))
    spans = spans.select(
        "conv_id", "low", "high", different.alias("turns"),
        F.struct("span", F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.mark", "").alias("marks")).alias("part"),
    )
    whole = spans.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        F.sort_array(F.collect_list("part")).alias("parts"),
    )
    whole = whole.select(
        "conv_id", "gaps", F.array_join("parts.initials", "").alias("initials"), F.array_join("parts.marks", "").alias("marks")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for initials, marks in zip(batch.column("initials").to_pylist(), batch.column("marks").to_pylist()):
                pairs = Counter(zip(initials, initials[1:]))
                illegal = sum(n for pair, n in pairs.items() if pair not in LEGAL)
                out.append((*map(marks.count, "bdt"), illegal, *best_edits(initials, marks)))
            columns = [pa.array(c, pa.int64()) for c in list(zip(*out))[:5]] if out else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("gaps"), *columns, pa.array([x[5] for x in out], pa.string())],
                names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return whole.mapInArrow(run, f"conv_id {kind}, {counts}")


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position (from 0), role and text.

    ``plans`` is the stored result of :func:`plan_repairs` for the same rows.  Rows pass
    in order behind their conversation's plan and are not gathered, so memory does not
    depend on a conversation's length.  A conversation stays in one partition, in order.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("digest"))
    rows = _rows(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "digest")
    ordered = edits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position, conv = "", 0, START, 0, None
        for batch in batches:
            out = []

            def insert() -> None:
                nonlocal at, state, position
                while audit[at : at + 1] == "I":
                    state = NEXT[state]
                    out.append((conv, position, NAMES[state], ""))
                    at, position = at + 1, position + 1

            for name, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text"))):
                if not plan:
                    audit, at, state, position, conv = text, 0, START, 0, name
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = AFTER[state, role[0]] if edit == "K" else NEXT[state]
                        out.append((conv, position, role if edit == "K" else NAMES[state], text))
                        position += 1
                insert()
            columns = list(zip(*out)) or [[]] * 4
            kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "position", "role", "text"]
            )

    return ordered.mapInArrow(run, f"conv_id {kind}, position long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, straight from :func:`repair`'s partitions."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(name, value) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(name, names), pa.array(value, pa.string())], names=["conv_id", "sha256"])

        conv = digest = names = None
        for batch in batches:
            names, done = batch.schema.field("conv_id").type, []
            for name, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = name, hashlib.sha256()
                digest.update(f"{'\n' if position else ''}{role}:{text}".encode())
            if done:
                yield row(*zip(*done))
        if digest:
            yield row([conv], [digest.hexdigest()])

    return repaired.mapInArrow(run, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conversation in ``conversations`` and the digest of its repaired turns.

    Conversations without any rows left in ``turns`` have zeros and empty texts.
    """
    plans = stored(plan_repairs(turns), "repair-plans")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    sums = digests(repair(turns, plans)).select(F.col("conv_id").alias("repaired"), "sha256")
    found = ids.join(plans, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    found = found.join(sums, F.col("id").eqNullSafe(F.col("repaired")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
