"""Structuring raw lines into typed log events.

Raw lines arrive from an at-least-once shipper: a redelivered line repeats
its ``line_id`` as an exact copy.  Because copies are identical, any filter
or per-line expression gives the same result on every copy, so operators
filter and project first and drop copies last, on the narrowest rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.lines import level_of, payload_of, time_ms_of, tokens_of, trimmed
from loglens.params import LEVEL_WORDS


def with_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``time_ms``, ``level`` and ``payload``; other columns are kept.

    The trimmed line is projected once and the fields are cut from it.
    """
    r = F.col("_trimmed")
    out = df.withColumn("_trimmed", trimmed(F.col(line_col)))
    out = out.withColumns(
        {"time_ms": time_ms_of(r, True), "level": level_of(r, True), "payload": payload_of(r, True)}
    )
    return out.drop("_trimmed")


def parse_logs(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``tokens`` as well as the fields; never fails on a malformed line."""
    return with_fields(df, line_col).withColumn("tokens", tokens_of(F.col(line_col)))


def distinct_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per ``key``.

    Rows sharing ``key`` are exact copies, and so is anything computed from
    them, so a distinct over the projected columns keeps exactly one row per
    key.  It groups on the columns themselves, which Spark runs as a hash
    aggregate with a partial step before the shuffle; dropping duplicates by
    key alone would carry the other columns through ``first()`` and fall back
    to a sort-based aggregate for string columns.
    """
    return df.distinct()


def parsed_distinct(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Distinct raw lines, then the parsed columns (tokens are built after the
    shuffle, on the fewer rows, and only if a caller selects them)."""
    base = distinct_lines(lines.select(key, "line"), key)
    return parse_logs(base).select(key, "tokens", "time_ms", "level", "payload")


def structure_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """The typed event table: one row per distinct line with its position,
    time, level, payload, tokens and a ``malformed`` flag."""
    base = distinct_lines(lines.select(key, "file_id", "byte_offset", "line"), key)
    parsed = parse_logs(base)
    return parsed.select(
        key,
        "file_id",
        "byte_offset",
        "time_ms",
        "level",
        "payload",
        "tokens",
        (F.col("time_ms").isNull() | F.col("level").isNull()).alias("malformed"),
    )


def malformed_reason(line_col: str = "line"):
    """'blank', 'bad_time' or 'no_level' for an unreadable line, else NULL."""
    line = F.col(line_col)
    return (
        F.when(trimmed(line) == "", F.lit("blank"))
        .when(time_ms_of(line).isNull(), F.lit("bad_time"))
        .when(level_of(line).isNull(), F.lit("no_level"))
    )


def quarantine(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Malformed distinct lines with the reason no report can read them."""
    tagged = lines.select(key, "file_id", "line", malformed_reason().alias("reason"))
    return distinct_lines(tagged.where(F.col("reason").isNotNull()), key)


def readable(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """The complement of :func:`quarantine`: distinct lines with time and level."""
    return distinct_lines(lines.where(malformed_reason().isNull()), key)


def level_tokens(lines: DataFrame, words=LEVEL_WORDS, key: str = "line_id") -> DataFrame:
    """One row per token equal to a level word, anywhere in the line.

    ``position`` counts tokens from 1.  Copies of a line give the same
    (key, position) pairs and are removed after the expansion, which keeps
    only rows that hold a level word in the shuffle.
    """
    toks = tokens_of(F.col("line"))
    indexed = F.transform(toks, lambda t, i: F.struct((i + 1).cast("int").alias("position"), t.alias("level")))
    hits = F.filter(indexed, lambda s: s["level"].isin(*words))
    exploded = lines.select(key, F.explode(hits).alias("hit")).select(key, "hit.position", "hit.level")
    return exploded.dropDuplicates([key, "position"])


def with_copies(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per ``key`` with ``copies`` = how many rows carried it.
    Copies are exact, so grouping on all columns groups by ``key``."""
    return lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
