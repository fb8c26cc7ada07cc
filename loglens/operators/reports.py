"""The analyser's reports as aggregations over parsed lines.

Input ``logs`` is :func:`loglens.operators.parse.with_fields` applied to raw
lines; it may hold redelivered copies.  ``key`` names the column identifying
a delivered line: counts are distinct counts of it, which Spark plans as a
partial aggregate on (group, key) below the first shuffle, so lines that do
not count collapse to one row per group and partition before any exchange.
Maximums are unaffected by copies and need no distinct step.  With
``key=None`` every row is taken as a distinct line.

The four mode reports behave as follows:

* mode 1, :func:`level_distribution` - every level present appears, 0 included;
* mode 2, :func:`errors_per_interval` - shifted intervals, no end time;
* mode 3, :func:`level_token_counts` - level words counted as tokens anywhere;
* mode 4, :func:`max_payload_length` - length of the whole payload.

Variants that count per aligned interval, rank intervals, count each line
once and measure the longest match are :func:`level_distribution_by_interval`,
:func:`rank_error_intervals`, :func:`level_line_counts` and
:func:`longest_match_by_level`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import aligned_start, interval_label, shifted_start
from loglens.functions.lines import tokens_of, utf16_length
from loglens.functions.matching import longest_match_length
from loglens.operators.filters import in_window, is_level, matches
from loglens.params import DEFAULT_PATTERN, LEVEL_WORDS, SHIPPED, STANDARD_LEVELS, ReportParams


def count_lines(key: str | None, cond: Column | None = None) -> Column:
    """Number of distinct lines (by ``key``) satisfying ``cond``."""
    if key is None:
        return F.count(F.lit(1)) if cond is None else F.count_if(cond)
    return F.count_distinct(F.col(key)) if cond is None else F.count_distinct(F.when(cond, F.col(key)))


def _timed_level(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("time_ms").isNotNull() & F.col("level").isNotNull())


# --- coded reports ---------------------------------------------------------


def level_distribution(logs: DataFrame, params: ReportParams = SHIPPED, key: str | None = "line_id") -> DataFrame:
    """Mode 1: per level, lines in ``start < time < end`` whose payload matches.

    Lines without a valid time or a level are skipped; every other level
    appears, with 0 when none of its lines count.
    """
    hit = in_window(params.start_ms, params.end_ms) & matches(params.pattern)
    return _timed_level(logs).groupBy("level").agg(count_lines(key, hit).alias("n"))


def errors_per_interval(
    logs: DataFrame, params: ReportParams = SHIPPED, level: str = "ERROR", key: str | None = "line_id"
) -> DataFrame:
    """Mode 2: matching lines of ``level`` per shifted interval, labelled.

    Groups on the integer start and formats the label once per group.
    """
    w = params.width_ms
    rows = logs.where(is_level(level) & F.col("time_ms").isNotNull() & matches(params.pattern))
    counted = rows.groupBy(shifted_start("time_ms", params.start_ms, w).alias("start_ms")).agg(
        count_lines(key).alias("n")
    )
    return counted.select(interval_label(F.col("start_ms"), w).alias("interval_label"), "n")


def level_token_counts(lines: DataFrame, words=LEVEL_WORDS, key: str | None = "line_id") -> DataFrame:
    """Mode 3: occurrences of each level word as a token anywhere in a line."""
    if key is None:
        toks = F.filter(tokens_of(F.col("line")), lambda t: t.isin(*words))
        return lines.select(F.explode(toks).alias("level")).groupBy("level").agg(F.count(F.lit(1)).alias("n"))
    from loglens.operators.parse import level_tokens

    return level_tokens(lines, words, key).groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def max_payload_length(logs: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Mode 4: per level, the code-point length of the longest matching payload."""
    rows = logs.where(F.col("level").isNotNull() & matches(pattern))
    return rows.groupBy("level").agg(F.max(F.length("payload")).cast("long").alias("max_len"))


def max_payload_length_utf16(logs: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Mode 4 measured in UTF-16 code units, as JVM string lengths count
    (a character outside the Basic Multilingual Plane counts 2)."""
    rows = logs.where(F.col("level").isNotNull() & matches(pattern))
    return rows.groupBy("level").agg(F.max(utf16_length("payload")).alias("max_len_utf16"))


# --- interval, ranking and per-line variants ---------------------------------


def level_distribution_by_interval(
    logs: DataFrame, params: ReportParams = SHIPPED, key: str | None = "line_id"
) -> DataFrame:
    """Per aligned interval and level, matching lines inside the window."""
    w = params.width_ms
    hit = in_window(params.start_ms, params.end_ms) & matches(params.pattern)
    rows = logs.where(F.col("level").isNotNull() & hit)
    counted = rows.groupBy(aligned_start("time_ms", params.start_ms, w).alias("start_ms"), "level").agg(
        count_lines(key).alias("n")
    )
    return counted.select(interval_label(F.col("start_ms"), w).alias("interval_label"), "level", "n")


def error_interval_counts(
    logs: DataFrame, params: ReportParams = SHIPPED, level: str = "ERROR", key: str | None = "line_id"
) -> DataFrame:
    """Matching lines of ``level`` per aligned interval: ``start_ms, n``."""
    rows = logs.where(is_level(level) & F.col("time_ms").isNotNull() & matches(params.pattern))
    return rows.groupBy(aligned_start("time_ms", params.start_ms, params.width_ms).alias("start_ms")).agg(
        count_lines(key).alias("n")
    )


def rank_intervals(counts: DataFrame, width_ms: int) -> DataFrame:
    """Rank ``start_ms, n`` rows busiest first, ties to the earlier start.

    At most one row per interval of the day (288 for five minutes), so the
    single-partition ranking window is bounded whatever the data size.
    """
    order = Window.orderBy(F.desc("n"), F.asc("start_ms"))
    return counts.select(
        F.row_number().over(order).cast("long").alias("rank"),
        interval_label(F.col("start_ms"), width_ms).alias("interval_label"),
        "n",
    )


def rank_error_intervals(
    logs: DataFrame, params: ReportParams = SHIPPED, level: str = "ERROR", key: str | None = "line_id"
) -> DataFrame:
    """Aligned intervals ranked by matching ``level`` lines, busiest first."""
    return rank_intervals(error_interval_counts(logs, params, level, key), params.width_ms)


def level_line_counts(logs: DataFrame, key: str | None = "line_id") -> DataFrame:
    """Lines per level token (verbatim), each line counted once."""
    return logs.where(F.col("level").isNotNull()).groupBy("level").agg(count_lines(key).alias("n"))


def longest_match_by_level(logs: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per level, the longest match in any payload and, among payloads
    reaching it, the longest payload (both in code points)."""
    rows = logs.where(F.col("level").isNotNull() & matches(pattern)).select(
        "level",
        F.struct(
            longest_match_length("payload", pattern).cast("long").alias("match_len"),
            F.length("payload").cast("long").alias("payload_len"),
        ).alias("best"),
    )
    return rows.groupBy("level").agg(F.max("best").alias("best")).select("level", "best.match_len", "best.payload_len")


def order_report(df: DataFrame, key: str = "level", by: str = "length") -> DataFrame:
    """Add ``position``: by UTF-8 byte length then bytes (mode 3's file order),
    or by bytes alone (``by="key"``).  Reports have few rows, so the single
    ordering window is cheap."""
    if by == "length":
        order = [F.octet_length(F.col(key)), F.col(key).cast("binary")]
    elif by == "key":
        order = [F.col(key).cast("binary")]
    else:
        raise ValueError("by must be 'length' or 'key'")
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("long").alias("position"), *df.columns)


# --- further level summaries -----------------------------------------------


def match_rate_by_level(logs: DataFrame, pattern: str = DEFAULT_PATTERN, key: str | None = "line_id") -> DataFrame:
    """Per level, all lines and the matching ones, at any time of day.

    Copies are dropped once for both counts, on three narrow columns.
    """
    rows = logs.where(F.col("level").isNotNull()).select(*([key] if key else []), "level", matches(pattern).alias("hit"))
    if key:
        rows = rows.distinct()
    return rows.groupBy("level").agg(F.count(F.lit(1)).alias("lines"), F.count_if("hit").alias("matching"))


def nonstandard_level_values(logs: DataFrame, key: str | None = "line_id") -> DataFrame:
    """Level-position values other than the five standard names, with line counts."""
    rows = logs.where(F.col("level").isNotNull() & ~F.col("level").isin(*STANDARD_LEVELS))
    return rows.groupBy("level").agg(count_lines(key).alias("n"))


def exact_distinct_payloads(logs: DataFrame) -> DataFrame:
    """Per level, distinct payload strings (binary comparison).  Copies of a
    line repeat its payload, so no line-level distinct step is needed."""
    return (
        logs.where(F.col("level").isNotNull())
        .groupBy("level")
        .agg(F.count_distinct(F.col("payload").cast("binary")).alias("n"))
    )


def top_k_longest_matches(logs: DataFrame, k: int = 20, pattern: str = DEFAULT_PATTERN, key: str = "line_id") -> DataFrame:
    """The ``k`` lines with the longest matches, then longest payloads, then lowest id.

    Only matching lines are kept and copies are dropped on four narrow
    columns; the ordered limit runs as a per-partition top-k plus a merge.
    """
    rows = logs.where(matches(pattern)).select(
        key,
        "level",
        longest_match_length("payload", pattern).cast("long").alias("match_len"),
        F.length("payload").cast("long").alias("payload_len"),
    )
    top = rows.dropDuplicates([key]).orderBy(F.desc("match_len"), F.desc("payload_len"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("match_len"), F.desc("payload_len"), F.asc(key))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), key, "level", "match_len", "payload_len")


def pattern_matches(logs: DataFrame, pattern: str = DEFAULT_PATTERN, key: str = "line_id") -> DataFrame:
    """One row per match in a payload: ``match_no``, ``match`` and 1-based ``start``."""
    from loglens.functions.matching import matches_with_start

    rows = logs.where(matches(pattern)).select(key, "payload").dropDuplicates([key])
    return rows.select(key, F.explode(matches_with_start("payload", pattern)).alias("m")).select(
        key, "m.match_no", "m.match", "m.start"
    )


def fail_on_malformed(logs: DataFrame, mode: int, params: ReportParams = SHIPPED) -> DataFrame:
    """Strict mode: raise in a task on a line report ``mode`` cannot read;
    mode 1 on any line without a valid time or three
    tokens; mode 2 on a blank line, or on a matching ERROR line with a bad
    time or a matching line with fewer than three tokens; mode 4 on a blank
    line or a matching line with fewer than three tokens.  Mode 3 reads every
    line.  The check sits in a filter that carries its own condition, so
    column pruning cannot drop it.
    """
    from loglens.functions.lines import trimmed

    blank = trimmed(F.col("line")) == ""
    spaces_only = blank & (F.length("line") > 0)
    hit = matches(params.pattern)
    short = F.col("level").isNull()
    if mode == 1:
        bad = F.col("time_ms").isNull() | short
    elif mode == 2:
        bad = spaces_only | (hit & short) | (hit & is_level("ERROR") & F.col("time_ms").isNull())
    elif mode == 4:
        bad = spaces_only | (hit & short)
    elif mode == 3:
        return logs
    else:
        raise ValueError(f"unknown mode {mode!r}")
    msg = F.concat(F.lit(f"mode {mode} cannot read line: "), F.col("line"))
    return logs.where(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))
