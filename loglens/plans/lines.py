"""Line-level jobs over ``log_lines``: parsing, filters, intervals and the reports.

Every job reads the shipped lines as they are, redelivered copies included,
and counts each ``line_id`` once.  Parameters default to the shipped set:
pattern ``([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}``, window 11:04:23.777 to
15:48:08.258 and five-minute intervals from its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import reports as R
from loglens.operators.filters import in_window, is_level, matches
from loglens.operators.intervals import with_interval as _with_interval
from loglens.operators.parse import (
    distinct_lines,
    level_tokens as _level_tokens,
    parsed_distinct,
    quarantine,
    structure_lines,
    with_copies,
    with_fields,
)
from loglens.params import SHIPPED, ReportParams
from loglens.sources.tables import read_table


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped lines with ``time_ms``, ``level`` and ``payload`` (copies kept)."""
    return with_fields(log_lines(spark, tables_dir))


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per distinct line: tokens, time_ms, level, payload."""
    return parsed_distinct(log_lines(spark, tables_dir))


def level_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _level_tokens(log_lines(spark, tables_dir))


def with_interval(spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED) -> DataFrame:
    """Each timed distinct line with its aligned and shifted interval."""
    timed = fields(spark, tables_dir).where(F.col("time_ms").isNotNull()).select("line_id", "time_ms")
    out = _with_interval(distinct_lines(timed), params.start, params.minutes, "both")
    return out.select(
        "line_id", "time_ms", "aligned_start_ms", "aligned_label", "shifted_start_ms", "shifted_label"
    )


def filter_pattern(spark: SparkSession, tables_dir: str, pattern: str = SHIPPED.pattern) -> DataFrame:
    rows = fields(spark, tables_dir).where(matches(pattern)).select("line_id", "level", "payload")
    return distinct_lines(rows)


def filter_level(spark: SparkSession, tables_dir: str, level: str = "ERROR") -> DataFrame:
    return distinct_lines(fields(spark, tables_dir).where(is_level(level)).select("line_id", "payload"))


def filter_window(spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED) -> DataFrame:
    rows = fields(spark, tables_dir).where(in_window(params.start_ms, params.end_ms)).select("line_id", "time_ms")
    return distinct_lines(rows)


def level_distribution(spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED) -> DataFrame:
    return R.level_distribution(fields(spark, tables_dir), params)


def errors_per_interval(spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED) -> DataFrame:
    return R.errors_per_interval(fields(spark, tables_dir), params)


def error_intervals_in_window(spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED) -> DataFrame:
    """Mode 2 restricted to the window its documentation asks for."""
    inside = fields(spark, tables_dir).where(in_window(params.start_ms, params.end_ms))
    return R.errors_per_interval(inside, params)


def level_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.level_token_counts(log_lines(spark, tables_dir))


def max_payload_length(spark: SparkSession, tables_dir: str, pattern: str = SHIPPED.pattern) -> DataFrame:
    return R.max_payload_length(fields(spark, tables_dir), pattern)


def utf16_length_by_level(spark: SparkSession, tables_dir: str, pattern: str = SHIPPED.pattern) -> DataFrame:
    return R.max_payload_length_utf16(fields(spark, tables_dir), pattern)


def level_distribution_by_interval(spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED) -> DataFrame:
    return R.level_distribution_by_interval(fields(spark, tables_dir), params)


def rank_error_intervals(spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED) -> DataFrame:
    return R.rank_error_intervals(fields(spark, tables_dir), params)


def top_k_error_intervals(spark: SparkSession, tables_dir: str, k: int = 10, params: ReportParams = SHIPPED) -> DataFrame:
    """The ``k`` busiest aligned intervals (the ranking has one row per interval)."""
    return rank_error_intervals(spark, tables_dir, params).where(F.col("rank") <= k)


def level_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.level_line_counts(fields(spark, tables_dir))


def longest_match_by_level(spark: SparkSession, tables_dir: str, pattern: str = SHIPPED.pattern) -> DataFrame:
    return R.longest_match_by_level(fields(spark, tables_dir), pattern)


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level token report with its mode 3 file position."""
    return R.order_report(level_token_counts(spark, tables_dir), "level", by="length")


def match_rate_by_level(spark: SparkSession, tables_dir: str, pattern: str = SHIPPED.pattern) -> DataFrame:
    return R.match_rate_by_level(fields(spark, tables_dir), pattern)


def nonstandard_level_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.nonstandard_level_values(fields(spark, tables_dir))


def exact_distinct_payloads_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.exact_distinct_payloads(fields(spark, tables_dir))


def top_k_longest_matches(spark: SparkSession, tables_dir: str, k: int = 20, pattern: str = SHIPPED.pattern) -> DataFrame:
    return R.top_k_longest_matches(fields(spark, tables_dir), k, pattern)


def pattern_match_extraction(spark: SparkSession, tables_dir: str, pattern: str = SHIPPED.pattern) -> DataFrame:
    return R.pattern_matches(fields(spark, tables_dir), pattern)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(log_lines(spark, tables_dir))


def malformed_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable lines per file and reason.  Counted as distinct ids per
    (file, reason), so the quarantine itself is never materialised."""
    from loglens.operators.parse import malformed_reason

    tagged = log_lines(spark, tables_dir).select("line_id", "file_id", malformed_reason().alias("reason"))
    return (
        tagged.where(F.col("reason").isNotNull())
        .groupBy("file_id", "reason")
        .agg(F.count_distinct("line_id").alias("n"))
    )


def structured_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure_lines(log_lines(spark, tables_dir))


def dedupe_redelivered_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated line table (with ``copies``) and return it as written."""
    from loglens.session import fresh_path

    path = out or fresh_path(spark, "lines")
    table = with_copies(log_lines(spark, tables_dir).select("line_id", "file_id", "byte_offset", "line", "shipped_at"))
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
