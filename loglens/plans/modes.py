"""The four reports end to end: read raw lines, compute, write report files.

Each ``*_report`` job writes a headerless report into a new folder (an
existing one is refused) and returns the rows as read back from it.  Modes 1
and 4 are tab-separated, 2 and 3 comma-separated.  ``out`` defaults to a new
folder below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import reports as R
from loglens.operators.multi import aggregate_tagged, tagged_rows
from loglens.operators.parse import distinct_lines, malformed_reason, structure_lines
from loglens.params import SHIPPED, ReportParams
from loglens.plans.lines import fields, log_lines
from loglens.session import fresh_path
from loglens.sources.reports import csv_options, read_report, sort_key_by_length, write_report

SEPARATORS = {1: "\t", 2: ",", 3: ",", 4: "\t"}
SCHEMAS = {
    1: "level string, n bigint",
    2: "interval_label string, n bigint",
    3: "level string, n bigint",
    4: "level string, max_len bigint",
}


def mode_report(logs: DataFrame, mode: int, params: ReportParams = SHIPPED, key: str | None = "line_id") -> DataFrame:
    """The rows of report ``mode`` (1-4) over parsed lines."""
    if mode == 1:
        return R.level_distribution(logs, params, key)
    if mode == 2:
        return R.errors_per_interval(logs, params, key=key)
    if mode == 3:
        return R.level_token_counts(logs, key=key)
    if mode == 4:
        return R.max_payload_length(logs, params.pattern)
    raise ValueError(f"unknown mode {mode!r}; modes are 1 to 4")


def write_mode_report(df: DataFrame, mode: int, path: str, num_files: int = 1) -> None:
    key = df.columns[0]
    order = sort_key_by_length(key) if mode == 3 else [F.col(key)]
    write_report(df, path, SEPARATORS[mode], num_files, order_by=order)


def run_mode(
    spark: SparkSession,
    tables_dir: str,
    mode: int,
    params: ReportParams = SHIPPED,
    out: str | None = None,
    on_malformed: str = "drop",
) -> DataFrame:
    """Run report ``mode``; ``on_malformed="fail"`` stops the job on a line
    the report cannot read instead of skipping it."""
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    logs = fields(spark, tables_dir)
    if on_malformed == "fail":
        logs = R.fail_on_malformed(logs, mode, params)
    path = out or fresh_path(spark, f"mode{mode}")
    write_mode_report(mode_report(logs, mode, params), mode, path, params.num_files)
    return read_report(spark, path, SCHEMAS[mode], SEPARATORS[mode])


def level_distribution_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return run_mode(spark, tables_dir, 1, SHIPPED, out)


def error_interval_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return run_mode(spark, tables_dir, 2, SHIPPED, out)


def level_token_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return run_mode(spark, tables_dir, 3, SHIPPED, out)


def longest_payload_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return run_mode(spark, tables_dir, 4, SHIPPED, out)


def report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level token report written comma-separated and read back."""
    return level_token_report(spark, tables_dir)


def report_tsv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mode 1 report written tab-separated and read back."""
    return level_distribution_report(spark, tables_dir)


def all_reports(logs: DataFrame, params: ReportParams = SHIPPED, key: str = "line_id") -> DataFrame:
    """The four coded reports from a single pass over the lines.

    Each line emits one small tagged row per report it feeds; a single
    aggregation then counts distinct (line, position) ids per report key and
    takes mode 4's maximum, so the lines are scanned and shuffled once.
    """
    rows = tagged_rows(logs, params.pattern, params.start_ms, params.end_ms, params.width_ms, key=key)
    return aggregate_tagged(rows, params.width_ms)


def write_reports_by_mode(combined: DataFrame, root: str) -> None:
    """One folder per mode, ``<root>/<tab|comma>/report=modeN``, from two writes:
    tab-separated for modes 1 and 4, comma-separated for 2 and 3.  Rows are in
    key byte order, mode 3's by key length first."""
    for sep, name, modes in (("\t", "tab", ("mode1", "mode4")), (",", "comma", ("mode2", "mode3"))):
        part = combined.where(F.col("report").isin(*modes)).select("report", "key", "value")
        by_len = F.when(F.col("report") == "mode3", F.octet_length("key")).otherwise(F.lit(0))
        (
            part.coalesce(1)
            .sortWithinPartitions("report", by_len, "key")
            .write.mode("errorifexists")
            .options(**csv_options(sep))
            .partitionBy("report")
            .csv(f"{root}/{name}")
        )


def all_reports_one_scan(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All four reports from one read of the lines, one report folder per mode.

    The combined result is a few rows per report; it is checkpointed to the
    shared folder so the report writes reuse it instead of rescanning.
    """
    combined = all_reports(fields(spark, tables_dir)).checkpoint(eager=True)
    write_reports_by_mode(combined, out or fresh_path(spark, "reports"))
    return combined


def structure_log_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the typed, deduplicated event table and return it as written."""
    path = out or fresh_path(spark, "events")
    structure_lines(log_lines(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def split_readable(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Distinct lines tagged ``events`` or ``quarantine`` (with a reason)."""
    tagged = lines.select(key, "file_id", "byte_offset", "line", malformed_reason().alias("reason"))
    tagged = distinct_lines(tagged, key)
    return tagged.withColumn("table", F.when(F.col("reason").isNull(), F.lit("events")).otherwise(F.lit("quarantine")))


def quarantine_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write readable lines and the quarantine in one pass, partitioned by
    ``table``, so each line lands in exactly one of the two; returns the
    quarantine as written."""
    path = out or fresh_path(spark, "split")
    split_readable(log_lines(spark, tables_dir)).write.mode("errorifexists").partitionBy("table").parquet(path)
    q = spark.read.parquet(path).where(F.col("table") == "quarantine")
    return q.select("line_id", "file_id", "line", "reason")
