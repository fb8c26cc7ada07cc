"""Streaming jobs over ``log_lines`` read as a stream of arriving files.

Each job keeps its checkpoint and sink in a new folder below the shared
folder and returns the sink's contents once the available input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.params import SHIPPED
from loglens.session import fresh_path
from loglens.streaming import jobs as J


def _source(tables_dir: str) -> tuple[str, str]:
    """A glob naming the table's parquet data (a stream source needs a folder or glob)."""
    path = f"{tables_dir.rstrip('/')}/log_lines.parquet"
    return path[:-1] + "[t]", path


def _run(spark, tables_dir, build, keys, cols, mode="complete") -> DataFrame:
    source, table = _source(tables_dir)
    return J.count_job(spark, source, J.table_schema(spark, table), fresh_path(spark, "stream"), build, keys, cols, mode=mode)


def stream_level_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, J.level_line_counts_stream, ["level"], ["n"])


def stream_level_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, J.level_token_counts_stream, ["level"], ["n"])


def stream_error_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    got = _run(spark, tables_dir, J.error_intervals_stream, ["start_ms"], ["n"], mode="update")
    return J.interval_labels(got, SHIPPED.width_ms)


def stream_longest_match_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, J.longest_match_stream, ["level"], ["match_len", "payload_len"], mode="update")


def stream_file_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, J.file_progress_stream, ["file_id"], ["lines", "last_offset", "last_shipped_at"], mode="update")


def stream_dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, table = _source(tables_dir)
    return J.dedupe_job(spark, source, J.table_schema(spark, table), fresh_path(spark, "stream"))


def stream_matching_lines_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, table = _source(tables_dir)
    return J.matching_lines_job(spark, source, J.table_schema(spark, table), fresh_path(spark, "stream"))


def stream_malformed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, table = _source(tables_dir)
    return J.quarantine_job(spark, source, J.table_schema(spark, table), fresh_path(spark, "stream"))
