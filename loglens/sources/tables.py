"""The analyser's tables, one parquet dataset each under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.session import fresh_path

TABLES = ("log_lines", "log_files", "hosts", "analysis_configs", "job_requests")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the cluster's shared folder and read it back, so later steps start from it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
