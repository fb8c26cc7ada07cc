"""Estimated summaries of the shipped lines, each within a stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import sketches as K
from loglens.plans.lines import fields


def approx_distinct_payloads_per_level(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    return K.approx_distinct_per_level(fields(spark, tables_dir), "payload", rsd)


def approx_payload_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    return K.length_quantiles_per_level(fields(spark, tables_dir), (0.5, 0.9, 0.99), accuracy)


def approx_frequent_payloads(spark: SparkSession, tables_dir: str, min_share: float = 0.005) -> DataFrame:
    return K.frequent_values(fields(spark, tables_dir), "payload", min_share)


def sampled_level_distribution(spark: SparkSession, tables_dir: str, fraction: float = 0.5) -> DataFrame:
    return K.sampled_level_counts(fields(spark, tables_dir), fraction)
