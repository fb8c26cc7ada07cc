"""Headerless two-column report files, comma- or tab-separated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, sep: str = ",", num_files: int = 1, order_by=None) -> None:
    """Write ``df`` as headerless CSV part files plus ``_SUCCESS``.

    Refuses an existing folder.  Reports are small aggregates; ``num_files``
    range-partitions the rows by ``order_by`` (default: the first column) so
    each file holds a sorted, disjoint slice of the keys and reading the part
    files in name order gives the whole report in order.  Values holding the
    separator or a quote are quoted.
    """
    if num_files < 1:
        raise ValueError("num_files must be >= 1")
    keys = order_by if order_by is not None else [df.columns[0]]
    if num_files == 1:
        out = df.coalesce(1).sortWithinPartitions(*keys)
    else:
        out = df.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys)
    out.write.mode("errorifexists").options(**csv_options(sep)).csv(path)


def csv_options(sep: str) -> dict:
    """Headerless, RFC 4180 quoting (a quote inside a quoted value is
    doubled), white space kept as it is."""
    return {
        "sep": sep,
        "header": "false",
        "quote": '"',
        "escape": '"',
        "escapeQuotes": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
    }


def read_report(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read a report folder back with an explicit schema; quoted values may
    span lines, and an empty quoted value stays an empty string (reports
    never hold NULL keys, so no text stands for NULL)."""
    opts = {**csv_options(sep), "multiLine": "true", "nullValue": "\u0000"}
    return spark.read.schema(schema).options(**opts).csv(path)


def sort_key_by_length(col: str):
    """Mode 3 order: UTF-8 byte length of the key, then its bytes."""
    return [F.octet_length(F.col(col)), F.col(col).cast("binary")]
