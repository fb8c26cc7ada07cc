"""Raw text log files as a DataFrame of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_logs(spark: SparkSession, path: str, with_source: bool = True) -> DataFrame:
    """One row per text line of a file, folder or glob, local or cluster storage.

    Lines end at a line feed; one carriage return before it is removed, so
    CRLF files read like LF files while a carriage return inside a line stays.
    Gzip files are decompressed (one task per gzip file, since gzip does not
    split); names starting with ``_`` or ``.`` are skipped.  ``source`` is the
    file each line came from.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    line = F.regexp_replace(F.col("value"), "\r\\z", "")
    cols = [line.alias("line")]
    if with_source:
        cols.append(F.col("_metadata.file_path").alias("source"))
    return df.select(*cols, *[c for c in df.columns if c != "value"])
