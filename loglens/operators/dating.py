"""Full timestamps for lines of dated files.

A line's time of day has no date; its file's ``log_date`` gives the day, and
every midnight rollover seen earlier in the file (a time over 12 hours below
the previous timed line) adds one day.  ``event_ts`` is a timestamp without
zone, millisecond precise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordered import DEFAULT_CHUNK_BYTES, rollover_days


def dated_lines(
    logs: DataFrame,
    files: DataFrame,
    extra=(),
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    key: str = "line_id",
    file_cols=(),
) -> DataFrame:
    """Distinct timed lines of dated files with ``event_ts``.

    ``logs`` has ``time_ms`` (see ``with_fields``); ``extra`` columns are
    carried along, and ``file_cols`` of the catalogue.  The file catalogue is joined to the per-chunk rows of the
    scan, never to the lines, so a hot file cannot skew the join.
    """
    timed = logs.where(F.col("time_ms").isNotNull()).select(key, "file_id", "byte_offset", "time_ms", *extra)
    dates = files.where(F.col("log_date").isNotNull()).select("file_id", "log_date", *file_cols)
    out = rollover_days(timed, chunk_bytes, key, dates)
    ts = F.timestamp_add(
        "MILLISECOND", F.col("k").cast("long") * 86_400_000 + F.col("time_ms"), F.col("log_date").cast("timestamp_ntz")
    )
    return out.withColumn("event_ts", ts)


def late_lines(dated: DataFrame, max_delay_hours: int = 1) -> DataFrame:
    """Lines shipped more than ``max_delay_hours`` after they were written."""
    late = dated.where(F.col("shipped_at") > F.timestamp_add("HOUR", F.lit(max_delay_hours), F.col("event_ts")))
    return late.withColumn("delay_us", F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("shipped_at")))


def interval_floor(ts, time_ms, start_ms: int, width_ms: int):
    """Latest timestamp <= ``ts`` whose time of day is ``start_ms`` plus whole widths."""
    back = F.pmod(F.col(time_ms) - F.lit(start_ms), F.lit(width_ms))
    return F.timestamp_add("MILLISECOND", -back, F.col(ts))
