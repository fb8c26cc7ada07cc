"""Assigning timed lines to tumbling time-of-day intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import aligned_start, interval_label, shifted_start
from loglens.params import parse_time_of_day


def with_interval(logs: DataFrame, start: str, minutes: int, alignment: str = "aligned") -> DataFrame:
    """Add ``<alignment>_start_ms`` and ``<alignment>_label`` for timed lines.

    ``aligned``: intervals of ``minutes`` counted from ``start`` both ways.
    ``shifted``: mode 2's buckets, where the first two share a label and every
    later one is named one interval early.  ``both`` adds both pairs.
    """
    s = parse_time_of_day(start)
    w = int(minutes) * 60_000
    if w <= 0:
        raise ValueError("minutes must be >= 1")
    kinds = ("aligned", "shifted") if alignment == "both" else (alignment,)
    out = logs.where(F.col("time_ms").isNotNull())
    for kind in kinds:
        if kind == "aligned":
            start_col = aligned_start("time_ms", s, w)
        elif kind == "shifted":
            start_col = shifted_start("time_ms", s, w)
        else:
            raise ValueError(f"alignment must be 'aligned', 'shifted' or 'both': {alignment!r}")
        out = out.withColumn(f"{kind}_start_ms", start_col).withColumn(
            f"{kind}_label", interval_label(F.col(f"{kind}_start_ms"), w)
        )
    return out
