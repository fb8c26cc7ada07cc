"""Times of day as integer milliseconds, interval starts and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.params import DAY_MS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def trunc_div(a, b) -> Column:
    """Integer division truncated toward zero (Java ``/`` on ints)."""
    a, b = _lit(a), _lit(b)
    return ((a - a % b) / b).cast("long")


def aligned_start(time_ms, start_ms, width_ms) -> Column:
    """Start of the tumbling interval holding ``time_ms``.

    Intervals are ``width_ms`` long and counted from ``start_ms`` in both
    directions; the result wraps into one day (0 to 86,399,999).
    """
    t, s, w = _col(time_ms), _lit(start_ms), _lit(width_ms)
    return F.pmod(t - F.pmod(t - s, w), F.lit(DAY_MS)).cast("int")


def shifted_start(time_ms, start_ms, width_ms) -> Column:
    """Interval start as mode 2 labels it.

    ``b = (time - start) / width`` truncated toward zero; buckets 0 and 1
    both start at ``start`` and every later bucket is named one interval
    early.  Wraps into one day.
    """
    t, s, w = _col(time_ms), _lit(start_ms), _lit(width_ms)
    b = trunc_div(t - s, w)
    steps = F.when(b == 0, F.lit(0)).otherwise(b - 1)
    return F.pmod(s + steps * w, F.lit(DAY_MS)).cast("int")


def format_clock(ms) -> Column:
    """``HH:mm:ss.SSS`` without a zero fraction, and without zero seconds
    when the fraction is zero too (``11:05``, ``11:05:30``, ``11:05:30.250``)."""
    m = _col(ms).cast("long")
    hh = trunc_div(m, 3_600_000)
    mi = trunc_div(m, 60_000) % 60
    ss = trunc_div(m, 1_000) % 60
    fff = m % 1_000
    return (
        F.when(m % 60_000 == 0, F.format_string("%02d:%02d", hh, mi))
        .when(fff == 0, F.format_string("%02d:%02d:%02d", hh, mi, ss))
        .otherwise(F.format_string("%02d:%02d:%02d.%03d", hh, mi, ss, fff))
    )


def interval_label(start_ms, width_ms) -> Column:
    """``"<from> - <to>"`` where ``to`` wraps past midnight."""
    s = _col(start_ms)
    end = F.pmod(s + _lit(width_ms), F.lit(DAY_MS))
    return F.concat_ws(" - ", format_clock(s), format_clock(end))
