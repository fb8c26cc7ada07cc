"""Row predicates: the search pattern, the level and the time window.

Each is available as a ``Column`` (to count conditionally without filtering)
and as a DataFrame filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.params import DEFAULT_PATTERN, DEFAULT_PATTERN_MIN_BYTES, parse_time_of_day


def _pattern_lit(pattern):
    return pattern if isinstance(pattern, Column) else F.lit(pattern)


def matches(pattern=DEFAULT_PATTERN, col: str = "payload") -> Column:
    """The payload contains a match (unanchored, case-sensitive, Java syntax).

    For the default pattern a payload shorter than its shortest match is
    rejected by a byte-length test before the regex runs.
    """
    if not isinstance(pattern, str):
        return F.col(col).rlike(_pattern_lit(pattern))
    found = F.col(col).rlike(pattern)
    if pattern == DEFAULT_PATTERN:
        return (F.octet_length(F.col(col)) >= F.lit(DEFAULT_PATTERN_MIN_BYTES)) & found
    return found


def is_level(level: str = "ERROR", col: str = "level") -> Column:
    return F.col(col) == F.lit(level)


def in_window(start, end, col: str = "time_ms") -> Column:
    """``start < time < end``, both ends exclusive; NULL times never qualify.

    ``start``/``end`` are ``HH:mm:ss.SSS`` strings, millisecond ints or columns.
    """
    s = F.lit(parse_time_of_day(start)) if isinstance(start, str) else (start if isinstance(start, Column) else F.lit(start))
    e = F.lit(parse_time_of_day(end)) if isinstance(end, str) else (end if isinstance(end, Column) else F.lit(end))
    t = F.col(col)
    return (t > s) & (t < e)


def matching(logs: DataFrame, pattern=DEFAULT_PATTERN) -> DataFrame:
    return logs.where(matches(pattern))


def at_level(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    return logs.where(is_level(level))


def within(logs: DataFrame, start, end) -> DataFrame:
    return logs.where(in_window(start, end))
