"""loglens: batch and streaming analysis of application log lines on Spark.

Raw log lines (``HH:mm:ss.SSS [thread] LEVEL - message``) become typed
DataFrames; reports count levels over a time window, matching ERROR lines per
interval, level words and the longest pattern-bearing payloads, and write them
as comma- or tab-separated text.  Every operator is a DataFrame
transformation made of built-in Spark expressions, so Catalyst prunes columns,
pushes filters into the scan and aggregates partially before each shuffle.
"""

from loglens.params import (
    DEFAULT_PATTERN,
    LEVEL_WORDS,
    STANDARD_LEVELS,
    ReportParams,
    SHIPPED,
    CODE_DEFAULTS,
)

__all__ = [
    "DEFAULT_PATTERN",
    "LEVEL_WORDS",
    "STANDARD_LEVELS",
    "ReportParams",
    "SHIPPED",
    "CODE_DEFAULTS",
]
