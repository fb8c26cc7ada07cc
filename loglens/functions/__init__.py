"""Column expressions shared by the operators; all are Spark built-ins."""

from loglens.functions.lines import (
    level_of,
    payload_of,
    time_ms_of,
    time_token_of,
    tokens_of,
    trimmed,
    utf16_length,
)
from loglens.functions.clock import (
    aligned_start,
    format_clock,
    interval_label,
    shifted_start,
    trunc_div,
)
from loglens.functions.matching import longest_match_length, match_list

__all__ = [
    "level_of",
    "payload_of",
    "time_ms_of",
    "time_token_of",
    "tokens_of",
    "trimmed",
    "utf16_length",
    "aligned_start",
    "format_clock",
    "interval_label",
    "shifted_start",
    "trunc_div",
    "longest_match_length",
    "match_list",
]
