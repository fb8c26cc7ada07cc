"""Fields of a raw log line as Spark column expressions.

A line is split on single spaces after trailing spaces are dropped (carriage
returns and other characters are kept).  Token 1 is the time of day, token 3
the level and the last token the payload.  The time, level and payload are
taken with ``substring_index`` and a limited ``split`` so the per-line work
stays inside whole-stage codegen and never builds the full token array unless
the caller asks for ``tokens``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly HH:mm:ss.SSS with hour 00-23 and minute, second 00-59.  ``\z`` (not
# ``$``) so a trailing carriage return does not pass.
TIME_REGEX = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(line) -> Column:
    """The line without trailing spaces (only U+0020 is removed)."""
    return F.rtrim(_col(line))


def tokens_of(line) -> Column:
    """All tokens; an empty or space-only line gives ``[""]``."""
    return F.split(trimmed(line), " ", -1)


def time_token_of(line) -> Column:
    return F.substring_index(trimmed(line), " ", 1)


def time_ms_of(line, is_trimmed: bool = False) -> Column:
    """Milliseconds after midnight of token 1, NULL unless exactly HH:mm:ss.SSS."""
    t = F.substring_index(_col(line), " ", 1) if is_trimmed else time_token_of(line)
    ms = (
        F.substring(t, 1, 2).cast("int") * 3_600_000
        + F.substring(t, 4, 2).cast("int") * 60_000
        + F.substring(t, 7, 2).cast("int") * 1_000
        + F.substring(t, 10, 3).cast("int")
    )
    return F.when(t.rlike(TIME_REGEX), ms)


def level_of(line, is_trimmed: bool = False) -> Column:
    """Token 3 verbatim, NULL when the line has fewer than three tokens.

    Taken with ``substring_index`` on the UTF-8 bytes: the line has three or
    more tokens exactly when its first two tokens are not the whole line.
    """
    r = _col(line) if is_trimmed else trimmed(line)
    return F.when(F.substring_index(r, " ", 2) != r, F.substring_index(F.substring_index(r, " ", 3), " ", -1))


def payload_of(line, is_trimmed: bool = False) -> Column:
    """The last token (the whole trimmed line when it has no space)."""
    return F.substring_index(_col(line) if is_trimmed else trimmed(line), " ", -1)


def utf16_length(text) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count 2."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("long")
