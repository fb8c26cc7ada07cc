"""Pattern matches inside a payload.

Matches are found left to right, each the leftmost one starting where the
previous ended (Java ``Matcher.find``), which is what ``regexp_extract_all``
and ``split`` both do, so the pieces between matches line up with them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_list(text, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern`` (group 0)."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def longest_match_length(text, pattern: str) -> Column:
    """Code points of the longest match; NULL when nothing matches."""
    return F.array_max(F.transform(match_list(text, pattern), lambda m: F.length(m)))


def matches_with_start(text, pattern: str) -> Column:
    """Array of ``struct(match_no, match, start)``; start is 1-based in code points.

    ``split`` on the pattern yields the text between matches; a match's start
    is one plus the length of everything before it.
    """
    t = _col(text)
    found = match_list(t, pattern)
    gaps = F.split(t, pattern, -1)
    gap_len = F.transform(gaps, lambda g: F.length(g))
    found_len = F.transform(found, lambda m: F.length(m))

    def one(m, i):
        before = F.aggregate(F.slice(gap_len, 1, i + 1), F.lit(0), lambda a, x: a + x) + F.aggregate(
            F.slice(found_len, 1, i), F.lit(0), lambda a, x: a + x
        )
        return F.struct((i + 1).cast("int").alias("match_no"), m.alias("match"), (before + 1).cast("int").alias("start"))

    return F.transform(found, one)
