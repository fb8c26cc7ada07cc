"""Signatures of stack traces inside a record's text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A type name at the start of a line, perhaps after "Caused by: ", followed by a colon or nothing.
EXCEPTION_LINE = r"^(?:Caused by: )?([A-Za-z0-9_$.]*[.][A-Za-z0-9_$.]*(?:Exception|Error))(?::|[ \r]*\z)"
# A tab, "at " and the method up to its bracket.
FRAME_LINE = r"^\tat ([^(]+)\("


def stack_signature(text: Column | str) -> Column:
    """Exception types and methods in line order, joined by `` > ``; null without an exception.

    Messages, file names and line numbers do not count.
    """
    lines = F.split(text, "\n")
    named = F.transform(
        lines, lambda x: F.struct(F.regexp_extract(x, EXCEPTION_LINE, 1).alias("type"), F.regexp_extract(x, FRAME_LINE, 1).alias("method"))
    )
    found = F.filter(named, lambda x: (x["type"] != "") | (x["method"] != ""))
    names = F.transform(found, lambda x: F.concat(x["type"], x["method"]))
    return F.when(F.exists(found, lambda x: x["type"] != ""), F.array_join(names, " > "))
