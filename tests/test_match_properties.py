"""Pattern matches against Python's ``re`` on random payloads.

The default pattern reads the same in Java and Python regex syntax.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.functions.matching import longest_match_length, matches_with_start
from loglens.operators.filters import matches
from loglens.params import DEFAULT_PATTERN

RX = re.compile(DEFAULT_PATTERN)
UNITS = ["ae0", "bf1", "cg2", "A5f", "Z9w", "K7q", "be2", "x", "y", "\U0001F600", "é", "-"]
payloads = st.lists(st.sampled_from(UNITS), min_size=0, max_size=25).map("".join)


@settings(max_examples=20, deadline=None)
@given(st.lists(payloads, min_size=1, max_size=30))
def test_matches_positions_and_longest(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, payload string")
    got = df.select(
        "id",
        matches(DEFAULT_PATTERN).alias("hit"),
        longest_match_length("payload", DEFAULT_PATTERN).alias("longest"),
        matches_with_start("payload", DEFAULT_PATTERN).alias("found"),
    ).orderBy("id").collect()
    for text, r in zip(texts, got):
        found = [(i + 1, m.group(0), m.start() + 1) for i, m in enumerate(RX.finditer(text))]
        assert r["hit"] == bool(found)
        assert r["longest"] == (max(len(m) for _, m, _ in found) if found else None)
        assert [(x["match_no"], x["match"], x["start"]) for x in r["found"]] == found
