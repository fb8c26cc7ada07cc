"""Repeated passages against brute force."""

from __future__ import annotations

import re

import pytest

from loglens.llm import substring_dedup
from loglens.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpus import SCHEMA, frame, odd_rows


@pytest.mark.parametrize("window,seed", [(13, 5), (13, 6), (8, 7)])
def test_every_repeated_passage_goes(spark, window, seed):
    rows = odd_rows(seed)
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    seen, want = set(), {}
    for i in sorted(split):
        w, gone = split[i], set()
        grams = [tuple(w[k : k + window]) for k in range(len(w) - window + 1)]
        for k, g in enumerate(grams):
            if g in seen:
                gone |= set(range(k, k + window))
        seen |= set(grams)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = drop_repeated_passages(frame(spark, rows, 4), window).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)
    assert sum(v[1] for v in want.values()) > 500


def test_more_buckets_than_partitions(spark, monkeypatch):
    rows = odd_rows(5)
    want = sorted(map(tuple, drop_repeated_passages(frame(spark, rows)).collect()))
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 500)
    assert sorted(map(tuple, drop_repeated_passages(frame(spark, rows)).collect())) == want


def test_empty_table_and_rows_without_id(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, "a b", None, None, None, None), (2, None, None, None, None, None)]
    assert [tuple(r) for r in drop_repeated_passages(frame(spark, odd)).collect()] == [(2, 0, 0, "")]
