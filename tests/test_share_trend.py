"""Day-over-day level shares against a plain calculation."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from loglens.plans.files import dated_lines, fields, level_share_trend
from loglens.sources.tables import read_table
from tests.conftest import tables_dir


def test_level_share_trend(spark):
    folder = tables_dir("sf0.001")
    dated = dated_lines(fields(spark, folder), read_table(spark, folder, "log_files"), ("level",), file_cols=("host_id",))
    n, total = Counter(), Counter()
    for r in dated.select("host_id", "event_ts", "level").collect():
        n[r["host_id"], r["event_ts"].date(), r["level"]] += 1
        total[r["host_id"], r["event_ts"].date()] += 1
    want = {}
    for host, day in total:
        last = day - timedelta(days=1)
        for level in {k[2] for k in n if k[0] == host and k[1] in (day, last) and k[2] is not None}:
            share = n[host, day, level] / total[host, day]
            change = share - n[host, last, level] / total[host, last] if (host, last) in total else None
            want[host, day, level] = (round(share, 9), None if change is None else round(change, 9))
    got = level_share_trend(spark, folder).collect()
    assert len(got) == len(want) > 20
    assert {tuple(r[:3]): (round(r[3], 9), None if r[4] is None else round(r[4], 9)) for r in got} == want
