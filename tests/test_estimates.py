"""Estimates checked against exact counts computed by brute force in DuckDB."""

from __future__ import annotations

import pytest

from loglens.plans import estimates as E
from loglens.plans import sql as S
from tests.conftest import duck, tables_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_payloads_within_five_percent(spark, folder):
    d = tables_dir(folder)
    exact = dict(duck(d).execute(S.EXACT_DISTINCT_PAYLOADS_SQL).fetchall())
    est = {r["level"]: r["distinct_est"] for r in E.approx_distinct_payloads_per_level(spark, d).collect()}
    assert set(est) == set(exact)
    for lvl, n in exact.items():
        assert abs(est[lvl] - n) <= 0.05 * n, lvl


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_quantiles_rank_error(spark, folder):
    d = tables_dir(folder)
    con = duck(d)
    lens = {}
    for lvl, ln in con.execute(S.PARSED_LINES_SQL + "SELECT level, length(payload) FROM p WHERE level IS NOT NULL").fetchall():
        lens.setdefault(lvl, []).append(ln)
    got = {r["level"]: r for r in E.approx_payload_length_quantiles(spark, d).collect()}
    assert set(got) == set(lens)
    for lvl, xs in lens.items():
        n = len(xs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[lvl][name]
            assert sum(1 for x in xs if x < v) <= (q + 0.01) * n
            assert sum(1 for x in xs if x <= v) >= (q - 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_payloads(spark, folder):
    d = tables_dir(folder)
    con = duck(d)
    total = con.execute(S.PARSED_LINES_SQL + "SELECT count(*) FROM p").fetchall()[0][0]
    exact = dict(con.execute(S.PARSED_LINES_SQL + "SELECT payload, count(*) FROM p GROUP BY payload").fetchall())
    got = {r["payload"]: r["n_est"] for r in E.approx_frequent_payloads(spark, d).collect()}
    for p, n in exact.items():
        if n >= 0.005 * total:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= 0.004 * total
        assert abs(est - exact[p]) <= 0.05 * exact[p]


def test_sampled_levels(spark):
    d = tables_dir("sf0.1")
    exact = dict(duck(d).execute(S.LEVEL_LINE_COUNTS_SQL).fetchall())
    got = {r["level"]: r["n_est"] for r in E.sampled_level_distribution(spark, d).collect()}
    for lvl, n in exact.items():
        if n >= 10_000:
            assert abs(got[lvl] - n) <= 0.05 * n
