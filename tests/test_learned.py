"""Learned jobs: invariants, held-out accuracy and brute-force baselines."""

from __future__ import annotations

import datetime as dt
import re

from loglens.operators import models as MD
from loglens.plans import files as FJ
from loglens.plans import sql as S


def test_classifier_learns_a_clear_signal(spark):
    rows = []
    for i in range(400):
        lvl, word = ("ERROR", "failed") if i % 2 else ("INFO", "started")
        rows.append((i, f"10:00:00.000 [m] {lvl:<5} - job {word} now"))
    rows.append((999, "10:00:00.000 [m] Error - job failed now"))
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r["line_id"]: r["predicted_level"] for r in MD.classify_unlabelled(df).collect()}
    assert got == {999: "ERROR"}


def _brute_counts(spark, d):
    return [(r["interval_start"], r["n"]) for r in FJ.dated_error_intervals(spark, d).collect()]


def slot_of(ts):
    ms = ts.hour * 3600000 + ts.minute * 60000 + ts.second * 1000 + ts.microsecond // 1000
    return ((ms - 39863777) // 300000) % 288


def test_forecast_and_baseline_ignore_the_session_time_zone(spark):
    """Counts made up for the test: two days, one of them quiet in between."""
    rows = [(dt.datetime(2026, 11, 2, 11, 4, 23, 777000), 4), (dt.datetime(2026, 11, 4, 11, 4, 23, 777000), 8)]
    counts = spark.createDataFrame(rows, "interval_start timestamp_ntz, n long")
    found = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            forecast = MD.forecast_next_day(counts, 300_000, 39_863_777).collect()
            usual = MD.anomalous_intervals(counts, 300_000, 39_863_777).collect()
            found.append((sorted(map(tuple, forecast)), sorted(map(tuple, usual))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] and [r[2] for r in found[0][1]] == [4.0, 4.0]
