"""Interval and label expressions against a plain-Python version on random input."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions.clock import aligned_start, format_clock, interval_label, shifted_start
from loglens.functions.lines import time_ms_of

DAY = 86_400_000


def py_fmt(ms):
    h, m, s, f = ms // 3600000, ms // 60000 % 60, ms // 1000 % 60, ms % 1000
    if ms % 60000 == 0:
        return f"{h:02d}:{m:02d}"
    if f == 0:
        return f"{h:02d}:{m:02d}:{s:02d}"
    return f"{h:02d}:{m:02d}:{s:02d}.{f:03d}"


def py_shifted(t, s, w):
    d = t - s
    b = abs(d) // w * (1 if d >= 0 else -1)
    return (s + (0 if b == 0 else b - 1) * w) % DAY


def py_aligned(t, s, w):
    return (t - (t - s) % w) % DAY


times = st.integers(0, DAY - 1)
widths = st.sampled_from([60_000, 300_000, 900_000, 3_600_000, 7 * 60_000])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(times, times, widths), min_size=1, max_size=40))
def test_interval_starts_and_labels(spark, rows):
    df = spark.createDataFrame(rows, "t int, s int, w int")
    got = df.select(
        aligned_start("t", F.col("s"), F.col("w")).alias("a"),
        shifted_start("t", F.col("s"), F.col("w")).alias("b"),
        interval_label(F.col("t"), F.col("w")).alias("lab"),
        format_clock(F.col("s")).alias("f"),
    ).collect()
    for (t, s, w), r in zip(rows, got):
        assert r["a"] == py_aligned(t, s, w)
        assert r["b"] == py_shifted(t, s, w)
        assert r["lab"] == f"{py_fmt(t)} - {py_fmt((t + w) % DAY)}"
        assert r["f"] == py_fmt(s)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789:. \r\tx", min_size=0, max_size=14), min_size=1, max_size=40))
def test_time_parse_is_exact(spark, texts):
    import re

    rx = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}")
    df = spark.createDataFrame([(t + " [m] INFO - x",) for t in texts], "line string")
    got = [r[0] for r in df.select(time_ms_of("line")).collect()]
    for text, g in zip(texts, got):
        tok = (text + " [m] INFO - x").rstrip(" ").split(" ")[0]
        want = None
        if rx.fullmatch(tok):
            want = ((int(tok[0:2]) * 60 + int(tok[3:5])) * 60 + int(tok[6:8])) * 1000 + int(tok[9:12])
        assert g == want, repr(text)
