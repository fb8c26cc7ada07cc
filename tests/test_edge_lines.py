"""Reports on small hand-built lines covering the edges of each rule.

All lines are made up for the test.  G is a shortest match of the default
pattern (five three-character units).
"""

from __future__ import annotations

import pytest

from loglens.operators import reports as R
from loglens.operators.intervals import with_interval
from loglens.operators.parse import parse_logs, quarantine, with_fields
from loglens.params import SHIPPED

G = "ae0bf1cg2A5fZ9w"
EDGE = [
    f"10:58:00.000 [main] ERROR - {G}",
    f"11:02:00.000 [main] ERROR - {G}",
    f"11:04:23.777 [main] ERROR - {G}",
    f"11:09:23.776 [main] ERROR - xx{G}yy",
    f"11:09:23.777 [main] ERROR - {G}",
    f"11:14:23.777 [main] ERROR - {G}ae0",
    "11:20:00.000 [main] INFO  - ae0bf1cg2A5f",
    f"11:21:00.000 [main] INFO  - {G} done",
    f"11:22:00.000 [main] WARN  - retry after ERROR {G}",
    f"11:23:00.000 [main] TRACE - {G}",
    f"15:48:08.257 [main] DEBUG - {G}  ",
    f"15:48:08.258 [main] DEBUG - {G}z",
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, i, line) for i, line in enumerate(EDGE)]
    # the last line arrives twice, as a redelivered copy
    rows.append((11, 11, EDGE[11]))
    return with_fields(spark.createDataFrame(rows, "line_id long, file_id long, line string"))


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_mode1_keeps_levels_with_zero(edge):
    got = as_dict(R.level_distribution(edge, SHIPPED), "level", "n")
    assert got == {"DEBUG": 1, "ERROR": 3, "INFO": 0, "TRACE": 1, "WARN": 1}


def test_mode2_shifted_labels(edge):
    got = as_dict(R.errors_per_interval(edge, SHIPPED), "interval_label", "n")
    assert got == {
        "10:54:23.777 - 10:59:23.777": 1,
        "11:04:23.777 - 11:09:23.777": 4,
        "11:09:23.777 - 11:14:23.777": 1,
    }


def test_mode3_counts_tokens_anywhere(edge):
    got = as_dict(R.level_token_counts(edge), "level", "n")
    assert got == {"INFO": 2, "WARN": 1, "DEBUG": 2, "ERROR": 7}
    ordered = [r["level"] for r in R.order_report(R.level_token_counts(edge)).orderBy("position").collect()]
    assert ordered == ["INFO", "WARN", "DEBUG", "ERROR"]


def test_mode4_whole_payload(edge):
    assert as_dict(R.max_payload_length(edge), "level", "max_len") == {"DEBUG": 16, "ERROR": 19, "TRACE": 15, "WARN": 15}


def test_documented_reports(edge):
    got = {(r["interval_label"][:5], r["level"]): r["n"] for r in R.level_distribution_by_interval(edge, SHIPPED).collect()}
    assert got == {("11:04", "ERROR"): 1, ("11:09", "ERROR"): 1, ("11:14", "ERROR"): 1, ("11:19", "TRACE"): 1, ("11:19", "WARN"): 1, ("15:44", "DEBUG"): 1}
    ranked = [(r["interval_label"][:5], r["n"]) for r in R.rank_error_intervals(edge, SHIPPED).orderBy("rank").collect()]
    assert ranked == [("11:04", 2), ("10:54", 1), ("10:59", 1), ("11:09", 1), ("11:14", 1)]
    assert as_dict(R.level_line_counts(edge), "level", "n") == {"DEBUG": 2, "ERROR": 6, "INFO": 2, "TRACE": 1, "WARN": 1}
    best = {r["level"]: (r["match_len"], r["payload_len"]) for r in R.longest_match_by_level(edge).collect()}
    assert best == {"DEBUG": (15, 16), "ERROR": (18, 18), "TRACE": (15, 15), "WARN": (15, 15)}


def test_interval_table(spark):
    rows = [(i, t) for i, t in enumerate(["10:58:00.000", "11:02:00.000", "11:09:23.776", "11:09:23.777", "11:14:23.777"])]
    df = with_fields(spark.createDataFrame([(i, f"{t} [m] INFO  - x") for i, t in rows], "line_id long, line string"))
    got = {r["time_ms"]: (r["shifted_label"][:12], r["aligned_label"][:12]) for r in with_interval(df, "11:04:23.777", 5, "both").collect()}
    want = [("10:54:23.777", "10:54:23.777"), ("11:04:23.777", "10:59:23.777"), ("11:04:23.777", "11:04:23.777"), ("11:04:23.777", "11:09:23.777"), ("11:09:23.777", "11:14:23.777")]
    assert [got[k] for k in sorted(got)] == want


def test_labels_drop_zero_fraction_and_wrap(spark):
    from pyspark.sql import functions as F

    from loglens.functions.clock import interval_label

    df = spark.createDataFrame([(0,), (86_340_000,), (45_000,), (45_250,)], "s int")
    got = [r[0] for r in df.select(interval_label(F.col("s"), 60_000)).collect()]
    assert got == ["00:00 - 00:01", "23:59 - 00:00", "00:00:45 - 00:01:45", "00:00:45.250 - 00:01:45.250"]


ODD = [
    (1, ""),
    (2, "   "),
    (3, "\tat com.example.Foo.bar(Foo.java:1)"),
    (4, "java.io.IOException: ERROR while reading"),
    (5, f"11:30:00.000 [pool 1] ERROR - {G}"),
    (6, f"11:30:00 [main] ERROR - {G}"),
    (7, f"11:30:00.000 {G}"),
    (8, f"11:31:00.000 [main] ERROR - {G}\U0001F600"),
    (9, f"24:00:00.000 [main] ERROR - {G}"),
    (10, f"11:32:00.000 [main] INFO  - {G}\r"),
]


def test_malformed_lines_never_fail(spark):
    df = spark.createDataFrame([(i, 1, s) for i, s in ODD], "line_id long, file_id long, line string")
    p = {r["line_id"]: r for r in parse_logs(df).collect()}
    assert p[1]["tokens"] == [""] and p[1]["level"] is None and p[1]["payload"] == ""
    assert p[2]["tokens"] == [""] and p[2]["time_ms"] is None
    assert p[4]["level"] == "while" and p[4]["time_ms"] is None
    assert p[5]["level"] == "1]" and p[5]["time_ms"] == 41_400_000
    assert p[6]["level"] == "ERROR" and p[6]["time_ms"] is None
    assert p[7]["level"] is None and p[7]["payload"] == G
    assert p[9]["time_ms"] is None
    assert p[10]["payload"] == G + "\r"
    utf16 = {r["level"]: r["max_len_utf16"] for r in R.max_payload_length_utf16(with_fields(df).where("line_id = 8")).collect()}
    assert utf16 == {"ERROR": 17}
    reasons = {r["line_id"]: r["reason"] for r in quarantine(df).collect()}
    assert reasons == {1: "blank", 2: "blank", 3: "bad_time", 4: "bad_time", 6: "bad_time", 7: "no_level", 9: "bad_time"}


STRICT = [
    # line, modes whose strict run fails on it
    ("", {1}),
    ("   ", {1, 2, 4}),
    ("\tat com.example.Foo.bar(Foo.java:1)", {1}),
    (f"11:30:00 [main] ERROR - {G}", {1, 2}),
    (f"11:30:00.000 {G}", {1, 2, 4}),
    (f"11:30:00.000 [main] ERROR - {G}", set()),
    ("11:30:00 [main] INFO  - nomatch", {1}),
]


@pytest.mark.parametrize("line,fails", STRICT, ids=[repr(s[0])[:20] for s in STRICT])
def test_strict_mode_failures(spark, line, fails):
    df = with_fields(spark.createDataFrame([(1, line)], "line_id long, line string"))
    for mode in (1, 2, 3, 4):
        strict = R.fail_on_malformed(df, mode, SHIPPED)
        if mode in fails:
            with pytest.raises(Exception):
                strict.collect()
        else:
            strict.collect()


def test_files_to_reship(spark):
    from loglens.operators.ordered import file_gaps, files_to_reship

    # made-up file offsets: file 1 is contiguous, file 2 misses bytes after its first line
    rows = [(1, 1, 0, "ab"), (2, 1, 3, "cd"), (3, 2, 0, "ab"), (4, 2, 10, "cd")]
    df = spark.createDataFrame(rows, "line_id long, file_id long, byte_offset long, line string")
    gaps = {r["file_id"]: (r["gaps"], r["missing_bytes"]) for r in file_gaps(df).collect()}
    assert gaps == {1: (0, 0), 2: (1, 7)}
    assert [r["file_id"] for r in files_to_reship(file_gaps(df)).collect()] == [2]
