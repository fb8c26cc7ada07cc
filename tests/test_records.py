"""Whole records, excerpts and timelines against SQL, at several chunk sizes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.operators import records
from loglens.operators.records import assemble_records, excerpts
from loglens.plans import records as R
from tests.conftest import duck, rows_of_duck, rows_of_spark, tables_dir

CASES = [
    (R.assemble_log_records, R.ASSEMBLE_RECORDS_SQL),
    (R.error_context_lines, R.ERROR_CONTEXT_SQL),
    (R.exception_groups, R.EXCEPTION_GROUPS_SQL),
    (R.merged_cluster_timeline, R.CLUSTER_TIMELINE_SQL),
]


@pytest.mark.parametrize("folder,chunk_bytes", [("sf0.001", 700), ("odd", 64 << 20)])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, chunk_bytes, job, sql):
    d = tables_dir(folder)
    want = rows_of_duck(duck(d), sql)
    assert want and rows_of_spark(job(spark, d, chunk_bytes)) == want


def lines(spark, texts: list[str], size: int = 10):
    """Made-up lines of one file, each delivered twice."""
    rows = [(i, 7, i * size, t) for i, t in enumerate(texts)] * 2
    return spark.createDataFrame(rows, "line_id long, file_id long, byte_offset long, line string")


@pytest.mark.parametrize("chunk_bytes", [10, 25, 1000])
def test_a_record_may_span_many_chunks(spark, chunk_bytes):
    texts = ["\tat a", "", *["10:00:00.000 x", *["\tat b "] * 9], "10:00:00.001", "10:00:00.002 y\r", "late"]
    got = assemble_records(lines(spark, texts), chunk_bytes).orderBy("line_id").collect()
    assert [(r["line_id"], r["lines"]) for r in got] == [(0, 2), (2, 10), (12, 1), (13, 2)]
    assert "\n".join(r["text"] for r in got) == "\n".join(texts)


@pytest.mark.parametrize("chunk_bytes", [10, 35, 1000])
@pytest.mark.parametrize("reach", [0, 1, 3])
def test_excerpts_cross_chunks(spark, chunk_bytes, reach):
    hits = {0, 9, 13, 14, 22, 39}
    rows = lines(spark, [f"line {i}" for i in range(40)]).withColumn("hit", F.col("line_id").isin(*hits))
    want, start = [], None
    for i in range(40):
        if any(abs(i - h) <= reach for h in hits):
            start = i if start is None else start
            want.append((start, i, i in hits))
        else:
            start = None
    got = excerpts(rows, reach, chunk_bytes).orderBy("line_id").collect()
    assert [(r["excerpt_id"], r["line_id"], r["hit"]) for r in got] == want


def test_excerpts_take_time_in_proportion_to_a_file(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(records, "saved", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or df)
    got = excerpts(lines(spark, ["a", "b", "c"]).withColumn("hit", F.col("line_id") == 2), 1)
    plans.append(got._jdf.queryExecution().toString())
    # Spark works out a frame that ends at the last row anew for each row.
    assert "unboundedpreceding$" in plans[0] and not any("unboundedfollowing$" in p for p in plans)
    assert sorted(r["line_id"] for r in got.collect()) == [1, 2]


def test_cluster_logs_are_in_order(spark, tmp_path):
    out = str(tmp_path / "logs")
    rows = R.merged_cluster_timeline(spark, tables_dir("sf0.001"), out=out).orderBy("cluster", "position").collect()
    for cluster in {r["cluster"] for r in rows}:
        folder = os.path.join(out, f"cluster={cluster}")
        text = "".join(open(os.path.join(folder, f), newline="").read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))
        assert text == "".join(r["text"] + "\n" for r in rows if r["cluster"] == cluster)
