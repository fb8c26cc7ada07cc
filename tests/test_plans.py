"""Plan shape and invariants of the reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators import reports as R
from loglens.operators.parse import with_fields
from loglens.plans import lines as L
from loglens.plans import modes as M
from loglens.params import SHIPPED
from tests.conftest import rows_of_spark, tables_dir


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [L.level_distribution, L.errors_per_interval, L.level_token_counts, L.max_payload_length])
def test_no_python_and_partial_aggregate_before_exchange(spark, job):
    plan = job(spark, tables_dir("sf0.001"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    _plan(plan)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    final = plan._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in final or "HashAggregate(keys=[level" in final


def test_scan_reads_only_needed_columns(spark):
    text = L.max_payload_length(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in text


def test_by_interval_sums_to_mode1(spark):
    d = tables_dir("odd")
    per = L.level_distribution_by_interval(spark, d).groupBy("level").agg(F.sum("n").alias("n"))
    mode1 = L.level_distribution(spark, d).where("n > 0")
    assert rows_of_spark(per.select("level", F.col("n").cast("long"))) == rows_of_spark(mode1)


def test_ranked_and_shifted_totals_agree(spark):
    d = tables_dir("odd")
    a = L.rank_error_intervals(spark, d).agg(F.sum("n")).collect()[0][0]
    b = L.errors_per_interval(spark, d).agg(F.sum("n")).collect()[0][0]
    assert a == b


def test_results_do_not_depend_on_partitioning(spark):
    d = tables_dir("sf0.01")
    lines = spark.read.parquet(f"{d}/log_lines.parquet")
    for n in (1, 7):
        logs = with_fields(lines.repartition(n))
        assert rows_of_spark(R.level_distribution(logs, SHIPPED)) == rows_of_spark(L.level_distribution(spark, d))
        assert rows_of_spark(R.level_token_counts(lines.repartition(n))) == rows_of_spark(L.level_token_counts(spark, d))


def test_strict_mode_fails_on_unreadable_lines(spark, tmp_path):
    d = tables_dir("odd")
    with pytest.raises(Exception):
        M.run_mode(spark, d, 1, SHIPPED, str(tmp_path / "m1"), on_malformed="fail")
    got = M.run_mode(spark, d, 3, SHIPPED, str(tmp_path / "m3"), on_malformed="fail")
    assert rows_of_spark(got) == rows_of_spark(L.level_token_counts(spark, d))


def _shuffles(node) -> list[tuple[str, str]]:
    """Partitioning and columns of every shuffle in a physical plan."""
    here = [(node.outputPartitioning().toString(), node.output().toString())] if node.nodeName() == "Exchange" else []
    children = node.children()
    return here + [x for i in range(children.size()) for x in _shuffles(children.apply(i))]


def test_a_huge_file_is_never_shuffled_to_one_task(spark):
    """With broadcasts off, no shuffle deals out lines by their file alone."""
    from loglens.plans import files as FJ
    from loglens.plans import requests as RQ

    d = tables_dir("sf0.001")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        requests, configs, files, lines = RQ._tables(spark, d)
        statuses = RQ.request_statuses(requests, configs, files, lines)
        for job in (FJ.error_intervals_from_first_entry(spark, d), statuses, RQ.request_report_rows(statuses.checkpoint(), files, lines)):
            found = _shuffles(job._jdf.queryExecution().executedPlan())
            assert found and not [x for x in found if x[0].count("#") == 1 and "file_id" in x[0] and "line_id" in x[1]]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
