"""File, host and dating jobs against DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from loglens.plans import files as FJ
from loglens.plans import sql as S
from tests.conftest import duck, rows_of_duck, rows_of_spark, tables_dir

CASES = [
    (FJ.level_distribution_per_host, S.LEVEL_PER_HOST_SQL),
    (FJ.level_distribution_per_cluster, S.LEVEL_PER_CLUSTER_SQL),
    (FJ.level_distribution_per_file, S.LEVEL_PER_FILE_SQL),
    (FJ.host_error_leaderboard, S.HOST_LEADERBOARD_SQL),
    (FJ.input_time_range, S.INPUT_TIME_RANGE_SQL),
    (FJ.error_intervals_from_first_entry, S.ERROR_INTERVALS_FROM_FIRST_SQL),
    (FJ.shipped_line_gaps, S.SHIPPED_LINE_GAPS_SQL),
    (FJ.midnight_rollover_dates, S.MIDNIGHT_ROLLOVER_SQL),
    (FJ.late_shipped_lines, S.LATE_SHIPPED_SQL),
    (FJ.dated_level_counts_per_day, S.DATED_LEVEL_COUNTS_SQL),
    (FJ.dated_error_intervals, S.DATED_ERROR_INTERVALS_SQL),
    (FJ.level_distribution_per_role, S.LEVEL_PER_ROLE_SQL),
    (FJ.lines_after_decommission, S.LINES_AFTER_DECOMMISSION_SQL),
    (FJ.dated_level_distribution, S.DATED_LEVEL_DISTRIBUTION_SQL),
    (FJ.error_bursts_per_file, S.ERROR_BURSTS_SQL),
    (FJ.host_silence_gaps, S.HOST_SILENCE_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    got = rows_of_spark(job(spark, d))
    want = rows_of_duck(duck(d), sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize(
    "job",
    [FJ.midnight_rollover_dates, FJ.shipped_line_gaps, FJ.dated_level_counts_per_day, FJ.error_bursts_per_file],
    ids=lambda j: j.__name__,
)
def test_small_chunks_give_same_result(spark, job):
    """Cutting files into many tiny chunks must not change the file-order scans."""
    d = tables_dir("sf0.001")
    assert rows_of_spark(job(spark, d, chunk_bytes=4096)) == rows_of_spark(job(spark, d))


@pytest.mark.parametrize("chunk", [64, 200, 1 << 30])
def test_runs_stitch_across_chunks(spark, chunk):
    from loglens.operators.ordered import runs_in_file_order

    flags = [1, 1, 0, 1, 1, 1, 1, 1, 0, 0, 1, 1, 1, 0, 1]
    rows = [(i, 7, i * 50, bool(f)) for i, f in enumerate(flags)]
    rows.append((3, 7, 150, True))  # a redelivered copy
    df = spark.createDataFrame(rows, "line_id long, file_id long, byte_offset long, e boolean")
    got = sorted((r["start_offset"], r["end_offset"], r["lines"]) for r in runs_in_file_order(df, "e", chunk).collect())
    assert got == [(0, 50, 2), (150, 350, 5), (500, 600, 3), (700, 700, 1)]
