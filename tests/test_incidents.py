"""Jobs that compare hosts in time, against SQL and a plain search for change points."""

from __future__ import annotations

import math
from itertools import accumulate

import pytest

from loglens.plans import incidents as I
from tests.conftest import duck, rows_of_duck, rows_of_spark, tables_dir

CASES = [
    (I.host_error_correlation, I.HOST_CORRELATION_SQL),
    (I.concurrent_error_bursts, I.CONCURRENT_BURSTS_SQL),
    (I.trace_matches_across_hosts, I.TRACE_MATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert rows_of_spark(job(spark, d)) == rows_of_duck(duck(d), sql)


def stretches(errors: list[bool]) -> list[tuple[int, int]]:
    """Begin and end of each stretch, splitting until nothing stands out."""
    n, e, best, at = len(errors), sum(errors), 0, 0
    for k, c in enumerate(accumulate(errors[:-1]), 1):
        if abs(n * c - k * e) > best:
            best, at = abs(n * c - k * e), k
    if best <= 1.36 * math.sqrt(n * e * (n - e)):
        return [(0, n)]
    return stretches(errors[:at]) + [(at + a, at + b) for a, b in stretches(errors[at:])]


def made_up_logs(spark, folder: str, hosts: dict[int, list[bool]]) -> None:
    """Made-up lines: one file per host, a line every half minute, matching errors where asked."""
    lines, files = [], []
    for host, errors in hosts.items():
        files.append((host * 10, host, "2026-11-02"))
        for i, error in enumerate(errors):
            clock = f"{i // 120:02d}:{i // 2 % 60:02d}:{i % 2 * 30:02d}.000"
            lines.append((host * 10_000 + i, host * 10, i * 100, f"{clock} [main] {'ERROR' if error else 'INFO'} - ae0ae0ae0ae0ae0"))
    lines += lines[::3]  # redelivered
    spark.createDataFrame(lines, "line_id long, file_id long, byte_offset long, line string").repartition(3).write.parquet(f"{folder}/log_lines.parquet")
    table = spark.createDataFrame(files, "file_id long, host_id long, log_date string")
    table.selectExpr("file_id", "host_id", "cast(log_date as date) as log_date").write.parquet(f"{folder}/log_files.parquet")


def test_planted_change_points(spark, tmp_path):
    every = lambda n, step: [i % step == 0 for i in range(n)]
    hosts = {
        1: every(400, 10) + every(300, 2) + every(500, 10), 2: every(600, 5), 3: [False] * 50, 4: [True] * 50,
        5: [False] * 300 + [True] * 40 + [False] * 300, 6: [True], 7: every(200, 20) + every(200, 3) + every(200, 1) + every(200, 9),
    }
    made_up_logs(spark, str(tmp_path), hosts)
    got = I.error_rate_change_points(spark, str(tmp_path)).orderBy("host_id", "stretch").collect()
    want = []
    for host, errors in hosts.items():
        for number, (a, b) in enumerate(stretches(errors), 1):
            want.append((host, number, a * 30, (b - 1) * 30, b - a, sum(errors[a:b])))
    seconds = lambda t: t.hour * 3600 + t.minute * 60 + t.second
    assert [(r[0], r[1], seconds(r[2]), seconds(r[3]), r[4], r[5]) for r in got] == want
    assert len([r for r in want if r[0] == 1]) == 3 and len([r for r in want if r[0] == 2]) == 1


def test_no_errors_at_all(spark, tmp_path):
    made_up_logs(spark, str(tmp_path), {1: [False] * 5, 2: [False]})
    assert I.host_error_correlation(spark, str(tmp_path)).count() == 0
    assert I.concurrent_error_bursts(spark, str(tmp_path)).count() == 0
    assert I.error_rate_change_points(spark, str(tmp_path)).count() == 2
