"""The upserted daily table equals a one-shot count; rerunning a batch changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens.plans import files as FJ
from loglens.plans import upsert as U
from tests.conftest import rows_of_spark, tables_dir


def test_upsert_equals_one_shot_and_is_idempotent(spark, tmp_path):
    d = tables_dir("odd")
    root = str(tmp_path / "store")
    got = rows_of_spark(U.upsert_daily_level_counts(spark, d, root))
    assert got == rows_of_spark(FJ.dated_level_counts_per_day(spark, d))
    lines = spark.read.parquet(f"{d}/log_lines.parquet")
    day = lines.select(F.to_date("shipped_at").alias("d")).agg(F.max("d")).collect()[0][0]
    batch = lines.where(F.to_date("shipped_at") == F.lit(day))
    files = spark.read.parquet(f"{d}/log_files.parquet")
    store = U.DailyStore(spark, root)
    assert U.merge_batch(store, batch, files) is False
    assert rows_of_spark(U.DailyStore(spark, root).snapshot("daily")) == got


def test_a_batch_in_two_parts_counts_copies_once(spark, tmp_path):
    """Made-up lines: the second part repeats a line, brings a late one and one of an undated file."""
    day, next_day = dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 2, 1)
    schema = "line_id long, file_id long, byte_offset long, line string, shipped_at timestamp_ntz"
    first = [(1, 1, 0, "23:00:00.000 [m] INFO  - a", day), (2, 1, 30, "01:00:00.000 [m] ERROR - b", day)]
    second = [first[0], (3, 1, 60, "02:00:00.000 [m] ERROR - c", day), (4, 2, 0, "03:00:00.000 [m] INFO  - d", day)]
    late = [(5, 1, 15, "23:30:00.000 [m] INFO  - e", next_day)]
    files = spark.createDataFrame([(1, dt.date(2026, 3, 1), 1), (2, None, 1)], "file_id long, log_date date, host_id long")
    store = U.DailyStore(spark, str(tmp_path / "store"))
    added = [U.merge_batch(store, spark.createDataFrame(rows, schema), files) for rows in (first, second, second, late, late)]
    assert added == [True, True, False, True, False]
    want = [(dt.date(2026, 3, 1), "INFO", 2), (dt.date(2026, 3, 2), "ERROR", 2)]
    assert rows_of_spark(store.snapshot("daily").select("day", "level", "n")) == want
