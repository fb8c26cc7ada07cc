"""A stored table of lines per day and level, kept current shipment by shipment.

Shipped lines are processed in batches by the date they reached the
collector.  A batch adds the lines not stored before (an anti-join on the
line id, so redelivered copies and reruns add nothing), re-dates only the
files it touched (a late line can shift the rollover count of later lines of
its file), replaces those files' per-file counts, and re-sums them into the
(day, level) table: changed keys are updated, new keys inserted, others
keep their values.

A batch's work grows with its day, not with the history.  Copies of a line are
exact, shipping time included, so only lines stored from the same shipping day
are looked through for them; and lines are stored by their file's date, so
re-dating reads only the dates of touched files.

Storage: new lines are appended as a part folder per batch; per-file and
daily counts are small and written as a fresh snapshot per batch.  A batch
counts only once its row is appended to ``_log``; parts of a batch that
stopped before that are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.dating import dated_lines
from loglens.operators.parse import with_fields
from loglens.session import fresh_path
from loglens.sources.tables import read_table

LINE_COLS = ("line_id", "file_id", "byte_offset", "time_ms", "level")
LINE_SCHEMA = "line_id long, file_id long, byte_offset long, time_ms int, level string, ship_day date, log_date date"


class DailyStore:
    """The stored tables below ``root`` and the log of committed batches."""

    def __init__(self, spark: SparkSession, root: str):
        from pyspark.errors import AnalysisException

        self.spark, self.root = spark, root
        try:
            log = spark.read.parquet(f"{root}/_log").orderBy("seq").collect()
        except AnalysisException:
            log = []
        self.parts = [r["part"] for r in log if r["added"]]
        self.last = log[-1]["part"] if log else None
        self.seq = log[-1]["seq"] if log else 0

    def lines(self, parts: list[str]) -> DataFrame:
        """Stored lines; the schema is given, as a batch without new lines leaves a folder without files."""
        reader = self.spark.read.schema(LINE_SCHEMA).option("basePath", f"{self.root}/lines")
        return reader.parquet(*[f"{self.root}/lines/part={p}" for p in parts]).drop("part")

    def snapshot(self, name: str) -> DataFrame | None:
        return None if self.last is None else self.spark.read.parquet(f"{self.root}/{name}/part={self.last}")

    def commit(self, part: str, added: bool) -> None:
        self.seq += 1
        row = [(self.seq, part, added)]
        self.spark.createDataFrame(row, "seq int, part string, added boolean").write.mode("append").parquet(f"{self.root}/_log")
        if added:
            self.parts.append(part)
            self.last = part


def merge_batch(store: DailyStore, batch: DataFrame, files: DataFrame) -> bool:
    """Merge one batch of shipped lines; returns False when it adds nothing."""
    spark, root = store.spark, store.root
    part = uuid.uuid4().hex
    stored = store.lines(store.parts) if store.parts else None
    # Only dated files can have dated counts; lines of undated files (however
    # large and however often touched) are never stored.
    dates = files.where(F.col("log_date").isNotNull()).select("file_id", "log_date")
    day = F.to_date("shipped_at").alias("ship_day")
    fresh = with_fields(batch).select(*LINE_COLS, day).distinct().join(dates, "file_id")
    if stored is not None:
        days = [r[0] for r in batch.select(day).distinct().collect()]
        fresh = fresh.join(stored.where(F.col("ship_day").isin(days)).select("line_id"), "line_id", "left_anti")
    fresh.write.partitionBy("log_date").parquet(f"{root}/lines/part={part}")
    fresh = store.lines([part])
    touched_dates = [r[0] for r in fresh.select("log_date").distinct().collect()]
    if not touched_dates:
        return False
    touched = fresh.select("file_id").distinct()
    lines = fresh
    if stored is not None:
        earlier = stored.where(F.col("log_date").isin(touched_dates)).join(touched, "file_id", "left_semi")
        lines = earlier.unionByName(fresh)
    redated = dated_lines(lines.drop("log_date"), files, ("level",))
    per_file_new = (
        redated.where(F.col("level").isNotNull())
        .groupBy("file_id", F.to_date("event_ts").alias("day"), "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_file_old = store.snapshot("file_counts")
    per_file = per_file_new
    if per_file_old is not None:
        per_file = per_file_old.join(touched, "file_id", "left_anti").unionByName(per_file_new)
    per_file.write.parquet(f"{root}/file_counts/part={part}")
    per_file = spark.read.parquet(f"{root}/file_counts/part={part}")
    # Only the touched files' counts changed, so re-summing the merged
    # per-file table updates the changed (day, level) keys, inserts new ones
    # and leaves the others as they were.
    daily = per_file.groupBy("day", "level").agg(F.sum("n").cast("long").alias("n"))
    daily.write.parquet(f"{root}/daily/part={part}")
    store.commit(part, True)
    return True


def land_by_shipping_day(lines: DataFrame, root: str) -> DataFrame:
    """Write shipped lines once into folders by shipping day, so each batch
    reads only its own day (partition pruning) instead of the whole table."""
    lines.withColumn("ship_day", F.to_date("shipped_at")).write.mode("errorifexists").partitionBy("ship_day").parquet(root)
    return lines.sparkSession.read.parquet(root)


def upsert_daily_level_counts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Process every shipping day in order and return the stored daily table."""
    st = DailyStore(spark, store or fresh_path(spark, "daily-store"))
    landed = land_by_shipping_day(read_table(spark, tables_dir, "log_lines"), fresh_path(spark, "landing"))
    files = read_table(spark, tables_dir, "log_files")
    days = [r[0] for r in landed.select("ship_day").distinct().orderBy("ship_day").collect()]
    for day in days:
        merge_batch(st, landed.where(F.col("ship_day") == F.lit(day)).drop("ship_day"), files)
    out = st.snapshot("daily")
    if out is None:
        return spark.createDataFrame([], "day date, level string, n bigint")
    return out.select("day", "level", "n")
