"""Jobs that relate lines to their files, hosts and clusters, or to file order.

Lines are first reduced to small per-file aggregates (distinct ids per file
and level, say) and only those meet the file catalogue and the host table:
a line belongs to exactly one file, so sums over files are exact, and the
joins stay small whatever the skew between files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.clock import interval_label, shifted_start
from loglens.operators.dating import dated_lines, interval_floor, late_lines
from loglens.operators.filters import in_window, is_level, matches
from loglens.operators.ordered import DEFAULT_CHUNK_BYTES, file_gaps, files_to_reship, on_files
from loglens.operators.reports import count_lines
from loglens.plans.lines import fields, log_lines
from loglens.params import SHIPPED, ReportParams
from loglens.session import fresh_path
from loglens.sources.tables import read_table


def _files(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "log_files")


def level_lines_per_file(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("level").isNotNull()).groupBy("file_id", "level").agg(count_lines("line_id").alias("n"))


def level_distribution_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_file = level_lines_per_file(fields(spark, tables_dir))
    hosts = _files(spark, tables_dir).select("file_id", "host_id")
    return per_file.join(hosts, "file_id").groupBy("host_id", "level").agg(F.sum("n").cast("long").alias("n"))


def level_distribution_per_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_file = level_lines_per_file(fields(spark, tables_dir))
    files = _files(spark, tables_dir).select("file_id", "host_id")
    hosts = read_table(spark, tables_dir, "hosts").select("host_id", "cluster")
    joined = per_file.join(files, "file_id").join(hosts, "host_id")
    return joined.groupBy("cluster", "level").agg(F.sum("n").cast("long").alias("n"))


def level_distribution_per_file(spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED) -> DataFrame:
    """Mode 1 per file: levels present among a file's timed lines, 0 included."""
    logs = fields(spark, tables_dir).where(F.col("time_ms").isNotNull() & F.col("level").isNotNull())
    hit = in_window(params.start_ms, params.end_ms) & matches(params.pattern)
    return logs.groupBy("file_id", "level").agg(count_lines("line_id", hit).alias("n"))


def host_error_leaderboard(spark: SparkSession, tables_dir: str, pattern: str = SHIPPED.pattern) -> DataFrame:
    """Hosts ranked by matching ERROR lines, ties to the lower host id."""
    rows = fields(spark, tables_dir).where(is_level("ERROR") & matches(pattern))
    per_file = rows.groupBy("file_id").agg(count_lines("line_id").alias("n"))
    per_host = (
        per_file.join(_files(spark, tables_dir).select("file_id", "host_id"), "file_id")
        .groupBy("host_id")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    w = Window.orderBy(F.desc("n"), F.asc("host_id"))
    return per_host.select(F.row_number().over(w).cast("long").alias("rank"), "host_id", "n")


def first_entries(logs: DataFrame) -> DataFrame:
    """Per file: time of the first and last timed lines in byte order, and all
    distinct lines.  ``min_by``/``max_by`` are decomposable, so this is one
    partial-then-final aggregation."""
    order = F.when(F.col("time_ms").isNotNull(), F.struct("byte_offset", "line_id"))
    return logs.groupBy("file_id").agg(
        F.min_by("time_ms", order).alias("first_ms"),
        F.max_by("time_ms", order).alias("last_ms"),
        F.count_distinct("line_id").alias("lines"),
    )


def input_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_entries(fields(spark, tables_dir)).where(F.col("first_ms").isNotNull())


def error_intervals_from_first_entry(
    spark: SparkSession, tables_dir: str, minutes: int = 5, pattern: str = SHIPPED.pattern
) -> DataFrame:
    """Mode 2 per file with the origin at the file's first timed entry."""
    logs = fields(spark, tables_dir)
    order = F.when(F.col("time_ms").isNotNull(), F.struct("byte_offset", "line_id"))
    starts = logs.groupBy("file_id").agg(F.min_by("time_ms", order).alias("s")).where(F.col("s").isNotNull())
    w = minutes * 60_000
    rows = logs.where(is_level("ERROR") & F.col("time_ms").isNotNull() & matches(pattern))
    rows = on_files(rows.select("file_id", "byte_offset", "line_id", "time_ms"), starts)
    counted = rows.groupBy("file_id", shifted_start("time_ms", F.col("s"), w).alias("start_ms")).agg(
        count_lines("line_id").alias("n")
    )
    return counted.select("file_id", interval_label(F.col("start_ms"), w).alias("interval_label"), "n")


def shipped_line_gaps(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Gaps per file; files that have any are also written as a list to re-ship."""
    path = fresh_path(spark, "line-gaps")
    file_gaps(log_lines(spark, tables_dir), chunk_bytes).write.parquet(f"{path}/files")
    gaps = spark.read.parquet(f"{path}/files")
    files_to_reship(gaps).select("file_id").write.parquet(f"{path}/to-reship")
    return gaps


def _dated(spark, tables_dir, extra=(), chunk_bytes: int = DEFAULT_CHUNK_BYTES, pattern: str = SHIPPED.pattern):
    logs = fields(spark, tables_dir).withColumn("hit", matches(pattern))
    return dated_lines(logs, _files(spark, tables_dir), extra, chunk_bytes)


def midnight_rollover_dates(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    return _dated(spark, tables_dir, (), chunk_bytes).select("line_id", "file_id", "event_ts")


def late_shipped_lines(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    dated = _dated(spark, tables_dir, ("shipped_at",), chunk_bytes)
    return late_lines(dated).select("line_id", "file_id", "event_ts", "shipped_at", "delay_us")


def dated_level_counts(dated: DataFrame) -> DataFrame:
    return (
        dated.where(F.col("level").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"), "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dated_level_counts_per_day(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    return dated_level_counts(_dated(spark, tables_dir, ("level",), chunk_bytes))


def dated_error_intervals(
    spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Matching ERROR lines per dated interval: days no longer fold onto one clock."""
    dated = _dated(spark, tables_dir, ("level", "hit"), chunk_bytes, params.pattern)
    rows = dated.where(is_level("ERROR") & F.col("hit"))
    start = interval_floor("event_ts", "time_ms", params.start_ms, params.width_ms)
    return rows.groupBy(start.alias("interval_start")).agg(F.count(F.lit(1)).alias("n"))


def level_distribution_per_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per level for each host role; hosts without a role form their own group."""
    per_file = level_lines_per_file(fields(spark, tables_dir))
    files = _files(spark, tables_dir).select("file_id", "host_id")
    hosts = read_table(spark, tables_dir, "hosts").select("host_id", "role")
    joined = per_file.join(files, "file_id").join(hosts, "host_id")
    return joined.groupBy("role", "level").agg(F.sum("n").cast("long").alias("n"))


def lines_after_decommission(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Per decommissioned host: its dated lines, those written after it was
    decommissioned, and the time of its last line."""
    hosts = read_table(spark, tables_dir, "hosts").select("host_id", "decommissioned_at")
    files = _files(spark, tables_dir).join(hosts.where(F.col("decommissioned_at").isNotNull()), "host_id")
    logs = fields(spark, tables_dir)
    dated = dated_lines(logs, files, (), chunk_bytes, file_cols=("host_id", "decommissioned_at"))
    return dated.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("event_ts") > F.col("decommissioned_at")).alias("after"),
        F.max("event_ts").alias("last_event_ts"),
    )


def dated_level_distribution(
    spark: SparkSession, tables_dir: str, params: ReportParams = SHIPPED, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Mode 1 per calendar day of the dated lines: per day and level present,
    lines matching inside the window (0 included)."""
    dated = _dated(spark, tables_dir, ("level", "hit"), chunk_bytes, params.pattern)
    hit = in_window(params.start_ms, params.end_ms) & F.col("hit")
    return (
        dated.where(F.col("level").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"), "level")
        .agg(F.count_if(hit).alias("n"))
    )


def error_bursts_per_file(
    spark: SparkSession, tables_dir: str, min_lines: int = 2, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Runs of at least ``min_lines`` consecutive ERROR lines in a file's byte
    order: where a file's errors come in bursts rather than alone."""
    from loglens.operators.ordered import runs_in_file_order

    logs = fields(spark, tables_dir).withColumn("is_error", F.coalesce(is_level("ERROR"), F.lit(False)))
    runs = runs_in_file_order(logs.select("line_id", "file_id", "byte_offset", "is_error"), "is_error", chunk_bytes)
    return runs.where(F.col("lines") >= min_lines)


def host_silence_gaps(
    spark: SparkSession, tables_dir: str, min_gap_minutes: int = 60, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Per host, stretches of dated time longer than ``min_gap_minutes`` with no line.

    Lines are first reduced to the first and last event time per host and
    minute (at most one row per minute of the span, however many lines a
    host writes); gaps between consecutive lines inside a minute are shorter
    than a minute, so the window over those rows finds every longer gap
    exactly.  ``gap_start`` is the last line before the silence, ``gap_end``
    the first line after it.
    """
    files = _files(spark, tables_dir)
    dated = dated_lines(fields(spark, tables_dir), files, (), chunk_bytes, file_cols=("host_id",))
    minute = F.date_trunc("minute", F.col("event_ts"))
    per_minute = dated.groupBy("host_id", minute.alias("minute")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    w = Window.partitionBy("host_id").orderBy("minute")
    nxt = per_minute.withColumn("next_ts", F.lead("first_ts").over(w))
    gap = F.timestamp_diff("MILLISECOND", F.col("last_ts"), F.col("next_ts"))
    out = nxt.where(F.col("next_ts").isNotNull() & (gap > F.lit(min_gap_minutes * 60_000)))
    return out.select("host_id", F.col("last_ts").alias("gap_start"), F.col("next_ts").alias("gap_end"), gap.alias("gap_ms"))


def level_share_trend(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Per host, day and level: its share of the host's dated lines, and the change
    against the day before (NULL if the host had no lines then)."""
    dated = dated_lines(fields(spark, tables_dir), _files(spark, tables_dir), ("level",), chunk_bytes, file_cols=("host_id",))
    counts = dated.groupBy("host_id", F.to_date("event_ts").alias("day"), "level").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per host, day and level: saved once for its five uses.
    path = fresh_path(spark, "level-shares")
    total = F.sum("n").over(Window.partitionBy("host_id", "day"))
    counts.withColumn("share", F.col("n") / total).drop("n").write.parquet(path)
    shares = spark.read.parquet(path)

    next_day = F.date_add("day", 1).alias("day")
    days = shares.select("host_id", "day").distinct()
    known = shares.where(F.col("level").isNotNull())
    before = known.select("host_id", next_day, "level", F.col("share").alias("before"))
    had_lines = days.select("host_id", next_day, F.lit(True).alias("had_lines"))
    both = known.join(before, ["host_id", "day", "level"], "full").join(days, ["host_id", "day"])
    share, earlier = F.coalesce("share", F.lit(0.0)), F.coalesce("before", F.lit(0.0))
    return both.join(had_lines, ["host_id", "day"], "left").select(
        "host_id", "day", "level", share.alias("share"), F.when(F.col("had_lines"), share - earlier).alias("change")
    )
