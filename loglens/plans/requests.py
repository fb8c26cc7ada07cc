"""The report request runner.

Requests are typed on a command line: a mode, a parameter set, an input path
(a file, or a folder followed by ``/*``) and an output folder.  The runner
settles every request's status in one set-based pass, computes the reports
of all runnable requests in one pass over their input lines, and writes each
request's report to its own folder.

Status, in order of precedence: ``unknown_mode`` unless the mode is exactly
1-4; ``bad_config`` if the resolved parameter set is invalid; then, in
submission order per output folder, ``output_exists`` once an earlier request
with that folder ran; ``no_input`` if no catalogued file matches; else
``ran``.  A NULL or unknown config id gets all defaults.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.multi import aggregate_tagged, tagged_rows
from loglens.operators.ordered import on_files
from loglens.operators.parse import with_fields
from loglens.plans.configs import resolve_configs, warn_replaced
from loglens.params import CODE_DEFAULTS
from loglens.session import fresh_path
from loglens.operators.filters import matches
from loglens.sources.reports import csv_options
from loglens.sources.tables import read_table, saved

MODES = ("1", "2", "3", "4")
JOIN_BYTES = 4 << 20  # of a file that meet its parameter sets in one task
MARKED_AT_ONCE = 32


def _parent(path_col):
    """Folder part of a path including the final ``/``."""
    return F.regexp_extract(path_col, r"^(.*/)[^/]*$", 1)


def named_files(files: DataFrame) -> DataFrame:
    """``(input_path, file_id)``: the inputs that name a file, its own path and its folder's ``/*``.

    At most two rows per file, so requests find their files by an equi-join.
    """
    parent = _parent(F.col("path"))
    inputs = F.array("path", F.when(parent != "", F.concat(parent, F.lit("*"))))
    return files.select(F.explode(inputs).alias("input_path"), "file_id").distinct()


def lines_per_file(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Distinct lines of each file in ``wanted``, counted by byte range first: copies share their offset."""
    rows = on_files(lines.select("line_id", "file_id", "byte_offset"), wanted)
    ranges = rows.groupBy("file_id", "chunk").agg(F.count_distinct("line_id").alias("lines"))
    return ranges.groupBy("file_id").agg(F.sum("lines").alias("lines"))


def resolved_requests(requests: DataFrame, configs: DataFrame) -> DataFrame:
    """Each request with its resolved parameters (defaults for unknown ids)."""
    d = CODE_DEFAULTS
    r = resolve_configs(configs).drop("replaced")
    j = requests.join(r, "config_id", "left")
    known = F.col("valid").isNotNull()
    return j.select(
        *requests.columns,
        F.when(known, F.col("pattern")).otherwise(F.lit(d.pattern)).alias("pattern"),
        F.when(known, F.col("interval_minutes")).otherwise(F.lit(d.minutes)).alias("interval_minutes"),
        F.when(known, F.col("start_ms")).otherwise(F.lit(d.start_ms)).alias("start_ms"),
        F.when(known, F.col("end_ms")).otherwise(F.lit(d.end_ms)).alias("end_ms"),
        F.when(known, F.col("num_reducers")).otherwise(F.lit(d.num_files)).alias("num_reducers"),
        F.coalesce(F.col("valid"), F.lit(True)).alias("valid"),
    )


def request_statuses(requests: DataFrame, configs: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """``request_id, status, files, lines_in`` plus the resolved parameters."""
    req = resolved_requests(requests, configs)
    named = named_files(files).join(requests.select("input_path").distinct(), "input_path")
    wanted = named.select("file_id").distinct()
    per_input = (
        named.join(lines_per_file(lines, wanted), "file_id", "left")
        .groupBy("input_path")
        .agg(F.count("file_id").alias("files"), F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines_in"))
    )
    req = req.join(per_input, "input_path", "left")
    mode_ok = F.col("mode").isNotNull() & F.col("mode").isin(*MODES)
    candidate = mode_ok & F.col("valid")
    has_input = F.coalesce(F.col("files"), F.lit(0)) > 0
    order = F.struct("requested_at", "request_id")
    w = Window.partitionBy("output_path")
    first_ran = F.min(F.when(candidate & has_input, order)).over(w)
    status = (
        F.when(~mode_ok, F.lit("unknown_mode"))
        .when(~F.col("valid"), F.lit("bad_config"))
        .when(first_ran.isNotNull() & (order > first_ran), F.lit("output_exists"))
        .when(~has_input, F.lit("no_input"))
        .otherwise(F.lit("ran"))
    )
    out = req.withColumn("status", status)
    ran = F.col("status") == "ran"
    return out.select(
        "request_id",
        "status",
        F.when(ran, F.col("files")).cast("long").alias("files"),
        F.when(ran, F.col("lines_in")).cast("long").alias("lines_in"),
        "mode",
        "input_path",
        "output_path",
        "requested_at",
        "pattern",
        "interval_minutes",
        "start_ms",
        "end_ms",
        "num_reducers",
    )


def _settings() -> Column:
    """The parameters a request's mode uses; the others get one fixed value."""
    mode = F.col("mode")
    return F.struct(
        "mode",
        F.when(mode != "3", F.col("pattern")).otherwise(F.lit("")).alias("pattern"),
        F.when(mode.isin("1", "2"), F.col("start_ms")).otherwise(F.lit(0)).alias("start_ms"),
        F.when(mode == "1", F.col("end_ms")).otherwise(F.lit(0)).alias("end_ms"),
        F.when(mode == "2", F.col("interval_minutes")).otherwise(F.lit(1)).alias("minutes"),
    )


def request_report_rows(statuses: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """``request_id, report, key, value`` for every ran request.

    Requests share their work: each file is reported once per distinct mode and
    parameters that any request wants of it, those small rows are summed (mode
    4: their maximum taken) per input, and requests pick up their input's rows.
    A line meets only the parameters whose pattern it carries; mode 1's levels
    without a match are added per file.
    """
    ran = statuses.where(F.col("status") == "ran").select("request_id", "input_path", _settings().alias("job"))
    # Patterns come from the hand-typed parameter sets, so they are few: each
    # line is tested once per distinct pattern with a literal, compiled once per task.
    patterns = sorted(r["pattern"] for r in ran.select("job.pattern").distinct().collect()) or [""]
    number = F.create_map(*[x for i, p in enumerate(patterns) for x in (F.lit(p), F.lit(i + 1))])
    ran = ran.withColumn("job", F.col("job").withField("pattern", number[F.col("job.pattern")]))
    wanted = named_files(files).join(ran.select("input_path", "job").distinct(), "input_path")
    jobs = wanted.groupBy("file_id").agg(F.collect_set("job").alias("jobs"))  # a few parameter sets
    once = on_files(lines.select("line_id", "file_id", "byte_offset", "line"), jobs.select("file_id")).drop("chunk").distinct()
    once = saved(once, "requested-lines")
    logs = with_fields(on_files(once, jobs, JOIN_BYTES)).withColumn("hits", F.array(*[matches(p) for p in patterns]))
    concerns = F.filter("jobs", lambda job: (job["mode"] == "3") | F.element_at("hits", job["pattern"]))
    width = F.col("job.minutes") * 60_000
    rows = tagged_rows(
        logs.withColumn("job", F.explode(concerns)),
        F.col("job.pattern"),
        F.col("job.start_ms"),
        F.col("job.end_ms"),
        width,
        want=tuple(F.col("job.mode") == m for m in MODES),
        group=("file_id", "job"),
        hit=F.lit(True),
    )
    counted = aggregate_tagged(rows, width, ("file_id", "job"), copies=False)
    levels = with_fields(once).where("time_ms is not null and level is not null").select("file_id", F.col("level").alias("key")).distinct()
    unmatched = levels.join(wanted.where("job.mode = '1'").select("file_id", "job").distinct(), "file_id")
    unmatched = unmatched.select("file_id", "job", F.lit("mode1").alias("report"), "key", F.lit(0).cast("long").alias("value"))
    value = F.when(F.col("report") == "mode4", F.max("value")).otherwise(F.sum("value"))
    per_input = (
        wanted.join(counted.unionByName(unmatched), ["file_id", "job"])
        .groupBy("input_path", "job", "report", "key")
        .agg(value.alias("value"))
    )
    return ran.join(per_input, ["input_path", "job"]).select("request_id", "report", "key", "value")


def _tables(spark, tables_dir):
    return tuple(read_table(spark, tables_dir, n) for n in ("job_requests", "analysis_configs", "log_files", "log_lines"))


def write_request_folders(statuses: DataFrame, root: str, mode: str = "append") -> None:
    """Where each ran request's report lives: its requested ``output_path``
    next to the folder written for it below ``root``."""
    ran = statuses.where(F.col("status") == "ran")
    ran.select(
        "request_id", "output_path", F.concat(F.lit(f"{root}/request_id="), F.col("request_id").cast("string")).alias("folder")
    ).write.mode(mode).parquet(f"{root}/_folders")


def write_request_reports(statuses: DataFrame, rows: DataFrame, root: str) -> None:
    """One folder per ran request below ``root``: ``request_id=<id>``, headerless,
    tab-separated for modes 1 and 4 and comma-separated for 2 and 3.

    A folder holds ``num_reducers`` files.  One without rows has a blank line,
    which reads back as no rows.
    """
    ran = statuses.where(F.col("status") == "ran").select("request_id", F.col("num_reducers").cast("long").alias("n"))
    most = ran.agg(F.max("n")).first()[0] or 1
    tasks = max(most, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # A task writes one file per folder, so a folder's files go to different tasks.
    task = F.pmod(F.pmod(F.xxhash64("request_id"), F.lit(tasks)) + F.col("file_no"), F.lit(tasks)).cast("int")
    tabs, commas = (F.to_csv(F.struct("key", "value"), csv_options(separator)) for separator in ("\t", ","))
    text = F.when(F.col("report").isin("mode1", "mode4"), tabs).otherwise(commas)
    by_length = F.when(F.col("report") == "mode3", F.octet_length("key")).otherwise(F.lit(0))
    placed = rows.join(ran, "request_id").select(
        "request_id", F.pmod(F.xxhash64("key"), F.col("n")).alias("file_no"), by_length.alias("size"), "key", text.alias("value")
    )
    numbers = ran.select("request_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("file_no"))
    all_files = numbers.join(placed, ["request_id", "file_no"], "left").repartitionById(tasks, task)
    all_files = all_files.sortWithinPartitions("request_id", "size", F.col("key").cast("binary"))
    # Tasks move their finished files into place themselves: one by one on the driver it takes longer
    # than writing them.  A folder counts only once it is marked complete.
    writer = all_files.select("request_id", F.coalesce("value", F.lit("")).alias("value")).write.mode("append")
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("request_id").text(root)


def mark_complete(spark: SparkSession, root: str) -> None:
    """Leave a ``_SUCCESS`` file in every request's folder below ``root``, once all reports are written."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    folders = (row["folder"] for row in spark.read.parquet(f"{root}/_folders").select("folder").toLocalIterator())
    with ThreadPoolExecutor(MARKED_AT_ONCE) as pool:
        for some in iter(lambda: list(islice(folders, 100 * MARKED_AT_ONCE)), []):
            list(pool.map(lambda folder: files.create(path(f"{folder}/_SUCCESS"), False).close(), some))


def written_reports(spark: SparkSession, root: str) -> DataFrame:
    """``request_id, report_files, report_rows`` of the folders below ``root``, from the files themselves."""
    number = F.col("request_id").cast("long").alias("request_id")
    names = spark.read.format("binaryFile").load(root).select(number, "path")  # lists the files without reading them
    rows = spark.read.option("lineSep", "\n").text(root).where("value != ''")
    files = names.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("report_files"))
    rows = rows.groupBy(number).agg(F.count(F.lit(1)).alias("report_rows"))
    return files.join(rows, "request_id", "left").fillna(0, ["report_rows"])


def _run_requests(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Settle and run all requests below ``out``, which must be new; their statuses and report rows."""
    requests, configs, files, lines = _tables(spark, tables_dir)
    warn_replaced(resolve_configs(configs))
    statuses = request_statuses(requests, configs, files, lines).checkpoint(eager=True)
    root = f"{out}/reports"
    write_request_folders(statuses, root, "errorifexists")  # first: refuses a folder in use
    rows = request_report_rows(statuses, files, lines).checkpoint(eager=True)
    write_request_reports(statuses, rows, root)
    mark_complete(spark, root)
    return statuses, rows


def requested_job_runs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run every request and write its report; returns one status row per request."""
    statuses, _ = _run_requests(spark, tables_dir, out or fresh_path(spark, "requests"))
    return statuses.select("request_id", "status", "files", "lines_in")


def request_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run every request and write its report; returns the rows written."""
    return _run_requests(spark, tables_dir, out or fresh_path(spark, "requests"))[1].select("request_id", "key", "value")


def request_report_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run every request and confirm from the written folders how many files and rows each report has."""
    out = out or fresh_path(spark, "requests")
    _run_requests(spark, tables_dir, out)
    return written_reports(spark, f"{out}/reports")


def _read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(f"{root}/manifest")
    except AnalysisException:
        return None


def run_requests(spark: SparkSession, tables_dir: str, root: str, stop_after_batches: int | None = None) -> DataFrame:
    """Run requests in submission-day batches, recording each finished batch.

    A batch's reports go to a folder of their own attempt; only after they
    are written is the batch appended to ``<root>/manifest``.  On a rerun with
    the same ``root`` the manifest's requests are skipped, so a request that
    finished is never run twice and keeps its status, and the reports of an
    attempt that never reached the manifest are ignored.  Returns every
    request's status: from the manifest for finished runs, ``pending`` for
    runnable requests not yet finished.
    """
    requests, configs, files, lines = _tables(spark, tables_dir)
    statuses = request_statuses(requests, configs, files, lines).checkpoint(eager=True)
    manifest = _read_manifest(spark, root)
    todo = statuses.where(F.col("status") == "ran")
    if manifest is not None:
        todo = todo.join(manifest.select("request_id"), "request_id", "left_anti")
    todo = todo.withColumn("batch_day", F.to_date("requested_at"))
    days = [r["batch_day"] for r in todo.select("batch_day").distinct().orderBy("batch_day").collect()][:stop_after_batches]
    if days:
        now = todo.where(F.col("batch_day") <= F.lit(days[-1]))
        rows = request_report_rows(now, files, lines).checkpoint(eager=True)  # for all batches at once
    for day in days:
        batch = todo.where(F.col("batch_day") == F.lit(day)).drop("batch_day")
        attempt = uuid.uuid4().hex
        write_request_reports(batch, rows.join(batch, "request_id", "left_semi"), f"{root}/reports/attempt={attempt}")
        write_request_folders(batch, f"{root}/reports/attempt={attempt}")
        batch.select("request_id", "status", "files", "lines_in", F.lit(attempt).alias("attempt")).write.mode(
            "append"
        ).parquet(f"{root}/manifest")
    manifest = _read_manifest(spark, root)
    others = statuses.where(F.col("status") != "ran").select("request_id", "status", "files", "lines_in")
    if manifest is None:
        finished = spark.createDataFrame([], "request_id bigint, status string, files bigint, lines_in bigint")
    else:
        finished = manifest.select("request_id", "status", "files", "lines_in")
    pending = (
        statuses.where(F.col("status") == "ran")
        .join(finished.select("request_id"), "request_id", "left_anti")
        .select("request_id", F.lit("pending").alias("status"), F.lit(None).cast("long").alias("files"), F.lit(None).cast("long").alias("lines_in"))
    )
    return others.unionByName(finished).unionByName(pending)


def restart_requested_runs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stop the runner after its first batch, then restart it to the end."""
    root = root or fresh_path(spark, "runner")
    run_requests(spark, tables_dir, root, stop_after_batches=1)
    return run_requests(spark, tables_dir, root)
