"""Jobs on whole log records and on lines in their surroundings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.traces import EXCEPTION_LINE, FRAME_LINE, stack_signature
from loglens.operators.dating import dated_lines
from loglens.operators.filters import is_level, matches
from loglens.operators.ordered import DEFAULT_CHUNK_BYTES
from loglens.operators.ranges import in_ranges, numbered
from loglens.operators.records import assemble_records, excerpts
from loglens.params import SHIPPED
from loglens.plans.lines import fields, log_lines
from loglens.plans.sql import DATED_LINES_SQL, MIDNIGHT_ROLLOVER_SQL, PARSED_LINES_SQL
from loglens.session import fresh_path
from loglens.sources.tables import read_table, saved


def assemble_log_records(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Stack traces and other lines without a time joined to the line they follow, written as a table."""
    records = assemble_records(log_lines(spark, tables_dir), chunk_bytes)
    return saved(records.select("line_id", "file_id", "lines", "text"), "log-records")


def error_context_lines(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Every matching ERROR line with the five lines before and after it in its file."""
    hit = F.coalesce(is_level("ERROR") & matches(SHIPPED.pattern), F.lit(False))
    return excerpts(fields(spark, tables_dir).withColumn("hit", hit), 5, chunk_bytes)


def dated_records(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Records that start with a dated line, with event_ts and host_id.

    Every timed line starts a record, so the midnights between records are those between lines.
    """
    records = assemble_records(log_lines(spark, tables_dir), chunk_bytes)
    files = read_table(spark, tables_dir, "log_files")
    return dated_lines(records, files, ("text",), chunk_bytes, file_cols=("host_id",))


def merged_cluster_timeline(
    spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES, out: str | None = None
) -> DataFrame:
    """Every cluster's records in order of time, also written as one text log per cluster.

    The log of a cluster is the folder ``cluster=<name>`` below ``out``; its files follow
    each other by name.
    """
    clusters = read_table(spark, tables_dir, "hosts").select("host_id", "cluster")
    records = dated_records(spark, tables_dir, chunk_bytes).select("file_id", "byte_offset", "line_id", "event_ts", "text", "host_id")
    rows = records.join(clusters, "host_id").drop("host_id")
    ranged = in_ranges(rows, "cluster", ("event_ts", "file_id", "byte_offset", "line_id"), "cluster-records")
    timeline = saved(numbered(ranged, "cluster").select("cluster", "position", "line_id", "event_ts", "text"), "cluster-timeline")
    logs = timeline.repartitionByRange("cluster", "position").sortWithinPartitions("cluster", "position").select("cluster", "text")
    logs.write.partitionBy("cluster").text(out or fresh_path(spark, "cluster-logs"))
    return timeline


def exception_groups(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Exceptions with the same types and methods in their stack traces: how often, on how many hosts, since when."""
    records = assemble_records(log_lines(spark, tables_dir), chunk_bytes).withColumn("signature", stack_signature("text"))
    records = saved(records.select("line_id", "file_id", "byte_offset", "time_ms", "signature"), "exceptions")
    files = read_table(spark, tables_dir, "log_files")
    # Records without an exception still tell where midnights lie.
    dated = dated_lines(records, files, ("signature",), chunk_bytes).where("signature is not null")
    found = records.where("signature is not null").join(dated.select("line_id", "event_ts"), "line_id", "left")
    per_file = found.groupBy("signature", "file_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    return (
        per_file.join(files.select("file_id", "host_id"), "file_id", "left")
        .groupBy("signature")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("host_id").alias("hosts"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


# What the jobs return, stated over the tables; tests compare the two.
LOG_RECORDS_SQL = (
    PARSED_LINES_SQL
    + r""", o AS (
  SELECT *, count(time_ms) OVER (PARTITION BY file_id ORDER BY byte_offset, line_id ROWS UNBOUNDED PRECEDING) AS number FROM p
), r AS (
  SELECT first(line_id ORDER BY byte_offset, line_id) AS line_id, file_id, count(*) AS lines,
    first(byte_offset ORDER BY byte_offset, line_id) AS byte_offset, string_agg(line, chr(10) ORDER BY byte_offset, line_id) AS text
  FROM o GROUP BY file_id, number
)
"""
)
ASSEMBLE_RECORDS_SQL = LOG_RECORDS_SQL + "SELECT line_id, file_id, lines, text FROM r"

ERROR_CONTEXT_SQL = (
    PARSED_LINES_SQL
    + r""", o AS (
  SELECT *, coalesce(level = 'ERROR' AND hit, false) AS found, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset, line_id) AS n FROM p
), k AS (
  SELECT * FROM (SELECT *, bool_or(found) OVER (PARTITION BY file_id ORDER BY n ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS kept FROM o) WHERE kept
), g AS (
  SELECT *, n - row_number() OVER (PARTITION BY file_id ORDER BY n) AS stretch FROM k
)
SELECT first_value(line_id) OVER (PARTITION BY file_id, stretch ORDER BY n) AS excerpt_id, line_id, found AS hit, line FROM g"""
)

DATED_RECORDS_SQL = f"({LOG_RECORDS_SQL} SELECT * FROM r) AS r JOIN ({DATED_LINES_SQL} SELECT line_id, event_ts FROM dl) AS t USING (line_id)"
CLUSTER_TIMELINE_SQL = f"""SELECT cluster, row_number() OVER (
    PARTITION BY cluster ORDER BY event_ts, file_id, byte_offset, line_id) AS position, line_id, event_ts, text
FROM {DATED_RECORDS_SQL} JOIN log_files USING (file_id) JOIN hosts USING (host_id)"""

STACK_SIGNATURES_SQL = rf"""{LOG_RECORDS_SQL}, u AS (
  SELECT line_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS n FROM r
), g AS (
  SELECT line_id, n, regexp_extract(line, '{EXCEPTION_LINE}', 1) AS type, regexp_extract(line, '{FRAME_LINE}', 1) AS method FROM u
)
SELECT line_id, string_agg(type || method, ' > ' ORDER BY n) AS signature FROM g
WHERE type || method <> '' GROUP BY line_id HAVING max(type) <> ''"""
EXCEPTION_GROUPS_SQL = f"""SELECT signature, count(*) AS records, count(DISTINCT host_id) AS hosts, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM ({STACK_SIGNATURES_SQL}) AS e JOIN (SELECT DISTINCT line_id, file_id FROM log_lines) USING (line_id)
LEFT JOIN log_files USING (file_id) LEFT JOIN ({MIDNIGHT_ROLLOVER_SQL}) AS t USING (line_id) GROUP BY signature"""
