"""Scans in file order that stay parallel inside one huge file.

A file's lines are ordered by ``byte_offset``.  A plain window partitioned by
file would put a whole file in one task, and one file may hold a large share
of all lines.  Instead each file is cut into chunks of ``chunk_bytes`` of
byte range: a window runs inside each (file, chunk), and a per-chunk summary
(one row per chunk, so tiny) carries state across chunk boundaries.  No task
ever holds more than one chunk of lines.

Copies of a redelivered line share file and offset, so they fall in the same
chunk and are dropped right after the one shuffle that forms the chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import trunc_div

DEFAULT_CHUNK_BYTES = 64 << 20
HALF_DAY_MS = 43_200_000


def chunked(lines: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES, key: str = "line_id") -> DataFrame:
    """Distinct lines hash-partitioned by (file_id, chunk).  Copies are exact,
    so the distinct runs inside that partitioning without another shuffle."""
    # Lines always name their file; stating it here (rather than letting a
    # later join infer it for one branch) keeps every consumer of the chunks
    # on one identical, reusable scan and shuffle.
    c = lines.where(F.col("file_id").isNotNull()).withColumn("chunk", trunc_div(F.col("byte_offset"), chunk_bytes))
    return c.repartition("file_id", "chunk").distinct()


def rollover_days(
    timed: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES, key: str = "line_id", per_file: DataFrame | None = None
) -> DataFrame:
    """Add ``k``: midnight rollovers seen in the file up to and including this line.

    ``timed`` holds lines with a non-NULL ``time_ms`` plus ``file_id``,
    ``byte_offset`` and ``key``.  A rollover is a time more than 12 hours below
    the previous timed line of the file.  Columns of ``per_file`` (unique
    ``file_id``) come along with the per-chunk rows; other files' lines go.
    """
    c = chunked(timed, chunk_bytes, key)
    w = Window.partitionBy("file_id", "chunk").orderBy("byte_offset", key)
    prev = F.lag("time_ms").over(w)
    local = c.withColumn("jump", F.when(prev.isNotNull() & (prev - F.col("time_ms") > HALF_DAY_MS), 1).otherwise(0))
    local = local.withColumn("local_k", F.sum("jump").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    order = F.struct("byte_offset", key)
    chunks = local.groupBy("file_id", "chunk").agg(
        F.min_by("time_ms", order).alias("first_time"),
        F.max_by("time_ms", order).alias("last_time"),
        F.sum("jump").alias("jumps"),
    )
    w2 = Window.partitionBy("file_id").orderBy("chunk")
    prev_last = F.lag("last_time").over(w2)
    chunks = chunks.withColumn(
        "edge", F.when(prev_last.isNotNull() & (prev_last - F.col("first_time") > HALF_DAY_MS), 1).otherwise(0)
    )
    before = F.sum(F.col("jumps") + F.col("edge")).over(w2.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select(
        F.col("file_id").alias("_file"), F.col("chunk").alias("_chunk"), (F.coalesce(before, F.lit(0)) + F.col("edge")).alias("base")
    )
    if per_file is not None:
        chunks = chunks.join(per_file.withColumnRenamed("file_id", "_file"), "_file")
    out = join_chunks(local, chunks)
    return out.withColumn("k", (F.col("base") + F.col("local_k")).cast("int")).drop("jump", "local_k", "base")


def join_chunks(lines: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join per-chunk rows (``_file``, ``_chunk``) back to the lines.

    Null-safe keys keep the optimizer from inferring a not-null filter for
    one side only, so both sides keep the same scan-and-shuffle subtree and
    Spark reuses that exchange instead of reading the lines twice.
    """
    cond = (lines["file_id"].eqNullSafe(chunks["_file"])) & (lines["chunk"].eqNullSafe(chunks["_chunk"]))
    return lines.join(chunks, cond).drop("_file", "_chunk")


def on_files(lines: DataFrame, per_file: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Lines of the files in ``per_file`` (unique ``file_id``) with its columns and their ``chunk``.

    If neither side is small enough to broadcast, lines are dealt out by file and byte
    range, so a file that holds a large share of them is not joined in one task.
    """
    lines = lines.withColumn("chunk", trunc_div(F.col("byte_offset"), chunk_bytes))
    chunks = lines.select("file_id", "chunk").distinct().join(per_file, "file_id")
    return lines.join(chunks, ["file_id", "chunk"])


def file_gaps(lines: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES, key: str = "line_id") -> DataFrame:
    """Per file: lines, gaps, missing_bytes and first_offset.

    A gap is a line whose successor does not start at its offset + UTF-8 bytes
    + 1 (the newline); missing_bytes sums the differences.
    """
    c = chunked(lines.select(key, "file_id", "byte_offset", F.octet_length("line").alias("nbytes")), chunk_bytes, key)
    w = Window.partitionBy("file_id", "chunk").orderBy("byte_offset", key)
    end = F.col("byte_offset") + F.col("nbytes") + 1
    nxt = F.lead("byte_offset").over(w)
    local = c.select(
        "file_id",
        "chunk",
        "byte_offset",
        key,
        end.alias("end"),
        F.when(nxt.isNotNull() & (nxt != end), nxt - end).alias("diff"),
    )
    order = F.struct("byte_offset", key)
    chunks = local.groupBy("file_id", "chunk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("diff").alias("gaps"),
        F.coalesce(F.sum("diff"), F.lit(0)).alias("missing"),
        F.min("byte_offset").alias("first_offset"),
        F.max_by("end", order).alias("last_end"),
    )
    w2 = Window.partitionBy("file_id").orderBy("chunk")
    nxt_first = F.lead("first_offset").over(w2)
    chunks = chunks.withColumn("edge_diff", F.when(nxt_first.isNotNull() & (nxt_first != F.col("last_end")), nxt_first - F.col("last_end")))
    return chunks.groupBy("file_id").agg(
        F.sum("lines").cast("long").alias("lines"),
        (F.sum("gaps") + F.count("edge_diff")).cast("long").alias("gaps"),
        (F.sum("missing") + F.coalesce(F.sum("edge_diff"), F.lit(0))).cast("long").alias("missing_bytes"),
        F.min("first_offset").alias("first_offset"),
    )


def runs_in_file_order(lines: DataFrame, flag: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES, key: str = "line_id") -> DataFrame:
    """Maximal runs of consecutive lines (in file byte order) whose ``flag`` is true.

    Returns ``file_id, start_offset, end_offset, lines``.  Runs are found
    inside each chunk; only runs touching a chunk's first or last line (at
    most two per chunk) are stitched across chunks, in a small window per file.
    """
    c = chunked(lines.select(key, "file_id", "byte_offset", flag), chunk_bytes, key)
    w = Window.partitionBy("file_id", "chunk").orderBy("byte_offset", key)
    whole = Window.partitionBy("file_id", "chunk")
    prev = F.lag(flag).over(w)
    c = c.withColumn("starts", F.col(flag) & (prev.isNull() | ~prev))
    c = c.withColumn("run_no", F.sum(F.col("starts").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    c = c.withColumn("rn", F.row_number().over(w)).withColumn("n_in_chunk", F.count(F.lit(1)).over(whole))
    order = F.struct("byte_offset", key)
    local = (
        c.where(F.col(flag))
        .groupBy("file_id", "chunk", "run_no")
        .agg(
            F.min(order)["byte_offset"].alias("start_offset"),
            F.max(order)["byte_offset"].alias("end_offset"),
            F.count(F.lit(1)).alias("lines"),
            F.max((F.col("rn") == 1).cast("int")).alias("at_begin"),
            F.max((F.col("rn") == F.col("n_in_chunk")).cast("int")).alias("at_end"),
        )
    )
    chunks = c.select("file_id", "chunk").distinct()
    chunks = chunks.select(
        F.col("file_id").alias("_file"),
        F.col("chunk").alias("_chunk"),
        F.lag("chunk").over(Window.partitionBy("file_id").orderBy("chunk")).alias("prev_chunk"),
    )
    edge = join_chunks(local.where((F.col("at_begin") == 1) | (F.col("at_end") == 1)), chunks)
    we = Window.partitionBy("file_id").orderBy("chunk", "run_no")
    p = F.lag(F.struct("chunk", "at_end")).over(we)
    joins_prev = (F.col("at_begin") == 1) & p.isNotNull() & (p["at_end"] == 1) & (p["chunk"] == F.col("prev_chunk"))
    edge = edge.withColumn("new", F.when(joins_prev, 0).otherwise(1))
    edge = edge.withColumn("group", F.sum("new").over(we.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stitched = edge.groupBy("file_id", "group").agg(
        F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset"), F.sum("lines").alias("lines")
    )
    inner = local.where((F.col("at_begin") == 0) & (F.col("at_end") == 0))
    cols = ["file_id", "start_offset", "end_offset", "lines"]
    return inner.select(*cols).unionByName(stitched.select(*cols)).withColumn("lines", F.col("lines").cast("long"))


def files_to_reship(gaps: DataFrame) -> DataFrame:
    """Files of a :func:`file_gaps` result whose received lines do not join up."""
    return gaps.where(F.col("gaps") > 0)
