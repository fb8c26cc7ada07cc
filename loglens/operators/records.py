"""Whole log records and excerpts, put together from lines across chunk borders.

Both follow the file order of :mod:`loglens.operators.ordered`: lines are worked on
in byte-range chunks of a file, and only a few values per chunk are carried on, so
one huge file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.lines import time_ms_of
from loglens.operators.ordered import DEFAULT_CHUNK_BYTES, chunked, join_chunks
from loglens.sources.tables import saved

BEFORE = (Window.unboundedPreceding, -1)
SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def assemble_records(lines: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Timed lines with the lines that follow them up to the next timed one.

    A file's first line also starts a record.  Columns: line_id and byte_offset of
    the first line, file_id, time_ms (null if the first line has no time), lines, and
    text, the lines joined by line breaks.  Records inside a chunk are put together
    where they lie; only the first and last piece of each chunk move again.
    """
    c = chunked(lines.select("line_id", "file_id", "byte_offset", "line"), chunk_bytes)
    order = Window.partitionBy("file_id", "chunk").orderBy("byte_offset", "line_id")
    number = F.count(time_ms_of("line")).over(order.rowsBetween(*SO_FAR))  # 0: goes on from the chunk before
    line = F.struct("byte_offset", "line_id", "line")
    pieces = c.withColumn("number", number).groupBy("file_id", "chunk", "number").agg(F.sort_array(F.collect_list(line)).alias("all"))
    pieces = pieces.select(
        "file_id", "chunk", "number", F.col("all")[0]["line_id"].alias("line_id"), F.col("all")[0]["byte_offset"].alias("byte_offset"),
        time_ms_of(F.col("all")[0]["line"]).alias("time_ms"), F.size("all").cast("long").alias("lines"), F.array_join("all.line", "\n").alias("text"),
    )
    last = F.max("number").over(Window.partitionBy("file_id", "chunk"))
    pieces = pieces.withColumn("edge", (F.col("number") == 0) | (F.col("number") == last))

    in_file = Window.partitionBy("file_id").orderBy("chunk", "number")
    record = F.count(F.when(F.col("number") > 0, 1)).over(in_file.rowsBetween(*SO_FAR))
    part = F.struct("chunk", "number", "line_id", "byte_offset", "time_ms", "lines", "text")
    edges = pieces.where("edge").select("file_id", record.alias("record"), part.alias("part"))
    joined = edges.groupBy("file_id", "record").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    first = F.col("parts")[0]
    joined = joined.select(
        first["line_id"].alias("line_id"), first["byte_offset"].alias("byte_offset"), "file_id", first["time_ms"].alias("time_ms"),
        F.aggregate("parts.lines", F.lit(0).cast("long"), lambda a, b: a + b).alias("lines"), F.array_join("parts.text", "\n").alias("text"),
    )
    return pieces.where("not edge").select(joined.columns).unionByName(joined)


def excerpts(lines: DataFrame, reach: int = 5, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Lines whose ``hit`` is true with up to ``reach`` lines before and after, in their file.

    Columns: excerpt_id (the first line's id of an unbroken stretch), line_id, hit, line.
    The next hit is looked up in descending order: Spark adds to a frame that begins at the
    first row, but works out one that ends at the last row anew for each row.
    """
    c = chunked(lines.select("line_id", "file_id", "byte_offset", "hit", "line"), chunk_bytes)
    order = Window.partitionBy("file_id", "chunk").orderBy("byte_offset", "line_id")
    c = c.withColumn("row", F.row_number().over(order).cast("long")).withColumn("hit_row", F.when(F.col("hit"), F.col("row")))
    c = c.withColumns({
        "hit_before": F.max("hit_row").over(order.rowsBetween(*BEFORE)),
        "hit_next": F.min("hit_row").over(Window.partitionBy("file_id", "chunk").orderBy(F.desc("row")).rowsBetween(*SO_FAR)),
    })
    chunks = c.groupBy("file_id", "chunk").agg(
        F.count(F.lit(1)).alias("rows"), F.max("hit_row").alias("last_hit"), F.min("hit_row").alias("first_hit")
    )
    in_file = Window.partitionBy("file_id").orderBy("chunk")
    backwards = Window.partitionBy("file_id").orderBy(F.desc("chunk"))
    chunks = chunks.withColumn("base", F.coalesce(F.sum("rows").over(in_file.rowsBetween(*BEFORE)), F.lit(0)))
    chunks = chunks.select(
        F.col("file_id").alias("_file"), F.col("chunk").alias("_chunk"), "base",
        F.max(F.col("base") + F.col("last_hit")).over(in_file.rowsBetween(*BEFORE)).alias("_before"),
        F.min(F.col("base") + F.col("first_hit")).over(backwards.rowsBetween(*BEFORE)).alias("_next"),
    )
    c = join_chunks(c, chunks)
    row = F.col("base") + F.col("row")
    since = row - F.coalesce(F.col("base") + F.col("hit_before"), "_before")  # null: no hit before
    until = F.coalesce(F.col("base") + F.col("hit_next"), "_next") - row
    near = lambda distance, most: F.coalesce(distance <= most, F.lit(False))
    kept = c.where(near(since, reach) | near(until, reach))
    # The line before is also kept if it is near the same hits, or is one.
    starts = (row == 1) | ~(near(since, reach + 1) | near(until, reach - 1))
    kept = kept.select("file_id", "chunk", row.alias("row"), "line_id", "hit", "line", F.when(starts, F.col("line_id")).alias("start"))
    kept = saved(kept, "excerpt-lines")

    order = Window.partitionBy("file_id", "chunk").orderBy("row")
    found = kept.withColumn("here", F.last("start", ignorenulls=True).over(order.rowsBetween(*SO_FAR)))
    chunks = kept.groupBy("file_id", "chunk").agg(F.max_by("start", F.when(F.col("start").isNotNull(), F.col("row"))).alias("last"))
    chunks = chunks.select(
        F.col("file_id").alias("_file"), F.col("chunk").alias("_chunk"),
        F.last("last", ignorenulls=True).over(in_file.rowsBetween(*BEFORE)).alias("earlier"),
    )
    return join_chunks(found, chunks).select(F.coalesce("here", "earlier").alias("excerpt_id"), "line_id", "hit", "line")
