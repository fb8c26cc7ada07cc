"""Sharding documents by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  All shards
start at the same depth; only those over the byte limit are split on one more
bit, again and again until each fits.  Later documents find their shard from the
directory alone, and a split moves only one shard's documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import id_and_text, small, stored

SHARD_BYTES = 16 << 20
BITS = 128


def _bits(doc_id: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """128 hash bits as text: 64 of the id, then 64 of the content.

    Rows that share an id are told apart by their texts.
    """
    halves = F.xxhash64(doc_id), F.xxhash64(F.lit(1), text)
    return F.concat(*(F.lpad(F.bin(h), 64, "0") for h in halves))


def build_directory(sized: DataFrame, limit: int) -> DataFrame:
    """Shards as (prefix, shard_bytes, shard_rows) from rows of (bits, bytes).

    Every round counts only the documents of shards that are still too large.
    """
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(total / limit))) if total > limit else 0
    done, open_rows = None, sized
    while True:
        counted = stored(
            open_rows.groupBy(F.substring("bits", 1, depth).alias("prefix")).agg(
                F.sum("bytes").alias("shard_bytes"),
                F.count(F.lit(1)).alias("shard_rows"),
                F.min("bits").alias("low"),
                F.max("bits").alias("high"),
            ),
            "shard-sizes",
        )
        splits = (F.col("shard_bytes") > limit) & (F.col("low") != F.col("high"))
        fits = counted.filter(~splits).select("prefix", "shard_bytes", "shard_rows")
        done = fits if done is None else done.unionByName(fits)
        large = counted.filter(splits)
        # Bits that all documents of every large shard share cannot split any of them.
        same = large.agg(
            F.min(
                F.coalesce(
                    F.array_min(
                        F.filter(
                            F.sequence(F.lit(1), F.lit(BITS)),
                            lambda i: F.substring("low", i, F.lit(1)) != F.substring("high", i, F.lit(1)),
                        )
                    ),
                    F.lit(BITS),
                )
            )
        ).first()[0]
        if same is None:
            return done
        open_rows = open_rows.join(
            large.select("prefix"), F.substring("bits", 1, depth) == F.col("prefix"), "left_semi"
        )
        depth = max(depth + 1, same)


def _in_shards(docs: DataFrame, limit: int) -> DataFrame:
    """``docs``, all columns, with ``_bytes`` of text and ``_shard``: prefix, shard_bytes, shard_rows.

    Each row finds its shard by its own hash, so rows without an id or with a repeated one
    stay as they are, and a directory small enough to broadcast leaves the texts unmoved.
    """
    plain = id_and_text(docs)
    sized = stored(plain.select(F.octet_length("text").cast("long").alias("bytes"), _bits().alias("bits")), "document-sizes")
    directory = small(stored(build_directory(sized, limit), "directory"))
    depths = sorted(r[0] for r in directory.select(F.length("prefix")).distinct().collect())  # at most 129 values
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.withColumns({"_bytes": F.octet_length(text).cast("long"), "_bits": _bits(docs["doc_id"], text)})
    found = [F.lit(None).cast("struct<prefix:string,shard_bytes:bigint,shard_rows:bigint>")]
    for depth in depths:
        shard = F.struct("prefix", "shard_bytes", "shard_rows").alias(f"_shard{depth}")
        level = directory.filter(F.length("prefix") == depth).select(F.col("prefix").alias(f"_prefix{depth}"), shard)
        rows = rows.join(level, F.substring("_bits", 1, depth) == F.col(f"_prefix{depth}"), "left")
        found.append(F.col(f"_shard{depth}"))
    return rows.select(*docs.columns, "_bytes", F.coalesce(*found).alias("_shard"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Per input row: doc_id, bytes, shard (its hash prefix), depth, shard_bytes, shard_rows.

    No shard holds more than ``limit`` bytes of text, except one whose rows all
    have the same id and text, or a single longer text.  Null text has 0 bytes.
    """
    return _in_shards(docs.select("doc_id", "text"), limit).select(
        "doc_id",
        F.col("_bytes").alias("bytes"),
        F.col("_shard.prefix").alias("shard"),
        F.length("_shard.prefix").alias("depth"),
        "_shard.shard_bytes",
        "_shard.shard_rows",
    )


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write each shard's rows, all columns, to its own folder ``shard=p<prefix>`` below ``path``.

    The path must be new.  A column named ``shard`` is replaced.  Rows without an id and rows
    that repeat one are written as they are.  An empty table gives an empty folder.
    """
    rows = _in_shards(docs.drop("shard"), limit)
    named = rows.withColumn("shard", F.concat(F.lit("p"), "_shard.prefix")).drop("_bytes", "_shard")
    named.repartition("shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """What the written shards hold, in the columns of ``assign_shards``, counted from the files."""
    rows = spark.read.schema("doc_id long, text string, shard string").parquet(path)
    sized = rows.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        F.expr("substring(shard, 2)").alias("shard"),
    )
    sums = sized.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_rows"))
    return sized.join(sums, "shard").select(
        "doc_id", "bytes", "shard", F.length("shard").alias("depth"), "shard_bytes", "shard_rows"
    )
