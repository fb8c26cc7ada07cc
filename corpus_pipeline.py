"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, tables folder) and works on all documents that the
stage before has kept.  ``run`` writes every stage's result as Parquet below the
session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import languages
from loglens.llm.common import documents, limit_batches, small, stored
from loglens.llm.decontamination import contamination
from loglens.llm.exact_dedup import exact_duplicates
from loglens.llm.near_dedup import near_duplicates
from loglens.llm.packing import pack_documents

LEAST_SCORE = 0.5
SIMILAR_PERCENT = 80  # of two documents' shingles together, the share that makes them near copies


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``dropped``; only a list of checked size is broadcast."""
    gone = small(stored(dropped.select(F.col("doc_id").alias("_gone")).distinct(), "dropped"))
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter or whose language stays doubtful."""
    limit_batches(spark)
    model = languages.fit(docs.filter(~languages.held_out("doc_id")))
    rest = F.struct(*(docs[c] for c in docs.columns if c != "text"))
    judged = languages.identify(docs.select(rest.alias("_rest"), "text"), model)
    sure = judged.filter((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return sure.select("_rest.*", "text").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents equal but for white space, keep the one with the smallest id."""
    return _without(docs, exact_duplicates(docs).filter("not kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return _without(docs, near_duplicates(docs, SIMILAR_PERCENT).filter("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    items = spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet")
    return _without(docs, contamination(docs, items).filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place the tokens of all documents left in training sequences."""
    limit_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
