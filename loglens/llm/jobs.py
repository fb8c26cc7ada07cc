"""Corpus jobs over a folder of tables, each ``(spark, tables) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import languages, token_files
from loglens.llm.common import documents, stored
from loglens.llm.decontamination import contamination
from loglens.llm.exact_dedup import exact_duplicates
from loglens.llm.licenses import license_scan
from loglens.llm.line_dedup import drop_repeated_lines
from loglens.llm.near_dedup import near_duplicates
from loglens.llm.packing import pack_documents
from loglens.llm.sharding import read_shards, write_shards
from loglens.llm.substring_dedup import drop_repeated_passages
from loglens.llm.token_alignment import align_tokenizers, score_links
from loglens.llm.url_filter import judge_urls
from loglens.session import fresh_path


def find_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies, white space aside, and which copy stays."""
    return exact_duplicates(documents(spark, tables))


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan(documents(spark, tables))


def remove_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without line runs that stood earlier in the corpus, as a digest of the text left."""
    left = drop_repeated_lines(documents(spark, tables))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents in shards, none over its byte limit, and list what each file folder holds."""
    path = fresh_path(spark, "shards")
    write_shards(documents(spark, tables), path)
    return read_shards(spark, path)


def find_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(documents(spark, tables), spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet"))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, tables)
    model = languages.fit(docs.filter(~languages.held_out("doc_id")))
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", languages.held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences, as a digest of each piece's ids."""
    return pack_documents(documents(spark, tables)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without passages of an earlier one, as a digest of the words left."""
    left = drop_repeated_passages(documents(spark, tables))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def write_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all token ids in the coded format and describe each document as read back."""
    path = fresh_path(spark, "token-ids")
    token_files.write_ids(stored(token_files.tokenize(documents(spark, tables)), "tokens"), path)
    return token_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with nearly the same word shingles, and which one stays."""
    return near_duplicates(documents(spark, tables))


def compare_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, as a digest of the groups."""
    aligned = align_tokenizers(documents(spark, tables))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-alignment")
    return score_links(kept).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def filter_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the words in it."""
    return judge_urls(spark.read.parquet(f"{tables.rstrip('/')}/pages.parquet"))
