"""Phrase search in all log lines through a written word index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.search import find_phrases, write_word_index
from loglens.session import fresh_path
from loglens.sources.tables import read_table

PHRASES = ("Caused by:", "ERROR while reading segment", "[main] ERROR", "session timeout", "retry backoff")


def line_search_index(
    spark: SparkSession, tables_dir: str, phrases: Sequence[str] = PHRASES, out: str | None = None
) -> DataFrame:
    """Index every word of the lines below ``out``, then answer the searches from the index alone.

    Later searches need only ``find_phrases(spark.read.parquet(out), phrases)``.
    """
    path = out or fresh_path(spark, "word-index")
    write_word_index(read_table(spark, tables_dir, "log_lines"), path)
    return find_phrases(spark.read.parquet(path), phrases)


# The same search through every line.
LINE_SEARCH_SQL = f"""WITH w AS (
  SELECT DISTINCT line_id, regexp_split_to_array(trim(regexp_replace(line, ' +', ' ', 'g'), ' '), ' ') AS words FROM log_lines
), q AS (
  SELECT phrase, string_split(phrase, ' ') AS sought FROM (SELECT unnest({list(PHRASES)!r}) AS phrase)
), p AS (
  SELECT phrase, sought, line_id, words, unnest(range(1, len(words) - len(sought) + 2)) AS position FROM w, q
)
SELECT phrase, line_id, position::INTEGER AS position FROM p WHERE words[position:position + len(sought) - 1] = sought"""
