"""A word index of log lines, and phrase search that reads only the index.

The index is a Parquet table with one row per word occurrence, sorted by word, line and
position.  Equal words lie together, so they cost next to nothing and line ids are stored as
small differences; a search skips all row groups and pages without its words.  A word that
stands in most lines spans many files, and no task ever holds its whole list.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.lines import tokens_of

# Version 2 pages store sorted numbers as bit-packed differences, which dictionaries would prevent.
TASK_ROWS = 1_000_000  # word occurrences that one task sorts or joins up
PACKED = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary#line_id": "false"}


def line_words(line: str | Column) -> Column:
    """A line's tokens without the empty ones that repeated spaces leave."""
    return F.filter(tokens_of(line), lambda token: token != "")


def _tasks(rows: int, df: DataFrame) -> int:
    """Enough tasks for ``rows``, so that what one of them holds does not grow with the table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def write_word_index(lines: DataFrame, path: str) -> None:
    """Write word, line_id, position (from 1) for every word of ``lines`` to a new folder.

    Redelivered lines are indexed once: their equal rows meet in the one shuffle that sorts the index.
    """
    found = lines.select("line_id", F.posexplode(line_words("line")).alias("before", "word"))
    rows = found.select("word", "line_id", (F.col("before") + 1).alias("position"))
    order = ("word", "line_id", "position")
    number = lines.agg(F.sum(F.size(line_words("line")))).first()[0] or 0
    rows.repartitionByRange(_tasks(number, lines), *order).distinct().sortWithinPartitions(*order).write.options(**PACKED).parquet(path)


def find_phrases(index: DataFrame, phrases: Iterable[str]) -> DataFrame:
    """Every place where all words of a phrase follow each other: phrase, line_id, position of the first.

    Each occurrence of a searched word votes for the place where the phrase would begin; places
    with a vote of every word are hits.  A phrase without words is found nowhere.
    """
    parts = {phrase: [word for word in phrase.split(" ") if word] for phrase in phrases}
    uses: dict[str, list[Column]] = {}
    for phrase, words in parts.items():
        for at, word in enumerate(words):
            use = F.struct(F.lit(phrase).alias("phrase"), F.lit(at).alias("at"), F.lit(len(words)).alias("words"))
            uses.setdefault(word, []).append(use)
    if not uses:
        return index.select(F.lit("").alias("phrase"), "line_id", "position").where(F.lit(False))
    # Single comparisons, since a long IN list reaches the scan only as a range from its least to its greatest word.
    sought = index.where(reduce(or_, (F.col("word") == word for word in uses)))
    votes = reduce(lambda rest, word: rest.when(F.col("word") == word, F.array(*uses[word])), uses, F)
    # Dealt out by line first: a file of the index holds so many places of a frequent word
    # that a task could not add up their votes where they lie.
    sought = sought.repartition(_tasks(sought.count(), index), "line_id")
    return (
        sought.select("line_id", "position", F.explode(votes).alias("use"))
        .groupBy("use.phrase", "line_id", (F.col("position") - F.col("use.at")).alias("position"))
        .agg(F.count(F.lit(1)).alias("votes"), F.first("use.words").alias("words"))
        .where("votes = words")
        .select("phrase", "line_id", "position")
    )
