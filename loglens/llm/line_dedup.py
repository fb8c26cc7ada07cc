"""Removing repeated runs of lines, found by winnowing over line hashes.

Of every ``run`` consecutive lines the one with the smallest hash is selected,
so two documents that share a run of at least ``run`` lines select the same line
inside it.  Selected lines that occur more than once are extended both ways: all
``run``-line windows over them are compared by content, and those that began
earlier (smaller document id, then line number) mark their lines for deletion.

Shorter runs count as well if they hold many words, or if they are a whole
document; they are few for the size of the text and are compared directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import WHITE_SPACE, bound, id_and_text, stored

RUN_LINES = 3
LONG_WORDS = 50  # a shorter run with so many words is compared too


def _short_runs(lines: DataFrame, run: int, long_words: int) -> DataFrame:
    """Runs of fewer than ``run`` lines that are long or a whole document: doc_id, start, length, a, b."""

    def runs(k: int):
        def one(i):
            part = F.slice("h", i, k)
            n = F.aggregate(F.slice("n", i, k), F.lit(0), lambda x, y: x + y)
            return F.struct(
                (i - 1).alias("start"),
                F.lit(k).alias("length"),
                F.xxhash64(part).alias("a"),
                F.xxhash64(F.lit(k), F.reverse(part)).alias("b"),
                ((n >= long_words) | ((F.size("h") == k) & (n > 0))).alias("counts"),
            )

        return F.when(F.size("h") >= k, F.transform(F.sequence(F.lit(1), F.size("h") - k + 1), one)).otherwise(F.array())

    found = [lines.select("doc_id", F.explode(runs(k)).alias("w")).select("doc_id", "w.*") for k in range(1, run)]
    return reduce(DataFrame.unionByName, found).filter("counts").drop("counts")


def repeated_lines(docs: DataFrame, run: int = RUN_LINES, long_words: int = LONG_WORDS) -> DataFrame:
    """Per document that loses lines: doc_id and ``removed``, its line numbers from 0."""
    hashes = F.transform(F.split("text", "\n"), lambda x: F.xxhash64(F.rtrim(x)))
    n_words = F.transform(F.split("text", "\n"), lambda x: F.size(F.array_remove(F.split(x, WHITE_SPACE), "")))
    every = stored(docs.select("doc_id", hashes.alias("h"), n_words.alias("n")), "line-hashes")
    lines = every.filter(F.size("h") >= run)
    # The last smallest hash of each window; neighbouring windows mostly agree.
    selected = lines.select(
        "doc_id",
        F.explode(
            F.array_distinct(
                F.transform(
                    F.sequence(F.lit(1), F.size("h") - run + 1),
                    lambda i: F.array_max(
                        F.filter(
                            F.sequence(i, i + run - 1),
                            lambda k: F.element_at("h", k.cast("int")) == F.array_min(F.slice("h", i, run)),
                        )
                    ),
                )
            )
        ).alias("at"),
        "h",
    ).select("doc_id", F.element_at("h", F.col("at").cast("int")).alias("line"))
    shared = stored(selected.groupBy("line").count().filter("count > 1").select("line"), "shared-lines")
    # Every window over a shared fingerprint, with two hashes of its content.
    windows = lines.select(
        "doc_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.size("h") - run + 1),
                lambda i: F.struct(
                    F.array_min(F.slice("h", i, run)).alias("line"),
                    F.xxhash64(F.slice("h", i, run)).alias("a"),
                    F.xxhash64(F.lit(run), F.reverse(F.slice("h", i, run))).alias("b"),
                ),
            )
        ).alias("start", "w"),
    ).select("doc_id", "start", "w.*")
    windows = windows.join(shared, "line", "left_semi").select("doc_id", "start", F.lit(run).alias("length"), "a", "b")
    if run > 1:
        windows = windows.unionByName(_short_runs(every, run, long_words))
    windows = stored(windows, "line-windows")
    first = stored(
        windows.groupBy("a", "b")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("a", "b", "first"),
        "first-windows",
    )
    later = windows.join(first, ["a", "b"]).filter(F.struct("doc_id", "start") > F.col("first"))
    return later.groupBy("doc_id").agg(
        F.array_sort(
            F.array_distinct(
                F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
            )
        ).alias("removed")
    )


def drop_repeated_lines(docs: DataFrame, run: int = RUN_LINES, long_words: int = LONG_WORDS) -> DataFrame:
    """Per input row: doc_id, n_lines, n_removed and the text that is left.

    A line is removed if a run of ``run`` lines over it (trailing spaces aside)
    began earlier in the corpus, in an earlier document or further up.  So is a
    shorter run of at least ``long_words`` words, and a document of fewer than
    ``run`` lines that equals an earlier one.  Null text is one empty line.  Rows without an id are passed on whole.
    """
    docs = id_and_text(docs)
    removed = repeated_lines(docs.filter("doc_id is not null"), run, long_words)
    none = F.array().cast("array<int>")
    return (
        docs.join(removed, "doc_id", "left")
        .select("doc_id", F.split("text", "\n").alias("l"), F.coalesce("removed", none).alias("r"))
        .select(
            "doc_id",
            F.size("l").cast("long").alias("n_lines"),
            F.size("r").cast("long").alias("n_removed"),
            F.array_join(
                F.when(F.size("r") == 0, F.col("l")).otherwise(
                    bound(F.col("l"), lambda l: F.transform(
                        F.array_except(F.sequence(F.lit(0), F.size(l) - 1), F.col("r")),
                        lambda i: F.element_at(l, (i + 1).cast("int")),
                    ))
                ),
                "\n",
            ).alias("text"),
        )
    )
