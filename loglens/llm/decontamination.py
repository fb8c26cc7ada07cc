"""Finding benchmark passages inside training documents.

A benchmark item's windows are its runs of ``size`` consecutive words; a shorter
item is one window.  Documents are first scanned with short word runs taken at a
fixed stride: any full window in a document covers one of them, so a broadcast
hash set of the benchmark's short runs finds every document that can hold a hit.
Those documents are then read again and each of their full windows is compared
with the benchmark's, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import bound, id_and_text, small, stored, words

WINDOW_WORDS = 10


def _runs(w: Column, size: int, kind: int, step: int) -> Column:
    """Hashes of the ``size``-word runs that start at every ``step``-th word.

    Runs of different ``kind`` never have equal hashes by having equal words.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1)), F.lit(step))
    return F.when(
        F.size(w) >= size, F.transform(starts, lambda i: F.xxhash64(F.lit(size), F.lit(kind), F.slice(w, i, size)))
    ).otherwise(F.array().cast("array<bigint>"))


def _no_places() -> Column:
    return F.array().cast("array<struct<start:int,n:int,window:string>>")


def _places(w: Column, n: int) -> Column:
    """Every window of ``n`` words as text, with its first word's number."""

    def window(i: Column) -> Column:
        text = F.array_join(F.slice(w, i, n), " ")
        return F.struct((i - 1).alias("start"), F.lit(n).alias("n"), text.alias("window"))

    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - n + 1, F.lit(1)))
    return F.when(F.size(w) >= n, F.transform(starts, window)).otherwise(_no_places())


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS, id_col: str = "item_id") -> DataFrame:
    """Distinct (item_id, n, window): each item's windows of ``n`` words as text."""
    rows = items.select(items[id_col].cast("string").alias("item_id"), words(items["text"]).alias("w"))
    n = F.least(F.size("w"), F.lit(size))
    return (
        rows.filter(F.size("w") > 0)
        .select("item_id", n.alias("n"), F.explode(F.sequence(F.lit(1), F.size("w") - n + 1)).alias("i"), "w")
        .select("item_id", "n", F.array_join(F.slice("w", F.col("i"), F.col("n")), " ").alias("window"))
        .distinct()
    )


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Every document with its word count, and every place of a benchmark window.

    First table: doc_id, n_words, one row per input row.  Second: doc_id, start
    (first word, from 0), n (words of the window) and item_id.
    """
    docs = id_and_text(docs)
    windows = stored(benchmark_windows(items, size), "benchmark-windows")
    lengths = sorted(r[0] for r in windows.select("n").distinct().collect())  # at most ``size`` values
    # A window of n words covers a run of n-step+1 words that starts at a multiple of step.
    steps = {n: (n + 1) // 2 for n in lengths}
    no_runs = F.array().cast("array<bigint>")
    scanned = stored(
        docs.select("doc_id", words("text").alias("w")).select(
            "doc_id",
            F.size("w").alias("n_words"),
            bound(F.col("w"), lambda w: F.concat(no_runs, *(_runs(w, n - s + 1, s, s) for n, s in steps.items()))).alias(
                "runs"
            ),
        ),
        "scanned-runs",
    )
    split = windows.select("n", F.split("window", " ").alias("w"))
    runs = docs.sparkSession.createDataFrame([], "run long")
    for n, s in steps.items():
        runs = runs.union(split.filter(F.col("n") == n).select(F.explode(_runs(F.col("w"), n - s + 1, s, 1))))
    known_runs = stored(runs.distinct(), "benchmark-runs")
    suspects = stored(
        scanned.select("doc_id", F.explode("runs").alias("run"))
        .join(small(known_runs), "run", "left_semi")
        .select("doc_id")
        .distinct(),
        "suspects",
    )
    full = docs.join(small(suspects), "doc_id", "left_semi").select("doc_id", words("text").alias("w"))
    # One array of window texts per length that occurs in the benchmark.
    places = bound(F.col("w"), lambda w: F.concat(_no_places(), *(_places(w, n) for n in lengths)))
    hits = (
        full.select("doc_id", F.explode(places).alias("p"))
        .select("doc_id", "p.*")
        .join(small(windows), ["n", "window"])
        .select("doc_id", "start", "n", "item_id")
    )
    return scanned.select("doc_id", "n_words"), hits


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per input row: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the document's words inside any benchmark window, each once.
    Null or empty texts have no words; items without words match nothing; items
    without an id count as hits but not in ``n_items``.  With no items at all
    every document is clean.
    """
    scanned, hits = benchmark_hits(docs, items, size)
    hits = stored(hits, "benchmark-hits")
    before = Window.partitionBy("doc_id").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("doc_id", "start", "n")
        .distinct()
        .withColumn("done", F.coalesce(F.max(F.col("start") + F.col("n")).over(before), F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(F.lit(0), F.col("start") + F.col("n") - F.greatest("start", "done"))).alias("n_hit"))
    )
    found = hits.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return (
        scanned.join(covered.join(found, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(items_of).cast("long").alias("n_items"),
            F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )
