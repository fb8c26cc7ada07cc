"""Estimates: distinct payloads, payload length quantiles, frequent payloads
and level counts from a sample.

All run as partial aggregations.  Frequent payloads use a Misra-Gries
summary per partition (bounded to ``capacity`` entries however many distinct
payloads a partition holds), merged by summing and pruning; the few surviving
candidates are then counted exactly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.reports import count_lines


def approx_distinct_per_level(logs: DataFrame, col: str = "payload", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per level.  Copies
    repeat a value, so they do not change the count and need no distinct step."""
    return (
        logs.where(F.col("level").isNotNull())
        .groupBy("level")
        .agg(F.approx_count_distinct(F.col(col).cast("binary"), rsd).cast("double").alias("distinct_est"))
    )


def length_quantiles_per_level(logs: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000, key: str = "line_id") -> DataFrame:
    """Approximate payload-length quantiles per level over distinct lines.

    Rank error is at most 1/accuracy of the level's lines.  Copies would skew
    ranks, so they are dropped first, on three narrow columns.
    """
    rows = logs.where(F.col("level").isNotNull()).select(key, "level", F.length("payload").alias("len"))
    rows = rows.dropDuplicates([key])
    q = F.percentile_approx("len", list(quantiles), accuracy)
    names = ["p" + str(round(x * 100)) for x in quantiles]
    out = rows.groupBy("level").agg(q.alias("q"))
    return out.select("level", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary of the ``value`` column."""

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        for b in batches:
            vc = b["value"].value_counts(dropna=False)
            counts = counts.add(vc, fill_value=0) if len(counts) else vc.astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if len(counts):
            yield pd.DataFrame({"value": counts.index.astype(object), "weight": counts.values.astype("int64")})

    return summarize


def frequent_values(
    rows: DataFrame, col: str, min_share: float, capacity: int | None = None, key: str = "line_id"
) -> DataFrame:
    """Values of ``col`` held by at least ``min_share`` of the distinct lines,
    with their exact distinct-line counts as ``n_est``.

    A merged Misra-Gries summary of capacity ``k`` keeps every value with
    more than 1/(k+1) of the rows.  ``k`` is sized from the row count and the
    estimated distinct lines (with a factor of 2 to spare), so every value at
    ``min_share`` of the distinct lines is kept however many copies there are;
    at most ``k`` candidates remain, a proven bound for the broadcast that
    counts them exactly.
    """
    import math

    totals = rows.agg(F.count(F.lit(1)).alias("r"), F.approx_count_distinct(key, 0.01).alias("n")).collect()[0]
    n_rows, total = totals["r"], totals["n"]
    if not n_rows:
        return rows.sparkSession.createDataFrame([], "payload string, n_est double")
    need = math.ceil(2 * n_rows / (min_share * max(total, 1)))
    k = max(capacity or 0, need, 100)
    vals = rows.select(F.col(col).alias("value"))
    summary = vals.mapInPandas(_misra_gries(k), "value string, weight long")
    merged = summary.groupBy("value").agg(F.sum("weight").alias("weight"))
    ranked = merged.orderBy(F.desc("weight")).limit(k + 1).collect()
    cut = ranked[k]["weight"] if len(ranked) > k else 0
    candidates = [r["value"] for r in ranked if r["weight"] > cut]
    if not candidates:
        return rows.sparkSession.createDataFrame([], "payload string, n_est double")
    cand = rows.sparkSession.createDataFrame([(c,) for c in candidates], "value string")
    hits = rows.join(F.broadcast(cand), rows[col] == cand["value"], "left_semi")
    counted = hits.groupBy(col).agg(count_lines(key).alias("n"))
    threshold = min_share * 0.9 * total
    return counted.where(F.col("n") >= F.lit(threshold)).select(
        F.col(col).alias("payload"), F.col("n").cast("double").alias("n_est")
    )


def sampled_level_counts(logs: DataFrame, fraction: float = 0.5, key: str = "line_id", seed: int = 42) -> DataFrame:
    """Lines per level estimated from a Bernoulli sample of distinct lines.

    The sample is drawn by hashing the line id, so all copies of a line are
    in or out together and each sampled line is counted once.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    buckets = 1 << 20
    keep = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    rows = logs.where(F.col("level").isNotNull() & keep)
    return rows.groupBy("level").agg((count_lines(key) / F.lit(fraction)).cast("double").alias("n_est"))
