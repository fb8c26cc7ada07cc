"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; links are (a, b) pairs of longs.

    A component is named by its smallest node.  Each round links every node to
    the smallest of its neighbours, first upwards, then downwards, until nothing
    changes; rounds grow with the logarithm of the longest chain of links.
    """
    pairs = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )

    def mark(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = mark(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")), "least").select("a", F.least("a", "m").alias("m"))
        up = stored(
            both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "up"
        )
        least = stored(up.groupBy("a").agg(F.min("b").alias("m")), "least")
        pairs = stored(
            up.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
            .select("p.*")
            .filter("a <> b")
            .distinct(),
            "links",
        )
        now = mark(pairs)
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
