"""Order-dependent work on groups of any size.

Rows are sorted by group and order, cut into ranges of about equal size and stored.
Values that depend on earlier rows are worked out inside each range and completed
from one small row per group and range, so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.tables import saved


def in_ranges(rows: DataFrame, group: str, order: tuple[str, ...], name: str) -> DataFrame:
    """Stored ``rows`` with ``range`` and ``place``, which both rise in the given order."""
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The id counts up within a partition, in the order of its rows.
    stored = saved(ordered.withColumn("place", F.monotonically_increasing_id()), name)
    return stored.withColumn("range", F.shiftright("place", 33))


def numbered(ranged: DataFrame, group: str) -> DataFrame:
    """Replace ``range`` and ``place`` by ``position``: 1, 2, ... in each group, without gaps."""
    sizes = ranged.groupBy(group, "range").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    earlier = F.sum("rows").over(Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(group, "range", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    out = ranged.join(sizes, [group, "range"])
    return out.withColumn("position", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def previous(ranged: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` (never null) of the row before in the same group; null for its first row."""
    here = F.lag(value).over(Window.partitionBy(group, "range").orderBy("place"))
    lasts = ranged.groupBy(group, "range").agg(F.max_by(value, "place").alias("last"))
    before = F.lag("last").over(Window.partitionBy(group).orderBy("range"))
    lasts = lasts.select(group, "range", before.alias("before"))
    return ranged.withColumn("here", here).join(lasts, [group, "range"]).withColumn(name, F.coalesce("here", "before")).drop("here", "before")


def running_total(ranged: DataFrame, group: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including this one."""
    rows = ranged.withColumn("value", value)
    so_far = Window.partitionBy(group, "range").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.groupBy(group, "range").agg(F.sum("value").alias("sum"))
    earlier = F.sum("sum").over(Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(group, "range", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    out = rows.withColumn("here", F.sum("value").over(so_far)).join(sums, [group, "range"])
    return out.withColumn(name, F.col("here") + F.col("earlier")).drop("value", "here", "earlier")
