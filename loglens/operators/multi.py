"""Several reports, or one report under many parameter sets, in one pass.

Every line emits one small tagged row per report it feeds:
``(group..., report, key, uid, len)``.  One aggregation then counts distinct
``uid`` (line id and token position) per key, and takes the maximum ``len``
for mode 4.  Parameters may be literals or columns, so a line joined to
several requests is evaluated under each request's own pattern, window and
interval without a separate job per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import interval_label, shifted_start
from loglens.functions.lines import tokens_of
from loglens.operators.filters import matches
from loglens.params import LEVEL_WORDS

UID_TYPE = "struct<id:bigint,pos:int>"


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _row(report: str, key: Column, uid: Column | None, length: Column | None) -> Column:
    return F.struct(
        F.lit(report).alias("report"),
        key.cast("string").alias("key"),
        (uid if uid is not None else F.lit(None).cast(UID_TYPE)).alias("uid"),
        (length if length is not None else F.lit(None).cast("long")).alias("len"),
    )


def tagged_rows(
    logs: DataFrame,
    pattern,
    start_ms,
    end_ms,
    width_ms,
    want=(True, True, True, True),
    group=(),
    words=LEVEL_WORDS,
    key: str = "line_id",
    hit: Column | None = None,
) -> DataFrame:
    """Tagged rows for modes 1-4; ``want`` holds one condition per mode.

    ``hit`` may give the pattern test precomputed; otherwise ``pattern`` (a
    string, compiled once, or a column) is tested against the payload.
    """
    if hit is None:
        hit = matches(pattern)
    t, lvl = F.col("time_ms"), F.col("level")
    s, e, w = _c(start_ms), _c(end_ms), _c(width_ms)
    uid = F.struct(F.col(key).cast("long").alias("id"), F.lit(0).alias("pos"))
    w1, w2, w3, w4 = (_c(x) for x in want)
    m1 = F.when(w1 & t.isNotNull() & lvl.isNotNull(), _row("mode1", lvl, F.when((t > s) & (t < e) & hit, uid), None))
    m2 = F.when(
        w2 & (lvl == "ERROR") & t.isNotNull() & hit,
        _row("mode2", shifted_start(t, s, w), uid, None),
    )
    m4 = F.when(w4 & lvl.isNotNull() & hit, _row("mode4", lvl, None, F.length("payload").cast("long")))
    m3 = F.transform(
        F.filter(F.when(w3, tokens_of(F.col("line"))).otherwise(F.array().cast("array<string>")), lambda tok: tok.isin(*words)),
        lambda tok, i: _row(
            "mode3", tok, F.struct(F.col(key).cast("long").alias("id"), (i + 1).cast("int").alias("pos")), None
        ),
    )
    tagged = F.concat(F.filter(F.array(m1, m2, m4), lambda r: r.isNotNull()), m3)
    return logs.select(*group, F.explode(tagged).alias("r")).select(*group, "r.*")


def aggregate_tagged(rows: DataFrame, width_ms, group=(), copies: bool = True) -> DataFrame:
    """``(group..., report, key, value)``: distinct lines, or mode 4's maximum.

    ``width_ms`` is mode 2's interval length, a number or a column of the group.
    With ``copies=False`` every line comes once, and its rows are only counted:
    then one row per key leaves each task, not one per line.
    """
    lines = F.count_distinct("uid") if copies else F.count("uid")
    agg = rows.groupBy(*group, "report", "key").agg(lines.alias("n"), F.max("len").alias("max_len"))
    value = F.when(F.col("report") == "mode4", F.col("max_len")).otherwise(F.col("n")).cast("long")
    label = interval_label(F.col("key").try_cast("int"), width_ms)
    name = F.when(F.col("report") == "mode2", label).otherwise(F.col("key"))
    return agg.select(*group, "report", name.alias("key"), value.alias("value"))
