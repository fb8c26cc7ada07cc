"""Parameter sets as typed into a config file, resolved and validated.

A NULL value, or one not of the needed form, takes the analyser's default
(pattern ``([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}``, interval 1 minute,
start ``00:00:00.000``, end ``23:59:59.666``, one reducer).  Integers are an
optional ``-`` and digits after trimming white space; pattern and time
strings are taken as written.  A set is valid when its pattern compiles as
a Java regular expression, interval and reducers are at least 1, and both
times are exact ``HH:mm:ss.SSS``.  All of it is column expressions, the
pattern check included (``try_reflect`` calls the JVM's regex compiler).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.lines import TIME_REGEX
from loglens.params import CODE_DEFAULTS
from loglens.operators.filters import matches
from loglens.sources.tables import read_table

log = logging.getLogger(__name__)

INT_FORM = r"^\s*-?[0-9]+\s*$"


def _int_or(col: str, default: int):
    raw = F.col(col)
    ok = raw.rlike(INT_FORM)
    parsed = F.regexp_replace(raw, r"\s", "").try_cast("int")
    return F.when(ok & parsed.isNotNull(), parsed).otherwise(F.lit(default)), ~(ok & parsed.isNotNull())


def _time_ms(text):
    ms = (
        F.substring(text, 1, 2).cast("int") * 3_600_000
        + F.substring(text, 4, 2).cast("int") * 60_000
        + F.substring(text, 7, 2).cast("int") * 1_000
        + F.substring(text, 10, 3).cast("int")
    )
    return F.when(text.rlike(TIME_REGEX), ms)


def resolve_configs(configs: DataFrame) -> DataFrame:
    """One resolved row per config, plus ``replaced``: the parameters that fell back."""
    d = CODE_DEFAULTS
    pattern = F.coalesce(F.col("pattern"), F.lit(d.pattern))
    start = F.coalesce(F.col("start_time"), F.lit(d.start))
    end = F.coalesce(F.col("end_time"), F.lit(d.end))
    interval, interval_bad = _int_or("interval", d.minutes)
    reducers, reducers_bad = _int_or("number_of_reducers", d.num_files)
    compiles = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()
    out = configs.select(
        "config_id",
        pattern.alias("pattern"),
        interval.alias("interval_minutes"),
        _time_ms(start).alias("start_ms"),
        _time_ms(end).alias("end_ms"),
        reducers.alias("num_reducers"),
        compiles.alias("compiles"),
        F.array_compact(
            F.array(
                F.when(F.col("pattern").isNull(), F.lit("pattern")),
                F.when(interval_bad, F.lit("interval")),
                F.when(F.col("start_time").isNull(), F.lit("start_time")),
                F.when(F.col("end_time").isNull(), F.lit("end_time")),
                F.when(reducers_bad, F.lit("number_of_reducers")),
            )
        ).alias("replaced"),
    )
    valid = (
        F.col("compiles")
        & (F.col("interval_minutes") >= 1)
        & (F.col("num_reducers") >= 1)
        & F.col("start_ms").isNotNull()
        & F.col("end_ms").isNotNull()
    )
    return out.withColumn("valid", valid).drop("compiles")


def default_config_row(spark: SparkSession) -> DataFrame:
    d = CODE_DEFAULTS
    return spark.createDataFrame(
        [(d.pattern, d.minutes, d.start_ms, d.end_ms, d.num_files, True)],
        "pattern string, interval_minutes int, start_ms int, end_ms int, num_reducers int, valid boolean",
    )


def warn_replaced(resolved: DataFrame) -> None:
    """Log one warning per value replaced by its default.  Parameter sets are
    a handful of rows typed by hand, so only the replaced names are fetched."""
    for r in resolved.where(F.size("replaced") > 0).select("config_id", "replaced").toLocalIterator():
        for name in r["replaced"]:
            log.warning("config %s: no usable %s, using the default", r["config_id"], name)


def resolve_analysis_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved parameter sets; a warning is logged for each defaulted value."""
    resolved = resolve_configs(read_table(spark, tables_dir, "analysis_configs"))
    warn_replaced(resolved)
    return resolved.select("config_id", "pattern", "interval_minutes", "start_ms", "end_ms", "num_reducers", "valid")


def valid_parameter_sets(resolved: DataFrame) -> list:
    """The valid sets as Python values.  Parameter sets are typed by hand and
    few; turning them into literals lets every pattern compile once per task
    instead of once per row."""
    cols = ["config_id", "pattern", "interval_minutes", "start_ms", "end_ms"]
    return [r.asDict() for r in resolved.where("valid").select(*cols).orderBy("config_id").collect()]


def config_sweep_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode 1 once per valid parameter set, in one pass over the lines.

    Each timed line emits the ids of the sets it counts for, plus one marker
    row (id NULL) that records its level; one distinct-count aggregation over
    (level, set) follows, in which marker rows collapse to one per level and
    partition.  Levels seen are then paired with every set so levels without
    a counted line get 0.
    """
    from loglens.plans.lines import fields

    sets = valid_parameter_sets(resolve_configs(read_table(spark, tables_dir, "analysis_configs")))
    if not sets:
        return spark.createDataFrame([], "config_id bigint, level string, n bigint")
    logs = fields(spark, tables_dir).where(F.col("time_ms").isNotNull() & F.col("level").isNotNull())
    t = F.col("time_ms")
    ids = [
        F.when((t > F.lit(c["start_ms"])) & (t < F.lit(c["end_ms"])) & matches(c["pattern"]), F.lit(int(c["config_id"])))
        for c in sets
    ]
    tagged = F.concat(F.array(F.lit(None).cast("long")), F.array_compact(F.array(*[i.cast("long") for i in ids])))
    rows = logs.select("line_id", "level", F.explode(tagged).alias("config_id"))
    agg = rows.groupBy("level", "config_id").agg(
        F.count_distinct(F.when(F.col("config_id").isNotNull(), F.col("line_id"))).alias("n")
    )
    all_ids = F.array(*[F.lit(int(c["config_id"])).cast("long") for c in sets])
    levels = agg.where(F.col("config_id").isNull()).select("level", F.explode(all_ids).alias("config_id"))
    counts = agg.where(F.col("config_id").isNotNull())
    out = levels.join(counts, ["level", "config_id"], "left")
    return out.select("config_id", "level", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
