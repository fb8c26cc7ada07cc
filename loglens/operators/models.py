"""Models learned from the lines: a level classifier, interval baselines for
anomalies and a next-day forecast.  All train and score as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.templates import message_of
from loglens.params import STANDARD_LEVELS


def message_words(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Distinct lines with their level and lower-cased message words."""
    from loglens.functions.lines import level_of

    words = F.filter(F.split(F.lower(F.rtrim(message_of())), " ", -1), lambda w: w != "")
    rows = lines.select(key, level_of(F.col("line")).alias("level"), words.alias("words"))
    return rows.dropDuplicates([key])


def train_level_classifier(labelled: DataFrame, features: int = 1 << 18, smoothing: float = 1.0):
    """Multinomial naive Bayes on hashed message words (MLlib, distributed)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, StringIndexer

    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="level", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=features),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipe.fit(labelled)


def score_levels(model, rows: DataFrame, key: str = "line_id") -> DataFrame:
    """``key, level, predicted_level, confidence`` for ``rows``."""
    from pyspark.ml.functions import vector_to_array

    labels = model.stages[0].labels
    scored = model.transform(rows)
    names = F.array(*[F.lit(x) for x in labels])
    probs = vector_to_array("probability")
    return scored.select(
        key,
        "level",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_level"),
        F.array_max(probs).alias("confidence"),
    )


def split_by_hash(rows: DataFrame, test_share: float = 0.2, key: str = "line_id", seed: int = 7):
    """Deterministic train/test split on the line id."""
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1000))
    test = h < F.lit(int(test_share * 1000))
    return rows.where(~test), rows.where(test)


def classify_unlabelled(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Train on lines with a standard level; score lines whose level is
    missing or non-standard."""
    rows = message_words(lines, key)
    std = F.col("level").isin(*STANDARD_LEVELS)
    model = train_level_classifier(rows.where(std))
    return score_levels(model, rows.where(F.col("level").isNull() | ~std), key)


def held_out_accuracy(lines: DataFrame, key: str = "line_id") -> float:
    rows = message_words(lines, key).where(F.col("level").isin(*STANDARD_LEVELS))
    train, test = split_by_hash(rows)
    scored = score_levels(train_level_classifier(train), test, key)
    r = scored.agg(F.avg((F.col("level") == F.col("predicted_level")).cast("double")).alias("acc")).collect()[0]
    return float(r["acc"])


def _time_of_day(ts: str):
    """Milliseconds since midnight of a timestamp without zone, in any session time zone."""
    c = F.col(ts)
    return (F.hour(c) * 60 + F.minute(c)) * 60_000 + (F.extract(F.lit("SECOND"), c) * 1000).cast("int")


def slot_baselines(counts: DataFrame, width_ms: int, start_ms: int) -> DataFrame:
    """Per time-of-day slot: mean and standard deviation of the count over
    all days from the first to the last, days without lines counting as 0."""
    day = F.to_date("interval_start")
    days = counts.agg(F.datediff(F.max(day), F.min(day)) + 1).first()[0] or 1
    slot = F.pmod(
        F.floor((_time_of_day("interval_start") - F.lit(start_ms)) / F.lit(width_ms)),
        F.lit(86_400_000 // width_ms),
    )
    by_slot = counts.withColumn("slot", slot.cast("int"))
    stats = by_slot.groupBy("slot").agg(F.sum("n").alias("s"), F.sum(F.col("n") * F.col("n")).alias("ss"))
    mean = F.col("s") / F.lit(days)
    var = F.col("ss") / F.lit(days) - mean * mean
    return by_slot, stats.select("slot", mean.alias("mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"))


def anomalous_intervals(counts: DataFrame, width_ms: int, start_ms: int, z: float = 3.0, min_count: int = 3) -> DataFrame:
    """Every dated interval with its slot's usual count and a flag when it is
    far above it (``z`` standard deviations and at least ``min_count``)."""
    by_slot, stats = slot_baselines(counts, width_ms, start_ms)
    j = by_slot.join(stats, "slot")
    score = (F.col("n") - F.col("mean")) / F.greatest(F.col("std"), F.lit(1.0))
    return j.select(
        "interval_start",
        "n",
        F.round("mean", 6).alias("expected"),
        F.round(score, 6).alias("score"),
        ((score > F.lit(z)) & (F.col("n") >= F.lit(min_count))).alias("anomalous"),
    )


def forecast_next_day(counts: DataFrame, width_ms: int, start_ms: int, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted forecast per slot for the day after the last day.

    Days without lines weigh in as 0: the weighted sum only needs the days
    that have counts, divided by the total weight of all days.
    """
    from loglens.functions.clock import interval_label

    days = [r[0] for r in counts.select(F.to_date("interval_start").alias("d")).distinct().orderBy("d").collect()]
    if not days:
        return counts.sparkSession.createDataFrame([], "forecast_day date, interval_label string, forecast double")
    first, last = days[0], days[-1]
    span = (last - first).days + 1
    total_w = sum(alpha * (1 - alpha) ** k for k in range(span))
    age = F.datediff(F.lit(last), F.to_date("interval_start"))
    w = F.lit(alpha) * F.pow(F.lit(1 - alpha), age)
    slot = F.pmod(
        F.floor((_time_of_day("interval_start") - F.lit(start_ms)) / F.lit(width_ms)),
        F.lit(86_400_000 // width_ms),
    ).cast("long")
    per = counts.groupBy(slot.alias("slot")).agg(F.sum(w * F.col("n")).alias("ws"))
    start = F.pmod(F.lit(start_ms) + F.col("slot") * F.lit(width_ms), F.lit(86_400_000))
    return per.select(
        F.date_add(F.lit(last), 1).alias("forecast_day"),
        interval_label(start, width_ms).alias("interval_label"),
        F.round(F.col("ws") / F.lit(total_w), 6).alias("forecast"),
    )
