"""Jobs that compare hosts in time: which fail together, since when, and what moves between them.

All start from dated lines (a file's date plus the midnights passed).  One host may
write most lines, so lines are first reduced to counts or minutes, or worked on in
ranges of each host's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.matching import match_list
from loglens.operators.dating import dated_lines, interval_floor
from loglens.operators.filters import is_level, matches
from loglens.operators.ordered import DEFAULT_CHUNK_BYTES
from loglens.operators.ranges import in_ranges, numbered, previous, running_total
from loglens.params import SHIPPED
from loglens.plans.lines import fields
from loglens.plans.sql import DATED_LINES_SQL, S_MS, W_MS
from loglens.sources.tables import read_table, saved

MINUTE_MS = 60_000


def host_lines(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Dated lines with host_id, time_ms, event_ts and ``error``: a matching ERROR line."""
    error = F.coalesce(is_level("ERROR") & matches(SHIPPED.pattern), F.lit(False))
    logs = fields(spark, tables_dir).withColumn("error", error)
    return dated_lines(logs, read_table(spark, tables_dir, "log_files"), ("error", *extra), chunk_bytes, file_cols=("host_id",))


def host_error_correlation(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """For each pair of hosts, how closely their matching ERROR counts move together.

    Only intervals with errors are stored; the others count as 0 through the number of
    intervals, as the correlation needs no more than sums and shared products.
    """
    start = interval_floor("event_ts", "time_ms", SHIPPED.start_ms, SHIPPED.width_ms)
    errors = host_lines(spark, tables_dir, chunk_bytes).where("error")
    counts = saved(errors.groupBy("host_id", start.alias("start")).agg(F.count(F.lit(1)).cast("double").alias("n")), "error-counts")
    intervals = counts.agg(F.count_distinct("start").cast("double")).first()[0]
    hosts = counts.groupBy("host_id").agg(
        F.sum("n").alias("sum"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        ((F.min("n") == F.max("n")) & (F.count(F.lit(1)) == intervals)).alias("constant"),
    )
    # One small row per host; each names the hosts behind it, which gives every pair once.
    others = F.array_sort(F.collect_set("host_id").over(Window.partitionBy(F.lit(0))))
    pairs = hosts.withColumn("others", others).select(
        F.col("host_id").alias("host_a"), F.struct("sum", "squares", "constant").alias("a"),
        F.explode(F.filter("others", lambda h: h > F.col("host_id"))).alias("host_b"),
    )
    pairs = pairs.join(hosts.select(F.col("host_id").alias("host_b"), F.struct("sum", "squares", "constant").alias("b")), "host_b")
    one, two = counts.alias("one"), counts.alias("two")
    shared = (
        one.join(two, (F.col("one.start") == F.col("two.start")) & (F.col("one.host_id") < F.col("two.host_id")))
        .groupBy(F.col("one.host_id").alias("host_a"), F.col("two.host_id").alias("host_b"))
        .agg(F.count(F.lit(1)).alias("shared"), F.sum(F.col("one.n") * F.col("two.n")).alias("products"))
    )
    spread = lambda h: F.col(f"{h}.squares") - F.col(f"{h}.sum") * F.col(f"{h}.sum") / intervals
    together = F.coalesce("products", F.lit(0.0)) - F.col("a.sum") * F.col("b.sum") / intervals
    value = together / F.sqrt(spread("a") * spread("b"))
    value = F.when(~F.col("a.constant") & ~F.col("b.constant"), F.when(F.abs(value) < 1e-12, 0.0).otherwise(value))
    return pairs.join(shared, ["host_a", "host_b"], "left").select(
        "host_a", "host_b", F.coalesce("shared", F.lit(0)).cast("long").alias("shared"), value.alias("correlation")
    )


def error_bursts(errors: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Runs of two or more lines of a host, each within ``gap_minutes`` of the one before.

    Lines in one minute always belong together, so a host has at most one row a minute.
    """
    minutes = errors.groupBy("host_id", F.date_trunc("minute", "event_ts").alias("minute")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("lines")
    )
    order = Window.partitionBy("host_id").orderBy("minute")
    gap = F.timestamp_diff("MILLISECOND", F.lag("last").over(order), F.col("first"))
    starts = F.when(gap <= gap_minutes * MINUTE_MS, 0).otherwise(1)
    runs = minutes.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(order))
    bursts = runs.groupBy("host_id", "burst").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lines").alias("lines")
    )
    return bursts.where("lines > 1").select("host_id", "first", "last")


def concurrent_error_bursts(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Incidents: bursts of matching errors that overlap in time, and the most hosts failing at once.

    One sweep over the starts and ends of all bursts, in ranges of time: an incident
    begins where no burst was open, and a burst that only touches the end of another
    still belongs to it, because starts come first.
    """
    bursts = error_bursts(host_lines(spark, tables_dir, chunk_bytes).where("error"))
    event = lambda column, change: F.struct(F.col(column).alias("at"), F.lit(change).alias("change"))
    events = bursts.select("host_id", F.explode(F.array(event("first", 1), event("last", -1))).alias("event"))
    events = events.select(F.lit(0).alias("all"), "host_id", "event.at", "event.change", (-F.col("event.change")).alias("ends"))
    swept = in_ranges(events, "all", ("at", "ends", "host_id"), "burst-events")
    swept = running_total(swept, "all", F.col("change"), "open")
    begins = (F.col("change") == 1) & (F.col("open") == 1)
    swept = running_total(swept, "all", begins.cast("int"), "incident")
    worst = F.struct("open", -F.unix_micros(F.col("at").cast("timestamp")))
    return swept.groupBy("incident").agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.count_if(F.col("change") == 1).alias("bursts"),
        F.count_distinct("host_id").alias("hosts"),
        F.max("open").cast("long").alias("peak_hosts"),
        F.max_by("at", worst).alias("peak_at"),
    ).drop("incident")


def error_rate_change_points(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Per host, stretches of lines between lasting changes of the share of matching errors.

    A stretch of n lines with e errors splits after its line k with the greatest
    d(k) = |n c(k) - k e|, c(k) being the errors so far, if that is above
    1.36 sqrt(n e (n - e)).  d is greatest at an error or directly before one, so each
    pass reads only the numbered errors and returns one row per stretch.
    """
    lines = host_lines(spark, tables_dir, chunk_bytes).select("host_id", "event_ts", "line_id", "error")
    order = ("event_ts", "line_id")
    lines = saved(numbered(in_ranges(lines, "host_id", order, "host-lines"), "host_id"), "host-line-numbers")
    errors = lines.where("error").select("host_id", F.col("position").alias("k"))
    errors = numbered(in_ranges(errors, "host_id", ("k",), "host-errors"), "host_id").withColumnRenamed("position", "c")
    errors = saved(errors, "host-error-numbers")

    counts = lines.groupBy("host_id").agg(F.count(F.lit(1)).alias("last"), F.count_if("error").alias("errors"))
    fresh = saved(counts.select("host_id", F.lit(0).cast("long").alias("first"), "last", F.lit(0).cast("long").alias("before"), "errors"), "stretches")
    done = []
    while True:
        exact = lambda c: F.col(c).cast("decimal(19,0)")
        inside = errors.join(fresh, "host_id").where("k > first and k <= last")
        at = F.struct((F.col("k") - F.col("first")).alias("k"), (F.col("c") - F.col("before")).alias("c"))
        one_less = F.struct((at["k"] - 1).alias("k"), (at["c"] - 1).alias("c"))
        points = inside.withColumn("n", F.col("last") - F.col("first")).withColumn("point", F.explode(F.array(one_less, at)))
        points = points.where("point.k > 0 and point.k < n")
        d = F.abs(exact("n") * exact("point.c") - exact("point.k") * exact("errors"))
        best = points.groupBy("host_id", "first").agg(F.max(F.struct(d.alias("d"), (-F.col("point.k")).alias("k"), F.col("point.c").alias("c"))).alias("best"))
        best = best.select("host_id", "first", "best.d", (-F.col("best.k")).alias("k"), "best.c")
        n, e = (F.col("last") - F.col("first")).cast("double"), F.col("errors").cast("double")
        split = F.coalesce(F.col("d").cast("double") > 1.36 * F.sqrt(n * e * (n - e)), F.lit(False))
        judged = saved(fresh.join(best, ["host_id", "first"], "left").withColumn("split", split), "stretches")
        done.append(judged.where("not split").select(fresh.columns))
        halves = F.array(
            F.struct("first", (F.col("first") + F.col("k")).alias("last"), "before", F.col("c").alias("errors")),
            F.struct(
                (F.col("first") + F.col("k")).alias("first"), "last", (F.col("before") + F.col("c")).alias("before"),
                (F.col("errors") - F.col("c")).alias("errors"),
            ),
        )
        fresh = judged.where("split").select("host_id", F.inline(halves))
        if fresh.isEmpty():
            break
    stretches = done[0]
    for more in done[1:]:
        stretches = stretches.unionByName(more)
    ends = stretches.select("*", F.explode(F.array(F.col("first") + 1, "last")).alias("position")).join(lines, ["host_id", "position"])
    found = ends.groupBy("host_id", "first", "last", "errors").agg(F.min("event_ts").alias("start_at"), F.max("event_ts").alias("end_at"))
    number = F.row_number().over(Window.partitionBy("host_id").orderBy("first")).cast("long")
    return found.select("host_id", number.alias("stretch"), "start_at", "end_at", (F.col("last") - F.col("first")).alias("lines"), "errors")


def trace_matches_across_hosts(spark: SparkSession, tables_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """The path of every matched string over at least two hosts: its stays, in order of time."""
    lines = host_lines(spark, tables_dir, chunk_bytes, ("payload",))
    values = F.array_distinct(match_list("payload", SHIPPED.pattern))
    seen = lines.select("line_id", "host_id", "event_ts", F.explode(values).alias("match"))
    ranged = previous(in_ranges(seen, "match", ("event_ts", "line_id"), "matches"), "match", "host_id", "came_from")
    moved = F.coalesce(F.col("came_from") != F.col("host_id"), F.lit(True))
    steps = running_total(ranged, "match", moved.cast("long"), "step")
    stays = steps.groupBy("match", "step", "host_id").agg(
        F.min("event_ts").alias("arrived_at"), F.max("event_ts").alias("left_at"), F.count(F.lit(1)).alias("lines")
    )
    # A value that never moves has one stay.
    travelled = stays.where("step > 1").select("match").distinct()
    return stays.join(travelled, "match", "left_semi")


# What the jobs return, stated over the tables; tests compare the two.
HOST_LINES_SQL = (
    DATED_LINES_SQL
    + f""", h AS (
  SELECT dl.*, f.host_id, coalesce(level = 'ERROR' AND hit, false) AS error,
    event_ts - to_milliseconds((((time_ms - {S_MS}) % {W_MS}) + {W_MS}) % {W_MS}) AS start
  FROM dl JOIN log_files f USING (file_id)
)
"""
)

HOST_CORRELATION_SQL = (
    HOST_LINES_SQL
    + """, c AS (SELECT host_id, start, count(*) AS n FROM h WHERE error GROUP BY ALL),
g AS (
  SELECT host_id, start, coalesce(n, 0) AS n FROM (SELECT DISTINCT host_id FROM c) CROSS JOIN (SELECT DISTINCT start FROM c)
  LEFT JOIN c USING (host_id, start)
), r AS (
  SELECT a.host_id AS host_a, b.host_id AS host_b, count(*) FILTER (a.n > 0 AND b.n > 0) AS shared,
    CASE WHEN min(a.n) < max(a.n) AND min(b.n) < max(b.n) THEN corr(a.n, b.n) END AS correlation
  FROM g a JOIN g b ON a.start = b.start AND a.host_id < b.host_id GROUP BY ALL
)
SELECT host_a, host_b, shared, CASE WHEN abs(correlation) < 1e-12 THEN 0 ELSE correlation END AS correlation FROM r"""
)

CONCURRENT_BURSTS_SQL = (
    HOST_LINES_SQL
    + """, e AS (
  SELECT host_id, event_ts, event_ts - lag(event_ts) OVER (PARTITION BY host_id ORDER BY event_ts) <= INTERVAL 5 MINUTE AS near FROM h WHERE error
), b AS (
  SELECT host_id, min(event_ts) AS first, max(event_ts) AS last
  FROM (SELECT *, count(*) FILTER (near IS NOT TRUE) OVER (PARTITION BY host_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS burst FROM e)
  GROUP BY host_id, burst HAVING count(*) > 1
), m AS (
  SELECT *, max(last) OVER (ORDER BY first, last ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= first AS joins FROM b
), i AS (
  SELECT *, count(*) FILTER (joins IS NOT TRUE) OVER (ORDER BY first, last ROWS UNBOUNDED PRECEDING) AS incident,
    (SELECT count(*) FROM b o WHERE o.first <= m.first AND o.last >= m.first) AS open FROM m
)
SELECT min(first) AS started_at, max(last) AS ended_at, count(*) AS bursts, count(DISTINCT host_id) AS hosts,
  max(open) AS peak_hosts, arg_min(first, (-open, first)) AS peak_at FROM i GROUP BY incident"""
)

TRACE_MATCHES_SQL = (
    HOST_LINES_SQL
    + """, v AS (
  SELECT DISTINCT line_id, host_id, event_ts, unnest(regexp_extract_all(payload, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0)) AS match FROM h
), q AS (
  SELECT *, host_id IS DISTINCT FROM lag(host_id) OVER (PARTITION BY match ORDER BY event_ts, line_id) AS moved FROM v
), w AS (
  SELECT *, count(*) FILTER (moved) OVER (PARTITION BY match ORDER BY event_ts, line_id ROWS UNBOUNDED PRECEDING) AS step FROM q
)
SELECT match, step, host_id, min(event_ts) AS arrived_at, max(event_ts) AS left_at, count(*) AS lines
FROM w GROUP BY match, step, host_id QUALIFY max(step) OVER (PARTITION BY match) > 1"""
)
