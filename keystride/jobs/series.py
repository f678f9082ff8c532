"""Jobs over time: hourly series, daily summaries and visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystride.jobs.running import readings
from keystride.operators.ranking import with_global_position, with_weighted_rank
from keystride.plans.versions import refresh_daily
from keystride.session import new_run_dir
from keystride.sources.tables import read_or_empty, read_table

FIRST_BUILD = dt.datetime(2026, 3, 17)
VISIT_GAP_HOURS = 6
_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def hourly_readings(spark: SparkSession, base: str) -> DataFrame:
    """One row per series and hour from its first to its last reading, with the last known payload.

    Readings are reduced to hours before a series is put in order, so a busy series is no larger than
    its span of time.  Hours are counted as numbers, which no session time zone changes."""
    start = F.expr(_START)
    hour = F.timestamp_diff("HOUR", start, F.col("ts"))
    latest = F.max(F.when(F.col("payload_int").isNotNull(), F.struct("ts", "seq", "reading_id", "payload_int"))).alias("latest")
    found = readings(spark, base).groupBy("series_id", hour.alias("n")).agg(F.count(F.lit(1)).alias("readings"), latest)
    every = found.groupBy("series_id").agg(F.min("n").alias("lo"), F.max("n").alias("hi")).select(
        "series_id", F.explode(F.sequence("lo", "hi")).alias("n"))
    so_far = Window.partitionBy("series_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(found, ["series_id", "n"], "left").select(
        "series_id", F.timestamp_add("HOUR", F.col("n"), start).alias("hour"), F.coalesce("readings", F.lit(0)).alias("readings"),
        F.last("latest.payload_int", ignorenulls=True).over(so_far).alias("last_payload"))


def _daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("series_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("payload_int").alias("payload_sum"), F.max("arrived_ts").alias("last_arrived_ts"))


def late_rollup_refresh(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Daily summary of the readings, built on 2026-03-17 and refreshed with all that arrived since."""
    run = run or new_run_dir(spark, "late_rollup_refresh")
    rows, day, built = readings(spark, base), F.to_date("ts"), F.lit(str(FIRST_BUILD)).cast("timestamp_ntz")
    refresh_daily(rows, day, "arrived_ts", _daily, run, until=built)
    refresh_daily(rows, day, "arrived_ts", _daily, run)
    summary = read_or_empty(spark, f"{run}/days", "series_id LONG, readings LONG, payload_sum LONG, last_arrived_ts TIMESTAMP_NTZ, day DATE")
    late = rows.where(F.col("arrived_ts") >= built).groupBy("series_id", day.alias("day")).agg(F.count(F.lit(1)).alias("late"))
    status = F.when(F.col("late").isNull(), "unchanged").when(F.col("late") == F.col("readings"), "new").otherwise("updated")
    return summary.join(late, ["series_id", "day"], "left").select(
        "series_id", "day", "readings", "payload_sum", "last_arrived_ts", status.alias("status"))


def user_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each user's events split into visits wherever more than six hours pass without one.

    Events are ordered over all users by a distributed rank, so a user with most of the events is
    spread over many tasks."""
    events = read_table(spark, base, "events").dropna(subset=["user_id", "ts"]).distinct()
    usable = F.abs("value") < F.lit(float("inf"))
    moments = events.groupBy("user_id", "ts").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.when(usable, F.col("value"))).alias("value_sum"),
        F.max(F.when(usable, F.struct("value", "ts", "event_id"))).alias("top"))
    placed = with_global_position(moments, ["user_id", "ts"], "at")
    before = placed.select((F.col("at") + 1).alias("at"), F.col("user_id").alias("_user"), F.col("ts").alias("_ts"))
    near = (F.col("_user") == F.col("user_id")) & (F.timestamp_diff("MICROSECOND", F.col("_ts"), F.col("ts")) <= VISIT_GAP_HOURS * 3_600_000_000)
    begun = placed.join(before, "at", "left").withColumn("begins", F.when(near, 0).otherwise(1)).drop("_user", "_ts")
    numbered = with_weighted_rank(begun, ["at"], "begins", "n").withColumn("n", F.col("n") + F.col("begins"))
    visits = numbered.groupBy("user_id", "n").agg(
        F.min("ts").alias("started_ts"), F.max("ts").alias("ended_ts"), F.sum("events").alias("events"),
        F.sum("value_sum").alias("value_sum"), F.max("top").alias("top"))
    first = visits.groupBy("user_id").agg(F.min("n").alias("first"))
    return visits.join(first, "user_id").select(
        "user_id", (F.col("n") - F.col("first") + 1).alias("visit"), "started_ts", "ended_ts", "events", "value_sum",
        F.col("top.event_id").alias("top_event_id"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
HOURLY_SERIES_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM reading),
h AS (SELECT series_id, unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS hour
      FROM d GROUP BY series_id),
c AS (SELECT series_id, date_trunc('hour', ts) AS hour, count(*) AS n,
        max((ts, seq, reading_id, payload_int)) FILTER (WHERE payload_int IS NOT NULL) AS p FROM d GROUP BY ALL)
SELECT series_id, hour, coalesce(n, 0) AS readings,
  last_value(p[4] IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY hour ROWS UNBOUNDED PRECEDING) AS last_payload
FROM h LEFT JOIN c USING (series_id, hour)
"""

DAILY_SUMMARY_SQL = """
SELECT series_id, CAST(ts AS DATE) AS day, count(*) AS readings, CAST(sum(payload_int) AS BIGINT) AS payload_sum,
  max(arrived_ts) AS last_arrived_ts, CASE WHEN min(arrived_ts) >= TIMESTAMP '2026-03-17' THEN 'new'
    WHEN max(arrived_ts) < TIMESTAMP '2026-03-17' THEN 'unchanged' ELSE 'updated' END AS status
FROM (SELECT DISTINCT ON (reading_id) * FROM reading) GROUP BY series_id, CAST(ts AS DATE)
"""

VISITS_SQL = """
WITH d AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS b FROM d),
v AS (SELECT *, CASE WHEN isfinite(value) THEN value END AS x,
        CAST(sum(b) OVER (PARTITION BY user_id ORDER BY ts) AS BIGINT) AS visit FROM b)
SELECT user_id, visit, min(ts) AS started_ts, max(ts) AS ended_ts, count(*) AS events, sum(x) AS value_sum,
  arg_max(event_id, (x, ts, event_id)) FILTER (WHERE x IS NOT NULL) AS top_event_id
FROM v GROUP BY user_id, visit
"""
