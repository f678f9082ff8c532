"""Running counter and arg-max over a stream, whatever the order of its files.

Readings count in the order ``arrived_ts, seq, reading_id``, but a file may bring rows
that belong before others already applied.  So the state of a series is kept per day of
arrival: a day's summary holds what happened since the last reset in it.  Summaries
combine into the current value, and a late file changes only those of the days it
touches.  Both steps are aggregations, so a series with most of the rows is spread over
all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystride.functions.running import after_last_reset
from keystride.streaming.arrivals import DAY

ORDER = ("arrived_ts", "seq", "reading_id")
_DAYS = ["series_id", DAY]

COUNTER_DAYS = f"series_id LONG, {DAY} DATE, reset BOOLEAN, total LONG, last_arrived_ts TIMESTAMP_NTZ"
AMAX_DAYS = (f"series_id LONG, {DAY} DATE, reset BOOLEAN, alone LONG, "
             "best STRUCT<c: LONG, arrived_ts: TIMESTAMP_NTZ, seq: LONG, reading_id: LONG, p: LONG>")


def counter_days(readings: DataFrame, increment: str = "increment") -> DataFrame:
    """Per series and day of arrival: the sum since the day's last reset, and whether there was one."""
    tail = after_last_reset(readings.dropDuplicates(["reading_id"]), F.col(increment).isNull(), ORDER, _DAYS)
    # the latest row is never before the last reset
    return tail.groupBy(*_DAYS).agg(
        F.max("_last_reset").isNotNull().alias("reset"), F.coalesce(F.sum(increment), F.lit(0)).alias("total"),
        F.max("arrived_ts").alias("last_arrived_ts"))


def counter_totals(days: DataFrame) -> DataFrame:
    """The counter of every series after its last reading."""
    last = days.groupBy("series_id").agg(F.max("last_arrived_ts").alias("last_arrived_ts"))
    tail = after_last_reset(days, F.col("reset"), [DAY], ["series_id"])
    return tail.groupBy("series_id").agg(F.sum("total").alias("total")).join(last, "series_id").select(
        "series_id", "total", "last_arrived_ts")


def assoc_max_days(readings: DataFrame, cmp: str = "cmp_int", payload: str = "payload_int") -> DataFrame:
    """Per series and day of arrival: the winning row since the day's last reset, and the payload of that reset."""
    tail = after_last_reset(readings.dropDuplicates(["reading_id"]), F.col(cmp).isNull(), ORDER, _DAYS)
    pair = F.struct(F.col(cmp).alias("c"), *ORDER, F.col(payload).alias("p"))
    # a NULL compare value is left only in the row of the last reset
    return tail.groupBy(*_DAYS).agg(
        F.max("_last_reset").isNotNull().alias("reset"), F.max(F.when(F.col(cmp).isNull(), F.col(payload))).alias("alone"),
        F.max(F.when(F.col(cmp).isNotNull(), pair)).alias("best"))


def assoc_max_results(days: DataFrame) -> DataFrame:
    """The arg-max of every series after its last reading; ``held_max`` is NULL while no pair is held."""
    tail = after_last_reset(days, F.col("reset"), [DAY], ["series_id"])
    best, alone = F.max("best").alias("best"), F.max(F.when(F.col("reset"), F.col("alone"))).alias("alone")
    return tail.groupBy("series_id").agg(best, alone).select(
        "series_id", F.when(F.col("best").isNotNull(), F.col("best.p")).otherwise(F.col("alone")).alias("result"),
        F.col("best.c").alias("held_max"))
