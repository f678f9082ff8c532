"""Stream rows stored by day of arrival, for results that do not depend on the order of files.

Every micro-batch adds its rows to the days they arrived on.  Results are kept per day,
too: a batch computes those of the days it touches anew and writes them as a version of
its own.  Readers take each day's latest version, so a crash or a replayed batch never
shows half a result.  A day is read again for every batch that touches it, so few large
batches cost less than many small ones.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.sources.tables import read_or_empty
from keystride.streaming.sinks import write_batch

DAY = "arrival_day"


def land(batch: DataFrame, path: str, batch_id: int, ts: str = "arrived_ts") -> list[_dt.date]:
    """Store a micro-batch's rows by day of arrival and return the days it touched.

    A replayed batch replaces what it wrote before.  Days are few, so their list may go to the driver."""
    rows = batch.withColumn(DAY, F.to_date(ts)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, "batch_id").parquet(path)
    return sorted(r[0] for r in rows.select(DAY).distinct().collect())


def landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All stored rows, with their day of arrival."""
    return read_or_empty(spark, path, f"{schema}, {DAY} DATE, batch_id LONG")


def latest_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Each day's rows as the latest batch that touched the day left them."""
    rows = read_or_empty(spark, path, f"{schema}, batch_id LONG")
    owners = rows.groupBy(DAY).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(owners, [DAY, "batch_id"], "left_semi").drop("batch_id")


def summarise_days(run: str, row_schema: str, summarise: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps ``summarise(rows)`` up to date below ``run/updates``.

    ``summarise`` must return the column ``arrival_day`` and treat every day on its own."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            days = land(batch, f"{run}/arrivals", batch_id)
        finally:
            batch.unpersist()
        rows = landed(batch.sparkSession, f"{run}/arrivals", row_schema).where(F.col(DAY).isin(days) & (F.col("batch_id") <= batch_id))
        write_batch(summarise(rows.drop("batch_id")), f"{run}/updates", batch_id)
    return sink
