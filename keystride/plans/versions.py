"""Tables that are kept up to date or traced back: repaired targets, versions seen, daily summaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.functions.running import segmented_scan
from keystride.operators.merge import latest_per_key, missed_keys
from keystride.sources.tables import read_or_empty


def repair_plan(work: DataFrame, target: DataFrame, keys: Sequence[str], arrived: str = "arrived_ts",
                processed: str = "processed_ts") -> DataFrame:
    """What to do with each key of either table: keys, action, copies, latest arrival, latest handling.

    'add' a key that only ``work`` has, 'remove' one that only ``target`` has, 'redo' one that arrived again
    since it was handled and 'keep' the others.  Incomplete keys of ``work`` are left out."""
    wanted = work.dropna(subset=list(keys)).groupBy(*keys).agg(F.max(arrived).alias(arrived))
    present = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.max(processed).alias(processed))
    action = (F.when(F.col("copies").isNull(), "add").when(F.col(arrived).isNull(), "remove")
              .when(F.col(arrived) > F.col(processed), "redo").otherwise("keep"))
    return wanted.join(present, list(keys), "full").select(
        *keys, action.alias("action"), F.coalesce("copies", F.lit(0)).cast("long").alias("copies"), arrived, processed)


def repair_target(plan: DataFrame, work: DataFrame, target: DataFrame, keys: Sequence[str], order: Sequence[str],
                  handler: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """Write the target that ``plan`` (see :func:`repair_plan`) asks for, with one row per key, and read it back.

    ``handler`` turns keys into target rows and gets only those to add or redo.  Of the copies of a kept key
    the one greatest in ``order`` stays.  Raises an error if a work item still lacks a target row."""
    fresh = handler(plan.where("action IN ('add', 'redo')").select(*keys))
    kept = latest_per_key(target, keys, order).join(plan.where("action = 'keep'").select(*keys), list(keys), "left_semi")
    kept.select(*target.columns).unionByName(fresh).write.parquet(path)
    repaired = target.sparkSession.read.schema(target.schema).parquet(path)
    if missed_keys(work, repaired, keys).take(1):
        raise RuntimeError(f"work items without a target row in {path}")
    return repaired


def version_seen(asked: DataFrame, asked_ts: str, versions: DataFrame, version_ts: str, keys: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """``asked`` with the version of its key that was current at ``asked_ts``, and ``newer_versions``.

    The version is the row of ``versions`` with the greatest ``version_ts`` at or before ``asked_ts``, ties going
    to the greatest ``values``; it adds ``seen_<version_ts>`` and ``values``, NULL if there is none.  ``newer_versions`` counts
    later times.  Both tables are scanned together in order of time, split by day, so that a key with many
    rows on both sides neither pairs them up nor lands in one task."""
    best = F.max(F.struct(*values)).alias("_version")
    moments = versions.groupBy(*keys, F.col(version_ts).alias("_at")).agg(best).withColumn("_asked", F.lit(None).cast(asked.schema))
    questions = asked.select(*keys, F.col(asked_ts).alias("_at"), F.lit(None).cast(moments.schema["_version"].dataType).alias("_version"),
                             F.struct(*asked.columns).alias("_asked"))
    both = moments.unionByName(questions).withColumn("_is_asked", F.col("_asked").isNotNull())
    order, by, day = ["_at", "_is_asked"], list(keys), F.to_date("_at")
    both = segmented_scan(both, (~F.col("_is_asked")).cast("long"), F.lit(False), order, by, "sum", day, "_number")
    current = F.when(~F.col("_is_asked"), F.struct("_at", "_version"))
    both = segmented_scan(both, current, F.lit(False), order, by, "max", day, "_seen")
    total = moments.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    return both.where("_is_asked").join(total, by, "left").select(
        "_asked.*", F.col("_seen._at").alias(f"seen_{version_ts}"), *[F.col("_seen._version")[v].alias(v) for v in values],
        (F.coalesce("_total", F.lit(0)) - F.col("_number")).cast("long").alias("newer_versions"))


def refresh_daily(rows: DataFrame, day: Column, arrived: str, summarise: Callable[[DataFrame], DataFrame], path: str,
                  until: Column | None = None) -> DataFrame:
    """Bring a table of daily summaries up to date and return the days it rewrote.

    ``summarise`` gets all rows of some days, with the column ``day``, and returns summaries that keep it.
    Only days with rows that arrived since the last refresh are written again; ``path/reached`` holds the time up to
    which arrivals count.  Rows that arrive at or after ``until`` wait for the next refresh."""
    spark = rows.sparkSession
    rows = rows.withColumn("day", day)
    if until is not None:
        rows = rows.where(F.col(arrived) < until)
    kind = dict(rows.dtypes)[arrived]
    reached = read_or_empty(spark, f"{path}/reached", f"at {kind}").agg(F.max("at").cast("string")).first()[0]
    new = rows if reached is None else rows.where(F.col(arrived) >= F.lit(reached).cast(kind))
    # few: one row per calendar day
    touched = [r[0] for r in new.select("day").distinct().collect()]
    (summarise(rows.where(F.col("day").isin(touched))).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{path}/days"))
    # the next refresh starts where this one was told to stop, or behind the latest row seen
    mark = until if until is not None else F.col("last") + F.expr("INTERVAL '0.000001' SECOND")
    new.agg(F.max(arrived).alias("last")).select(mark.cast(kind).alias("at")).where("at IS NOT NULL").write.mode("append").parquet(
        f"{path}/reached")
    return spark.createDataFrame([(d,) for d in touched], "day DATE")
