"""Forward-only processing of a growing workset.

A row is processed when its key is greater than every complete key that
arrived strictly earlier (rows with equal ``arrived_ts`` arrive together);
otherwise it is a late row, at or behind the checkpoint, and is skipped.  Arrival
times decide, not the order in which files reach the stream.

The batch form computes, for every distinct arrival time, the greatest key that
arrived before it.  That is a running maximum over the global arrival order, so
it is split by ranges of arrival times with about equal numbers of rows: each
range is scanned on its own and the maxima of earlier ranges are carried in.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystride.functions.tuples import key_tuple_json
from keystride.session import materialize
from keystride.sources.tables import read_or_empty
from keystride.streaming.arrivals import DAY, land, landed, latest_days
from keystride.streaming.sinks import write_batch

_UNB = Window.unboundedPreceding


def prior_max_key(rows: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Per distinct ``ts``: ``_prior``, the greatest key among rows with a strictly earlier ``ts``."""
    per_ts = rows.groupBy(ts).agg(F.max(F.struct(*[F.col(k) for k in keys])).alias("_m"))
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_ts = materialize(per_ts.repartitionByRange(ranges, ts).withColumn("_b", F.spark_partition_id()))
    w = Window.partitionBy("_b").orderBy(ts)
    per_ts = per_ts.withColumn("_incl", F.max("_m").over(w.rowsBetween(_UNB, 0)))
    per_ts = per_ts.withColumn("_local", F.lag("_incl").over(w))
    buckets = per_ts.groupBy("_b").agg(F.max("_m").alias("_bm"))
    # one row per range
    carry = buckets.select("_b", F.max("_bm").over(Window.orderBy("_b").rowsBetween(_UNB, -1)).alias("_carry"))
    out = per_ts.join(carry, "_b")
    return out.select(ts, F.greatest(F.col("_carry"), F.col("_local")).alias("_prior"))


def _complete(keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def classify_arrivals(rows: DataFrame, keys: Sequence[str], ts: str,
                      carried: dict | None = None) -> DataFrame:
    """Complete-key rows with ``_prior`` (checkpoint they met) and ``processed``.
    ``carried`` is the checkpoint left by earlier batches, if any."""
    complete = rows.where(_complete(keys))
    prior = prior_max_key(complete, keys, ts)
    if carried is not None:
        lit = F.struct(*[F.lit(carried[k]).cast(t).alias(k) for k, t in
                         zip(keys, [dict(rows.dtypes)[k] for k in keys])])
        prior = prior.withColumn("_prior", F.greatest(F.col("_prior"), lit))
    key = F.struct(*[F.col(k) for k in keys])
    out = complete.join(prior, ts)
    return out.withColumn("processed", F.col("_prior").isNull() | (key > F.col("_prior")))


@dataclass(frozen=True)
class ForwardCrawl:
    """A forward-only crawl that keeps everything it knows below the folder ``run``.

    Stream batches are stored by day of arrival (:meth:`land`), with incomplete keys put aside in
    ``run/quarantine``.  :meth:`advance` crawls days in order from the checkpoint before them: it
    writes their processed rows and then appends one checkpoint per day to the log.  A day's latest
    checkpoint says which of its rows count, so a crash in between, a replayed batch or a day crawled again
    because a late file reached it leave nothing behind."""

    run: str
    keys: tuple[str, ...]
    row_schema: str
    ts: str = "arrived_ts"
    job_id: int = 1

    def _types(self, prefix: str = "") -> str:
        types = dict(f.strip().split(" ", 1) for f in self.row_schema.split(","))
        return ", ".join(f"{prefix}{k} {types[k]}" for k in self.keys)

    def land(self, batch: DataFrame, batch_id: int) -> list[_dt.date]:
        """Store a stream batch and return the days it touched."""
        complete = _complete(self.keys)
        batch.persist()
        try:
            write_batch(batch.where(~complete), f"{self.run}/quarantine", batch_id)
            return land(batch.where(complete).select(*self.keys, self.ts), f"{self.run}/arrivals", batch_id, self.ts)
        finally:
            batch.unpersist()

    def log(self, spark: SparkSession) -> DataFrame:
        """The checkpoint of every crawled day; days without processed rows have no iteration_num."""
        return latest_days(spark, f"{self.run}/log", f"{self._types('top_')}, {DAY} DATE, {_LOG}")

    def processed(self, spark: SparkSession) -> DataFrame:
        """The processed rows of all crawled days: keys, arrival time and day."""
        rows = read_or_empty(spark, f"{self.run}/target", f"{self._types()}, {self.ts} TIMESTAMP_NTZ, {DAY} DATE, batch_id LONG")
        log = read_or_empty(spark, f"{self.run}/log", f"{DAY} DATE, batch_id LONG")
        owners = log.groupBy(DAY).agg(F.max("batch_id").alias("batch_id"))
        return rows.join(owners, [DAY, "batch_id"], "left_semi").drop("batch_id")

    def advance(self, spark: SparkSession, version: int, first: _dt.date | None = None, until: _dt.date | None = None) -> None:
        """Crawl the stored days from ``first`` (default: the day after the last checkpoint) to before ``until``.

        ``version`` must be higher than that of every call before, except to repeat a call that failed."""
        log = read_or_empty(spark, f"{self.run}/log", f"{self._types('top_')}, {DAY} DATE, {_LOG}, batch_id LONG").where(
            F.col("batch_id") < version)
        latest = F.max_by(F.struct(*[f"top_{k}" for k in self.keys], "iteration_num"), "batch_id").alias("l")
        known = log.groupBy(DAY).agg(latest).select(DAY, "l.*")
        if first is not None:
            known = known.where(F.col(DAY) < first)
        top = F.max(F.struct(*[f"top_{k}" for k in self.keys]))
        last, reached, iterations = known.agg(F.max(DAY), top, F.max("iteration_num")).first()
        rows = landed(spark, f"{self.run}/arrivals", f"{self._types()}, {self.ts} TIMESTAMP_NTZ").drop("batch_id")
        if first is not None or last is not None:
            rows = rows.where(F.col(DAY) >= first if first is not None else F.col(DAY) > last)
        if until is not None:
            rows = rows.where(F.col(DAY) < until)
        started = _ntz(_now())
        carried = None if reached is None else dict(zip(self.keys, reached, strict=True))
        seen = materialize(classify_arrivals(rows, self.keys, self.ts, carried))
        fetched = _ntz(_now())
        write_batch(seen.where("processed").select(*self.keys, self.ts, DAY), f"{self.run}/target", version)
        key = F.struct(*self.keys)
        done = F.when(F.col("processed"), key)
        days = seen.groupBy(DAY).agg(F.max(key).alias("_top"), F.max(done).alias("_last"), F.countDistinct(done).alias("key_count"),
                                     F.count(done).alias("row_count"))
        # one row per day of arrival
        number = F.sum(F.col("_last").isNotNull().cast("long")).over(Window.orderBy(DAY)) + (iterations or 0)
        days = days.withColumn("iteration_num", F.when(F.col("_last").isNotNull(), number))
        write_batch(days.select(
            *[F.col("_top")[k].alias(f"top_{k}") for k in self.keys], DAY, F.lit(self.job_id).cast("long").alias("job_id"), "iteration_num",
            F.when(F.col("iteration_num") > 1, F.col("iteration_num") - 1).alias("resume_iteration_num"),
            F.when(F.col("_last").isNotNull(), key_tuple_json(*[F.col("_last")[k] for k in self.keys])).alias("chunk_last_tuple"),
            "key_count", "row_count", started.alias("started_ts"), fetched.alias("fetched_ts"), _ntz(_now()).alias("logged_ts"),
            F.lit(version).cast("long").alias("version")), f"{self.run}/log", version)


_LOG = ("job_id LONG, iteration_num LONG, resume_iteration_num LONG, chunk_last_tuple STRING, key_count LONG, row_count LONG, "
        "started_ts TIMESTAMP_NTZ, fetched_ts TIMESTAMP_NTZ, logged_ts TIMESTAMP_NTZ, version LONG")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _ntz(value: _dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
