"""Reports over the checkpoint log: progress, audits, runs, throughput and timing.

The log has one row per committed chunk, so it is about ``1 / chunk_size`` the
size of the workset.  Exact copies of log rows are collapsed first wherever a
report counts rows.  "Latest" always means the row with the highest
``iteration_num`` of a job.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystride.functions.tuples import json_tuple_number, json_tuple_order_key
from keystride.operators.ranking import with_global_position, with_weighted_rank

SHARD_MARK = " --- thread #"


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microseconds, as a double.  Computed on the
    wall-clock values, so the session time zone (and its DST changes) plays no part."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


def ntz_literal(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def latest_rows(log: DataFrame) -> DataFrame:
    """Per job the log row with the highest ``iteration_num``; all log columns kept."""
    cols = [c for c in log.columns]
    best = log.groupBy("job_id").agg(F.max_by(F.struct(*cols), F.col("iteration_num")).alias("_l"))
    return best.select(*[F.col("_l")[c].alias(c) for c in cols])


def crawl_progress(jobs: DataFrame, log: DataFrame, now: _dt.datetime) -> DataFrame:
    """Percent done, time remaining and the last chunk's fetch, run and idle seconds."""
    last = latest_rows(log)
    earliest = (log.alias("e").join(last.select("job_id", F.col("iteration_num").alias("_lit"),
                                                F.col("process_id").alias("_lpid")), "job_id")
                .where((F.col("process_id") == F.col("_lpid")) & (F.col("iteration_num") < F.col("_lit")))
                .groupBy("job_id").agg(F.min_by(F.struct("logged_ts", "chunk_last_tuple"),
                                                F.col("iteration_num")).alias("_e")))
    j = (jobs.select("job_id", "job_name", F.col("chunk_min").alias("chunk_size"),
                     "boundary_start_tuple", "boundary_end_tuple")
         .join(last, "job_id").join(earliest, "job_id", "left"))
    start0 = json_tuple_number(F.col("boundary_start_tuple"), 0)
    end0 = json_tuple_number(F.col("boundary_end_tuple"), 0)
    l0 = json_tuple_number(F.col("chunk_last_tuple"), 0)
    e0 = json_tuple_number(F.col("_e.chunk_last_tuple"), 0)
    sample_secs = seconds_between(F.col("logged_ts"), F.col("_e.logged_ts"))
    sample_size = l0 - e0
    remaining = end0 - l0
    now_lit = ntz_literal(now)
    return j.select(
        "job_id", "job_name", "chunk_size", "boundary_start_tuple", "boundary_end_tuple", "chunk_last_tuple",
        "process_id",
        seconds_between(F.col("fetched_ts"), F.col("started_ts")).alias("fetch_secs"),
        seconds_between(F.col("logged_ts"), F.col("fetched_ts")).alias("exec_secs"),
        seconds_between(now_lit, F.col("logged_ts")).alias("idle_secs"),
        sample_secs.alias("sample_secs"), sample_size.alias("sample_size"), remaining.alias("remaining_size"),
        (_safe_div(l0 - start0, end0 - start0) * 100).alias("pct"),
        (_safe_div(remaining, sample_size) * sample_secs).alias("remaining_secs"))


def log_audit(log: DataFrame) -> DataFrame:
    """Per log row: consecutive numbering, and no third checkpoint between the row and
    its predecessor (the row with ``iteration_num - 1``)."""
    rows = log.distinct().withColumn("_k", json_tuple_order_key(F.col("chunk_last_tuple")))
    # ranks run on from job to job; only their differences within a job count below
    places = with_weighted_rank(rows.groupBy("job_id", "_k").agg(F.count(F.lit(1)).alias("_n")), ["job_id", "_k"],
                                "_n", "_rank")
    places = places.select(F.col("job_id").alias("_job"), F.col("_k").alias("_key"), (F.col("_rank") - 1).alias("_lt"),
                           (F.col("_rank") - 1 + F.col("_n")).alias("_le"))
    ranked = rows.join(places, F.col("job_id").eqNullSafe(F.col("_job")) & F.col("_k").eqNullSafe(F.col("_key")))
    prev = ranked.select("job_id", (F.col("iteration_num") + 1).alias("iteration_num"),
                         F.col("_k").alias("_pk"), F.col("_lt").alias("_plt"), F.lit(True).alias("_has_prev"))
    j = ranked.join(prev, ["job_id", "iteration_num"], "left")
    has_prev = F.coalesce(F.col("_has_prev"), F.lit(False))
    consecutive = F.coalesce(F.col("resume_iteration_num") == F.col("iteration_num") - 1, F.lit(False)) | (
        ~has_prev & F.col("resume_iteration_num").isNull())
    between = F.col("_le") - F.col("_plt") - 2
    ordered = F.when(~has_prev, F.lit(None).cast("boolean")).when(
        F.col("_pk") > F.col("_k"), F.lit(True)).otherwise(between <= 0)
    return j.select("job_id", "iteration_num", consecutive.alias("is_consecutive"), ordered.alias("is_ordered"))


def run_segments(log: DataFrame) -> DataFrame:
    """Runs of a job: maximal stretches of consecutive log rows with one process."""
    rows = with_global_position(log.distinct(), ["job_id", "iteration_num"], "_at")
    before = rows.select((F.col("_at") + 1).alias("_at"), F.col("job_id").alias("_job"), F.col("process_id").alias("_pid"),
                         F.lit(True).alias("_any"))
    same = F.col("_any").isNotNull() & F.col("_job").eqNullSafe(F.col("job_id")) & F.col("_pid").eqNullSafe(F.col("process_id"))
    flagged = rows.join(before, "_at", "left").withColumn("_new", F.when(same, 0).otherwise(1)).drop("_job", "_pid", "_any")
    # runs are numbered over all jobs by a distributed prefix sum, then from 1 in each job
    numbered = with_weighted_rank(flagged, ["_at"], "_new", "_run").withColumn("_run", F.col("_run") + F.col("_new"))
    first = numbered.groupBy(F.col("job_id").alias("_job")).agg(F.min("_run").alias("_first"))
    numbered = numbered.join(first, F.col("job_id").eqNullSafe(F.col("_job"))).withColumn(
        "run_no", F.col("_run") - F.col("_first") + 1)
    return numbered.groupBy("job_id", "run_no").agg(
        F.first("process_id").alias("process_id"),
        F.min("iteration_num").alias("first_iteration"), F.max("iteration_num").alias("last_iteration"),
        F.count(F.lit(1)).alias("chunks"), F.min("started_ts").alias("started_ts"),
        F.max("logged_ts").alias("ended_ts"),
        F.max_by("chunk_last_tuple", "iteration_num").alias("last_tuple")).select(
        "job_id", F.col("run_no").cast("bigint"), "process_id", "first_iteration", "last_iteration", "chunks",
        "started_ts", "ended_ts", "last_tuple")


def crawl_throughput(log: DataFrame) -> DataFrame:
    """Chunks, busy seconds and chunks per hour per job and process."""
    rows = log.distinct()
    agg = rows.groupBy("job_id", "process_id").agg(
        F.count(F.lit(1)).alias("chunks"), F.min("logged_ts").alias("first_logged_ts"),
        F.max("logged_ts").alias("last_logged_ts"),
        F.sum(seconds_between(F.col("logged_ts"), F.col("started_ts"))).alias("busy_secs"))
    hours = seconds_between(F.col("last_logged_ts"), F.col("first_logged_ts")) / F.lit(3600.0)
    return agg.withColumn("chunks_per_hour", _safe_div(F.col("chunks"), hours))


def chunk_timing_stats(log: DataFrame) -> DataFrame:
    """Mean fetch and run seconds, nearest-rank median and 95th percentile of run seconds.

    Percentiles come from a distributed rank of the distinct times, so no task holds a whole job."""
    rows = log.distinct().select(
        "job_id", seconds_between(F.col("fetched_ts"), F.col("started_ts")).alias("fetch"),
        seconds_between(F.col("logged_ts"), F.col("fetched_ts")).alias("exec"))
    times = rows.where("exec IS NOT NULL").groupBy("job_id", "exec").agg(F.count(F.lit(1)).alias("_n"))
    placed = with_weighted_rank(times, ["job_id", "exec"], "_n", "_rank")
    # ranks run on from job to job; a job's own begin at its first
    jobs = placed.groupBy(F.col("job_id").alias("_job")).agg(F.min("_rank").alias("_first"), F.sum("_n").alias("_all"))
    upto = F.col("_rank") - F.col("_first") + F.col("_n")
    percentiles = placed.join(jobs, F.col("job_id").eqNullSafe(F.col("_job"))).groupBy("_job").agg(
        *[F.min(F.when(upto * 100 >= F.col("_all") * p, F.col("exec"))).alias(f"p{p}_exec") for p in (50, 95)])
    stats = rows.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("chunks"), F.avg("fetch").alias("mean_fetch"), F.avg("exec").alias("mean_exec"),
        F.max("exec").alias("max_exec"), F.count(F.when(F.col("exec") < 0, 1)).alias("negative_exec"))
    return stats.join(percentiles, F.col("job_id").eqNullSafe(F.col("_job")), "left").select(
        "job_id", "chunks", "mean_fetch", "mean_exec", "p50_exec", "p95_exec", "max_exec", "negative_exec")


def stalled_crawls(jobs: DataFrame, log: DataFrame, now: _dt.datetime, threshold_hours: float) -> DataFrame:
    """Jobs whose latest checkpoint is older than the threshold while the end is not reached."""
    last = latest_rows(log)
    j = jobs.select("job_id", "job_name", "boundary_end_tuple").join(last, "job_id")
    idle = seconds_between(ntz_literal(now), F.col("logged_ts")) / F.lit(3600.0)
    below_end = F.col("boundary_end_tuple").isNull() | (
        json_tuple_order_key(F.col("chunk_last_tuple")) < json_tuple_order_key(F.col("boundary_end_tuple")))
    return (j.where((idle > threshold_hours) & F.coalesce(below_end, F.lit(False)))
            .select("job_id", "job_name", F.col("iteration_num").alias("last_iteration_num"),
                    idle.alias("idle_hours")))


def is_shard_job(name: Column) -> Column:
    """Shard jobs carry the exact text `` --- thread #`` in their name."""
    return F.instr(name, SHARD_MARK) > 0


def sharded_progress(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Per sharded title: shards, started shards, total and done width, overall percent."""
    shards = jobs.where(is_shard_job(F.col("job_name"))).select(
        "job_id", F.substring_index(F.col("job_name"), SHARD_MARK, 1).alias("title"),
        "boundary_start_tuple", "boundary_end_tuple")
    last = latest_rows(log).select("job_id", "chunk_last_tuple")
    j = shards.join(last, "job_id", "left")
    start0 = json_tuple_number(F.col("boundary_start_tuple"), 0)
    width = json_tuple_number(F.col("boundary_end_tuple"), 0) - start0
    done = F.when(F.col("chunk_last_tuple").isNull(), F.lit(0.0)).otherwise(
        json_tuple_number(F.col("chunk_last_tuple"), 0) - start0)
    agg = j.groupBy("title").agg(F.count(F.lit(1)).alias("shards"),
                                 F.count("chunk_last_tuple").alias("started_shards"),
                                 F.sum(width).alias("total_width"), F.sum(done).alias("done_width"))
    return agg.withColumn("pct", _safe_div(F.col("done_width"), F.col("total_width")) * 100)
