"""Jobs that run, split or restore the crawls of the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.jobs._common import KEYS, SHARD_MARK, complete_key, work
from keystride.plans import registry as G
from keystride.plans.recovery import rebuilt_checkpoints
from keystride.session import new_run_dir
from keystride.sources.tables import SCHEMAS, append_log, read_table

N_SHARDS = 8


def job_reshard(spark: SparkSession, base: str) -> DataFrame:
    """Split what unfinished jobs have left into up to eight shard jobs each, and register those instead."""
    jobs, log = read_table(spark, base, "crawl_job"), read_table(spark, base, "crawl_iteration")
    shards = G.remaining_shards(G.runnable_jobs(jobs, "work_item", KEYS), log, work(spark, base), KEYS, N_SHARDS)
    run = new_run_dir(spark, "job_reshard")
    shards.write.parquet(f"{run}/shards")
    shards = spark.read.schema(shards.schema).parquet(f"{run}/shards")
    G.replace_by_shards(jobs, shards).write.parquet(f"{run}/crawl_job")
    return shards


def log_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Every job's resume point worked out from the target, and a new log that starts there."""
    jobs = G.runnable_jobs(read_table(spark, base, "crawl_job"), "work_item", KEYS)
    handled = read_table(spark, base, "crawl_target").where(complete_key())
    points = rebuilt_checkpoints(jobs, work(spark, base), handled, KEYS)
    run = new_run_dir(spark, "log_rebuild")
    points.write.parquet(f"{run}/points")
    points = spark.read.schema(points.schema).parquet(f"{run}/points")
    now = F.current_timestamp().cast("timestamp_ntz")
    append_log(points.where("resume_tuple IS NOT NULL").select(
        "job_id", F.lit(1).cast("long").alias("iteration_num"), F.lit(None).cast("long").alias("resume_iteration_num"),
        F.col("resume_tuple").alias("chunk_last_tuple"), F.lit(0).cast("decimal(20,0)").alias("process_id"),
        now.alias("started_ts"), now.alias("fetched_ts"), now.alias("logged_ts")), f"{run}/log")
    return points
