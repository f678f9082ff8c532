"""Shard jobs: equal-width assignment and balance, estimates, balanced bounds,
registration of shard jobs and the sharded crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystride.jobs._common import KEYS, SHARD_MARK, complete_key, product_handler, quarantine, work
from keystride.operators import shards as S
from keystride.plans.crawl import CrawlJob, ranges_frame, run_crawl
from keystride.functions.tuples import key_tuple_json
from keystride.plans.registry import named_jobs, with_shard_jobs
from keystride.session import new_run_dir
from keystride.sources.tables import SCHEMAS, read_table

N_SHARDS = 8
MIN_TUPLE = (0, 0)
SHARD_CHUNK = 80


def _bounds(spark, base):
    """Lowest and highest first key; an empty workset counts as one with the key 0."""
    low, high = S.key_bounds(work(spark, base), "ordinal1")
    return int(low or 0), int(high or 0)


def _labelled_keys(spark, base):
    low, high = _bounds(spark, base)
    rows = work(spark, base).where(complete_key())
    return S.shard_assign(rows, KEYS, low, high, N_SHARDS, MIN_TUPLE)


def shard_assign(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width shard of every distinct key (NULL when in no shard)."""
    return _labelled_keys(spark, base).select(*KEYS, "shard").distinct()


def shard_balance(spark: SparkSession, base: str) -> DataFrame:
    """Keys, rows, 80-key chunks and row share per equal-width shard."""
    labelled = _labelled_keys(spark, base)
    per_key = labelled.groupBy("shard", *KEYS).agg(F.count(F.lit(1)).alias("n"))
    per_shard = per_key.groupBy("shard").agg(F.count(F.lit(1)).alias("keys"), F.sum("n").alias("rows"))
    # one row per shard (at most nine), so the grand total over one window is bounded
    total = F.sum("rows").over(Window.partitionBy())
    return per_shard.select("shard", "keys", "rows",
                            F.ceil(F.col("keys") / F.lit(SHARD_CHUNK)).cast("bigint").alias("chunks"),
                            (F.col("rows") / total).alias("share"))


def approx_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct keys per shard (1 % relative error) and exact rows."""
    labelled = _labelled_keys(spark, base)
    return labelled.groupBy("shard").agg(
        F.approx_count_distinct(F.xxhash64(*KEYS), rsd=0.01).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).alias("rows"))


def balanced_shard_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Eight shard end keys holding equal numbers of distinct keys."""
    return S.balanced_bounds(work(spark, base), KEYS, N_SHARDS)


def register_sharded_job(spark: SparkSession, base: str) -> DataFrame:
    """Register eight equal-width shard jobs titled 'backfill' in a copy of the registry."""
    low, high = _bounds(spark, base)
    ranges = S.shard_ranges(spark, list(KEYS), low, high, N_SHARDS, MIN_TUPLE)
    jobs = read_table(spark, base, "crawl_job")
    path = new_run_dir(spark, "register_sharded_job") + "/crawl_job"
    with_shard_jobs(jobs, ranges, "backfill", KEYS, "work_item", "product", SHARD_CHUNK).write.parquet(path)
    registry = spark.read.schema(SCHEMAS["crawl_job"]).parquet(path)
    added = named_jobs(registry, "backfill").join(jobs.select("job_id"), "job_id", "left_anti")
    return added.select(F.substring_index("job_name", SHARD_MARK, -1).cast("int").alias("shard"), "job_name", "ordinal_columns",
                        "chunk_min", "is_forward_only", "boundary_start_tuple", "boundary_end_tuple")


def crawl_sharded(spark: SparkSession, base: str) -> DataFrame:
    """All eight shards crawled in one plan, 80 keys per chunk, each with its own log."""
    low, high = _bounds(spark, base)
    w = S.shard_width(low, high, N_SHARDS)
    run = new_run_dir(spark, "crawl_sharded")
    rows = quarantine(work(spark, base), complete_key(), f"{run}/quarantine")
    jobs = [CrawlJob(i, KEYS, SHARD_CHUNK, (low + i * w, 0), (low + (i + 1) * w, 0), f"shard {i}")
            for i in range(N_SHARDS)]
    ranges = ranges_frame(spark, jobs, ["bigint", "bigint"])
    starts = ranges.select("job_id", key_tuple_json("start_0", "start_1").alias("chunk_last_tuple"))
    offsets = ranges.select("job_id", F.lit(1).cast("bigint").alias("iteration_offset"))
    result = run_crawl(rows, ranges, KEYS, f"{run}/log", f"{run}/target", product_handler,
                       start_tuples=starts, iteration_offsets=offsets, chunks_per_partition=64)
    return result.chunks.select(F.col("job_id").cast("int").alias("shard"), "chunk_no", "last_ordinal1",
                                "last_ordinal2", "key_count", "row_count")


# Reference SQL (DuckDB dialect): equal-width shards of the first key column.
_SHARDED = """
WITH b AS (SELECT min(ordinal1) AS lo, CAST(ceil((max(ordinal1) - min(ordinal1)) / 8.0) AS BIGINT) AS w FROM work_item),
k AS (SELECT ordinal1, ordinal2, count(*) AS c FROM work_item
      WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL GROUP BY ordinal1, ordinal2),
s AS (SELECT k.*, (SELECT min(i) FROM range(8) t(i)
        WHERE (k.ordinal1 > b.lo + i * b.w OR (k.ordinal1 = b.lo + i * b.w AND k.ordinal2 > 0))
          AND (k.ordinal1 < b.lo + (i + 1) * b.w OR (k.ordinal1 = b.lo + (i + 1) * b.w AND k.ordinal2 <= 0))
      ) AS shard FROM k, b)
"""

SHARD_LABELS_SQL = _SHARDED + "SELECT ordinal1, ordinal2, CAST(shard AS INTEGER) AS shard FROM s"

SHARD_BALANCE_SQL = _SHARDED + """
SELECT CAST(shard AS INTEGER) AS shard, count(*) AS keys, CAST(sum(c) AS BIGINT) AS rows,
  CAST(ceil(count(*) / 80.0) AS BIGINT) AS chunks, sum(c) / (SELECT sum(c) FROM s) AS share
FROM s GROUP BY shard
"""

SHARDED_CHECKPOINTS_SQL = _SHARDED + """
, r AS (SELECT *, (row_number() OVER (PARTITION BY shard ORDER BY ordinal1, ordinal2) - 1) // 80 + 1 AS chunk_no
        FROM s WHERE shard IS NOT NULL)
SELECT CAST(shard AS INTEGER) AS shard, chunk_no, max_by(ordinal1, (ordinal1, ordinal2)) AS last_ordinal1,
  max_by(ordinal2, (ordinal1, ordinal2)) AS last_ordinal2, count(*) AS key_count, CAST(sum(c) AS BIGINT) AS row_count
FROM r GROUP BY shard, chunk_no
"""
