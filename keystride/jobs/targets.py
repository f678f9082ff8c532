"""Jobs over what crawls wrote: repaired, committed and traced targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.functions.tuples import key_range_condition
from keystride.jobs._common import KEYS, complete_key, product_handler, quarantine, work
from keystride.operators.merge import missed_keys
from keystride.plans.crawl import CrawlJob, committed_table, crawl_table, plan_chunks, ranges_frame, sink_table, write_chunks
from keystride.plans.versions import repair_plan, repair_target, version_seen
from keystride.session import new_run_dir
from keystride.sources.tables import read_or_empty, read_table

_TYPES = ["bigint", "bigint"]
REPAIR_JOB = 0


def handled_now(keys: DataFrame) -> DataFrame:
    """Target rows for keys that the repair handles."""
    return keys.select(F.lit(REPAIR_JOB).cast("long").alias("job_id"), *KEYS, F.current_timestamp().cast("timestamp_ntz").alias("processed_ts"),
                       F.lit(0).cast("decimal(20,0)").alias("process_id"))


def target_repair(spark: SparkSession, base: str, handler=handled_now) -> DataFrame:
    """What the target lacks, has too much or holds outdated, and a repaired target without any of it."""
    run = new_run_dir(spark, "target_repair")
    items, target = work(spark, base), read_table(spark, base, "crawl_target")
    plan = repair_plan(items, target, KEYS)
    plan.write.parquet(f"{run}/plan")
    plan = spark.read.schema(plan.schema).parquet(f"{run}/plan")
    repair_target(plan, items, target, KEYS, ["processed_ts", "job_id", "process_id"], handler, f"{run}/crawl_target")
    return plan


def handled_versions(spark: SparkSession, base: str) -> DataFrame:
    """Each handled key with the version of its work item that the crawl saw."""
    handled = read_table(spark, base, "crawl_target").distinct()
    return version_seen(handled, "processed_ts", work(spark, base), "arrived_ts", KEYS, ["weight", "score", "region"]).select(
        "job_id", *KEYS, "processed_ts", "process_id", "seen_arrived_ts", "weight", "score", "region", "newer_versions")


def chunk_block_sink(spark: SparkSession, base: str, run: str | None = None, blocks: int | None = None) -> DataFrame:
    """The target of a crawl written in blocks of 16 chunks of 300 keys.

    With ``run`` the crawl of that folder goes on, and ``blocks`` stops it after so many more."""
    run = run or new_run_dir(spark, "chunk_block_sink")
    rows = work(spark, base).where(complete_key())
    crawl_table(rows, CrawlJob(1, KEYS, 300), f"{run}/log", f"{run}/target", product_handler, chunks_per_partition=16,
                chunks_per_wave=None if blocks is None else 16, max_waves=blocks)
    return sink_table(spark, f"{run}/target").select(
        *KEYS, "product", F.col("chunk_no").alias("iteration_num"), F.col("chunk_block").cast("long").alias("block_start"))


def committed_target(spark: SparkSession, base: str) -> DataFrame:
    """Blocks that a reader finds in the target after one crawl crashed and a second one finished.

    The first run commits a block of 16 chunks of 80 keys and dies with two more written; the
    second goes on from the commits in blocks of 64 chunks."""
    run = new_run_dir(spark, "committed_target")
    log, target = f"{run}/log", f"{run}/target"
    rows = quarantine(work(spark, base), complete_key(), f"{run}/quarantine")
    job = CrawlJob(1, KEYS, 80)
    crawl_table(rows, job, log, target, product_handler, chunks_per_wave=16, chunks_per_partition=16, max_waves=1,
                process_id=1, committed=True)
    # what the process had written when it died
    unfinished = plan_chunks(rows, ranges_frame(spark, [job], _TYPES), KEYS).where("chunk_no BETWEEN 17 AND 48")
    write_chunks(product_handler(unfinished), target, 16, process_id=1)
    crawl_table(rows, job, log, target, product_handler, chunks_per_partition=64, process_id=2, committed=True)
    last = F.max(F.struct(*KEYS)).alias("last")
    blocks = committed_table(spark, target, log).groupBy("process", "chunk_block").agg(
        F.min("chunk_no").alias("first_chunk"), F.max("chunk_no").alias("last_chunk"), last, F.count(F.lit(1)).alias("key_count"))
    return blocks.select(F.substring("process", 2, 20).cast("int").alias("run"), "first_chunk", "last_chunk",
                         *[F.col("last")[k].alias(f"last_{k}") for k in KEYS], "key_count")


PRIORITY_RANGES = (((1000100, 0), (1000300, 63)), ((1000350, 0), (1000500, 63)))


def _with_rows(chunk: DataFrame) -> DataFrame:
    return chunk.select("job_id", "chunk_no", *KEYS, "row_count")


def priority_ranges_crawl(spark: SparkSession, base: str, run: str | None = None, **stop) -> DataFrame:
    """Chunks of one job that crawls two urgent key ranges first and then everything else.

    Calling it again with the same folder ``run`` goes on where a stopped or crashed call ended.  In the
    result, ``run`` is 1 or 2 for the urgent ranges and 3 for the rest."""
    folder = run or new_run_dir(spark, "priority_ranges_crawl")
    log, target = f"{folder}/log", f"{folder}/target"
    rows = work(spark, base).where(complete_key())
    for start, end in [*PRIORITY_RANGES, (None, None)]:
        left = rows
        if read_or_empty(spark, log, "iteration_num LONG").take(1):
            left = rows.join(committed_table(spark, target, log).select(*KEYS), list(KEYS), "left_anti")
        # handled keys are left out, so only the numbering has to go on
        if not crawl_table(left, CrawlJob(1, KEYS, 300, start, end), log, target, _with_rows, go_on=False, committed=True,
                           chunks_per_partition=64, **stop).finished:
            break
    else:
        if missed_keys(rows, committed_table(spark, target, log), KEYS).take(1):
            raise RuntimeError(f"work items without a target row in {target}")
    chunks = committed_table(spark, target, log).groupBy("chunk_no").agg(
        F.max(F.struct(*KEYS)).alias("last"), F.count(F.lit(1)).alias("key_count"), F.sum("row_count").alias("row_count"))
    chunks = chunks.select(F.col("chunk_no").alias("iteration_num"), "last.*", "key_count", "row_count")
    first, second = (key_range_condition(KEYS, *ends) for ends in PRIORITY_RANGES)
    return chunks.select(F.when(first, 1).when(second, 2).otherwise(3).alias("run"), "iteration_num",
                         *[F.col(k).alias(f"last_{k}") for k in KEYS], "key_count", "row_count")


# Reference SQL (DuckDB dialect) stating what the jobs above return.
REPAIR_ACTIONS_SQL = """
WITH w AS (SELECT ordinal1, ordinal2, max(arrived_ts) AS arrived_ts FROM work_item
           WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL GROUP BY ALL),
t AS (SELECT ordinal1, ordinal2, count(*) AS copies, max(processed_ts) AS processed_ts FROM crawl_target GROUP BY ALL)
SELECT ordinal1, ordinal2, CASE WHEN copies IS NULL THEN 'add' WHEN arrived_ts IS NULL THEN 'remove'
    WHEN arrived_ts > processed_ts THEN 'redo' ELSE 'keep' END AS action,
  coalesce(copies, 0) AS copies, arrived_ts, processed_ts
FROM w FULL JOIN t USING (ordinal1, ordinal2)
"""

SEEN_VERSIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM crawl_target),
v AS (SELECT t.*, w.arrived_ts, w.weight, w.score, w.region, row_number() OVER (
        PARTITION BY t.job_id, t.ordinal1, t.ordinal2, t.processed_ts, t.process_id
        ORDER BY w.arrived_ts DESC NULLS LAST, w.weight DESC NULLS LAST, w.score DESC NULLS LAST, w.region DESC NULLS LAST) AS n
      FROM t LEFT JOIN work_item w ON w.ordinal1 = t.ordinal1 AND w.ordinal2 = t.ordinal2 AND w.arrived_ts <= t.processed_ts)
SELECT job_id, ordinal1, ordinal2, processed_ts, process_id, arrived_ts AS seen_arrived_ts, weight, score, region,
  (SELECT count(DISTINCT w.arrived_ts) FROM work_item w
   WHERE w.ordinal1 = v.ordinal1 AND w.ordinal2 = v.ordinal2 AND w.arrived_ts > v.processed_ts) AS newer_versions
FROM v WHERE n = 1
"""

BLOCK_ROWS_SQL = """
SELECT ordinal1, ordinal2, ordinal1 * ordinal2 AS product, (r - 1) // 300 + 1 AS iteration_num, (r - 1) // 4800 * 16 + 1 AS block_start
FROM (SELECT ordinal1, ordinal2, row_number() OVER (ORDER BY ordinal1, ordinal2) AS r FROM work_item
      WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL GROUP BY ordinal1, ordinal2)
"""

COMMITTED_BLOCKS_SQL = """
WITH k AS (SELECT ordinal1, ordinal2, (row_number() OVER (ORDER BY ordinal1, ordinal2) - 1) // 80 + 1 AS c FROM work_item
           WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL GROUP BY ordinal1, ordinal2),
b AS (SELECT *, CASE WHEN c <= 16 THEN 0 ELSE (c - 17) // 64 + 1 END AS block FROM k)
SELECT CASE WHEN block = 0 THEN 1 ELSE 2 END AS run, min(c) AS first_chunk, max(c) AS last_chunk,
  max((ordinal1, ordinal2))[1] AS last_ordinal1, max((ordinal1, ordinal2))[2] AS last_ordinal2, count(*) AS key_count
FROM b GROUP BY block
"""

PRIORITY_CHUNKS_SQL = """
WITH k AS (SELECT ordinal1, ordinal2, count(*) AS n, CASE
             WHEN (ordinal1, ordinal2) > (1000100, 0) AND (ordinal1, ordinal2) <= (1000300, 63) THEN 1
             WHEN (ordinal1, ordinal2) > (1000350, 0) AND (ordinal1, ordinal2) <= (1000500, 63) THEN 2 ELSE 3 END AS run
           FROM work_item WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL GROUP BY ordinal1, ordinal2),
c AS (SELECT *, (row_number() OVER (PARTITION BY run ORDER BY ordinal1, ordinal2) - 1) // 300 AS c FROM k)
SELECT run, row_number() OVER (ORDER BY run, c) + 1 AS iteration_num, max((ordinal1, ordinal2))[1] AS last_ordinal1,
  max((ordinal1, ordinal2))[2] AS last_ordinal2, count(*) AS key_count, CAST(sum(n) AS BIGINT) AS row_count
FROM c GROUP BY run, c
"""
