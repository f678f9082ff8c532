"""Jobs over the control tables: log reports, task queue, registry upkeep, sink merges
and ingestion of raw workset and log files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.jobs._common import KEYS, complete_key, quarantine, work
from keystride.operators import merge as M
from keystride.plans import registry as G
from keystride.plans import reports as P
from keystride.plans import tasks as T
from keystride.plans.crawl import resume_frame
from keystride.session import new_run_dir
from keystride.sources.tables import LOG_COLUMNS, SCHEMAS, append_log, read_log, read_table

REPORT_NOW = dt.datetime(2026, 4, 2)
QUEUE_NOW = dt.datetime(2026, 3, 10, 12)
OUTCOME_NOW = dt.datetime(2026, 3, 20)
STALL_HOURS = 24.0


def _t(spark, base, name):
    return read_table(spark, base, name)


def resume_point(spark: SparkSession, base: str) -> DataFrame:
    """Where each job's next run starts and the iteration number it logs next."""
    res = resume_frame(_t(spark, base, "crawl_job"), _t(spark, base, "crawl_iteration"))
    return res.select("job_id", "resume_tuple", "resume_iteration_num", "next_iteration_num")


def crawl_progress(spark: SparkSession, base: str) -> DataFrame:
    """Percent done, remaining time and last chunk timings per job, at 2026-04-02."""
    return P.crawl_progress(_t(spark, base, "crawl_job"), _t(spark, base, "crawl_iteration"), REPORT_NOW)


def log_audit(spark: SparkSession, base: str) -> DataFrame:
    """Numbering breaks and out-of-order checkpoints in the log."""
    return P.log_audit(_t(spark, base, "crawl_iteration"))


def log_compact(spark: SparkSession, base: str) -> DataFrame:
    """The log compacted to each job's latest checkpoint, written as a new log table."""
    run = new_run_dir(spark, "log_compact")
    compacted = P.latest_rows(_t(spark, base, "crawl_iteration").distinct())
    compacted.write.mode("overwrite").partitionBy("job_id").parquet(f"{run}/log")
    return read_log(spark, f"{run}/log")


def run_segments(spark: SparkSession, base: str) -> DataFrame:
    """Per job the runs of one process between restarts."""
    return P.run_segments(_t(spark, base, "crawl_iteration"))


def crawl_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Chunks and chunks per hour per job and process."""
    return P.crawl_throughput(_t(spark, base, "crawl_iteration"))


def chunk_timing_stats(spark: SparkSession, base: str) -> DataFrame:
    """Fetch and run time statistics per job."""
    return P.chunk_timing_stats(_t(spark, base, "crawl_iteration"))


def stalled_crawls(spark: SparkSession, base: str) -> DataFrame:
    """Jobs idle more than 24 hours at 2026-04-02 before reaching their end bound."""
    return P.stalled_crawls(_t(spark, base, "crawl_job"), _t(spark, base, "crawl_iteration"), REPORT_NOW,
                            STALL_HOURS)


def sharded_progress(spark: SparkSession, base: str) -> DataFrame:
    """Progress of each sharded title over its shard jobs."""
    return P.sharded_progress(_t(spark, base, "crawl_job"), _t(spark, base, "crawl_iteration"))


def available_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Tasks that may be picked up at 2026-03-10 12:00."""
    return T.available_tasks(_t(spark, base, "crawl_task"), QUEUE_NOW).select("task_id", "crawler_job_id")


def task_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Task and job counts per state at 2026-03-20."""
    return T.task_outcomes(_t(spark, base, "crawl_task"), OUTCOME_NOW)


def task_overview(spark: SparkSession, base: str) -> DataFrame:
    """Each task with its job's name and latest checkpoint."""
    return T.task_overview(_t(spark, base, "crawl_task"), _t(spark, base, "crawl_job"),
                           _t(spark, base, "crawl_iteration"))


def duplicate_processing(spark: SparkSession, base: str) -> DataFrame:
    """Keys the sink handled more than once."""
    return M.repeated_keys(_t(spark, base, "crawl_target"), KEYS, "processed_ts", "job_id")


def target_merge(spark: SparkSession, base: str) -> DataFrame:
    """One target row per key, the latest handling, written as the new target."""
    merged = M.latest_per_key(_t(spark, base, "crawl_target"), KEYS, ["processed_ts", "job_id", "process_id"])
    run = new_run_dir(spark, "target_merge")
    merged.write.mode("overwrite").parquet(f"{run}/crawl_target")
    return spark.read.schema(SCHEMAS["crawl_target"]).parquet(f"{run}/crawl_target").select(
        *KEYS, "job_id", "processed_ts", "process_id")


def missed_work(spark: SparkSession, base: str) -> DataFrame:
    """Work keys without any handled row in the target."""
    return M.missed_keys(work(spark, base), _t(spark, base, "crawl_target"), KEYS)


def workset_latest(spark: SparkSession, base: str) -> DataFrame:
    """The workset upserted by key: the last-arrived row per key and its version count."""
    rows = work(spark, base).where(complete_key()).distinct()
    merged = M.latest_per_key(rows, KEYS, ["arrived_ts", "weight", "score", "region", "the_array", "note"], "versions")
    run = new_run_dir(spark, "workset_latest")
    merged.write.mode("overwrite").parquet(f"{run}/work_item")
    return spark.read.parquet(f"{run}/work_item").select(
        *KEYS, "region", "weight", "score", "the_array", "note", "arrived_ts", "versions")


def job_validation(spark: SparkSession, base: str) -> DataFrame:
    """Each registered job checked against its workset; invalid rows are quarantined."""
    worksets = {"work_item": work(spark, base).columns, "reading": _t(spark, base, "reading").columns}
    checked = G.validate_jobs(_t(spark, base, "crawl_job"), worksets)
    run = new_run_dir(spark, "job_validation")
    checked.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{run}/quarantine")
    return checked.select("job_id", "job_name", "is_valid", "reason")


def crawl_reset(spark: SparkSession, base: str) -> DataFrame:
    """The log without the shard jobs' checkpoints, written as the new log."""
    log = _t(spark, base, "crawl_iteration")
    kept = G.without_jobs(log, G.shard_job_ids(_t(spark, base, "crawl_job")))
    run = new_run_dir(spark, "crawl_reset")
    append_log(kept, f"{run}/log")
    return read_log(spark, f"{run}/log")


def shard_jobs_delete(spark: SparkSession, base: str) -> DataFrame:
    """Registry without shard jobs; their log rows and queued tasks are deleted too."""
    jobs = _t(spark, base, "crawl_job")
    ids = G.shard_job_ids(jobs)
    run = new_run_dir(spark, "shard_jobs_delete")
    G.without_jobs(jobs, ids).write.mode("overwrite").parquet(f"{run}/crawl_job")
    append_log(G.without_jobs(_t(spark, base, "crawl_iteration"), ids), f"{run}/crawl_iteration")
    G.without_jobs(_t(spark, base, "crawl_task"), ids, "crawler_job_id").write.mode("overwrite").parquet(
        f"{run}/crawl_task")
    return spark.read.schema(SCHEMAS["crawl_job"]).parquet(f"{run}/crawl_job")


def workset_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw work items read with the declared schema, exact repeats dropped, rows without a
    complete key quarantined, and the clean workset written."""
    run = new_run_dir(spark, "workset_ingest")
    clean = quarantine(work(spark, base), complete_key(), f"{run}/quarantine").distinct()
    clean.write.mode("overwrite").parquet(f"{run}/work_item")
    return spark.read.schema(SCHEMAS["work_item"]).parquet(f"{run}/work_item")


def log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Exported log rows deduplicated, rows of unknown jobs quarantined, the rest appended
    to a log partitioned by job."""
    log = _t(spark, base, "crawl_iteration")
    known = _t(spark, base, "crawl_job").select("job_id").distinct()
    run = new_run_dir(spark, "log_ingest")
    log.join(known, "job_id", "left_anti").write.mode("overwrite").parquet(f"{run}/quarantine")
    append_log(log.join(known, "job_id", "left_semi").distinct(), f"{run}/log")
    return read_log(spark, f"{run}/log").select(*LOG_COLUMNS)


# Reference SQL (DuckDB dialect) stating what several of the jobs above return.
MISSED_KEYS_SQL = """
SELECT ordinal1, ordinal2, count(*) AS row_count FROM work_item w
WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crawl_target t WHERE t.ordinal1 = w.ordinal1 AND t.ordinal2 = w.ordinal2)
GROUP BY ordinal1, ordinal2
"""

REPEATED_HANDLING_SQL = """
SELECT ordinal1, ordinal2, count(*) AS times, count(DISTINCT job_id) AS jobs,
  min(processed_ts) AS first_ts, max(processed_ts) AS last_ts
FROM crawl_target GROUP BY ordinal1, ordinal2 HAVING count(*) > 1
"""

LATEST_HANDLING_SQL = """
SELECT ordinal1, ordinal2, arg_max(job_id, (processed_ts, job_id, process_id)) AS job_id, max(processed_ts) AS processed_ts,
  arg_max(process_id, (processed_ts, job_id, process_id)) AS process_id
FROM crawl_target GROUP BY ordinal1, ordinal2
"""

AVAILABLE_TASKS_SQL = """
SELECT task_id, crawler_job_id FROM crawl_task
WHERE started_ts IS NULL AND wait_until_ts <= TIMESTAMP '2026-03-10 12:00:00' AND deadline_ts > TIMESTAMP '2026-03-10 12:00:00'
"""

TASK_STATES_SQL = """
SELECT state, count(*) AS task_count, count(DISTINCT crawler_job_id) AS job_count FROM (
  SELECT crawler_job_id, CASE
    WHEN ended_ts IS NOT NULL AND error_occurred THEN 'failed'
    WHEN ended_ts IS NOT NULL THEN 'done'
    WHEN started_ts IS NOT NULL THEN 'running'
    WHEN deadline_ts <= TIMESTAMP '2026-03-20 00:00:00' THEN 'expired'
    WHEN wait_until_ts > TIMESTAMP '2026-03-20 00:00:00' THEN 'waiting'
    ELSE 'available' END AS state FROM crawl_task) GROUP BY state
"""

_LATEST_LOG = """
latest AS (SELECT job_id, max(iteration_num) AS last_iteration_num,
  arg_max(chunk_last_tuple, iteration_num) AS last_tuple FROM crawl_iteration GROUP BY job_id)
"""

TASK_OVERVIEW_SQL = "WITH " + _LATEST_LOG + """
SELECT t.task_id, t.crawler_job_id, j.job_name, l.last_iteration_num, l.last_tuple,
  (epoch_us(t.ended_ts) - epoch_us(t.started_ts)) / 1e6 AS run_secs, t.error_occurred
FROM crawl_task t LEFT JOIN crawl_job j ON j.job_id = t.crawler_job_id LEFT JOIN latest l ON l.job_id = t.crawler_job_id
"""

COMPACT_LOG_SQL = """
SELECT DISTINCT * FROM crawl_iteration c
WHERE iteration_num = (SELECT max(iteration_num) FROM crawl_iteration d WHERE d.job_id = c.job_id)
"""

THROUGHPUT_SQL = """
SELECT job_id, process_id, count(*) AS chunks, min(logged_ts) AS first_logged_ts, max(logged_ts) AS last_logged_ts,
  sum((epoch_us(logged_ts) - epoch_us(started_ts)) / 1e6) AS busy_secs,
  CASE WHEN max(logged_ts) > min(logged_ts)
    THEN count(*) / ((epoch_us(max(logged_ts)) - epoch_us(min(logged_ts))) / 1e6 / 3600.0) END AS chunks_per_hour
FROM (SELECT DISTINCT * FROM crawl_iteration) GROUP BY job_id, process_id
"""

RUNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM crawl_iteration),
f AS (SELECT *, CASE WHEN lag(process_id) OVER w IS NOT DISTINCT FROM process_id THEN 0 ELSE 1 END AS n
      FROM d WINDOW w AS (PARTITION BY job_id ORDER BY iteration_num)),
g AS (SELECT *, sum(n) OVER (PARTITION BY job_id ORDER BY iteration_num ROWS UNBOUNDED PRECEDING) AS run_no FROM f)
SELECT job_id, CAST(run_no AS BIGINT) AS run_no, any_value(process_id) AS process_id, min(iteration_num) AS first_iteration,
  max(iteration_num) AS last_iteration, count(*) AS chunks, min(started_ts) AS started_ts, max(logged_ts) AS ended_ts,
  arg_max(chunk_last_tuple, iteration_num) AS last_tuple
FROM g GROUP BY job_id, run_no
"""

TIMING_STATS_SQL = """
WITH d AS (SELECT job_id, (epoch_us(fetched_ts) - epoch_us(started_ts)) / 1e6 AS fetch_s,
                  (epoch_us(logged_ts) - epoch_us(fetched_ts)) / 1e6 AS exec_s FROM (SELECT DISTINCT * FROM crawl_iteration))
SELECT job_id, count(*) AS chunks, avg(fetch_s) AS mean_fetch, avg(exec_s) AS mean_exec,
  quantile_disc(exec_s, 0.5) AS p50_exec, quantile_disc(exec_s, 0.95) AS p95_exec, max(exec_s) AS max_exec,
  count(*) FILTER (WHERE exec_s < 0) AS negative_exec
FROM d GROUP BY job_id
"""

RESET_LOG_SQL = """
SELECT * FROM crawl_iteration WHERE job_id NOT IN (
  SELECT job_id FROM crawl_job WHERE strpos(job_name, ' --- thread #') > 0)
"""

REMAINING_JOBS_SQL = "SELECT * FROM crawl_job WHERE strpos(job_name, ' --- thread #') = 0"

CLEAN_WORKSET_SQL = "SELECT DISTINCT * FROM work_item WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL"

KNOWN_JOB_LOG_SQL = "SELECT DISTINCT * FROM crawl_iteration WHERE job_id IN (SELECT job_id FROM crawl_job)"
