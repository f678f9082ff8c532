"""Queued crawl tasks: what may start now, states at a point in time, and an overview."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystride.plans.reports import latest_rows, ntz_literal, seconds_between


def _ts(now: _dt.datetime):
    return ntz_literal(now)


def available_tasks(tasks: DataFrame, now: _dt.datetime) -> DataFrame:
    """Tasks not started, past their wait time and before their deadline."""
    return tasks.where(F.col("started_ts").isNull() & (F.col("wait_until_ts") <= _ts(now))
                       & (F.col("deadline_ts") > _ts(now)))


def task_state(now: _dt.datetime):
    return (F.when(F.col("ended_ts").isNotNull() & F.coalesce(F.col("error_occurred"), F.lit(False)), "failed")
            .when(F.col("ended_ts").isNotNull(), "done")
            .when(F.col("started_ts").isNotNull(), "running")
            .when(F.col("deadline_ts") <= _ts(now), "expired")
            .when(F.col("wait_until_ts") > _ts(now), "waiting")
            .otherwise("available"))


def task_outcomes(tasks: DataFrame, now: _dt.datetime) -> DataFrame:
    """Tasks and distinct jobs per state."""
    return tasks.groupBy(task_state(now).alias("state")).agg(
        F.count(F.lit(1)).alias("task_count"), F.countDistinct("crawler_job_id").alias("job_count"))


def task_overview(tasks: DataFrame, jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Each task with its job's name, latest checkpoint and run seconds."""
    last = latest_rows(log).select(F.col("job_id").alias("_lj"), F.col("iteration_num").alias("last_iteration_num"),
                                   F.col("chunk_last_tuple").alias("last_tuple"))
    names = jobs.select(F.col("job_id").alias("_jj"), "job_name")
    j = (tasks.join(names, tasks["crawler_job_id"] == names["_jj"], "left")
         .join(last, tasks["crawler_job_id"] == last["_lj"], "left"))
    return j.select("task_id", "crawler_job_id", "job_name", "last_iteration_num", "last_tuple",
                    seconds_between(F.col("ended_ts"), F.col("started_ts")).alias("run_secs"), "error_occurred")
