"""Declared schemas of the control tables and the workset, and their readers.

Reading with a declared schema (instead of inferring one) keeps types stable
across files: ``process_id`` stays ``decimal(20,0)`` so values above the signed
64-bit range survive, and timestamps stay ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "work_item": (
        "ordinal1 BIGINT, ordinal2 BIGINT, region STRING, weight BIGINT, score DOUBLE, "
        "the_array STRING, note STRING, arrived_ts TIMESTAMP_NTZ"),
    "crawl_job": (
        "job_id BIGINT, job_name STRING, workset_table STRING, handler_name STRING, "
        "ordinal_columns ARRAY<STRING>, chunk_mode STRING, chunk_min BIGINT, chunk_max BIGINT, "
        "throttle_secs DOUBLE, is_forward_only BOOLEAN, skip_gaps BOOLEAN, ordering STRING, "
        "boundary_start_tuple STRING, boundary_end_tuple STRING, created_ts TIMESTAMP_NTZ"),
    "crawl_iteration": (
        "job_id BIGINT, iteration_num BIGINT, resume_iteration_num BIGINT, chunk_last_tuple STRING, "
        "process_id DECIMAL(20,0), started_ts TIMESTAMP_NTZ, fetched_ts TIMESTAMP_NTZ, "
        "logged_ts TIMESTAMP_NTZ"),
    "crawl_task": (
        "task_id BIGINT, process_id DECIMAL(20,0), created_ts TIMESTAMP_NTZ, "
        "wait_until_ts TIMESTAMP_NTZ, deadline_ts TIMESTAMP_NTZ, started_ts TIMESTAMP_NTZ, "
        "ended_ts TIMESTAMP_NTZ, error_occurred BOOLEAN, crawler_job_id BIGINT"),
    "crawl_target": (
        "job_id BIGINT, ordinal1 BIGINT, ordinal2 BIGINT, processed_ts TIMESTAMP_NTZ, "
        "process_id DECIMAL(20,0)"),
    "reading": (
        "reading_id BIGINT, series_id BIGINT, seq BIGINT, ts TIMESTAMP_NTZ, arrived_ts TIMESTAMP_NTZ, "
        "cmp_int BIGINT, cmp_dbl DOUBLE, cmp_ts TIMESTAMP_NTZ, payload_int BIGINT, "
        "payload_json STRING, increment BIGINT"),
    "tuple_pair": "pair_id BIGINT, names STRING, vals STRING",
}

LOG_COLUMNS = ["job_id", "iteration_num", "resume_iteration_num", "chunk_last_tuple", "process_id",
               "started_ts", "fetched_ts", "logged_ts"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table below ``base``, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table that may not exist yet (a log before its first run)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a missing path raises an AnalysisException
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def append_log(log_rows: DataFrame, log_path: str) -> None:
    """Append checkpoint rows to a log partitioned by job, so per-job reads prune.  Ranges of
    iterations go to different tasks, so the log of one large job is written in parallel."""
    (log_rows.select(*LOG_COLUMNS).repartitionByRange("job_id", "iteration_num")
     .write.mode("append").partitionBy("job_id").parquet(log_path))


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_or_empty(spark, log_path, SCHEMAS["crawl_iteration"]).select(*LOG_COLUMNS)
