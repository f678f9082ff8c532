"""Streaming jobs over the growing readings, workset and checkpoint log.

Each job reads its table as a file stream, processes everything available with
``trigger(availableNow=True)`` and keeps its progress in a stream checkpoint,
so running it again continues without repeating rows.  The returned DataFrame
is the final state read back from the sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.jobs._common import KEYS
from keystride.session import new_run_dir
from keystride.sources.tables import SCHEMAS, read_or_empty, read_table
from keystride.streaming import crawl as C
from keystride.streaming import state as S
from keystride.streaming.arrivals import latest_days, summarise_days
from keystride.streaming.sinks import latest_state, run_available, stream_table, write_batch


def stream_counter(spark: SparkSession, base: str, run: str | None = None, max_files: int | None = None) -> DataFrame:
    """Resettable counter per series over the reading stream, carried across batches."""
    run = run or new_run_dir(spark, "stream_counter")
    run_available(stream_table(spark, base, "reading", max_files), f"{run}/checkpoint",
                  summarise_days(run, SCHEMAS["reading"], S.counter_days))
    return S.counter_totals(latest_days(spark, f"{run}/updates", S.COUNTER_DAYS))


def stream_assoc_max(spark: SparkSession, base: str, run: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Running integer arg-max per series over the reading stream, held pair in state."""
    run = run or new_run_dir(spark, "stream_assoc_max")
    run_available(stream_table(spark, base, "reading", max_files), f"{run}/checkpoint",
                  summarise_days(run, SCHEMAS["reading"], S.assoc_max_days))
    return S.assoc_max_results(latest_days(spark, f"{run}/updates", S.AMAX_DAYS))


def stream_crawl(spark: SparkSession, base: str, run: str | None = None, max_files: int | None = None) -> DataFrame:
    """Forward-only crawl of the work stream: keys beyond the checkpoint are handled."""
    crawl = C.ForwardCrawl(run or new_run_dir(spark, "stream_crawl"), KEYS, SCHEMAS["work_item"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = crawl.land(batch, batch_id)
        if days:
            crawl.advance(batch.sparkSession, batch_id, first=days[0])

    run_available(stream_table(spark, base, "work_item", max_files), f"{crawl.run}/checkpoint", handle)
    return crawl.processed(spark).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.min("arrived_ts").alias("first_arrived_ts"))


RESTART_DAY = dt.date(2026, 3, 17)


def stream_crawl_restart(spark: SparkSession, base: str, run: str | None = None, stop: dt.date | None = RESTART_DAY) -> DataFrame:
    """Checkpoints of a forward-only stream crawl that stopped before 2026-03-17 and was started again.

    The second run knows only what the first one stored.  Without ``stop`` one run crawls everything."""
    crawl = C.ForwardCrawl(run or new_run_dir(spark, "stream_crawl_restart"), KEYS, SCHEMAS["work_item"])
    run_available(stream_table(spark, base, "work_item"), f"{crawl.run}/checkpoint", crawl.land)
    if stop is not None:
        crawl.advance(spark, 1, until=stop)
    crawl.advance(spark, 2)
    return crawl.log(spark).where("iteration_num IS NOT NULL").select(
        "iteration_num", "resume_iteration_num", F.col("version").cast("int").alias("run"), "arrival_day", "chunk_last_tuple",
        "key_count", "row_count")


def skipped_late_items(spark: SparkSession, base: str) -> DataFrame:
    """Work rows a forward-only crawl skips, with the checkpoint that made them late."""
    rows = read_table(spark, base, "work_item")
    classified = C.classify_arrivals(rows, list(KEYS), "arrived_ts")
    return classified.where(~F.col("processed")).select(
        *KEYS, "arrived_ts", F.col("_prior")["ordinal1"].alias("checkpoint_ordinal1"),
        F.col("_prior")["ordinal2"].alias("checkpoint_ordinal2"))


WORK_COLUMNS = ["ordinal1", "ordinal2", "region", "weight", "score", "the_array", "note", "arrived_ts"]


def stream_workset_ingest(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Work stream deduplicated across batches, incomplete keys quarantined, clean rows
    appended to the workset exactly once."""
    run = run or new_run_dir(spark, "stream_workset_ingest")
    # the stream remembers a digest of each row, not its texts; -0.0 counts as 0.0
    values = [(F.col(c) + F.lit(0.0) if c == "score" else F.col(c)).cast("string") for c in WORK_COLUMNS]
    stream = stream_table(spark, base, "work_item").withColumn("_digest", F.sha2(F.to_json(F.array(*values)), 256))
    deduped = stream.dropDuplicates(["_digest"]).drop("_digest")
    complete = F.col("ordinal1").isNotNull() & F.col("ordinal2").isNotNull()

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where(complete), f"{run}/work_item", batch_id)
            write_batch(batch.where(~complete), f"{run}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run_available(deduped, f"{run}/checkpoint", sink)
    return read_or_empty(spark, f"{run}/work_item", SCHEMAS["work_item"]).select(*WORK_COLUMNS)


CHECKPOINT_STATE = "job_id LONG, last_iteration_num LONG, last_tuple STRING, last_logged_ts TIMESTAMP_NTZ, chunks LONG"


def stream_checkpoint_state(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Latest checkpoint per job maintained from the log stream, one table per batch."""
    run = run or new_run_dir(spark, "stream_checkpoint_state")
    log = stream_table(spark, base, "crawl_iteration").dropDuplicates(["job_id", "iteration_num"])
    state = log.groupBy("job_id").agg(
        F.max("iteration_num").alias("last_iteration_num"),
        F.max_by(F.struct("chunk_last_tuple", "logged_ts"), "iteration_num").alias("_l"),
        F.count(F.lit(1)).alias("chunks"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("job_id", "last_iteration_num", F.col("_l")["chunk_last_tuple"].alias("last_tuple"),
                                 F.col("_l")["logged_ts"].alias("last_logged_ts"), "chunks"), f"{run}/state", batch_id)

    run_available(state, f"{run}/checkpoint", sink, mode="complete")
    return latest_state(spark, f"{run}/state", CHECKPOINT_STATE)
