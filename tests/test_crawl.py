"""Crawls: resumed runs equal uninterrupted ones, sink rewrites are idempotent."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keystride.jobs._common import product_handler
from keystride.plans import crawl
from keystride.plans.crawl import CrawlJob, crawl_registered, crawl_table, write_chunks
from keystride.plans.registry import named_jobs, runnable_jobs
from keystride.sources.tables import read_log


def _grid(spark, n1=40, n2=7):
    return spark.range(n1 * n2).select((F.col("id") / n2).cast("bigint").alias("k1"),
                                       (F.col("id") % n2).alias("k2"))


def _paths(spark):
    root = os.path.join(spark.conf.get("spark.keystride.work.dir"), "crawl-" + uuid.uuid4().hex[:8])
    return root + "/log", root + "/target"


def test_stopped_crawl_resumes_to_the_same_result(spark):
    work = _grid(spark)
    job = CrawlJob(7, ("k1", "k2"), 9, start=(3, 2), end=(35, 4))
    log_a, target_a = _paths(spark)
    full = crawl_table(work, job, log_a, target_a, product_handler_keys)
    log_b, target_b = _paths(spark)
    past = dt.datetime(2000, 1, 1)
    stopped = crawl_table(work, job, log_b, target_b, product_handler_keys, deadline=past)
    assert not stopped.finished and stopped.chunks.count() == 0
    part = crawl_table(work, job, log_b, target_b, product_handler_keys, chunks_per_wave=3,
                       deadline=_after(2))
    assert part.waves == 2 and not part.finished
    rest = crawl_table(work, job, log_b, target_b, product_handler_keys, chunks_per_wave=3)
    assert rest.finished
    a = sorted((r.iteration_num, r.chunk_last_tuple) for r in read_log(spark, log_a).collect())
    b = sorted((r.iteration_num, r.chunk_last_tuple) for r in read_log(spark, log_b).collect())
    assert a == b
    assert a[0] == (1, "[3,2]")
    assert [i for i, _ in a] == list(range(1, len(a) + 1))
    ta = sorted(tuple(r) for r in spark.read.parquet(target_a).select("k1", "k2", "product").collect())
    tb = sorted(tuple(r) for r in spark.read.parquet(target_b).select("k1", "k2", "product").collect())
    assert ta == tb
    expected = sorted((k1, k2, k1 * k2) for k1 in range(40) for k2 in range(7) if (3, 2) < (k1, k2) <= (35, 4))
    assert ta == expected


def _after(waves):
    """A deadline that lets this many waves start."""
    checks = iter(range(99))

    class Deadline(dt.datetime):
        def __le__(self, now):
            return next(checks) >= waves

    return Deadline(2026, 1, 1)


class Stop(Exception):
    """Raised in place of a crash."""


@pytest.mark.parametrize(("block", "key_type"), [(4, "timestamp_ntz"), (1, "bigint"), (4, "string")])
def test_crash_between_sink_and_log_loses_and_repeats_nothing(spark, monkeypatch, block, key_type):
    day = F.date_add(F.lit("2026-01-01").cast("date"), F.col("id").cast("int"))
    value = day if key_type in ("date", "timestamp_ntz") else F.lpad(F.col("id").cast("string"), 3, "0") if key_type == "string" else F.col("id")
    work = spark.range(20).select(value.cast(key_type).alias("k"))
    job, (log, target) = CrawlJob(3, ("k",), 2), _paths(spark)

    def handler(chunk):
        return chunk.select("job_id", "chunk_no", "k")

    append, calls = crawl.append_log, []

    def fail_second(rows, path):
        calls.append(path)
        if len(calls) == 2:
            raise Stop
        append(rows, path)

    monkeypatch.setattr(crawl, "append_log", fail_second)
    with pytest.raises(Stop):
        crawl_table(work, job, log, target, handler, chunks_per_wave=4, chunks_per_partition=block)
    assert read_log(spark, log).count() == 4
    assert crawl_table(work, job, log, target, handler, chunks_per_wave=4, chunks_per_partition=block).finished
    assert [r.k for r in spark.read.parquet(target).orderBy("k").select("k").collect()] == [r.k for r in work.orderBy("k").collect()]
    assert sorted(r.iteration_num for r in read_log(spark, log).collect()) == list(range(1, 11))


def product_handler_keys(chunk):
    return chunk.select("job_id", "chunk_no", "k1", "k2", (F.col("k1") * F.col("k2")).alias("product"))


def test_rewriting_chunks_leaves_the_sink_unchanged(spark):
    work = _grid(spark, 10, 5)
    log, target = _paths(spark)
    crawl_table(work, CrawlJob(1, ("k1", "k2"), 4), log, target, product_handler_keys)
    before = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    again = spark.read.parquet(target).where(F.col("chunk_no").isin(2, 5)).select(
        "job_id", "chunk_no", "k1", "k2", "product").toPandas()
    write_chunks(spark.createDataFrame(again), target)
    after = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert before == after


def test_rows_handler_sees_every_row_of_its_chunk(spark):
    rows = spark.createDataFrame([(1, 1, 5), (1, 1, 6), (1, 2, 7), (2, 0, 1), (None, 1, 100)],
                                 "k1 long, k2 long, w long")
    log, target = _paths(spark)

    def stats(chunk):
        return chunk.groupBy("job_id", "chunk_no").agg(F.sum("w").alias("w"))

    crawl_table(rows, CrawlJob(1, ("k1", "k2"), 2), log, target, stats, handler_input="rows")
    got = sorted((r.chunk_no, r.w) for r in spark.read.parquet(target).collect())
    assert got == [(1, 18), (2, 1)]


def test_block_partitions_rewrite_idempotently(spark):
    work = _grid(spark, 12, 5)
    log, target = _paths(spark)
    crawl_table(work, CrawlJob(1, ("k1", "k2"), 3), log, target, product_handler_keys, chunks_per_wave=4,
                chunks_per_partition=4)
    files = spark.read.parquet(target)
    assert files.select("chunk_block").distinct().count() == 5  # 20 chunks in blocks of four
    before = sorted(tuple(r) for r in files.select("chunk_no", "k1", "k2", "product").collect())
    assert len(before) == 60 and {c for c, *_ in before} == set(range(1, 21))
    again = files.where(F.col("chunk_block") == 5).select("job_id", "chunk_no", "k1", "k2", "product").toPandas()
    write_chunks(spark.createDataFrame(again), target, chunks_per_partition=4)
    after = sorted(tuple(r) for r in spark.read.parquet(target).select("chunk_no", "k1", "k2", "product").collect())
    assert before == after


def test_single_chunks_are_written_by_many_tasks(spark):
    _, target = _paths(spark)
    out = spark.range(120).selectExpr("1L AS job_id", "id DIV 3 + 1 AS chunk_no", "id AS k")
    for _ in range(2):
        write_chunks(out, target)
        files = [name for _, _, names in os.walk(target) for name in names if name.endswith(".parquet")]
        assert len(files) == 40 and len({name.split("-")[1] for name in files}) == 4
    assert spark.read.parquet(target).count() == 120


def test_output_of_one_job_stays_spread_over_tasks(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = spark.range(400, numPartitions=4).selectExpr("id DIV 1000 + 1 AS job_id", "id + 1 AS chunk_no")
        offsets = spark.createDataFrame([(1, 10)], "job_id BIGINT, iteration_offset BIGINT")
        placed, _ = crawl._placed(out, 16, offsets, None)
        rows = placed.select("chunk_no", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r["chunk_no"] for r in rows) == list(range(11, 411))
    assert len({r["task"] for r in rows}) == 4


def test_ranges_of_ranks_hold_the_keys_between_their_bounds(spark, monkeypatch):
    monkeypatch.setattr(crawl, "RANK_BLOCK", 7)
    keys = [(k1, k2) for k1 in range(50) for k2 in range(3)]
    spans = {1: ((3, 1), (20, 0)), 2: (None, (7, 2)), 3: ((40, 2), None), 4: (None, None), 5: ((9, None), (12, None)),
             6: ((20, 0), (3, 1)), 7: ((-5, 0), (99, 0)), 8: ((3, 1), (20, 0))}
    jobs = [CrawlJob(i, ("k1", "k2"), 5, *span) for i, span in spans.items()]
    ranges = crawl.ranges_frame(spark, jobs, ["bigint", "bigint"])
    got = crawl.plan_chunks(spark.createDataFrame(keys * 2, "k1 long, k2 long"), ranges, ("k1", "k2"))
    expected = set()
    for i, (start, end) in spans.items():
        inside = [k for k in keys if (start is None or k > start) and (end is None or k <= end)] if i != 5 else [
            k for k in keys if 9 < k[0] < 12]
        expected |= {(i, *k, 2, n + 1, n // 5 + 1) for n, k in enumerate(inside)}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert "NestedLoop" not in got._jdf.queryExecution().toString()


@pytest.mark.parametrize(("key_type", "values"), [
    ("date", [dt.date(2026, 1, d) for d in range(1, 21)]), ("string", [f"k{i:02}" for i in range(20)]),
    ("decimal(30,2)", [Decimal(10) ** 25 + i for i in range(20)]), ("int", list(range(20)))])
def test_registered_shards_continue_by_title(spark, key_type, values):
    work = spark.createDataFrame([(v,) for v in values], f"k {key_type}")
    text = [f'["{v}"]' if key_type in ("date", "string") else f"[{v}]" for v in values]
    rows = [(1, "fill --- thread #0", None, text[9]), (2, "fill --- thread #1", text[9], None), (3, "other", None, None)]
    registry = spark.createDataFrame(rows, "job_id long, job_name string, boundary_start_tuple string, boundary_end_tuple string").select(
        "*", F.lit("w").alias("workset_table"), F.array(F.lit("k")).alias("ordinal_columns"), F.lit(2).alias("chunk_min"),
        F.lit(0.01).alias("throttle_secs"))
    jobs = runnable_jobs(named_jobs(registry, "fill"), "w", ["k"], [key_type])
    log, target = _paths(spark)

    def handler(chunk):
        return chunk.select("job_id", "chunk_no", "k")

    first = crawl_registered(work, jobs, ["k"], log, target, handler, chunks_per_wave=2, deadline=_after(1))
    assert first.waves == 1 and not first.finished and read_log(spark, log).count() == 5
    assert crawl_registered(work, jobs, ["k"], log, target, handler, chunks_per_wave=2).finished
    got = sorted((r.k, r.job_id) for r in spark.read.parquet(target).collect())
    assert [str(k) for k, _ in got] == [str(r.k) for r in work.orderBy("k").collect()]
    assert [j for _, j in got] == [1] * 10 + [2] * 10


def test_jobs_that_share_keys_take_turns_and_store_each_key_once(spark, monkeypatch):
    monkeypatch.setattr(crawl, "KEYS_PER_WAVE", 100)
    folders, new_run_dir = [], crawl.new_run_dir
    monkeypatch.setattr(crawl, "new_run_dir", lambda *a: folders.append(new_run_dir(*a)) or folders[-1])
    work, (log, target) = spark.range(50).select(F.col("id").alias("k")), _paths(spark)
    ranges = crawl.ranges_frame(spark, [CrawlJob(i, ("k",), 7) for i in range(6)], ["bigint"])

    def handler(chunk):
        return chunk.select("job_id", "chunk_no", "k")

    part = crawl.run_crawl(work, ranges, ("k",), log, target, handler, deadline=_after(1))
    assert part.waves == 1 and not part.finished
    assert sorted({r.job_id for r in part.chunks.collect()}) == [0, 1] and read_log(spark, log).count() == 16
    log, target = _paths(spark)
    whole = crawl.run_crawl(work, ranges, ("k",), log, target, handler)
    assert whole.waves == 3 and whole.finished
    assert sorted((r.job_id, r.chunk_no, r.key_count) for r in whole.chunks.collect()) == [
        (j, c, 7 if c < 8 else 1) for j in range(6) for c in range(1, 9)]
    assert sorted((r.job_id, r.k) for r in spark.read.parquet(target).collect()) == [(j, k) for j in range(6) for k in range(50)]
    stored = sum(len(files) > 0 and spark.read.parquet(at).count() for at, _, files in os.walk(folders[-1]) if at.endswith("/keys"))
    assert stored == 50
