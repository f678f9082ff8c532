"""Targets survive crashes and stops, and upkeep jobs touch only what they must."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from keystride.jobs import archive, series, targets
from keystride.jobs._common import KEYS
from keystride.plans import crawl
from keystride.sources.tables import read_log, read_table


class Stop(Exception):
    """Raised in place of a crash."""


def _rows(df):
    return sorted(map(repr, df.collect()))


def _folder(spark, name):
    return os.path.join(spark.conf.get("spark.keystride.work.dir"), f"{name}-{uuid.uuid4().hex[:8]}")


def _fail_at(monkeypatch, name, at):
    """Let the ``at``-th call of a function of the crawl module fail once."""
    real, calls = getattr(crawl, name), []

    def call(*args, **options):
        calls.append(1)
        if len(calls) == at:
            raise Stop
        return real(*args, **options)

    monkeypatch.setattr(crawl, name, call)


def test_blocks_are_the_same_after_a_stop_and_a_crash(spark, odd_dir, monkeypatch):
    expected = _rows(targets.chunk_block_sink(spark, odd_dir))
    run = _folder(spark, "blocks")
    targets.chunk_block_sink(spark, odd_dir, run, blocks=1)
    assert read_log(spark, f"{run}/log").count() <= 16
    _fail_at(monkeypatch, "append_log", 1)
    if len(expected) > 16 * 300:
        with pytest.raises(Stop):
            targets.chunk_block_sink(spark, odd_dir, run)
    assert _rows(targets.chunk_block_sink(spark, odd_dir, run)) == expected


def test_priority_ranges_go_on_after_a_crash(spark, odd_dir, monkeypatch):
    expected = _rows(targets.priority_ranges_crawl(spark, odd_dir).select("run", "last_ordinal1", "last_ordinal2", "key_count", "row_count"))
    run = _folder(spark, "priorities")
    _fail_at(monkeypatch, "append_log", 3)  # the start bound and the first range are logged
    with pytest.raises(Stop):
        targets.priority_ranges_crawl(spark, odd_dir, run)
    again = targets.priority_ranges_crawl(spark, odd_dir, run)
    assert _rows(again.select("run", "last_ordinal1", "last_ordinal2", "key_count", "row_count")) == expected
    assert sorted(r.iteration_num for r in again.collect()) == list(range(2, len(expected) + 2))


def test_a_crash_between_two_tables_parts_no_order_from_its_items(spark, small_dir, monkeypatch):
    expected = _rows(archive.orders_archive(spark, small_dir))
    run = _folder(spark, "archive")
    _fail_at(monkeypatch, "write_chunks", 2)  # the orders are written, their line items are not
    with pytest.raises(Stop):
        archive.archive_orders(spark, small_dir, run, archive.CUTOFFS[0])
    assert _rows(archive.orders_archive(spark, small_dir, run)) == expected
    for table, key in (("orders", "o_orderkey"), ("lineitem", "l_orderkey")):
        whole = read_table(spark, small_dir, table)
        moved = crawl.sink_table(spark, f"{run}/archive/{table}").select(whole.columns)
        left = spark.read.parquet(f"{run}/{table}").select(whole.columns)
        assert _rows(moved.unionAll(left)) == _rows(whole)
        assert moved.select(F.col(key)).intersect(left.select(F.col(key))).count() == 0


def test_repair_handles_only_missing_and_outdated_keys(spark, odd_dir):
    handled = []

    def handler(keys):
        handled.extend(tuple(r) for r in keys.select(*KEYS).collect())
        return targets.handled_now(keys)

    plan = targets.target_repair(spark, odd_dir, handler)
    assert sorted(handled) == sorted((r.ordinal1, r.ordinal2) for r in plan.collect() if r.action in ("add", "redo"))
    (repaired,) = [f.rsplit("/", 1)[0] for f in plan.inputFiles()][:1]
    target = spark.read.parquet(repaired.rsplit("/", 1)[0] + "/crawl_target")
    keys = read_table(spark, odd_dir, "work_item").dropna(subset=list(KEYS)).select(*KEYS).distinct()
    assert _rows(target.select(*KEYS)) == _rows(keys)


def test_refresh_leaves_the_files_of_untouched_days(spark):
    run = _folder(spark, "rollup")
    first = [(1, i % 3, f"2026-03-0{1 + i % 3} 10:00:00", "2026-03-05 00:00:00", i) for i in range(9)]
    late = [(1, 7, "2026-03-02 11:00:00", "2026-03-06 00:00:00", 5), (2, 8, "2026-03-09 00:00:00", "2026-03-09 00:00:01", None)]

    def refresh(rows):
        frame = spark.createDataFrame(rows, "series_id long, reading_id long, ts string, arrived_ts string, payload_int long")
        frame = frame.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("ts", "arrived_ts")})
        days = series.refresh_daily(frame, F.to_date("ts"), "arrived_ts", series._daily, run)
        files = {d: sorted(os.listdir(f"{run}/days/{d}")) for d in os.listdir(f"{run}/days") if "=" in d}
        return sorted(str(r.day) for r in days.collect()), files

    assert refresh(first)[0] == ["2026-03-01", "2026-03-02", "2026-03-03"]
    before = refresh(first)
    assert before[0] == []
    days, files = refresh(first + late)
    assert days == ["2026-03-02", "2026-03-09"]
    assert {d for d in files if files[d] == before[1].get(d)} == {"day=2026-03-01", "day=2026-03-03"}
    got = {(r.series_id, str(r.day)): (r.readings, r.payload_sum) for r in spark.read.parquet(f"{run}/days").collect()}
    assert got == {(1, "2026-03-01"): (3, 9), (1, "2026-03-02"): (4, 17), (1, "2026-03-03"): (3, 15), (2, "2026-03-09"): (1, None)}


def test_blocks_are_committed_many_at_a_time(spark, monkeypatch):
    base = _folder(spark, "tables")
    # 80 keys a chunk: 16 chunks, then three blocks of 64 and one chunk more
    keys = spark.range(80 * (16 + 3 * 64 + 1)).select((F.col("id") / 64).cast("long").alias("ordinal1"), (F.col("id") % 64).alias("ordinal2"))
    keys.write.parquet(f"{base}/work_item.parquet")
    commits, append = [], crawl.append_log
    monkeypatch.setattr(crawl, "append_log", lambda rows, path: commits.append(path) or append(rows, path))
    got = sorted((r.first_chunk, r.last_chunk, r.run, r.key_count) for r in targets.committed_target(spark, base).collect())
    assert got == [(1, 16, 1, 1280), (17, 80, 2, 5120), (81, 144, 2, 5120), (145, 208, 2, 5120), (209, 209, 2, 80)]
    assert len(commits) == 2
