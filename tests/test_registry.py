"""Registered jobs run over any table and key, split without losing keys, and survive a lost log."""

import datetime as dt
import json
import os
import random
import time
import uuid
from decimal import Decimal

import pytest

from keystride.jobs import registry
from keystride.plans.crawl import CrawlJob, ranges_frame, run_crawl
from keystride.plans.registry import replace_by_shards
from keystride.sources.tables import SCHEMAS, read_log, read_table

_RANDOM = random.Random(3)
_DAY = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def tables(spark):
    """A made-up registry over two tables, with keys of all types and a partly filled target."""
    base = os.path.join(spark.conf.get("spark.keystride.work.dir"), "registry-" + uuid.uuid4().hex[:8])
    work = [(_RANDOM.choice([777, *range(100, 160)]), _RANDOM.choice([None, *range(6)]), _RANDOM.choice([None, "A", "a", "é"]), i,
             _RANDOM.choice([None, -0.5, 2.25, 10.0]), None, None, _DAY + dt.timedelta(hours=i % 7)) for i in range(500)]
    readings = [(i, i % 9, i, _DAY + dt.timedelta(seconds=i * 90, microseconds=i % 3), _DAY, *[None] * 6) for i in range(200)]

    def job(i, name, table, keys, size, start=None, end=None, mode="limit"):
        return i, name, table, "h", keys, mode, size, 0, 0.01 * (i % 3), True, False, None, start, end, _DAY

    two = ["ordinal1", "ordinal2"]
    jobs = [job(1, "all", "work_item", two, 7), job(2, "fill --- thread #0", "work_item", two, 5, "[110, 2]", "[130,0]"),
            job(3, "fill --- thread #1", "work_item", two, 5, "[130,0]", "[777,3]"), job(4, "none", "work_item", two, 5, "[900,0]", "[950,0]"),
            job(5, "text", "work_item", ["region", "ordinal1"], 4, '["A",120]', None), job(6, "number", "work_item", ["score", "weight"], 6, None, "[2.25,100]"),
            job(7, "times", "reading", ["ts"], 9, '["2026-03-02 01:00:00.000000"]', None), job(8, "bad mode", "work_item", two, 5, mode="Limit"),
            job(9, "bad type", "work_item", two, 5, '["1",2]', None), job(10, "bad log", "work_item", two, 5),
            job(11, "arrivals", "work_item", ["arrived_ts", "ordinal2"], 3), job(12, "done", "work_item", two, 5, None, "[120,0]")]
    log = [(i, n, n - 1 or None, text, Decimal(1), _DAY, _DAY, _DAY) for i, n, text in (
        (1, 1, "[105,3]"), (1, 2, "[112,5]"), (1, 2, "[112,5]"), (3, 1, "[130,0]"), (10, 1, '["x",1]'), (11, 4, '["2026-03-02 02:00:00.000000",3]'),
        (12, 3, "[120,0]"))]
    keys = sorted({(a, b) for a, b, *_ in work if b is not None})
    target = [(1, a, b, _DAY, Decimal(2)) for a, b in keys if (a, b) <= (118, 2) or (122, 0) < (a, b) <= (133, 3) or _RANDOM.random() < 0.3] + [(1, 5, 5, _DAY, Decimal(2))]
    for name, rows in (("work_item", work), ("reading", readings), ("crawl_job", jobs), ("crawl_iteration", log), ("crawl_target", target)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base, work, readings, jobs, log, target


def _text(value):
    return value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else value


def _left(job, rows, columns, log):
    """The keys a job still has to handle, ascending, and its next iteration number."""
    places = [columns.index(c) for c in job[4]]
    keys = sorted({tuple(_text(r[p]) for p in places) for r in rows if all(r[p] is not None for p in places)})
    last = max((x for x in log if x[0] == job[0]), key=lambda x: x[1], default=None)
    bounds = [tuple(json.loads(t)) for t in (job[12], last and last[3]) if t]
    start = max(bounds, default=None)
    end = tuple(json.loads(job[13])) if job[13] else None
    left = [k for k in keys if (start is None or k > start) and (end is None or k <= end)]
    return left, last[1] + 1 if last else 2 if job[12] else 1


def _columns(table):
    return [c.split()[0] for c in SCHEMAS[table].replace("(20,0)", "").split(", ")]


def test_jobs_rest_on_their_own(spark):
    work = spark.range(12).withColumnRenamed("id", "k")
    ranges = ranges_frame(spark, [CrawlJob(i, ("k",), 2) for i in (1, 2)], ["bigint"])
    log = os.path.join(spark.conf.get("spark.keystride.work.dir"), "rests-" + uuid.uuid4().hex[:8])
    rests = spark.createDataFrame([(1, None), (2, 2.0)], "job_id long, throttle_secs double")
    begin = time.monotonic()
    assert run_crawl(work, ranges, ("k",), log, throttle_secs=rests, chunks_per_wave=2).finished
    assert time.monotonic() - begin > 4
    ends = {j: max(r.logged_ts for r in read_log(spark, log).where(f"job_id = {j}").collect()) for j in (1, 2)}
    assert ends[1] < ends[2] and read_log(spark, log).count() == 12


def test_shards_hold_every_key_left_once(spark, tables):
    base, work, _, jobs, log, _ = tables
    shards = registry.job_reshard(spark, base)
    rows = shards.collect()
    by_job = {}
    for r in rows:
        by_job.setdefault(r.job_id, []).append(r)
    columns = _columns("work_item")
    low, high = min(w[0] for w in work), max(w[0] for w in work)
    for job in jobs:
        if job[4] != ["ordinal1", "ordinal2"] or job[0] in (9, 10, 12):
            assert job[0] not in by_job
            continue
        own = sorted(by_job[job[0]], key=lambda r: r.shard)
        bounds = [json.loads(r.boundary_start_tuple) if r.boundary_start_tuple else None for r in own[1:]]
        assert bounds == [json.loads(r.boundary_end_tuple) for r in own[:-1]] and len(own) <= 8
        left, _ = _left(job, work, columns, log)
        for key in left:
            inside = [r for r in own if (r.boundary_start_tuple is None or key > tuple(json.loads(r.boundary_start_tuple)))
                      and (r.boundary_end_tuple is None or key <= tuple(json.loads(r.boundary_end_tuple)))]
            assert len(inside) == 1
        assert [r.job_name for r in own] == [f"{job[1]} --- thread #{i}" for i in range(len(own))]
    width = -(-(high - 112) // 8)
    assert [r.boundary_end_tuple for r in sorted(by_job[1], key=lambda r: r.shard)] == [f"[{112 + i * width},0]" for i in range(1, 8)] + [None]
    registered = replace_by_shards(read_table(spark, base, "crawl_job"), shards).collect()
    assert len(registered) == len(jobs) - len(by_job) + len(rows) == len({r.job_id for r in registered})
    assert not by_job.keys() & {r.job_id for r in registered}


def test_a_lost_log_is_rebuilt_from_the_target(spark, tables):
    base, work, _, jobs, _, target = tables
    handled, columns = {t[1:3] for t in target}, _columns("work_item")
    expected = {}
    for job in jobs:
        if job[4] != ["ordinal1", "ordinal2"] or job[0] == 9:
            continue
        keys, _ = _left(job, work, columns, [])
        done = next((i for i, k in enumerate(keys) if k not in handled), len(keys))
        point = json.dumps(keys[done - 1] if done else json.loads(job[12]) if job[12] else None, separators=(",", ":"))
        expected[job[0]] = (None if point == "null" else point, done, len(keys) - done, sum(k in handled for k in keys[done:]))
    got = {r.job_id: tuple(r)[1:] for r in registry.log_rebuild(spark, base).collect()}
    assert got == expected
