"""Log reports on small logs built by the tests (made-up job and log rows)."""

import datetime as dt

from keystride.plans.crawl import resume_frame
from keystride.operators.shards import shard_ranges
from keystride.plans.registry import named_jobs, with_shard_jobs
from keystride.plans.reports import chunk_timing_stats, crawl_progress, log_audit
from keystride.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 5, 10, 0, 0)


def _jobs(spark, rows):
    full = [(j, n, "work_item", "h", ["ordinal1"], "limit", 10, 0, None, True, False, None, s, e, T0)
            for j, n, s, e in rows]
    return spark.createDataFrame(full, SCHEMAS["crawl_job"])


def _log(spark, rows):
    full = [(j, i, r, t, p, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 1),
             T0 + dt.timedelta(seconds=s + 2)) for j, i, r, t, p, s in rows]
    return spark.createDataFrame(full, SCHEMAS["crawl_iteration"])


def test_progress_estimates_percent_and_remaining_time(spark):
    jobs = _jobs(spark, [(1, "one", "[0]", "[100]"), (2, "idle", None, None)])
    from decimal import Decimal
    log = _log(spark, [(1, 1, None, "[10]", Decimal(5), 0), (1, 2, 1, "[40]", Decimal(5), 6)])
    r = crawl_progress(jobs, log, T0 + dt.timedelta(seconds=20)).collect()
    assert len(r) == 1
    assert r[0].pct == 40.0 and r[0].remaining_secs == 12.0 and r[0].idle_secs == 12.0


def test_resume_point_takes_the_greater_tuple(spark):
    jobs = _jobs(spark, [(1, "a", "[5, 1]", None), (2, "b", "[5,1]", None), (3, "c", None, None), (4, "d", '["x"]', None)])
    from decimal import Decimal
    log = _log(spark, [(1, 1, None, "[7,0]", Decimal(1), 0), (1, 2, 1, "[3,9]", Decimal(1), 3)])
    got = {r.job_id: (r.resume_tuple, r.resume_iteration_num, r.next_iteration_num)
           for r in resume_frame(jobs, log).collect()}
    assert got == {1: ("[5,1]", 2, 3), 2: ("[5,1]", None, 2), 3: (None, None, 1), 4: ('["x"]', None, 2)}


def test_log_audit_flags_breaks_and_overtaken_checkpoints(spark):
    from decimal import Decimal
    p = Decimal(1)
    log = _log(spark, [(1, 1, None, "[1]", p, 0), (1, 2, 1, "[5]", p, 1), (1, 3, 2, "[3]", p, 2),
                       (1, 4, 3, "[9]", p, 3), (1, 6, 4, "[10]", p, 4), (1, 6, 4, "[10]", p, 4)])
    got = {r.iteration_num: (r.is_consecutive, r.is_ordered) for r in log_audit(log).collect()}
    # [3] lies between [1] and [5], and [5] between [3] and [9]; 6 has no predecessor but links to 4
    assert got == {1: (True, None), 2: (True, False), 3: (True, True), 4: (True, False), 6: (False, None)}


def test_timing_percentiles_take_the_nearest_rank(spark):
    from decimal import Decimal
    rows = [(j, i, None, f"[{i}]", Decimal(1), T0, T0, T0 + dt.timedelta(seconds=s) if s is not None else None)
            for j, secs in ((1, [5, 1, 1, 3]), (2, list(range(40, 0, -1))), (3, [None])) for i, s in enumerate(secs)]
    log = spark.createDataFrame(rows + rows[:2], SCHEMAS["crawl_iteration"])
    got = {r.job_id: (r.chunks, r.p50_exec, r.p95_exec, r.max_exec) for r in chunk_timing_stats(log).collect()}
    assert got == {1: (4, 1.0, 5.0, 5.0), 2: (40, 20.0, 38.0, 40.0), 3: (1, None, None, None)}


def test_shard_registration_numbers_jobs_and_opens_the_ends(spark):
    jobs = _jobs(spark, [(7, "one", "[0]", "[100]")])
    ranges = shard_ranges(spark, ["a", "b"], 10, 40, 3, (0, 0))
    got = with_shard_jobs(jobs, ranges, "fill", ["a", "b"], "work_item", "h", 5, 0.5, open_ends=True)
    rows = sorted((r.job_id, r.boundary_start_tuple, r.boundary_end_tuple, r.throttle_secs) for r in named_jobs(got, "fill").collect())
    assert rows == [(8, None, "[20,0]", 0.5), (9, "[20,0]", "[30,0]", 0.5), (10, "[30,0]", None, 0.5)]
    assert got.count() == 4 and got.schema.names == jobs.schema.names
