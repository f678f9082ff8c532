"""Jobs without reference SQL, compared with plain Python over the same tables."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from keystride.jobs import  reports, shards

_MARK = " --- thread #"


@pytest.fixture(scope="module")
def rows(odd_dir):
    """All rows of a table of the folder with nulls and repeats, as dicts."""
    return lambda table: pq.read_table(os.path.join(odd_dir, f"{table}.parquet")).to_pylist()


def _parsed(text, **options):
    """A JSON array, or None for anything else; Python alone accepts NaN and Infinity."""
    def refuse(_):
        raise ValueError
    try:
        value = json.loads(text, parse_constant=refuse, **options)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, list) else None


def _latest(log):
    last = {}
    for r in log:
        if r["job_id"] not in last or r["iteration_num"] > last[r["job_id"]]["iteration_num"]:
            last[r["job_id"]] = r
    return last


def _keys(work):
    return sorted({(r["ordinal1"], r["ordinal2"]) for r in work if r["ordinal1"] is not None and r["ordinal2"] is not None})


def test_progress_of_shards_and_stalled_jobs(spark, odd_dir, rows):
    last, titles = _latest(rows("crawl_iteration")), defaultdict(list)
    stalled, now = {}, dt.datetime(2026, 4, 2)
    for j in rows("crawl_job"):
        start, end = _parsed(j["boundary_start_tuple"]), _parsed(j["boundary_end_tuple"])
        log = last.get(j["job_id"])
        if _MARK in j["job_name"]:
            done = _parsed(log["chunk_last_tuple"])[0] - start[0] if log and start else None if log else 0
            titles[j["job_name"].split(_MARK)[0]].append((bool(log), end[0] - start[0] if start and end else None, done))
        if log and now - log["logged_ts"] > dt.timedelta(hours=24) and (end is None or _parsed(log["chunk_last_tuple"]) < end):
            stalled[j["job_id"]] = (j["job_name"], log["iteration_num"], pytest.approx((now - log["logged_ts"]) / dt.timedelta(hours=1)))
    got = {r.title: r for r in reports.sharded_progress(spark, odd_dir).collect()}
    assert got.keys() == titles.keys()
    for title, own in titles.items():
        width, done = (sum(x for x in column if x is not None) for column in list(zip(*own, strict=True))[1:])
        assert (got[title].shards, got[title].started_shards, got[title].total_width, got[title].done_width) == (
            len(own), sum(o[0] for o in own), width, done)
        assert got[title].pct == pytest.approx(done / width * 100)
    assert {r.job_id: tuple(r)[1:] for r in reports.stalled_crawls(spark, odd_dir).collect()} == stalled


def test_jobs_are_validated(spark, odd_dir, rows):
    columns = {t: set(pq.read_schema(os.path.join(odd_dir, f"{t}.parquet")).names) for t in ("work_item", "reading")}

    def reason(j):
        bounds = [_parsed(j[b]) for b in ("boundary_start_tuple", "boundary_end_tuple") if j[b] is not None]
        checks = {"chunk_mode": j["chunk_mode"] in ("limit", "range"), "chunk_min": j["chunk_min"] >= 1, "workset": j["workset_table"] in columns,
                  "unknown_column": j["ordinal_columns"] and set(j["ordinal_columns"]) <= columns.get(j["workset_table"], set()),
                  "bound_shape": all(b is not None and len(b) == len(j["ordinal_columns"]) for b in bounds)}
        failed = next((name for name, fine in checks.items() if not fine), None)
        return failed or ("empty_range" if len(bounds) == 2 and not bounds[0] < bounds[1] else None)

    expected = {j["job_id"]: (reason(j) is None, reason(j)) for j in rows("crawl_job")}
    assert {r.job_id: (r.is_valid, r.reason) for r in reports.job_validation(spark, odd_dir).collect()} == expected


def test_latest_rows_of_the_workset(spark, odd_dir, rows):
    def rank(value):
        number = isinstance(value, float) and math.isnan(value)
        return (0, 0) if value is None else (2, 0) if number else (1, value.encode() if isinstance(value, str) else value)

    order = ["arrived_ts", "weight", "score", "region", "the_array", "note"]
    versions = defaultdict(dict)
    for r in rows("work_item"):
        if r["ordinal2"] is not None:
            versions[r["ordinal1"], r["ordinal2"]][tuple(rank(r[c]) for c in order)] = [repr(r[c]) for c in order]
    got = {(r.ordinal1, r.ordinal2): ([repr(r[c]) for c in order], r.versions) for r in reports.workset_latest(spark, odd_dir).collect()}
    assert got == {key: (own[max(own)], len(own)) for key, own in versions.items()}


def test_shard_estimates_and_balanced_bounds(spark, odd_dir, rows):
    keys = _keys(rows("work_item"))
    ends = sorted(shards.balanced_shard_bounds(spark, odd_dir).collect())
    ranks = [keys.index((r.end_ordinal1, r.end_ordinal2)) + 1 for r in ends]
    assert [r.shard for r in ends] == list(range(1, 9)) and ranks[-1] == len(keys)
    assert all(abs(rank - i * len(keys) / 8) <= 0.01 * len(keys) + 1 for i, rank in enumerate(ranks, 1))
    assert [r["keys"] for r in ends] == [b - a for a, b in zip([0, *ranks], ranks, strict=False)]
    exact = Counter(r.shard for r in shards.shard_assign(spark, odd_dir).collect())
    got = {r.shard: r for r in shards.approx_distinct_keys(spark, odd_dir).collect()}
    assert got.keys() == exact.keys() and all(abs(got[s].approx_keys - n) <= 0.05 * n for s, n in exact.items())
    assert sum(r.rows for r in got.values()) == sum(r["ordinal2"] is not None for r in rows("work_item"))
