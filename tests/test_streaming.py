"""Streams equal their batch form and continue after a restart without repeats."""

import os
import uuid

import pandas as pd
import pyarrow.parquet as pq
import pytest

from keystride.jobs import reports
from keystride.sources.tables import read_table
from keystride.streaming import jobs as S


def _split(spark, src, name, order, parts=3):
    """Copy a table into ``parts`` files cut by arrival, in a fresh folder, with the modification times ``order``.

    Spark streams files by modification time."""
    root = os.path.join(spark.conf.get("spark.keystride.work.dir"), "stream-" + uuid.uuid4().hex[:8])
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by("arrived_ts")
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    bounds = [table.num_rows * i // parts for i in range(parts + 1)]
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + order[i],) * 2)
    return root, table.to_pandas()


ORDERS = {"in order": (0, 1, 2), "at once": (0, 0, 0), "reversed": (2, 1, 0)}


def _series(pdf):
    rows = pdf.drop_duplicates("reading_id").sort_values(["arrived_ts", "seq", "reading_id"])
    return rows.groupby("series_id")


def _fold_counter(pdf):
    out = {}
    for sid, g in _series(pdf):
        total = 0
        for inc in g.increment:
            total = 0 if pd.isna(inc) else total + int(inc)
        out[sid] = total
    return out


def _fold_assoc_max(pdf):
    out = {}
    for sid, g in _series(pdf):
        held = res = None
        for c, p in zip(g.cmp_int, g.payload_int, strict=True):
            p = None if pd.isna(p) else int(p)
            if pd.isna(c):
                held, res = None, p
            elif held is None or c >= held:
                held, res = c, p
        out[sid] = (res, held)
    return out


@pytest.mark.parametrize("order", ORDERS.values(), ids=ORDERS)
def test_running_functions_ignore_the_order_of_files(spark, small_dir, order):
    base, pdf = _split(spark, small_dir, "reading", order)
    run = os.path.join(base, "run")
    got = {r.series_id: r.total for r in S.stream_counter(spark, base, run, max_files=1).collect()}
    assert got == _fold_counter(pdf)
    assert len([d for d in os.listdir(os.path.join(run, "updates")) if "=" in d]) == 3  # one version per micro-batch
    again = {r.series_id: r.total for r in S.stream_counter(spark, base, run).collect()}
    assert again == got
    got = {r.series_id: (r.result, r.held_max) for r in S.stream_assoc_max(spark, base, max_files=1).collect()}
    assert got == _fold_assoc_max(pdf)


def test_a_restarted_stream_takes_late_files(spark, small_dir):
    base, pdf = _split(spark, small_dir, "reading", (0, 1, 2))
    folder, run = os.path.join(base, "reading.parquet"), os.path.join(base, "run")
    os.rename(os.path.join(folder, "part-0.parquet"), os.path.join(base, "late"))
    S.stream_assoc_max(spark, base, run, max_files=1)
    os.rename(os.path.join(base, "late"), os.path.join(folder, "part-3.parquet"))
    got = {r.series_id: (r.result, r.held_max) for r in S.stream_assoc_max(spark, base, run).collect()}
    assert got == _fold_assoc_max(pdf)


def _forward(pdf):
    """Rows per processed key, and per day the last key, distinct keys and rows processed."""
    rows = pdf.dropna(subset=["ordinal1", "ordinal2"]).sort_values("arrived_ts")
    reached, keys, days = None, {}, {}
    for ts, g in rows.groupby("arrived_ts", sort=True):
        found = [(int(a), int(b)) for a, b in zip(g.ordinal1, g.ordinal2, strict=True)]
        for key in found:
            if reached is None or key > reached:
                keys[key] = keys.get(key, 0) + 1
                days.setdefault(ts.date(), []).append(key)
        reached = max([*found, *([reached] if reached else [])])
    return keys, [(day, f"[{max(k)[0]},{max(k)[1]}]", len(set(k)), len(k)) for day, k in sorted(days.items())]


@pytest.mark.parametrize("order", ORDERS.values(), ids=ORDERS)
def test_stream_crawl_ignores_the_order_of_files(spark, small_dir, order):
    base, pdf = _split(spark, small_dir, "work_item", order)
    got = {(r.ordinal1, r.ordinal2): r.rows for r in S.stream_crawl(spark, base, max_files=1).collect()}
    assert got == _forward(pdf)[0]


def test_a_stopped_stream_crawl_leaves_the_same_log(spark, odd_dir):
    pdf = pq.read_table(os.path.join(odd_dir, "work_item.parquet")).to_pandas()
    expected = [(i, i - 1 or None, *day) for i, day in enumerate(_forward(pdf)[1], 1)]
    columns = ["iteration_num", "resume_iteration_num", "arrival_day", "chunk_last_tuple", "key_count", "row_count"]
    stopped = S.stream_crawl_restart(spark, odd_dir).orderBy("iteration_num").collect()
    assert [tuple(r[c] for c in columns) for r in stopped] == expected
    assert all(r.run == (1 if r.arrival_day < S.RESTART_DAY else 2) for r in stopped)
    whole = S.stream_crawl_restart(spark, odd_dir, stop=None)
    assert [tuple(r) for r in whole.select(columns).orderBy("iteration_num").collect()] == expected


def test_skipped_rows_and_stream_crawl_partition_the_workset(spark, odd_dir):
    work = read_table(spark, odd_dir, "work_item").where("ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL")
    skipped = S.skipped_late_items(spark, odd_dir).count()
    processed = S.stream_crawl(spark, odd_dir).groupBy().sum("rows").first()[0] or 0
    assert skipped + processed == work.count()


def test_stream_ingest_equals_batch_ingest(spark, odd_dir):
    def rows(df):
        return sorted(map(repr, df.select(*S.WORK_COLUMNS).collect()))
    assert rows(S.stream_workset_ingest(spark, odd_dir)) == rows(reports.workset_ingest(spark, odd_dir))


def test_stream_checkpoint_state_equals_latest_rows(spark, odd_dir):
    log = read_table(spark, odd_dir, "crawl_iteration").dropDuplicates(["job_id", "iteration_num"]).toPandas()
    expected = {int(j): (int(g.iteration_num.max()), len(g)) for j, g in log.groupby("job_id")}
    got = {r.job_id: (r.last_iteration_num, r.chunks) for r in S.stream_checkpoint_state(spark, odd_dir).collect()}
    assert got == expected
