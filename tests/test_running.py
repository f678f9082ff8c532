"""Running arg-max and counters against a plain Python fold."""

import random

import pytest
from pyspark.sql import functions as F

from keystride.functions import running as R
from keystride.jobs import running as J


def fold_amax(rows):
    held = None
    out = {}
    for rid, cmp, payload in rows:
        if cmp is None:
            held = None
            out[rid] = payload
            continue
        if held is None or cmp >= held[0]:
            held = (cmp, payload)
        out[rid] = held[1]
    return out


def fold_counter(rows):
    total = 0
    out = {}
    for rid, inc in rows:
        total = 0 if inc is None else total + inc
        out[rid] = total
    return out


def make_rows(seed, n_series=4, n=200):
    rnd = random.Random(seed)
    rows = []
    rid = 0
    for s in range(n_series):
        size = n * (5 if s == 0 else 1)  # one hot series
        for seq in range(1, size + 1):
            rid += 1
            cmp = None if rnd.random() < 0.12 else rnd.randint(-5, 5)
            payload = None if rnd.random() < 0.1 else rnd.randint(0, 99)
            inc = None if rnd.random() < 0.08 else rnd.randint(-3, 6)
            rows.append((rid, s, seq, cmp, payload, inc))
    return rows


SCHEMA = "reading_id BIGINT, series_id BIGINT, seq BIGINT, cmp_int BIGINT, payload_int BIGINT, increment BIGINT"


@pytest.mark.parametrize("width", [None, 7, 64])
def test_assoc_max_and_counter_match_fold(spark, width):
    rows = make_rows(3)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    bucket = None if width is None else F.floor(F.col("seq") / width)
    got = {r.reading_id: r.result for r in
           R.assoc_max(df, "cmp_int", "payload_int", ["seq", "reading_id"], ["series_id"], bucket).collect()}
    cnt = {r.reading_id: r.result for r in
           R.running_counter(df, "increment", ["seq", "reading_id"], ["series_id"], bucket).collect()}
    exp, exp_c = {}, {}
    for s in {r[1] for r in rows}:
        series = sorted([r for r in rows if r[1] == s], key=lambda r: (r[2], r[0]))
        exp.update(fold_amax([(r[0], r[3], r[4]) for r in series]))
        exp_c.update(fold_counter([(r[0], r[5]) for r in series]))
    assert got == exp
    assert cnt == exp_c


def test_edge_cases_from_the_spec(spark):
    # ord, x, payload -> arg-max, counter
    rows = [(1, 5, 10), (2, 3, 20), (3, 5, 30), (4, None, 40), (5, -2, 50), (6, 7, None), (7, 0, 70)]
    df = spark.createDataFrame([(o, 1, o, x, p, x) for o, x, p in rows], SCHEMA)
    a = {r.reading_id: r.result for r in R.assoc_max(df, "cmp_int", "payload_int", ["seq"], ["series_id"]).collect()}
    c = {r.reading_id: r.result for r in R.running_counter(df, "increment", ["seq"], ["series_id"]).collect()}
    assert [a[i] for i in range(1, 8)] == [10, 10, 30, 40, 50, None, None]
    assert [c[i] for i in range(1, 8)] == [5, 8, 13, 0, -2, 5, 5]


def test_finals_match_last_running_value(spark):
    rows = make_rows(11, n_series=5, n=50)
    df = spark.createDataFrame(rows, SCHEMA)
    finals = {r.series_id: r.result for r in
              R.assoc_max_final(df, "cmp_int", "payload_int", ["seq", "reading_id"], ["series_id"]).collect()}
    counters = {r.series_id: r.total for r in
                R.counter_final(df, "increment", ["seq", "reading_id"], ["series_id"]).collect()}
    for s in {r[1] for r in rows}:
        series = sorted([r for r in rows if r[1] == s], key=lambda r: (r[2], r[0]))
        last = series[-1][0]
        assert finals[s] == fold_amax([(r[0], r[3], r[4]) for r in series])[last]
        assert counters[s] == fold_counter([(r[0], r[5]) for r in series])[last]


def test_jobs_on_odd_tables_follow_the_fold(spark, odd_dir):
    reading = J.readings(spark, odd_dir).toPandas()
    got = {r.reading_id: r.result for r in J.amax_dbl_int(spark, odd_dir).collect()}
    cnt = {r.reading_id: r.result for r in J.running_counter(spark, odd_dir).collect()}
    exp, exp_c = {}, {}
    for _, g in reading.groupby("series_id"):
        g = g.sort_values(["seq", "reading_id"])
        cmp = [None if v != v else float(v) for v in g.cmp_dbl]
        pay = [None if v != v else int(v) for v in g.payload_int]
        inc = [None if v != v else int(v) for v in g.increment]
        exp.update(fold_amax(list(zip(g.reading_id, cmp, pay))))
        exp_c.update(fold_counter(list(zip(g.reading_id, inc))))
    assert got == exp
    assert cnt == exp_c
