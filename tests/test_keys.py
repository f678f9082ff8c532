"""Tuple comparison, range filters, global ranks and shards."""

import random

import pytest
from pyspark.sql import functions as F

from keystride.functions.tuples import key_range_filter, tuple_gt
from keystride.operators.keys import chunk_assign, rank_rows, order_by_spec
from keystride.operators.ranking import rank_distinct_keys
from keystride.operators.shards import shard_assign


def test_tuple_compare_uses_three_valued_logic(spark):
    df = spark.createDataFrame([(2, None), (1, None), (1, 3), (1, 1), (None, 5)], "a long, b long")
    got = [r.gt for r in df.select(tuple_gt(["a", "b"], [1, 2]).alias("gt")).collect()]
    assert got == [True, None, True, False, None]


def test_range_filter_reaches_the_parquet_scan(spark, small_dir):
    from keystride.jobs._common import work
    df = key_range_filter(work(spark, small_dir), ["ordinal1", "ordinal2"], (1000100, 10), (1000400, 20))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(ordinal1,1000100)" in plan


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_rank_matches_python_for_any_partitioning(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.randint(0, 30), rnd.choice([None, rnd.randint(0, 9)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k1 long, k2 long").repartition(parts)
    got = {(r.k1, r.k2): (r.key_rank, r.row_count) for r in rank_distinct_keys(df, ["k1", "k2"], partitions=parts).collect()}
    keys = sorted({r for r in rows if r[1] is not None})
    assert got == {k: (i + 1, rows.count(k)) for i, k in enumerate(keys)}
    chunks = {(r.k1, r.k2): r.chunk_no for r in chunk_assign(df, ["k1", "k2"], 7, partitions=parts).collect()}
    assert chunks == {k: i // 7 + 1 for i, k in enumerate(keys)}


def test_rank_rows_is_sql_rank(spark):
    rows = [("b", 1.0), ("a", float("nan")), (None, 2.0), ("b", 1.0), ("a", 3.0), ("a", None)]
    df = spark.createDataFrame(rows, "r string, s double")
    order = order_by_spec(["r", "s"], [1, None], default_desc=True)
    got = sorted((r.pos, r.r, r.s if r.s == r.s else "nan") for r in rank_rows(df, order, ["r", "s"]).collect())
    # r desc nulls last, then s desc nulls last (NaN above every number)
    assert [(p, r) for p, r, _ in got] == [(1, "b"), (1, "b"), (3, "a"), (4, "a"), (5, "a"), (6, None)]


def test_equal_width_shards_follow_the_bounds(spark):
    df = spark.createDataFrame([(10000, 0), (10000, 1), (10750, 0), (10750, 1), (16000, 0), (16000, 1)],
                               "ordinal1 long, ordinal2 long")
    got = [r.shard for r in shard_assign(df, ["ordinal1", "ordinal2"], 10000, 16000, 8, (0, 0)).collect()]
    assert got == [None, 0, 0, 1, 7, None]
