"""Global ascending ranks without funnelling a table through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row to a
single task.  Instead the rows are range-partitioned on the order, sorted
within each partition and numbered there; the per-partition row counts form a
table with one row per partition, whose prefix sums are broadcast back as
offsets.  The numbered rows are materialized with a reliable checkpoint first,
because range sampling and row ids must not change between the two uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystride.session import materialize

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _offsets(numbered: DataFrame, weight: str | None) -> DataFrame:
    size = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = numbered.groupBy("_part").agg(size.alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: the number of shuffle partitions bounds its size
    return F.broadcast(sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))


def with_global_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (ties broken arbitrarily
    but stably).  Use on rows whose order is total to get a dense rank."""
    n = _partition_count(df, partitions)
    cols = _order_cols(order)
    numbered = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = materialize(numbered)
    numbered = (numbered.withColumn("_part", F.shiftright("_mid", _POS_BITS))
                .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))))
    out = numbered.join(_offsets(numbered, None), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_mid", "_part", "_pos", "_offset")


def with_weighted_rank(df: DataFrame, order: Sequence[str | Column], weight: str, name: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + the total ``weight`` of rows strictly before each row in
    ``order``.  ``df`` must hold each order value once (pre-aggregate first); with
    row counts as weights this is SQL ``rank()`` over the original rows."""
    n = _partition_count(df, partitions)
    cols = _order_cols(order)
    numbered = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = materialize(numbered)
    numbered = (numbered.withColumn("_part", F.shiftright("_mid", _POS_BITS))
                .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))))
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = numbered.withColumn("_local", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    out = local.join(_offsets(numbered, weight), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop(
        "_mid", "_part", "_pos", "_offset", "_local")


def rank_distinct_keys(df: DataFrame, keys: Sequence[str], by: Sequence[str] = (),
                       partitions: int | None = None, counted: str | None = None) -> DataFrame:
    """Distinct non-NULL keys with ``row_count`` and ``key_rank`` (1-based, ascending,
    restarting in every ``by`` group).  Duplicates collapse map-side before the shuffle.
    With ``counted``, ``df`` already holds each key once and that column its row count."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    cols = list(by) + list(keys)
    if counted:
        distinct = df.where(cond).select(*cols, F.col(counted).alias("row_count"))
    else:
        distinct = df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    ranked = with_global_position(distinct, cols, "key_rank", partitions)
    if not by:
        return ranked
    first = ranked.groupBy(*by).agg(F.min("key_rank").alias("_first"))
    first = first.select(*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)], "_first")
    cond = [F.col(b).eqNullSafe(F.col(f"_by{i}")) for i, b in enumerate(by)]
    out = ranked.join(first, cond)
    return out.withColumn("key_rank", F.col("key_rank") - F.col("_first") + 1).drop(
        "_first", *[f"_by{i}" for i in range(len(by))])


def rank_with_bounds(keyed: DataFrame, bounds: DataFrame, keys: Sequence[str],
                     partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rank distinct keys and count the keys at or below each bound, in one sort.

    ``keyed`` holds each key once and no NULL key.  ``bounds`` has key tuples in columns of
    the same names and types, and a flag ``nulls_high``: whether a NULL component lies above
    every value (else below).  Returns ``keyed`` with ``key_rank`` (from 1) and ``bounds``
    with ``keys_upto``.  The cost grows with keys plus bounds, never with their product."""
    sides = [f"_side{i}" for i in range(len(keys))]
    rows = keyed.select("*", F.lit(1).alias("_key"), *[F.lit(1).alias(s) for s in sides])
    marks = bounds.select("*", F.lit(0).alias("_key"), *[
        F.when(F.col(k).isNotNull(), 1).when(F.col("nulls_high"), 2).otherwise(0).alias(s)
        for s, k in zip(sides, keys, strict=True)])
    # a bound weighs nothing and comes behind an equal key
    order = [F.col(c) for pair in zip(sides, keys, strict=True) for c in pair] + [F.col("_key").desc()]
    ranked = with_weighted_rank(rows.unionByName(marks, allowMissingColumns=True), order, "_key", "_rank", partitions)
    return (ranked.where("_key = 1").select(*keyed.columns, F.col("_rank").alias("key_rank")),
            ranked.where("_key = 0").select(*bounds.columns, (F.col("_rank") - 1).alias("keys_upto")))
