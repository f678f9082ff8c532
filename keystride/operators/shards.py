"""Equal-width and balanced shards of a composite key.

Shard ``i`` of an equal-width split covers ``((low + i*w, *mins), (low + (i+1)*w, *mins)]``
with ``w = ceil((high - low) / n)``; the first key column selects the shard and
the minimum tuple fills the other columns.  By design the tuple ``(low, *mins)``
itself and keys beyond the last bound fall in no shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.functions.tuples import tuple_lt
from keystride.operators.ranking import rank_distinct_keys


def shard_width(low: int, high: int, n: int) -> int:
    if n < 1:
        raise ValueError("at least one shard is needed")
    return max(1, math.ceil((high - low) / n)) if high > low else 1


def shard_ranges(spark: SparkSession, keys: Sequence[str], low: int, high: int, n: int,
                 min_tuple: Sequence[Any]) -> DataFrame:
    """One row per shard ``i`` in ``0..n-1``: ``start_<key>`` (exclusive), ``end_<key>`` (inclusive)."""
    w = shard_width(low, high, n)
    tail = list(min_tuple[1:len(keys)]) + [None] * max(0, len(keys) - len(min_tuple))
    i = F.col("id")
    cols = [i.cast("int").alias("shard")]
    cols.append((F.lit(low) + i * w).cast("bigint").alias(f"start_{keys[0]}"))
    cols += [F.lit(v).cast("bigint").alias(f"start_{k}") for k, v in zip(keys[1:], tail)]
    cols.append((F.lit(low) + (i + 1) * w).cast("bigint").alias(f"end_{keys[0]}"))
    cols += [F.lit(v).cast("bigint").alias(f"end_{k}") for k, v in zip(keys[1:], tail)]
    return spark.range(n).select(*cols)


def shard_of(keys: Sequence[str], low: int, width: int, n: int, min_tuple: Sequence[Any]) -> Column:
    """Shard index of a key by arithmetic (no join), NULL when it is in no shard."""
    k1 = F.col(keys[0])
    rest = [F.col(k) for k in keys[1:]]
    tail = list(min_tuple[1:len(keys)])
    off = k1 - F.lit(low)
    q = F.floor(off / F.lit(width))
    on_boundary = (off % F.lit(width)) == 0
    if rest:
        at_or_below = tuple_lt(rest, tail, or_equal=True)
    else:
        at_or_below = F.lit(True)
    idx = F.when(on_boundary, F.when(at_or_below, q - 1).otherwise(q)).otherwise(q)
    valid = idx.between(0, n - 1)
    for c in [k1, *rest]:
        valid = valid & c.isNotNull()
    return F.when(valid, idx.cast("int"))


def shard_assign(df: DataFrame, keys: Sequence[str], low: int, high: int, n: int,
                 min_tuple: Sequence[Any]) -> DataFrame:
    """Label each row with its equal-width shard (NULL for none)."""
    return df.withColumn("shard", shard_of(keys, low, shard_width(low, high, n), n, min_tuple))


def key_bounds(df: DataFrame, column: str) -> tuple[Any, Any]:
    """``min`` and ``max`` of a column in one aggregate."""
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def balanced_bounds(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """``n`` shard end keys holding about the same number of distinct keys each.

    Exact: distinct keys are ranked with a distributed rank, and shard ``i`` ends
    at the key of rank ``ceil(i * K / n)``."""
    ranked = rank_distinct_keys(df, keys)
    total = ranked.agg(F.max("key_rank")).first()[0] or 0
    if total == 0:
        return df.sparkSession.createDataFrame([], "shard INT, " + ", ".join(
            f"end_{k} {t}" for k, t in df.select(*keys).dtypes) + ", keys BIGINT")
    targets = sorted({max(1, math.ceil(i * total / n)) for i in range(1, n + 1)})
    ends = (ranked.where(F.col("key_rank").isin(targets))
            .select(*keys, "key_rank"))
    # at most ``n`` rows: number them and take differences of consecutive ranks
    from pyspark.sql import Window
    w = Window.orderBy("key_rank")
    return ends.select(F.row_number().over(w).cast("int").alias("shard"),
                       *[F.col(k).alias(f"end_{k}") for k in keys],
                       (F.col("key_rank") - F.coalesce(F.lag("key_rank").over(w), F.lit(0))).alias("keys"))
