"""Dense integer sequences and their grids, generated by ``spark.range``.

``spark.range`` is produced in parallel inside the executors (a ``Range``
operator in whole-stage code generation); nothing is built on the driver.  A
grid of several sequences is one range over the product of their sizes split
with ``div`` and ``%``, so no cross join is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRESETS = (2, 16, 256, 65536)  # the preset sizes: bool, nibble, tiny and small sequences


def int_sequence(spark: SparkSession, n: int, name: str = "v", num_partitions: int | None = None) -> DataFrame:
    """Rows ``0 .. n-1`` in one BIGINT column."""
    return spark.range(0, n, 1, num_partitions).select(F.col("id").alias(name))


def preset_sequences(spark: SparkSession, sizes: Sequence[int] = PRESETS) -> DataFrame:
    """``(size, v)`` for every preset size, ``v = 0 .. size-1``."""
    parts = [int_sequence(spark, s).select(F.lit(s).cast("int").alias("size"), "v") for s in sizes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sequence_grid(spark: SparkSession, sizes: Sequence[int], names: Sequence[str], types: Sequence[str] | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Cross product of sequences ``0 .. size-1`` as columns ``names`` (first varies slowest)."""
    total = 1
    for s in sizes:
        total *= s
    idx = F.col("id")
    cols = []
    stride = total
    for i, (s, n) in enumerate(zip(sizes, names)):
        stride //= s
        c = (idx / F.lit(stride)).cast("bigint") % F.lit(s) if stride > 1 else idx % F.lit(s)
        cols.append(c.cast(types[i] if types else "bigint").alias(n))
    return spark.range(0, total, 1, num_partitions).select(*cols)


def packed_grid(spark: SparkSession, hi_size: int, lo_bits: int, names=("hi", "lo", "v")) -> DataFrame:
    """Pairs ``(hi, lo)`` with ``v = (hi << lo_bits) | lo``: one dense sequence of
    ``hi_size * 2**lo_bits`` values packed from two smaller ones."""
    grid = sequence_grid(spark, [hi_size, 1 << lo_bits], names[:2], ["int", "int"])
    return grid.select(*names[:2], F.shiftleft(F.col(names[0]).cast("bigint"), lo_bits)
                       .bitwiseOR(F.col(names[1]).cast("bigint")).alias(names[2]))
