"""Keyed merges and differences: latest row per key, repeated handling, missed work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], counted: str | None = None) -> DataFrame:
    """For each key, the row greatest in ``order`` (NULL lowest, NaN highest, strings by
    code point) and, with ``counted``, that column for the key's number of rows.  An aggregation of ``max(struct(...))`` rather than a window, so it
    combines map-side and a hot key never gathers its rows in one task."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    agg = df.groupBy(*keys).agg(best, *([F.count(F.lit(1)).alias(counted)] if counted else []))
    return agg.select(*keys, *[F.col("_best")[c].alias(c) for c in [*order, *rest]], *([counted] if counted else []))


def repeated_keys(df: DataFrame, keys: Sequence[str], ts: str, group: str) -> DataFrame:
    """Keys with more than one row: ``times``, distinct ``group`` values and time span."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("times"), F.countDistinct(group).alias("jobs"),
                                F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    return agg.where(F.col("times") > 1)


def missed_keys(work: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct complete keys of ``work`` with no row in ``target``, with their row counts.
    Work is pre-aggregated per key before the anti join, so only distinct keys shuffle."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    counted = work.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    handled = target.select(*keys).distinct()
    return counted.join(handled, list(keys), "left_anti")
