"""Key-only scans, chunk numbering, keyset paging, sort specs and projections."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from keystride.functions.tuples import key_range_condition, key_tuple_json
from keystride.operators.ranking import rank_distinct_keys, with_global_position, with_weighted_rank


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULLs equal) with ``row_count``; scans only the keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def chunk_assign(df: DataFrame, keys: Sequence[str], size: int, by: Sequence[str] = (),
                 partitions: int | None = None) -> DataFrame:
    """The chunk each distinct non-NULL key falls in when chunks of ``size`` distinct keys
    are cut in ascending order (restarting per ``by`` group).  Keeps ``key_rank`` and
    ``row_count``."""
    if size < 1:
        raise ValueError("chunk size must be at least 1")
    ranked = rank_distinct_keys(df, keys, by, partitions)
    return ranked.withColumn("chunk_no", F.floor((F.col("key_rank") - 1) / F.lit(size)).cast("bigint") + 1)


def chunk_summary(chunked: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per chunk: greatest key (``last_<key>``), ``key_count`` and ``row_count``."""
    last = F.max(F.struct(*[F.col(k) for k in keys])).alias("_last")
    agg = chunked.groupBy(*by, "chunk_no").agg(last, F.count(F.lit(1)).alias("key_count"),
                                               F.sum("row_count").alias("row_count"))
    return agg.select(*by, "chunk_no", *[F.col("_last")[k].alias(f"last_{k}") for k in keys],
                      "key_count", "row_count")


def label_rows(df: DataFrame, chunked: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Attach ``chunk_no`` (and ``by``) to every row of ``df`` through its key.

    An equi-join on the key: the key table holds each key once, so a hot key only
    lengthens the probe side and adaptive skew handling can split it."""
    labels = chunked.select(*by, *keys, "chunk_no")
    return df.join(labels, list(keys), "inner")


def high_water_mark(df: DataFrame, keys: Sequence[str], by: Sequence[str | Column]) -> DataFrame:
    """Per ``by`` group, the greatest key among rows with a complete key, and it as JSON."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    agg = df.where(cond).groupBy(*by).agg(F.max(F.struct(*[F.col(k) for k in keys])).alias("_hw"))
    names = [c for c in agg.columns if c != "_hw"]
    return agg.select(*names, *[F.col("_hw")[k].alias(f"max_{k}") for k in keys],
                      key_tuple_json(*[F.col("_hw")[k] for k in keys]).alias("key_tuple"))


def keyset_page(df: DataFrame, keys: Sequence[str], after: Sequence[Any] | None, end: Sequence[Any] | None,
                size: int) -> DataFrame:
    """The first ``size`` distinct keys in ``(after, end]``, ascending, with ``page_pos``.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its best
    ``size`` keys, so no offset is scanned and nothing grows with the table."""
    page = (df.where(key_range_condition(keys, after, end)).select(*keys).distinct()
            .orderBy(*keys).limit(size))
    # the page holds at most ``size`` rows, so numbering it in one task is bounded
    w = Window.orderBy(*keys)
    return page.select(F.row_number().over(w).alias("page_pos"), *keys)


def order_by_spec(exprs: Sequence[str | Column], flags: Sequence[Any] | None = None,
                  default_desc: bool | None = None) -> list[Column]:
    """Sort columns: flag 1 descending, 0 ascending, NULL the default, else ascending.
    Ascending puts NULL first, descending puts NULL last."""
    out = []
    flags = list(flags or [])
    for i, e in enumerate(exprs):
        c = F.col(e) if isinstance(e, str) else e
        flag = flags[i] if i < len(flags) else None
        desc = bool(flag) if flag is not None else bool(default_desc)
        out.append(c.desc_nulls_last() if desc else c.asc_nulls_first())
    return out


def rank_rows(df: DataFrame, order: Sequence[Column], columns: Sequence[str], name: str = "pos") -> DataFrame:
    """SQL ``rank()`` of every row of ``df`` in ``order``, where ``columns`` are exactly
    the sort columns.  Equal rows are grouped and ranked once by a distributed prefix
    sum, then the rank is joined back (null-safe, so NULL and NaN groups match);
    no task ever holds the whole table or one group's rows in memory."""
    grouped = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_w"))
    ranked = with_weighted_rank(grouped, order, "_w", name).drop("_w")
    cond = [df[c].eqNullSafe(ranked[c]) for c in columns]
    return df.join(ranked, cond, "inner").select(ranked[name], *[df[c] for c in df.columns])


def key_gaps(df: DataFrame, key: str) -> DataFrame:
    """Runs of integers missing between consecutive distinct values of ``key``."""
    values = df.where(F.col(key).isNotNull()).select(key).distinct()
    ranked = with_global_position(values, [key], "_r")
    nxt = ranked.select((F.col("_r") - 1).alias("_r"), F.col(key).alias("_next"))
    pairs = ranked.join(nxt, "_r")
    return (pairs.where(F.col("_next") > F.col(key) + 1)
            .select((F.col(key) + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"),
                    (F.col("_next") - F.col(key) - 1).alias("gap_size")))


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project the requested columns that exist (exact, case-sensitive names) in request
    order; unknown names are dropped and a repeated name is kept at its first position."""
    present = set(df.columns)
    seen: list[str] = []
    for n in names:
        if n in present and n not in seen:
            seen.append(n)
    return df.select(*[F.col(f"`{n}`") for n in seen])


def select_aliased(df: DataFrame, exprs: Sequence[str | Column], aliases: Sequence[str | None]) -> DataFrame:
    """Project expressions; a missing alias keeps the expression's own name."""
    cols = []
    for i, e in enumerate(exprs):
        c = F.expr(e) if isinstance(e, str) else e
        alias = aliases[i] if i < len(aliases) else None
        cols.append(c.alias(alias) if alias else c)
    return df.select(*cols)
