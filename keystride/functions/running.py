"""Running arg-max and running counters that reset on NULL.

Semantics, per ``by`` group in ``order``:

* **arg-max** holds a pair (maximum, payload).  A row with a NULL compare value
  empties the pair and returns its own payload.  Otherwise, when the pair is
  empty or the compare value is ``>=`` the held maximum, the row's compare
  value and payload (even a NULL payload) become the held pair, so ties go to
  the later row.  The result is the held payload.
* **counter** starts at 0; a NULL increment sets it to 0, any other increment is
  added.  The result never is NULL.

Both are *segmented scans*: a reset opens a segment and the result is an
aggregate (``max`` of ``struct(cmp, order, payload)`` or ``sum``) from the
segment start to the current row.  With ``bucket`` (a column that does not
decrease along ``order``, such as ``floor(seq / 65536)``) a group is split into
buckets that are scanned independently; a small table of per-bucket summaries
is scanned next and its carry joined back.  A series holding a third of all
rows therefore never sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding


def _agg(kind: str):
    return F.sum if kind == "sum" else F.max


def segmented_scan(df: DataFrame, value: Column, reset: Column, order: Sequence[str], by: Sequence[str],
                   kind: str, bucket: Column | None = None, out: str = "_scan") -> DataFrame:
    """Add ``out`` = aggregate (``sum`` or ``max``) of ``value`` from the latest row where
    ``reset`` holds (inclusive) to the current row, per ``by`` group in ``order``."""
    agg = _agg(kind)
    by = list(by)
    order_cols = [F.col(o) for o in order]
    d = df.withColumn("_v", value).withColumn("_r", F.coalesce(reset, F.lit(False)))
    if bucket is None:
        w0 = Window.partitionBy(*by).orderBy(*order_cols).rowsBetween(_UNB, 0)
        d = d.withColumn("_seg", F.sum(F.col("_r").cast("int")).over(w0))
        w1 = Window.partitionBy(*by, "_seg").orderBy(*order_cols).rowsBetween(_UNB, 0)
        return d.withColumn(out, agg("_v").over(w1)).drop("_v", "_r", "_seg")
    d = d.withColumn("_b", bucket)
    wl = Window.partitionBy(*by, "_b").orderBy(*order_cols).rowsBetween(_UNB, 0)
    d = d.withColumn("_seg", F.sum(F.col("_r").cast("int")).over(wl))
    ws = Window.partitionBy(*by, "_b", "_seg").orderBy(*order_cols).rowsBetween(_UNB, 0)
    d = d.withColumn("_local", agg("_v").over(ws))
    # per bucket: did it reset, and the running value at its last row
    summ = d.groupBy(*by, "_b").agg(F.max(F.col("_r").cast("int")).alias("_had"),
                                    F.max_by("_local", F.struct(*order_cols)).alias("_tail"))
    wb = Window.partitionBy(*by).orderBy("_b")
    summ = summ.withColumn("_grp", F.sum("_had").over(wb.rowsBetween(_UNB, 0)))
    summ = summ.withColumn("_run", agg("_tail").over(Window.partitionBy(*by, "_grp").orderBy("_b")
                                                     .rowsBetween(_UNB, 0)))
    carry = summ.withColumn("_carry", F.lag("_run", 1).over(wb)).select(*by, "_b", "_carry")
    joined = d.join(carry, [*by, "_b"], "left")
    if kind == "sum":
        combined = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    result = F.when(F.col("_seg") == 0, combined).otherwise(F.col("_local"))
    return joined.withColumn(out, result).drop("_v", "_r", "_b", "_seg", "_local", "_carry")


def assoc_max(df: DataFrame, cmp: str, payload: str, order: Sequence[str], by: Sequence[str],
              bucket: Column | None = None, out: str = "result", held: str | None = None) -> DataFrame:
    """Running arg-max: ``out`` is the payload of the highest ``cmp`` since the last reset.
    ``order`` must be a total order within ``by``.  ``held`` names an optional column
    with the held maximum."""
    value = F.struct(F.col(cmp).alias("c"), *[F.col(o).alias(f"o{i}") for i, o in enumerate(order)],
                     F.col(payload).alias("p"))
    scanned = segmented_scan(df, value, F.col(cmp).isNull(), order, by, "max", bucket, "_best")
    scanned = scanned.withColumn(out, F.col("_best")["p"])
    if held:
        scanned = scanned.withColumn(held, F.col("_best")["c"])
    return scanned.drop("_best")


def running_counter(df: DataFrame, increment: str, order: Sequence[str], by: Sequence[str],
                    bucket: Column | None = None, out: str = "result") -> DataFrame:
    """Running sum of ``increment``; a NULL increment resets it to 0."""
    value = F.coalesce(F.col(increment), F.lit(0)).cast("bigint")
    scanned = segmented_scan(df, value, F.col(increment).isNull(), order, by, "sum", bucket, "_sum")
    return scanned.withColumn(out, F.col("_sum").cast("bigint")).drop("_sum")


def with_last_reset(df: DataFrame, reset: Column, order: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Add ``_last_reset``, the order values of the group's last reset row, and ``_counts``: whether
    a row is at or after it (all rows are when the group has none).

    Two aggregations and a join instead of a window: the per-group table has one
    row per group, so adaptive execution broadcasts it when it is small and a hot
    group is never gathered into one task."""
    order_struct = F.struct(*[F.col(o) for o in order])
    last = df.where(reset).groupBy(*by).agg(F.max(order_struct).alias("_last_reset"))
    joined = df.join(last, list(by), "left")
    return joined.withColumn("_counts", F.col("_last_reset").isNull() | (order_struct >= F.col("_last_reset")))


def after_last_reset(df: DataFrame, reset: Column, order: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Only the rows of each group from its last reset on, with ``_last_reset``."""
    return with_last_reset(df, reset, order, by).where("_counts").drop("_counts")


def assoc_max_final(df: DataFrame, cmp: str, payload: str, order: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group the final running arg-max and the leading order value of its last reset."""
    tail = after_last_reset(df, F.col(cmp).isNull(), order, by)
    best = F.max(F.struct(F.col(cmp).alias("c"), *[F.col(o).alias(f"o{i}") for i, o in enumerate(order)],
                          F.col(payload).alias("p")))
    out = tail.groupBy(*by).agg(best.alias("_best"), F.max("_last_reset").alias("_lr"))
    return out.select(*by, F.col("_best")["p"].alias("result"), F.col("_lr")[order[0]].alias("last_reset"))


def counter_final(df: DataFrame, increment: str, order: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group the final counter value and the number of resets."""
    marked = with_last_reset(df, F.col(increment).isNull(), order, by)
    return marked.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("_counts"), F.col(increment))), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.when(F.col(increment).isNull(), 1)).alias("resets"), F.count(F.lit(1)).alias("rows"))
