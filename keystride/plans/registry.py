"""Job registry upkeep: validation, resume points, resets and deletion of shard jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystride.functions.tuples import json_tuple_length, json_tuple_order_key, json_tuple_value, key_tuple_json
from keystride.operators.ranking import with_global_position
from keystride.plans.crawl import resume_frame
from keystride.plans.reports import SHARD_MARK, is_shard_job

CHUNK_MODES = ("limit", "range")


def validate_jobs(jobs: DataFrame, workset_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add ``reason`` (first broken rule, NULL when none) and ``is_valid`` to every job.

    Rules in order: ``chunk_mode`` is exactly one of :data:`CHUNK_MODES`;
    ``chunk_min >= 1``; the workset is known; ``ordinal_columns`` is non-empty and
    names only columns of the workset (exactly, case matters); each present bound
    is a JSON array with one element per key column; with both bounds present the
    start is strictly below the end."""
    known = F.lit(False)
    all_cols: Column = F.lit(False)
    for table, cols in workset_columns.items():
        is_table = F.col("workset_table") == table
        known = known | is_table
        col_array = F.array(*[F.lit(c) for c in cols])
        names_ok = F.forall(F.col("ordinal_columns"), lambda n: F.array_contains(col_array, n))
        all_cols = F.when(is_table, names_ok).otherwise(all_cols)
    arity = F.size(F.col("ordinal_columns"))
    start_len = json_tuple_length(F.col("boundary_start_tuple"))
    end_len = json_tuple_length(F.col("boundary_end_tuple"))
    shape_ok = ((F.col("boundary_start_tuple").isNull() | (start_len == arity))
                & (F.col("boundary_end_tuple").isNull() | (end_len == arity)))
    both = F.col("boundary_start_tuple").isNotNull() & F.col("boundary_end_tuple").isNotNull()
    below = json_tuple_order_key(F.col("boundary_start_tuple")) < json_tuple_order_key(F.col("boundary_end_tuple"))
    reason = (F.when(~F.coalesce(F.col("chunk_mode").isin(*CHUNK_MODES), F.lit(False)), "chunk_mode")
              .when(~F.coalesce(F.col("chunk_min") >= 1, F.lit(False)), "chunk_min")
              .when(~F.coalesce(known, F.lit(False)), "workset")
              .when(~F.coalesce((arity > 0) & all_cols, F.lit(False)), "unknown_column")
              .when(~F.coalesce(shape_ok, F.lit(False)), "bound_shape")
              .when(both & ~F.coalesce(below, F.lit(False)), "empty_range"))
    return jobs.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def typed_bound(text: Column, key_types: Sequence[str]) -> Column:
    """True when a bound is NULL or an array with one value of each key's type."""
    fits = json_tuple_length(text) == len(key_types)
    for i, t in enumerate(key_types):
        fits = fits & json_tuple_value(text, i, t).isNotNull()
    return text.isNull() | fits


def runnable_jobs(jobs: DataFrame, workset: str, keys: Sequence[str], key_types: Sequence[str] | None = None) -> DataFrame:
    """Jobs a crawl over ``workset`` with ``keys`` can run: exact key list, chunk size at
    least 1 and bounds that are NULL or tuples of the keys' types (default: integers)."""
    key_array = F.array(*[F.lit(k) for k in keys])
    types = key_types or ["bigint"] * len(keys)
    return jobs.where((F.col("workset_table") == workset) & (F.col("ordinal_columns") == key_array)
                      & (F.col("chunk_min") >= 1)
                      & typed_bound(F.col("boundary_start_tuple"), types)
                      & typed_bound(F.col("boundary_end_tuple"), types))


def named_jobs(jobs: DataFrame, name: str) -> DataFrame:
    """The job called ``name``, or all shard jobs registered under that title."""
    title = F.substring_index(F.col("job_name"), SHARD_MARK, 1)
    return jobs.where((F.col("job_name") == name) | (is_shard_job(F.col("job_name")) & (title == name)))


def with_shard_jobs(jobs: DataFrame, ranges: DataFrame, title: str, keys: Sequence[str], workset: str, handler: str,
                    chunk_size: int, throttle_secs: float | None = None, open_ends: bool = False) -> DataFrame:
    """The registry ``jobs`` with one more job for each shard of ``ranges`` (see ``shard_ranges``).

    Jobs are named after ``title`` and numbered from the highest id on.  With ``open_ends`` the
    first shard has no lower and the last no upper bound, so that keys outside the range are crawled too."""
    first_id = (jobs.agg(F.max("job_id")).first()[0] or 0) + 1
    low, high = ranges.agg(F.min("shard"), F.max("shard")).first()
    start, end = (key_tuple_json(*[f"{side}_{k}" for k in keys]) for side in ("start", "end"))
    if open_ends:
        start, end = F.when(F.col("shard") != low, start), F.when(F.col("shard") != high, end)
    return jobs.unionByName(ranges.select(
        (F.lit(first_id) + F.col("shard")).cast("bigint").alias("job_id"),
        F.concat(F.lit(title + SHARD_MARK), F.col("shard").cast("string")).alias("job_name"),
        F.lit(workset).alias("workset_table"), F.lit(handler).alias("handler_name"),
        F.array(*[F.lit(k) for k in keys]).alias("ordinal_columns"), F.lit("limit").alias("chunk_mode"),
        F.lit(chunk_size).cast("bigint").alias("chunk_min"), F.lit(0).cast("bigint").alias("chunk_max"),
        F.lit(throttle_secs).cast("double").alias("throttle_secs"), F.lit(True).alias("is_forward_only"),
        F.lit(False).alias("skip_gaps"), F.lit(None).cast("string").alias("ordering"),
        start.alias("boundary_start_tuple"), end.alias("boundary_end_tuple"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_ts")))


def remaining_shards(jobs: DataFrame, log: DataFrame, work: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """What each job has left, cut into at most ``n`` ranges of equal width in the first key column.

    ``keys`` are two integer columns.  A job has left what lies above its resume tuple, up to its end bound.
    Cuts lie between tuples, so every key belongs to exactly one shard.  Jobs without a range left give no
    rows.  Columns: job_id, shard, job_name, chunk_min, boundary_start_tuple, boundary_end_tuple."""
    lowest, highest = work.agg(F.min(keys[0]), F.max(keys[0])).first()
    res = resume_frame(jobs, log)
    for side, text in (("from", "resume_tuple"), ("to", "boundary_end_tuple")):
        parts = [json_tuple_value(F.col(text), i, "bigint") for i in range(2)]
        res = res.withColumn(side, F.when(F.col(text).isNotNull(), F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])))
    typed = typed_bound(F.col("resume_tuple"), ["bigint"] * 2)
    open_range = F.col("from").isNull() | F.col("to").isNull() | (F.col("from") < F.col("to"))
    low, high = F.coalesce("from.k0", F.lit(lowest).cast("long")), F.coalesce("to.k0", F.lit(highest).cast("long"))
    width = F.ceil((high - low) / n).cast("long")
    cuts = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(n - 1)), lambda i: F.struct(
        (low + i * width).alias("k0"), F.lit(0).cast("long").alias("k1"))))
    # an empty workset has no bounds of its own; then an open range stays whole
    inner = F.filter(cuts, lambda c: c["k0"].isNotNull() & (F.col("from").isNull() | (c > F.col("from")))
                     & (F.col("to").isNull() | (c < F.col("to"))))
    none = F.lit(None).cast("struct<k0: bigint, k1: bigint>")
    edges = F.concat(F.array(F.coalesce("from", none)), F.array_sort(inner), F.array(F.coalesce("to", none)))
    shard = F.posexplode(F.slice("edges", F.lit(1), F.size("edges") - 1)).alias("shard", "start")
    cut = res.where(typed & open_range).withColumn("edges", edges).select("job_id", "job_name", "chunk_min", "edges", shard)

    def text(edge: Column) -> Column:
        return F.when(edge.isNotNull(), key_tuple_json(edge["k0"], edge["k1"]))

    return cut.select(
        "job_id", "shard", F.concat("job_name", F.lit(SHARD_MARK), F.col("shard").cast("string")).alias("job_name"), "chunk_min",
        text(F.col("start")).alias("boundary_start_tuple"),
        text(F.element_at("edges", F.col("shard") + 2)).alias("boundary_end_tuple"))


def replace_by_shards(jobs: DataFrame, shards: DataFrame) -> DataFrame:
    """The registry with each job of ``shards`` (see :func:`remaining_shards`) replaced by its shard jobs.

    Shard jobs get new ids above all others and keep the job's other settings."""
    last = jobs.agg(F.max("job_id")).first()[0] or 0
    numbered = with_global_position(shards, ["job_id", "shard"], "at")
    changed = ["job_name", "chunk_min", "boundary_start_tuple", "boundary_end_tuple"]
    added = numbered.join(jobs.drop(*changed), "job_id").withColumn("job_id", F.lit(last) + F.col("at"))
    return without_jobs(jobs, shards.select("job_id").distinct()).unionByName(added.select(*jobs.columns))


def shard_job_ids(jobs: DataFrame) -> DataFrame:
    return jobs.where(is_shard_job(F.col("job_name"))).select("job_id").distinct()


def without_jobs(rows: DataFrame, job_ids: DataFrame, column: str = "job_id") -> DataFrame:
    """Rows whose ``column`` is not one of ``job_ids``; repeats and NULL ids are kept.
    The id list comes from the registry, so adaptive execution broadcasts it."""
    ids = job_ids.select(F.col("job_id").alias("_drop_id"))
    return rows.join(ids, rows[column] == ids["_drop_id"], "left_anti")
