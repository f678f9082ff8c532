"""Resume points of crawls whose checkpoint log is lost, worked out from what the target holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystride.functions.tuples import json_tuple_value, key_tuple_json
from keystride.operators.ranking import rank_distinct_keys, rank_with_bounds
from keystride.plans.crawl import keys_upto
from keystride.session import materialize


def rebuilt_checkpoints(jobs: DataFrame, work: DataFrame, handled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per job the greatest key up to which everything is handled: job_id, resume_tuple, keys_done, keys_left, keys_repeated.

    Without such a key ``resume_tuple`` is the job's start bound.  ``keys_repeated`` are keys behind the resume point that
    were handled, too, and will be again.  The first unhandled key of a job is found by its number among
    all unhandled keys, so the cost grows with keys plus jobs, never with their product."""
    types = dict(work.dtypes)

    def bound(side: str, text: str, nulls_high: bool) -> DataFrame:
        values = [json_tuple_value(F.col(text), i, types[k]).alias(k) for i, k in enumerate(keys)]
        return jobs.select("job_id", F.lit(side).alias("side"), F.lit(nulls_high).alias("nulls_high"), *values)

    bounds = bound("start", "boundary_start_tuple", False).unionAll(bound("end", "boundary_end_tuple", True))
    known = handled.select(*keys).distinct().withColumn("handled", F.lit(True))
    every = materialize(rank_distinct_keys(work, keys).join(known, list(keys), "left"))
    numbers = every.select(*keys, "key_rank")
    missing = materialize(every.where("handled IS NULL").select(*keys, F.col("key_rank").alias("at")))

    def counted(frame: DataFrame, prefix: str) -> DataFrame:
        return rank_with_bounds(frame, bounds, keys)[1].groupBy("job_id").agg(
            *[keys_upto(side).alias(f"{prefix}_{side}") for side in ("start", "end")])

    spans = counted(numbers.drop("key_rank"), "all").join(counted(missing.drop("at"), "missing"), "job_id")
    spans = spans.withColumn("all_end", F.greatest("all_start", "all_end")).withColumn(
        "missing_end", F.greatest("missing_start", "missing_end"))
    order = rank_distinct_keys(missing, keys).select(*keys, F.col("key_rank").alias("nth"))
    order = order.join(missing, list(keys)).select("nth", "at")
    # the next unhandled key behind the start bound, if it is one of the job's
    reached = spans.join(order, F.col("nth") == F.col("missing_start") + 1, "left").withColumn(
        "done_to", F.least("all_end", F.coalesce(F.col("at") - 1, F.col("all_end"))))
    found = reached.join(numbers, F.col("key_rank") == F.col("done_to"), "left")
    done = F.col("done_to") - F.col("all_start")
    left = F.col("all_end") - F.col("done_to")
    return found.join(jobs.select("job_id", "boundary_start_tuple"), "job_id").select(
        "job_id", F.when(done > 0, key_tuple_json(*keys)).otherwise(F.to_json(F.try_parse_json("boundary_start_tuple"))).alias("resume_tuple"),
        done.alias("keys_done"), left.alias("keys_left"),
        (left - (F.col("missing_end") - F.col("missing_start"))).alias("keys_repeated"))
