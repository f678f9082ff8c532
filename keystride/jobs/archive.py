"""Archiving: related rows of two tables are moved together, chunk by chunk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.plans.crawl import CrawlJob, crawl_table, sink_table
from keystride.session import new_run_dir
from keystride.sources.tables import read_log, read_table

KEYS = ("o_orderdate", "o_orderkey")
CUTOFFS = ("1998-01-01", "2000-01-01")


def archive_orders(spark: SparkSession, base: str, run: str, before: str) -> None:
    """Archive finished orders dated before ``before`` with their line items, 300 orders per chunk.

    Goes on from the last checkpoint in ``run``.  A chunk is logged once both of its tables are written;
    writing it again replaces its rows, so a crash in between loses and repeats nothing."""
    orders, items = read_table(spark, base, "orders"), read_table(spark, base, "lineitem")
    due = orders.where((F.col("o_orderstatus") == "F") & (F.col("o_orderdate") < F.lit(before).cast("timestamp_ntz")))

    def move(chunk: DataFrame) -> dict[str, DataFrame]:
        # a wave holds a limited number of orders, so their keys go to the line items and those are not shuffled
        own = chunk.select("job_id", "chunk_no", F.col("o_orderkey").alias("l_orderkey"))
        return {"orders": chunk, "lineitem": items.join(F.broadcast(own), "l_orderkey")}

    crawl_table(due, CrawlJob(1, KEYS, 300), f"{run}/log", f"{run}/archive", move, "rows", chunks_per_partition=64)


def orders_archive(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Chunks of two archive runs, the second with a later cutoff, and the tables without what they moved."""
    run = run or new_run_dir(spark, "orders_archive")
    reached = []
    for before in CUTOFFS:
        archive_orders(spark, base, run, before)
        reached.append(read_log(spark, f"{run}/log").agg(F.max("iteration_num")).first()[0] or 0)
    moved, moved_items = (sink_table(spark, f"{run}/archive/{t}") for t in ("orders", "lineitem"))
    # tasks hold the keys of moved orders in memory and never sort the tables they are taken from
    gone = moved.select("o_orderkey").hint("shuffle_hash")
    read_table(spark, base, "orders").join(gone, "o_orderkey", "left_anti").write.mode("overwrite").parquet(f"{run}/orders")
    read_table(spark, base, "lineitem").join(gone, F.col("l_orderkey") == F.col("o_orderkey"), "left_anti").write.mode(
        "overwrite").parquet(f"{run}/lineitem")
    chunks = moved.groupBy("chunk_no").agg(F.max(F.struct(*KEYS)).alias("last"), F.count(F.lit(1)).alias("orders"))
    items = moved_items.groupBy("chunk_no").agg(F.count(F.lit(1)).alias("line_items"))
    number = reduce(lambda n, last: n + (F.col("chunk_no") > last).cast("int"), reached[:-1], F.lit(1))
    return chunks.join(items, "chunk_no", "left").select(
        F.col("chunk_no").alias("iteration_num"), number.alias("run"), F.col("last.o_orderdate").alias("last_orderdate"),
        F.col("last.o_orderkey").alias("last_orderkey"), "orders", F.coalesce("line_items", F.lit(0)).alias("line_items"))


# Reference SQL (DuckDB dialect)
ARCHIVED_CHUNKS_SQL = """
WITH f AS (SELECT *, CASE WHEN o_orderdate < TIMESTAMP '1998-01-01' THEN 1 ELSE 2 END AS run FROM orders
           WHERE o_orderstatus = 'F' AND o_orderdate < TIMESTAMP '2000-01-01'),
c AS (SELECT *, (row_number() OVER (PARTITION BY run ORDER BY o_orderdate, o_orderkey) - 1) // 300 AS c FROM f),
l AS (SELECT l_orderkey, count(*) AS n FROM lineitem GROUP BY l_orderkey)
SELECT row_number() OVER (ORDER BY run, c) AS iteration_num, run, max((o_orderdate, o_orderkey))[1] AS last_orderdate,
  max((o_orderdate, o_orderkey))[2] AS last_orderkey, count(*) AS orders, CAST(coalesce(sum(n), 0) AS BIGINT) AS line_items
FROM c LEFT JOIN l ON l_orderkey = o_orderkey GROUP BY run, c
"""
