"""Shared pieces of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.sources.tables import read_table

KEYS = ("ordinal1", "ordinal2")
SHARD_MARK = " --- thread #"


def work(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "work_item")


def complete_key(keys=KEYS):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def quarantine(df: DataFrame, cond, path: str) -> DataFrame:
    """Write the rows failing ``cond`` to ``path`` and return the rows passing it."""
    df.where(~F.coalesce(cond, F.lit(False))).write.mode("overwrite").parquet(path)
    return df.where(cond)


def product_handler(chunk_keys: DataFrame) -> DataFrame:
    """Handler of the test crawls: one target row per key with ``product = ordinal1 * ordinal2``."""
    return chunk_keys.select("job_id", "chunk_no", "ordinal1", "ordinal2",
                             (F.col("ordinal1") * F.col("ordinal2")).alias("product"))
