"""Idempotent micro-batch sinks and stream sources for tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.sources.tables import SCHEMAS, read_or_empty


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` (a file or a folder of files) as a stream with its
    declared schema.  The glob form lets one code path take both layouts."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, replacing that batch only,
    so a replayed batch after a restart does not duplicate rows."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def latest_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The state table that the highest batch wrote.  Every batch writes a whole table of its
    own, so readers never find it half written, and a crash leaves the one before."""
    rows = read_or_empty(spark, path, f"{schema}, batch_id LONG")
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == last).drop("batch_id")


def run_available(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                  path: str | None = None, mode: str = "append") -> None:
    """Process everything available now and stop, keeping progress in ``checkpoint``.
    A second call continues where the first stopped."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True)
    if sink is not None:
        query = writer.foreachBatch(sink).start()
    else:
        query = writer.format("parquet").start(path)
    query.awaitTermination()
