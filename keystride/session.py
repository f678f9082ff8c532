"""Session helpers: a tuned SparkSession and the shared work folder.

Outputs that must survive executor loss (sinks, checkpoint logs, quarantine
tables, materialized intermediate results) go below one shared folder.  It is
taken from ``spark.keystride.work.dir`` when set, else from the cluster's
``spark.checkpoint.dir``.  Nothing is ever written to a machine-local folder
chosen by the library itself.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.keystride.work.dir"


def build_session(master: str = "local[*]", app: str = "keystride",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with AQE, UTC and Arrow enabled and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # keeps the state of streams on disk instead of in the executors' heap
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/keystride"
    return checkpoint_dir(spark).rstrip("/") + "/keystride"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never reused."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a non-deterministic step (range sampling, monotonically
    increasing ids) feeds more than one consumer, so every consumer and every
    recomputed task sees the same rows.
    """
    checkpoint_dir(df.sparkSession)
    # cached first, so writing the checkpoint does not compute the rows a second time
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
