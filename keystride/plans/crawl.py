"""Resumable, chunked processing of a table in composite-key order.

A crawl walks the distinct keys of a workset in ascending order, cuts them into
chunks of ``chunk_size`` distinct keys, runs a handler on each chunk, writes the
handler output to a target table and appends one checkpoint row per chunk to a
log.  A later run reads the log and continues after the last checkpoint.

Spark-first shape of the loop:

* Chunks are numbered once for every job in one plan (a distributed rank of the
  distinct keys, see :mod:`keystride.operators.ranking`), instead of fetching one
  page of keys per chunk.
* Chunks are committed in *waves* of consecutive chunk numbers.  Per wave the
  sink is written first, with dynamic partition overwrite on
  ``(job_id, chunk_no)``, so a repeated chunk replaces its rows; the checkpoint
  rows are appended afterwards.  A crash between the two repeats the wave on
  the next run without duplicating output.
* The deadline is tested before each wave, and a job rests between its waves.

Assumptions: one writer per job and a workset that does not change during a run.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.functions.tuples import (
    json_tuple_order_key, json_tuple_value, key_range_condition, key_tuple_json, tuple_gt, tuple_lt,
)
from keystride.operators.keys import chunk_summary, label_rows
from keystride.operators.ranking import rank_with_bounds, with_weighted_rank
from keystride.session import materialize, new_run_dir
from keystride.sources.tables import LOG_COLUMNS, append_log, read_log

#: Ranks per block when keys are joined to the ranges that hold them.
RANK_BLOCK = 16_384
#: Folder of a target that was created without rows; readers of the rows skip it.
_SCHEMA = "_schema"
#: Chunks of every job committed at a time, unless the caller says otherwise.
CHUNKS_PER_WAVE = 4096
#: Keys of all jobs together that a wave may hold; jobs beyond that take turns.
KEYS_PER_WAVE = 20_000_000


@dataclass(frozen=True)
class CrawlJob:
    """One crawl: key columns in crawl order, chunk size in distinct keys and an
    optional ``(start, end]`` key range (start exclusive, end inclusive)."""

    job_id: int
    keys: tuple[str, ...]
    chunk_size: int
    start: tuple[Any, ...] | None = None
    end: tuple[Any, ...] | None = None
    name: str = ""
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self):
        if self.chunk_size < 1:
            raise ValueError("chunk_size must be at least 1")
        if not self.keys:
            raise ValueError("a crawl needs at least one key column")


@dataclass
class CrawlResult:
    """What a crawl run did: the chunks it committed and whether it reached the end."""

    chunks: DataFrame
    finished: bool
    waves: int


def new_process_id() -> int:
    return uuid.uuid4().int % (10 ** 19)


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _ntz(value: _dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ranges_frame(spark: SparkSession, jobs: Sequence[CrawlJob], key_types: Sequence[str]) -> DataFrame:
    """A DataFrame of job ranges: ``job_id, chunk_size, start_i, end_i, has_start, has_end``."""
    keys = jobs[0].keys
    fields = ["job_id BIGINT", "chunk_size BIGINT", "has_start BOOLEAN", "has_end BOOLEAN"]
    fields += [f"start_{i} {t}" for i, t in enumerate(key_types)]
    fields += [f"end_{i} {t}" for i, t in enumerate(key_types)]
    rows = []
    for j in jobs:
        if tuple(j.keys) != tuple(keys):
            raise ValueError("all jobs of one crawl must share their key columns")
        s = list(j.start or []) + [None] * len(keys)
        e = list(j.end or []) + [None] * len(keys)
        rows.append((j.job_id, j.chunk_size, j.start is not None, j.end is not None,
                     *s[:len(keys)], *e[:len(keys)]))
    return spark.createDataFrame(rows, ", ".join(fields))


def range_ends(ranges: DataFrame, keys: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Two rows per range, its ``start`` and its ``end``, as bounds for
    :func:`keystride.operators.ranking.rank_with_bounds`.  Open ends lie outside all keys; a
    key equal to a bound up to the bound's NULL component is in no range."""
    def side(name: str, nulls_high: Column) -> DataFrame:
        return ranges.select(*keep, F.lit(name).alias("side"), nulls_high.alias("nulls_high"),
                             *[F.col(f"{name}_{i}").alias(k) for i, k in enumerate(keys)])
    return side("start", F.col("has_start")).unionAll(side("end", ~F.col("has_end")))


def keys_upto(side: str) -> Column:
    """Aggregate over ranked bounds: the number of keys at or below the bound called ``side``."""
    return F.max(F.when(F.col("side") == side, F.col("keys_upto")))


def rank_ranges(work: DataFrame, ranges: DataFrame, keys: Sequence[str],
                partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct keys of ``work`` with ``row_count`` and ``key_rank``, ranked once for all jobs, and
    each job range that holds keys as an interval of ranks: ``job_id, chunk_size, behind, upto``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    counted = work.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    ranked, ends = rank_with_bounds(counted, range_ends(ranges, keys, ["job_id", "chunk_size"]), keys, partitions)
    spans = ends.groupBy("job_id", "chunk_size").agg(keys_upto("start").alias("behind"), keys_upto("end").alias("upto"))
    return ranked, spans.where("behind < upto")


def in_intervals(ranked: DataFrame, intervals: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Rows of ``ranked`` with each interval ``(_low, _high]`` that holds their ``key_rank`` and agrees in the columns ``on``."""
    def block(rank: Column) -> Column:
        return F.floor((rank - 1) / F.lit(RANK_BLOCK)).cast("bigint")

    intervals = intervals.where("_low < _high").withColumn(
        "_block", F.explode(F.sequence(block(F.col("_low") + 1), block(F.col("_high")))))
    return ranked.withColumn("_block", block(F.col("key_rank"))).join(intervals, [*on, "_block"]).where(
        "key_rank > _low AND key_rank <= _high").drop("_block", "_low", "_high")


def place_keys(ranked: DataFrame, spans: DataFrame, keys: Sequence[str], first: Column | None = None,
               last: Column | None = None) -> DataFrame:
    """Keys of every job's interval of ranks, numbered into chunks.  Columns: ``job_id, keys..., row_count,
    key_rank, chunk_no``.  ``first`` and ``last`` are the chunks wanted, else all.

    Keys meet the intervals that hold them in an equi-join on blocks of ranks, whatever the keys' types."""
    low = F.col("behind") if first is None else F.col("behind") + (first - 1) * F.col("chunk_size")
    high = F.col("upto") if last is None else F.least("upto", F.col("behind") + last * F.col("chunk_size"))
    spans = spans.select("job_id", "chunk_size", "behind", low.alias("_low"), high.alias("_high"))
    placed = in_intervals(ranked, spans).withColumn("key_rank", F.col("key_rank") - F.col("behind"))
    return (placed.withColumn("chunk_no", F.floor((F.col("key_rank") - 1) / F.col("chunk_size")).cast("bigint") + 1)
            .select("job_id", *keys, "row_count", "key_rank", "chunk_no"))


def plan_chunks(work: DataFrame, ranges: DataFrame, keys: Sequence[str],
                partitions: int | None = None) -> DataFrame:
    """Distinct keys of ``work`` per job range, ranked within the job and numbered
    into chunks of the job's ``chunk_size``.  Columns: ``job_id, keys..., row_count,
    key_rank, chunk_no``."""
    return place_keys(*rank_ranges(work, ranges, keys, partitions), keys)


def log_state(log: DataFrame) -> DataFrame:
    """Per job in the log: ``last_iteration`` and ``last_tuple`` (the tuple of the highest
    iteration).  Exact copies of log rows do not change it."""
    return log.groupBy("job_id").agg(
        F.max("iteration_num").alias("last_iteration"),
        F.max_by("chunk_last_tuple", "iteration_num").alias("last_tuple"))


def resume_frame(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Per job: ``resume_tuple`` (greater of the start bound and the last logged tuple,
    ignoring a NULL side), ``resume_iteration_num`` and ``next_iteration_num``."""
    state = log_state(log)
    j = jobs.join(state, "job_id", "left")
    start_key = json_tuple_order_key(F.col("boundary_start_tuple"))
    last_key = json_tuple_order_key(F.col("last_tuple"))
    start_ok = start_key.isNotNull()
    last_ok = last_key.isNotNull()
    pick_last = last_ok & (~start_ok | (last_key >= start_key))
    chosen = F.when(pick_last, F.col("last_tuple")).when(start_ok, F.col("boundary_start_tuple"))
    nxt = (F.when(F.col("last_iteration").isNotNull(), F.col("last_iteration") + 1)
           .when(F.col("boundary_start_tuple").isNotNull(), F.lit(2)).otherwise(F.lit(1)))
    return j.select("*", F.to_json(F.try_parse_json(chosen)).alias("resume_tuple"),
                    F.col("last_iteration").alias("resume_iteration_num"),
                    nxt.cast("bigint").alias("next_iteration_num"))


def chunk_log_rows(summary: DataFrame, keys: Sequence[str], process_id: int,
                   started: _dt.datetime, fetched: _dt.datetime, logged: _dt.datetime,
                   encode: Callable[..., Column]) -> DataFrame:
    """Checkpoints of chunks (``job_id, chunk_no, last_<key>, iteration_offset``)."""
    it = F.col("chunk_no") + F.col("iteration_offset")
    return summary.select(
        "job_id", it.alias("iteration_num"), F.when(it > 1, it - 1).cast("bigint").alias("resume_iteration_num"),
        encode(*[F.col(f"last_{k}") for k in keys]).alias("chunk_last_tuple"),
        F.lit(str(process_id)).cast("decimal(20,0)").alias("process_id"),
        _ntz(started).alias("started_ts"), _ntz(fetched).alias("fetched_ts"), _ntz(logged).alias("logged_ts"))


def log_start_bounds(start_tuples: DataFrame, process_id: int, started: _dt.datetime, log_path: str) -> None:
    """Log the bounds in ``start_tuples`` (``job_id, chunk_last_tuple``) as first iterations."""
    first = start_tuples.select(
        "job_id", F.lit(1).cast("bigint").alias("iteration_num"),
        F.lit(None).cast("bigint").alias("resume_iteration_num"), "chunk_last_tuple",
        F.lit(str(process_id)).cast("decimal(20,0)").alias("process_id"),
        _ntz(started).alias("started_ts"), _ntz(started).alias("fetched_ts"), _ntz(_now()).alias("logged_ts"))
    if first.take(1):
        append_log(first, log_path)


def with_rests(spans: DataFrame, throttle_secs: float | DataFrame | None) -> DataFrame:
    """Job ranges with ``rest``, the seconds between two waves of a job."""
    if isinstance(throttle_secs, DataFrame):
        rests = throttle_secs.select("job_id", F.greatest(F.nanvl(F.coalesce("throttle_secs", F.lit(0.0)), F.lit(0.0)), F.lit(0.0)).alias("rest"))
        return spans.join(rests, "job_id")
    return spans.withColumn("rest", F.lit(float(throttle_secs or 0)))


def _placed(out: DataFrame, chunks_per_partition: int, offsets: DataFrame | None, process_id: int | None) -> tuple[DataFrame, list[str]]:
    """Handler output with its partition columns, and their names."""
    if offsets is None:
        out = out.withColumn("iteration_offset", F.lit(0).cast("bigint"))
    else:
        # one row per job; a shuffle by job would bring all rows of one job to one task
        out = out.join(F.broadcast(offsets), "job_id")
    parts = ["job_id", "chunk_no"]
    if chunks_per_partition > 1:
        behind = F.pmod(F.col("chunk_no") - 1, F.lit(chunks_per_partition))
        out = out.withColumn("chunk_block", (F.col("chunk_no") - behind + F.col("iteration_offset")).cast("bigint"))
        parts = ["job_id", "chunk_block"]
    if process_id is not None:
        out, parts = out.withColumn("process", process_name(F.lit(str(process_id)))), ["process", *parts]
    return out.withColumn("chunk_no", (F.col("chunk_no") + F.col("iteration_offset")).cast("bigint")).drop("iteration_offset"), parts


def process_name(process_id: Column) -> Column:
    """A process id as the name of a partition; the letter keeps it text when it is read back."""
    return F.concat(F.lit("p"), process_id.cast("string"))


def write_chunks(out: DataFrame, target_path: str, chunks_per_partition: int = 1,
                 offsets: DataFrame | None = None, process_id: int | None = None) -> None:
    """Write handler output partitioned by ``(job_id, chunk_no)``, or by blocks of
    ``chunks_per_partition`` consecutive chunks (``chunk_block``), with dynamic partition
    overwrite: rewriting a chunk (with the rest of its block) replaces exactly its rows.
    Blocks keep the number of folders and files bounded when chunks are small.  Rows
    of a partition are brought together first, so it lands in few files; adaptive execution
    splits large blocks, and single chunks are dealt out to all tasks.
    ``offsets`` (``job_id, iteration_offset``) turns the run's chunk numbers into the
    log's iteration numbers.  A block is named by its first iteration and counted from
    where the run resumed, so it never holds chunks of two runs, and a run that repeats
    chunks after a crash writes the same blocks again.  With ``process_id`` every process has
    partitions of its own, for :func:`committed_table`."""
    out, parts = _placed(out, chunks_per_partition, offsets, process_id)
    if chunks_per_partition == 1:
        # single chunks are small, and adaptive execution would put thousands of files into one task
        out = out.repartition(int(out.sparkSession.conf.get("spark.sql.shuffle.partitions")), *parts)
    else:
        out = out.hint("rebalance", *parts)
    writer = out.write.partitionBy(*parts)
    if _exists(out.sparkSession, target_path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target_path)
    else:
        writer.mode("errorifexists").parquet(target_path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_crawl(work: DataFrame, ranges: DataFrame, keys: Sequence[str], log_path: str,
              target_path: str | None = None,
              handler: Callable[[DataFrame], DataFrame | dict[str, DataFrame]] | None = None,
              handler_input: str = "keys",
              deadline: _dt.datetime | None = None, throttle_secs: float | DataFrame | None = None,
              chunks_per_wave: int | None = None, process_id: int | None = None,
              start_tuples: DataFrame | None = None,
              iteration_offsets: DataFrame | None = None,
              partitions: int | None = None, chunks_per_partition: int = 1,
              max_waves: int | None = None, committed: bool = False,
              encode_key: Callable[..., Column] = key_tuple_json) -> CrawlResult:
    """Crawl every job in ``ranges`` over ``work`` and commit chunks in waves.

    ``ranges`` holds the remaining range of each job (see :func:`ranges_frame`).
    ``iteration_offsets`` (``job_id, iteration_offset``) makes chunk ``c`` iteration
    ``c + offset``; ``start_tuples`` (``job_id, chunk_last_tuple``) are logged as the
    first iteration of jobs that start from a bound.  ``handler`` receives either the
    chunk's distinct keys (``handler_input="keys"``: ``job_id, keys, row_count,
    chunk_no``) or its workset rows labelled with ``job_id`` and ``chunk_no``
    (``"rows"``), and must return rows keeping ``job_id`` and ``chunk_no``, or several
    such frames by name, each for a table of its own below ``target_path``.
    A wave is ``chunks_per_wave`` chunks of every job (default :data:`CHUNKS_PER_WAVE`), or of as many jobs
    as :data:`KEYS_PER_WAVE` allows, and the run stops after ``max_waves``.  With ``chunks_per_partition > 1`` the sink is partitioned by
    blocks of chunks and waves are rounded up to whole blocks, so every block is written by one wave.
    ``throttle_secs`` is the rest between two waves of a job: one number, or a frame
    (``job_id, throttle_secs``) that lets every job rest by its own while others go on.
    With ``committed`` the log also says which rows of the target count (see :func:`committed_table`).
    ``encode_key`` turns a chunk's last key into the logged tuple.
    """
    spark = work.sparkSession
    pid = process_id if process_id is not None else new_process_id()
    started = _now()
    step = chunks_per_wave or CHUNKS_PER_WAVE
    step = -(-step // chunks_per_partition) * chunks_per_partition
    ranked, spans = rank_ranges(work, ranges, keys, partitions)
    spans = with_rests(spans, throttle_secs)
    # each key is stored once, however many jobs share it; a wave works out which jobs it belongs to
    run = new_run_dir(spark, "crawl-keys")
    ranked.write.parquet(f"{run}/keys")
    ranked = spark.read.schema(ranked.schema).parquet(f"{run}/keys")
    spans = _with_lanes(spans, step)
    spans.write.parquet(f"{run}/spans")
    spans = spark.read.schema(spans.schema).parquet(f"{run}/spans")
    fetched = _now()
    if iteration_offsets is None:
        iteration_offsets = ranges.select("job_id", F.lit(0).cast("bigint").alias("iteration_offset"))
    if start_tuples is not None:
        log_start_bounds(start_tuples, pid, started, log_path)

    def sink(source: DataFrame, write: bool = True) -> None:
        source = source.drop("key_rank")
        if handler_input == "rows":
            source = label_rows(_between(work, source, keys), source.select("job_id", *keys, "chunk_no"), keys, by=["job_id"])
        out = handler(source)
        for name, frame in (out if isinstance(out, dict) else {"": out}).items():
            path = f"{target_path}/{name}".rstrip("/")
            if write:
                write_chunks(frame, path, chunks_per_partition, iteration_offsets, pid if committed else None)
            else:
                _placed(frame, chunks_per_partition, iteration_offsets, pid if committed else None)[0].write.parquet(f"{path}/{_SCHEMA}")

    # jobs of a lane with the same rest share their waves; there are few different ones
    size = F.ceil((F.col("upto") - F.col("behind")) / F.col("chunk_size"))
    last = {(r["lane"], r["rest"]): -(-r["n"] // step) for r in spans.groupBy("lane", "rest").agg(F.max(size).alias("n")).collect()}
    done, due = dict.fromkeys(last, 0), dict.fromkeys(last, 0.0)
    waves = 0
    handles = handler is not None and target_path is not None
    nothing = place_keys(ranked, spans.where("false"), keys)
    if handles and not last and not _exists(spark, target_path):
        sink(nothing, write=False)  # no rows, but the target can be read
    while due and (max_waves is None or waves < max_waves):
        if deadline is not None and _now() >= deadline:
            break
        time.sleep(max(0.0, min(due.values()) - time.monotonic()))
        now = max(min(due.values()), time.monotonic())
        wave, lane = min((done[own], own[0]) for own, at in due.items() if at <= now)
        ready = [own for own, at in due.items() if at <= now and done[own] == wave and own[0] == lane]
        chosen = spans.where((F.col("lane") == lane) & F.col("rest").isin([rest for _, rest in ready]))
        first, upto = wave * step + 1, (wave + 1) * step
        low, high = chosen.where(size >= first).agg(
            F.min(F.col("behind") + (first - 1) * F.col("chunk_size")), F.max(F.least("upto", F.col("behind") + upto * F.col("chunk_size")))).first()
        # the range of ranks reaches the scan
        source = place_keys(ranked.where((F.col("key_rank") > low) & (F.col("key_rank") <= high)), chosen, keys, F.lit(first), F.lit(upto))
        wave_started = _now()
        if handles:
            sink(source)
        chunks = chunk_summary(source, keys, by=["job_id"])
        chunks.write.parquet(f"{run}/chunks/wave={waves}")
        chunks = spark.read.schema(chunks.schema).parquet(f"{run}/chunks/wave={waves}")
        append_log(chunk_log_rows(chunks.join(iteration_offsets, "job_id"), keys, pid, wave_started, fetched, _now(), encode_key), log_path)
        waves += 1
        for own in ready:
            done[own] += 1
            due[own] = time.monotonic() + own[1]
            if done[own] == last[own]:
                del due[own]
    summary = chunk_summary(nothing, keys, by=["job_id"])
    if waves:
        summary = spark.read.schema(summary.schema).parquet(f"{run}/chunks").select(*summary.columns)
    committed_chunks = (summary.join(iteration_offsets, "job_id")
                        .withColumn("iteration_num", F.col("chunk_no") + F.col("iteration_offset"))
                        .drop("iteration_offset"))
    return CrawlResult(chunks=committed_chunks, finished=not due, waves=waves)


def _with_lanes(spans: DataFrame, step: int) -> DataFrame:
    """Deal jobs out to lanes, so that a wave of ``step`` chunks of each job in a lane holds about :data:`KEYS_PER_WAVE` keys."""
    keys = F.least(F.col("upto") - F.col("behind"), F.col("chunk_size") * step)
    spans = materialize(spans.withColumn("_keys", keys))
    if (spans.agg(F.sum("_keys")).first()[0] or 0) <= KEYS_PER_WAVE:
        return spans.drop("_keys").withColumn("lane", F.lit(0).cast("bigint"))
    return with_weighted_rank(spans, ["job_id"], "_keys", "_at").withColumn(
        "lane", F.floor((F.col("_at") - 1) / KEYS_PER_WAVE).cast("bigint")).drop("_keys", "_at")


def _between(work: DataFrame, wave_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The part of ``work`` from the lowest to the highest of ``wave_keys``; the range reaches the scan."""
    key, types = F.struct(*keys), dict(work.dtypes)
    low, high = wave_keys.agg(F.min(key), F.max(key)).first()
    if low is None:
        return work
    low, high = ([F.lit(v).cast(types[k]) for k, v in zip(keys, bound, strict=True)] for bound in (low, high))
    return work.where(tuple_gt(keys, low, or_equal=True) & tuple_lt(keys, high, or_equal=True))


def crawl_table(work: DataFrame, job: CrawlJob, log_path: str, target_path: str | None = None,
                handler: Callable[[DataFrame], DataFrame] | None = None, handler_input: str = "keys",
                go_on: bool = True, **options: Any) -> CrawlResult:
    """Crawl one job, continuing after its last checkpoint in ``log_path``.

    A first run with a start bound logs that bound as iteration 1, so chunk ``c``
    becomes iteration ``c + 1``; a resumed run continues numbering from the log.  With
    ``go_on=False`` only the numbering continues and the range is taken as it is, for
    a ``work`` that holds no handled key.  ``options`` go to :func:`run_crawl`."""
    spark = work.sparkSession
    key_types = [dict(work.dtypes)[k] for k in job.keys]
    log = read_log(spark, log_path).where(F.col("job_id") == job.job_id)
    state = log.groupBy("job_id").agg(F.max("iteration_num").alias("it"),
                                      F.max_by("chunk_last_tuple", "iteration_num").alias("t")).first()
    start = job.start
    offset = 0
    start_rows = None
    if state is not None and state["it"] is not None:
        offset = int(state["it"])
        last = _parse_tuple(spark, state["t"], key_types)
        if go_on and last is not None and (start is None or _tuple_ge(last, start)):
            start = tuple(last)
    elif job.start is not None:
        offset = 1
        start_rows = spark.createDataFrame(
            [(job.job_id,)], "job_id BIGINT").select(
            "job_id", key_tuple_json(*[F.lit(v).cast(t) for v, t in zip(job.start, key_types)]).alias(
                "chunk_last_tuple"))
    resumed = CrawlJob(job.job_id, job.keys, job.chunk_size, start, job.end, job.name)
    # the literal range also goes to the scan, so a resumed run skips the finished part
    work = work.where(key_range_condition(job.keys, start, job.end))
    ranges = ranges_frame(spark, [resumed], key_types)
    offsets = spark.createDataFrame([(job.job_id, offset)], "job_id BIGINT, iteration_offset BIGINT")
    return run_crawl(work, ranges, job.keys, log_path, target_path, handler, handler_input,
                     start_tuples=start_rows, iteration_offsets=offsets, **options)


def _parse_tuple(spark: SparkSession, text: str | None, key_types: Sequence[str]):
    if text is None:
        return None
    try:
        # numbers stay text until they are cast, so long decimals keep every digit
        values = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(values, list):
        return None
    typed = [F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(values, key_types, strict=False))]
    return tuple(spark.range(1).select(*typed).first())


def _tuple_ge(a: Sequence[Any], b: Sequence[Any]) -> bool:
    n = min(len(a), len(b))
    return tuple(a[:n]) >= tuple(b[:n])


def sink_table(spark: SparkSession, target_path: str) -> DataFrame:
    """Read a crawl's target table back, with its ``job_id`` and ``chunk_no`` partitions."""
    # a crawl without keys leaves only the schema
    empty = f"{target_path}/{_SCHEMA}"
    if _exists(spark, empty):
        return spark.read.schema(spark.read.parquet(empty).schema).parquet(target_path)
    return spark.read.parquet(target_path)


def committed_table(spark: SparkSession, target_path: str, log_path: str) -> DataFrame:
    """The target rows of a crawl run with ``committed=True`` whose chunks are in its log.

    The log is the list of commits: rows that a crashed or unfinished process left behind are not
    read, even if a later run cut its blocks differently.  Every run needs a process id of its own."""
    logged = read_log(spark, log_path).select(
        "job_id", process_name(F.col("process_id")).alias("process"), F.col("iteration_num").alias("chunk_no")).distinct()
    return sink_table(spark, target_path).join(logged, ["job_id", "process", "chunk_no"], "left_semi")


def resume_ranges(jobs: DataFrame, log: DataFrame, key_types: Sequence[str]):
    """Remaining range, iteration offset and first log row of every job.

    ``jobs`` are registry rows whose bounds are tuples of values of ``key_types``
    (see :func:`keystride.plans.registry.runnable_jobs`).  Returns ``(ranges,
    offsets, start_tuples)`` for :func:`run_crawl`: work starts strictly above
    the resume tuple (the greater of the start bound and the last checkpoint),
    numbering continues from the log, and a job with no log rows but a start
    bound logs that bound as iteration 1 first."""
    res = resume_frame(jobs, log)
    cols = [F.col("job_id"), F.col("chunk_min").alias("chunk_size"),
            F.col("resume_tuple").isNotNull().alias("has_start"),
            F.col("boundary_end_tuple").isNotNull().alias("has_end")]
    cols += [json_tuple_value(F.col("resume_tuple"), i, t).alias(f"start_{i}") for i, t in enumerate(key_types)]
    cols += [json_tuple_value(F.col("boundary_end_tuple"), i, t).alias(f"end_{i}") for i, t in enumerate(key_types)]
    ranges = res.select(*cols)
    offsets = res.select("job_id", (F.col("next_iteration_num") - 1).cast("bigint").alias("iteration_offset"))
    starts = res.where(F.col("resume_iteration_num").isNull() & F.col("boundary_start_tuple").isNotNull()).select(
        "job_id", F.to_json(F.try_parse_json(F.col("boundary_start_tuple"))).alias("chunk_last_tuple"))
    return ranges, offsets, starts


def crawl_registered(work: DataFrame, jobs: DataFrame, keys: Sequence[str], log_path: str, target_path: str | None = None,
                     handler: Callable[[DataFrame], DataFrame] | None = None,
                     crawl: Callable[..., CrawlResult] = run_crawl, **options: Any) -> CrawlResult:
    """Continue registered jobs over ``work`` from their checkpoints, all in one crawl.

    ``jobs`` are the registry rows to run (see :mod:`keystride.plans.registry`).  Between its waves a job
    rests for its own ``throttle_secs``.  ``options`` go to ``crawl``: :func:`run_crawl`, or
    :func:`keystride.plans.sweep.sweep_crawl` for many jobs that share their keys."""
    key_types = [dict(work.dtypes)[k] for k in keys]
    jobs = materialize(jobs)
    # the log grows during the crawl, so what it says now is kept
    ranges, offsets, starts = map(materialize, resume_ranges(jobs, read_log(work.sparkSession, log_path), key_types))
    options.setdefault("throttle_secs", jobs)
    return crawl(work, ranges, keys, log_path, target_path, handler, start_tuples=starts,
                 iteration_offsets=offsets, **options)
