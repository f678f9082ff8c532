"""Exact search for the largest inner products.

Each task reads its rows in shards and builds a ball tree over every shard.  A query's
inner product with any vector of a ball is at most its product with the centre plus its
length times the radius.  The search opens balls in the order of this bound and skips a
ball when the bound is below the k-th score found so far, which a task carries from shard
to shard and which starts from the scores among the queries themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystride._shipping import ship_by_value
from keystride.llm._tables import stored

ship_by_value(__name__)

#: Rows of a shard, of a leaf, of the queries that set the first bounds; numbers in a block of queries.
SHARD, LEAF, SEEDS, BLOCK_VALUES = 32_768, 512, 2_048, 4_000_000
_LOW = np.iinfo(np.int64).min


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(usable, F.transform(parts, lambda x: F.floor(x * scale)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    offsets, flat = vectors.offsets.to_numpy(), vectors.values.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(offsets[0], offsets[-1]) - offsets[row]] = flat[offsets[0]:offsets[-1]]
    return out


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point is exact up to 2 ** 53 and much faster."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    if largest < 2 ** 53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


class Best:
    """The k best candidates of every query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.floor = np.full(len(ids), _LOW)
        self.clear()

    def clear(self) -> None:
        """Forget the candidates but keep the k-th scores."""
        self.scores = np.full((len(self.ids), self.k), _LOW)
        self.found = np.full((len(self.ids), self.k), np.iinfo(np.int64).max)

    def offer(self, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score ``vectors`` for the queries at positions ``asked``."""
        scores = _products(self.vectors[asked], vectors)
        query, row = np.nonzero((scores >= self.floor[asked][:, None]) & (self.ids[asked][:, None] != ids[None, :]))
        if not len(query):
            return
        touched = np.unique(query)
        at = asked[touched]
        owner = np.concatenate([asked[query], np.repeat(at, self.k)])
        score = np.concatenate([scores[query, row], self.scores[at].ravel()])
        vec = np.concatenate([ids[row], self.found[at].ravel()])
        order = np.lexsort((vec, -score.astype(np.float64) if score.min() == _LOW and np.abs(score[score > _LOW]).max(initial=0) < 2 ** 53 else ~score, owner))
        owner, score, vec = owner[order], score[order], vec[order]
        begin = np.searchsorted(owner, at)
        take = begin[:, None] + np.arange(self.k)
        self.scores[at], self.found[at] = score[take], vec[take]
        self.floor[at] = np.maximum(self.floor[at], self.scores[at, -1])


def search_shard(best: Best, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Build a ball tree over a shard and search it for all queries."""
    points = vectors.astype(np.float64)
    asked = best.vectors[:, :points.shape[1]].astype(np.float64)

    def reach(rows: np.ndarray) -> np.ndarray:
        centre = points[rows].mean(axis=0)
        radius = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1).max())
        bound = asked @ centre[:asked.shape[1]] + best.norms * radius
        return bound + np.abs(bound) * 1e-9 + 1  # above any rounding

    everything = np.arange(len(ids))
    todo = [(reach(everything), everything)]
    while todo:
        bound, rows = todo.pop()
        open_ = np.flatnonzero(bound >= best.floor)
        if not len(open_):
            continue
        if len(rows) <= LEAF:
            best.offer(open_, ids[rows], vectors[rows])
            continue
        # halve the ball across the line between two far points
        far = points[rows[np.argmax(((points[rows] - points[rows[0]]) ** 2).sum(axis=1))]]
        other = points[rows[np.argmax(((points[rows] - far) ** 2).sum(axis=1))]]
        side = np.argpartition(points[rows] @ (other - far), len(rows) // 2)
        halves = [rows[side[:len(rows) // 2]], rows[side[len(rows) // 2:]]]
        # the half with the higher bounds is opened first
        todo.extend(sorted(((reach(h), h) for h in halves), key=lambda x: x[0][open_].sum()))


def _search(block, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, floor = block.value
        best = Best(ids, vectors, k)
        best.floor = floor.copy()
        waiting, size = [], 0

        def finish() -> None:
            width = max(v.shape[1] for _, v in waiting)
            search_shard(best, np.concatenate([i for i, _ in waiting]),
                         np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in waiting]))

        for batch in batches:
            if len(batch):
                waiting.append((batch["vec_id"].to_numpy(), _matrix(batch["vector"], vectors.shape[1])))
                size += len(batch)
            if size >= SHARD:
                finish()
                waiting, size = [], 0
        if waiting:
            finish()
        query, rank = np.nonzero(best.scores > _LOW)
        yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": best.found[query, rank], "score": best.scores[query, rank]})
    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; rows where ``is_query`` holds are searched for among all other
    rows.  Components are scaled to integers, so scores are exact; equal scores go to the smaller
    vec_id.  Vectors that are null or hold a null or non-finite component take no part; shorter ones
    count as ending in zeros.  Scores must fit a 64-bit integer.  Queries are broadcast in blocks of
    bounded size, one after another, and each block reads the table once.
    """
    spark = vectors.sparkSession
    usable = stored(vectors.select("vec_id", scaled(F.col("embedding")).alias("vector"), is_query.alias("asked")).where("vector IS NOT NULL"), "vectors")
    queries = usable.where("asked")
    count, width = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = max(1, -(-count * (width or 1) // BLOCK_VALUES))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for b in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).select("vec_id", "vector").toArrow().combine_chunks()
        if not len(table):
            continue
        ids, matrix = table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks(), width)
        seeds = Best(ids, matrix, k)
        seeds.offer(np.arange(len(ids)), ids[:SEEDS], matrix[:SEEDS])
        block = spark.sparkContext.broadcast((ids, matrix, seeds.floor))
        found = usable.select("vec_id", "vector").mapInArrow(_search(block, k), "query_id long, vec_id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # one block is done and gone before the next is sent out
        results = results.unionByName(stored(ranked, "vectors-found"))
        block.destroy()
    return results.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_products(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
