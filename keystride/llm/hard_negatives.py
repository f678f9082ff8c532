"""Mine hard negatives: rows of other labels that score close below an anchor's positives.

Candidates get one more component that makes all of them equally long.  A larger inner
product with an anchor then is a smaller distance from it, so a metric tree can search for
inner products.  Each task builds cover trees over shards of the table: a node covers its
rows within its radius, and its children cover them within half of it.  Centre and
radius bound the inner products of all rows of a node from both sides.  The search opens the
node with the highest bound first, skips nodes outside every score window still open, and scores
the rows of leaves exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystride._shipping import ship_by_value
from keystride.llm._tables import stored
from keystride.llm.neighbours import _matrix, _products, scaled

ship_by_value(__name__)

#: Rows of a shard, of a leaf and at least of a child on average; anchors that set the first bounds; numbers in a block of anchors.
SHARD, LEAF, CHILD, SEEDS, BLOCK_VALUES = 8_192, 256, 16, 2_048, 2_000_000
_LOW, _HIGH = -(1 << 62), 1 << 62


class Questions:
    """Score windows of anchors, each with the ``k`` best rows found in it so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, k: int, same_label: bool,
                 anchor: np.ndarray | None = None, low: np.ndarray | None = None, high: np.ndarray | None = None):
        self.ids, self.vectors, self.labels, self.k, self.same_label = ids, vectors, labels, k, same_label
        self.anchor = np.arange(len(ids)) if anchor is None else anchor
        self.floor = np.full(len(self.anchor), _LOW) if low is None else low.copy()
        self.high = np.full(len(self.anchor), _HIGH) if high is None else high
        self.norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.forget()
        # anchors are rows too, so what they find among themselves bounds the rest
        self.offer(np.arange(len(self.anchor)), ids[:SEEDS], vectors[:SEEDS], labels[:SEEDS])
        self.forget()

    def forget(self) -> None:
        """Drop the rows found but keep the bounds they gave."""
        self.scores = np.full((len(self.anchor), self.k), _LOW)
        self.found = np.full((len(self.anchor), self.k), _HIGH)

    def offer(self, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> None:
        """Score rows exactly for the questions at positions ``asked``."""
        anchors, place = np.unique(self.anchor[asked], return_inverse=True)
        fits = ((self.labels[anchors][:, None] == labels) == self.same_label) & (self.ids[anchors][:, None] != ids)
        scores = np.where(fits, _products(self.vectors[anchors], vectors), _LOW - 1)[place]
        question, row = np.nonzero((scores >= self.floor[asked][:, None]) & (scores <= self.high[asked][:, None]))
        if not len(question):
            return
        at = asked[np.unique(question)]
        owner = np.concatenate([asked[question], np.repeat(at, self.k)])
        score = np.concatenate([scores[question, row], self.scores[at].ravel()])
        found = np.concatenate([ids[row], self.found[at].ravel()])
        order = np.lexsort((found, -score, owner))
        take = order[np.searchsorted(owner[order], at)[:, None] + np.arange(self.k)]
        self.scores[at], self.found[at] = score[take], found[take]
        self.floor[at] = np.maximum(self.floor[at], self.scores[at, -1])


class CoverTree:
    """A cover tree over the rows of a shard; ``length`` is the common length of the rows."""

    def __init__(self, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        square = (points ** 2).sum(axis=1)
        self.length = square.max()
        self.points = np.column_stack([points, np.sqrt(self.length - square)])
        everything = np.arange(len(points))
        self.root = self._node(0, everything, self._distance(everything, 0))

    def _distance(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[centre]) ** 2).sum(axis=1))

    @staticmethod
    def _node(centre: int, rows: np.ndarray, distance: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
        return centre, distance.max(), rows, distance

    def children(self, node: tuple[int, float, np.ndarray, np.ndarray]) -> list[tuple[int, float, np.ndarray, np.ndarray]]:
        """Nodes of half the radius that cover a node's rows; none for a leaf, or if they would hold few rows each."""
        centre, radius, rows, near = node
        if len(rows) <= LEAF or not radius:
            return []
        near, owner, centres = near.copy(), np.zeros(len(rows), np.int64), [centre]
        while near.max() > radius / 2:
            if len(centres) * CHILD > len(rows):
                return []
            centres.append(rows[near.argmax()])
            distance = self._distance(rows, centres[-1])
            closer = distance < near
            near[closer], owner[closer] = distance[closer], len(centres) - 1
        return [self._node(c, rows[owner == i], near[owner == i]) for i, c in enumerate(centres)]

    def bounds(self, questions: Questions, node: tuple[int, float, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product that a row of ``node`` can have with each anchor."""
        centre, radius = node[:2]
        asked, length = questions.vectors, questions.norms ** 2 + self.length
        product = asked @ self.points[centre, :asked.shape[1]]
        distance = np.sqrt(np.maximum(length - 2 * product, 0))
        spare = length * 1e-9 + 1  # above any rounding
        return ((length - (distance + radius) ** 2) / 2 - spare, (length - np.maximum(distance - radius, 0) ** 2) / 2 + spare)


def search_shard(questions: Questions, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> None:
    """Answer all questions over one shard."""
    width = questions.vectors.shape[1]
    tree, turn = CoverTree(vectors[:, :width] if vectors.shape[1] > width else vectors), count()
    todo = [(0.0, next(turn), tree.root)]
    while todo:
        node = heapq.heappop(todo)[2]
        lowest, highest = (b[questions.anchor] for b in tree.bounds(questions, node))
        asked = np.flatnonzero((highest >= questions.floor) & (lowest <= questions.high))
        if not len(asked):
            continue
        children = tree.children(node)
        for child in children:
            heapq.heappush(todo, (-tree.bounds(questions, child)[1].max(), next(turn), child))
        if not children:
            for begin in range(0, len(node[2]), LEAF):
                rows = node[2][begin:begin + LEAF]
                questions.offer(asked, ids[rows], vectors[rows], labels[rows])


def _search(block, ask: Callable[..., Questions]):
    """Answer the questions of a block over a task's rows; ``ask`` makes them from the broadcast arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions = ask(*block.value)
        width = questions.vectors.shape[1]
        waiting, size = [], 0

        def finish() -> None:
            search_shard(questions, *(np.concatenate(part) for part in zip(*waiting, strict=True)))

        for batch in batches:
            for begin in range(0, len(batch), SHARD):
                rows = batch.slice(begin, SHARD)
                # components beyond the longest anchor change no product
                waiting.append((rows["vec_id"].to_numpy(), _matrix(rows["vector"], width)[:, :width], rows["label"].to_numpy()))
                size += len(rows)
                if size >= SHARD:
                    finish()
                    waiting, size = [], 0
        if waiting:
            finish()
        question, rank = np.nonzero(questions.scores > _LOW)
        yield pa.RecordBatch.from_pydict({"question": question, "vec_id": questions.found[question, rank],
                                          "score": questions.scores[question, rank]})
    return run


def _answers(rows: DataFrame, block, ask: Callable[..., Questions], k: int) -> DataFrame:
    """The first ``k`` rows of every question over all tasks: question, rank, vec_id, score."""
    found = rows.mapInArrow(_search(block, ask), "question long, vec_id long, score long")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "vec_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "hard-negatives")


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label.  An anchor's positives are the ``positives`` other rows of
    its label with the highest inner products; its negatives are the ``negatives`` rows of other labels with
    the highest inner products from ``low`` to ``high`` percent of the positive's.  Equal scores go to
    the smaller vec_id.  Components are scaled to integers, so scores are exact.

    Rows with a null label or vec_id, a null vector or a component that is null or not finite take no part, and shorter
    vectors count as ending in zeros.  Rows that repeat a vec_id are no candidates for each other.  Anchors
    without positives, and positives without negatives, give no rows, and neither does an empty table.
    Anchors are sent to the tasks in blocks of bounded size, one after the other.
    """
    spark = vectors.sparkSession
    usable = stored(vectors.select(
        "vec_id", F.col("label").cast("long").alias("label"), scaled(F.col("embedding"), scale).alias("vector"),
        is_anchor.alias("asked")).where("vector IS NOT NULL AND label IS NOT NULL AND vec_id IS NOT NULL"), "labelled-vectors")
    anchors = usable.where("asked")
    number, width = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = max(1, -(-number * (width or 1) // BLOCK_VALUES))
    rows = usable.select("vec_id", "label", "vector")
    mined = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for b in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).select("vec_id", "label", "vector").toArrow().combine_chunks()
        if not len(table):
            continue
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        matrix = _matrix(table["vector"].combine_chunks(), max(width, 1))
        block = spark.sparkContext.broadcast((ids, matrix, labels))
        near = _answers(rows, block, lambda i, v, l: Questions(i, v, l, positives, True), positives).toArrow()
        block.destroy()
        if not len(near):
            continue
        anchor, score = near["question"].to_numpy(), near["score"].to_numpy()
        block = spark.sparkContext.broadcast((ids, matrix, labels, anchor, -(-score * low // 100), score * high // 100))
        hard = _answers(rows, block, lambda i, v, l, a, f, h: Questions(i, v, l, negatives, False, a, f, h), negatives)
        block.destroy()
        asked = spark.createDataFrame(pa.table({
            "question": np.arange(len(near)), "anchor_id": ids[anchor], "positive_id": near["vec_id"], "positive_score": score}))
        mined = mined.unionByName(hard.join(asked, "question").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return mined


def hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with each seventh label moved on by one as label noise."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)
