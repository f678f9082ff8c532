"""Score document quality with gradient-boosted trees over document statistics.

Spark trains the trees on histograms of the statistics (``maxBins`` bins each).  For
scoring, the trees are flattened into arrays of split features, thresholds and child
positions, and numpy walks a whole batch of documents down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride._shipping import ship_by_value
from keystride.llm._tables import stored
from keystride.session import new_run_dir

ship_by_value(__name__)

STATISTICS = ("log_bytes", "log_words", "distinct_words", "word_bytes", "repeated_neighbours", "upper_case", "digits",
              "sentence_marks", "other_marks", "non_ascii", "line_breaks", "marked_word_ends", "distinct_lines")
TREES, DEPTH, BINS = 20, 4, 32
#: A document is kept from this score on.
KEEP_FROM = 0.3
_SENTENCE_MARKS = b".,;:?'\"-()"


def statistics(text: bytes) -> list[float]:
    """Shares and sizes that describe a text's form, in the order of ``STATISTICS``."""
    words, lines = text.split(), text.split(b"\n")
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, many = max(1, len(text)), max(1, len(words))
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    sentence = counts[list(_SENTENCE_MARKS)].sum()
    marks = counts[33:127].sum() - upper - lower - digits - sentence
    return [np.log1p(len(text)), np.log1p(len(words)), len(set(words)) / many, size / many,
            sum(map(eq, words, words[1:])) / many, upper / max(1, upper + lower), digits / size, sentence / size,
            marks / size, counts[128:].sum() / size, counts[10] / size,
            sum(w[-1] in b"!#$%&*|~^<>=+_@/\\" for w in words) / many, len(set(lines)) / len(lines)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) for every document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py() or b"") for t in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "stats"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, stats array<double>")


class FlatTrees:
    """A forest as arrays, one row per tree; leaves point at themselves."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, child: np.ndarray, value: np.ndarray, depth: int):
        self.feature, self.threshold, self.child, self.value, self.depth = feature, threshold, child, value, depth

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        rows, trees = np.arange(len(stats))[:, None], np.arange(len(self.feature))[None, :]
        at = np.zeros((len(stats), len(self.feature)), np.int64)
        for _ in range(self.depth):
            right = stats[rows, self.feature[trees, at]] > self.threshold[trees, at]
            at = self.child[trees, at, right.astype(np.int64)]
        return 1 / (1 + np.exp(-2 * self.value[trees, at].sum(axis=1)))


def _flatten(model, path: str, spark: SparkSession) -> FlatTrees:
    """Read the trees from the files Spark saves a model in."""
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").selectExpr("treeID", "nodeData.*").collect()
    size = 1 + max(n["id"] for n in nodes)
    shape = (len(model.treeWeights), size)
    feature, threshold, value = np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
    child = np.tile(np.arange(size)[None, :, None], (shape[0], 1, 2))
    for n in nodes:
        at = n["treeID"], n["id"]
        value[at] = n["prediction"] * model.treeWeights[n["treeID"]]
        if n["leftChild"] >= 0:
            feature[at], threshold[at] = n["split"]["featureIndex"], n["split"]["leftCategoriesOrThreshold"][0]
            child[at] = n["leftChild"], n["rightChild"]
    return FlatTrees(feature, threshold, child, value, model.getMaxDepth())


def train(labelled: DataFrame, seed: int = 11) -> FlatTrees:
    """Fit trees to rows of (stats, label); all rows are used, and none leaves Spark.

    With one label only, every score is that label's; without rows it is 0.5.
    """
    spark = labelled.sparkSession
    ones, rows = labelled.agg(F.sum("label"), F.count("label")).first()
    if not rows or ones in (0, rows):
        value = 0.0 if not rows else 20.0 if ones else -20.0
        return FlatTrees(np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.zeros((1, 1, 2), np.int64), np.full((1, 1), value), 0)
    data = labelled.select(array_to_vector("stats").alias("features"), F.col("label").cast("double").alias("label"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3, seed=seed, minInstancesPerNode=5)
    return _flatten(trees.fit(data), new_run_dir(spark, "quality-trees"), spark)


def is_held_out(doc_id: str = "doc_id"):
    """The fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``labels`` has doc_id and quality (1 good, 0 bad); null labels are ignored.  Scores depend on the
    text alone, so equal texts score alike; null and empty texts are scored as texts without words.
    """
    described = stored(with_statistics(docs), "quality-statistics")
    known = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("label"))
    forest = train(stored(described.where(~is_held_out()).join(known, F.col("doc_id") == F.col("_id")).select("stats", "label"), "quality-rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = batch["stats"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(forest.score(stats))], ["doc_id", "score"])

    scored = described.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= keep_from).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score too low.

    Rows without a doc_id are dropped.  Rows that share one all stay if any of them scores high enough.
    """
    kept = score_quality(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document of the corpus by the labels that some of them carry."""
    return score_quality(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
