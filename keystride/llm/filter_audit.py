"""Audit how text filters interact: what each one removes, alone and behind the others.

Removing documents is a game that the filters play together: a coalition of filters is
worth the documents that at least one of them removes.  The Hart-Mas-Colell potential of
all 32 coalitions follows recursively from these worths.  A filter's fair share (its
Shapley value) is the potential of all filters less the potential without it, and what a
filter removes at some step of an order is the difference of two coalitions.

The corpus is read once and reduced to a count for each part and each set of failed
filters, so the audit of all 120 orders costs no second look at a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride._shipping import ship_by_value
from keystride.llm._tables import SPACE, stored

ship_by_value(__name__)

FILTERS = "ABCDE"
_SETS = 1 << len(FILTERS)
_COUNTS = ("removed", "good_lost", "toxic_lost")
_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """The failed filters of a text that is not null, as a sum of 1, 2, 4 and 8.

    A: fewer than 50 words; B: fewer than 65 in 100 words are distinct; C: more than 5 in 100
    characters are A-Z; D: it holds one of ``#$%&*|``."""
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [count < 50, distinct * F.lit(100) < count * F.lit(65), capitals * F.lit(100) > F.length(text) * F.lit(5),
              text.rlike("[#$%&*|]")]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(failed)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, failed, removed, good_lost, toxic_lost.

    Filter E fails all documents of a text but the one with the smallest doc_id.  So every document
    is first counted as a copy, and then one document of each text is moved to those that are none."""
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("failed"),
                         F.unhex(F.sha2(text, 256)).alias("digest")).join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    group = ["part", "failed", "good", "toxic"]
    judged = stored(judged, "filter-marks")
    copies = judged.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    # rows without a doc_id come after all others
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *group)).alias("first")
    firsts = stored(judged.groupBy("digest").agg(first).select(*[f"first.{g}" for g in group]).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n")), "filter-firsts")
    as_copy = F.col("failed") + 16
    counts = copies.withColumn("failed", as_copy).unionByName(firsts).unionByName(
        firsts.withColumn("failed", as_copy).withColumn("n", -F.col("n")))
    return counts.groupBy("part", "failed").agg(
        F.sum("n").alias("removed"), F.sum(F.col("n") * F.col("good")).alias("good_lost"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic_lost"))


def potentials(worth: np.ndarray) -> np.ndarray:
    """Potentials of all coalitions, times the number of orders; ``worth`` has a column for each coalition.

    The potential of a coalition is its worth plus the potentials of all coalitions that lack one of its
    filters, divided by its number of filters.  These divisions leave no remainder."""
    out = np.zeros_like(worth)
    for s in range(1, worth.shape[1]):
        without = [s & ~(1 << i) for i in range(len(FILTERS)) if s >> i & 1]
        out[:, s] = (worth[:, s] * factorial(len(FILTERS)) + out[:, without].sum(axis=1)) // len(without)
    return out


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = np.array(list(permutations(range(len(FILTERS)))))
    after = np.cumsum(1 << orders, axis=1)
    before, names = after - (1 << orders), ["".join(FILTERS[i] for i in o) for o in orders]
    # which sets of failed filters does a coalition remove?
    hit = (np.arange(_SETS)[:, None] & np.arange(_SETS)) != 0
    for batch in batches:
        parts = batch["part"].to_pylist()
        exact = {c: np.array(batch[c].to_pylist(), np.int64).reshape(len(parts), _SETS) for c in _COUNTS}
        worth = {c: v @ hit for c, v in exact.items()}
        removed, everything = worth["removed"], exact["removed"].sum(axis=1)
        potential = potentials(removed)
        full = _SETS - 1
        shares = potential[:, [full]] - potential[:, [full & ~(1 << i) for i in range(len(FILTERS))]]
        single = 1 << np.arange(len(FILTERS))
        for p, part in enumerate(parts):
            gone = {c: w[p, after] - w[p, before] for c, w in worth.items()}
            columns = {
                "kept": everything[p] - removed[p, after], "removed": gone["removed"],
                "redundant": removed[p, single][orders] - gone["removed"], "unique_fails": exact["removed"][p, single][orders],
                "good_lost": gone["good_lost"], "toxic_lost": gone["toxic_lost"], "shapley": shares[p][orders]}
            yield pa.RecordBatch.from_pydict({
                "part": [part] * orders.size, "filter_order": np.repeat(names, len(FILTERS)).tolist(),
                "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(orders)), pa.int32()),
                **{c: v.ravel() for c, v in columns.items()}})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step in it, with what the filter does there.

    A part is a value of ``source`` (null: the empty string); see :func:`text_failures` for filters A to D,
    while E removes documents whose text a smaller doc_id has, anywhere in the table.  Columns: part,
    filter_order, step, kept (after this step), removed (here), redundant (failing the filter, but removed
    earlier), unique_fails (failing no other filter), good_lost and toxic_lost (removed here, labelled so) and
    shapley (removed by the filter, summed over all 120 orders).

    Null texts count as empty.  Of rows that share a text and the smallest doc_id one passes E, and rows
    without a doc_id count as having the largest.  Labels that repeat an id count if one of them is set.
    Texts of any length are read whole; other columns are ignored, and an empty table gives no rows.
    """
    counts = failure_counts(docs, labels)
    by_set = [F.array(*[F.coalesce(F.sum(F.when(F.col("failed") == s, F.col(c))), F.lit(0)) for s in range(_SETS)]).alias(c)
              for c in _COUNTS]
    return counts.groupBy("part").agg(*by_set).mapInArrow(_report, _REPORT)


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Audit the five filters on every source of the corpus."""
    return audit_filters(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
