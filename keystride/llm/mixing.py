"""Mix sources to target weights.

Every source gets a share of the word budget in proportion to its weight, but no
source is repeated more than ``max_epochs`` times.  What a capped source cannot
take goes to the others by weight, until no source is above its cap (capped
water-filling).  A source's target is then met by whole repetitions of all its
documents plus one partial repetition: in a seeded random order, every document that
still fits is taken.  What is missing in the end is less than any document left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.llm._tables import stored, word_count
from keystride.operators.ranking import with_global_position, with_weighted_rank

SEED = 20_240_607


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Add ``weight`` to a table of distinct ``source`` values: the given weights in turn, in
    code point order of the names, a null name last."""
    ranked = with_global_position(sources, [F.col("source").isNull().asc(), F.col("source").asc()], "_rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.get(cycle, ((F.col("_rank") - 1) % len(weights)).cast("int"))).drop("_rank")


def water_fill(sources: DataFrame, max_epochs: float, budget: float | None = None) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The common level rises until the words handed out meet ``budget`` (default: all
    words there are).  Each pass sums over the table and brings one row to the driver.
    With a budget above ``max_epochs`` times all words, every source is at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        capped = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(capped, cap)).alias("full"),
                          F.sum(F.when(~capped, F.col("weight"))).alias("open")).first()
        total = float(row["all"] or 0) if budget is None else budget
        if not row["open"]:
            break
        higher = (total - (row["full"] or 0.0)) / row["open"]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def fill_gaps(docs: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_extra``: 1 for the documents that fill their source's ``_gap``, else 0.

    In the given order, which starts with the source, a document is taken if its ``_weight`` fits
    into what is left.  Each pass takes the documents up to the first that doesn't fit and leaves
    out all that are larger than the rest of the gap, so in random order a few passes suffice.
    """
    fits = (F.col("_weight") > 0) & (F.col("_weight") <= F.col("_gap"))
    passed = stored(docs.withColumn("_extra", F.when(~fits, 0)), "mix-drawn")
    settled = passed.where("_extra IS NOT NULL")
    while not (waiting := passed.where("_extra IS NULL")).isEmpty():
        ranked = with_weighted_rank(waiting, order, "_weight", "_rank")
        # one row per source, as are the gaps
        starts = stored(ranked.groupBy(F.col("source").alias("_source")).agg(F.min("_rank").alias("_start")), "mix-starts")
        placed = ranked.join(starts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        placed = placed.withColumn("_inside", F.col("_rank") - F.col("_start") + F.col("_weight") <= F.col("_gap"))
        gaps = stored(placed.groupBy(F.col("source").alias("_source")).agg(
            (F.max("_gap") - F.sum(F.when(F.col("_inside"), F.col("_weight")).otherwise(0))).alias("_left")), "mix-gaps")
        placed = placed.join(gaps, F.col("source").eqNullSafe(F.col("_source")))
        extra = F.when(F.col("_inside"), 1).when(F.col("_weight") > F.col("_left"), 0)
        passed = stored(placed.withColumn("_extra", extra).withColumn("_gap", F.col("_left")).select(*passed.columns), "mix-drawn")
        settled = settled.unionByName(passed.where("_extra IS NOT NULL"))
    return settled


def mix(docs: DataFrame, weights=cyclic_weights, max_epochs: float = 3.0, budget: float | None = None,
        seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    ``docs`` needs doc_id, source and text; ``weights`` adds a positive ``weight`` to a table of
    distinct sources.  ``size`` counts words (0 for a null text), ``copies`` says how often the mix
    holds the document and ``taken`` is ``copies * size``.  A null source is a source of its own.
    Documents without words follow the whole repetitions of their source.  The same rows and seed
    give the same mix, whatever the partitioning.  An empty table gives an empty mix.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(water_fill(stored(weights(sources), "mix-weights"), max_epochs, budget), "mix-targets")
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = joined.withColumn("_whole", F.floor(ratio + 1e-12))
    joined = joined.withColumn("_missing", F.col("target") - F.col("_whole") * F.col("source_size"))
    # one order value for each distinct row, so rows that repeat an id keep their own place
    order = ["source", "_draw", "doc_id", "size"]
    drawn = joined.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id"))
    keyed = drawn.groupBy(*order, "source_size", "target", "_whole", "_missing").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = keyed.withColumn("_weight", F.col("size") * F.col("_rows"))
    placed = fill_gaps(keyed.withColumnRenamed("_missing", "_gap"), order)
    placed = placed.withColumn("copies", F.col("_whole") + F.col("_extra"))
    return placed.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows")))).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def apply_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as many times as ``mixed`` says.

    Rows without a doc_id are dropped.  Rows that share one all appear as often as the most frequent of them.
    """
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    # one row for each copy; the documents' own columns never meet the names used here
    repeated = copies.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("doc_id")
    return docs.join(repeated, "doc_id").select(*[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share the corpus's words over its sources by weights 1, 2, 3 in turn, at most three epochs each."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
