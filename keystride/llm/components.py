"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystride.llm._tables import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node near it."""
    if larger:
        near = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_low"))
    lowest = lowest.select("_a", F.least("_a", "_low").alias("_low"))
    if larger:
        moved = near.where("b > a").join(lowest, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    else:
        moved = near.join(lowest, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
        moved = moved.unionByName(lowest.select(F.col("_a").alias("a"), F.col("_low").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    ``edges`` has long columns a and b; direction, repeats and loops don't matter.  Stars are formed in
    alternation until nothing moves, which takes about log(nodes) passes; each pass is written to the
    shared folder, and only its row count and checksum reach the driver.
    """
    current = stored(edges.where("a <> b").distinct(), "component-edges")
    seen = None
    while True:
        row = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(row) == seen or not row[0]:
            break
        seen = tuple(row)
        current = stored(_star(_star(current, True), False), "component-edges")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
