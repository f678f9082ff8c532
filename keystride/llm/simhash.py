"""Near duplicates by SimHash fingerprints.

Two of six blocks of a 64-bit fingerprint agree whenever at most four bits differ, so
only fingerprints that share two blocks are compared.  They are compared bit-sliced: a
tile keeps plane j, the j-th bit of all its fingerprints, as machine words, and adds up
the differences to many fingerprints at once in bitwise carry-save counters.  Words whose
fingerprints are all beyond the radius drop out on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride._shipping import ship_by_value
from keystride.llm._tables import stored
from keystride.llm.components import components

ship_by_value(__name__)

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints of one bucket that are compared in one go; larger buckets are cut into pairs of such parts.
TILE = 512


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes, count = np.zeros(64, np.int64), len(last)
    for at in range(0, count, 65_536):
        hashes = [digest(line[a:b], HASH_SEED) for a, b in zip(starts[at:at + 65_536].tolist(), last[at:at + 65_536], strict=False)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle) for t in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def near_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of 64-bit ``values`` that differ in at most ``radius`` bits."""
    n = len(values)
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    packed = np.packbits(np.pad(bits, ((0, -n % 64), (0, 0))), axis=0, bitorder="little")
    planes = np.ascontiguousarray(packed.T).view(np.uint64)
    flips = np.where(bits, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    row, word = (x.ravel() for x in np.indices((n, planes.shape[1])))
    counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
    beyond = np.zeros(len(row), np.uint64)
    for j in range(64):
        carry = planes[j][word] ^ flips[:, j][row]
        for i, c in enumerate(counters):
            counters[i], carry = c ^ carry, c & carry
        beyond |= carry
        if j % 8 == 7:
            level, more = ~np.uint64(0), np.uint64(0)
            for i in reversed(range(len(counters))):
                if radius >> i & 1:
                    level = level & counters[i]
                else:
                    more, level = more | (level & counters[i]), level & ~counters[i]
            beyond |= more
            live = np.flatnonzero(~beyond)
            row, word, beyond = row[live], word[live], beyond[live]
            counters = [c[live] for c in counters]
    near = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    k, bit = np.nonzero(near)
    left, right = row[k], word[k] * 64 + bit
    wanted = (left < right) & (right < n)
    return left[wanted], right[wanted]


def _link(radius: int):
    """Compare tiles of whole groups and give every fingerprint's smallest near neighbours."""
    def edges(values: np.ndarray) -> pa.RecordBatch:
        values = np.unique(values)
        left, right = near_pairs(values.view(np.uint64), radius)
        # the first near neighbour before each value, then the pairs that this does not connect
        root = np.arange(len(values))
        kept = []
        for a, b in zip(left.tolist(), right.tolist(), strict=True):
            while root[a] != a:
                root[a] = a = root[root[a]]
            while root[b] != b:
                root[b] = b = root[root[b]]
            if a != b:
                root[max(a, b)] = min(a, b)
                kept.append((a, b))
        pairs = np.array(kept, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_pydict({"a": values[pairs[:, 0]], "b": values[pairs[:, 1]]})

    def tiles(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Pack neighbouring groups together up to the size of a tile."""
        begin = end = 0
        for cut in [*(np.flatnonzero(rows[1:, 0] != rows[:-1, 0]) + 1), len(rows)]:
            if cut - begin > 2 * TILE and end > begin:
                yield edges(rows[begin:end, 1])
                begin = end
            end = cut
        yield edges(rows[begin:end, 1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 2), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch["part"].to_numpy(), batch["fp"].to_numpy()], axis=1)])
            open_group = int(np.argmax(rows[:, 0] == rows[-1, 0])) if len(rows) else 0
            if open_group:
                yield from tiles(rows[:open_group])
            rest = rows[open_group:]
        if len(rest):
            yield from tiles(rest)
    return run


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Pairs that others already connect may be left out.  A bucket of any size is compared in full: its
    parts meet pairwise, each pair of parts in a group of its own.
    """
    count = max_bits + 2
    edges = [round(64 * i / count) for i in range(count + 1)]
    blocks = [F.shiftrightunsigned("fp", lo).bitwiseAND((1 << (hi - lo)) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = [F.xxhash64(F.lit(i * count + j), blocks[i], blocks[j]) for i, j in combinations(range(count), 2)]
    keyed = distinct.select("fp", F.explode(F.array(*keys)).alias("bucket"))
    full = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    keyed = keyed.join(full, "bucket").withColumn("parts", F.ceil(F.col("size") / TILE))
    keyed = keyed.withColumn("own", F.pmod(F.xxhash64("fp"), F.col("parts")))
    keyed = keyed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    keyed = keyed.select("fp", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"))
    return keyed.repartition("part").sortWithinPartitions("part").mapInArrow(_link(max_bits), "a long, b long")


def near_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest doc_id that links reach.  Null and empty texts, and those without words, have fingerprint
    zero and are linked like any other.  Equal fingerprints are compared once.
    """
    marked = stored(fingerprints(docs, shingle), "simhash")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    members = stored(components(near_links(distinct.select("fp"), max_bits)), "simhash-members")
    placed = distinct.join(members, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = placed.groupBy(F.col("component").alias("_c")).agg(F.min("first_id").alias("component_id"))
    groups = placed.join(least, F.col("component") == F.col("_c")).select(F.col("fp").alias("_fp"), "component_id")
    return marked.join(groups, F.col("fp") == F.col("_fp")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows without a doc_id are dropped, and of rows that share one at most one stays, even if their texts differ.
    """
    kept = near_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Group the corpus's documents by near-equal wording."""
    return near_groups(spark.read.parquet(f"{base}/documents.parquet"))
