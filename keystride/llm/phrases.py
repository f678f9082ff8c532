"""Find benchmark passages in a corpus through a positional inverted index.

The index lies in the shared work folder in *segments* of about a million words.  A
segment holds, for each of its words, the ascending list of places where the word
stands.  To find a phrase, the list of its rarest word in the segment gives the
candidate places, and the lists of the other words, moved back by their offset in the
phrase, thin them out, rarest first.  With ``slack`` a word may also stand that many
places off, which finds reworded passages.  No list ever leaves its segment, so neither a very common
word nor a passage that a third of all documents share gathers rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystride._shipping import ship_by_value
from keystride.llm._tables import stored
from keystride.llm.repeats import Coder
from keystride.operators.ranking import with_weighted_rank

ship_by_value(__name__)

WINDOW = 10
#: Words of a segment, of a stretch of an item, and of all items that are looked up at a time.
SEGMENT, STRETCH, BLOCK = 1 << 20, 1_024, 250_000
#: Candidate places that are compared at a time.
CANDIDATES = 1 << 18
_SEGMENT = "rows array<long>, doc_ids array<long>, sizes array<int>, terms array<long>, ends array<int>, places array<int>"
_PLACE_BITS = 32
# letters and digits in lower case and all bytes beyond ASCII make words, anything else parts them
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def word_codes(text: bytes | None, coder: Coder) -> np.ndarray:
    """64-bit codes of a text's words; null has none."""
    words = (text or b"").translate(_LETTERS).split()
    return np.fromiter(map(coder.words.__getitem__, words), np.uint64, len(words)).view(np.int64)


def _segment(rows: list[int], ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
    words = np.concatenate(texts)
    places = np.argsort(words, kind="stable").astype(np.int32)
    ordered = words[places]
    ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, len(words))[:len(words)].astype(np.int32)
    columns = [rows, ids, [len(t) for t in texts], ordered[ends - 1], ends, places]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
    names = ["rows", "doc_ids", "sizes", "terms", "ends", "places"]
    return pa.RecordBatch.from_arrays([
        pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, k)) for c, k in zip(columns, kinds, strict=True)], names)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coder = Coder(0)
    row = TaskContext.get().partitionId() << 33
    rows, ids, texts, size = [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
            codes = word_codes(text.as_py(), coder)
            if rows and size + len(codes) > SEGMENT:
                yield _segment(rows, ids, texts)
                rows, ids, texts, size = [], [], [], 0
            rows.append(row)
            ids.append(doc_id)
            texts.append(codes)
            row, size = row + 1, size + len(codes)
    if rows:
        yield _segment(rows, ids, texts)


def build_index(docs: DataFrame) -> DataFrame:
    """Write the positional index of ``docs`` (doc_id, text), one row per segment, and read it back.

    Every row of ``docs`` gets a number of its own (``rows``), so null and repeated ids keep their texts apart.
    """
    return stored(docs.select("doc_id", "text").mapInArrow(_index, _SEGMENT), "phrase-index", large_rows=True)


def _reach(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers begins[i] .. begins[i] + counts[i] - 1, one stretch after the other."""
    return np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)


def find(terms: np.ndarray, ends: np.ndarray, places: np.ndarray, phrases: np.ndarray, lengths: np.ndarray,
         slack: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(phrase, first place, last place) of all matches of ``phrases`` in a segment.

    A row of ``phrases`` holds ``lengths`` word codes and then anything."""
    if not len(terms):
        return
    sizes = np.diff(ends, prepend=0)
    keys = (np.repeat(np.arange(len(terms)), sizes) << _PLACE_BITS) + places
    column = np.arange(phrases.shape[1])
    at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    beyond = column >= lengths[:, None]
    present = np.flatnonzero(((terms[at] == phrases) | beyond).all(axis=1))
    at, beyond = at[present], beyond[present]
    order = np.argsort(np.where(beyond, len(places) + 1, sizes[at]), axis=1, kind="stable")
    at = np.take_along_axis(at, order, axis=1)
    counts = sizes[at[:, 0]]
    for chosen in np.split(np.arange(len(present)), np.flatnonzero(np.diff(np.cumsum(counts) // CANDIDATES)) + 1):
        if not len(chosen):
            continue
        phrase = np.repeat(chosen, counts[chosen])
        first = last = places[_reach((ends - sizes)[at[chosen, 0]], counts[chosen])].astype(np.int64)
        start = first - order[phrase, 0]
        for k in range(1, phrases.shape[1]):
            wanted = (at[phrase, k] << _PLACE_BITS) + start + order[phrase, k] - slack
            found = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)]
            outside = order[phrase, k] >= lengths[present[phrase]]
            kept = np.flatnonzero(outside | ((found >= wanted) & (found <= wanted + 2 * slack)))
            place = np.where(outside, first, found & ((1 << _PLACE_BITS) - 1))[kept]
            phrase, start = phrase[kept], start[kept]
            first, last = np.minimum(first[kept], place), np.maximum(last[kept], place)
        yield present[phrase], first, last


def _look_up(block, window: int, slack: int):
    """Search segments for the windows of all items in ``block``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, stretches = block.value
        counts = np.array([max(1, len(s) - window + 1) for s in stretches])
        owner = np.repeat(np.arange(len(stretches)), counts)
        lengths = np.array([min(len(s), window) for s in stretches])[owner]
        ends = np.cumsum([len(s) for s in stretches])
        words = np.concatenate([*stretches, np.zeros(window, np.int64)])
        phrases = words[_reach(ends - [len(s) for s in stretches], counts)[:, None] + np.arange(window)]
        for batch in batches:
            for r in range(len(batch)):
                rows, sizes, terms, stops, places = (
                    batch[c][r].values.to_numpy() for c in ("rows", "sizes", "terms", "ends", "places"))
                until = np.cumsum(sizes)
                for phrase, first, last in find(terms, stops, places, phrases, lengths, slack):
                    doc = np.searchsorted(until, first, side="right")
                    whole = np.flatnonzero(last < until[doc])
                    doc, item, first, last = doc[whole], owner[phrase[whole]], first[whole], last[whole]
                    # windows of an item that overlap or touch become one span
                    sort = np.lexsort((first, item, doc))
                    doc, item, first, last = doc[sort], item[sort], first[sort], last[sort]
                    new = np.ones(len(doc), bool)
                    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1] + 1)
                    begin = np.flatnonzero(new)
                    if len(begin):
                        home = (until - sizes)[doc[begin]]
                        yield pa.RecordBatch.from_pydict({
                            "row": rows[doc[begin]], "item_id": pa.array([names[i] for i in item[begin]], pa.string()),
                            "first": first[begin] - home, "last": np.maximum.reduceat(last, begin) - home})
    return run


def _stretches(window: int):
    """Cut items into overlapping stretches of word codes, so that no row is large."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(0)
        for batch in batches:
            for name, text in zip(batch["item_id"].to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
                codes = word_codes(text.as_py(), coder)
                cuts = range(0, max(1, len(codes) - window + 1), STRETCH) if len(codes) else ()
                parts = [codes[c:c + STRETCH + window - 1] for c in cuts]
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array([name] * len(parts), pa.string()), "begin": pa.array(list(cuts), pa.int64()),
                    "words": pa.array([len(p) for p in parts], pa.int64()), "codes": pa.array(parts, pa.list_(pa.int64()))})
    return run


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Where passages of ``items`` (item_id, text) stand in the index: row, item_id, first, last.

    A passage is ``window`` consecutive words of an item, or the whole item if it has fewer words, but
    some.  ``first`` and ``last`` are the places of a span's outer words in its document, from 0; an
    item may have several spans in a document.  Items are sent to the tasks in blocks of bounded
    size, each of which reads the index once and is finished before the next.
    """
    spark = index.sparkSession
    parts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").mapInArrow(
        _stretches(window), "item_id string, begin long, words long, codes array<long>")
    ranked = stored(with_weighted_rank(parts, ["item_id", "begin"], "words", "at").withColumn(
        "block", F.floor((F.col("at") - 1) / BLOCK)), "phrase-items")
    last = ranked.agg(F.max("block")).first()[0]
    found = spark.createDataFrame([], "row long, item_id string, first long, last long")
    for b in range(0 if last is None else last + 1):
        table = ranked.where(F.col("block") == b).select("item_id", "codes").toArrow()
        if not len(table):
            continue
        block = spark.sparkContext.broadcast((table["item_id"].to_pylist(), [c.values.to_numpy() for c in table["codes"]]))
        found = found.unionByName(stored(index.select("rows", "sizes", "terms", "ends", "places").mapInArrow(
            _look_up(block, window, slack), found.schema), "phrase-matches"))
        block.destroy()
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside passages of any item (see :func:`find_items`), ``n_items`` the items
    with such passages, and ``items_sha256`` is the digest of their ids, sorted as strings and joined by
    commas.  Upper-case ASCII letters count as lower-case; a word is a run of ASCII letters, ASCII
    digits and characters beyond ASCII.  Null and empty texts have no words and no hits, items without
    words occur nowhere, items that share an id count as one, and a null item_id counts as empty.
    Rows with a null or repeated doc_id are judged one by one.  Texts of any length are read whole;
    other columns are ignored, and an empty table gives no rows.
    """
    index = build_index(docs)
    spans = find_items(index, items, window, slack)
    before = F.max("last").over(Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("last") - F.greatest(F.col("first") - 1, before), F.lit(0))
    hits = spans.withColumn("fresh", fresh).groupBy("row").agg(
        F.sum("fresh").alias("hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    rows = index.select(F.inline(F.arrays_zip("rows", "doc_ids", "sizes"))).withColumnRenamed("rows", "row")
    names = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("hit", F.lit(0)).cast("long")
    return rows.join(hits, "row", "left").select(
        F.col("doc_ids").alias("doc_id"), F.col("sizes").cast("long").alias("n_words"), hit.alias("n_hit"),
        F.size(names).cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Mark the corpus's documents that hold passages of the benchmark."""
    return contamination(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
