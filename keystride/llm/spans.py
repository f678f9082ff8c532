"""Remove word passages that a corpus holds more than once, with suffix automata.

A suffix automaton holds every stretch of the texts of a shard and knows which of them
occur more than once.  Texts are streamed through it for their matching statistics: how
many words up to each word also stand elsewhere.  Where that reaches the window, the span
goes.

A corpus has as many shards as its size demands, so texts don't pass every automaton.
Windows that are equal have the same anchor (see ``repeats``), and the stretches of text
around one anchor go to one shard.  Stretches that are equal as a whole are settled by
counting before.  An anchor with more different surroundings than a shard may hold, such
as a licence line that half of all documents quote, has its windows counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride._shipping import ship_by_value
from keystride.llm._tables import stored
from keystride.llm.repeats import Words, covered, opened_cells, shared_anchors, with_spans

ship_by_value(__name__)

WINDOW_WORDS = 35
ANCHOR_WORDS = 10
#: Words after which a shard is closed, and stretches of text that one anchor may bring to it.
SHARD_WORDS, ANCHOR_TEXTS = 100_000, 2_000


class SuffixAutomaton:
    """Every stretch of some word sequences, and which of them occur more than once."""

    def __init__(self, texts: list[list[bytes]]):
        self.follow, self.link, self.length = [{}], [-1], [0]
        follow, link, length, last = self.follow, self.link, self.length, 0
        for number, words in enumerate(texts):
            # a number ends each text, so that no stretch crosses into the next
            for word in (*words, number):
                state, at = len(follow), last
                follow.append({})
                link.append(0)
                length.append(length[last] + 1)
                while at >= 0 and word not in follow[at]:
                    follow[at][word] = state
                    at = link[at]
                if at >= 0:
                    there = follow[at][word]
                    if length[there] > length[at] + 1:
                        twin = len(follow)
                        follow.append(follow[there].copy())
                        link.append(link[there])
                        length.append(length[at] + 1)
                        link[there] = twin
                        while at >= 0 and follow[at].get(word) == there:
                            follow[at][word] = twin
                            at = link[at]
                        there = twin
                    link[state] = there
                last = state
        # a state's stretches occur again where a longer one that ends in them does
        self.repeated = bytearray(len(link))
        for state in link[1:]:
            self.repeated[state] = 1

    def matching(self, words: list[bytes]) -> Iterator[int]:
        """For each word of one of the texts, how many words up to it also stand elsewhere."""
        at = size = 0
        for word in words:
            at, size = self.follow[at][word], size + 1
            if not self.repeated[at]:
                at = self.link[at]
                size = self.length[at]
            yield size


def _search(window: int):
    """Pack the texts of whole anchors into shards and find what each holds more than once."""
    def shard(texts: list[tuple[int, int, bool, list[bytes]]]) -> pa.RecordBatch:
        automaton, found = SuffixAutomaton([t[3] for t in texts]), []
        for doc_id, home, alone, words in texts:
            if alone:
                ends = [i for i, size in enumerate(automaton.matching(words), home - window + 1) if size >= window]
                found.extend((doc_id, i) for i in ends)
        ids, starts = zip(*found, strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(starts, pa.int64())],
                                          ["doc_id", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size, anchor = [], 0, None
        for batch in batches:
            for doc_id, home, alone, piece, key in zip(*(batch[c].to_pylist() for c in ("doc_id", "home", "alone", "piece", "anchor")), strict=True):
                if key != anchor and size > SHARD_WORDS:
                    yield shard(texts)
                    texts, size = [], 0
                texts.append((doc_id, home, alone, piece.split()))
                size, anchor = size + len(texts[-1][3]), key
        if texts:
            yield shard(texts)
    return run


def repeated_spans(docs: DataFrame, window: int, anchor_texts: int = ANCHOR_TEXTS) -> DataFrame:
    """Stretches of repeated windows: doc_id, first and last start (word positions from 0)."""
    found, texts = shared_anchors(docs, Words, window, max(1, min(ANCHOR_WORDS, window // 2)))
    busy = stored(texts.groupBy(F.col("anchor").alias("_busy")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > anchor_texts), "span-busy")
    on = F.col("anchor") == F.col("_busy")
    sharded = texts.join(busy, on, "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    matched = sharded.mapInArrow(_search(window), "doc_id long, first long, last long")
    return found.unionByName(matched).unionByName(opened_cells(texts.join(busy, on, "left_semi"), Words, window))


def drop_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept (remaining words joined by a space), kept_sha256.

    Every word covered by ``window`` consecutive words that also start anywhere else goes; passages are
    judged on the input, so all copies go.  Words are separated by ASCII white space and compared as
    they are.  Null texts have no words.  Rows that repeat a document are copies of it; a doc_id must
    not name two different texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("n_words", "n_removed", "kept", "kept_sha256")}
            for text, spans in zip(batch["text"].cast(pa.large_binary()), batch["spans"], strict=True):
                words = kept = (text.as_py() or b"").split()
                if spans.is_valid:
                    kept = list(compress(words, (~covered(len(words), spans, window)).tolist()))
                line = b" ".join(kept)
                for name, value in zip(out, (len(words), len(words) - len(kept), line, hashlib.sha256(line).hexdigest()), strict=True):
                    out[name].append(value)
            out["kept"] = pa.array(out["kept"], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, out.values())], ["doc_id", *out])

    return with_spans(docs, repeated_spans(docs, window)).mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is passages of 35 words or more that stand elsewhere too."""
    return drop_repeated_words(spark.read.parquet(f"{base}/documents.parquet")).drop("kept")
