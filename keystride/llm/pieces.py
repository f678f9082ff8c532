"""Encode texts to SentencePiece ids and back.

A unigram model scores a split of a text by the sum of its pieces' log scores.  The
pieces lie in a double-array trie.  As no piece holds a space after another character,
each run of spaces with the word behind it is split on its own: the distinct ones of a
batch are matched against the trie and run through the Viterbi recursion side by side,
and their ids are remembered for later rows.  Characters that no piece covers become
byte pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keystride._shipping import ship_by_value

ship_by_value(__name__)

MODEL_FILE = "piece_bpe_32k.model"
#: What an unknown character costs below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Bytes of text a task encodes at a time, words it splits side by side, and words it remembers.
BATCH_BYTES, TOGETHER, REMEMBERED = 2 << 20, 16_384, 300_000
_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def load_pieces(path: str | None = None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Bytes, log score and kind (0 none, 1 text, 2 single byte) of every id in a model file.

    Unigram models bring their log scores.  Files of merge ranks have none; there a piece's log score
    follows from its rank by Zipf's law.
    """
    from sentencepiece import sentencepiece_model_pb2 as schema
    model = schema.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model.ParseFromString(file.read())
    kinds = {schema.ModelProto.SentencePiece.NORMAL: 1, schema.ModelProto.SentencePiece.USER_DEFINED: 1,
             schema.ModelProto.SentencePiece.BYTE: 2}
    ranked = model.trainer_spec.model_type != schema.TrainerSpec.UNIGRAM
    texts, scores, kind = [], [], []
    for i, piece in enumerate(model.pieces):
        kind.append(kinds.get(piece.type, 0))
        texts.append(bytes([int(piece.piece[3:5], 16)]) if kind[-1] == 2 else piece.piece.replace(_MARK, " ").encode())
        scores.append(-math.log(i + 2.7) if ranked else piece.score)
    if any(k == 1 and b" " in t.lstrip(b" ") for t, k in zip(texts, kind, strict=True)):
        raise ValueError("the model has pieces with a space behind other characters")
    return texts, np.array(scores), np.array(kind)


class DoubleArray:
    """A trie of byte strings: the child of node n by byte b is base[n] + b + 1, if check there is n."""

    def __init__(self, keys: dict[bytes, int]):
        size = 1 << 16
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        self.check[0], free, family, todo = 0, 258, 1, [(0, 0, sorted(keys))]
        self.depth = max(map(len, keys), default=0)
        while todo:
            node, depth, group = todo.pop()
            children = defaultdict(list)
            for key in group:
                if len(key) == depth:
                    self.value[node] = keys[key]
                else:
                    children[key[depth] + 1].append(key)
            if not children:
                continue
            codes = np.fromiter(children, np.int32)
            # single children fill the gaps that larger families leave behind
            while self.check[free] >= 0:
                free += 1
            base = max(1, free - int(codes[0])) if len(codes) == 1 else family
            while True:
                if base + 512 > len(self.check):
                    grow = len(self.check)
                    self.base, self.check, self.value = (np.concatenate([a, np.full(grow, v, np.int32)]) for a, v in
                                                         ((self.base, 0), (self.check, -1), (self.value, -1)))
                if (self.check[base + codes] < 0).all():
                    break
                base += 1
            family = base if len(codes) > 1 else family
            self.base[node] = base
            self.check[base + codes] = node
            todo.extend((base + c, depth + 1, g) for c, g in children.items())


class Pieces:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, texts: list[bytes], scores: np.ndarray, kind: np.ndarray):
        self.texts, self.known = texts, {}
        self.scores = np.append(scores, scores[kind == 1].min() - UNKNOWN_PENALTY)  # the last one is any unknown character's
        self.trie = DoubleArray({t: i for i, t in enumerate(texts) if kind[i] == 1})
        self.bytes = np.zeros(256, np.int32)
        for i in np.flatnonzero(kind == 2):
            self.bytes[texts[i][0]] = i

    def _matches(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, id) of all pieces in ``data``; ``ends`` holds each byte's end of word."""
        trie, unknown = self.trie, len(self.texts)
        follow = np.append((data & 0xC0) == 0x80, [False] * 4)
        heads = np.flatnonzero(~follow[:-4])
        width = 1 + follow[heads + 1] + (follow[heads + 1] & follow[heads + 2]) + (follow[heads + 1] & follow[heads + 2] & follow[heads + 3])
        at, node, size = heads, np.zeros(len(heads), np.int64), 0
        single, found = np.zeros(len(data) + 1, bool), []
        char_end = np.zeros(len(data) + 1, np.int64)
        char_end[heads] = heads + width
        while len(at):
            child = trie.base[node] + data[at + size].astype(np.int64) + 1
            good = trie.check[child] == node
            at, node, size = at[good], child[good], size + 1
            hit = trie.value[node] >= 0
            start = at[hit]
            found.append((start, start + size, trie.value[node[hit]]))
            single[start[char_end[start] == start + size]] = True
            more = at + size < ends[at]
            at, node = at[more], node[more]
        lone = heads[~single[heads]]
        found.append((lone, char_end[lone], np.full(len(lone), unknown)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def split(self, words: list[bytes]) -> list[bytes]:
        """The best ids of each word, as the bytes of 32-bit numbers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        last = np.cumsum(lengths)
        first = last - lengths
        start, end, piece = self._matches(data, np.repeat(last, lengths))
        step = start - np.repeat(first, lengths)[start]
        order = np.argsort(step.astype(np.uint16) if lengths.max() < 1 << 16 else step, kind="stable")
        start, end, piece, step = start[order], end[order], piece[order], step[order]
        # a position between bytes of one word has a place of its own: the word's number is added
        word = np.repeat(np.arange(len(words)), lengths)[start]
        source, target, gain = start + word, end + word, self.scores[piece]
        best = np.full(len(data) + len(words), -np.inf)
        back, chosen = np.zeros(len(best), np.int64), np.zeros(len(best), np.int64)
        best[first + np.arange(len(words))] = 0.0
        cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            total = best[source[a:b]] + gain[a:b]
            better = np.flatnonzero(total > best[target[a:b]]) + a
            to = target[better]
            best[to], back[to], chosen[to] = total[better - a], source[better], piece[better]
        stops, at, begin = np.zeros(len(best), bool), last + np.arange(len(words)), first + np.arange(len(words))
        while len(at):
            stops[at] = True
            at = back[at]
            open_ = at > begin
            at, begin = at[open_], begin[open_]
        stops = np.flatnonzero(stops)
        owner = np.searchsorted(last + np.arange(len(words)), stops)
        ids, size = chosen[stops], np.ones(len(stops), np.int64)
        unknown = ids == len(self.texts)
        size[unknown] = (stops - back[stops])[unknown]
        out = np.repeat(ids, size).astype(np.int32)
        places = np.repeat(stops - owner, size) - np.repeat(np.cumsum(size), size) + np.arange(len(out))
        raw = np.repeat(unknown, size)
        out[raw] = self.bytes[data[places[raw]]]
        flat, ends = out.tobytes(), 4 * np.cumsum(np.bincount(owner, size, len(words)).astype(np.int64))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text.  Every text gets a space in front, as the models expect; an empty one has no ids."""
        split = [re.findall(rb" ([ ]*[^ ]*)", b" " + t) if b"  " in t or t[:1] == b" " else t.split(b" ") if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in set().union(*split) if w not in self.known]
        for at in range(0, len(new), TOGETHER):
            some = new[at:at + TOGETHER]
            self.known.update(zip(some, self.split([b" " + w for w in some]), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:]


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, token_ids, and decoded, the text the ids stand for.

    ``decoded`` equals the text, whatever characters it holds; null and empty texts have no ids and
    decode to the empty text.  The model file is read where the query starts and travels with the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(*vocabulary.value)

        def emit(rows: list) -> pa.RecordBatch:
            ids = pieces.encode([t for _, t in rows])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            tokens = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.concatenate(ids))
            decoded = pa.array([pieces.decode(x) for x in ids], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array(sizes), tokens, decoded],
                                              ["doc_id", "n_tokens", "token_ids", "decoded"])

        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.large_binary()), strict=True):
                rows.append((doc_id.as_py(), text.as_py() or b""))
                size += len(rows[-1][1])
                if size > BATCH_BYTES:
                    yield emit(rows)
                    rows, size = [], 0
            if rows:
                yield emit(rows)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, token_ids array<int>, decoded string")


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return encode_texts(spark.read.parquet(f"{base}/documents.parquet"))
