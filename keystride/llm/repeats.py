"""Find every window of a fixed length that occurs more than once in a corpus.

The suffixes of all texts are put in groups by most-significant-digit passes and only
through the window's length, so that equal groups are exactly the repeated windows:

1.  The first digit of a suffix is its anchor: of all short runs of tokens inside the
    window, the one with the smallest hash.  Equal windows have equal anchors at equal
    offsets.  Neighbouring suffixes mostly share an anchor, so one row stands for such a
    whole stretch of suffixes, a *cell*.  Cells whose anchor occurs once leave.
2.  The second digit is the text that the cell's windows cover.  If another cell has the
    same one, all its windows repeat, and the cell is settled.
3.  Cells that share an anchor but not the whole text are opened, one for each distinct
    text, into shorter stretches that go through the same pass, and those at last into
    single suffixes, where the whole window decides.

Groups are only counted, never gathered, so a passage that a third of all documents
share costs no task more than its share.  Digits are compared by 64-bit fingerprints; two
windows count as equal when those of their anchors and of their whole text both agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystride._shipping import ship_by_value
from keystride.llm._tables import join_hot, stored

ship_by_value(__name__)

#: Tokens hashed at a time; longer texts are cut into overlapping pieces.
SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_CELL = "doc_id long, first long, starts int, lead int, anchor long, cover long"
_PART = _CELL + ", home long, alone boolean"
_CONTEXT = "doc_id long, home long, starts int, lead int, anchor long, alone boolean, piece binary"


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Coder:
    """Turns tokens into 64-bit codes and stretches of codes into fingerprints; one per task."""

    def __init__(self, size: int = SLICE):
        self.up, self.down = np.full(size + 1, _BASE, np.uint64), np.full(size + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        self.up[0] = self.down[0] = 1
        for powers in (self.up, self.down):
            np.multiply.accumulate(powers, out=powers)
        self.bytes = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
        self.words = _WordCodes()

    def sums(self, tokens: np.ndarray) -> np.ndarray:
        out = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * self.up[:len(tokens)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Fingerprints of the stretches that begin at ``start``."""
        return _mix((sums[start + length] - sums[start]) * self.down[start])

    def runs(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of every stretch of ``length`` tokens."""
        count = len(sums) - length
        return _mix((sums[length:] - sums[:count]) * self.down[:count])


class _WordCodes(dict):
    """Codes of words, with a bounded memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


class Bytes:
    """Texts as sequences of bytes."""

    split = staticmethod(bytes)
    join = staticmethod(bytes)

    @staticmethod
    def codes(tokens: bytes, coder: Coder) -> np.ndarray:
        return coder.bytes[np.frombuffer(tokens, np.uint8)]


class Words:
    """Texts as sequences of words between ASCII white space."""

    split = staticmethod(bytes.split)
    join = staticmethod(b" ".join)

    @staticmethod
    def codes(tokens: list[bytes], coder: Coder) -> np.ndarray:
        return np.fromiter(map(coder.words.__getitem__, tokens), np.uint64, len(tokens))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _slices(texts: Iterable[tuple[int, np.ndarray]], window: int) -> Iterator[tuple[list[tuple[int, int, int]], np.ndarray]]:
    """Pack texts of at least ``window`` tokens into slices: (doc_id, offset in the text, length) and tokens."""
    parts, arrays, size = [], [], 0
    for doc_id, tokens in texts:
        for begin in range(0, len(tokens) - window + 1, SLICE - window + 1):
            piece = tokens[begin:begin + SLICE]
            if size + len(piece) > SLICE:
                yield parts, np.concatenate(arrays)
                parts, arrays, size = [], [], 0
            parts.append((doc_id, begin, len(piece)))
            arrays.append(piece)
            size += len(piece)
    if parts:
        yield parts, np.concatenate(arrays)


def _cut(coder: Coder, parts: list[tuple[int, int, int]], tokens: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """The cells of a slice."""
    sums = coder.sums(tokens)
    grams = coder.runs(sums, gram)
    places = np.arange(len(grams), dtype=np.uint64)
    lowest = _sliding_min((grams & np.uint64(0xFFFFFFFF00000000)) | places, window - gram + 1)
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc_ids, offsets, lengths = (np.array(x, np.int64) for x in zip(*parts, strict=True))
    begins = np.cumsum(lengths) - lengths
    ends = begins + lengths - window + 1  # behind the last window of each text
    edges = np.unique(np.concatenate([np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, begins, ends]))
    edges = edges[edges <= len(anchor)]
    first, last = edges[:-1], edges[1:] - 1
    doc = np.searchsorted(begins, first, "right") - 1
    inside = first < ends[doc]
    first, last, doc = first[inside], last[inside], doc[inside]
    at = anchor[first]
    lead, starts = at - first, last - first + 1
    cover = coder.of(sums, first, last - first + window) ^ _mix((lead * 65_537 + starts).astype(np.uint64))
    return {"doc_id": doc_ids[doc], "first": first - begins[doc] + offsets[doc], "starts": starts.astype(np.int32),
            "lead": lead.astype(np.int32), "anchor": grams[at].view(np.int64), "cover": cover.view(np.int64)}


def _cells(unit: type, window: int, gram: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder()
        for batch in batches:
            texts = ((i.as_py(), unit.codes(unit.split(t.as_py() or b""), coder))
                     for i, t in zip(batch["doc_id"], batch["text"].cast(pa.large_binary()), strict=True))
            for parts, tokens in _slices(texts, window):
                yield pa.RecordBatch.from_pydict(_cut(coder, parts, tokens, window, gram))
    return run


def _contexts(unit: type, window: int) -> Callable:
    """Cut the text of each cell that came with a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, cells in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()), batch["cells"], strict=True):
                tokens = unit.split(text.as_py() or b"")
                rows.extend({"doc_id": doc_id, "home": c["first"], "starts": c["starts"], "lead": c["lead"], "anchor": c["anchor"], "alone": c["alone"],
                             "piece": unit.join(tokens[c["first"]:c["first"] + c["starts"] + window - 1])} for c in cells.as_py())
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("home", pa.int64()), ("starts", pa.int32()), ("lead", pa.int32()), ("anchor", pa.int64()),
                ("alone", pa.bool_()), ("piece", pa.binary())]))
    return run


def _open(unit: type, window: int, step: int) -> Callable:
    """Cut opened cells into cells of at most ``step`` suffixes whose anchor is all text their windows share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(SLICE)
        for batch in batches:
            columns = {k: batch[k].to_pylist() for k in ("home", "first", "starts", "lead")}
            parts = []
            for piece, home, first, starts, lead in zip(batch["piece"], *columns.values(), strict=True):
                tokens = unit.codes(unit.split(piece.as_py()), coder)[first - home:first - home + starts + window - 1]
                sums = coder.sums(tokens)
                # stretches are aligned by their distance to the anchor, so that equal texts are cut alike
                block = np.arange(lead // step, (lead - starts + 1) // step - 1, -1)
                begin = np.maximum(lead - block * step - step + 1, 0)
                end = np.minimum(lead - block * step, starts - 1)
                shared = coder.of(sums, lead - block * step, window - step + 1)
                whole = coder.of(sums, begin, end - begin + window) ^ _mix((begin - end + (lead - begin) * 65_537).astype(np.uint64))
                parts.append((first + begin, end - begin + 1, lead - begin, shared ^ _mix(block.astype(np.uint64) + np.uint64(1)), whole))
            first, starts, lead, shared, whole = (np.concatenate(x) for x in zip(*parts, strict=True))
            of = np.repeat(np.arange(len(parts)), [len(x[0]) for x in parts])
            anchor = _mix(batch["anchor"].to_numpy().view(np.uint64)[of] * np.uint64(3) + shared)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(of)), pa.array(first), pa.array(starts.astype(np.int32)), pa.array(lead.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), batch["home"].take(pa.array(of)), batch["alone"].take(pa.array(of))],
                ["doc_id", "first", "starts", "lead", "anchor", "cover", "home", "alone"])
    return run


def _settle(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass over (doc_id, home, first, starts, lead, anchor, cover, alone).

    Gives the stretches of the cells whose windows all repeat, and one row for each distinct text.
    Cells not ``alone`` are known to repeat and only serve to compare with.
    """
    kinds = stored(cells.groupBy("anchor", "cover").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "home", "first", "starts", "lead", "alone")).alias("one")), "repeat-kinds")
    # a text that many documents share has many cells
    settled = join_hot(cells.where("alone"), kinds.where("copies > 1").select("anchor", "cover", "copies"), ["anchor", "cover"], "copies", "left_semi")
    return settled.select("doc_id", "first", (F.col("first") + F.col("starts") - 1).alias("last")), kinds


def _unsure(kinds: DataFrame) -> DataFrame:
    """One cell for each distinct text of those anchors where some text stands alone."""
    alone = (F.col("copies") == 1) & F.col("one.alone")
    unsure = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("_kinds"), F.max(alone).alias("_some")).where("_kinds > 1 AND _some")
    return join_hot(kinds, stored(unsure.select("anchor", "_kinds"), "repeat-unsure"), ["anchor"], "_kinds").select(
        "one.doc_id", "one.home", "one.first", "one.starts", "one.lead", "anchor", alone.alias("alone"))


def shared_anchors(docs: DataFrame, unit: type, window: int, gram: int) -> tuple[DataFrame, DataFrame]:
    """The first two digits: stretches known to repeat, and the texts of the cells that are still unsure.

    The second table has doc_id, home (the position of the cell's first window), starts, lead, anchor,
    alone and piece, the text that the cell's windows cover.  Windows of different anchors differ.
    """
    texts = docs.select("doc_id", "text")
    cells = stored(texts.mapInArrow(_cells(unit, window, gram), _CELL), "repeat-cuts")
    known = stored(cells.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "repeat-anchors")
    cells = stored(join_hot(cells, known, ["anchor"], "_n").withColumns({"home": F.col("first"), "alone": F.lit(True)}), "repeat-cells")
    found, kinds = _settle(cells)
    wanted = _unsure(kinds).groupBy("doc_id").agg(F.collect_list(F.struct("first", "starts", "lead", "anchor", "alone")).alias("cells"))
    return found, stored(texts.join(wanted, "doc_id").mapInArrow(_contexts(unit, window), _CONTEXT), "repeat-contexts")


def opened_cells(contexts: DataFrame, unit: type, window: int) -> DataFrame:
    """The third digit: stretches that repeat among the texts of unsure cells."""
    coarse = window // 25
    opened, found = contexts.withColumn("first", F.col("home")), None
    for step in (coarse, 1) if coarse > 1 else (1,):
        more, kinds = _settle(stored(opened.mapInArrow(_open(unit, window, step), _PART), "repeat-parts"))
        found = found.unionByName(more) if found else more
        if step > 1:
            opened = contexts.select("doc_id", "home", "piece").join(_unsure(kinds), ["doc_id", "home"])
    return found


def repeated_windows(docs: DataFrame, unit: type, window: int, gram: int) -> DataFrame:
    """Stretches of window starts that repeat: doc_id, first, last (token positions from 0).

    A window repeats if its tokens also start anywhere else, in another text or the same one.
    Windows never cross texts; null texts are empty.  ``gram`` is the first anchors' length.
    """
    found, contexts = shared_anchors(docs, unit, window, gram)
    return found.unionByName(opened_cells(contexts, unit, window))


def with_spans(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """(doc_id, text, spans): each text with its own stretches, none being null."""
    spans = stretches.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id")


def covered(size: int, spans: pa.Scalar, window: int) -> np.ndarray:
    """Mark each of ``size`` tokens that a repeated window covers."""
    steps = np.zeros(size + 1, np.int64)
    if spans.is_valid:
        np.add.at(steps, spans.values.field("first").to_numpy(), 1)
        np.add.at(steps, spans.values.field("last").to_numpy() + window, -1)
    return np.cumsum(steps[:-1]) > 0
