"""Remove passages that a corpus holds more than once, byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keystride._shipping import ship_by_value
from keystride.llm.repeats import Bytes, covered, repeated_windows, with_spans

ship_by_value(__name__)

WINDOW_BYTES = 400
ANCHOR_BYTES = 150


def drop_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes), kept_sha256.

    Every byte covered by a ``window``-byte string that also starts anywhere else goes; strings are
    judged on the input, so all copies of a passage go.  Null texts are empty.  Rows that repeat a
    document are copies of it; a doc_id must not name two different texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")}
            for text, spans in zip(batch["text"].cast(pa.large_binary()), batch["spans"], strict=True):
                text = text.as_py() or b""
                kept, gone, runs = text, 0, 0
                if spans.is_valid:
                    hit = covered(len(text), spans, window)
                    gone, runs = int(hit.sum()), int(hit[0]) + int((hit[1:] & ~hit[:-1]).sum())
                    kept = np.frombuffer(text, np.uint8)[~hit].tobytes()
                for name, value in zip(out, (len(text), gone, runs, kept, hashlib.sha256(kept).hexdigest()), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, out.values())], ["doc_id", *out])

    gram = max(1, min(ANCHOR_BYTES, window // 2))
    return with_spans(docs, repeated_windows(docs, Bytes, window, gram)).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is passages of 400 bytes or more that stand elsewhere too."""
    return drop_repeated_bytes(spark.read.parquet(f"{base}/documents.parquet")).drop("kept")
