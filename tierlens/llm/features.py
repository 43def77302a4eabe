"""Hashed byte n-grams of texts, and bounded training samples of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (1, 2, 3)
BUCKETS = 4096
#: A vector of fixed length for a text.
Features = Callable[[bytes], np.ndarray]


def ngram_features(text: bytes) -> np.ndarray:
    """Root frequencies of the text's byte n-grams in BUCKETS hashed bins; zeros for an empty text."""
    units = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.float32)
    code = np.zeros(len(units), np.uint32)
    for size in SIZES:
        if len(units) < size:
            break
        code = code[: len(units) - size + 1] * np.uint32(257) + units[size - 1 :] + np.uint32(1)
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(1, len(units) * len(SIZES)), dtype=np.float32)


def feature_rows(texts: Iterator[bytes], features: Features = ngram_features, size: int = 256) -> Iterator[np.ndarray]:
    """Features of many texts, as matrices of up to ``size`` rows."""
    held: list[np.ndarray] = []
    for text in texts:
        held.append(features(text))
        if len(held) == size:
            yield np.stack(held)
            held = []
    if held:
        yield np.stack(held)


def one_in(n: Column) -> Column:
    """A fixed choice of about one row in ``n`` by doc_id; all rows where n is 1 or less."""
    return F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.greatest(n.cast("long"), F.lit(1))) == 0


def training_sample(rows: DataFrame, features: Features) -> tuple[np.ndarray, list]:
    """Features and labels of a bounded number of rows with text and label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features((x.as_py() or "").encode()).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("label")], ["features", "label"])

    label = rows.schema["label"].dataType.simpleString()
    got = rows.select("text", "label").mapInArrow(run, f"features binary, label {label}").collect()
    got.sort(key=lambda r: (r.label, bytes(r.features)))
    return np.frombuffer(b"".join(r.features for r in got), np.float32).reshape(len(got), len(features(b""))), [r.label for r in got]


def descend(slope, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Accelerated gradient descent from ``start``."""
    at = ahead = start
    for i in range(1, steps + 1):
        after = ahead - rate * slope(ahead)
        ahead = after + (i - 1) / (i + 2) * (after - at)
        at = after
    return at
