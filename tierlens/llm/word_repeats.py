"""Remove passages of words that already appeared earlier in the corpus.

Windows travel to the bucket of their minimiser, neighbours packed as one string, and are sorted
there; of equal windows the first stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.repeats import Method, Packed, Stays, Units, remove_repeats, sha256

WINDOW = 20
GRAM = 5
CROWDED = 20_000
SPACED_WORD = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


class Words(Units):
    def __init__(self, text: bytes):
        self.text = text
        self.words = text.split()
        self.codes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))

    def cut(self, start: int, end: int) -> bytes:
        return b" ".join(self.words[start:end])

    def kept_words(self, gone: np.ndarray) -> bytes:
        return b" ".join([w for w, g in zip(self.words, gone.tolist(), strict=True) if not g])

    def kept_text(self, gone: np.ndarray) -> bytes:
        """The text without the words that go; the others keep the white space before them."""
        if not gone.any():
            return self.text
        return b"".join([w for w, g in zip(SPACED_WORD.findall(self.text), gone.tolist(), strict=True) if not g]).strip()


class EarlierWords(Method):
    def __init__(self, window: int):
        self.window, self.gram = window, min(GRAM, window)

    def units(self, text: bytes) -> Words:
        return Words(text)

    def stays(self, bucket: Iterator[tuple[int, Packed]]) -> Iterator[Stays]:
        for _, rows in groupby(bucket, itemgetter(0)):
            places = []
            for _, (packed, windows, _, doc, start) in rows:
                words = packed.split(b" ")
                places += [(b" ".join(words[i : i + self.window]), doc, start + i) for i in range(windows)]
            places.sort()
            before = None
            kept = []
            for text, doc, start in places:
                if text != before:
                    kept.append((doc, start))
                before = text
            kept.sort()
            yield from _joined(kept)

    def lone_window_stays(self, occurrences: Column) -> Column:
        return occurrences >= 1


def _joined(places: list[tuple[int, int]]) -> Iterator[Stays]:
    """Neighbouring windows of one document as one row."""
    first = length = 0
    doc = None
    for d, start in places:
        if d == doc and start == first + length:
            length += 1
        else:
            if length:
                yield doc, first, length
            doc, first, length = d, start, 1
    if length:
        yield doc, first, length


def remove_repeated_words(documents: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """Drop each word covered by a window of ``window`` words that also starts earlier.

    Words are maximal runs without ASCII white space, compared as they are. Earlier means in a
    document with a smaller doc_id or further up in the same one; windows are judged on the input.
    Returns doc_id, n_words, n_removed and kept_sha256 (of the kept words joined by one space). Null
    and empty texts have no words; texts shorter than a window stay whole, and so do rows without a
    doc_id. Other columns of ``documents`` are ignored. A minimiser with more than ``crowded``
    different strings has its windows compared over the whole cluster.
    """

    def result(units: Words, gone: np.ndarray) -> tuple:
        return len(units.words), int(gone.sum()), sha256(units.kept_words(gone))

    columns = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]
    return remove_repeats(documents, EarlierWords(window), result, columns, crowded)


def without_repeated_words(documents: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """The documents with all their columns and what ``remove_repeated_words`` leaves of their texts.

    Kept words keep the white space before them. A null text becomes an empty one.
    """

    def result(units: Words, gone: np.ndarray) -> tuple:
        return (units.kept_text(gone).decode("utf-8", "replace"),)

    rest = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text"))
    trimmed = remove_repeats(documents, EarlierWords(window), result, [("kept_text", pa.string())], crowded, rest)
    return trimmed.select(*(F.col("kept_text").alias("text") if c == "text" else F.col(f"carried.`{c}`").alias(c) for c in documents.columns))
