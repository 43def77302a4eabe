"""Find the windows of a corpus whose content appears elsewhere, and cut them out.

Both removers of repeated passages (words and bytes) run these steps and differ in what a unit is
and in how the windows of a bucket are compared:

1. Count every minimiser of the corpus. A repeated window has a minimiser that occurs at least twice,
   so text without one is settled here, at a few bytes per dozen words.
2. Neighbouring windows that share such a minimiser travel as one packed string to its bucket. Equal
   strings collapse to one row with their number and first place while they are still spread out.
3. Each bucket compares its windows exactly and says which of them stay.
4. Every document drops the units that a window which didn't stay covers.

A minimiser with more than ``crowded`` different strings has too many for one task. Its windows are
compared one by one instead, as 128-bit digests grouped over the cluster. Every task gets the list of
these minimisers, up to ``LISTED`` of them, the fullest first; any others are compared in their buckets.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tierlens.llm.minimisers import gram_minimisers, runs, window_minimisers

BATCH_BYTES = 8_000_000
#: Minimisers whose windows are compared one by one; 8 bytes each are broadcast.
LISTED = 1_000_000

#: One packed string of a bucket: its text, the windows in it, how often it occurs, where first.
Packed = tuple[bytes, int, int, int, int]
#: Windows that stay: document, first window, number of windows.
Stays = tuple[int, int, int]


class Units(ABC):
    """A document as a sequence of comparable units."""

    codes: np.ndarray

    @abstractmethod
    def cut(self, start: int, end: int) -> bytes:
        """The units from start to end as one string; equal strings mean equal units."""


class Method(ABC):
    """How documents are split into units and how a bucket's windows are compared."""

    window: int
    gram: int

    @abstractmethod
    def units(self, text: bytes) -> Units: ...

    @abstractmethod
    def stays(self, bucket: Iterator[tuple[int, Packed]]) -> Iterator[Stays]:
        """Windows that stay, of packed strings that come sorted by bucket."""

    @abstractmethod
    def lone_window_stays(self, occurrences: Column) -> Column:
        """Whether the first place of a window stays, by the number of its places."""


def in_batches(rows: Iterable[tuple], schema: pa.Schema, weight: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_BYTES`` at most, by the weight of the rows in bytes."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += weight(row)
        if size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _places(minimisers: list[np.ndarray], docs: list[int], counts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(minimisers)), pa.array(np.repeat(np.array(docs, np.int64), counts))], ["bucket", "doc_id"])


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for x in batch.column("text").cast(pa.binary()):
        yield x.as_py() or b""


def remove_repeats(
    documents: DataFrame,
    method: Method,
    result: Callable[[Units, np.ndarray], tuple],
    result_columns: list[tuple[str, pa.DataType]],
    crowded: int,
    carried: Column | None = None,
) -> DataFrame:
    """One row per row of documents: doc_id, ``carried`` and what ``result`` makes of the units and the
    mask of removed ones.

    Null texts count as empty. Rows without a doc_id are returned whole and match nothing. Rows that
    share a doc_id share their places, too: a window is known by its document and position.
    """
    documents = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *([] if carried is None else [carried.alias("carried")])
    )
    sources = documents.select("doc_id", "text").where("doc_id is not null")
    window, gram = method.window, method.gram

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, docs, counts, size = [], [], [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), _texts(batch)):
                for chosen in gram_minimisers(method.units(text).codes, window, gram):
                    held.append(chosen)
                    docs.append(doc)
                    counts.append(len(chosen))
                    size += 16 * len(chosen)
                    if size >= BATCH_BYTES:
                        yield _places(held, docs, counts)
                        held, docs, counts, size = [], [], [], 0
            if held:
                yield _places(held, docs, counts)

    found = sources.mapInArrow(minimisers, "bucket long, doc_id long")
    repeated = found.groupBy("bucket").agg(F.count("*").alias("places")).where("places > 1")
    # The negated key gives both sides a shuffle of their own, so that Spark can split a hot bucket.
    repeated = repeated.select(F.bitwise_not("bucket").alias("negated"), "places")
    marks = (
        found.join(repeated, F.bitwise_not("bucket") == F.col("negated"))
        .groupBy("doc_id")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.collect_set(F.when(F.col("places") > crowded, F.col("bucket"))).alias("crowds"),
        )
    )
    marked = documents.join(marks, "doc_id", "left")

    packed_schema = pa.schema([("bucket", pa.int64()), ("crowd", pa.bool_()), ("packed", pa.binary()), ("windows", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int32())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for doc, text, buckets, crowds in zip(batch.column("doc_id").to_pylist(), _texts(batch), *(batch.column(c).to_pylist() for c in ("buckets", "crowds"))):
                    if buckets is None:
                        continue
                    units, wanted, crowds = method.units(text), set(buckets), set(crowds)
                    for at, lowest in window_minimisers(units.codes, window, gram):
                        for start, length in runs(lowest, window - gram + 1):
                            bucket = int(lowest[start])
                            if bucket in wanted:
                                first = at + start
                                yield bucket, bucket in crowds, units.cut(first, first + length + window - 1), length, doc, first

        return in_batches(rows(), packed_schema, lambda r: len(r[2]) + 40)

    strings = (
        marked.mapInArrow(pack, "bucket long, crowd boolean, packed binary, windows int, doc_id long, start int")
        .groupBy("bucket", "packed", "windows")
        .agg(F.max("crowd").alias("crowd"), F.count("*").alias("places"), F.min(F.struct("doc_id", "start")).alias("first"))
        .select("bucket", "crowd", "packed", "windows", "places", "first.*")
    )

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(batch.column("bucket").to_numpy(), return_counts=True)], ["full", "strings"])

    # The tally takes all columns and the join allows nulls: so Spark sees the same strings each time and packs them once.
    full = strings.where("crowd").mapInArrow(tally, "full long, strings long").groupBy("full").agg(F.sum("strings").alias("strings")).where(F.col("strings") > crowded)
    # The order is total, so that a second run lists the same ones.
    listed = full.orderBy(F.desc("strings"), "full").limit(LISTED).select("full")
    strings = strings.join(F.broadcast(listed), F.col("bucket").eqNullSafe(F.col("full")), "left")
    stays_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("bucket", "packed", "windows", "places", "doc_id", "start")]
                for bucket, *packed in zip(*columns):
                    yield bucket, tuple(packed)

        return in_batches(method.stays(rows()), stays_schema, lambda r: 16)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pa.schema([("digest", pa.binary()), ("places", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32())])

        def rows():
            for batch in batches:
                for packed, windows, places, doc, start in zip(*(batch.column(c).to_pylist() for c in ("packed", "windows", "places", "doc_id", "start"))):
                    for i, text in enumerate(split_windows(method, packed, windows)):
                        yield xxhash.xxh3_128_digest(text), places, doc, start + i

        return in_batches(rows(), out, lambda r: 60)

    by_bucket = strings.where("full is null").repartition("bucket").sortWithinPartitions("bucket")
    one_by_one = (
        strings.where("full is not null")
        .mapInArrow(single, "digest binary, places long, doc_id long, start int")
        .groupBy("digest")
        .agg(F.sum("places").alias("places"), F.min(F.struct("doc_id", "start")).alias("first"))
        .where(method.lone_window_stays(F.col("places")))
        .select("first.*", F.lit(1).alias("windows"))
    )
    stays = (
        by_bucket.mapInArrow(compare, "doc_id long, start int, windows int")
        .union(one_by_one)
        .groupBy("doc_id")
        .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows")).alias("stays"))
    )

    outcome = pa.schema(result_columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, buckets, stays in zip(_texts(batch), batch.column("buckets"), batch.column("stays").to_pylist(), strict=True):
                units = method.units(text)
                gone = np.zeros(len(units.codes) + 1, np.int32)
                if buckets.is_valid:
                    repeats = np.concatenate([np.isin(lowest, buckets.values.to_numpy()) for _, lowest in window_minimisers(units.codes, window, gram)])
                    for packed in stays or ():
                        start, length = packed >> 32, packed & 0xFFFFFFFF
                        repeats[start : start + length] = False
                    at = np.flatnonzero(repeats)
                    gone[at] += 1
                    gone[at + window] -= 1
                rows.append(result(units, np.cumsum(gone[:-1]) > 0))
            if rows:
                kept = [c for c in ("doc_id", "carried") if c in batch.schema.names]
                made = _batch(rows, outcome)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made.columns], [*kept, *outcome.names])

    results = marked.join(stays, "doc_id", "left")
    columns = [f for f in results.schema if f.name in ("doc_id", "carried")] + from_arrow_schema(outcome).fields
    return results.mapInArrow(cut, StructType(columns))


def split_windows(method: Method, packed: bytes, windows: int) -> Iterator[bytes]:
    """The windows of a packed string, each as its own string."""
    units = method.units(packed)
    for i in range(windows):
        yield units.cut(i, i + method.window)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
