"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most four bits agree in at least four of their eight bytes.
An inverted index over the byte positions therefore finds all such pairs: single bytes would list a
256th of the corpus each, so the index is kept under every choice of four positions, where exactly the
pairs that reach the guaranteed count of shared bytes meet. Their distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.components import connected_components

SHINGLE = 4
DISTANCE = 4
SEED = 42
#: Different fingerprints under one index key that a task compares at once.
CROWDED = 50_000


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text: a bit is set where over half the hashes of its shingles have it.

    Words are runs without ASCII white space, with A-Z in lower case; a text with fewer words than a
    shingle is one shingle, and one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > last).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (long, the same 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x.as_py() or b"", shingle) for x in batch.column("text").cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _linked(group: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """(fingerprint, representative) for a group's members that links of the group connect to others."""
    rest = group.view(np.uint64)
    while len(rest) > 1:
        seed, rest = rest[0], rest[1:]
        reached = [seed]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            reached += list(rest[near])
            yield from ((x, seed) for x in rest[near])
            rest = rest[~near]


def links(prints: DataFrame, distance: int = DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Pairs a, b that connect all fingerprints (a distinct column) at most ``distance`` bits apart.

    Pairs within a group are not all listed: two fingerprints may be connected through others.
    """
    if distance not in (2, 4, 6):
        raise ValueError("distance must be 2, 4 or 6 bits")
    masks = F.array(*(F.lit(_signed(sum(0xFF << (8 * p) for p in positions))) for positions in combinations(range(8), 8 - distance)))
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # each row becomes 70, so few partitions would spill
    listed = prints.repartition(spread, F.xxhash64("fingerprint")).select("fingerprint", F.explode(masks).alias("mask")).select("fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    groups = (
        listed.groupBy("key")
        .agg(F.count("*").alias("members"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.bit_xor(F.xxhash64("fingerprint")).alias("content"))
        .where("members > 1")
        .groupBy("members", "a", "b", "content")  # the same members often meet under many keys
        .agg(F.min("key").alias("met"))
        .checkpoint()
    )
    pairs = groups.where("members = 2").where(_apart(F.col("a"), F.col("b")) <= distance).select("a", "b")
    larger = listed.join(groups.where("members > 2").select("met", "members").hint("merge"), F.col("key") == F.col("met"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column("group"):
                found = np.array(list(_linked(group.values.to_numpy(), distance)), np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], schema=schema)

    within = larger.where(F.col("members") <= crowded).groupBy("key").agg(F.collect_list("fingerprint").alias("group")).select("group").mapInArrow(connect, "a long, b long")
    return pairs.union(within).union(_meeting_halfway(larger.where(F.col("members") > crowded).select("fingerprint").distinct(), distance))


def _meeting_halfway(prints: DataFrame, distance: int) -> DataFrame:
    """The same links for groups too large for one task.

    Two fingerprints are at most 2h bits apart if, and only if, some code is at most h from each, so all
    that share such a code are linked. The work grows in proportion to the group.
    """
    half = distance // 2
    flips = [_signed(sum(1 << p for p in bits)) for n in range(half + 1) for bits in combinations(range(64), n)]

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.array(flips, np.int64)
        for batch in batches:
            for x in batch.column("fingerprint").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), x)), pa.array(near ^ x)], ["fingerprint", "between"])

    met = prints.mapInArrow(around, "fingerprint long, between long")
    return met.groupBy("between").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.collect_set("fingerprint").alias("all")).select("a", F.explode("all").alias("b")).where("a < b")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; component_id is the
    smallest doc_id that links lead to, the document itself included. Null and empty texts have
    fingerprint zero and are linked like others. A row without doc_id gets the component of its
    fingerprint but never names one. Repeated rows stay. Other columns are ignored.
    """
    prints = fingerprints(documents, shingle).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(groups.select("fingerprint"), distance, crowded))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id")).select(F.bitwise_not("root").alias("negated"), "component_id")
    components = rooted.join(named, F.bitwise_not("root") == F.col("negated")).select(F.col("fingerprint").alias("known"), "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(components, F.col("fingerprint") == F.col("known"), "left").select("doc_id", digits.alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents, with all their columns, without those that are near copies of one with a smaller doc_id.

    Rows without a doc_id stay. Of rows that share a doc_id, all stay or go.
    """
    found = near_duplicates(documents, shingle, distance)
    copies = found.where("doc_id > component_id").select(F.col("doc_id").alias("copy_of_another")).distinct()
    return documents.join(copies, F.col("doc_id") == F.col("copy_of_another"), "left_anti")
