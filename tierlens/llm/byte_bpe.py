"""Byte-level byte-pair encoding, and decoding, with a given table of ranks.

A piece of text starts as single bytes. Again and again the pair of neighbours with the lowest rank is
merged, the leftmost one first. A segment tree over the byte positions holds the minimum, so a merge
costs a few updates of logarithmic length, however long the piece is.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tierlens.llm.repeats import in_batches

#: Contractions, then runs of letters, digits and other signs with at most one space before them, then
#: white space, of which the last character is left to a following run. White space is Unicode's.
PIECES = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
REMEMBERED = 1_200_000
NONE = 1 << 62


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids that a piece ends up as."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    leaves = 1 << max(0, n - 1).bit_length()
    tree = [NONE] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank << 32 | i
    for i in range(leaves - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def update(i: int, value: int) -> None:
        i += leaves
        tree[i] = value
        while i > 1:
            i >>= 1
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b

    def pair(i: int) -> int:
        j = after[i]
        rank = ranks.get(piece[i : after[j]]) if j < n else None
        return NONE if rank is None else rank << 32 | i

    while tree[1] < NONE:
        i = tree[1] & 0xFFFFFFFF
        j = after[i]
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        update(j, NONE)
        update(i, pair(i))
        if before[i] >= 0:
            update(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class BytePairs:
    """Encoder and decoder for a rank file: lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(PIECES).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.ranks.get(data)
        ids = np.array([rank] if rank is not None else merge_pairs(data, self.ranks), "<u4").tobytes()
        if len(data) <= 64:
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known.get
        return b"".join([known(piece) or self._learn(piece) for piece in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(ranks: bytes) -> BytePairs:
    """One coder for each rank file and worker process, kept from task to task."""
    return BytePairs(ranks)


def encode_documents(documents: DataFrame, ranks: bytes, with_ids: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every row; with ``with_ids``, also ids.

    ranks: the content of a rank file. ids_sha256 is taken over the ids as little-endian unsigned 32-bit
    numbers, decoded_sha256 over the bytes they decode to. A null text counts as empty and has no
    tokens. Repeated rows and rows without a doc_id are encoded like others; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    columns = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())] + [("ids", pa.binary())] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        coder = byte_pairs(shared.value)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = coder.encode(text.as_py() or "")
                row = doc, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()
                yield (*row, ids) if with_ids else row

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return texts.mapInArrow(lambda batches: in_batches(run(batches), pa.schema(columns), lambda r: 150 + (len(r[4]) if with_ids else 0)), schema)
