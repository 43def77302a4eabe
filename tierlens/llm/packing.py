"""Pack examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens. Each step places the
example whose needs have the largest dot product with the room that is left, so that an example with
many tokens and few segments goes where tokens are plenty and segments are scarce.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tierlens.llm.repeats import in_batches
from tierlens.llm.word_tokens import encoded_documents

#: Examples among which each step chooses.
POOL = 128


@dataclass(frozen=True)
class Limits:
    """Room of one sequence. cut: whether an example may be cut to fill a sequence exactly."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096
    cut: bool = True


@dataclass
class Example:
    """Tokens from ``start`` on of an example; loss counts those of them that bear loss."""

    key: int | None
    ids: bytes
    loss: np.ndarray | None = None
    start: int = 0
    whole: int = field(default=-1)

    def __post_init__(self) -> None:
        self.length = len(self.ids) // 4
        if self.whole < 0:
            self.whole = self.length
        self.loss_length = self.length if self.loss is None else int(self.loss.sum())

    def split(self, at: int) -> tuple[Example, Example]:
        loss = (None, None) if self.loss is None else (self.loss[:at], self.loss[at:])
        return (
            Example(self.key, self.ids[: 4 * at], loss[0], self.start, self.whole),
            Example(self.key, self.ids[4 * at :], loss[1], self.start + at, self.whole),
        )


def fill(pool: list[Example], limits: Limits, tokens: int) -> list[Example]:
    """Take one sequence of at most ``tokens`` tokens out of the pool."""
    capacity = np.array([tokens, limits.segments, limits.loss_tokens], float)
    needs = np.array([(x.length, 1, x.loss_length) for x in pool], float)
    weights = needs.mean(axis=0).clip(1e-9) / capacity**2
    room, left, chosen = capacity.copy(), np.ones(len(pool), bool), []
    while True:
        fits = left & (needs <= room).all(axis=1)
        if not fits.any():
            break
        i = int(np.argmax(np.where(fits, needs @ (weights * room), -1)))
        chosen.append(pool[i])
        left[i] = False
        room -= needs[i]
    rest = [x for x, stays in zip(pool, left, strict=True) if stays]
    if limits.cut and room.min() >= 1 and rest:
        i = max(range(len(rest)), key=lambda i: rest[i].length)
        at = int(room[0])
        if rest[i].loss is not None:
            at = min(at, int(np.searchsorted(np.cumsum(rest[i].loss), room[2], "right")))
        at = min(at, int(room[2])) if rest[i].loss is None else at
        if 0 < at < rest[i].length:
            piece, rest[i] = rest[i].split(at)
            chosen.append(piece)
    pool[:] = rest
    return chosen


def sequences(examples: Iterable[Example], limits: Limits) -> Iterator[list[Example]]:
    """Pack a stream of examples, holding about POOL of them at a time.

    Where examples may be cut, the last tokens form sequences of a power of two each, which need no
    padding. Where they may not, one that exceeds a limit is refused.
    """
    pool: list[Example] = []
    held = 0
    for x in examples:
        if limits.cut:
            step = min(limits.tokens, limits.loss_tokens)
            while x.length > step:
                piece, x = x.split(step)
                if step == limits.tokens:
                    yield [piece]
                else:
                    pool.append(piece)
                    held += piece.length
        elif x.length > limits.tokens or x.loss_length > limits.loss_tokens:
            raise ValueError(f"example {x.key} of {x.length} tokens exceeds a sequence and may not be cut")
        pool.append(x)
        held += x.length
        while len(pool) >= POOL and held >= limits.tokens:
            taken = fill(pool, limits, limits.tokens)
            held -= sum(p.length for p in taken)
            yield taken
    while pool:
        held = sum(p.length for p in pool)
        tokens = limits.tokens if held >= limits.tokens or not limits.cut else 1 << (max(1, held).bit_length() - 1)
        yield fill(pool, limits, tokens)


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
PIECE_COLUMNS = pa.schema([(x.split()[0], pa.int64()) for x in PIECES.split(", ")])


def _pieces(examples: Iterable[Example], limits: Limits) -> Iterator[tuple]:
    number = TaskContext.get().partitionId() << 40
    for sequence in sequences(examples, limits):
        offset = 0
        for x in sequence:
            yield x.key, x.start, x.length, zlib.crc32(x.ids), x.whole, number, offset
            offset += x.length
        number += 1


def _packed(rows: DataFrame, examples: Callable[[Iterator[pa.RecordBatch]], Iterator[Example]], limits: Limits) -> DataFrame:
    return rows.mapInArrow(lambda batches: in_batches(_pieces(examples(batches), limits), PIECE_COLUMNS, lambda r: 56), PIECES)


def pack_examples(examples: DataFrame, limits: Limits = Limits(cut=False)) -> DataFrame:
    """Pack tokenised examples: example_id long, ids array<int>, bears_loss array<boolean> (null: all do).

    Returns a row per piece: doc_id (the example), start and length of the piece in it, ids_crc32,
    doc_tokens (of the whole example), sequence_id and offset in that sequence. Examples without
    tokens have no piece.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        for batch in batches:
            for key, ids, loss in zip(*(batch.column(c).to_pylist() for c in ("example_id", "ids", "bears_loss")), strict=True):
                if ids:
                    yield Example(key, np.array(ids, "<u4").tobytes(), None if loss is None else np.array(loss, bool))

    return _packed(examples.select("example_id", "ids", "bears_loss"), read, limits)


#: A sequence may hold as many documents as it has tokens, so that very short ones need no padding.
DOCUMENTS = Limits(segments=Limits.tokens)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, limits: Limits = DOCUMENTS) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id``, and pack them; columns as in pack_examples.

    tokenizer: the definition (JSON) of a tokenizer that drops white space. Every row of documents is
    packed, repeated ones and those without a doc_id too; a null text is an empty document, which
    consists of its end. Other columns are ignored. Each task packs what it reads.
    """
    end = np.array([end_id], "<u4").tobytes()
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        for doc, ids in encoded_documents(batches, shared.value):
            yield Example(doc, ids + end)

    return _packed(documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), read, limits)
