"""SentencePiece encoding, and decoding, by a table of distinct words.

The model writes each space as a marker and joins neighbouring pieces, but no piece has a marker after
another character, and none has a line feed. So a text may be cut before every run of spaces and before
every line feed, and its ids are those of its words, one after the other. Each distinct word is segmented
once and then found in a table; the ids go back to where the word stood.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tierlens.llm.repeats import in_batches

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
WORDS = re.compile(r" +[^ \n]*|\n[^ \n]*")
#: Words a worker process remembers, at about 400 bytes each, before it starts anew.
REMEMBERED = 600_000
#: Longer words are segmented each time.
LONGEST = 64


class PieceTable:
    """Ids of words, and words of ids, for a model file whose pieces don't cross words.

    Ids are written as decimal numbers that end in a comma, so that those of a text are simply those of
    its words joined.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        apart = self.model.encode("\n")
        if any("\n" in p or MARKER in p.lstrip(MARKER) for p in pieces) or len(apart) != 2 or self.model.decode(self.model.encode(" \n  a ")) != " \n  a ":
            raise ValueError("words can't be segmented one by one with this model: its pieces cross them, or it changes white space")
        self.line_feed = f"{apart[1]},"
        # A line feed is always a piece of its own; it stays as it is to tell lines apart.
        self.names = ["\n" if i == apart[1] else f"{i}," for i in range(len(pieces))]
        self.bytes = {str(i): bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)}
        self.ids: dict[str, str] = {}
        self.words: dict[str, str] = {}

    def _segment(self, words: list[str]) -> list[str]:
        """The ids of each word, from one text with every word on a line of its own."""
        lines = "".join([w if w[0] == "\n" else "\n" + w for w in words])
        found = "".join(map(self.names.__getitem__, self.model.encode(lines)[1:])).split("\n")[1:]
        return [self.line_feed + x if w[0] == "\n" else x for w, x in zip(words, found, strict=True)]

    def _spell(self, ids: str) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.split(",")[:-1])).decode("utf-8", "replace")

    def encode(self, text: str) -> list[str]:
        """The ids of each word of a text."""
        if not text:
            return []
        words = WORDS.findall(" " + text.replace(MARKER, " "))
        found = list(map(self.ids.get, words))
        if None in found:
            if len(self.ids) > REMEMBERED:
                self.ids.clear()
                self.words.clear()
            places = [i for i, ids in enumerate(found) if ids is None]
            distinct = list({words[i] for i in places})
            new = dict(zip(distinct, self._segment(distinct), strict=True))
            for i in places:
                found[i] = new[words[i]]
            self.ids |= {w: ids for w, ids in new.items() if len(w) <= LONGEST}
        return found

    def decode(self, words: list[str]) -> str:
        """The text that the ids of words stand for."""
        found = list(map(self.words.get, words))
        if None in found:
            for i, text in enumerate(found):
                if text is None:
                    found[i] = self.words.get(words[i]) or self._spell(words[i])
                    if len(words[i]) <= 4 * LONGEST:
                        self.words[words[i]] = found[i]
        return "".join(found)[1:]


@lru_cache(maxsize=2)
def piece_table(model: bytes) -> PieceTable:
    """One table for each model file and worker process, kept from task to task."""
    return PieceTable(model)


def encode_pieces(documents: DataFrame, model: bytes, with_ids: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every row; with ``with_ids``, also ids and decoded.

    model: the content of a model file. ids_sha256 is taken over the decimal ids joined by commas,
    decoded_sha256 over the text they decode to, in UTF-8. There are no begin and end ids. A null text
    counts as empty and has no ids. Repeated rows and rows without a doc_id are encoded like others;
    other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    columns += [("ids", pa.list_(pa.int32())), ("decoded", pa.string())] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        table = piece_table(shared.value)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                words = table.encode((text.as_py() or b"").decode("utf-8", "replace"))
                ids, decoded = "".join(words)[:-1], table.decode(words)
                row = doc, ids.count(",") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
                yield (*row, np.array(ids.split(",") if ids else [], np.int32), decoded) if with_ids else row

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_ids
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return texts.mapInArrow(lambda batches: in_batches(run(batches), pa.schema(columns), lambda r: 150 + (4 * len(r[4]) + len(r[5]) if with_ids else 0)), schema)
