"""Encode whole texts with a tokenizer that treats words separately, remembering the words it has seen."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

#: Words a worker process remembers, at about 300 bytes each, before it starts anew. It keeps them between
#: tasks, while it works for other stages, too.
REMEMBERED = 500_000
#: Documents of about so many bytes are encoded together.
TOGETHER = 1 << 19


class WordTokenizer:
    """Ids of a text, for tokenizers that drop white space and mark the last token of each piece.

    There the ids of a text are those of its words. Ids come as little-endian unsigned 32-bit numbers,
    without special tokens.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        parts = json.loads(definition)
        suffix = parts["model"]["end_of_word_suffix"]
        split = next(x for x in parts["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, word: str) -> list[str]:
        """The pieces the tokenizer splits a word into; none if that isn't certain without it."""
        # Python writes a capital sigma at a word's end as a final sigma, the tokenizer as any other.
        small = word.replace("Σ", "σ").lower()
        if small.isalpha():
            return [small]
        return self.pieces(small) if small.isascii() and "<|" not in word else []

    def _learn(self, new: list[bytes]) -> None:
        """Encode new words by their pieces, of which many are known when a word isn't.

        New pieces are encoded as one text, which is much cheaper than one by one.
        """
        words = [w.decode("utf-8", "replace") for w in new]
        split = [self._pieces(w) for w in words]
        fresh = list({p for pieces in split for p in pieces}.difference(self.parts))
        ids = self._ids([" ".join(fresh)])[0]
        ends = (np.flatnonzero(self.closes[ids]) + 1).tolist()
        if len(ends) == len(fresh):
            packed = ids.tobytes()
            self.parts |= {p: packed[4 * a : 4 * b] for p, a, b in zip(fresh, [0, *ends], ends, strict=False)}
        parts, rest = self.parts, []
        for i, pieces in enumerate(split):
            found = [parts.get(p) for p in pieces]
            if found and None not in found:
                self.known[new[i]] = found[0] if len(found) == 1 else b"".join(found)
            else:
                rest.append(i)
        for i, found in zip(rest, self._ids([words[i] for i in rest]) if rest else (), strict=True):
            self.known[new[i]] = found.tobytes()

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text. The new words of all of them are learned at once."""
        if len(self.known) > self.remembered:
            self.known.clear()
            self.parts.clear()
        split = [text.split() for text in texts]
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode(self, text: bytes) -> bytes:
        return self.encode_all([text])[0]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str, remembered: int) -> WordTokenizer:
    """One tokenizer for each definition and worker process, kept from task to task."""
    return WordTokenizer(definition, remembered)


def encoded_documents(batches: Iterator[pa.RecordBatch], definition: str, remembered: int = REMEMBERED) -> Iterator[tuple[int | None, bytes]]:
    """doc_id and ids of each row of documents; a null text has no ids.

    remembered: fewer words take less memory and more time.
    """
    tokenizer = word_tokenizer(definition, remembered)
    held: list[tuple[int | None, bytes]] = []
    size = 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            held.append((doc, text.as_py() or b""))
            size += len(held[-1][1])
            if size >= TOGETHER or len(held) == 1000:
                yield from zip([x for x, _ in held], tokenizer.encode_all([x for _, x in held]), strict=True)
                held, size = [], 0
    yield from zip([x for x, _ in held], tokenizer.encode_all([x for _, x in held]), strict=True)
