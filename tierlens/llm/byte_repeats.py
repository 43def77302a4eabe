"""Remove passages of bytes that appear more than once anywhere in the corpus.

Repeats are found in suffix arrays. A task holds one block of text at a time and sorts the suffixes
of one bucket after the other: first by their leading bytes, then, where those tie, by the ranks of
sampled suffixes further on. The sample is a difference cover, so any two suffixes have sampled ones
at a common, short distance, and no comparison walks through a long repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tierlens.llm.minimisers import gram_hashes
from tierlens.llm.repeats import Method, Packed, Stays, Units, remove_repeats, sha256

WINDOW = 400
GRAM = 48
CROWDED = 20_000
BLOCK = 1 << 20
BUCKET = 1 << 17
#: Leading bytes compared directly, and the period of the difference cover.
PERIOD = 32


@lru_cache(maxsize=1)
def difference_cover(period: int) -> tuple[np.ndarray, np.ndarray]:
    """A small set of residues that holds every difference, and for each two residues the shortest
    common distance to members of it."""
    cover, missing = {0}, set(range(1, period))
    while missing:
        gains = {x: missing & {d % period for y in cover for d in (x - y, y - x)} for x in range(period) if x not in cover}
        best = max(gains, key=lambda x: len(gains[x]))
        cover.add(best)
        missing -= gains[best]
    member = np.isin(np.arange(period), list(cover))
    ahead = np.array([[next(d for d in range(period) if member[(a + d) % period] and member[(b + d) % period]) for b in range(period)] for a in range(period)])
    return member, ahead


def _words(text: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one number that sorts like them."""
    x = text.astype(np.uint64)
    for size in (1, 2, 4):
        x = (x[:-size] << np.uint64(8 * size)) | x[size:]
    return x


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for two that aren't negative; it sorts by the first, then by the second."""
    return (first << int(second.max(initial=0)).bit_length()) | second


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of the keys in ascending order. Keys that leave room for their place are sorted with it,
    which takes less than half the time."""
    bits = len(keys).bit_length()
    if keys.dtype != np.int64 or int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys)
    return np.sort((keys << bits) | np.arange(len(keys))) & ((1 << bits) - 1)


def _ranks(first: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """Dense ranks of rows by their keys, the first key first."""
    order = _order(first)
    ordered = first[order]
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return _ranks(_pair(ranks, _ranks(more[0])), *more[1:]) if more else ranks


def cover_ranks(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the sampled suffixes by their first ``depth`` bytes or more, at their positions."""
    member, _ = difference_cover(PERIOD)
    sampled = np.flatnonzero(np.resize(member, len(words) - PERIOD))
    at = np.zeros(len(text), np.int64)
    at[sampled] = _ranks(*(words[sampled + i] for i in range(0, PERIOD, 8))) + 1
    reach = PERIOD
    while reach < depth:  # a sampled position stays one when it moves by a multiple of the period
        after = np.minimum(sampled + reach, len(text) - 1)
        at[sampled] = _ranks(_pair(at[sampled], at[after])) + 1
        reach *= 2
    return at


class SuffixOrder:
    """Sorts the suffixes of a block that start at given places, one bucket of them at a time.

    group: which strings can hold equal windows; only suffixes of one group are compared.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.words = _words(text)
        self.ranks = cover_ranks(text, self.words, depth)
        _, self.ahead = difference_cover(PERIOD)

    def aligned(self, places: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of suffixes whose equals have the same residue: the next sampled one is as far off."""
        residue = places % PERIOD
        leading = _ranks(_pair(group * PERIOD + residue, _ranks(self.words[places])))
        return _order(_pair(leading, self.ranks[places + self.ahead[residue, residue]]))

    def any(self, places: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of any suffixes; ties between different residues are settled pair by pair."""
        leading = _ranks(group, *(self.words[places + i] for i in range(0, PERIOD, 8)))
        residue = places % PERIOD
        order = _order(_pair(leading, self.ranks[places + self.ahead[residue, residue]]))
        edges = np.flatnonzero(np.diff(leading[order], prepend=-1, append=-1))
        turns = np.append(0, np.cumsum(np.diff(residue[order]) != 0))

        def compare(i: int, j: int) -> int:
            a, b = places[i], places[j]
            d = self.ahead[a % PERIOD, b % PERIOD]
            return int(self.ranks[a + d] - self.ranks[b + d])

        for at in np.flatnonzero(turns[edges[1:] - 1] != turns[edges[:-1]]):
            tie = slice(edges[at], edges[at + 1])
            order[tie] = sorted(order[tie], key=cmp_to_key(compare))
        return order


class Bytes(Units):
    def __init__(self, text: bytes):
        self.text = text
        self.codes = np.frombuffer(text, np.uint8)

    def cut(self, start: int, end: int) -> bytes:
        return self.text[start:end]


class LoneBytes(Method):
    def __init__(self, window: int):
        self.window, self.gram = window, min(GRAM, window)

    def units(self, text: bytes) -> Bytes:
        return Bytes(text)

    def stays(self, bucket: Iterator[tuple[int, Packed]]) -> Iterator[Stays]:
        block: list[tuple[int, Packed]] = []
        size = 0
        for row in bucket:
            if size >= BLOCK and row[0] != block[-1][0]:
                yield from self._lone(block)
                block, size = [], 0
            block.append(row)
            size += len(row[1][0])
        if block:
            yield from self._lone(block)

    def _lone(self, rows: list[tuple[int, Packed]]) -> Iterator[Stays]:
        """Windows of a block that occur once."""
        buckets = np.array([b for b, _ in rows])
        strings, windows, times, docs, starts = zip(*(r for _, r in rows), strict=True)
        windows = np.array(windows)
        base, text, periodic = self._laid_out(buckets, strings)
        suffixes = SuffixOrder(text, self.window)
        raw = text.tobytes()
        group = np.cumsum(np.append(0, buckets[1:] != buckets[:-1]))
        ends = np.cumsum(windows)
        lone = np.repeat(np.array(times) == 1, windows)
        places = np.arange(ends[-1]) - np.repeat(ends - windows - base, windows)
        groups = np.repeat(group, windows)
        mixed = np.isin(groups, group[periodic])
        for some, sort in ((~mixed, suffixes.aligned), (mixed, suffixes.any)):
            chosen = np.flatnonzero(some)
            for part in _whole_groups(chosen, groups[chosen]):
                order = part[sort(places[part], groups[part])]
                a, b = self._equal(raw, suffixes.words, places, groups, order)
                lone[a] = False
                lone[b] = False
        for first, end, doc, start in zip((ends - windows).tolist(), ends.tolist(), docs, starts, strict=True):
            change = np.flatnonzero(np.diff(np.concatenate(([False], lone[first:end], [False])))).tolist()
            for x, y in zip(change[::2], change[1::2], strict=True):
                yield doc, start + x, y - x

    def _equal(self, raw: bytes, words: np.ndarray, places: np.ndarray, groups: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbours in the order whose windows are equal."""
        a, b = order[:-1], order[1:]
        same = groups[a] == groups[b]
        a, b = a[same], b[same]
        for i in {0, max(0, self.window // 2 - 4), self.window - 8} if self.window >= 8 else ():
            same = words[places[a] + i] == words[places[b] + i]
            a, b = a[same], b[same]
        w = self.window
        same = np.fromiter((raw[x : x + w] == raw[y : y + w] for x, y in zip(places[a].tolist(), places[b].tolist(), strict=True)), bool, len(a))
        return a[same], b[same]

    def _laid_out(self, buckets: np.ndarray, strings: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each string starts in the block's text, that text, and which strings are periodic.

        The gram that a bucket's strings share gets the same residue in all of them. Equal windows
        then do, too, unless a string holds that gram more than once.
        """
        sizes = np.array([len(s) for s in strings])
        starts = np.cumsum(sizes) - sizes
        joined = np.frombuffer(b"".join(strings), np.uint8)
        hashes = gram_hashes(joined, self.gram).view(np.int64)
        owner = np.repeat(np.arange(len(strings)), sizes)[: len(hashes)]
        hits = np.flatnonzero(hashes == buckets[owner])
        found, first, times = np.unique(owner[hits], return_index=True, return_counts=True)
        shift = np.zeros(len(strings), np.int64)
        shift[found] = -(hits[first] - starts[found]) % PERIOD
        slots = (sizes + 2 * PERIOD - 1) // PERIOD * PERIOD
        base = np.cumsum(slots) - slots + shift
        text = np.zeros(int(slots.sum()) + self.window + 4 * PERIOD, np.uint8)
        text[np.arange(len(joined)) + np.repeat(base - starts, sizes)] = joined
        return base, text, found[times > 1]

    def lone_window_stays(self, occurrences: Column) -> Column:
        return occurrences == 1


def _whole_groups(chosen: np.ndarray, groups: np.ndarray) -> Iterator[np.ndarray]:
    """Cut the chosen suffixes, which come by group, into buckets of about BUCKET without splitting groups."""
    edges = np.flatnonzero(groups[1:] != groups[:-1]) + 1
    at = 0
    while at < len(chosen):
        i = np.searchsorted(edges, at + BUCKET)
        end = int(edges[i]) if i < len(edges) else len(chosen)
        yield chosen[at:end]
        at = end


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """Drop each byte covered by a string of ``window`` bytes that also starts anywhere else.

    Texts are taken as UTF-8; matches never cross documents, may overlap within one, and are judged
    on the input. All copies go, the first included. Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept_sha256 (of the remaining bytes). Null texts count as empty; texts
    shorter than a window stay whole. Other columns of ``documents`` are ignored. A minimiser found
    with more than ``crowded`` different strings has its windows compared over the whole cluster.
    """
    columns = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]

    def result(units: Bytes, gone: np.ndarray) -> tuple:
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
        return len(gone), int(gone.sum()), spans, sha256(units.codes[~gone].tobytes())

    return remove_repeats(documents, LoneBytes(window), result, columns, crowded)
