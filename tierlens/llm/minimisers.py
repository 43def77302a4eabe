"""Minimisers over sequences of words or bytes.

A window of a sequence holds many short grams; its minimiser is the smallest gram hash among them.
Equal windows have equal minimisers, and neighbouring windows mostly share one, so a minimiser is a
small key under which all copies of a window meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SEGMENT = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every run of ``gram`` units; equal runs have equal hashes wherever they stand."""
    n = len(units)
    size = 1 << max(12, int(n).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(units.astype(np.uint64) * _powers(int(BASE), size)[:n], out=sums[1:])
    return _spread((sums[gram:] - sums[:-gram]) * _powers(int(BASE_INVERSE), size)[: n - gram + 1])


def _sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        x = pick(x[:-step], x[step:])
        span += step
    return x


def _segments(units: np.ndarray, window: int, gram: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first window, gram hashes, smallest hash of each window), by segments.

    Segments bound the memory that a very long document takes.
    """
    last = len(units) - window + 1
    for at in range(0, last, SEGMENT):
        hashes = gram_hashes(units[at : min(at + SEGMENT, last) + window - 1], gram)
        yield at, hashes, _sliding(hashes, window - gram + 1, np.minimum)


def window_minimisers(units: np.ndarray, window: int, gram: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first window, minimiser of each window), by segments."""
    for at, _, lowest in _segments(units, window, gram):
        yield at, lowest.view(np.int64)


def gram_minimisers(units: np.ndarray, window: int, gram: int) -> Iterator[np.ndarray]:
    """The hash of each gram that is the minimiser of a window, once for each place.

    A gram near a segment's end may be reported by both neighbours.
    """
    edge = np.zeros(window - gram, np.uint64)
    for _, hashes, lowest in _segments(units, window, gram):
        reached = _sliding(np.concatenate([edge, lowest, edge]), window - gram + 1, np.maximum)
        yield hashes[hashes == reached].view(np.int64)


def runs(minimisers: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of neighbouring windows with one minimiser, at most ``longest`` windows each."""
    edges = np.flatnonzero(minimisers[1:] != minimisers[:-1]) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(minimisers)], strict=True):
        for at in range(start, end, longest):
            yield at, min(longest, end - at)
