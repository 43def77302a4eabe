"""Removal of repeated passages against direct counting of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierlens.llm import repeats
from tierlens.llm.byte_repeats import LoneBytes, remove_repeated_bytes
from tierlens.llm.repeats import remove_repeats
from tierlens.llm.word_repeats import remove_repeated_words, without_repeated_words


def odd_texts() -> list[tuple[int, str | None]]:
    """Made-up texts with copies, shared passages, periodic runs, edits, and empty or null rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    prose = lambda n: [word() for _ in range(n)]
    passage = prose(40)
    texts: list[str | None] = [None, "", "  \n", "a " * 300, "ab" * 400, "ab" * 301 + "c", "x", "xyz " * 70]
    base = prose(150)
    for _ in range(12):
        near = list(base)
        near[rng.randrange(150)] = word()
        texts.append(" ".join(near))
    texts += [" ".join(base)] * 3
    texts += [" ".join(prose(60) + passage + prose(30)) for _ in range(6)] + [" ".join(prose(200)) for _ in range(5)]
    texts.append("\n".join([*passage, *prose(5), *passage]))
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def expected_words(rows, window):
    first = {}
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i : i + window]), (doc, i))
    out = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] != (doc, i) for j in range(i, i + window)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def expected_bytes(rows, window):
    seen = Counter(t[i : i + window] for _, x in rows for t in [(x or "").encode()] for i in range(len(t) - window + 1))
    out = {}
    for doc, text in rows:
        t = (text or "").encode()
        gone = {j for i in range(len(t) - window + 1) if seen[t[i : i + window]] > 1 for j in range(i, i + window)}
        spans = sum(j - 1 not in gone for j in gone)
        out[doc] = (len(t), len(gone), spans, hashlib.sha256(bytes(b for i, b in enumerate(t) if i not in gone)).hexdigest())
    return out


@pytest.mark.parametrize("crowded", [3, 10_000])
@pytest.mark.parametrize("window", [7, 20])
def test_words_match_direct_counting(spark, window, crowded):
    rows = odd_texts()
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, bucket string, places int")
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_words(documents, window, crowded=crowded).collect()}
    assert got == expected_words(rows, window)
    assert sum(n for _, n, _ in got.values()) > 0


@pytest.mark.parametrize("crowded", [3, 10_000])
@pytest.mark.parametrize("window", [50, 400])
def test_bytes_match_direct_counting(spark, window, crowded):
    rows = odd_texts()
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_bytes(documents, window, crowded=crowded).collect()}
    assert got == expected_bytes(rows, window)
    assert sum(r[1] for r in got.values()) > 0


def test_crowded_minimisers_beyond_the_list_are_compared_in_their_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "LISTED", 2)
    rows = odd_texts()
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_words(documents, 7, crowded=3).collect()} == expected_words(rows, 7)
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_bytes(documents, 50, crowded=3).collect()} == expected_bytes(rows, 50)


def test_trimmed_documents_keep_their_columns_and_white_space(spark):
    rows = [(1, "one two\nthree  four", "a", 1), (2, "new\n\none two three four\n  more", None, 2), (3, None, "c", None), (None, "one two three four", "d", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, buckets string, carried int")
    got = without_repeated_words(documents, 4)
    assert got.columns == documents.columns
    assert {tuple(r) for r in got.collect()} == {rows[0], (2, "new\n  more", None, 2), (3, "", "c", None), rows[3]}


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(map(str, range(40)))
    documents = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_words(documents).collect()) == [(0, 0), (1, 0), (1, 0), (2, 40)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_bytes(documents, 50).collect()) == [(0, 0)] + [(1, len(text))] * 2 + [(2, len(text))]


def test_equal_copies_do_not_crowd_a_bucket(spark):
    class InBuckets(LoneBytes):
        def lone_window_stays(self, occurrences):
            return F.raise_error(F.lit("compared one by one")).cast("boolean")

    text = " ".join(str(i * i) for i in range(90))
    documents = spark.createDataFrame([(i, text) for i in range(30)], "doc_id long, text string")
    got = remove_repeats(documents, InBuckets(50), lambda units, gone: (int(gone.sum()),), [("n_removed", pa.int64())], crowded=10)
    assert [r.n_removed for r in got.collect()] == [len(text)] * 30


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0
