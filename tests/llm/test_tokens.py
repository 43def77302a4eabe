"""Encoding, packing and counting of tokens, against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tierlens.llm import piece_tokens, token_files
from tierlens.llm.byte_bpe import encode_documents, merge_pairs
from tierlens.llm.packing import Limits, pack_documents, pack_examples
from tierlens.llm.piece_tokens import encode_pieces
from tierlens.llm.token_files import count_tokens, read_token_blocks
from tierlens.llm.word_tokens import WordTokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "\n\n  a\tb  ", "It's we'll DON'T", "naïve café 北京 ½ ٣", "á e‍ x\x1cy\x85z", "<|endoftext|> <|startoftext|>x", "!!!???" * 50, "ab" * 3000, "é" * 700, "x1y22z333 " * 40, "#\r\n#", "an helicopter, 9helicopter!", "ΛΟΓΟΣ λόγος ΟΔΟΣ, Σ"]


def folder(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def sample_texts():
    rng = random.Random(3)
    words = ["the", "Thing", "öffnen", "x9", "&&", "día,", "re-do", "\n", "ing"]
    return TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(60)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_byte_pairs_equal_the_library(spark):
    content = folder("byte_bpe_50k.tiktoken").read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = sample_texts()
    for r in encode_documents(documents(spark, texts), content, with_ids=True).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text), text[:40]
        assert r.n_tokens == len(r.ids) // 4 and r.ids_sha256 == hashlib.sha256(r.ids).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_leftmost_of_equal_ranks_merges_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"aaa": 3}
    assert merge_pairs(b"aaaab", ranks) == [2, 2, 1]
    assert merge_pairs(b"aaa", ranks) == [3]


@pytest.mark.parametrize("limits", [Limits(tokens=256, segments=4, loss_tokens=256), Limits()])
def test_packed_documents_hold_each_id_once(spark, limits):
    library = Tokenizer.from_file(str(folder("word_bpe_49k.json")))
    texts = sample_texts()
    rows = pack_documents(documents(spark, texts).repartition(2), folder("word_bpe_49k.json").read_text(), limits=limits).collect()
    whole = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    seen = {i: 0 for i in whole}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(whole[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(whole[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in whole.items()}
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        held = sequences.setdefault(r.sequence_id, [])
        assert r.offset == sum(held)
        held.append(r.length)
    lengths = [sum(s) for s in sequences.values()]
    assert max(lengths) <= limits.tokens and max(map(len, sequences.values())) <= limits.segments
    if limits == Limits():
        assert all(n & (n - 1) == 0 for n in lengths)


def test_very_short_documents_need_no_padding(spark):
    texts = spark.range(6000).selectExpr("id as doc_id", "'two words' as text").coalesce(1)
    rows = pack_documents(texts, folder("word_bpe_49k.json").read_text()).collect()
    lengths = {}
    for r in rows:
        lengths[r.sequence_id] = lengths.get(r.sequence_id, 0) + r.length
    assert sorted(lengths.values()) == [16, 64, 512, 1024, *[4096] * 4] and sum(lengths.values()) == 18_000


def test_examples_stay_whole_within_all_limits(spark):
    rng = random.Random(1)
    rows = [(i, [7] * n, None if i % 5 == 0 else [rng.random() < 0.5 for _ in range(n)]) for i in range(300) for n in [rng.randint(0, 60)]]
    limits = Limits(tokens=64, segments=5, loss_tokens=30, cut=False)
    rows = [r for r in rows if len(r[1]) <= 30]
    got = pack_examples(spark.createDataFrame(rows, "example_id long, ids array<int>, bears_loss array<boolean>"), limits).collect()
    assert sorted(r.doc_id for r in got) == [i for i, ids, _ in rows if ids]
    by = {}
    for r in got:
        by.setdefault(r.sequence_id, []).append(r.doc_id)
    table = {i: (len(ids), len(ids) if loss is None else sum(loss)) for i, ids, loss in rows}
    for members in by.values():
        assert len(members) <= 5 and sum(table[i][0] for i in members) <= 64 and sum(table[i][1] for i in members) <= 30


def test_tokens_of_flat_files(spark, scratch):
    rng = np.random.default_rng(0)
    expected = set()
    for name, closed in (("a.bin", True), ("b.bin", False)):
        ids, at = [], 0
        for n in [0, 0, *rng.integers(0, 40, 30).tolist(), 500]:
            expected.add((name, at, n, True))
            ids += [*rng.integers(3, 9, n).tolist(), 2]
            at += n + 1
        if not closed:
            ids += [5, 5]
            expected.add((name, at, 2, False))
        np.array(ids, "<u2").tofile(os.path.join(scratch, name))
    for block in (7, 64, 1 << 20):
        got = count_tokens(read_token_blocks(spark, scratch, width=2, block=block), 2, width=2).collect()
        assert len(got) == len(expected)
        assert {(os.path.basename(r.file), r.start, r.n_tokens, r.closed) for r in got} == expected


def test_files_of_any_size_are_read_in_ranges(spark, scratch):
    ids = (1 << 29) + (1 << 20)
    ends = [5, 1 << 28, ids - 1]
    with open(os.path.join(scratch, "large, [1].bin"), "wb") as file:
        for end in ends:
            file.seek(4 * end)
            file.write(np.array([2], "<u4").tobytes())
    blocks = read_token_blocks(spark, scratch)
    assert blocks.rdd.getNumPartitions() > 8
    got = count_tokens(blocks, 2).orderBy("start").collect()
    assert [(r.start, r.n_tokens, r.closed) for r in got] == [(a + 1, b - a - 1, True) for a, b in zip([-1, *ends], ends, strict=False)]


def test_ranges_of_an_odd_number_of_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_BYTES", 1000)
    ids = np.arange(10_007) % 97
    ids.astype("<u2").tofile(os.path.join(scratch, "prime.bin"))
    blocks = read_token_blocks(spark, scratch, width=2, block=64)
    assert sorted({len(r.ids) for r in blocks.collect()}) == [2 * (10_007 % 64), 128] and blocks.rdd.getNumPartitions() == 21
    got = count_tokens(blocks, 96, width=2).orderBy("start").collect()
    assert [(r.start, r.n_tokens, r.closed) for r in got] == [(97 * i, 96, True) for i in range(103)] + [(9991, 16, False)]


def test_blocks_without_a_file_or_ids(spark):
    ids = lambda *x: np.array(x, "<u4").tobytes()
    rows = [(None, 0, ids(5, 2, 5)), (None, 3, ids(5, 2)), ("a", 0, b""), ("a", 0, ids(5)), ("a", 1, ids(5)), ("b", 0, None), ("c", None, ids(2))]
    got = count_tokens(spark.createDataFrame(rows, "file string, start long, ids binary"), 2).collect()
    assert {tuple(r) for r in got} == {(None, 0, 1, True), (None, 2, 2, True), ("a", 0, 2, False)} and len(got) == 3


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert encode_documents(none, folder("byte_bpe_50k.tiktoken").read_bytes()).count() == 0
    assert pack_documents(none, folder("word_bpe_49k.json").read_text()).count() == 0
    assert count_tokens(spark.createDataFrame([], "file string, start long, ids binary"), 2).count() == 0


def test_pieces_equal_the_library(spark):
    content = folder("piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=content)
    rng = random.Random(8)
    odd = ["<s> x</s> <0x0A>", "▁a ▁", "a\x00b", "  \n\n  \n a", " ", "   ", "漢字👍🏽", "x" * 300 + " y"]
    odd += ["".join(rng.choices(list(" \n\t▁abé漢.'\r0 the"), k=rng.randint(1, 50))) for _ in range(300)]
    texts = sample_texts() + odd
    rows = encode_pieces(documents(spark, texts), content, with_ids=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.n_tokens == len(ids), texts[r.doc_id][:40]
        assert r.decoded == library.decode(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    assert encode_pieces(documents(spark, texts).limit(0), content).count() == 0


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(piece_tokens, "REMEMBERED", 5)
    content = folder("piece_bpe_32k.model").read_bytes()
    library, table = SentencePieceProcessor(model_proto=content), piece_tokens.PieceTable(content)
    for text in filter(None, sample_texts()):
        words = table.encode(text)
        assert "".join(words) == "".join(f"{i}," for i in library.encode(text))
        assert table.decode(words) == text


def test_words_kept_between_tasks_take_bounded_memory():
    tokenizer = WordTokenizer(folder("word_bpe_49k.json").read_text())
    # Made up for the test: 800,000 different words of five letters.
    words = ("".join(chr(97 + i // 26**p % 26) for p in range(5)) for i in range(800_000))
    most = 0
    while text := " ".join(itertools.islice(words, 50_000)):
        tokenizer.encode(text.encode())
        most = max(most, sum(sys.getsizeof(x) for known in (tokenizer.known, tokenizer.parts) for x in (known, *known, *known.values())))
    assert most < 200e6
