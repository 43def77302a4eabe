"""Fingerprints, near-duplicate groups and nearest codes, against comparing everything with everything."""

from __future__ import annotations

import random

import pytest
import xxhash

from tierlens.llm.components import connected_components
from tierlens.llm.hamming_search import nearest_codes, sign_code
from tierlens.llm.simhash import fingerprints, first_of_each_group, links, near_duplicates


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, distance=4):
    """code -> smallest reachable code, by direct comparison."""
    root = {c: c for c in codes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {c: find(c) for c in codes}


def clustered_codes(rng, n):
    codes = [rng.getrandbits(64) for _ in range(n // 4)]
    while len(codes) < n:
        codes.append(rng.choice(codes) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    return codes


@pytest.mark.parametrize("crowded", [2, 50_000])
def test_links_connect_what_is_near(spark, crowded):
    codes = set(clustered_codes(random.Random(2), 240))
    table = spark.createDataFrame([(signed(c),) for c in codes], "fingerprint long")
    got = {r.node: r.root for r in connected_components(links(table, crowded=crowded)).collect()}
    sets = {}
    for code, root in groups(codes).items():
        sets.setdefault(root, set()).add(signed(code))
    expected = {c: min(s) for s in sets.values() if len(s) > 1 for c in s}
    assert got == expected


def test_groups_of_documents(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(200)]
    texts = [None, "", "One Two", "one two", "Émile a b c d", " ".join(base), "\n".join(base), " ".join(base).upper(), " ".join([*base[:199], "end"])]
    texts += [" ".join(f"w{rng.randrange(500)}" for _ in range(n)) for n in (1, 3, 4, 5, 70, 5000)]
    rows = [(900 - 7 * i, t, i) for i, t in enumerate(texts)] + [(None, "One Two", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = near_duplicates(documents).collect()
    prints = {d: expected_fingerprint(t) for d, t, _ in rows if d}
    root = groups(set(prints.values()))
    first = {}
    for d in sorted(prints):
        first.setdefault(root[prints[d]], d)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id} == {(d, f"{p:016x}", first[root[p]]) for d, p in prints.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [first[root[expected_fingerprint("one two")]]]
    kept = first_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted([0, *first.values()])


def test_long_chain_is_one_component(spark):
    edges = spark.range(60).selectExpr("id * 7 % 61 as a", "(id + 1) * 7 % 61 as b")
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {(i, 0) for i in range(61)}


@pytest.mark.parametrize("blocks", [{}, {"code_block": 20, "query_block": 3}])
def test_nearest_codes_equal_full_comparison(spark, blocks):
    rng = random.Random(6)
    codes = clustered_codes(rng, 150)
    rows = [(i, signed(c)) for i, c in enumerate(codes)] + [(200 + i, signed(codes[0])) for i in range(30)]
    table = spark.createDataFrame([*rows, (None, 1), (999, None), rows[3]], "id long, code long")
    got = {}
    for r in nearest_codes(table, table.where("id % 9 = 0"), k=5, **blocks).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.neighbour_id))
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    expected = {}
    for i, c in rows:
        if i % 9 == 0:
            near = sorted((distance(c, d), j) for j, d in rows if j != i)[:5]
            expected[i] = [(k + 1, *x) for k, x in enumerate(near)]
    assert {i: sorted(x) for i, x in got.items()} == expected


def test_few_codes_and_odd_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, -1.0]), (1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [])], "id long, vector array<double>")
    codes = vectors.select("id", sign_code(vectors.vector).alias("code"))
    assert {r.id: r.code for r in codes.collect()} == {0: 1, 1: 3, 2: None, 3: 2, 4: 0}
    assert nearest_codes(codes, codes).count() == 12
    assert nearest_codes(codes.limit(0), codes.limit(0)).count() == 0


def test_empty_corpus(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints(empty).count() == near_duplicates(empty).count() == 0


def test_vectors_longer_than_a_code_raise_an_error(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 64), (2, None), (3, [1.0] * 65)], "id long, vector array<double>")
    codes = vectors.select("id", sign_code(vectors.vector).alias("code"))
    assert [r.code for r in codes.where("id < 3").orderBy("id").collect()] == [-1, None]
    with pytest.raises(Exception, match="a vector has 65"):
        nearest_codes(codes, codes).collect()
