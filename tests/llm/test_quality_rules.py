"""Quality measures against plain Python, policies and ablations against direct counting."""

from __future__ import annotations

import re
from collections import Counter

from tierlens.llm.quality_rules import RULES, STANDARD, Policy, ablation, apply_policy, passing_documents, rule_ledger

PROSE = "One fine day the quick brown fox met a lazy old dog near the river and they spoke about weather for hours"
TEXTS = [None, "", " \n\t", "a b c a b c x", "a b c a b c a b", "x " * 80, " ".join(f"word{i}" for i in range(60)), f"{PROSE}\n{PROSE}\n{PROSE} end", "a###| b%%% <c>", "é ü\n\né ü\n é ü", "TWO WORDS!! " * 30, "\x1f \x0bno\x0cbreak here", "z\n" * 5 + PROSE]


def measured(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    covered = {j for i, w in enumerate(windows) if found[w] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def documents(spark):
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(None, "a", None, None)], "doc_id long, text string, failures string, n_words int")


def test_measures_match_plain_python(spark):
    got = {r.doc_id: tuple(r)[1:6] for r in rule_ledger(documents(spark)).collect()}
    assert got == {i: measured(t) for i, t in enumerate(TEXTS)} | {None: (1, 1, 0, 0, 0)}


def test_policies_and_ablation_read_the_bits(spark):
    ledger = rule_ledger(documents(spark))
    only = Policy("one", ("many_symbols",))
    rows = ledger.collect()
    kept = {r.doc_id: (r.base_failed, r.kept) for r in apply_policy(ledger).collect()}
    assert kept == {r.doc_id: (r.failures & 3 != 0, r.failures == 0) for r in rows}
    assert any(k for _, k in kept.values())
    bits = {r.name: 1 << i for i, r in enumerate(RULES)}
    for r in ablation(ledger, [STANDARD, only]).collect():
        mask = sum(bits[n] for n in (STANDARD if r.policy == STANDARD.version else only).rules)
        failed = [x.failures & mask for x in rows]
        assert (r.documents, r.rejected, r.failing, r.alone) == (len(rows), sum(map(bool, failed)), sum(x & bits[r.rule] != 0 for x in failed), failed.count(bits[r.rule]))


def test_passing_documents_keep_their_columns(spark):
    all_of_them = documents(spark)
    kept = passing_documents(all_of_them)
    assert kept.columns == all_of_them.columns
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in all_of_them.collect() if r.doc_id in (6,)}


def test_empty_table(spark):
    assert apply_policy(rule_ledger(documents(spark).limit(0))).count() == 0
