"""Quality rules: evaluate every rule once, keep the outcome as bits, decide later.

The ledger holds, for each document, what was measured and one bit per failed rule. A policy is a
named set of rules; applying another version, or asking what a single rule costs, reads the bits and
not the texts. Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NO_SPACE = r"[^\x20\x09-\x0D]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted")


@dataclass(frozen=True)
class Rule:
    """fails: SQL over the measures; a document fails where it is true."""

    name: str
    fails: str


#: The position of a rule is its bit. Add new rules at the end, so that stored ledgers stay readable.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("duplicate_lines", "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("shouting", "10 * n_shouted > 3 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        known = [r.name for r in rules]
        return sum(1 << known.index(name) for name in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
STANDARD = Policy("standard-1", tuple(r.name for r in RULES))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words in windows of three that are found twice or more."""

    def places(words: Column) -> Column:
        windows = F.transform(words, lambda w, i: F.struct(F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)).alias("text"), i.alias("at")))
        return F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))

    def repeated(ordered: Column) -> Column:
        text = lambda i: F.get(ordered, i)["text"]
        again = F.filter(ordered, lambda w, i: w["text"].eqNullSafe(text(i - 1)) | w["text"].eqNullSafe(text(i + 1)))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return _with(_with(_with(words, places), repeated), covered)


def measures(text: Column) -> Column:
    """A struct of the MEASURES of a text; null counts as empty.

    n_words counts runs without ASCII white space and word_chars the code points in them; n_symbols
    characters of ``#*$%&|<>``; n_lines lines with a word, n_dup_lines those equal to an earlier one;
    n_repeat_words words in three-word windows found twice or more; n_shouted words of at least two
    capitals and no small letter.
    """

    def of(text: Column) -> Column:
        words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NO_SPACE))

        def counted(x: Column) -> Column:
            words, lines = x["words"], x["lines"]
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
                F.size(lines).cast("long").alias("n_lines"),
                F.size(F.filter(words, lambda w: w.rlike(r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$"))).cast("long").alias("n_shouted"),
            )

        return _with(F.struct(words.alias("words"), lines.alias("lines")), counted)

    return _with(F.coalesce(text.cast("string"), F.lit("")), of)


def _judged(documents: DataFrame, kept: Column, rules: Sequence[Rule]) -> DataFrame:
    """``kept``, the measures and the failure bits of every row."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return documents.select(kept, measures(F.col("text")).alias("measured")).select(F.col("*"), "measured.*").drop("measured").withColumn("failures", bits)


def rule_ledger(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id, the measures and the failure bits of every row; other columns are ignored.

    Null and empty texts measure zero everywhere. Repeated rows and rows without a doc_id each get
    their own row.
    """
    return _judged(documents, F.col("doc_id"), rules)


def rejected(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask(rules))) != 0


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The ledger with base_failed, kept and the policy's version."""
    return ledger.withColumns({"base_failed": rejected(BASE, rules), "kept": ~rejected(policy, rules), "policy": F.lit(policy.version)})


def ablation(ledger: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule does in each policy: documents, rejected, failing (the rule), alone (kept without it).

    Documents collapse to one row per set of failed rules first, so the cost doesn't depend on how
    many policies are asked about.
    """
    parts = [
        F.struct(F.lit(p.version).alias("policy"), F.lit(name).alias("rule"), F.lit(p.mask(rules)).cast("long").alias("mask"), F.lit(Policy("", (name,)).mask(rules)).cast("long").alias("bit"))
        for p in policies
        for name in p.rules
    ]
    failed = F.col("failures").bitwiseAND(F.col("mask"))
    counted = lambda condition, name: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0)).alias(name)
    return (
        ledger.groupBy("failures")
        .agg(F.count("*").alias("documents"))
        .select("failures", "documents", F.inline(F.array(*parts)))
        .groupBy("policy", "rule")
        .agg(
            F.sum("documents").alias("documents"),
            counted(failed != 0, "rejected"),
            counted(failed.bitwiseAND(F.col("bit")) != 0, "failing"),
            counted(failed == F.col("bit"), "alone"),
        )
    )


def passing_documents(documents: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents, with all their columns, that the policy keeps."""
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")
    return _judged(documents, whole, rules).where(~rejected(policy, rules)).select("document.*")
