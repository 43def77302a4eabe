"""The corpus operators applied to a folder of tables.

Each job takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` whole and returns its full
result. Tokenizer files come from ``tokenizer_dir``, by default the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm import byte_bpe, byte_repeats, clusters, hamming_search, hard_negatives, language, packing, piece_tokens, quality_ranker, quality_rules, simhash, word_repeats


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def fold(parts: int) -> Column:
    """A document's part, 0 to parts - 1, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words and those in passages of 20 words that appeared before."""
    return word_repeats.remove_repeated_words(read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences of up to 4096 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest others, by sign code, of every embedding whose id is divisible by 20."""
    codes = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failed rules and verdict of every document."""
    return quality_rules.apply_policy(quality_rules.rule_ledger(read(spark, data_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its bytes and those in passages of 400 bytes that appear anywhere else."""
    return byte_repeats.remove_repeated_bytes(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    return language.identify_languages(read(spark, data_dir, "documents"), fold(3) == 1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; labels of a fifth of them are held out from learning."""
    return quality_ranker.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), fold(5) == 0)


def byte_encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of each document's byte-level tokens, and of what they decode to."""
    return byte_bpe.encode_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def piece_encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of each document's SentencePiece tokens, and of the text they decode to."""
    return piece_tokens.encode_pieces(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by 100, for each of its five positives.

    Every seventh id gets the next label, which makes some rows of another label very near.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    items = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), hard_negatives.whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives.hard_negatives(items, F.col("id") % 100 == 0)


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 40, size: int = 64) -> DataFrame:
    """Clusters of all embeddings of ``size`` numbers around ``k`` centroids, which start at vectors drawn by a digest of their ids."""
    items = read(spark, data_dir, "embeddings").where(F.size("embedding") == size).select(F.col("vec_id").alias("id"), hard_negatives.whole_numbers(F.col("embedding")).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    start = items.where("id is not null and vector is not null").orderBy(drawn).limit(k).collect()
    return clusters.cluster_vectors(items, [r.vector for r in start]).withColumnRenamed("id", "vec_id")
