"""From raw documents to packed training sequences, stage by stage.

``run`` writes what each stage keeps as Parquet and reads it again as the next one's documents, so a
later stage never repeats an earlier one. The files go to a new folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm.jobs import read, tokenizer_file
from tierlens.llm.packing import pack_documents
from tierlens.llm.quality_ranker import good_documents
from tierlens.llm.quality_rules import passing_documents
from tierlens.llm.simhash import first_of_each_group
from tierlens.llm.word_repeats import without_repeated_words


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the standard policy rejects; null and empty texts are among them."""
    return passing_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the threshold learned from the labels.

    It learns from the raw documents, because the rules have left hardly any bad ones in ``docs``.
    """
    return good_documents(docs, read(spark, sf_dir, "labels"), read(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return first_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words that appeared before; n_chars follows the text."""
    trimmed = without_repeated_words(docs)
    if "n_chars" not in docs.columns:
        return trimmed
    return trimmed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; the pieces of the packed sequences."""
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
