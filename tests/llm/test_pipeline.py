"""The stages in a row: columns stay, each stage works on what the one before kept."""

from __future__ import annotations

import corpus_pipeline


def test_stages_in_a_row(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").checkpoint()
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns, name
        docs = kept
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[2] > sizes[0] / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, folder).count() == pieces.count()


def test_stages_of_an_empty_table(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert kept.count() == 0, name
        assert name == "packing" or kept.columns == docs.columns, name
