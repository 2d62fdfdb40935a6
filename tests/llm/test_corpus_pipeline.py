"""The corpus jobs and the pipeline on stored tables, those with nulls and repeated rows among them."""

from __future__ import annotations

import pytest

import corpus_pipeline
from presspanel.llm import (decontamination, language, licenses, packing, quality, resampling, sharding, simhash,
                            token_counts)
from presspanel.llm.chat import conversation_digests
from presspanel.sources.tables import read_table

REPORTS = [sharding.document_shards, language.language_report, simhash.near_duplicate_report, quality.quality_report,
           token_counts.token_report, resampling.selected_documents]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_reports_return_every_document(spark, data_dir, folder, report):
    root = f"{data_dir}/{folder}"
    ids = sorted(row.doc_id or -1 for row in read_table(spark, root, "documents").select("doc_id").collect())
    assert sorted(row.doc_id or -1 for row in report(spark, root).collect()) == ids


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_other_reports_run(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert packing.packed_pieces(spark, root).where("offset + length > 1024 or length < 1").count() == 0
    assert decontamination.benchmark_leaks(spark, root).where("edits > words / 5").count() == 0
    assert licenses.license_report(spark, root).where("share < 0.8").count() == 0
    talks = read_table(spark, root, "conversations")
    assert conversation_digests(talks).count() == talks.select("conv_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_drop_documents(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    documents = read_table(spark, root, "documents")
    assert corpus_pipeline.run(spark, root).where("length > 0").count() > 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, root)
        assert kept.columns == documents.columns, name
        assert kept.count() <= documents.count()
        assert stage(spark, documents.limit(0), root).count() == 0, name


def test_documents_stay_without_language_labels(spark):
    # Texts made up for the test.
    texts = ["The old mill by the river was sold", "Старая мельница у реки продана", "12 345 !?", "", None]
    table = spark.createDataFrame([(k, None, text) for k, text in enumerate(texts)], "doc_id long, lang string, text string")
    kept = corpus_pipeline.language_identification(spark, table, "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1]
    labelled = [(10, "en", "the old mill was sold"), (11, "de", "die alte Mühle ist verkauft"),
                (12, "fr", "le vieux moulin est vendu")]
    kept = corpus_pipeline.language_identification(spark, table.union(spark.createDataFrame(labelled, table.schema)), "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 10, 11, 12]
