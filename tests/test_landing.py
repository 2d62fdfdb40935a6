"""Jobs that land tables write them to the shared folder and return the stored rows."""

from __future__ import annotations

import glob
import os

import pytest

from compare import spark_rows
from presspanel.jobs import articles as ja
from presspanel.jobs import panel as jp
from presspanel.plans import articles as A
from presspanel.session import shared_dir
from presspanel.sources import store
from test_articles_golden import root  # the module's small export files, built by the test


def _stored(spark, df) -> bool:
    files = df.inputFiles()
    return bool(files) and all(shared_dir(spark) in f for f in files)


def _quarantine(spark, job_name):
    versions = glob.glob(os.path.join(shared_dir(spark), "presspanel", job_name, "*", "v*"))
    folder = os.path.join(max(versions, key=os.path.getmtime), "status=quarantined")
    return spark.read.parquet(folder) if os.path.isdir(folder) else None


def test_article_table_and_quarantine_from_one_write(spark, root):
    articles = ja.parse_articles(spark, root)
    assert _stored(spark, articles)
    assert spark_rows(articles) == spark_rows(ja.ArticleInputs(spark, root).articles())
    quarantined = _quarantine(spark, "articles")
    rejects = ja.header_rejects(spark, root).select("file_name", "art_no", "n_header_lines")
    assert rejects.count() > 0
    got = quarantined.select("file_name", "art_no", "n_header_lines")
    assert spark_rows(got) == spark_rows(rejects)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_article_table_on_test_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    articles = ja.parse_articles(spark, root)
    assert spark_rows(articles) == spark_rows(ja.ArticleInputs(spark, root).articles())


def test_header_job_quarantines_with_line_count(spark, root):
    headers = ja.article_header(spark, root)
    assert _stored(spark, headers)
    assert spark_rows(headers) == spark_rows(A.article_header(ja.ArticleInputs(spark, root).lines))
    got = _quarantine(spark, "article_header").select("file_name", "art_no", "n_header_lines")
    assert spark_rows(got) == spark_rows(
        ja.header_rejects(spark, root).select("file_name", "art_no", "n_header_lines"))


def test_paragraphs_inventory_and_codebook_are_stored(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert _stored(spark, ja.clean_paragraphs(spark, root))
    assert _stored(spark, ja.section_inventory(spark, root))
    assert _stored(spark, jp.codebook_variables(spark, root))
    assert _stored(spark, jp.repaired_codebook(spark, root))


def test_review_rejects_are_written(spark, scratch):
    # Made-up coded review rows: two valid, a pol of 2 and a negative count.
    rows = [("A", "Politik", None, None, 3, 5, 1), ("A", "Politik", None, "B", 2, 5, None),
            ("B", "Sport", None, None, 4, 4, 2), ("B", "Kultur", None, None, -1, -1, 0)]
    schema = ("publication string, section string, subsection string, page_section_prefix string, "
              "subsec_n long, sec_n long, pol int")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "section_review.parquet"))
    accepted = ja.load_section_review(spark, scratch)
    assert _stored(spark, accepted)
    assert sorted(r.subsec_n for r in accepted.collect()) == [2, 3]
    versions = glob.glob(os.path.join(shared_dir(spark), "presspanel", "section_review_checked", "*", "v*"))
    rejected = spark.read.parquet(os.path.join(max(versions, key=os.path.getmtime), "status=rejected"))
    assert sorted((r.pol, r.subsec_n) for r in rejected.collect()) == [(0, -1), (2, 4)]


def test_harmonize_panel_writes_panel_codebook_and_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    long = jp.harmonize_panel(spark, root)
    assert _stored(spark, long)
    assert spark_rows(long) == spark_rows(jp.panel_to_long(spark, root))
    base = os.path.join(shared_dir(spark), "presspanel")
    newest = max(glob.glob(os.path.join(base, "panel", "*")), key=os.path.getmtime)
    assert glob.glob(os.path.join(newest, "long_labels", "v*", "_SUCCESS"))
    repaired = max(glob.glob(os.path.join(base, "repaired_codebook", "*")), key=os.path.getmtime)
    for table in ("value_labels", "variables"):
        assert glob.glob(os.path.join(repaired, table, "v*", "_SUCCESS"))


def test_stored_tables_are_compressed_with_zstd(spark, scratch):
    store.write_snapshot(spark.createDataFrame([("text",)], "text string"), scratch)
    assert glob.glob(f"{scratch}/*/*.zstd.parquet")
