"""Small made-up cases of sentences, dates, shares, the review file, the harmonized panel and the registered ingest."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from presspanel.functions.dates import parse_german_date
from presspanel.functions.text import split_sentences
from presspanel.jobs import articles as ja
from presspanel.jobs import panel as jp
from presspanel.plans.reports import political_share
from presspanel.sources.tables import read_table


@pytest.mark.parametrize("text, sentences", [
    ("Er ging . . . Dann", ["Er ging .", ".", ".", "Dann"]), ("Ja. . Nein.", ["Ja.", ".", "Nein."]),
    ("Am 3. mai war es. Gut!", ["Am 3. mai war es.", "Gut!"])])
def test_sentences_between_full_stops(spark, text, sentences):
    assert spark.range(1).select(split_sentences(F.lit(text))).first()[0] == sentences


@pytest.mark.parametrize("text, day", [
    ("3. Juli. 2021", None), ("3. Jul. 2021", datetime.date(2021, 7, 3)), ("3. Mai. 2021", datetime.date(2021, 5, 3)),
    ("3. März 2021 Spät\nausgabe Nord", datetime.date(2021, 3, 3)), ("Mittwoch, 03.03.2021", datetime.date(2021, 3, 3))])
def test_german_dates(spark, text, day):
    assert spark.range(1).select(parse_german_date(F.lit(text))).first()[0] == day


def test_share_of_nothing_is_null(spark):
    rows = spark.createDataFrame([(1, 0), (None, None)], "pol int, subsec_n long")
    assert [row.p for row in political_share(rows).collect()] == [None, None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_review_file_holds_the_inventory_in_order(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    keys = ["publication", "section", "subsection", "page_section_prefix", "subsec_n", "sec_n"]
    assert (ja.export_section_review(spark, root).select(keys).collect()
            == ja.section_inventory(spark, root).select(keys).collect())


def test_harmonized_panel_with_remaining_conflicts(spark, data_dir):
    root = f"{data_dir}/odd"
    assert jp.harmonize_panel(spark, root).count() == jp.panel_to_long(spark, root).count() > 0


def test_ingest_of_a_folder_goes_on_where_it_stopped(spark, data_dir, scratch):
    rows = read_table(spark, f"{data_dir}/sf0.001", "export_paragraphs")
    table = f"{scratch}/export_paragraphs.parquet"
    early = F.col("file_name") == rows.agg(F.min("file_name")).first()[0]
    rows.limit(0).write.parquet(table)
    assert ja.incremental_article_ingest(spark, scratch).isEmpty()
    rows.where(early).coalesce(1).write.mode("append").parquet(table)
    first = ja.incremental_article_ingest(spark, scratch).count()
    rows.where(~early).coalesce(1).write.mode("append").parquet(table)
    assert 0 < first < ja.incremental_article_ingest(spark, scratch).count() == ja.parse_articles(spark, scratch).count()
