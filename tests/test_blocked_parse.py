"""Article parsing does not depend on how paragraph numbers fall into counting blocks."""

from __future__ import annotations

import os

import pytest

from compare import diff, spark_rows
from presspanel.jobs import articles as ja
from presspanel.sources import tables


@pytest.mark.parametrize("folder, bits", [("odd", 6), ("sf0.001", 4)])
def test_small_blocks_give_the_same_articles(spark, data_dir, folder, bits):
    root = os.path.join(data_dir, folder)
    whole, blocked = ja.ArticleInputs(spark, root), ja.ArticleInputs(spark, root, bits=bits)
    for build in (lambda i: i.lines, lambda i: i.metadata(), lambda i: i.articles(keep_raw=True)):
        got, want = spark_rows(build(blocked)), spark_rows(build(whole))
        assert got == want, diff(got, want)


def test_a_file_of_many_blocks(spark):
    # A made-up export of 20,000 equal articles of seven lines, with gaps between paragraph numbers.
    lines = ["Titel", "Blatt", "3. März 2021", "Copyright", "Section: A", "Body", "Text.", "End of Document"]
    text = "element_at(array(" + ", ".join(f"'{x}'" for x in lines) + "), cast(id % 8 + 1 as int)) as text"
    raw = spark.range(160_000).selectExpr("'bulk.DOCX' as file_name", "id * 5 as para_no", "'paragraph' as content_type",
                                          "'Normal' as style_name", text)
    found = ja.ArticleInputs(spark, raw=raw).articles()
    row = found.selectExpr("count(*)", "count(distinct art_no)", "min(art_no)", "max(art_no)", "count_if(text = 'Text.')").first()
    assert tuple(row) == (20_000, 20_000, 0, 19_999, 20_000)


def test_tasks_grow_with_the_table_and_bodies_are_grouped_once(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr(tables, "TASK_BYTES", 1 << 10)
    tasks = tables.sorting_tasks(spark, tables.table_path(root, "export_paragraphs"))
    plan = ja.ArticleInputs(spark, root).articles()._jdf.queryExecution().executedPlan().toString()
    assert tasks > spark.sparkContext.defaultParallelism
    assert plan.count(f", {tasks}), REPARTITION_BY_NUM") == 2
    assert plan.count("ObjectHashAggregate(") == 2  # partial and final
