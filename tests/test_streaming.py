"""The streaming article ingest ends with the same table as the batch parse."""

from __future__ import annotations

import glob
import hashlib
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from compare import spark_rows
from presspanel.jobs import articles as ja
from presspanel.plans import articles as A
from presspanel.streaming.ingest import paragraph_stream, start_ingest
from test_articles_golden import FILE_A, FILE_B, FILE_C, _rows

SCHEMA = "file_name string, para_no long, content_type string, style_name string, text string"
ARROW_SCHEMA = pa.schema([("file_name", pa.string()), ("para_no", pa.int64()), ("content_type", pa.string()),
                          ("style_name", pa.string()), ("text", pa.string())])


def test_stream_in_pieces_with_restart(spark, scratch):
    rows = _rows("a.DOCX", FILE_A) + _rows("b.DOCX", FILE_B) + _rows("c.DOCX", FILE_C)
    random.Random(7).shuffle(rows)
    pieces = [rows[i::4] for i in range(4)]
    pieces[3] = pieces[3] + pieces[0][:5]  # rows repeated in a later batch
    source = os.path.join(scratch, "incoming")
    state = os.path.join(scratch, "state")
    os.makedirs(source)

    def land(i):
        names = ["file_name", "para_no", "content_type", "style_name", "text"]
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in pieces[i]], schema=ARROW_SCHEMA)
        pq.write_table(table, os.path.join(source, f"part{i}.parquet"))

    schema = spark.createDataFrame([], SCHEMA).schema
    land(0)
    land(1)
    query, job = start_ingest(spark, paragraph_stream(spark, source, schema, "*"), state)
    query.awaitTermination()
    # Stop, more files arrive, restart from the saved progress.
    land(2)
    land(3)
    query, job = start_ingest(spark, paragraph_stream(spark, source, schema, "*"), state)
    query.awaitTermination()
    got = spark_rows(job.current_articles())
    whole = spark.createDataFrame(rows, SCHEMA)
    want = spark_rows(ja.ArticleInputs(spark, raw=whole).articles())
    assert got == want
    assert len(got) == A.parse_articles(ja.ArticleInputs(spark, raw=whole).lines).count()


def test_paragraph_log_reads_only_touched_buckets(spark, scratch):
    from presspanel.streaming.ingest import ArticleIngest

    rows = _rows("a.DOCX", FILE_A) + _rows("b.DOCX", FILE_B)
    batch = spark.createDataFrame(rows, SCHEMA)
    job = ArticleIngest(spark, os.path.join(scratch, "state"), batch.schema)
    job.upsert(batch, 0)
    log = job._paragraph_log([3])
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_bucket" in plan and "log_bucket" in plan.split("PartitionFilters")[1]
    buckets = {r.b for r in spark.createDataFrame([("a.DOCX",), ("b.DOCX",)], "f string")
               .selectExpr("pmod(xxhash64(f), 64) AS b").collect()}
    everything = job._paragraph_log(sorted(buckets))
    assert everything.count() == len(rows)


def test_rewritten_table_is_read_anew(spark, data_dir, scratch):
    import shutil

    from pyarrow.parquet import read_table, write_table

    from presspanel.jobs import articles as ja

    paragraphs = read_table(os.path.join(data_dir, "sf0.001", "export_paragraphs.parquet"))
    path = os.path.join(scratch, "export_paragraphs.parquet")
    write_table(paragraphs.slice(0, paragraphs.num_rows // 2), path)
    before = ja.incremental_article_ingest(spark, scratch).count()
    assert ja.incremental_article_ingest(spark, scratch).count() == before
    shutil.copyfile(os.path.join(data_dir, "sf0.001", "export_paragraphs.parquet"), path)
    found = ja.incremental_article_ingest(spark, scratch).select("file_name", "art_no", "text").collect()
    assert len(found) != before
    assert sorted(found, key=str) == sorted(ja.parse_articles(spark, scratch).select("file_name", "art_no", "text").collect(), key=str)


def test_waiting_part_files_are_parsed_together(spark, scratch):
    from presspanel.session import shared_dir

    rows = _rows("a.DOCX", FILE_A) + _rows("b.DOCX", FILE_B)
    folder = os.path.join(scratch, "export_paragraphs.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(folder)
    found = spark_rows(ja.incremental_article_ingest(spark, scratch))
    assert found == spark_rows(ja.parse_articles(spark, scratch))
    key = hashlib.sha256(folder.encode()).hexdigest()[:16]
    assert len(glob.glob(f"{shared_dir(spark)}/presspanel/ingest/{key}/*/articles/batch=*")) == 1
