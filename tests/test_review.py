"""The review file round trip, validation and the snapshot store."""

from __future__ import annotations

import os

import pytest

from presspanel.sources import review, store


def test_review_file_round_trip(spark, scratch):
    # Made-up section names with quotes, commas, a line break and an empty text.
    rows = [("Die Welt", 'Politik "Inland"', None, "B", 3, 5, None),
            ("taz, die tageszeitung", "Kultur\nund mehr", "", None, 2, 2, None),
            ("NA-Blatt", None, None, None, 1, 1, None)]
    df = spark.createDataFrame(rows, review.REVIEW_SCHEMA)
    path = review.write_review_table(df, os.path.join(scratch, "review"))
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "publication,section,subsection,page_section_prefix,subsec_n,sec_n,pol"
    back = sorted(review.read_review_table(spark, path).collect(), key=str)
    assert back == sorted(df.collect(), key=str)


def test_review_validation(spark):
    rows = [("A", "S", None, None, 3, 3, 1), ("A", "T", None, None, -1, 3, 0),
            ("B", "S", None, None, 2, 2, 7), ("B", "S", None, None, 2, 2, None)]
    ok, bad = review.validate_review(spark.createDataFrame(rows, review.REVIEW_SCHEMA))
    assert ok.count() == 2 and bad.count() == 2
    with pytest.raises(ValueError):
        review.validate_review(spark.createDataFrame([("A",)], "publication string"))


def test_snapshots_replace(spark, scratch):
    path = os.path.join(scratch, "t")
    store.write_snapshot(spark.range(3), path)
    store.write_snapshot(spark.range(5), path)
    assert store.read_latest(spark, path).count() == 5
