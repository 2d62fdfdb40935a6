"""Column expressions on small made-up values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from presspanel.functions import dates, numbers, text


def one(spark, col, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(col(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value,expected", [
    ("Mittwoch 3. März 2021", dt.date(2021, 3, 3)),
    ("Mittwoch, 3. Mär. 2021", dt.date(2021, 3, 3)),
    ("03.03.2021", dt.date(2021, 3, 3)),
    ("Freitag 1. JANUAR 2021 Spätausgabe", dt.date(2021, 1, 1)),
    ("Sonntag 31. Februar 2022", None),
    ("undatiert", None),
    ("3. März 21", None),
    (None, None),
])
def test_german_dates(spark, value, expected):
    assert one(spark, dates.parse_german_date, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("July 22, 2021", dt.date(2021, 7, 22)), ("3.3.2021", dt.date(2021, 3, 3)),
    ("July 22, 2021 extra", None), ("32.1.2021", None),
])
def test_load_dates(spark, value, expected):
    assert one(spark, dates.parse_load_date, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("BERLIN-BRANDENBURG FQT:FRÜH", "Berlin-Brandenburg"), ("POLITIK FQT:SPÄT", "Politik"),
    ("nord-ost regional", "Nord-Ost Regional"), ("politik fqt:spät", "Politik Fqt:spät"),
])
def test_section_names(spark, value, expected):
    assert one(spark, text.normalize_section, value) == expected


@pytest.mark.parametrize("n,total,expected", [(1, 8, 0.12), (3, 8, 0.38), (7, 8, 0.88), (1, 2, 0.5),
                                              (0, 5, 0.0), (1, 0, None), (109, 200, 0.54)])
def test_rounded_share_ties_to_even(spark, n, total, expected):
    df = spark.createDataFrame([(n, total)], "n long, t long")
    assert df.select(numbers.rounded_share("n", "t", 2).alias("p")).first().p == expected


def test_urls_and_sentences(spark):
    assert one(spark, text.strip_urls, "Mehr (https://x.example/a) online.") == "Mehr () online."
    assert one(spark, text.strip_urls, "Quelle: https://x.example/1") == "Quelle: https://x.example/1"
    assert one(spark, lambda c: text.strip_urls(c, at_end=True), "Quelle: https://x.example/1") == "Quelle: "
    assert one(spark, text.has_url, "siehe http://Example") is True
    assert one(spark, text.has_url, "siehe HTTP://x") is False
    sents = one(spark, text.split_sentences, "Dr. Muster kam.\tEr ging! „Ja“ sagte er. am 21. Juli")
    assert sents == ["Dr.", "Muster kam.", "Er ging!", "„Ja“ sagte er. am 21.", "Juli"]


def test_blank_and_keys(spark):
    assert one(spark, text.has_visible_text, " \t ") is False
    assert one(spark, text.clean_key, "Load-Date") == "load_date"
    assert one(spark, text.squish, "  Streit:  neue\tRunde ") == "Streit: neue Runde"


def test_text_fingerprint_groups_like_the_text(spark):
    values = ["Körper", "Körper", "Korper", "", None, None, " Körper", "Körper "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    by_text = sorted(r.n for r in df.groupBy("v").count().withColumnRenamed("count", "n").collect())
    by_print = sorted(r.n for r in df.groupBy(text.text_fingerprint("v").alias("k")).count()
                      .withColumnRenamed("count", "n").collect())
    assert by_print == by_text
    assert one(spark, text.text_fingerprint, None) is None
    assert one(spark, text.text_fingerprint, "").len == 0
