"""Label, search and coverage jobs on small tables with known results. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from presspanel.jobs import panel as jp
from presspanel.plans import panel as P
from presspanel.plans import political as L
from presspanel.plans import reports as R

VARIABLES = [
    ("16-w.dta", "kp16_650a", 1, "byte", "%8.0g", "Was halten Sie von A?", "s16"),
    ("16-w.dta", "kp16_4045a", 2, "byte", "%8.0g", "Zeitung A", "m16"),
    ("16-w.dta", "kp16_smartphone", 3, "byte", "%8.0g", "Telefon", "d16"),
    ("16-w.dta", "kp16_221a", 4, "byte", "%8.0g", "Partei A", "p16"),
    ("17-w.dta", "kp17_650a", 1, "byte", "%8.0g", "Was halten Sie von A", "s17"),
    ("17-w.dta", "kp17_4045a", 2, "double", "%10.0g", "Zeitung A", None),
    ("17-w.dta", "kp17_smartphone", 3, "double", "%10.0g", "Telefon", None),
    ("18-w.dta", "kp18_650a", 1, "byte", "%8.0g", "Was halten Sie von A?", "s18"),
    ("18-w.dta", "kp18_4045a", 2, "byte", "%8.0g", "Zeitung A", "m18"),
    ("18-w.dta", "kp18_221a", 3, "byte", "%8.0g", "Partei A", "p18"),
]
LABELS = [(f"{wave}-w.dta", f"{name}{wave}", code, label) for wave, name, pairs in (
    (16, "s", [(-99, "keine Angabe"), (1, "nichts"), (11, "viel")]), (17, "s", [(1, "gar nichts"), (5, "mittel")]),
    (18, "s", [(1, "Nichts"), (11, "viel")]), (16, "m", [(1, "ja"), (2, "nein")]), (18, "m", [(1, "ja"), (2, "nein")]),
    (16, "d", [(1, "vorhanden")]), (16, "p", [(1, "gut")]), (18, "p", [(1, "gut")])) for code, label in pairs]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("codebook"))
    spark.createDataFrame(VARIABLES, "source_file string, name string, col_ord int, storage_type string, "
                          "display_format string, var_label string, label_set string").write.parquet(
        os.path.join(folder, "survey_variables.parquet"))
    spark.createDataFrame(LABELS, "source_file string, label_set string, code int, label string").write.parquet(
        os.path.join(folder, "survey_value_labels.parquet"))
    return folder


def rows(df) -> set:
    return {tuple(tuple(map(tuple, v)) if isinstance(v, list) and v and isinstance(v[0], tuple) else tuple(v)
                  if isinstance(v, list) else v for v in row) for row in df.collect()}


def test_distinct_label_sets(spark, root):
    assert rows(jp.distinct_label_sets(spark, root)) == {(((1, "ja"), (2, "nein")), 2)}
    assert rows(jp.distinct_label_sets(spark, root, "650", [16])) == {
        (((1, "gar nichts"), (5, "mittel")), 1), (((1, "Nichts"), (11, "viel")), 1)}
    assert rows(jp.distinct_label_sets(spark, root, "17_", [])) == {((), 2), (((1, "gar nichts"), (5, "mittel")), 1)}


def test_repair_rules(spark, root):
    assert rows(jp.attach_labels(spark, root)) == {
        ("kp17_4045a", "Zeitung A", "%31.0g", ((1, "ja"), (2, "nein"))),
        ("kp17_smartphone", "Telefon", "%31.0g", ((1, "vorhanden"),))}
    assert rows(jp.replace_labels(spark, root)) == {
        ("kp17_650a", ((-99, "keine Angabe"), (1, "nichts"), (11, "viel")))}


def test_conflicts_after_repair(spark, root):
    assert rows(jp.label_conflicts(spark, root)) == {("kp16_650a", "kp18_650a", (1,))}
    assert rows(jp.question_texts(spark, root)) == {("650a", ("Was halten Sie von A", "Was halten Sie von A?"), 3)}


def test_label_schemes_of_any_item(spark, root):
    assert rows(jp.label_variation(spark, root)) == {("16", 1, 1), ("17", 1, 1), ("18", 2, 1)}
    assert rows(jp.list_label_schemes(spark, root)) == {(1, 1, "nichts"), (1, 11, "viel"), (2, 1, "Nichts"), (2, 11, "viel")}
    assert rows(jp.label_variation(spark, root, "221")) == {("16", 1, 1), ("18", 1, 1)}
    assert rows(jp.list_label_schemes(spark, root, "221")) == {(1, 1, "gut")}


def test_read_only_label_jobs_write_nothing(spark, root, monkeypatch):
    monkeypatch.setattr(jp.store, "land", None)
    for job in (jp.type_conflicts, jp.label_conflicts, jp.label_diff, jp.label_variation, jp.question_texts):
        assert job(spark, root).columns


def wave(spark, number, people):
    return spark.createDataFrame([("W", "2021-05-06", "2021-05-19", 1, k, k, "2021-05-06 10:00:00", answer, 1.0)
                                  for k, answer in people],
                                 "study string, field_start string, field_end string, sample int, lfdn long, "
                                 f"lfdn{number} long, kp{number}_datetime string, kp{number}_650a double, kpx_2280 double")


def test_repeated_respondents_are_counted_and_not_joined(spark):
    waves = {16: wave(spark, 16, [(1, 2.0), (1, 3.0), (2, 4.0)]), 17: wave(spark, 17, [(1, 5.0)])}
    assert rows(P.land_panel_waves(waves)) == {(16, 3, 1, 1), (17, 1, 1, 0)}
    for join in (P.join_waves, P.join_waves_by_respondent):
        with pytest.raises(Exception, match="wave 16 has more than one row for a respondent"):
            join(waves).collect()


def test_search_finds_phrases_at_the_end_only(spark):
    end = "Treffen am Mittwoch, 21. Juli, 18.30 Uhr"
    articles = spark.createDataFrame([("a", 1, end), ("a", 2, end + "\n"), ("a", 3, end + ", Rathaus"), ("a", 4, None),
                                      ("a", 5, "Zeile\n" + end), ("a", 6, end.lower())], "file_name string, art_no long, text string")
    articles = articles.selectExpr("*", "'Blatt' AS publication", "DATE'2021-07-20' AS date", "'T' AS title")
    assert {row.art_no for row in R.search_articles(articles).collect()} == {1, 5}
    assert {row.art_no for row in R.search_articles(articles, "Uhr.+haus").collect()} == {3}


def test_tone_by_outlet_and_wave(spark):
    day = dt.date
    scored = spark.createDataFrame([("Blatt", day(2021, 5, 6), 0.5), ("Blatt", day(2021, 7, 6), -0.1), ("Blatt", day(2021, 7, 7), 0.9),
                                    ("Kurier", day(2021, 6, 1), None), (None, None, 0.2)],
                                   "publication string, date date, sentiment double")
    ideology = spark.createDataFrame([("Blatt", 2), ("Fremd", 5)], "publication string, position int")
    found = {row.publication: row for row in L.outlet_sentiment(scored, ideology).collect()}
    assert set(found) == {"Blatt", "Kurier", None} and found["Blatt"].position == 2 and found["Kurier"].position is None
    assert (found["Blatt"].n_articles, found["Blatt"].n_scored) == (3, 3) and found["Blatt"].sentiment == pytest.approx(1.3 / 3)
    assert (found["Kurier"].n_articles, found["Kurier"].n_scored, found["Kurier"].sentiment) == (1, 0, None)
    starts = spark.createDataFrame([(16, day(2021, 5, 6)), (17, day(2021, 7, 7)), (19, day(2021, 9, 1))], "wave int, start date")
    periods = {(row.wave, row.publication): row for row in L.coverage_by_wave(scored, starts).collect()}
    assert set(periods) == {(17, "Blatt"), (17, "Kurier")}
    assert periods[17, "Blatt"].n_articles == 2 and periods[17, "Blatt"].sentiment == pytest.approx(0.2)
