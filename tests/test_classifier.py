"""Prediction of political articles. All articles are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from presspanel.jobs import articles as ja
from presspanel.plans import classifier as K

POLITICS, SPORT = ["Wahl", "Kanzler", "Etat", "Partei"], ["Tor", "Spiel", "Liga", "Trainer"]
FILLER = ["heute", "gestern", "viele", "wenig", "immer", "Stadt", "Land", "Jahr"]
COLUMNS = ("file_name string, art_no long, title string, publication string, section string, subsection string, "
           "page_section_prefix string, text string")
REVIEW = "publication string, section string, subsection string, page_section_prefix string, pol int"


def made_up(spark, count=400):
    rng, rows = random.Random(3), []
    for k in range(count):
        political = k % 2
        text = " ".join(rng.choices(FILLER, k=20) + rng.choices(POLITICS if political else SPORT, k=4))
        rows.append(("a.DOCX", k, f"Titel {k}", "Blatt", f"{'Politik' if political else 'Sport'} {k % 20}", None, None, text))
    rows += [("b.DOCX", *row[1:]) for row in rows[:50]]  # copies
    rows += [("c.DOCX", 0, None, None, None, None, None, None), ("c.DOCX", 1, "Neu", "Blatt", "Lokales", None, None, "Kanzler Wahl Etat")]
    return spark.createDataFrame(rows, COLUMNS)


def reviewed(spark, classes=(0, 1)):
    rows = [("Blatt", f"{'Politik' if k % 2 else 'Sport'} {k}", None, None, k % 2) for k in range(20) if k % 2 in classes]
    return spark.createDataFrame([*rows, ("Blatt", "Lokales", None, None, None)], REVIEW)


def test_articles_and_sections_never_seen_are_told_apart(spark):
    articles = K.with_features(K.coded_articles(made_up(spark), reviewed(spark))).checkpoint()
    known = articles.where("coded is not null")
    for test in ("held_out", "new_section"):
        scored = K.with_probability(articles, K.fit_political(known.where(f"not {test}")))
        row = K.hit_rate(scored.where(test), test).first()
        assert row.n > 30 and row.share_right > 0.95 > row.share_commoner
    rows = {(row.file_name, row.art_no): row for row in scored.collect()}
    assert len(rows) == 452 and all(0 <= row.p_political <= 1 for row in rows.values())
    assert rows["c.DOCX", 0].coded is None and rows["c.DOCX", 1].coded is None and rows["c.DOCX", 1].p_political > 0.5
    assert all(rows["a.DOCX", k].held_out == rows["b.DOCX", k].held_out for k in range(50))


def test_one_class_or_none_to_learn_from(spark):
    articles = made_up(spark, 40)
    for classes, expected in (((1,), 1.0), ((0,), 0.0), ((), None)):
        found = K.with_features(K.coded_articles(articles, reviewed(spark, classes)))
        scored = K.with_probability(found, K.fit_political(found.where("coded is not null")))
        assert {row.p_political for row in scored.collect()} == {expected}


def test_job_beats_the_commoner_class(spark, data_dir):
    scored = ja.predict_political(spark, os.path.join(data_dir, "sf0.01"))
    test = K.hit_rate(scored.where("held_out"), "held-out").first()
    assert test.share_right > test.share_commoner
    copies = defaultdict(set)
    texts = ja.stored_articles(spark, os.path.join(data_dir, "sf0.01")).select("file_name", "art_no", "title", "text")
    for row in scored.where("coded is not null").join(texts, ["file_name", "art_no"]).collect():
        copies[row.title, row.text].add(row.held_out)
    assert all(len(held_out) == 1 for held_out in copies.values())
