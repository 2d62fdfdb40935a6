"""Passages that an outlet repeats: results equal those of a plain search through every run of words."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from presspanel.jobs import articles as ja
from presspanel.plans.passages import chain_links, repeated_passages, repeated_starts
from presspanel.session import shared_dir

SCHEMA = "file_name string, art_no long, title string, publication string, date date, text string"


def plain_search(rows, length, min_n) -> set:
    """Every run of words of every distinct article, longest first."""
    holders, seen = defaultdict(set), set()
    for number, (_, _, title, publication, date, text) in enumerate(rows):
        if text is None or (title, publication, date, text) in seen:
            continue
        seen.add((title, publication, date, text))
        words = [w.lower() for w in re.findall(r"\w+", text)]
        for start in range(len(words)):
            for end in range(start + length, len(words) + 1):
                holders[publication, tuple(words[start:end])].add(number)
    often = {run: len(found) for run, found in holders.items() if len(found) >= min_n}
    inner = {(publication, part) for (publication, run), n in often.items() for part in (run[1:], run[:-1])
             if often.get((publication, part)) == n}
    return {(publication, " ".join(run), len(run), n) for (publication, run), n in often.items()
            if (publication, run) not in inner}


def found(df) -> list:
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.mark.parametrize("seed, length, min_n, letters", [(1, 2, 2, 3), (2, 3, 3, 3), (3, 1, 4, 2), (4, 4, 2, 2)])
def test_equals_a_plain_search(spark, seed, length, min_n, letters):
    draw = random.Random(seed)
    rows = [(f"f{k}", k, f"t{k}", draw.choice(["A", "B", None]), None,
             " ".join(draw.choice("abcdef"[:letters]) for _ in range(draw.randrange(1, 24)))) for k in range(24)]
    rows += [("copy", *rows[0][1:]), ("none", 1, None, "A", None, None), ("blank", 1, None, "A", None, " .")]
    assert found(repeated_passages(spark.createDataFrame(rows, SCHEMA), length, min_n)) == sorted(
        plain_search(rows, length, min_n), key=repr)


def test_notice_inside_and_between_paragraphs(spark):
    notice = "Lesen Sie mehr dazu auf den Seiten der Region"
    rows = [("f", k, str(k), "A", None, f"Text{k} hier.\n{notice.replace('dazu', 'dazu,')}\nEnde{k}") for k in range(3)]
    rows += [("f", k, str(k), "B", None, notice) for k in range(3, 5)]
    assert found(repeated_passages(spark.createDataFrame(rows, SCHEMA), 8, 3)) == [("A", "hier " + notice.lower(), 10, 3)]


def test_no_articles(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = ja.repeated_passages(spark, root, min_n=3).collect()
    texts = {(r.title, r.publication, r.date, r.text) for r in ja.stored_articles(spark, root).collect() if r.text}
    lined = [(publication, " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " ") for _, publication, _, text in texts]
    assert got and len({(r.publication, r.passage) for r in got}) == len(got)
    for row in got:
        assert row.n_words == len(row.passage.split(" ")) >= 8
        assert row.n_articles == sum(p == row.publication and f" {row.passage} " in line for p, line in lined) >= 3


def test_a_notice_in_many_articles_is_looked_at_once(spark):
    notice = " ".join(f"wort{chr(97 + k)}" for k in range(20))
    rows = [("f", k, "t", "A", None, f"anfang{chr(97 + k)} {notice}") for k in range(12)]
    articles = spark.createDataFrame(rows, "file_name string, art_no long, title string, publication string, date date, text string")
    shared_dir(spark)
    starts = repeated_starts(articles, 8, 10, tasks=3).checkpoint()
    assert [r.weight for r in starts.collect()] == [12]
    assert [(r.word, r.last, r.n) for r in chain_links(starts).collect()] == [(1, 13, 12)]
