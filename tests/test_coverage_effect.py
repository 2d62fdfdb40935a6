"""Effect of coverage on ratings and positions of outlets, on made-up answers and texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from presspanel.jobs import articles as ja
from presspanel.jobs import panel as jp
from presspanel.plans.effects import coverage_effect, rated_interviews
from presspanel.plans.positions import outlet_positions


def plain_fit(seen) -> tuple:
    """Least squares with one column per respondent and wave, for (lfdn, wave, tone, rating) rows."""
    people, waves = sorted({s[0] for s in seen}), sorted({s[1] for s in seen})
    design = np.array([[tone, *(lfdn == p for p in people), *(wave == w for w in waves)] for lfdn, wave, tone, _ in seen], float)
    rank, rating = np.linalg.matrix_rank(design, tol=1e-9), np.array([s[3] for s in seen], float)
    if np.linalg.matrix_rank(design[:, 1:], tol=1e-9) == rank:
        return None, None
    solved = np.linalg.pinv(design, rcond=1e-12)
    effect, freedom = solved[0] @ rating, len(seen) - rank
    rest = rating - design @ (solved @ rating)
    return effect, float(np.sqrt(rest @ rest / freedom * (solved[0] @ solved[0]))) if freedom else None


def same(got, want) -> bool:
    return all((a is None) == (b is None) and (a is None or a == pytest.approx(b, rel=1e-6, abs=1e-6)) for a, b in zip(got, want))


def panel(spark, rows):
    """Waves and coverage from (wave, lfdn, rating, reads, tone)."""
    waves = {w: spark.createDataFrame([(r[1], r[2], r[3]) for r in rows if r[0] == w],
                                      f"lfdn long, kp{w}_650a double, kp{w}_4045a double") for w in (16, 17, 18)}
    return waves, spark.createDataFrame([(r[0], r[1], r[4]) for r in rows], "wave int, lfdn long, tone double")


def test_equals_a_fit_with_a_column_per_respondent(spark):
    draw = random.Random(5)
    rows = [(wave, lfdn, float(draw.choice([-99, 0, 1, 4, 7, 11])), draw.choice([1.0, 2.0, -99.0, None]),
             draw.choice([None, draw.uniform(-0.1, 0.1)])) for lfdn in range(60) for wave in (16, 17, 18)]
    seen = defaultdict(list)
    for wave, lfdn, rating, reads, tone in rows:
        if rating > 0 and tone is not None and reads in (1.0, 2.0):
            seen[reads == 1].append((lfdn, wave, tone, rating))
    found = {row.reads_paper: row for row in coverage_effect(*panel(spark, rows)).collect()}
    assert set(found) == set(seen) == {True, False}
    for reads, row in found.items():
        assert row.politician == "v650a" and row.n == len(seen[reads])
        assert same((row.effect, row.std_error), plain_fit(seen[reads]))


def test_effects_that_are_not_determined(spark):
    # Readers have one tone per wave; the others are two respondents whose four answers fit exactly.
    rows = [(w, p, 3.0 + w % p, 1.0, w / 100) for w in (16, 17) for p in (2, 3, 4)]
    rows += [(16, 8, 1.0, 2.0, 0.1), (17, 8, 5.0, 2.0, 0.3), (16, 9, 2.0, 2.0, 0.2), (17, 9, 2.0, 2.0, 0.2)]
    found = {row.reads_paper: row for row in coverage_effect(*panel(spark, rows)).collect()}
    assert (found[True].n, found[True].effect, found[True].std_error) == (6, None, None)
    assert found[False].effect == pytest.approx(20) and found[False].std_error is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    seen = defaultdict(list)
    for r in rated_interviews(jp.read_waves(spark, root), ja.interview_coverage(spark, root)).collect():
        seen[r.politician, r.reads_paper].append((r.lfdn, r.wave, r.tone, r.rating))
    found = ja.coverage_effect(spark, root).collect()
    assert {(r.politician, r.reads_paper): r.n for r in found} == {key: len(rows) for key, rows in seen.items()}
    for row in found:
        assert same((row.effect, row.std_error), plain_fit(seen[row.politician, row.reads_paper]))


def test_positions_follow_shares_not_amounts(spark):
    texts = [("left", "Lohn Lohn Markt neu"), ("right", "Markt markt Markt Steuer " * 50), ("local", "Lohn Markt Kirmes"),
             ("silent", "123"), ("far", "Kirmesplatz"), (None, "Lohn")]
    ideology = spark.createDataFrame([("left", 1), ("right", 5), ("local", None), ("silent", 3)], "publication string, position int")
    found = {r.publication: r for r in outlet_positions(spark.createDataFrame(texts, "publication string, text string"), ideology).collect()}
    assert set(found) == {"left", "right", "local", "far"}
    # 'Markt' is a quarter of the left outlet's words and three quarters of the right one's.
    assert found["local"].estimate == pytest.approx((1 + 4) / 2) and (found["local"].n_words, found["local"].n_scored) == (3, 2)
    assert (found["far"].estimate, found["far"].n_scored, found["right"].n_words) == (None, 0, 200)
