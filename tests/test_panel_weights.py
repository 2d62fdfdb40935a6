"""Panel weights: made-up answers with known weights, and the laws they must keep on whole waves."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from presspanel.jobs import panel as jp
from presspanel.plans.weights import TRAITS, fit_weights, panel_weights

COLUMNS = "lfdn long, kpx_2280 double, kp{0}_010 double, kp{0}_4045a double"


def waves(spark, first, second):
    return {n: spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], COLUMNS.format(n))
            for n, rows in ((16, first), (17, second))}


def weights(df) -> dict:
    return {(row.wave, row.lfdn): row.weight for row in df.collect()}


def test_one_trait_that_differs(spark):
    first = [(1.0, 2.0, 1.0)] * 5 + [(2.0, 2.0, 1.0)] * 5
    second = [(1.0, 2.0, 1.0)] * 8 + [(2.0, 2.0, 1.0)] * 2
    found = weights(panel_weights(waves(spark, first, second)))
    assert all(found[16, k] == pytest.approx(1) for k in range(10))
    assert [found[17, k] for k in range(10)] == pytest.approx([0.625] * 8 + [2.5] * 2)


def test_missing_codes_are_one_level_and_new_levels_weigh_nothing(spark):
    first = [(1.0, -99.0, 1.0), (2.0, None, 1.0), (1.0, 3.0, 1.0), (2.0, 3.0, 1.0)]
    second = [(1.0, -97.0, 1.0), (2.0, None, 1.0), (1.0, 4.0, 1.0)]
    found = weights(panel_weights(waves(spark, first, second)))
    assert [found[17, k] for k in range(3)] == pytest.approx([1.5, 1.5, 0])


def test_targets_that_exclude_each_other_give_null(spark):
    # All women read a paper here, and no man does; half of each cannot be met with a quarter of readers.
    first = [(1.0, 1.0, 1.0), (1.0, 1.0, 2.0), (2.0, 1.0, 2.0), (2.0, 1.0, 2.0)]
    second = [(1.0, 1.0, 1.0), (2.0, 1.0, 2.0)]
    found = weights(panel_weights(waves(spark, first, second)))
    assert found[17, 0] is None and found[17, 1] is None and found[16, 0] == pytest.approx(1)


def test_no_common_level():
    assert fit_weights(np.ones(2), np.array([[1.0], [2.0]]), [{3.0: 5}]) is None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_wave_gets_the_first_ones_make_up(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    found, tables = weights(jp.panel_weights(spark, root)), jp.read_waves(spark, root)
    levels = {}
    for wave, table in tables.items():
        for row in table.collect():
            codes = (row[t.format(wave=wave)] for t in TRAITS)
            levels[wave, row.lfdn] = tuple(c if c is not None and c >= 0 else -1 for c in codes)
    assert set(found) == set(levels)
    for wave in tables:
        people = [key for key in levels if key[0] == wave]
        if any(found[key] is None for key in people):
            assert all(found[key] is None for key in people)
            continue
        assert np.mean([found[key] for key in people]) == pytest.approx(1, abs=1e-4)
        for k in range(len(TRAITS)):
            share, first = defaultdict(float), Counter(own[k] for key, own in levels.items() if key[0] == 16)
            for key in people:
                share[levels[key][k]] += found[key] / len(people)
            common = sum(n for level, n in first.items() if level in share)
            assert all(value == pytest.approx(first[level] / common, abs=1e-4) for level, value in share.items())
