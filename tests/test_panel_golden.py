"""Hand-worked two-wave panel and codebook examples."""

from __future__ import annotations

import datetime as dt

import pytest

from presspanel.plans import codebook as C
from presspanel.plans import panel as P

WAVE_SCHEMA = ("study string, field_start string, field_end string, sample int, lfdn long, "
               "lfdn{w} long, kp{w}_datetime string, kp{w}_650a double, kp{w}_650b double, "
               "kp{w}_4045a double, kpx_2280 double")


@pytest.fixture(scope="module")
def waves(spark):
    # Made-up survey answers for the test.
    w16 = [("W16", "2021-05-06", "2021-05-19", 1, 1, 11, "2021-05-06 10:00:00", 8.0, -99.0, 1.0, 1.0),
           ("W16", "2021-05-06", "2021-05-19", 1, 2, 12, "2021-05-07 09:00:00", 4.0, 2.0, 2.0, 2.0)]
    w17 = [("W17", "2021-07-07", "2021-07-20", 1, 2, 21, "2021-07-07 12:00:00", 6.0, -71.0, 1.0, 2.0),
           ("W17", "2021-07-07", "2021-07-20", 1, 3, 22, "2021-07-07 23:59:59", 11.0, 0.0, 2.0, 1.0)]
    return {16: spark.createDataFrame(w16, WAVE_SCHEMA.format(w=16)),
            17: spark.createDataFrame(w17, WAVE_SCHEMA.format(w=17))}


def test_join_and_long_form(waves):
    wide = P.join_waves(waves)
    assert wide.count() == 3
    long = P.panel_to_long(wide, waves)
    rows = {(r.vlfdn, r.vwave): r for r in long.collect()}
    assert len(rows) == 6
    assert rows[(1, "17")].v650a is None and rows[(3, "16")].vdatetime is None
    assert rows[(2, "17")].v650b == -71.0


def test_mean_rating_and_lags(waves):
    means = {(r.politician, r.vwave): r.popularity for r in P.mean_rating_by_wave(waves).collect()}
    assert means == {("v650a", 16): 6.0, ("v650a", 17): 8.5, ("v650b", 16): 2.0}
    long = P.panel_to_long(P.join_waves(waves), waves)
    counts = P.response_lag_counts(P.response_lags(long, P.field_start_per_wave(waves)))
    assert {r.response_time: r.n for r in counts.collect()} == {0: 3, 1: 1, None: 2}
    report = {r.response_time: r.p for r in P.response_lag_report(counts).collect()}
    assert report == {0: 0.75, 1: 0.25}


def test_attrition_and_outside_field(waves):
    att = {r.wave: (r.n_respondents, r.n_new, r.n_retained, r.n_returning)
           for r in P.panel_attrition(waves).collect()}
    assert att == {16: (2, 2, 0, 0), 17: (2, 1, 1, 0)}
    assert P.interviews_outside_field(waves).count() == 0


def test_codebook_audits(spark):
    # Made-up codebook rows for the test.
    variables = spark.createDataFrame([
        ("16-w.dta", "kp16_650a", 1, "byte", "%8.0g", "Skalometer A", "s16a"),
        ("16-w.dta", "kp16_650b", 2, "byte", "%8.0g", "Skalometer B", "s16b"),
        ("16-w.dta", "kp16_4045a", 3, "byte", "%8.0g", "Nutzung", "m16"),
        ("17-w.dta", "kp17_650a", 1, "byte", "%8.0g", "Skalometer A", "s17a"),
        ("17-w.dta", "kp17_650b", 2, "byte", "%8.0g", "Skalometer B", "s17b"),
        ("17-w.dta", "kp17_4045a", 3, "double", "%10.0g", "Nutzung", None),
    ], "source_file string, name string, col_ord int, storage_type string, display_format string, "
       "var_label string, label_set string")
    pm5 = [(-99, "keine Angabe"), (1, "-5"), (11, "+5")]
    labels = spark.createDataFrame(
        [("16-w.dta", "s16a", c, l) for c, l in pm5] + [("16-w.dta", "s16b", c, l) for c, l in pm5]
        + [("16-w.dta", "m16", 1, "ja"), ("16-w.dta", "m16", 2, "nein")]
        + [("17-w.dta", "s17a", c, l) for c, l in [(-99, "keine Angabe"), (1, "sehr negativ"), (11, "+5")]]
        + [("17-w.dta", "s17b", c, l) for c, l in [(-99, "k. A."), (1, "-5"), (11, "+5")]],
        "source_file string, label_set string, code int, label string")
    cb_vars = C.codebook_variables(variables, labels)
    cb_labels = C.codebook_value_labels(variables, labels)
    assert [r.stem for r in C.type_conflicts(cb_vars).collect()] == ["4045a"]
    conflicts = {(r.v1, r.v2): r.codes for r in C.label_conflicts(cb_labels, cb_vars).collect()}
    assert conflicts == {("kp16_650a", "kp17_650a"): [1], ("kp16_650b", "kp17_650b"): [-99]}
    diff = [(r.code, r.label1, r.label2) for r in C.label_diff(C.label_conflicts(cb_labels, cb_vars), cb_labels).collect()]
    assert diff == [(1, "-5", "sehr negativ")]
    stems = sorted(r.stem for r in C.mismatched_stems(C.label_conflicts(cb_labels, cb_vars)).collect())
    assert stems == ["650a", "650b"]
    before = {(r.wave, r.scheme): r.n for r in C.label_variation(cb_labels, cb_vars).collect()}
    assert before == {("16", 1): 2, ("17", 2): 1, ("17", 3): 1}
    rep_labels, rep_vars = C.repaired_codebook(spark, cb_vars, cb_labels)
    assert C.type_conflicts(rep_vars).count() == 0
    assert C.label_conflicts(rep_labels, rep_vars).count() == 0
    after = {(r.wave, r.scheme): r.n for r in C.label_variation(rep_labels, rep_vars).collect()}
    assert after == {("16", 1): 2, ("17", 1): 2}
    again, _ = C.repaired_codebook(spark, rep_vars, rep_labels)
    assert sorted(again.collect()) == sorted(rep_labels.collect())


def test_wave_layout_check_names_every_problem(spark):
    from presspanel.plans import panel as P
    good = spark.createDataFrame([], "study string, field_start string, field_end string, sample int, "
                                     "lfdn long, lfdn16 long, kp16_datetime string, kp16_010 double, kpx_2280 double")
    assert P.wave_layout_problems(good, 16) == []
    bad = spark.createDataFrame([], "study string, field_start string, sample int, lfdn string, "
                                    "lfdn16 long, kp16_datetime string, kp16_010 string")
    problems = P.wave_layout_problems(bad, 16)
    assert "missing column field_end" in problems
    assert any(p.startswith("lfdn is string") for p in problems)
    assert any(p.startswith("kp16_010 is string") for p in problems)
    with pytest.raises(ValueError, match="wave 16"):
        P.land_panel_waves({16: bad})
