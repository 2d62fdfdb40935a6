"""Panel and codebook jobs: each takes a SparkSession and the folder of landed tables.

The waves are ``panel_wave16`` to ``panel_wave20``; the wave number comes from
the table name. The codebook comes from ``survey_variables`` and
``survey_value_labels``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from presspanel.plans import codebook as C
from presspanel.plans import panel as P
from presspanel.plans import weights as W
from presspanel.session import job_dir
from presspanel.sources import store
from presspanel.sources.tables import (SURVEY_VALUE_LABELS, SURVEY_VARIABLES, WAVES, read_table,
                                       wave_table)


def read_waves(spark: SparkSession, root: str) -> dict[int, DataFrame]:
    """The five wave tables by wave number, read lazily."""
    return {w: read_table(spark, root, wave_table(w)) for w in WAVES}


def _codebook(spark: SparkSession, root: str, land: bool = True) -> tuple[DataFrame, DataFrame]:
    """The codebook's variables and value-labels tables.

    With ``land`` both are written and the stored tables returned: the
    codebook is read by several branches of each job, and reading the stored
    rows cuts the lineage back to the survey tables.
    """
    variables = read_table(spark, root, SURVEY_VARIABLES)
    labels = read_table(spark, root, SURVEY_VALUE_LABELS)
    cb_vars = C.codebook_variables(variables, labels)
    cb_labels = C.codebook_value_labels(variables, labels)
    if not land:
        return cb_vars, cb_labels
    base = job_dir(spark, "codebook")
    return (store.land(cb_vars, f"{base}/variables"), store.land(cb_labels, f"{base}/value_labels"))


def _repaired(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The repaired value labels and variables (with the attached formats), as plans over the survey tables."""
    return C.repaired_codebook(spark, *_codebook(spark, root, land=False))


def _landed_repair(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the repaired value labels and variables and return the stored tables."""
    labels, variables = _repaired(spark, root)
    base = job_dir(spark, "repaired_codebook")
    return (store.land(labels, f"{base}/value_labels"),
            store.land(variables, f"{base}/variables"))


def _long(spark: SparkSession, root: str) -> DataFrame:
    waves = read_waves(spark, root)
    return P.panel_to_long(P.join_waves(waves), waves)


def land_panel_waves(spark: SparkSession, root: str) -> DataFrame:
    """Check each wave's layout and store it unchanged as a snapshot; return the check.

    Column names and types are checked before anything is written.
    """
    waves = read_waves(spark, root)
    P.check_wave_layouts(waves)
    base = job_dir(spark, "waves")
    for w, df in waves.items():
        store.write_snapshot(df, f"{base}/{wave_table(w)}")
    landed = {w: store.read_latest(spark, f"{base}/{wave_table(w)}") for w in waves}
    return P.land_panel_waves(landed)


def field_periods(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fieldwork start and end dates per wave, read from the wave rows."""
    return P.field_periods(read_waves(spark, root))


def join_waves(spark: SparkSession, root: str) -> DataFrame:
    """Wide panel: the natural full join of the five waves on their shared columns."""
    return P.join_waves(read_waves(spark, root))


def join_waves_by_respondent(spark: SparkSession, root: str) -> DataFrame:
    """Wide panel: the full join of the five waves on the respondent id only."""
    return P.join_waves_by_respondent(read_waves(spark, root))


def panel_to_long(spark: SparkSession, root: str) -> DataFrame:
    """The wide panel (natural join of the waves) as one row per respondent and wave."""
    return _long(spark, root)


def panel_to_long_by_respondent(spark: SparkSession, root: str) -> DataFrame:
    """The long panel from the join on the respondent id only."""
    waves = read_waves(spark, root)
    return P.panel_to_long(P.join_waves_by_respondent(waves), waves)


def melt_items(spark: SparkSession, root: str) -> DataFrame:
    """Candidate scalometer answers as (politician, popularity) rows per respondent and wave."""
    waves = P.waves_with_items(read_waves(spark, root), P.SCALOMETER)
    return P.melt_items(P.panel_to_long(P.join_waves(waves), waves))


def mean_rating_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Mean valid scalometer rating of each candidate per wave."""
    return P.mean_rating_by_wave(read_waves(spark, root))


def response_lag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Long-panel rows per day between the wave's fieldwork start and the interview."""
    waves = read_waves(spark, root)
    timed = P.waves_with_items(waves, "datetime")
    long = P.panel_to_long(P.join_waves(timed), timed)
    return P.response_lag_counts(P.response_lags(long, P.field_start_per_wave(waves)))


def response_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Shares of the response-lag counts after dropping the last count row."""
    return P.response_lag_report(response_lag_counts(spark, root))


def response_lag_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Interviews per wave and day since the wave's fieldwork start."""
    waves = read_waves(spark, root)
    return P.response_lag_by_wave(waves, P.field_start_per_wave(waves))


def interviews_outside_field(spark: SparkSession, root: str) -> DataFrame:
    """Interviews dated before their row's fieldwork start or after its end."""
    return P.interviews_outside_field(read_waves(spark, root))


def panel_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: respondents, first-timers, those retained and those returning after a gap."""
    return P.panel_attrition(read_waves(spark, root))


def sex_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Respondents whose recorded sex differs between waves."""
    return P.sex_consistency(read_waves(spark, root))


def panel_missing_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per wave and answer column: null, missing-code, zero and valid answers."""
    return P.panel_missing_codes(read_waves(spark, root))


def rating_change(spark: SparkSession, root: str) -> DataFrame:
    """How the same respondents' candidate ratings change from one wave to the next."""
    return P.rating_change(read_waves(spark, root))


def panel_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights that give each wave's respondents the make-up of the first wave."""
    return W.panel_weights(read_waves(spark, root))


def answer_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Labelled frequency tables of all answers per wave."""
    labels, _ = C.repaired_codebook(spark, *_codebook(spark, root, land=False))
    return P.answer_frequencies(read_waves(spark, root), labels)


def harmonize_panel(spark: SparkSession, root: str) -> DataFrame:
    """Write the long panel, the repaired codebook and the long-column labels; return the panel.

    Type conflicts that remain after the repair are written as the table ``conflicts``
    and logged; they concern the codebook alone, so the answers are written all the same.
    """
    labels, variables = _landed_repair(spark, root)
    base = job_dir(spark, "panel")
    conflicts = store.land(C.type_conflicts(variables), f"{base}/conflicts")
    if not conflicts.isEmpty():
        logging.getLogger(__name__).warning("type conflicts remain after the repair, see %s/conflicts", base)
    store.write_snapshot(C.long_panel_labels(labels, variables), f"{base}/long_labels")
    long = _long(spark, root)
    store.write_snapshot(long, f"{base}/long")
    return store.read_latest(spark, f"{base}/long")


def codebook_variables(spark: SparkSession, root: str) -> DataFrame:
    """Write the codebook's variables table and return it."""
    return _codebook(spark, root)[0]


def codebook_value_labels(spark: SparkSession, root: str) -> DataFrame:
    """Write the codebook's value-labels table and return it."""
    return _codebook(spark, root)[1]


def type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Question stems whose type class or labelling differs across waves."""
    return C.type_conflicts(_codebook(spark, root, land=False)[0])


def distinct_label_sets(spark: SparkSession, root: str, contains: str = "4045",
                        exclude_waves: Sequence[int] = (17,)) -> DataFrame:
    """Distinct label sets, before repair, of the variables whose name contains a text, outside some waves."""
    return C.distinct_label_sets(*_codebook(spark, root, land=False), contains, exclude_waves)


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled wave-17 variables with the label sets of their wave-16 donors."""
    return C.attach_labels(spark, *_codebook(spark, root, land=False))


def replace_labels(spark: SparkSession, root: str) -> DataFrame:
    """Wave-17 scalometer variables with the label set of the wave-16 donor."""
    return C.replace_labels(spark, *_codebook(spark, root, land=False))


def repaired_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Write the repaired codebook and return its value labels."""
    return _landed_repair(spark, root)[0]


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of same-stem variables that label a shared code differently, after repair."""
    labels, variables = _repaired(spark, root)
    return C.label_conflicts(labels, variables)


def label_diff(spark: SparkSession, root: str) -> DataFrame:
    """For each conflicting pair, the valid codes whose labels differ, side by side."""
    labels, variables = _repaired(spark, root)
    return C.label_diff(C.label_conflicts(labels, variables), labels)


def align_labels(spark: SparkSession, root: str) -> DataFrame:
    """Both variables' labels of each conflicting pair on every code either labels."""
    labels, variables = _repaired(spark, root)
    return C.align_labels(C.label_conflicts(labels, variables), labels)


def mismatched_stems(spark: SparkSession, root: str) -> DataFrame:
    """The question stems involved in any label conflict."""
    labels, variables = _repaired(spark, root)
    return C.mismatched_stems(C.label_conflicts(labels, variables))


def question_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per mismatched stem, the distinct question texts of the variables containing it."""
    labels, variables = _repaired(spark, root)
    return C.question_texts(C.mismatched_stems(C.label_conflicts(labels, variables)), variables)


def label_variation(spark: SparkSession, root: str, contains: str = P.SCALOMETER) -> DataFrame:
    """Variables per wave and label scheme, for items whose name contains a text."""
    return C.label_variation(*_repaired(spark, root), contains)


def list_label_schemes(spark: SparkSession, root: str, contains: str = P.SCALOMETER) -> DataFrame:
    """The distinct label schemes of items whose name contains a text, code by code, valid codes only."""
    return C.list_label_schemes(*_repaired(spark, root), contains)


def long_panel_labels(spark: SparkSession, root: str) -> DataFrame:
    """Value labels of each long-panel column, the earliest wave's label winning."""
    labels, variables = _repaired(spark, root)
    return C.long_panel_labels(labels, variables)


def variable_name_parts(spark: SparkSession, root: str) -> DataFrame:
    """Wave, question stem and person suffix of each variable name."""
    return C.variable_name_parts(read_table(spark, root, SURVEY_VARIABLES))
