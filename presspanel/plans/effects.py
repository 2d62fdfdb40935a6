"""Whether the tone of political coverage before an interview moves candidate ratings.

A least-squares fit with a constant for every respondent and wave. The respondents'
constants drop out when each value is taken relative to the respondent's mean; what is left
are sums of products, a small matrix per candidate however many respondents there are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presspanel.plans.panel import SCALOMETER, answer_items, stem_of

#: Reads a printed paper: 1 yes, 2 no.
READS_PAPER = "kp{wave}_4045a"


def rated_interviews(waves: Mapping[int, DataFrame], coverage: DataFrame, contains: str = SCALOMETER) -> DataFrame:
    """Valid ratings of candidates with the tone before the interview and whether the respondent reads a paper."""
    parts = []
    for wave, table in sorted(waves.items()):
        items = [c for c in answer_items(table, wave) if contains in c]
        if items:
            ratings = F.array(*[F.struct(F.lit("v" + stem_of(c, wave)).alias("politician"),
                                         F.col(c).cast("double").alias("rating")) for c in items])
            reads = F.col(READS_PAPER.format(wave=wave))
            parts.append(table.where(reads.isin(1, 2)).select(
                F.lit(wave).alias("wave"), "lfdn", (reads == 1).alias("reads_paper"), F.inline(ratings)))
    toned = coverage.where(F.col("tone").isNotNull()).select("wave", "lfdn", "tone")
    return reduce(DataFrame.unionByName, parts).where(F.col("rating") > 0).join(toned, ["wave", "lfdn"])


def fit_effect(n: int, people: int, tones: float, products: np.ndarray) -> tuple[float | None, float | None]:
    """Effect of tone and its standard error, None where the observations do not determine them.

    ``products`` holds the sums of products of rating, tone and one column per wave, each
    relative to the respondent's mean; ``tones`` is the sum of squared tones as they are.
    """
    own, shared, between = products[:2, :2], products[:2, 2:], products[2:, 2:]
    # Waves are linked by the respondents they share. The least positive eigenvalue of so few waves is above 0.01.
    values, vectors = np.linalg.eigh(between)
    kept = values > 0.01
    along = shared @ vectors[:, kept]
    left = own - (along / values[kept]) @ along.T
    if own[1, 1] <= 1e-24 * tones or left[1, 1] <= 1e-12 * own[1, 1]:
        return None, None
    effect = left[0, 1] / left[1, 1]
    freedom = n - people - int(kept.sum()) - 1
    if freedom <= 0:
        return float(effect), None
    rest = max(left[0, 0] - effect * left[0, 1], 0.0)
    return float(effect), float(np.sqrt(rest / freedom / left[1, 1]))


def coverage_effect(waves: Mapping[int, DataFrame], coverage: DataFrame, contains: str = SCALOMETER) -> DataFrame:
    """Per candidate item, for readers of printed papers and others: how far tone moves the rating of a respondent.

    ``effect`` is the coefficient of tone in a least-squares fit with a constant for each
    respondent and each wave, ``std_error`` its ordinary standard error. Both are null if
    the ``n`` observations do not determine them.
    """
    names, group = ["rating", "tone", *[f"w{wave}" for wave in sorted(waves)]], ["politician", "reads_paper"]
    seen = rated_interviews(waves, coverage, contains).select(
        *group, "lfdn", "rating", "tone", *[(F.col("wave") == wave).cast("double").alias(f"w{wave}") for wave in sorted(waves)])
    # A respondent has one observation per wave at most.
    people = seen.groupBy(*group, "lfdn").agg(
        F.collect_list(F.struct(*names)).alias("seen"), *[F.avg(name).alias(f"mean_{name}") for name in names])
    centred = people.select(*group, F.size("seen").alias("size"), F.inline("seen"), *[f"mean_{name}" for name in names]).select(
        *group, "size", F.col("tone").alias("raw"), *[(F.col(name) - F.col(f"mean_{name}")).alias(name) for name in names])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = centred.groupBy(*group).agg(
        F.count("*").alias("n"), F.round(F.sum(1 / F.col("size"))).cast("long").alias("people"),
        F.sum(F.col("raw") * F.col("raw")).alias("tones"),
        *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{i}_{j}") for i, j in pairs])
    rows = []
    for row in sums.collect():  # two rows per candidate
        products = np.zeros((len(names), len(names)))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"p{i}_{j}"]
        rows.append((row.politician, row.reads_paper, row.n, *fit_effect(row.n, row.people, row.tones, products)))
    return coverage.sparkSession.createDataFrame(
        rows, "politician string, reads_paper boolean, n long, effect double, std_error double")
