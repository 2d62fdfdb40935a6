"""Weights that give every panel wave the make-up of the first one.

Iterative proportional fitting runs on the number of respondents by combination of
levels, a table as small as the questionnaire's code lists, whatever the panel's size.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns whose levels are weighted: sex, political interest, reads a printed paper.
TRAITS = ("kpx_2280", "kp{wave}_010", "kp{wave}_4045a")
#: Weighted shares must come this close to their targets within so many passes over the traits.
TOLERANCE, PASSES = 1e-6, 20_000
#: More combinations of levels than this mean that a trait is not a list of codes.
MOST_CELLS = 100_000


def _level(column: str) -> Column:
    """The code of an answer; null and all negative codes are one level."""
    code = F.col(column).cast("double")
    return F.when(code >= 0, code).otherwise(-1.0)


def fit_weights(counts: np.ndarray, levels: np.ndarray, targets: list[dict[float, float]]) -> np.ndarray | None:
    """Weights of cells with ``counts`` respondents, so that every trait's shares meet its targets; None if none do.

    ``levels`` has a row per cell and a column per trait. Each weight is a product of one
    factor per trait.
    """
    traits = []
    for k, target in enumerate(targets):
        names, place = np.unique(levels[:, k], return_inverse=True)
        wanted = np.array([target.get(name, 0.0) for name in names])
        if not wanted.sum():
            return None
        traits.append((place, wanted / wanted.sum() * counts.sum()))
    weights = np.ones(len(counts))
    for _ in range(PASSES):
        for place, wanted in traits:
            have = np.bincount(place, weights * counts)
            if ((have == 0) & (wanted > 0)).any():
                return None
            weights = weights * (wanted / np.where(have > 0, have, 1))[place]
        gap = max(np.abs(np.bincount(place, weights * counts) - wanted).max() for place, wanted in traits)
        if gap <= TOLERANCE * counts.sum():
            return weights
    return None


def panel_weights(waves: Mapping[int, DataFrame], traits: tuple[str, ...] = TRAITS) -> DataFrame:
    """One weight per respondent and wave; weighted, every wave has the first one's shares of each level.

    Levels that a wave lacks are left out of its targets. The weights of a wave are null if
    no weights meet all targets.
    """
    names = [f"__level{k}" for k in range(len(traits))]
    people = reduce(DataFrame.unionByName, [
        wave.select(F.lit(number).alias("wave"), "lfdn",
                    *[_level(trait.format(wave=number)).alias(name) for trait, name in zip(traits, names)])
        for number, wave in sorted(waves.items())])
    cells = people.groupBy("wave", *names).agg(F.count("*").alias("n")).limit(MOST_CELLS + 1).toPandas()
    if len(cells) > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} combinations of {traits}: not code lists")
    first = cells[cells["wave"] == min(waves)]
    targets = [first.groupby(name)["n"].sum().to_dict() for name in names]
    cells["weight"] = None
    for _, own in cells.groupby("wave"):
        found = fit_weights(own["n"].to_numpy(float), own[names].to_numpy(float), targets)
        if found is not None:
            cells.loc[own.index, "weight"] = found
    rows = [(int(c.wave), *map(float, c[2:-1]), None if c.weight is None else float(c.weight))
            for c in cells[["wave", *names, "weight"]].itertuples()]
    kinds = ", ".join(f"{name} double" for name in names)
    weights = people.sparkSession.createDataFrame(rows, f"wave int, {kinds}, weight double")
    return people.join(F.broadcast(weights), ["wave", *names]).select("wave", "lfdn", "weight")
