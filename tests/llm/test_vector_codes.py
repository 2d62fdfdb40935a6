"""Vector codes against plain integer arithmetic. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from presspanel.llm import vector_codes as V


def plain_codes(vectors: list[list[float]]) -> tuple[list, list]:
    """Codebooks and (code, error) of each vector, one part at a time; the first rows start the codebooks."""
    whole = [[math.floor(V.SCALE * x) for x in vector] for vector in vectors]
    width, books, codes, errors = len(whole[0]) // V.PARTS, [], [""] * len(whole), [0] * len(whole)
    for part in range(V.PARTS):
        points = [v[part * width:(part + 1) * width] for v in whole]
        book = points[:V.ENTRIES]

        def nearest(point, book):
            return min((sum((x - y) ** 2 for x, y in zip(point, entry)), k) for k, entry in enumerate(book))

        for _ in range(V.ROUNDS):
            members = [[] for _ in book]
            for point in points:
                members[nearest(point, book)[1]].append(point)
            book = [[sum(column) // len(own) for column in zip(*own)] if own else entry for own, entry in zip(members, book)]
        for k, point in enumerate(points):
            distance, entry = nearest(point, book)
            codes[k] += f"{entry:02x}"
            errors[k] += distance
        books.append(book)
    return books, list(zip(codes, errors))


@pytest.mark.parametrize("count, width, digits", [(600, 3, 3), (300, 2, 1), (9, 1, 2)])
def test_codes_equal_plain_arithmetic(spark, monkeypatch, count, width, digits):
    monkeypatch.setattr(V, "BLOCK_ROWS", 8)  # small boxes, so that many have only one entry in reach
    rng = random.Random(count)
    vectors = [[round(rng.gauss(k % 3, 0.4), digits) for _ in range(V.PARTS * width)] for k in range(count)]  # few digits: ties
    odd = [(None, None), (-5, None), (-4, [None] * V.PARTS * width), (-3, [float("nan")] * V.PARTS * width),
           (-2, [float("inf")] + [0.0] * (V.PARTS * width - 1))]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>").repartition(3)
    table = table.withColumn("code", F.lit("other"))
    books, expected = plain_codes(vectors)
    learned = V.learn_codebooks(table)
    assert learned.tolist() == books
    found = V.with_codes(table, learned).collect()
    assert {row.vec_id: tuple(row.coded) for row in found if row.coded} == dict(enumerate(expected))
    assert len(found) == count + len(odd) and {row.code for row in found} == {"other"}


def test_no_vectors_and_wrong_lengths(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    learned = V.learn_codebooks(table)
    assert V.with_codes(table, learned).first().coded is None
    with pytest.raises(ValueError):
        V.learn_codebooks(spark.createDataFrame([(1, [0.5] * 9)], "vec_id long, embedding array<float>"))


def test_hilbert_neighbours_touch():
    grid = np.array([[x, y] for x in range(16) for y in range(16)])
    steps = np.abs(np.diff(grid[V.hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
