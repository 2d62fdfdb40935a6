"""Blocked running totals equal plain windows, whatever the block size."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from presspanel.operators.ordinal import global_ordinal
from presspanel.operators.scan import running_total

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5000),
                                   st.integers(-3, 3)), min_size=1, max_size=60,
                         unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, bits=st.sampled_from([1, 3, 16]))
def test_running_total_matches_window(spark, rows, bits):
    df = spark.createDataFrame(rows, "g string, o long, x int")
    got = running_total(df, ["g"], "o", "x", "s", bits)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("g", "o", "x", F.coalesce(F.sum("x").over(w), F.lit(0)).alias("s"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_ordinal(spark):
    df = spark.createDataFrame([(n,) for n in ["b", "a", "ä", "B", "c"]], "k string").repartition(3)
    ranks = {r.k: r.i for r in global_ordinal(df, ["k"], "i").collect()}
    assert ranks == {"B": 0, "a": 1, "b": 2, "c": 3, "ä": 4}


def test_global_ordinal_many_partitions(spark):
    # Keys in shuffled order, a null among them; every range partition gets rows.
    keys = [f"k{(i * 7919) % 5000:05d}" for i in range(5000)] + [None]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r.k: r.i for r in global_ordinal(df, ["k"], "i").collect()}
    expected = {k: i for i, k in enumerate([None] + sorted(k for k in keys if k is not None))}
    assert got == expected
