"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from presspanel.jobs import articles as ja
from presspanel.jobs import panel as jp
from presspanel.jobs.sql import oracle_queries

SQL = oracle_queries()


def job(name):
    return getattr(ja, name, None) or getattr(jp, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = job(name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), SQL[name], df.columns)
    assert got == want, diff(got, want)
