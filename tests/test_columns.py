"""Column selection, naming and ordering rules on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from presspanel.functions.columns import (clean_name, clean_names, contains, ends_with, map_columns,
                                          matches, name_range, prefix_columns, relocate_column,
                                          resolve, select_columns, starts_with)

WAVE = ["study", "field_start", "field_end", "sample", "lfdn", "lfdn16", "kp16_datetime",
        "kp16_650a", "KP16_650B", "kpx_2280"]


def test_resolve_rules():
    assert resolve(WAVE, name_range("study", "sample")) == WAVE[:4]
    assert resolve(WAVE, name_range("sample", "study")) == WAVE[:4]
    assert resolve(WAVE, matches(r"^lfdn\d+")) == ["lfdn16"]
    assert resolve(WAVE, starts_with("field")) == ["field_start", "field_end"]
    assert resolve(WAVE, contains("650")) == ["kp16_650a", "KP16_650B"]
    assert resolve(WAVE, contains("kp16_650", ignore_case=False)) == ["kp16_650a"]
    assert resolve(WAVE, ends_with("b")) == ["KP16_650B"]
    assert resolve(WAVE, "lfdn", 0, "lfdn", -1) == ["lfdn", "study", "kpx_2280"]
    with pytest.raises(KeyError):
        resolve(WAVE, "missing")


def test_select_drop_relocate_prefix(spark):
    df = spark.createDataFrame([tuple(range(len(WAVE)))], ", ".join(f"`{c}` int" for c in WAVE))
    kept = select_columns(df, name_range("study", "sample"), matches(r"^lfdn\d+"), drop=True)
    assert kept.columns == ["lfdn", "kp16_datetime", "kp16_650a", "KP16_650B", "kpx_2280"]
    assert select_columns(df, "kpx_2280", starts_with("field")).columns == [
        "kpx_2280", "field_start", "field_end"]
    moved = relocate_column(df, "kpx_2280", "lfdn")
    assert moved.columns[4:6] == ["kpx_2280", "lfdn"] and moved.first()["kpx_2280"] == 9
    assert prefix_columns(df.select("lfdn", "kp16_650a"), "v").columns == ["vlfdn", "vkp16_650a"]


def test_map_columns(spark):
    df = spark.createDataFrame([("2021-03-01 10:00:00", "2021-03-09", "x")], "field_start string, field_end string, study string")
    out = map_columns(df, [starts_with("field")], lambda c: F.substring(c, 1, 4)).first()
    assert (out.field_start, out.field_end, out.study) == ("2021", "2021", "x")


@pytest.mark.parametrize("name,expected", [
    ("Load-Date", "load_date"), ("loadDate", "load_date"), ("  Byline ", "byline"),
    ("Länge", "lange"), ("Straße", "strasse"), ("PUBLICATION-TYPE", "publication_type"),
    ("--", "x"),
])
def test_clean_name(name, expected):
    assert clean_name(name) == expected


def test_clean_names_unique(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Load-Date` int, `load date` int, `x` int")
    assert clean_names(df).columns == ["load_date", "load_date_2", "x"]
