"""Survey wave files (Stata ``.dta``) to wave tables and codebook tables.

Each wave file is read by Spark's binary-file source and decoded inside
``mapInPandas`` with pandas' Stata reader, in chunks, with answers kept as
numeric codes (no conversion to categories). The codebook (variable names,
storage types, formats, question texts, label-set names and value labels)
comes from the same files as the ``survey_variables`` and
``survey_value_labels`` tables. pandas exposes the storage type, display
format and label-set name of a variable only through private reader
attributes; :func:`_reader_layout` is the one place that reads them.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presspanel.sources.files import scan_files

#: Wave files start with a two-digit wave number and a hyphen.
WAVE_FILE_GLOB = "[0-9][0-9]-*"

VARIABLES_SCHEMA = ("source_file string, name string, col_ord int, storage_type string, "
                    "display_format string, var_label string, label_set string")
VALUE_LABELS_SCHEMA = "source_file string, label_set string, code int, label string"

# Stata numeric storage type codes as pandas reports them.
_NUMERIC_TYPES = {"b": "byte", "h": "int", "l": "long", "f": "float", "d": "double"}
_SPARK_TYPES = {"byte": T.IntegerType(), "int": T.IntegerType(), "long": T.LongType(),
                "float": T.DoubleType(), "double": T.DoubleType()}


def _reader_layout(reader) -> list[tuple[str, str, str, str | None]]:
    """``(name, storage_type, display_format, label_set)`` per variable, in file order.

    The header must have been read (``variable_labels()``) before.
    """
    out = []
    for name, typ, fmt, lbl in zip(reader._varlist, reader._typlist, reader._fmtlist, reader._lbllist):
        storage = f"str{typ}" if isinstance(typ, int) else _NUMERIC_TYPES.get(typ, str(typ))
        out.append((name, storage, fmt, lbl or None))
    return out


def _codebook_rows(name: str, content: bytes) -> tuple[pd.DataFrame, pd.DataFrame]:
    with pd.io.stata.StataReader(io.BytesIO(content)) as reader:
        labels = reader.variable_labels()
        sets = reader.value_labels()
        layout = _reader_layout(reader)
    variables = pd.DataFrame({
        "source_file": name, "name": [v[0] for v in layout],
        "col_ord": pd.Series(range(1, len(layout) + 1), dtype="int32"),
        "storage_type": [v[1] for v in layout], "display_format": [v[2] for v in layout],
        "var_label": [labels.get(v[0]) for v in layout],
        "label_set": [v[3] for v in layout],
    })
    value_rows = [(name, set_name, int(code), str(label))
                  for set_name, mapping in sets.items() for code, label in mapping.items()]
    values = pd.DataFrame(value_rows, columns=["source_file", "label_set", "code", "label"]).astype(
        {"code": "int32"})
    return variables, values


def extract_codebook(spark: SparkSession, folder: str,
                     glob: str = WAVE_FILE_GLOB) -> tuple[DataFrame, DataFrame]:
    """``(survey_variables, survey_value_labels)`` of the wave files in ``folder``."""
    files = scan_files(spark, folder, glob).select("file_name", "content")

    def variables(batches):
        for b in batches:
            for name, content in zip(b["file_name"], b["content"]):
                yield _codebook_rows(name, bytes(content))[0]

    def values(batches):
        for b in batches:
            for name, content in zip(b["file_name"], b["content"]):
                yield _codebook_rows(name, bytes(content))[1]

    return (files.mapInPandas(variables, VARIABLES_SCHEMA),
            files.mapInPandas(values, VALUE_LABELS_SCHEMA))


def wave_schema(variables: DataFrame, file_name: str) -> T.StructType:
    """Spark schema of one wave file from its codebook rows (small: one row per column)."""
    rows = (variables.filter(F.col("source_file") == file_name)
            .select("name", "col_ord", "storage_type").orderBy("col_ord").collect())
    return T.StructType([T.StructField(r["name"], T.StringType() if r["storage_type"].startswith("str")
                                       else _SPARK_TYPES.get(r["storage_type"], T.DoubleType()))
                         for r in rows])


def read_wave(spark: SparkSession, folder: str, file_name: str, schema: T.StructType,
              chunk_rows: int = 50_000) -> DataFrame:
    """Rows of one wave file with answers as numeric codes, decoded in chunks."""
    files = scan_files(spark, folder, file_name).select("file_name", "content")
    names = [f.name for f in schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for content in b["content"]:
                with pd.io.stata.StataReader(io.BytesIO(bytes(content)), convert_categoricals=False,
                                             chunksize=chunk_rows) as reader:
                    for chunk in reader:
                        yield chunk[names]

    return files.mapInPandas(decode, schema)
