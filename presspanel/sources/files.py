"""Listing the input files of a run as a distributed binary-file scan.

Files are read with Spark's ``binaryFile`` source, one row per file, so the
parsing that follows runs in parallel by file on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.operators.ordinal import global_ordinal


def scan_files(spark: SparkSession, folder: str, glob: str, with_content: bool = True) -> DataFrame:
    """Files in ``folder`` whose name matches ``glob``: ``path``, ``file_name`` and ``content``.

    The glob is case-sensitive (``*DOCX`` skips ``.docx``). Files whose names
    start with ``_`` or ``.`` are skipped by Spark.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "false").load(folder))
    cols = [F.col("path"), F.element_at(F.split("path", "/"), -1).alias("file_name")]
    if with_content:
        cols.append(F.col("content"))
    return files.select(*cols)


def file_order(files: DataFrame) -> DataFrame:
    """``(file_name, file_ord)``: files ranked by name in binary order, from 0."""
    return global_ordinal(files.select("file_name").distinct(), ["file_name"], "file_ord")
