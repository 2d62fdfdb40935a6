"""Snapshot storage of tables: each write is a new version, readers see the latest.

A write never removes earlier data: it lands in a new version folder and
commits it with a marker file. Reading returns the newest committed version,
so writing twice to the same place replaces the table without duplicating
rows, and a failed write never becomes visible.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

COMMIT_MARKER = "_SUCCESS"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version below ``path`` and return the version folder."""
    version = f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
    target = os.path.join(path, version)
    # Texts take half the space that they do with Spark's default codec.
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version below ``path``, or None."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    versions = sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                      if st.isDirectory() and st.getPath().getName().startswith("v"))
    for name in reversed(versions):
        folder = os.path.join(path, name)
        marker_fs, marker = _hadoop_fs(spark, os.path.join(folder, COMMIT_MARKER))
        if marker_fs.exists(marker):
            return folder
    return None


def read_latest(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the newest committed version below ``path``.

    With ``schema`` (which must include any partition columns) the read needs
    no data file, so a version written from no rows reads as an empty table.
    """
    folder = latest_snapshot(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed table below {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def land(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version below ``path`` and return the written table.

    The returned table is read from storage with the schema of ``df``, so
    later steps start from the stored rows instead of recomputing ``df``.
    Partition columns are read back as strings.
    """
    write_snapshot(df, path, partition_by)
    fields = [f if f.name not in (partition_by or []) else StructField(f.name, StringType())
              for f in df.schema.fields]
    data = [f for f in fields if f.name not in (partition_by or [])]
    parts = [f for f in fields if f.name in (partition_by or [])]
    table = read_latest(df.sparkSession, path, StructType(data + parts))
    return table.select(*[f"`{c}`" for c in df.columns])
