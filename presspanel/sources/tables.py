"""Reading the landed Parquet tables a job works on.

Each table is ``<root>/<name>.parquet`` (a file or a folder of part files).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EXPORT_PARAGRAPHS = "export_paragraphs"
SECTION_REVIEW = "section_review"
OUTLET_CODES = "outlet_codes"
OUTLET_IDEOLOGY = "outlet_ideology"
SENTIMENT_LEXICON = "sentiment_lexicon"
SURVEY_VARIABLES = "survey_variables"
SURVEY_VALUE_LABELS = "survey_value_labels"

#: Wave numbers of the panel and the table holding each wave.
WAVES = (16, 17, 18, 19, 20)


def wave_table(wave: int) -> str:
    return f"panel_wave{wave}"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files, in any file system that Spark reads."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()


def table_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files of a table, by name, with their size and change time; no data is read."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = ((status.getPath().getName(), status) for status in fs.listStatus(jpath))
    return {name: f"{status.getLen()} {status.getModificationTime()}" for name, status in found
            if not name.startswith(("_", "."))}


#: Stored bytes of a table that one task should hold when it sorts whole rows.
TASK_BYTES = 8 << 20


def sorting_tasks(spark: SparkSession, path: str) -> int:
    """Into how many tasks to deal a table, so that each can sort its share in memory whatever the table's size."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max(spark.sparkContext.defaultParallelism, -(-fs.getContentSummary(jpath).getLength() // TASK_BYTES))


def table_version(spark: SparkSession, path: str) -> tuple:
    """Identity of the current content of a table: total bytes, file count and change time.

    Reads only file-system metadata (no data), so facts measured once on a
    table (such as the span of its paragraph numbers) can be reused until it
    changes.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(jpath)
    changed = fs.getFileStatus(jpath).getModificationTime()
    return (path, summary.getLength(), summary.getFileCount(), changed)
