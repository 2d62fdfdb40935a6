"""Keep the article table current while export paragraphs arrive as a stream.

Each micro-batch (``foreachBatch``):

1. appends its paragraph rows to a paragraph log below the state folder,
   partitioned into hash buckets of the file name;
2. re-parses, from the log, only the export files the batch touched, reading
   only the log buckets those files fall in, and writes their articles;
3. writes the list of touched files. Readers take a file's articles from the
   latest batch that lists it, so this last write makes the batch visible as a
   whole.

The current table takes, for every file, the articles of the latest batch
that touched it, so a later batch replaces the earlier version of a file's
articles (an upsert by file, hence by ``(file_name, art_no)``). Paragraphs
repeated across batches are de-duplicated by the parser. The stream's
checkpoint records which batches are done: after a stop, the unfinished batch
runs again with the same id and its output supersedes any partial attempt,
so no article is lost or doubled. Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from presspanel.sources.store import COMMIT_MARKER
from presspanel.sources.tables import sorting_tasks

#: Number of hash buckets the paragraph log is partitioned by, so that a batch
#: reads back only the buckets of the files it touched.
LOG_BUCKETS = 64
#: Partition column of the paragraph log.
BUCKET = "log_bucket"


def _bucket(col: str = "file_name"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(LOG_BUCKETS)).cast("int")


def _attempt_dir(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch={batch_id:012d}", f"attempt={uuid.uuid4().hex}")


def _committed(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """``(batch_id, folder)`` of the last committed attempt of each batch below ``base``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not name.startswith("batch="):
            continue
        attempts = sorted(a.getPath().getName() for a in fs.listStatus(batch.getPath())
                          if fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), COMMIT_MARKER)))
        if attempts:
            out.append((int(name.split("=")[1]), os.path.join(base, name, attempts[-1])))
    return sorted(out)


def _read_versions(spark: SparkSession, base: str, schema) -> DataFrame | None:
    parts = [spark.read.schema(schema).parquet(folder).withColumn("batch_id", F.lit(batch_id))
             for batch_id, folder in _committed(spark, base)]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ArticleIngest:
    """State folders and the per-batch upsert of one ingest job."""

    def __init__(self, spark: SparkSession, state_dir: str, paragraph_schema):
        self.spark = spark
        self.state_dir = state_dir
        self.schema = paragraph_schema
        self.log_dir = os.path.join(state_dir, "paragraphs")
        self.articles_dir = os.path.join(state_dir, "articles")
        self.touched_dir = os.path.join(state_dir, "touched")
        self.article_schema = None

    def _paragraph_log(self, buckets: list[int]) -> DataFrame:
        """Paragraph rows of all committed batches in the given buckets.

        One scan over the committed attempt folders; the bucket filter prunes
        the listing to those bucket folders, so the rest of the log is never read.
        """
        folders = [folder for _, folder in _committed(self.spark, self.log_dir)]
        # Below the log folder every leaf is batch=/attempt=/log_bucket=; the
        # schema fixes the types of these path columns.
        path_cols = [T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType()),
                     T.StructField(BUCKET, T.IntegerType())]
        schema = T.StructType([*self.schema.fields, *path_cols])
        log = self.spark.read.schema(schema).option("basePath", self.log_dir).parquet(*folders)
        return log.filter(F.col(BUCKET).isin(*buckets)).drop("batch", "attempt", BUCKET)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        from presspanel.jobs.articles import ArticleInputs

        rows = batch.select(*[f.name for f in self.schema.fields])
        logged = _attempt_dir(self.log_dir, batch_id)
        rows.withColumn(BUCKET, _bucket()).write.mode("errorifexists").partitionBy(BUCKET).parquet(logged)
        files = self.spark.read.schema(self.schema).parquet(logged).select("file_name").distinct()
        # At most LOG_BUCKETS small integers reach the driver.
        buckets = sorted(r[0] for r in files.select(_bucket()).distinct().collect())
        # One short name for each export file; without the hint, paragraphs might be shuffled for this join.
        log = self._paragraph_log(buckets).join(F.broadcast(files), "file_name", "left_semi")
        articles = ArticleInputs(self.spark, raw=log, tasks=sorting_tasks(self.spark, self.log_dir)).articles()
        articles.write.mode("errorifexists").parquet(_attempt_dir(self.articles_dir, batch_id))
        files.write.mode("errorifexists").parquet(_attempt_dir(self.touched_dir, batch_id))

    def current_articles(self) -> DataFrame:
        """Articles of every file from the latest batch that touched it."""
        touched = _read_versions(self.spark, self.touched_dir, "file_name string")
        if touched is None:
            raise FileNotFoundError(f"no committed batch below {self.state_dir}")
        latest = touched.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
        sample = _committed(self.spark, self.articles_dir)
        schema = self.spark.read.parquet(sample[-1][1]).schema
        versions = _read_versions(self.spark, self.articles_dir, schema)
        return versions.join(latest, ["file_name", "batch_id"], "left_semi").drop("batch_id")


def start_ingest(spark: SparkSession, stream: DataFrame, state_dir: str,
                 available_now: bool = True) -> tuple[StreamingQuery, ArticleIngest]:
    """Start the upserting stream over a streaming DataFrame of paragraph rows."""
    job = ArticleIngest(spark, state_dir, stream.schema)
    writer = (stream.writeStream.foreachBatch(job.upsert)
              .option("checkpointLocation", os.path.join(state_dir, "stream")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), job


def paragraph_stream(spark: SparkSession, folder: str, schema, file_pattern: str = "*.parquet",
                     files_per_batch: int | None = 1) -> DataFrame:
    """Stream of paragraph rows from Parquet files landing in ``folder``.

    A batch parses every export file that it touches from its first paragraph on. Where the
    paragraphs of an export are spread over many Parquet files, pass None: a batch then takes
    all files that wait, and each export is parsed once.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)
