"""Choosing documents that resemble a target set by importance resampling.

Words and word pairs are hashed into a fixed number of buckets. The share of
each bucket in the target texts and in all texts gives two generative models;
the log ratio of the two is a document's importance weight. Adding Gumbel noise
and keeping the largest sums draws documents without replacement in proportion
to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm import words as W
from presspanel.operators.ordinal import global_ordinal
from presspanel.sources.tables import read_table

BUCKETS = 10_000
#: Target documents to learn from, at most.
TARGET_DOCUMENTS = 20_000


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and word pair, and the text it is in."""
    starts, ends = W.word_spans(~W.SPACES[data], offsets)
    rows = W.rows_of(W.first_words(starts, offsets))
    words = W.Runs(data)(starts, ends)
    pairs, at = W.shingles(words, rows, 2)
    return ((np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64),
            np.concatenate([rows, rows[at]]))


def learn_ratio(documents: DataFrame, target: DataFrame, key: str = "doc_id") -> np.ndarray:
    """Log ratio of each bucket's share in target texts to its share in all texts.

    ``target`` holds keys of target documents; the TARGET_DOCUMENTS first by hash are used.
    """
    chosen = (target.select(key).where(F.col(key).isNotNull()).distinct()
              .orderBy(F.xxhash64(key), key).limit(TARGET_DOCUMENTS).withColumn("__target", F.lit(True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            wanted, done = batch.column(1).to_numpy(zero_copy_only=False).astype(bool), 0
            for data, offsets in W.text_slices(batch.column(0)):
                buckets, rows = _features(data, offsets)
                total[0] += np.bincount(buckets, minlength=BUCKETS)
                total[1] += np.bincount(buckets[wanted[done + rows]], minlength=BUCKETS)
                done += len(offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), *map(pa.array, total)],
                                         names=["bucket", "n", "n_target"])

    counted = (documents.select(key, "text").join(F.broadcast(chosen), key, "left")
               .select("text", F.coalesce("__target", F.lit(False)).alias("__target"))
               .mapInArrow(count, "bucket int, n long, n_target long")
               .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))
               .orderBy("bucket").toArrow())
    if not counted.num_rows or not sum(counted["n_target"].to_numpy()):
        return np.zeros(BUCKETS)
    raw, wanted = counted["n"].to_numpy() + 1.0, counted["n_target"].to_numpy() + 1.0
    return np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())


def with_importance(documents: DataFrame, ratio: np.ndarray, name: str = "log_weight") -> DataFrame:
    """Add ``name`` (double): the log importance weight of each whole text, 0 if it has no words."""
    shared = documents.sparkSession.sparkContext.broadcast(ratio)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for data, offsets in W.text_slices(texts):
            buckets, rows = _features(data, offsets)
            out.append(np.bincount(rows, shared.value[buckets], minlength=len(offsets) - 1))
        return pa.array(np.concatenate(out), pa.float64())

    return documents.withColumn(name, weigh.asNondeterministic()("text"))


def resample(documents: DataFrame, target: DataFrame, share: float, key: str = "doc_id",
             seed: int = 42) -> DataFrame:
    """``key``, ``log_weight``, ``rank`` (from 0) in the draw, and ``selected`` for the first ``share`` of all rows.

    The noise follows from key and seed, so a draw can be repeated. Without target
    documents all weights are 0 and the draw is uniform.
    """
    weighed = with_importance(documents.select(key, "text"), learn_ratio(documents, target, key)).drop("text")
    # A number strictly between 0 and 1 from the upper 52 bits of a hash.
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    drawn = weighed.withColumn("__order", -(F.col("log_weight") - F.log(-F.log(uniform))))
    ranked = global_ordinal(drawn, ["__order", key], "rank")
    return ranked.select(key, "log_weight", "rank", (F.col("rank") < round(share * documents.count())).alias("selected"))


def selected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document towards those labelled good; as large a share is selected as is good among the labels."""
    labels = read_table(spark, root, "labels")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample(read_table(spark, root, "documents"), labels.where("quality = 1"), share)
