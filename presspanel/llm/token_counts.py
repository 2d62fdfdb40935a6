"""Token counts of documents from a two-tier table of pre-token lengths.

The lengths of frequent pre-tokens are learned once from a sample of bounded
size and sent to every worker; a worker tokenizes what the table lacks and
remembers it. No pre-token is shuffled, and the counts equal those of the
tokenizer for every text, whatever the sample held.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm.pretokens import PretokenCache, pieces_of, read_tokenizer, worker_cache
from presspanel.sources.tables import read_table

#: Documents to learn frequent pre-tokens from (about), and entries of the table sent to workers.
SAMPLE_DOCUMENTS, TABLE_ENTRIES = 1000, 50_000


def frequent_lengths(documents: DataFrame, tokenizer: tuple) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in about SAMPLE_DOCUMENTS documents."""
    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            seen.update(chain.from_iterable(map(pieces_of, batch.column(0).to_pylist())))
        pieces = [piece for piece, _ in seen.most_common(TABLE_ENTRIES) if len(piece) <= 32]
        cache = PretokenCache(tokenizer, len)
        lengths = [cache[piece] for piece in pieces]
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(lengths, pa.int32())],
                                         names=["piece", "n"])

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    sample = documents.select("text").sample(share, seed=7).repartition(1)
    return {row.piece: row.n for row in sample.mapInArrow(table, "piece string, n int").collect()}


def with_token_counts(documents: DataFrame, tokenizer_path: str | None = None,
                      name: str = "n_tokens") -> DataFrame:
    """Add ``name`` (long): the tokens of the whole text, without begin or end tokens.

    A null or empty text has 0 tokens; every other column stays as it is, but
    one called ``name`` is replaced.
    """
    tokenizer, context = read_tokenizer(tokenizer_path), documents.sparkSession.sparkContext
    shared, frequent = context.broadcast(tokenizer), context.broadcast(frequent_lengths(documents, tokenizer))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        known, others = frequent.value, worker_cache(shared, len)
        return pa.array([sum([known[piece] if piece in known else others[piece] for piece in pieces_of(text.as_py())])
                         for text in texts], pa.int64())

    return documents.withColumn(name, count.asNondeterministic()("text"))


def token_report(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counted = with_token_counts(read_table(spark, root, "documents"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
