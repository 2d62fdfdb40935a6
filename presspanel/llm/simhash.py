"""Near-duplicate documents by SimHash fingerprints and a grid of bit counts.

Two fingerprints that differ in ``d`` bits have bit counts by two-bit segment
whose Manhattan distance is ``d`` at most. The 32 segments are dealt into three
blocks. If the distance is 4 or less, it is at most 1 in the first block, or at
most 1 in the second, or 0 in the third. So each fingerprint enters the grid
cell of each block and looks into the neighbouring cells within that range;
pairs that meet are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from presspanel.llm.components import connected_components
from presspanel.session import job_dir, shared_dir
from presspanel.sources.tables import read_table

#: Blocks of the grid: first segment, number of segments, Manhattan distance to look within.
BLOCKS = ((0, 11, 1), (11, 11, 1), (22, 10, 0))
MOST_BITS = 4


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased word shingles as a signed 64-bit number; 0 if there is no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:].tolist()
    ones, spans = np.zeros(64, dtype=np.int64), list(zip(starts.tolist(), last))
    for k in range(0, len(spans), 1 << 14):
        digests = b"".join([xxh64_digest(line[a:b], 42) for a, b in spans[k:k + (1 << 14)]])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def with_fingerprint(documents: DataFrame, shingle: int = 4, name: str = "fingerprint") -> DataFrame:
    """Add ``name`` (long), the fingerprint of each whole text."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle) for text in texts], pa.int64())

    return documents.withColumn(name, fingerprints.asNondeterministic()("text"))


def _numbered(own: Column, steps: Column, block: int) -> Column:
    return F.transform(steps, lambda step: (own + step) * 4 + block)


def _cells(fingerprint: Column, look: bool) -> Column:
    """The cell of each block, made of the ones in each segment; with ``look`` also those one higher in one segment."""
    cells = []
    for block, (first, size, within) in enumerate(BLOCKS):
        bits = F.shiftrightunsigned(fingerprint, 2 * first).bitwiseAND((1 << 2 * size) - 1)
        own = bits - F.shiftright(bits, 1).bitwiseAND(0x5555555555555555)
        steps = [F.lit(0).cast("long")]
        if look and within:
            steps += [F.when(F.shiftright(own, 2 * k).bitwiseAND(3) < 2, F.lit(1 << 2 * k).cast("long"))
                      for k in range(size)]
        cells.append(_numbered(own, F.array_compact(F.array(*steps)), block))
    return F.concat(*cells)


def link_fingerprints(fingerprints: DataFrame, bits: str = "fingerprint") -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in MOST_BITS bits or fewer.

    Of two neighbouring cells the one with the lower count looks into the other,
    so looking one count up finds all pairs.
    """
    counts = fingerprints.select(F.col(bits).alias("x")).distinct()
    looking = counts.select(F.col("x").alias("a"), F.explode(_cells(F.col("x"), True)).alias("cell"))
    staying = counts.select(F.col("x").alias("b"), F.explode(_cells(F.col("x"), False)).alias("cell"))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)
    return looking.join(staying, (looking.cell == staying.cell) & near).select("a", "b")


def near_duplicates(documents: DataFrame, key: str = "doc_id", shingle: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component``: the smallest key that links reach.

    Equal fingerprints are linked, those of texts without words among them. Every
    row comes back, repeated rows each time; a null key is never the smallest one.
    """
    shared_dir(documents.sparkSession)
    marked = with_fingerprint(documents.select(key, "text"), shingle).drop("text").checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min(key).alias("__first")).checkpoint()
    linked = connected_components(link_fingerprints(groups)).join(groups, F.col("node") == F.col("fingerprint"))
    least = linked.groupBy("component").agg(F.min("__first").alias("__least"))
    reached = linked.join(least, "component").select("fingerprint", "__least")
    groups = groups.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("__least", "__first").alias("component")).checkpoint()
    # Joined on its own, so that Spark can split the rows of a fingerprint that very many documents share.
    return marked.join(groups, "fingerprint").select(key, "fingerprint", "component")


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", shingle: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest key; all columns stay.

    Rows are told apart by a number that is stored with them, so a key may be
    null (it comes last) or occur more than once.
    """
    path = job_dir(documents.sparkSession, "numbered_documents")
    documents.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    stored = documents.sparkSession.read.parquet(path)
    order = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.col("__row").alias("row"))
    extra = (near_duplicates(stored.select(order.alias("__order"), "text"), "__order", shingle)
             .where("__order.row != component.row").select(F.col("__order.row").alias("__row")))
    return stored.join(extra, "__row", "left_anti").select(documents.columns)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
