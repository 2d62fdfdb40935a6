"""Reproducible shuffled shards from a permutation of row numbers.

The rows are numbered in the order of their key. A Feistel network over a
rectangle of a little more than ``n`` cells permutes the numbers; a number that
lands beyond the last row is permuted again until it is inside (cycle walking).
The permuted number gives shard and slot by division, so the place of any row
follows from its number, the row count and the seed alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.operators.ordinal import global_ordinal
from presspanel.sources.tables import read_table

ROUNDS = 6


def permuted(number: Column, count: int, seed: int = 42) -> Column:
    """The place of row ``number`` in a pseudo-random order of ``count`` rows.

    The rectangle of ``a * b`` cells holds fewer than ``a`` numbers beyond the
    last row, so a walk of ``steps`` is enough: for small tables it covers all of
    them, for large ones the chance that any row needs more is below ``count ** -7``.
    A row that did need more would raise an error, never get a wrong place.
    """
    a = max(1, math.isqrt(max(0, count - 1)) + 1)
    b = max(1, -(-count // a))
    steps = min(a * b - count + 1, 16)

    def once(x: Column) -> Column:
        def turn(cell: Column, k: Column) -> Column:
            left, right = cell["left"], cell["right"]
            new_left = F.pmod(left + F.pmod(F.xxhash64(right, k, F.lit(seed)), F.lit(a)), F.lit(a))
            new_right = F.pmod(right + F.pmod(F.xxhash64(new_left, k, F.lit(seed + 1)), F.lit(b)), F.lit(b))
            return F.struct(new_left.alias("left"), new_right.alias("right"))

        cell = F.struct(F.pmod(x, F.lit(a)).alias("left"), F.floor(x / a).cast("long").alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), cell, turn,
                           lambda c: c["right"] * F.lit(a) + c["left"])

    number = number.cast("long")
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(-1).cast("long"),
                         lambda at, k: F.when((k > 1) & (at < count), at)
                         .otherwise(once(F.when(k == 1, number).otherwise(at))))
    return F.when(walked < count, walked).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))


def shard_rows(rows: DataFrame, order: list[str], shards: int, seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most. Rows that are equal in ``order`` take
    neighbouring numbers in either order; nulls sort first. An empty table stays
    empty, and columns called ``shard`` or ``slot`` are replaced.
    """
    numbered = global_ordinal(rows, order, "__number")
    place = permuted(F.col("__number"), rows.count(), seed)
    return (numbered.withColumn("__place", place)
            .withColumn("shard", F.pmod("__place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("__place") / shards).cast("long"))
            .drop("__number", "__place"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.col("text")
    documents = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_rows(documents, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
