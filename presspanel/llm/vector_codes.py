"""Short codes for embedding vectors: each part of a vector becomes the index of its nearest codebook entry.

All arithmetic is in integers, so codes, codebooks and errors do not depend on how
Spark deals the rows out. To learn the codebooks, the parts at one position are sorted
along a Hilbert curve and stored in flat blocks, each with its bounding box and its
componentwise sum. In every round the distances from a box to the entries tell which
entries can be the nearest of any part in the block. Where only one can, the stored sum
stands for the whole block; elsewhere the few entries left are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.session import job_dir
from presspanel.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors sorted together within a task, and parts in a block.
SORTED_ROWS, BLOCK_ROWS = 1 << 16, 128
#: Components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = float(1 << 15)
_KEY_BITS = 62


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components; never null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False))


def _integers(column: pa.Array) -> np.ndarray:
    """One row of integers per vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), -1)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of ``points`` (rows of integers) along a Hilbert curve through their bounding box."""
    points = points[:, :_KEY_BITS]
    bits = min(4, _KEY_BITS // points.shape[1])
    low, high = points.min(axis=0), points.max(axis=0)
    axes = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.copy()
    levels = [1 << k for k in reversed(range(1, bits))]
    for bit in levels:  # undo the turns and mirrorings of the finer curves
        for axis in axes:
            mirrored = axis & bit != 0
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(mirrored, bit - 1, swapped)
            axis ^= swapped
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turned = np.zeros_like(axes[0])
    for bit in levels:
        turned ^= np.where(axes[-1] & bit != 0, bit - 1, 0)
    axes ^= turned
    place = np.zeros_like(turned)
    for level in reversed(range(bits)):
        for axis in axes:
            place = place << 1 | axis >> level & 1
    return np.argsort(place, kind="stable")


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries (columns) can be nearest to a point inside each box (rows).

    An entry is out if its least distance to the box exceeds the largest distance
    that another entry can have.
    """
    low, high = low[:, None], high[:, None]
    least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=2)
    largest = (np.maximum(np.abs(entries - low), np.abs(entries - high)) ** 2).sum(axis=2)
    return least <= largest.min(axis=1, keepdims=True)


def nearest_entries(points: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest listed entry of each point; the lower index wins a tie."""
    best, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for k, entry in enumerate(entries):
        at = np.flatnonzero(listed[:, k])
        found = ((points[at] - entry) ** 2).sum(axis=1)
        closer = found < distance[at]
        best[at[closer]], distance[at[closer]] = k, found[closer]
    return best, distance


def _blocks(points: np.ndarray) -> Iterator[np.ndarray]:
    order = hilbert_order(points)
    for start in range(0, len(order), BLOCK_ROWS):
        yield order[start:start + BLOCK_ROWS]


def _store_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of parts with their boxes and sums, from batches of vectors."""
    waiting: list[np.ndarray] = []

    def stored() -> Iterator[pa.RecordBatch]:
        vectors = np.concatenate(waiting)
        waiting.clear()
        for part, points in enumerate(np.split(vectors, PARTS, axis=1)):
            rows = [(part, b.ravel().astype(np.int32), b.min(axis=0), b.max(axis=0), b.sum(axis=0))
                    for b in (points[at] for at in _blocks(points))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), _BLOCK_TYPES)], names=_BLOCK_NAMES)

    for batch in batches:
        if batch.num_rows:
            waiting.append(_integers(batch.column(0)))
        if sum(map(len, waiting)) >= SORTED_ROWS:
            yield from stored()
    if waiting:
        yield from stored()


_BLOCK_NAMES = ["part", "points", "low", "high", "total"]
_BLOCK_TYPES = [pa.int32(), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 3]
_BLOCK_SCHEMA = "part int, points array<int>, low array<long>, high array<long>, total array<long>"


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _entry_sums(batch: pa.RecordBatch, codebooks: np.ndarray) -> np.ndarray:
    """By part and entry: the sum of the parts nearest to it, and last their number."""
    width = codebooks.shape[2]
    out = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
    part = batch.column(0).to_numpy()
    for k in np.unique(part):
        blocks = batch.filter(pa.array(part == k))
        low, high, total = (_rows(blocks.column(c)) for c in (2, 3, 4))
        listed = shortlists(low, high, codebooks[k])
        size = np.diff(blocks.column(1).offsets.to_numpy()) // width
        alone = listed.sum(axis=1) == 1
        np.add.at(out[k], listed[alone].argmax(axis=1), np.column_stack([total[alone], size[alone]]))
        rest = np.repeat(~alone, size)
        points = blocks.column(1).flatten().to_numpy().reshape(-1, width)[rest].astype(np.int64)
        best, _ = nearest_entries(points, np.repeat(listed, size, axis=0)[rest], codebooks[k])
        np.add.at(out[k], best, np.column_stack([points, np.ones(len(points), np.int64)]))
    return out


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks of the usable vectors, as an array of PARTS x entries x components.

    They start from the ENTRIES vectors with the smallest keys (equal keys by their
    vectors, null keys last; fewer vectors give fewer entries) and are moved ROUNDS times
    to the rounded-down mean of the parts nearest to them; an entry without parts stays.
    Without usable vectors the result is empty. Vectors must be of one length, a multiple
    of PARTS, with components below LARGEST in size; others raise ValueError. Only sums by
    entry reach the driver.
    """
    kept = vectors.where(usable(vector)).select(F.col(key).alias("key"), F.col(vector).alias("v"))
    facts = kept.agg(F.min(F.size("v")), F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    if facts[0] is None:
        return np.zeros((PARTS, 0, 0), np.int64)
    if facts[0] != facts[1] or facts[0] % PARTS or not facts[0] or facts[2] >= LARGEST:
        raise ValueError(f"vectors of {facts[0]} to {facts[1]} components up to {facts[2]}; they must have one length, "
                         f"a multiple of {PARTS}, and components below {LARGEST}")
    first = kept.orderBy(F.col("key").asc_nulls_last(), "v").limit(ENTRIES).select("v").toArrow()["v"].combine_chunks()
    codebooks = np.stack(np.split(_integers(first), PARTS, axis=1))

    folder = job_dir(vectors.sparkSession, "vector_blocks")
    kept.select("v").mapInArrow(_store_blocks, _BLOCK_SCHEMA).write.parquet(folder)
    blocks = vectors.sparkSession.read.parquet(folder)
    for _ in range(ROUNDS):
        def sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total = sum((_entry_sums(batch, codebooks) for batch in batches if batch.num_rows),
                        np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["cell", "total"])

        cells = (blocks.mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
                 .orderBy("cell").toArrow()["total"].to_numpy())
        total = cells.reshape(*codebooks.shape[:2], -1)
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def with_codes(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding", name: str = "coded") -> DataFrame:
    """Add ``name``: a struct of ``code`` (two hexadecimal digits for each part) and ``error``.

    ``error`` is the squared distance of the scaled vector to the entries it is coded as.
    The struct is null for vectors that are not usable, and for all if the codebooks have no
    entries. All other columns and rows stay.
    """
    kind = pa.struct([("code", pa.string()), ("error", pa.int64())])
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("code string, error long")
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(column), PARTS), np.uint8), np.zeros(len(column), np.int64)
        known = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
        if len(known):
            for part, points in enumerate(np.split(_integers(column.drop_null()), PARTS, axis=1)):
                blocks, entries = list(_blocks(points)), shared.value[part]
                low, high = (np.stack([f(points[at], axis=0) for at in blocks]) for f in (np.min, np.max))
                listed = np.repeat(shortlists(low, high, entries), list(map(len, blocks)), axis=0)
                order = known[np.concatenate(blocks)]
                best, distance = nearest_entries(points[np.concatenate(blocks)], listed, entries)
                codes[order, part] = best
                errors[order] += distance
        text = codes.tobytes().hex()
        step = 2 * PARTS
        return pa.StructArray.from_arrays(
            [pa.array([text[k:k + step] for k in range(0, len(text), step)], pa.string()), pa.array(errors)],
            fields=list(kind), mask=pa.compute.is_null(column))

    return vectors.withColumn(name, encode.asNondeterministic()(
        F.when(usable(vector) & F.lit(codebooks.shape[1] > 0), F.col(vector))))


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def code_report(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every usable embedding, and the summed error of all embeddings with its label."""
    vectors = read_table(spark, root, "embeddings").where(usable("embedding"))
    codebooks, folder = learn_codebooks(vectors), job_dir(spark, "vector_codes")
    with_codes(vectors, codebooks).select("vec_id", "label", "coded.*").write.parquet(folder)
    coded = spark.read.parquet(folder)
    by_label = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("__label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
