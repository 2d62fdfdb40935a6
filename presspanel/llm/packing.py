"""Packing documents into training sequences by minimum bin slack.

Each task tokenizes its documents and cuts off full sequences. What remains of
the documents waits in a pool; for each further sequence a subset-sum over the
lengths in the pool finds the combination that leaves the least room. Only the
last sequences of a task can stay open, so padding does not grow with the data.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm.pretokens import pieces_of, read_tokenizer, worker_cache
from presspanel.sources.tables import read_table

#: Remainders that a task gathers before it packs them; half of them wait for the next ones.
POOL = 4096


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many of each length fill ``room`` as far as possible.

    ``counts`` tells how many pieces of each length there are. Bit ``s`` of
    ``reached`` is set if some of them add up to ``s``; the steps, taken back,
    tell which.
    """
    reached, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0:
            copies = min(copies, left)
            steps.append((length, copies, reached))
            reached |= (reached << (length * copies)) & within
            left, copies = left - copies, copies * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return dict(chosen)


def bins(counts: dict[int, int], capacity: int, keep: int = 0) -> Iterator[dict[int, int]]:
    """Fill one bin after the other, each around the longest piece left, until ``keep`` pieces or fewer are left.

    A combination is used again as long as there are pieces for it.
    """
    counts = {k: n for k, n in counts.items() if n}
    left = sum(counts.values())
    while left > keep:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest(capacity - longest, {k: n for k, n in counts.items() if n})
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        for _ in range(min(counts[k] // n for k, n in chosen.items())):
            yield chosen
            for k, n in chosen.items():
                counts[k] -= n
            left -= sum(chosen.values())
        counts = {k: n for k, n in counts.items() if n}


def token_bytes(ids: list[int]) -> bytes:
    """The ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Packer:
    """The sequences of one task; ``add`` and ``close`` append finished pieces to ``done``."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list] = defaultdict(list)
        self.waiting, self.done = 0, []

    def add(self, key, ids: bytes) -> None:
        total = len(ids) // 4
        for start in range(0, total, self.capacity):
            length = min(self.capacity, total - start)
            piece = (key, start, length, total, ids[4 * start:4 * (start + length)])
            if length == self.capacity:
                self.done.append((*piece, self.sequence, 0))
                self.sequence += 1
            else:
                self.pool[length].append(piece)
                self.waiting += 1
        if self.waiting >= POOL:
            self.pack(POOL // 2)

    def pack(self, keep: int) -> None:
        for chosen in bins({k: len(v) for k, v in self.pool.items()}, self.capacity, keep):
            offset = 0
            for length, count in chosen.items():
                for _ in range(count):
                    self.done.append((*self.pool[length].pop(), self.sequence, offset))
                    offset += length
                    self.waiting -= 1
            self.sequence += 1


def pack_documents(documents: DataFrame, key: str = "doc_id", capacity: int = 1024, end_id: int = 0,
                   tokenizer_path: str | None = None) -> DataFrame:
    """Pack the tokens of all texts, each followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns a row for each piece of a document: ``key``, ``start`` (tokens of the
    document before it), ``length``, ``doc_tokens``, ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset`` in the sequence. Each token
    lies in exactly one piece. A null or empty text is ``end_id`` alone; equal
    rows are packed each on its own; other columns are not returned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = token_bytes([end_id])
    fields = ["start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, cache = _Packer(capacity, TaskContext.get().partitionId() << 40), worker_cache(shared, token_bytes)

        def finished(kind: pa.DataType) -> pa.RecordBatch:
            columns, packer.done = list(zip(*packer.done)), []
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [kind, *kinds])],
                                              names=[key, *fields])

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(name, b"".join(map(cache.__getitem__, pieces_of(text))) + end)
                if packer.done:
                    yield finished(kind)
        packer.pack(0)
        if packer.done:
            yield finished(kind)

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(
        pack, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all documents, with a checksum in place of the ids."""
    return with_checksums(pack_documents(read_table(spark, root, "documents")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
