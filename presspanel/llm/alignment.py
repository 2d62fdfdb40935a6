"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Tokenizer A is a byte-level BPE, B a sentencepiece model. Both cut the same bytes; where
both end a token, the text falls into groups of tokens that stand for each other. These
shared cuts are found by divide and conquer: look for a common end near the middle by
bisection, then go on in both halves until an interval has none. All texts of a slice lie
on one byte axis, so that one numpy step halves all intervals at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm.pretokens import PATTERN, read_tokenizer
from presspanel.llm.words import spread
from presspanel.session import job_dir
from presspanel.sources.tables import read_table

#: Longer texts are cut into segments of about this many characters, and as many are aligned at once.
SEGMENT_CHARS = 1 << 19
#: Links between tokens that are looked at together, and id pairs sent to every worker, at most.
LINKS_AT_ONCE, TABLE_PAIRS = 1 << 21, 1 << 20
#: Both tokenizers end a token before such a space.
_BORDER = re.compile(r"(?<=[!-~]) (?=[0-9A-Za-z])")
_SPACE = "▁"


class TokenizerPair:
    """Both tokenizers with the bytes of their tokens; texts are encoded with a space before them."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self._a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        self._bytes = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(k) else piece.replace(_SPACE, " ").encode()
                       for k, piece in enumerate(pieces)]
        self.size_b = len(pieces)
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, k in ranks.items():
            self.length_a[k] = len(token)
        self.length_b = np.array(list(map(len, self._bytes)))
        #: Digits of each number below either vocabulary size, padded with zero bytes, with room for a separator.
        numbers = np.arange(max(len(self.length_a), self.size_b)).astype("S")
        self.digits = np.zeros((len(numbers), numbers.itemsize + 1), np.uint8)
        self.digits[:, :-1] = numbers.view(np.uint8).reshape(len(numbers), -1)
        #: Whether no token of B holds a space after another character, so that words are encoded on their own.
        self.by_word = not any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in pieces)

    def segments(self, text: str) -> list[str]:
        """Cut a long text before spaces where both tokenizers end a token; such a space is left out."""
        out, start = [], 0
        while self.by_word and len(text) - start > SEGMENT_CHARS:
            border = _BORDER.search(text, start + SEGMENT_CHARS)
            if not border:
                break
            out.append(text[start:border.start()])
            start = border.end()
        return [*out, text[start:]]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of each text by A and B; a text that B does not give back byte by byte has none."""
        a, b = [], []
        for text, ids in zip(texts, self._b.encode(texts, num_threads=1)):
            whole = " " + text
            same = bool(text) and b"".join([self._bytes[k] for k in ids]) == whole.encode()
            a.append(self._a.encode_to_numpy(whole, disallowed_special=()) if same else np.zeros(0, np.uint32))
            b.append(np.array(ids if same else [], np.int64))
        return a, b


@lru_cache(maxsize=1)
def _worker_pair(shared: Broadcast) -> TokenizerPair:
    return TokenizerPair(*shared.value)


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the values that ``b`` has too. Both ascend strictly and have the same last value."""
    found, low, high = [np.array([len(a) - 1])], np.array([0]), np.array([len(a) - 1])
    while len(low):
        middle = (low + high) // 2
        cut, waiting, k = np.full(len(low), -1), np.flatnonzero(low < high), 0
        while len(waiting):  # look at the middle, then ever farther to either side
            probe = middle[waiting] + (k + 1) // 2 * (-1) ** k
            inside = (probe >= low[waiting]) & (probe < high[waiting])
            at = probe[inside]
            hit = b[np.searchsorted(b, a[at])] == a[at]
            cut[waiting[inside][hit]] = at[hit]
            k += 1
            waiting = waiting[(cut[waiting] < 0) & ((k + 1) // 2 <= high[waiting] - middle[waiting])]
        split = cut >= 0
        found.append(cut[split])
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])
    return np.sort(np.concatenate(found))


def _linked_pairs(rows: np.ndarray, a: np.ndarray, b: np.ndarray, first_b: np.ndarray, n_b: np.ndarray,
                  size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, id pair and number of links of each distinct pair, for tokens ``a`` linked to ``n_b`` tokens from ``first_b`` on."""
    keys, links, before, start = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.cumsum(n_b), 0
    shift = int(len(b) and a.max()) * size_b + size_b
    while start < len(a):
        done = before[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(before, done + LINKS_AT_ONCE, side="right")))
        n = n_b[start:end]
        pair = np.repeat(rows[start:end] * shift + a[start:end] * size_b, n) + b[spread(first_b[start:end], n)]
        for out, value in zip((keys, links), np.unique(pair, return_counts=True)):
            out.append(value)
        start = end
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(key), np.int64)
    np.add.at(total, place, np.concatenate(links))
    return key // shift, key % shift, total


def _align(pair: TokenizerPair, texts: list[str]) -> list[tuple]:
    """For each text: its groups as text, tokens by A and B, groups, distinct id pairs and links of each."""
    ids_a, ids_b = pair.encode(texts)
    sizes = np.array([list(map(len, ids_a)), list(map(len, ids_b))])
    a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b)
    if not len(a):
        return [("", 0, 0, 0, a, a)] * len(texts)
    ends_a, ends_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    cut_a = common_ends(ends_a, ends_b)
    cut_b = np.searchsorted(ends_b, ends_a[cut_a])
    n_a, n_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    group_a, group_b = np.repeat(np.arange(len(cut_a)), n_a), np.repeat(np.arange(len(cut_a)), n_b)
    row_a = np.repeat(np.arange(len(texts)), sizes[0])

    # Tokens in the order of the output: those of A in a group, then those of B.
    place_a = np.arange(len(a)) + (cut_b + 1 - n_b)[group_a]
    place_b = np.arange(len(b)) + (cut_a + 1)[group_b]
    signs = np.zeros((len(a) + len(b), pair.digits.shape[1]), np.uint8)
    signs[place_a], signs[place_b] = pair.digits[a], pair.digits[b]
    signs[:, -1] = ord(",")
    signs[place_a[cut_a], -1], signs[place_b[cut_b], -1] = ord("|"), ord(";")
    lengths = np.concatenate([[0], np.cumsum((signs != 0).sum(axis=1))])
    written, border = signs[signs != 0].tobytes(), lengths[np.concatenate([[0], np.cumsum(sizes.sum(axis=0))])]

    rows, pairs, links = _linked_pairs(row_a, a, b, (cut_b + 1 - n_b)[group_a], n_b[group_a], pair.size_b)
    at = np.searchsorted(rows, np.arange(len(texts) + 1))
    n_groups = np.bincount(row_a[cut_a], minlength=len(texts))
    return [(written[border[k]:max(border[k], border[k + 1] - 1)].decode(), int(sizes[0, k]), int(sizes[1, k]),
             int(n_groups[k]), pairs[at[k]:at[k + 1]], links[at[k]:at[k + 1]]) for k in range(len(texts))]


def _joined(parts: list[tuple]) -> tuple:
    """The alignment of a text from those of its segments; none if one segment has no tokens."""
    if len(parts) == 1:
        return parts[0]
    if not all(part[1] for part in parts):
        return "", 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs, place = np.unique(np.concatenate([part[4] for part in parts]), return_inverse=True)
    links = np.zeros(len(pairs), np.int64)
    np.add.at(links, place, np.concatenate([part[5] for part in parts]))
    return ";".join(part[0] for part in parts), *(sum(part[k] for part in parts) for k in (1, 2, 3)), pairs, links


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(list(map(len, values)))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))


def align_tokens(documents: DataFrame, key: str = "doc_id", byte_path: str | None = None,
                 piece_path: str | None = None) -> DataFrame:
    """One row per document: ``key``, ``groups``, ``n_a``, ``n_b``, ``n_groups``, ``pairs`` and ``links``.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each distinct pair of
    linked ids once, as id of A times the size of B's vocabulary plus id of B, ascending;
    ``links`` says how many token occurrences link it. Texts that are null or empty, or that B
    does not give back byte by byte, have no tokens: an empty string, zeros and empty lists.
    Texts of any length are aligned whole, segment by segment. Tokenizer files default to
    byte_bpe_50k.json and piece_bpe_32k.model in TOKENIZER_DIR.
    """
    piece_path = piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = documents.sparkSession.sparkContext.broadcast((read_tokenizer(byte_path)[0], Path(piece_path).read_bytes()))
    names = ["key", "groups", "n_a", "n_b", "n_groups", "pairs", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _worker_pair(shared)

        def aligned(keys: pa.Array, texts: list[list[str]]) -> pa.RecordBatch:
            parts, out = [], []
            for segments in texts:
                if len(segments) > 1:  # a long text: one segment after the other
                    out.append((len(parts), _joined([_align(pair, [segment])[0] for segment in segments])))
                parts.extend(segments if len(segments) == 1 else [""])
            rows = _align(pair, parts)
            for k, row in out:
                rows[k] = row
            groups, n_a, n_b, n_groups, pairs, links = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [keys, pa.array(groups, pa.string()), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)),
                 _lists(pairs), _lists(links)], names=names)

        for batch in batches:
            waiting, chars, first = [], 0, 0
            for row, text in enumerate(batch.column(1)):
                waiting.append(pair.segments(text.as_py() or ""))
                chars += sum(map(len, waiting[-1]))
                if chars >= SEGMENT_CHARS or row == batch.num_rows - 1:
                    yield aligned(batch.column(0).slice(first, len(waiting)), waiting)
                    waiting, chars, first = [], 0, row + 1

    kind = documents.schema[key].dataType.simpleString()
    found = documents.select(F.col(key).alias("key"), "text").mapInArrow(
        align, f"key {kind}, groups string, n_a long, n_b long, n_groups long, pairs array<long>, links array<long>")
    return found.withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``: in how many rows of ``aligned`` each linked id pair occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["pair", "n"])

    return (aligned.select("pairs").mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def with_link_scores(aligned: DataFrame, counts: DataFrame, size_b: int, most: int = TABLE_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to stored alignments and drop ``pairs`` and ``links``.

    ``n_best`` counts the links whose pair is in as many documents as any pair with the same
    id of A, ``count_sum`` adds up the counts of all links. The frequent pairs, at most
    ``most``, go to every worker; links of the others are joined, so that no table grows with
    the corpus. The result is the same for every ``most``. Repeated rows are kept.
    """
    spark = aligned.sparkSession
    # The least power of two such that no more than ``most`` pairs are in as many documents.
    sizes = {row.power: row.n for row in counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("n")).collect()}
    least = min((p for p in range(65) if sum(n for q, n in sizes.items() if q >= p) <= most))
    best = counts.groupBy(F.floor(F.col("pair") / size_b).alias("a")).agg(F.max("n").alias("best"))
    marked = (counts.withColumn("a", F.floor(F.col("pair") / size_b)).join(best, "a")
              .select("pair", "n", (F.col("n") == F.col("best")).alias("top")))
    table = marked.where(F.col("n") >= float(2 ** least)).toArrow().sort_by("pair")
    # An entry that no pair equals keeps the table from being empty.
    shared = spark.sparkContext.broadcast((np.append(table["pair"].to_numpy(), np.iinfo(np.int64).max),
                                           np.append(table["n"].to_numpy(), 0),
                                           np.append(table["top"].to_numpy(), False)))
    kept = [c for c in aligned.columns if c not in ("pairs", "links")]

    @F.arrow_udf("n_best long, count_sum long, rest array<struct<pair:long,links:long>>")
    def look_up(pairs: pa.Array, links: pa.Array) -> pa.Array:
        known, n, top = shared.value
        pair, weight = pairs.flatten().to_numpy(), links.flatten().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
        at = np.searchsorted(known, pair)
        hit = known[at] == pair

        def sums(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])

        missed = np.concatenate([[0], np.cumsum(~hit)])[offsets]
        rest = pa.ListArray.from_arrays(pa.array(missed, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(pair[~hit]), pa.array(weight[~hit])], names=["pair", "links"]))
        return pa.StructArray.from_arrays([pa.array(sums(weight * (hit & top[at]))), pa.array(sums(weight * n[at] * hit)), rest],
                                          names=["n_best", "count_sum", "rest"])

    folder = job_dir(spark, "token_links")
    (aligned.withColumn("__found", look_up.asNondeterministic()("pairs", "links"))
     .select(*kept, F.monotonically_increasing_id().alias("__row"), "__found.*").write.parquet(folder))
    found = spark.read.parquet(folder)
    others = (found.select("__row", F.inline("rest")).join(marked, "pair").groupBy("__row")
              .agg(F.sum(F.when(F.col("top"), F.col("links")).otherwise(0)).alias("__best"),
                   F.sum(F.col("links") * F.col("n")).alias("__sum")))
    return found.join(others, "__row", "left").select(
        *kept, (F.col("n_best") + F.coalesce("__best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("__sum", F.lit(0))).alias("count_sum"))


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, groups and links of every document by both tokenizers, and how usual its links are in the corpus."""
    size_b = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).get_piece_size()
    folder = job_dir(spark, "token_alignment")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    n_links = F.aggregate("links", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_links")
    (align_tokens(read_table(spark, root, "documents"))
     .select("doc_id", "n_a", "n_b", "n_groups", n_links, digest, "pairs", "links").write.parquet(folder))
    aligned = spark.read.parquet(folder)
    counts_folder = job_dir(spark, "token_pairs")
    pair_counts(aligned).write.parquet(counts_folder)
    return with_link_scores(aligned, spark.read.parquet(counts_folder), size_b).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
