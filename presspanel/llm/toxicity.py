"""Toxicity of texts by their nearest labelled examples.

Examples and texts are TF-IDF vectors over the words that labels tell apart. The nearest
examples by cosine are found exactly in an inverted index: examples lie in blocks, and the
largest weight of every word in a block bounds the cosine of all its examples, so that most
blocks are never opened. The votes of the nearest examples, weighted by closeness, give the
score, and their keys are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm import words as W
from presspanel.sources.tables import read_table

#: Labelled rows to learn from, at most, for each label; the first by a hash of their keys.
EXAMPLES = 20_000
#: Words in the index, at most, and the least strength (log-likelihood ratio) of their tie to the label.
VOCABULARY, LEAST_STRENGTH = 5000, 30.0
#: A word is indexed only if it is at least this many times as frequent under one label as under the other.
LEAST_RATIO = 2.0
#: Examples that vote, examples in a block, keys given as evidence.
NEIGHBOURS, BLOCK, EVIDENCE = 25, 64, 3
#: Added to distances before they are turned into weights; votes for the usual share of the label.
SOFTENING, PRIOR_VOTES = 0.1, 1.0

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct word of each lower-case text, ordered by text."""
    starts, ends = W.word_spans(_LETTERS[data], offsets)
    rows, hashes = W.rows_of(W.first_words(starts, offsets)), W.Runs(data)(starts, ends).view(np.int64)
    order = np.lexsort([hashes, rows])
    rows, hashes = rows[order], hashes[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1) | (np.diff(hashes, prepend=0) != 0))
    return rows[first], hashes[first], np.diff(first, append=len(rows))


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, label, term, n) from batches (text, key, label)."""
    for batch in batches:
        done = 0
        for data, offsets in W.text_slices(batch.column(0)):
            rows, hashes, counts = _terms(data, offsets)
            at = pa.array(done + rows)
            yield pa.RecordBatch.from_arrays([batch.column(1).take(at), batch.column(2).take(at), pa.array(hashes),
                                              pa.array(counts)], names=["key", "label", "term", "n"])
            done += len(offsets) - 1


def _strength(n: Column, hits: Column, total: float, total_hits: float) -> Column:
    """Log-likelihood ratio between a word's share of label 1 and the share among the other examples."""
    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    cells = [(hits, n * total_hits), (n - hits, n * (total - total_hits)), (total_hits - hits, (total - n) * total_hits),
             (total - total_hits - n + hits, (total - n) * (total - total_hits))]
    return 2 * sum((part(seen, expected / total) for seen, expected in cells[1:]), part(cells[0][0], cells[0][1] / total))


@dataclass
class ExampleIndex:
    """Distinct example vectors with their number, label-1 number and a key, as block-max inverted lists."""

    terms: np.ndarray  # hashes, ascending
    idf: np.ndarray
    starts: np.ndarray  # by term and block: where its postings begin
    example: np.ndarray  # postings: example and weight
    weight: np.ndarray
    highest: np.ndarray  # by term and block: the largest weight
    votes: np.ndarray
    hits: np.ndarray
    keys: list
    usual: float  # share of label 1 among examples without indexed words
    overall: float

    @classmethod
    def build(cls, terms: np.ndarray, idf: np.ndarray, examples: list[tuple], overall: float) -> ExampleIndex:
        """``examples``: (key, weight of the row, label, positions of its terms, their counts)."""
        merged: dict[bytes, list] = {}
        vectors, empty = [], [0.0, 0.0]
        for key, vote, label, at, counts in examples:
            if not len(at):
                empty[0] += vote
                empty[1] += vote * label
                continue
            vector = _unit(idf[at], counts)
            known = merged.setdefault(at.tobytes() + np.round(vector, 9).tobytes(), [0.0, 0.0, key, at, vector])
            known[0] += vote
            known[1] += vote * label
        vectors = sorted(merged.values(), key=lambda v: (v[3][np.argmax(v[4])], v[3].tobytes(), v[4].tobytes()))
        blocks = max(1, -(-len(vectors) // BLOCK))
        term = np.concatenate([np.zeros(0, np.int64), *[v[3] for v in vectors]])
        example = np.repeat(np.arange(len(vectors)), [len(v[3]) for v in vectors])
        weight = np.concatenate([np.zeros(0), *[v[4] for v in vectors]])
        cell = term * blocks + example // BLOCK
        order = np.argsort(cell, kind="stable")
        highest = np.zeros(len(terms) * blocks)
        np.maximum.at(highest, cell, weight)
        return cls(terms, idf, np.searchsorted(cell[order], np.arange(len(terms) * blocks + 1)), example[order], weight[order],
                   highest.reshape(len(terms), blocks), np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors]),
                   [v[2] for v in vectors], (empty[1] + overall) / (empty[0] + 1), overall)

    def nearest(self, at: np.ndarray, vector: np.ndarray, votes: float = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Examples with a word in common and their cosines, best first, down to the one that completes ``votes``.

        All examples as close as the last one are given too.
        """
        blocks = self.highest.shape[1]
        bounds = vector @ self.highest[at]
        best_first = np.argsort(-bounds, kind="stable")
        example, cosine, least, done, size = np.zeros(0, np.int64), np.zeros(0), 0.0, 0, 1
        while done < blocks and bounds[best_first[done]] > 0 and bounds[best_first[done]] >= least - 1e-9:
            opened = best_first[done:done + size]  # one block, then ever more at once
            cells = (at[:, None] * blocks + opened).ravel()
            length = self.starts[cells + 1] - self.starts[cells]
            posting = W.spread(self.starts[cells], length)
            place = np.repeat(np.tile(np.arange(len(opened)) * BLOCK, len(at)), length) + self.example[posting] % BLOCK
            sums = np.bincount(place, self.weight[posting] * np.repeat(np.repeat(vector, len(opened)), length))
            inside = np.flatnonzero((sums > 0) & (sums >= least - 1e-9))
            example = np.concatenate([example, opened[inside // BLOCK] * BLOCK + inside % BLOCK])
            cosine = np.concatenate([cosine, np.round(sums[inside], 9)])
            order = np.lexsort([example, -cosine])
            reached = np.searchsorted(np.cumsum(self.votes[example[order]]), votes)
            if reached < len(order):
                least = cosine[order[reached]]
                order = order[cosine[order] >= least]
            example, cosine = example[order], cosine[order]
            done, size = done + size, 2 * size
        return example, cosine

    def score(self, at: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """Score and evidence of a text with these indexed terms."""
        if not len(at):
            return self.usual, []
        example, cosine = self.nearest(at, _unit(self.idf[at], counts))
        votes = self.votes[example]
        last = cosine == cosine[-1] if len(cosine) else np.zeros(0, bool)
        # Examples that tie for the last places share them.
        share = np.where(last, min(1.0, max(0.0, NEIGHBOURS - votes[~last].sum()) / max(votes[last].sum(), 1e-9)), 1.0)
        weight = share / (SOFTENING + 1 - np.minimum(cosine, 1.0))
        total = PRIOR_VOTES + (weight * votes).sum()
        return float((PRIOR_VOTES * self.overall + (weight * self.hits[example]).sum()) / total), [
            self.keys[k] for k in example[:EVIDENCE]]


def _unit(idf: np.ndarray, counts: np.ndarray) -> np.ndarray:
    vector = idf * (1 + np.log(counts))
    return vector / np.sqrt((vector ** 2).sum())


def learn_examples(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic") -> ExampleIndex:
    """Index of the labelled documents.

    ``labels`` has ``key`` and ``label`` (0 or 1; rows with a null are left out). Up to EXAMPLES
    rows of each label are used, weighted so that the labels keep their shares. Words are chosen
    by these examples and weighted by their frequency in all ``documents``. Without labelled
    documents every score will be 0.5; repeated rows count as often as they occur.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    sizes = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(EXAMPLES)
        chosen = part if chosen is None else chosen.union(part)
    texts = documents.select(F.lower("text").alias("text"), F.col(key).alias("key"))
    # Copies of a text say no more than the text: the first key stands for all, with the label of most.
    distinct = (texts.join(F.broadcast(chosen), "key").groupBy(F.xxhash64("text").alias("hash"), F.length("text").alias("size"))
                .agg(F.min("key").alias("key"), F.round(F.avg("label")).cast("int").alias("label")).select("key", "label"))
    examples = texts.join(F.broadcast(distinct), "key").select("text", "key", "label")
    kind = documents.schema[key].dataType.simpleString()
    terms = examples.mapInArrow(_term_rows, f"key {kind}, label int, term long, n long")

    seen = {row.label: row["count"] for row in examples.groupBy("label").count().collect()}
    votes = {k: max(1.0, sizes[k] / EXAMPLES) for k in seen}
    total, hits = float(sum(seen.values())), float(seen.get(1, 0))
    mass = sum(n * votes[k] for k, n in seen.items())
    overall = hits * votes.get(1, 1.0) / mass if mass else 0.5
    ratio = (F.col("hits") + 0.5) / (hits + 1) / ((F.col("n") - F.col("hits") + 0.5) / (total - hits + 1))
    strong = (terms.groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("hits"))
              .where(F.abs(F.log(ratio)) >= float(np.log(LEAST_RATIO))).withColumn("strength", _strength(F.col("n"), F.col("hits"), total, hits))
              .where(F.col("strength") >= LEAST_STRENGTH).orderBy(F.desc("strength"), "term").limit(VOCABULARY))
    vocabulary = np.sort(strong.select("term").toArrow()["term"].to_numpy())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(vocabulary) + 1, np.int64)  # last: all texts
        for batch in batches:
            for data, offsets in W.text_slices(batch.column(0)):
                count[:-1] += np.bincount(_known(vocabulary, _terms(data, offsets))[1], minlength=len(vocabulary))
            count[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(count)], names=["at", "n"])

    if not len(vocabulary):
        return ExampleIndex.build(vocabulary, np.zeros(0), [], overall)
    counted = (texts.select("text").mapInArrow(frequencies, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
               .orderBy("at").toArrow()["n"].to_numpy())
    idf = np.log(1 + counted[-1] / np.maximum(counted[:-1], 1))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in W.text_slices(batch.column(0)):
                at, counts = _vectors(vocabulary, data, offsets)
                size = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(done, size), batch.column(2).slice(done, size),
                                                  pa.array(at, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                                                 names=["key", "label", "at", "n"])
                done += size

    rows = examples.mapInArrow(vectors, f"key {kind}, label int, at array<long>, n array<long>").toArrow().sort_by("key")
    return ExampleIndex.build(vocabulary, idf, [
        (row["key"], votes[row["label"]], row["label"], np.array(row["at"], np.int64), np.array(row["n"], np.int64))
        for row in rows.to_pylist()], overall)


def _known(vocabulary: np.ndarray, terms: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position in the vocabulary and count of those terms that it holds."""
    rows, hashes, counts = terms
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hit = vocabulary[at] == hashes
    return rows[hit], at[hit], counts[hit]


def _vectors(vocabulary: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[list, list]:
    """Positions and counts of the indexed terms of each text."""
    rows, at, counts = _known(vocabulary, _terms(data, offsets))
    borders = np.searchsorted(rows, np.arange(1, len(offsets) - 1))
    return np.split(at, borders), np.split(counts, borders)


def with_toxicity(documents: DataFrame, index: ExampleIndex, name: str = "toxicity", key_type: str = "long") -> DataFrame:
    """Add ``name``: a struct of ``score`` (0 to 1) and ``evidence``, the keys of the nearest examples.

    Texts without indexed words, null and empty ones too, get the share of label 1 among
    such examples and no evidence. Only the text decides; texts of any length are read whole.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(f"score double, evidence array<{key_type}>")
    def score(texts: pa.Array) -> pa.Array:
        index, out, seen = shared.value, [], {}
        for data, offsets in W.text_slices(texts):
            if not len(index.terms):
                out += [(index.usual, [])] * (len(offsets) - 1)
                continue
            for at, counts in zip(*_vectors(index.terms, data, offsets)):
                known = at.tobytes() + counts.tobytes()
                if known not in seen:
                    seen[known] = index.score(at, counts)
                out.append(seen[known])
        return pa.array([{"score": value, "evidence": keys} for value, keys in out], score_type)

    score_type = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64() if key_type == "long" else pa.string()))])
    return documents.withColumn(name, score.asNondeterministic()(F.lower("text")))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them; the rest is held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = with_toxicity(documents, learn_examples(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("toxicity.evidence").alias("evidence"))
