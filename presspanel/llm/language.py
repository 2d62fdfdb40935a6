"""Language identification: known words first, then ever shorter character n-grams.

A word that the model knows is scored by its log frequency in each language. For
an unknown word the longest n-grams of which the model knows any decide. The
model is learned from a sample of the documents of every language and holds the
most frequent words and n-grams of each, so it can be sent to every worker.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm import words as W
from presspanel.session import shared_dir
from presspanel.sources.tables import read_table

#: Documents of each language to learn from (about; all if there are fewer).
SAMPLE_DOCUMENTS = 5_000
#: Entries of each language for words and for each n-gram length: most, fewest, and about how many for all together.
MOST_ENTRIES, LEAST_ENTRIES, ALL_ENTRIES = 25_000, 1_000, 400_000
#: Pairs of a feature and a language that are added up at once.
BLOCK = 1 << 21
#: Lengths of the n-grams that unknown words fall back to, in this order. Level 0 are whole words.
LEVELS = (0, 5, 4, 3, 2, 1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


class _Slice:
    """Lower-case words (runs of letters) of some texts, by code points."""

    def __init__(self, texts: list[str | None]):
        texts = [(text or "").lower() for text in texts]
        symbols = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])
        self.starts, self.ends = W.word_spans(_letters()[symbols], offsets)
        self.rows = W.rows_of(W.first_words(self.starts, offsets))
        self._runs = W.Runs(symbols)

    def features(self, level: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the chosen words, or of their n-grams, and the word of each."""
        if level == 0:
            return self._runs(self.starts[chosen], self.ends[chosen]), chosen
        counts = np.maximum(self.ends[chosen] - self.starts[chosen] - level + 1, 0)
        at = W.spread(self.starts[chosen], counts)
        return self._runs(at, at + level), np.repeat(chosen, counts)


def _parts(column: pa.Array) -> Iterator[list[str | None]]:
    """Texts in slices of about a million characters."""
    part, size = [], 0
    for text in column:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= W.SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


@dataclass(frozen=True)
class LanguageLevel:
    """Sorted feature hashes; ``langs`` and ``gains`` of feature k stand from ``first[k]`` to ``first[k + 1]``.

    A gain is the log frequency of a feature in a language above that of a feature it lacks.
    """

    keys: np.ndarray
    first: np.ndarray
    langs: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and their features for each of LEVELS."""

    languages: list[str]
    levels: list[LanguageLevel]

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean gain of the words of each text by language, and the share of its words that the model knows.

        The share is NaN for texts without letters.
        """
        part, size = _Slice(texts), len(self.languages)
        total = np.zeros(len(texts) * size)
        unknown, scored = np.arange(len(part.starts)), np.zeros(len(texts))
        for level, table in zip(LEVELS, self.levels):
            if not len(unknown) or not len(table.keys):
                continue
            hashes, word = part.features(level, unknown)
            at = np.minimum(np.searchsorted(table.keys, hashes), len(table.keys) - 1)
            hit = table.keys[at] == hashes
            at, word = at[hit], word[hit]
            n = np.bincount(word, minlength=len(part.starts))
            share, row = 1 / n[word], part.rows[word]
            for k in range(0, len(at), max(1, BLOCK // size)):
                block = slice(k, k + max(1, BLOCK // size))
                count = table.first[at[block] + 1] - table.first[at[block]]
                entry = W.spread(table.first[at[block]], count)
                total += np.bincount(np.repeat(row[block] * size, count) + table.langs[entry],
                                     table.gains[entry] * np.repeat(share[block], count), minlength=len(total))
            scored += np.bincount(row, share, minlength=len(texts))
            unknown = unknown[n[unknown] == 0]
        count = np.bincount(part.rows, minlength=len(texts))
        known = np.where(count > 0, scored / np.maximum(count, 1), np.nan)
        return total.reshape(len(texts), size) / np.maximum(scored, 1)[:, None], known


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each feature occurs in the texts (first column) of each language (second column, a number)."""
    for batch in batches:
        lang, done = batch.column(1).to_numpy(), 0
        for texts in _parts(batch.column(0)):
            part, of_row = _Slice(texts), lang[done:done + len(texts)]
            done += len(texts)
            for k in np.unique(of_row):
                chosen = np.flatnonzero((of_row == k)[part.rows])
                for level in LEVELS:
                    keys, n = np.unique(part.features(level, chosen)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), level, np.int32)), pa.array(keys.view(np.int64)),
                         pa.array(np.full(len(keys), k, np.int32)), pa.array(n.astype(np.int64))],
                        names=["level", "key", "lang", "n"])


def _least_counts(counted: DataFrame, entries: int) -> list[tuple[int, int, int, int]]:
    """Level, language, the count from which on at most ``entries`` features occur, and the sum of all counts.

    Features with equal counts are taken or left together. Single letters are few enough to be taken in any language.
    """
    groups = defaultdict(list)
    for row in counted.groupBy("level", "lang", "n").agg(F.count("*").alias("features")).collect():
        groups[row.level, row.lang].append((row.n, row.features))
    out = []
    for (level, lang), sizes in groups.items():
        n, features = np.array(sorted(sizes, reverse=True)).T
        taken = int((np.cumsum(features) <= entries).sum())
        out.append((level, lang, int(n[taken - 1]) if taken else int(n[0]) + 1, int((n * features).sum())))
    return out


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn every language that occurs from ``text`` and ``lang``; rows without a language teach nothing."""
    labelled, spark = labelled.select("text", "lang").where("lang is not null and text is not null"), labelled.sparkSession
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], [])
    shared_dir(spark)
    shares = spark.createDataFrame([(x, k, SAMPLE_DOCUMENTS / counts[x]) for k, x in enumerate(languages)],
                                   "lang string, number int, share double")
    counted = (labelled.join(F.broadcast(shares), "lang").where(F.rand(7) < F.col("share")).select("text", "number")
               .mapInArrow(_count_features, "level int, key long, lang int, n long")
               .groupBy("level", "key", "lang").agg(F.sum("n").alias("n")).checkpoint())
    least = _least_counts(counted, max(LEAST_ENTRIES, min(MOST_ENTRIES, ALL_ENTRIES // len(languages))))
    if not least:
        return LanguageModel([], [])
    known = (counted.join(F.broadcast(spark.createDataFrame(least, "level int, lang int, least long, total long")),
                          ["level", "lang"])
             .groupBy("level", "key").agg(F.collect_list(F.struct("lang", "n", "total")).alias("found"),
                                          F.max(F.col("n") >= F.col("least")).alias("frequent"))
             .where("frequent").select("level", "key", F.inline("found")).toArrow())
    level, key, lang, n, total = (known[x].to_numpy() for x in ("level", "key", "lang", "n", "total"))
    levels = []
    for k in LEVELS:
        at = np.flatnonzero(level == k)
        at = at[np.lexsort((lang[at], key[at].view(np.uint64)))]
        keys, first = np.unique(key[at].view(np.uint64), return_index=True)
        # A feature that a language lacks counts as half an occurrence in the language with the most text.
        gains = np.log1p(2 * n[at] * (total[at].max(initial=1) / total[at]))
        levels.append(LanguageLevel(keys, np.append(first, len(at)), lang[at], gains.astype(np.float32)))
    return LanguageModel(languages, levels)


def with_language(documents: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Add the struct ``name``: the most likely language ``lang`` of each whole text and its ``score`` (0 to 1).

    Texts without letters, null texts and all texts under an empty model get
    ``und`` and 0. ``known`` is the share of the words that the model can judge, also
    by their letters alone; it is null for texts without letters. Ties go to the language first in the alphabet. All other
    columns stay; one called ``name`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,known:double>")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores, shares = [], [], []
        for part in _parts(texts):
            means, known = shared.value.scores(part)
            shares += known.tolist()
            if not shared.value.languages:
                langs, scores = langs + ["und"] * len(part), scores + [0.0] * len(part)
                continue
            letters, odds = ~np.isnan(known), np.exp(means - means.max(axis=1, keepdims=True))
            langs += [shared.value.languages[k] if ok else "und" for k, ok in zip(means.argmax(axis=1), letters)]
            scores += np.where(letters, odds.max(axis=1) / odds.sum(axis=1), 0.0).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
             pa.array(shares, pa.float64(), from_pandas=True)], names=["lang", "score", "known"])

    return documents.withColumn(name, identify.asNondeterministic()("text"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    documents = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = with_language(documents, learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score")
