"""Quality rules for documents: counts of words, symbols and repeats, and character perplexity.

Perplexity comes from a 5-gram model over characters of any script, smoothed by
modified Kneser-Ney. Spark counts the n-grams of all documents; those that occur in
one text only are left out, so that no text vouches for itself. The model is kept as
sorted arrays of n-grams with their values. It has the same form for a corpus of any
size and grows with the number of different n-grams that texts share. A document is rejected if its perplexity lies far above or
below the middle half of the different texts in its language: letter soup and
shuffled words above, monotonous text below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm import words as W
from presspanel.session import job_dir
from presspanel.sources.store import land
from presspanel.sources.tables import read_table

#: Characters of an n-gram, and bits that each takes in its number: the low bits of the code point, which tell
#: apart all letters of one alphabet.
ORDER, BITS = 5, 12
#: A task passes its counts on when it holds this many.
COUNTS_HELD = 1 << 21
#: The band reaches so many interquartile ranges above the upper quartile of the log perplexity, and at least
#: LEAST_MARGIN bits. SHORT_MARGIN / sqrt(bytes) is added: three standard errors of the mean over a text.
#: So is FEW_MARGIN / (texts of the language), as few texts tell little about where their quartiles lie.
#: Passages that many documents share are easy to predict, so a text is monotonous only below LOW_SHARE of the
#: lower quartile.
BAND_WIDTH, LEAST_MARGIN, SHORT_MARGIN, FEW_MARGIN, LOW_SHARE = 5.0, 0.3, 6.0, 3.0, 0.25

SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
DIGIT = np.isin(np.arange(256), [ord(c) for c in "0123456789"])


def _last(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` characters of each n-gram."""
    return grams & ((1 << BITS * size) - 1)


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that begins at each character, as a number, and the offset of each text in characters.

    All digits count as zeros, since no text foretells a telephone number.
    N-grams that begin close to the end of a text reach into the next one.
    """
    ends = np.concatenate([(data[1:] & 0xC0) != 0x80, np.ones(min(1, len(data)), dtype=bool)])
    before = np.concatenate([data[:1], data[:-1]]).astype(np.int64)
    codes = np.where(data < 128, np.where(DIGIT[data], ord("0"), data), (before & 63) << 6 | data & 63)[ends]
    count = max(0, len(codes) - order + 1)
    grams = codes[:count].copy()
    for k in range(1, order):
        grams = grams << BITS | codes[k:count + k]
    return grams, np.concatenate([[0], np.cumsum(ends)])[offsets]


def _summed(parts: list[np.ndarray]) -> list[np.ndarray]:
    """Counts (gram, n, least text, greatest text) with one entry for each n-gram."""
    gram, n, least, greatest = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(gram)
    gram = gram[order]
    first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else np.zeros(0, np.int64)
    if not len(first):
        return [gram, n, least, greatest]
    return [gram[first], np.add.reduceat(n[order], first), np.minimum.reduceat(least[order], first),
            np.maximum.reduceat(greatest[order], first)]


def count_grams(documents: DataFrame) -> DataFrame:
    """How often each character n-gram occurs in all texts: ``gram``, ``n``, and the ``least`` and ``greatest``
    hash of a text that holds it, which are equal if only one text (or copies of one) does."""
    names = ["gram", "n", "least", "greatest"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for data, offsets in W.text_slices(batch.column(0)):
                grams, at = _grams(data, offsets, ORDER)
                texts = (W.Runs(data)(offsets[:-1], offsets[1:]) >> np.uint64(33)).astype(np.int32)
                for text, a, b in zip(texts, at[:-1], at[1:] - ORDER + 1):
                    if b > a:
                        own, n = np.unique(grams[a:b], return_counts=True)
                        held.append([own, n, np.full(len(own), text), np.full(len(own), text)])
                        size += len(own)
                if size > COUNTS_HELD:
                    held = [_summed(held)]
                    size = len(held[0][0])
                    if size > COUNTS_HELD // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names=names)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(held)], names=names)

    counted = documents.select("text").mapInArrow(count, "gram long, n long, least int, greatest int")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"), F.min("least").alias("least"),
                                       F.max("greatest").alias("greatest"))


@dataclass(frozen=True)
class Level:
    """N-grams of one length (sorted) with the log2 probability of their last character, and the contexts (sorted)
    with the log2 weight that they leave to shorter n-grams."""

    grams: np.ndarray
    values: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def kneser_ney(grams: np.ndarray, counts: np.ndarray, order: int = ORDER) -> list[Level]:
    """Modified Kneser-Ney over counted n-grams: three discounts for each length, continuation counts below the top.

    ``grams`` are sorted. The result has one level for each length, the shortest first.
    """
    counted = [(grams, counts)]
    for size in range(order - 1, 0, -1):
        counted.append(np.unique(_last(counted[-1][0], size), return_counts=True))
    levels, shorter, probability = [], None, None
    for size, (grams, counts) in enumerate(reversed(counted), 1):
        of = [max(1, int((counts == k).sum())) for k in range(1, 5)]
        scale = of[0] / (of[0] + 2 * of[1])
        discounts = np.array([0.0] + [min(max(k - (k + 1) * scale * of[k] / of[k - 1], 0.1), k - 0.1)
                                      for k in (1, 2, 3)])
        taken = discounts[np.minimum(counts, 3)]
        contexts, of_context = np.unique(grams >> BITS, return_inverse=True)
        total = np.bincount(of_context, counts, len(contexts))
        weights = np.bincount(of_context, taken, len(contexts)) / total
        below = 2.0 ** -BITS if size == 1 else probability[np.searchsorted(shorter, _last(grams, size - 1))]
        shorter, probability = grams, (counts - taken) / total[of_context] + weights[of_context] * below
        levels.append(Level(grams, np.log2(probability).astype(np.float32), contexts,
                            np.log2(weights).astype(np.float32)))
    return levels


def learn_model(documents: DataFrame) -> list[Level]:
    """The model of all texts; with no n-gram that two texts share, all characters are equally likely."""
    shared = count_grams(documents).where(F.col("least") != F.col("greatest"))
    found = shared.select("gram", "n").toArrow().sort_by("gram")
    return kneser_ney(found["gram"].to_numpy(), found["n"].to_numpy())


def _find(wanted: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number stands in a sorted array, and whether it does."""
    if not len(among):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(among, wanted), len(among) - 1)
    return place, among[place] == wanted


def log_probabilities(grams: np.ndarray, model: list[Level]) -> np.ndarray:
    """Log2 probability of the last character of each n-gram after the others."""
    grams, which = np.unique(grams, return_inverse=True)
    out, open_ = np.zeros(len(grams)), np.arange(len(grams))
    for size in range(len(model), 0, -1):
        level, wanted = model[size - 1], _last(grams[open_], size)
        place, seen = _find(wanted, level.grams)
        out[open_[seen]] += level.values[place[seen]]
        open_, wanted = open_[~seen], wanted[~seen]
        place, known = _find(wanted >> BITS, level.contexts)
        out[open_[known]] += level.weights[place[known]]
    out[open_] -= BITS
    return out[which]


def _repeat_words(hashes: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window that its text holds twice or more."""
    keys, at = W.shingles(hashes, rows, window)
    _, which, count = np.unique(keys + rows[at].astype(np.uint64) * W._STEP, return_inverse=True, return_counts=True)
    again, covered = at[count[which] > 1], np.zeros(len(hashes), dtype=bool)
    for k in range(window):
        covered[again + k] = True
    return covered


def _dup_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measures(data: np.ndarray, offsets: np.ndarray, model: list[Level]) -> dict[str, np.ndarray]:
    """The measures of each text of a slice; log_perplexity is NaN for texts shorter than an n-gram."""
    inside = ~W.SPACES[data]
    starts, ends = W.word_spans(inside, offsets)
    first = W.first_words(starts, offsets)
    repeated = _repeat_words(W.Runs(data)(starts, ends), W.rows_of(first), 5)
    grams, at = _grams(data, offsets, len(model))
    sums = np.concatenate([[0.0], np.cumsum(log_probabilities(grams, model)), np.zeros(len(model))])
    grams = np.maximum(np.diff(at) - len(model) + 1, 0)
    with np.errstate(invalid="ignore", divide="ignore"):
        loss = np.where(grams > 0, -(sums[at[:-1] + grams] - sums[at[:-1]]) / grams, np.nan)
    text = data.tobytes()
    return {"n_words": np.diff(first), "word_chars": W.sums_by_text(inside & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": W.sums_by_text(SYMBOL[data], offsets),
            "n_dup_lines": np.array([_dup_lines(text[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], np.int64),
            "n_repeat_words": W.sums_by_text(repeated, first), "log_perplexity": loss}


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "log_perplexity double")


def with_measures(documents: DataFrame, model: list[Level], name: str = "measures") -> DataFrame:
    """Add the struct ``name`` with the measures of each whole text; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")
    def measure(texts: pa.Array) -> pa.Array:
        parts = [measures(*part, shared.value) for part in W.text_slices(texts)]
        names = [x.split()[0] for x in MEASURES.split(", ")]
        columns = [np.concatenate([p[n] for p in parts]) if parts else np.zeros(0) for n in names]
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.float64() if n == "log_perplexity" else pa.int64(), from_pandas=True)
             for n, c in zip(names, columns)], names=names)

    return documents.withColumn(name, measure.asNondeterministic()("text"))


def with_verdict(documents: DataFrame, name: str = "quality", keep_text: bool = True) -> DataFrame:
    """Add the struct ``name``: the measures, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 10 words or with more than a
    fifth of its words in repeated five-word windows; null and empty texts do. One
    that passes is kept if its log perplexity lies within the band of its language,
    which comes from the different texts of that language alone, however few. A null
    language is one of its own. All other columns stay, but for ``text`` without
    ``keep_text``; one called ``name`` is replaced. The measured documents are stored
    once, so that each text is measured once.
    """
    spark, size, text = documents.sparkSession, F.octet_length("text"), F.xxhash64("text")
    measured = (with_measures(documents, learn_model(documents), name)
                .withColumn("__text", F.struct(F.coalesce(size, F.lit(0)).alias("size"), text.alias("hash"))))
    measured = land(measured if keep_text else measured.drop("text"), job_dir(spark, "measured_documents"))
    m, q = F.col(name), F.col("__band")
    texts = (measured.where(m.log_perplexity.isNotNull()).groupBy(F.col("lang").alias("__lang"), "__text")
             .agg(F.first(m.log_perplexity).alias("x")))
    bands = texts.groupBy("__lang").agg(F.percentile_approx("x", [0.25, 0.75], 10_000).alias("__band"),
                                        F.count("*").alias("__n"))
    few = FEW_MARGIN / F.col("__n") + SHORT_MARGIN / F.sqrt(F.greatest(F.col("__text.size"), F.lit(1)))
    highest = q[1] + F.greatest((q[1] - q[0]) * BAND_WIDTH, F.lit(LEAST_MARGIN)) + few
    base_failed = (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)
    within = F.coalesce(m.log_perplexity.between(q[0] * LOW_SHARE - few, highest), F.lit(True))
    judged = measured.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("__lang")), "left")
    return (judged.withColumn(name, m.withField("base_failed", base_failed).withField("kept", ~base_failed & within))
            .drop("__lang", "__band", "__n", "__text"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document and whether it is kept."""
    documents = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    return with_verdict(documents, keep_text=False).select("doc_id", "quality.*")
