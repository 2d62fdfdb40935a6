"""Toxicity scores against brute force and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from presspanel.llm import toxicity as T

BAD = ["schurke", "lump", "canaille"]
PLAIN = [a + b for a in ("mor", "tel", "ban", "sil") for b in ("ga", "do", "rin", "est", "ul")]


def made_up(count: int, seed: int) -> tuple[list, list]:
    rng, documents, labels = random.Random(seed), [], []
    for k in range(count):
        words = rng.choices(PLAIN, k=rng.randint(5, 60))
        toxic = int(k % 5 == 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(BAD).upper()
        documents.append((k, " ".join(words)))
        labels.append((k, toxic))
    return documents, labels


def test_held_out_texts_are_told_apart(spark):
    documents, labels = made_up(600, 1)
    odd = [(None, "lump"), (1000, None), (1001, ""), (1002, "12 34"), (1003, "lump " + "tal " * 100_000), (1003, "lump")]
    table = spark.createDataFrame(documents + odd, "doc_id long, text string").repartition(3)
    known = spark.createDataFrame([*labels[:400], (None, 1), (1, None)], "doc_id long, toxic int")
    found = T.with_toxicity(table, T.learn_examples(table, known)).collect()
    assert len(found) == len(documents) + len(odd)
    scores = {row.doc_id: row.toxicity for row in found if row.doc_id is not None and row.doc_id < 600}
    assert all((scores[k].score >= 0.5) == bool(toxic) for k, toxic in labels)
    assert all(set(scores[k].evidence) <= {k for k, toxic in labels[:400] if toxic} for k in range(0, 600, 5))
    by_text = {row.text: row.toxicity for row in found}
    assert by_text[None] == by_text[""] == by_text["12 34"] and by_text[None].score < 0.2
    assert by_text["lump"].score > 0.5 and by_text[odd[4][1]].score > 0.5


def test_without_labels_or_documents(spark):
    table = spark.createDataFrame([(1, "lump")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    index = T.learn_examples(table, none)
    assert T.with_toxicity(table, index).first().toxicity.score == 0.5
    assert T.with_toxicity(table.limit(0), index).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_nearest_examples_equal_brute_force(monkeypatch, seed):
    monkeypatch.setattr(T, "BLOCK", 4)
    rng = np.random.default_rng(seed)
    idf, dense = rng.uniform(0.5, 3, 12), rng.poisson(0.3, (150, 12))
    examples = [(k, 1.0 + k % 2, int(rng.random() < 0.3), np.flatnonzero(row), row[row > 0]) for k, row in enumerate(dense)]
    index = T.ExampleIndex.build(np.arange(12), idf, examples, 0.3)
    assert index.highest.shape[1] > 5
    for row in rng.poisson(0.4, (40, 12)):
        at = np.flatnonzero(row)
        if not len(at):
            continue
        vector = T._unit(idf[at], row[at])
        found, cosines = index.nearest(at, vector)
        cosine = {}
        for key, vote, _, own, counts in examples:
            shared = dict(zip(own.tolist(), T._unit(idf[own], counts))) if len(own) else {}
            cosine[key] = round(sum(v * shared.get(k, 0.0) for k, v in zip(at.tolist(), vector)), 9), vote
        ranked, seen, least = sorted(((c, v) for c, v in cosine.values() if c > 0), reverse=True), 0.0, 0.0
        for c, vote in ranked:
            seen += vote
            if seen >= T.NEIGHBOURS:
                least = c
                break
        expected = sum(vote for c, vote in ranked if c >= least)
        assert index.votes[found].sum() == expected
        assert sorted(set(cosines)) == sorted({c for c, _ in ranked if c >= least})
