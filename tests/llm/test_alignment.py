"""Token alignment against the tokenizers' own libraries, text by text. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from presspanel.llm import alignment as G

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = ["Ein Satz, zwei  Sätze.", "", None, " ", "x", "tab\tand\nline", "<|endoftext|> and <s> are text </s>", "▁ is no space",
         "ﬁne ② 漢字かな 🙂🙂 é", "aaaa" * 50, "   leading and trailing   ", "1234567890 3.14", "nul\0byte", "it's they'll",
         "Ein Satz, zwei  Sätze."]


def plain_alignment(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> tuple[str, Counter]:
    """Groups as text, and how often each id pair is linked."""
    whole = (" " + (text or "")).encode()
    ids_b = b.encode(text) if text else []
    parts = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in
             ((k, b.id_to_piece(k)) for k in ids_b)]
    if not text or b"".join(parts) != whole:
        return "", Counter()
    a.encode_special_tokens = True
    # Byte-level tokens have one character for each byte.
    found = a.encode(" " + text, add_special_tokens=False)
    ends = [np.cumsum([len(t) for t in found.tokens]).tolist(), np.cumsum(list(map(len, parts))).tolist()]
    groups, links, start = [], Counter(), [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        stop = [side.index(cut) + 1 for side in ends]
        own = [ids[start[k]:stop[k]] for k, ids in enumerate((found.ids, ids_b))]
        groups.append("|".join(",".join(map(str, side)) for side in own))
        links.update(product(*own))
        start = stop
    return ";".join(groups), links


@pytest.fixture(scope="module")
def tokenizers():
    return (Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")),
            sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model")))


@pytest.mark.parametrize("segment, most", [(1 << 19, 1 << 20), (40, 30), (200, 0)])
def test_alignment_equals_plain_version(spark, monkeypatch, tokenizers, segment, most):
    monkeypatch.setattr(G, "SEGMENT_CHARS", segment)
    monkeypatch.setattr(G, "LINKS_AT_ONCE", 50)
    rng = random.Random(7)
    signs = list("abcdeeestrn   .,;0123ÄßéΩж\n\t'🙂") + ["the ", " und ", "ing ", "  ", "漢"]
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randint(1, 400))) for _ in range(60)]
    table = spark.createDataFrame([(k, text, "other") for k, text in enumerate(texts)], "doc_id long, text string, pairs string")
    expected = [plain_alignment(text, *tokenizers) for text in texts]
    aligned = G.align_tokens(table.repartition(3)).checkpoint()
    rows = {row.doc_id: row for row in aligned.collect()}
    size_b = tokenizers[1].get_piece_size()
    for k, (groups, links) in enumerate(expected):
        assert rows[k].groups == groups
        assert dict(zip(rows[k].pairs, rows[k].links)) == {a * size_b + b: n for (a, b), n in links.items()}
        assert (rows[k].n_groups, rows[k].n_a + rows[k].n_b) == (groups.count("|"), len(groups.replace("|", ",").replace(";", ",").split(",")) if groups else 0)

    count = Counter(pair for _, links in expected for pair in links)
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    scored = G.with_link_scores(aligned, G.pair_counts(aligned), size_b, most).collect()
    assert len(scored) == len(texts)
    for row in scored:
        links = expected[row.doc_id][1]
        assert row.n_best == sum(n for pair, n in links.items() if count[pair] == best[pair[0]])
        assert row.count_sum == sum(n * count[pair] for pair, n in links.items())


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    aligned = G.align_tokens(table)
    assert aligned.count() == 0 and G.with_link_scores(aligned, G.pair_counts(aligned), 32_000).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_common_ends_equal_intersection(seed):
    rng = np.random.default_rng(seed)
    last = 3000
    a, b = (np.unique(np.append(rng.integers(1, last, rng.integers(1, 900)), last)) for _ in range(2))
    assert a[G.common_ends(a, b)].tolist() == np.intersect1d(a, b).tolist()
