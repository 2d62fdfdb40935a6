"""Operators that look at one text at a time, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from presspanel.llm import quality
from presspanel.llm.language import LanguageModel, learn_languages, with_language
from presspanel.llm.licenses import NOTICES, VARIANT_WORDS, with_licenses
from presspanel.llm.packing import fullest, pack_documents
from presspanel.llm.quality import ORDER, learn_model, log_probabilities, with_measures, with_verdict
from presspanel.llm.token_counts import with_token_counts

ENGLISH = "the people of this town went to see their old friends and had a very good time with them there".split()
GERMAN = "die leute aus dieser stadt gingen zu ihren alten freunden und hatten dort eine sehr schöne zeit".split()
ODD = [None, "", " ", "\n\n\t", "a", "Ünï çödé 漢字 🎉", "x" * 5000, "same line here\nsame line here\nother",
       "<|endoftext|> in a text<|endoftext|>", "a  b   c d  e", "it's  we'll\r\nok", "<pad><s></s><unk>"]


def sentence(words: list[str], count: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=count))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, text) for k, text in enumerate(ODD)] + [(1, ODD[1]), (None, "no key")]
    rows += [(100 + k, sentence(ENGLISH + GERMAN, 900 + 40 * k, k)) for k in range(12)]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_tokenizer(odd, tokenizer):
    for row in with_token_counts(odd.withColumn("n_tokens", F.lit("replaced"))).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)


def test_packing_keeps_every_token_once(odd, tokenizer):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(odd.dropDuplicates(["doc_id"]).coalesce(1)).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        pieces[row.doc_id].append((row.start, row.doc_tokens, ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in {(r.doc_id, r.text) for r in odd.collect()}:
        found = sorted(pieces[doc_id])
        assert [x for _, _, ids in found for x in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [start for start, _, _ in found] == [0, *itertools.accumulate(len(ids) for _, _, ids in found)][:-1]
    for parts in sequences.values():
        offset = 0
        for start, length in sorted(parts):
            assert start == offset
            offset += length
        assert offset <= 1024
    total = sum(length for parts in sequences.values() for _, length in parts)
    assert len(sequences) <= -(-total // 1024) + 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_fullest_combination(lengths, room):
    chosen = fullest(room, dict(Counter(lengths)))
    assert all(n <= lengths.count(k) for k, n in chosen.items())
    best = max(s for k in range(len(lengths) + 1) for s in map(sum, itertools.combinations(lengths, k)) if s <= room)
    assert sum(k * n for k, n in chosen.items()) == best


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if seen[w] > 1 for i in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_measures_and_verdict(spark, odd):
    soup = "".join(random.Random(1).choices("#*$%&|<>{}[]=+~^ ", k=2000))
    clean = [(1000 + k, sentence(ENGLISH, 80, k)) for k in range(150)]
    repeated = (5000, "one two three four five six seven eight " * 30)
    rows = odd.union(spark.createDataFrame([*clean, (4000, soup), repeated], odd.schema)).withColumn("lang", F.lit("en"))
    found = with_verdict(rows.withColumn("q", F.lit(1)).withColumn("n", F.lit(2))).collect()
    assert len(found) == rows.count()
    for row in found:
        m = row.quality
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain_measures(row.text)
        assert m.base_failed == (m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words)
    kept = {row.doc_id: row.quality.kept for row in found}
    assert all(kept[k] for k, _ in clean)
    assert not kept[4000] and not kept[5000] and not kept[0]


@pytest.mark.parametrize("count", [1, 2, 5, 30, 99, 100, 150])
def test_clean_texts_of_small_languages_stay(spark, count):
    greek = "οι άνθρωποι της πόλης πήγαν να δουν τους παλιούς φίλους τους και πέρασαν πολύ καλά μαζί εκεί".split()
    pick = random.Random(8)
    varied = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randrange(2, 9))) for _ in range(3000)]
    rows = [("en", sentence(varied, 80, k)) for k in range(300)]
    rows += [("el", sentence(greek, 80, k)) for k in range(count)]
    found = with_verdict(spark.createDataFrame(rows, "lang string, text string"))
    assert found.where("quality.kept").count() == len(rows)


def plain_perplexity(texts: list[str]) -> list[float]:
    """Bits a character of each text under a Kneser-Ney model of all texts, by its definition."""
    texts, holders = [re.sub("[0-9]", "0", text) for text in texts], {}
    for text in texts:
        for k in range(len(text) - ORDER + 1):
            holders.setdefault(text[k:k + ORDER], []).append(text)
    counts = {ORDER: {gram: len(held) for gram, held in holders.items() if len(set(held)) > 1}}
    for size in range(ORDER - 1, 0, -1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    discounts = {}
    for size, of_size in counts.items():
        of = [max(1, sum(n == k for n in of_size.values())) for k in range(1, 5)]
        y = of[0] / (of[0] + 2 * of[1])
        discounts[size] = [min(max(k - (k + 1) * y * of[k] / of[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
    after = {}
    for of_size in counts.values():
        for gram, n in of_size.items():
            after.setdefault((len(gram), gram[:-1]), []).append(n)

    def probability(gram: str) -> float:
        if not gram:
            return 1 / 4096
        size, shorter = len(gram), probability(gram[1:])
        found = after.get((size, gram[:-1]))
        if not found:
            return shorter
        n, off = counts[size].get(gram, 0), discounts[size]
        taken = sum(off[min(k, 3) - 1] for k in found)
        return (n - (off[min(n, 3) - 1] if n else 0) + taken * shorter) / sum(found)

    return [-sum(math.log2(probability(text[k:k + ORDER])) for k in range(len(text) - ORDER + 1))
            / (len(text) - ORDER + 1) for text in texts]


def test_perplexity_equals_a_plain_model(spark):
    texts = [sentence(ENGLISH + GERMAN + ["漢字", "🎉", "друзья", "1984", "27"], 40, k) for k in range(12)]
    texts += [texts[0], "qqqqq zzzzz qqqqq zzzzz", "漢字漢字漢字漢字"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").repartition(3)
    found = with_measures(rows, learn_model(rows)).orderBy("k").select("measures.log_perplexity").collect()
    assert np.allclose([row[0] for row in found], plain_perplexity(texts), atol=1e-4)


def test_model_probabilities_add_up(spark):
    rows = spark.createDataFrame([(sentence(ENGLISH, 50, k),) for k in range(9)], "text string")
    model = learn_model(rows)
    for context in (0, 0x074068065020, 0x071071071071):
        assert np.isclose((2.0 ** log_probabilities((context << 12) + np.arange(4096), model)).sum(), 1, atol=1e-3)
    assert learn_model(rows.limit(0))[0].grams.size == 0


def test_n_grams_keep_their_length_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(quality, "MOST_GRAMS", 10, raising=False)
    texts = [sentence(ENGLISH, 50, k) for k in range(9)]
    model = learn_model(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert len(model) == ORDER and len(model[-1].grams) > 10


@pytest.mark.parametrize("first, letters", [(0x430, 32), (0x3B1, 25), (0x4E00, 3000), (0x61, 26)])
def test_nonsense_is_rejected_in_every_script(spark, first, letters):
    """Made-up words of one script, and texts of the same letters in random order."""
    pick = random.Random(5)
    words = ["".join(chr(first + int(letters * pick.random() ** 2)) for _ in range(pick.randrange(2, 9)))
             for _ in range(400)]
    clean = [("x", True, sentence(words, 150, k)) for k in range(200)]
    mixed = [("x", False, "".join(pick.sample(text, len(text)))) for _, _, text in clean[:20]]
    found = with_verdict(spark.createDataFrame(clean + mixed, "lang string, clean boolean, text string"))
    assert found.where("clean != quality.kept").count() == 0


def test_shuffled_words_are_mostly_rejected(spark):
    """Made-up English of fixed phrases, and the same words in random order."""
    phrases = ["the people of this town", "went to see their old friends", "and had a very good time with them",
               "there was nothing left to say", "after a long day at work", "she opened the door of the house",
               "he wrote a letter to his brother", "in the middle of the night"]
    clean = [("en", True, sentence(phrases, 60, k)) for k in range(200)]
    pick = random.Random(6)
    mixed = [("en", False, " ".join(pick.sample(text.split(), len(text.split())))) for _, _, text in clean[:20]]
    # Phrases repeat within these texts, so only the perplexity band is looked at.
    found = with_verdict(spark.createDataFrame(clean + mixed, "lang string, clean boolean, text string"))
    bits = {clean: [row[0] for row in found.where(F.col("clean") == clean).select("quality.log_perplexity").collect()]
            for clean in (True, False)}
    assert min(bits[False]) > max(bits[True]) + 0.3


def test_language_of_held_out_texts(spark):
    rows = [(lang, sentence(words, 12, k)) for k in range(60) for lang, words in (("en", ENGLISH), ("key", GERMAN))]
    learned = learn_languages(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    new = [(lang, sentence(words, 9, 1000 + k)) for k in range(40) for lang, words in (("en", ENGLISH), ("key", GERMAN))]
    new += [("und", None), ("und", ""), ("und", "12 345 !?"), ("key", "Freundschaft Schönheit"), ("en", "THEIR Friends")]
    found = with_language(spark.createDataFrame(new, "want string, text string"), learned).collect()
    assert [row.want for row in found] == [row.language.lang for row in found]
    assert all(0 <= row.language.score <= 1 for row in found)
    assert all((row.language.score == 0) == (row.want == "und") for row in found)


def test_rare_languages_are_learned(spark):
    pick = random.Random(9)
    words = {f"x{k:02}": ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)] for k in range(70)}
    rows = [("en", sentence(ENGLISH, 60, k)) for k in range(2000)]
    rows += [(lang, sentence(own, 60, 1)) for lang, own in words.items()]
    learned = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    new = [("en", sentence(ENGLISH, 9, 3000)), *((lang, sentence(own, 9, 2)) for lang, own in words.items())]
    found = with_language(spark.createDataFrame(new, "want string, text string"), learned).collect()
    assert [row.want for row in found] == [row.language.lang for row in found]


def test_no_labelled_documents(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert learn_languages(empty) == LanguageModel([], [])
    row = with_language(spark.createDataFrame([("words",)], "text string"), LanguageModel([], [])).first()
    assert (row.language.lang, row.language.score) == ("und", 0)


def licences_of(spark, texts: list[str | None]) -> list[list]:
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    return [row.licenses for row in with_licenses(rows).orderBy("k").collect()]


def test_licences_in_long_and_altered_texts(spark):
    notice = NOTICES["BSD-3-Clause"][0].split()
    altered = " ".join([*notice[:-1], "consent"])
    part = " ".join(notice[3:15])
    around = sentence(ENGLISH, 3000, 5)
    texts = [f"{around} {altered} {around}", f"{around} {part} {around}", around, None, "", " ".join(notice).upper(),
             f"{NOTICES['MIT'][0]}. {NOTICES['CC-BY-4.0'][0]}."]
    found = licences_of(spark, texts)
    assert [[x.license for x in own] for own in found] == [
        ["BSD-3-Clause"], [], [], [], [], ["BSD-3-Clause"], ["CC-BY-4.0", "MIT"]]
    assert found[0][0].first_word == 3000


def test_similar_licences_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
           "version.")
    cases = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        gnu.format("General Public License", 2): "GPL-2.0",
        gnu.format("General Public License", 3): "GPL-3.0",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("Lesser General Public License", 3): "LGPL-3.0",
        gnu.format("Affero General Public License", 3): "AGPL-3.0",
        NOTICES["BSD-2-Clause"][0]: "BSD-2-Clause",
        NOTICES["BSD-3-Clause"][0] + " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS": "BSD-3-Clause",
        NOTICES["0BSD"][0]: "0BSD",
        NOTICES["ISC"][0] + ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES': "ISC",
        NOTICES["MIT"][-1]: "MIT",
        NOTICES["MIT-0"][0]: "MIT-0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    found = licences_of(spark, list(cases))
    assert [[x.license for x in own] for own in found] == [[name] for name in cases.values()]


def plain_licences(text: str) -> set[str]:
    """Licences by comparing every notice with every window of a text that holds one notice at most."""
    def tokens(x: str) -> list[str]:
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", x.lower())

    def shingles(x: list[str]) -> set[tuple[str, ...]]:
        return {tuple(x[k:k + 5]) for k in range(len(x) - 4)}

    words, best = tokens(text), (0, 0.0, "")
    for name, notice in ((name, tokens(notice)) for name, notices in NOTICES.items() for notice in notices):
        wanted, versions = shingles(notice), {x for x in notice if re.fullmatch("v?[0-9]+", x)}
        for k in range(max(1, len(words) - 4)):
            own = words[k:k + len(notice)]
            common = len(wanted & shingles(own))
            if (common >= 0.8 * len(wanted) and versions <= set(own)
                    and set(own) & set(VARIANT_WORDS) <= set(notice)):
                best = max(best, (common, common / len(wanted), name))
    return {best[2]} - {""}


def test_licences_equal_a_scan_of_all_windows(spark):
    """Every notice between made-up sentences, whole and with up to two words replaced."""
    pick, texts = random.Random(4), []
    for notice in itertools.chain(*NOTICES.values()):
        for edits in range(3):
            words = notice.split()
            for _ in range(edits):
                words[pick.randrange(len(words))] = pick.choice(ENGLISH)
            texts.append(" ".join([sentence(ENGLISH, 20, edits), *words, sentence(ENGLISH, 20, 9)]))
    assert [{x.license for x in own} for own in licences_of(spark, texts)] == [plain_licences(text) for text in texts]
