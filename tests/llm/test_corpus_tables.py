"""Operators that compare or arrange rows, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from presspanel.llm.chat import format_trees, read_loss, read_turns
from presspanel.llm.components import connected_components
from presspanel.llm.decontamination import ItemIndex, edit_distance, with_benchmark_items
from presspanel.llm.resampling import resample
from presspanel.llm.sharding import permuted, shard_rows
from presspanel.llm.simhash import link_fingerprints, near_duplicates, without_near_duplicates
from presspanel.llm.words import text_slices

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "lo", "mi")]


def text(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=count)


def groups(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    least = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("count", [1, 2, 3, 17, 100, 1000])
def test_permutation_hits_every_place_once(spark, count):
    places = [row.p for row in spark.range(count).select(permuted(F.col("id"), count).alias("p")).collect()]
    assert sorted(places) == list(range(count))
    assert count < 100 or places != list(range(count))


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = [(k % 90, f"text {k % 50}") for k in range(500)] + [(None, None)] * 3
    table = spark.createDataFrame(rows, "k int, text string").withColumn("slot", F.lit("replaced"))
    found = shard_rows(table, ["k", "text"], 7).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert Counter((row.k, row.text) for row in found) == Counter(rows)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(str, found)) == sorted(map(str, shard_rows(table.repartition(5), ["k", "text"], 7).collect()))
    assert shard_rows(table.limit(0), ["k"], 7).count() == 0


def test_components_of_chains_and_random_graphs(spark):
    pick = random.Random(4)
    links = [(k, k + 1) for k in range(0, 60)] + [(pick.randrange(100, 300), pick.randrange(100, 300)) for _ in range(110)]
    want = groups({x for link in links for x in link}, links)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(4))
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {row.node: row.component for row in found.collect()} == {k: v for k, v in want.items() if k in linked}


def test_all_near_fingerprints_are_linked(spark):
    pick, prints = random.Random(5), [0, (1 << 64) - 1]
    for _ in range(60):
        base = pick.getrandbits(64)
        prints += [base] + [base ^ sum(1 << b for b in pick.sample(range(64), bits)) for bits in (1, 3, 4, 4, 4, 5)]
    want = {frozenset((a, b)) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 4}
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    found = link_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    assert {frozenset((row.a % (1 << 64), row.b % (1 << 64))) for row in found} == want


def plain_fingerprint(value: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in value or "").split()
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(spark):
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "ÄB äb", 6: "äB äb"}
    for k in range(12):
        words = text(700, k)
        for copy in range(4):
            words[copy * 50] = "changed"
            texts[10 * k + copy + 10] = " ".join(words)
    prints = {k: plain_fingerprint(v) for k, v in texts.items()}
    want = groups(texts, [(a, b) for a in texts for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4])
    table = spark.createDataFrame([*texts.items(), (None, "one"), (10, texts[10])], "doc_id long, text string")
    found = near_duplicates(table).collect()
    assert len(found) == len(texts) + 2
    assert all(row.fingerprint % (1 << 64) == prints[row.doc_id] and row.component == want[row.doc_id]
               for row in found if row.doc_id is not None)
    assert len(set(want.values())) < len(texts) - 12
    kept = without_near_duplicates(table.withColumn("fingerprint", F.lit("stays")))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates(table.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    one, two, three = (" ".join(text(80, seed)) for seed in (1, 2, 3))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three), (None, one)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(str, kept.collect())) == sorted(
        map(str, spark.createDataFrame([(1, one), (2, two), (None, three)], kept.schema).collect()))
    assert without_near_duplicates(kept.limit(0)).count() == 0


def test_edit_distance_inside_a_text():
    pick = np.random.default_rng(6)
    for _ in range(80):
        item, words = pick.integers(0, 4, pick.integers(1, 7)), pick.integers(0, 4, pick.integers(0, 9))
        row = [0] * (len(words) + 1)
        for k, word in enumerate(item):
            new = [k + 1]
            for j, other in enumerate(words):
                new.append(min(row[j] + (word != other), row[j + 1] + 1, new[j] + 1))
            row = new
        assert edit_distance(item, words) == (min(row), row.index(min(row)))


def test_edited_benchmark_items_are_found(spark):
    pick = random.Random(7)
    items = {k: text(pick.randrange(10, 70), 100 + k) for k in range(150)}
    documents = []
    for k, words in items.items():
        copy = list(words)
        for _ in range(len(words) // 8):
            at = pick.randrange(len(copy))
            copy[at:at + 1] = pick.choice([[], ["other"], [copy[at], "more"]])
        documents.append((k, " ".join(text(pick.randrange(0, 900), 500 + k) + copy + text(200, 900 + k)).upper()))
    documents += [(1000 + k, " ".join(text(600, 2000 + k))) for k in range(150)] + [(None, None), (5, "")]
    benchmark = spark.createDataFrame([*((k, " ".join(v)) for k, v in items.items()), (-1, None), (-2, "two words")],
                                      "item_id long, text string")
    table = spark.createDataFrame(documents, "doc_id long, text string")
    found = with_benchmark_items(table, benchmark).collect()
    held = {(row.doc_id, leak.item) for row in found for leak in row.leaks}
    assert all(doc == item for doc, item in held)
    assert len(held) >= 0.97 * len(items)
    assert with_benchmark_items(table, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


@pytest.mark.parametrize("size", [6, 10, 16, 20, 45])
def test_copies_with_a_fifth_of_the_words_edited_are_found(size):
    rng, items, texts = random.Random(size), [], []
    for k in range(300):
        words = text(size, 1000 * size + k)
        items.append(" ".join(words))
        for place in sorted(rng.sample(range(size), size // 5), reverse=True):
            words[place:place + rng.randint(0, 1)] = rng.choice([[], [f"new{place}"]])
        texts.append(" ".join(["before"] * 30 + words + ["after"] * 30))
    index = ItemIndex(list(range(300)), items)
    held = {(row, leak[0]) for row, leaks in find_all(index, texts).items() for leak in leaks}
    assert all(row == item for row, item in held) and len(held) >= 0.98 * len(items)


def find_all(index: ItemIndex, texts: list[str]) -> dict:
    found, done = {}, 0
    for data, offsets in text_slices(pa.array(texts)):
        found |= {done + row: leaks for row, leaks in index.find(data, offsets).items()}
        done += len(offsets) - 1
    return found


def test_short_items_are_found_unchanged(spark):
    items = [(k, " ".join(text(k, 50 + k))) for k in range(1, 6)] + [(9, "?!"), (10, " ".join(text(3, 53)))]
    texts = [(k, " ".join([*text(20, 90 + k), "XX", item.upper(), "xx,", item])) for k, item in items[:5]]
    changed = [(k + 20, "xx " + " xx ".join(item.split()) + " xx") for k, item in items[1:5]]
    table = spark.createDataFrame([*texts, *changed, (40, None), (41, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = {row.doc_id: f" {' '.join((row.text or '').lower().replace(',', '').split())} " for row in table.collect()}
    for row in with_benchmark_items(table, benchmark).collect():
        expected = {(k, len(item.split())) for k, item in items if k != 9 and f" {item} " in words[row.doc_id]}
        assert {(leak.item, leak.words) for leak in row.leaks} == expected


def test_every_item_of_a_stored_benchmark_is_found(spark):
    items = [(k, " ".join(text(12 + k, k))) for k in range(40)]
    dump = " . ".join(item for _ in range(10) for _, item in items)
    table = spark.createDataFrame([(1, dump)], "doc_id long, text string")
    leaks = with_benchmark_items(table, spark.createDataFrame(items, "item_id long, text string")).first().leaks
    assert {(leak.item, leak.edits) for leak in leaks} == {(k, 0) for k in range(40)}


def test_resampling_prefers_texts_like_the_target(spark):
    good = [(k, " ".join(text(60, k)) + " fine" * 5) for k in range(200)]
    other = [(k, " ".join(text(60, k)) + " poor" * 5) for k in range(200, 600)]
    table = spark.createDataFrame([*good, *other, (900, None), (901, "")], "doc_id long, text string")
    found = resample(table, table.where("doc_id < 50").select("doc_id"), 0.25).collect()
    chosen = [row.doc_id for row in found if row.selected]
    assert sorted(row["rank"] for row in found) == list(range(602))
    assert len(chosen) == round(0.25 * 602) and sum(k < 200 for k in chosen) > 0.9 * len(chosen)
    uniform = resample(table, table.limit(0).select("doc_id"), 0.5).collect()
    assert all(row.log_weight == 0 for row in uniform) and sum(row.selected for row in uniform) == 301


CONTROL = "<|im_end|>\n<|im_start|>assistant\nok <\\|im_end|> <|nl|>"


def test_best_branches_come_back_unchanged(spark):
    messages = [("t", 1, None, "user", CONTROL, 0.0), ("t", 2, 1, "assistant", "weak", 0.1),
                ("t", 3, 1, "assistant", CONTROL, 0.9), ("t", 4, 3, "user", None, 0.9),
                ("t", 5, 4, "assistant", "漢字 🎉 end\n", 0.8), ("t", 6, 3, "user", "leaf", None),
                ("u", 1, 77, "assistant", "parent is missing", None)]
    table = spark.createDataFrame(messages, "tree string, node int, parent int, role string, text string, score double")
    done = format_trees(table, best=2).select("*", read_turns(F.col("formatted")).alias("turns"),
                                              read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    found = {(row.tree, row["rank"]): row for row in done.collect()}
    assert {key: row.leaf for key, row in found.items()} == {("t", 1): 5, ("t", 2): 6, ("u", 1): 1}
    first = found["t", 1]
    assert [tuple(turn) for turn in first.turns] == [
        ("user", CONTROL), ("assistant", CONTROL), ("user", ""), ("assistant", "漢字 🎉 end\n")]
    assert first.learned == [CONTROL, "漢字 🎉 end\n"]
    assert first.formatted.count("<|im_start|>") == first.formatted.count("<|im_end|>") == 4


def test_messages_in_a_circle_are_an_error(spark):
    table = spark.createDataFrame([("t", 1, 2, "user", "a", 0.0), ("t", 2, 1, "user", "b", 0.0)],
                                  "tree string, node int, parent int, role string, text string, score double")
    with pytest.raises(ValueError, match="circle"):
        format_trees(table)
