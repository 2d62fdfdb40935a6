"""Finding benchmark passages in documents, edited copies included.

Texts are compared as sequences of lower-case words. A random walk (CGK embedding)
reads a sequence and repeats or advances at each step by a coin that depends on
the word, so that sequences with few edits between them come to agree at many
steps. Words sampled at a few steps of the walk are a hash key; windows of a
document that share a key with an item are compared with it exactly, by edit
distance. Only windows that hold enough word triples of the benchmark are embedded:
``d`` edits change ``3 * d`` of an item's triples at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm import words as W
from presspanel.sources.tables import read_table

#: Share of an item's words that edits may change, and the fewest words of an item that may be edited:
#: from 6 words on, an item keeps at least one triple. Shorter items are looked for word by word.
MOST_EDITS, LEAST_WORDS = 0.2, 6
#: Walks, keys from each walk and words in a key. With a fifth of the words edited at random, more than
#: 0.99 of the copies share a key with their item.
WALKS, KEYS, SAMPLED = 16, 8, 3
#: Words of benchmark items that are searched for at once, and windows of a text that are embedded at once.
BLOCK_WORDS, WINDOWS = 2_000_000, 4096

WORD = np.zeros(256, dtype=bool)
WORD[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(128, 256)]] = True


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = W.word_spans(WORD[data], offsets)
    return W.Runs(data)(starts, ends), W.first_words(starts, offsets)


def _walk(windows: np.ndarray, walk: int) -> np.ndarray:
    """The words that the walk reads in each window (a row of words), one row for each step.

    It takes twice as many steps as a window has words and waits at the last one.
    """
    count, size = windows.shape
    words, at = windows.ravel(), np.arange(count) * size
    last, out = at + size - 1, np.empty((2 * size, count), dtype=np.uint64)
    for step in range(2 * size):
        if step % 64 == 0:
            coins = W.mixed(words ^ np.uint64(0x9E3779B97F4A7C15 * (walk * 1024 + step // 64 + 1) % (1 << 64)))
        out[step] = words[at]
        at = np.minimum(at + ((coins[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64), last)
    return out


def edit_distance(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between the item and any part of ``words``, and where that part ends."""
    row, ramp = np.zeros(len(words) + 1, dtype=np.int64), np.arange(len(words) + 1)
    for k, word in enumerate(item):
        new = np.concatenate([[k + 1], np.minimum(row[:-1] + (words != word), row[1:] + 1)])
        row = np.minimum.accumulate(new - ramp) + ramp
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """Benchmark items by the keys of their embeddings; items of similar length are sampled alike."""

    def __init__(self, ids: list, texts: list[str | None]):
        column = pc.utf8_lower(pa.array(texts, pa.large_string()))
        self.items, self.ids, self.classes = [], [], defaultdict(list)
        #: Ids of short items by their number of words and the hash of all of them.
        self.short = {size: defaultdict(list) for size in range(1, LEAST_WORDS)}
        for (data, offsets), names in _with_rows(column, ids):
            hashes, first = _word_hashes(data, offsets)
            for name, a, b in zip(names, first[:-1], first[1:]):
                if b - a >= LEAST_WORDS:
                    self.classes[int(np.log2(b - a) * 4)].append(len(self.items))
                    self.items.append(hashes[a:b])
                    self.ids.append(name)
                elif b > a:
                    run = W.shingles(hashes[a:b], np.zeros(b - a, int), b - a)[0][0]
                    self.short[int(b - a)][run].append(name)
        triples = [W.shingles(item, np.zeros(len(item), int), 3)[0] for item in self.items]
        self.triples = np.unique(np.concatenate([np.zeros(0, np.uint64), *triples]))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.triples >> np.uint64(44)] = True
        self.tables = {name: self._tables([self.items[k] for k in members]) for name, members in self.classes.items()}

    def _tables(self, items: list[np.ndarray]) -> tuple:
        """Shortest item, most edits and for each key of each walk the sorted keys with their items."""
        shortest, longest = min(map(len, items)), max(map(len, items))
        windows = np.stack([item[:shortest] for item in items])
        keys, item = [], []
        for walk in range(WALKS):
            for key in self.keys(_walk(windows, walk), walk):
                keys.append(key)
                item.append(np.arange(len(items)))
        keys, item = np.concatenate(keys), np.concatenate(item)
        order = np.argsort(keys, kind="stable")
        return shortest, longest, keys[order], item[order]

    @staticmethod
    def keys(read: np.ndarray, walk: int) -> Iterator[np.ndarray]:
        """The keys of one walk: words at random steps, marked with the number of the key."""
        random = np.random.default_rng(walk)
        for key in range(KEYS):
            out = np.full(read.shape[1], walk * KEYS + key + 1, dtype=np.uint64)
            for step in random.choice(len(read), SAMPLED, replace=False):
                out = out * W._STEP + read[step]
            yield W.mixed(out)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple]]:
        """For texts that hold items: (item id, edits, words of the item, word of the text where it ends)."""
        words, first = _word_hashes(data, offsets)
        rows, found = W.rows_of(first), defaultdict(list)
        self._find_short(words, rows, first, found)
        triples, at = W.shingles(words, rows, 3)
        at = at[self._known(triples)]
        if not len(at):
            return found
        flags = np.zeros(len(words) + 1, dtype=np.int64)
        flags[at + 1] = 1
        known = np.cumsum(flags)
        # Copies whose first words are edited begin up to three words before their first known triple.
        heads = at[np.diff(at, prepend=-2) > 1]
        early = (heads[:, None] - np.arange(1, 4)).ravel()
        at = np.union1d(at, early[early >= np.repeat(first[rows[heads]], 3)])
        for name, (shortest, longest, keys, members) in self.tables.items():
            edits = int(MOST_EDITS * longest)
            last = np.minimum(at + longest + edits, first[rows[at] + 1])
            least = min(n - 2 - 3 * int(MOST_EDITS * n) for n in range(shortest, longest + 1))
            starts = at[known[last] - known[at] >= least]
            for row, item in self._candidates(words, rows, starts, shortest, keys, members):
                which = self.classes[name][item[0]]
                item_words, room = self.items[which], longest + edits
                begin, end = max(first[row], item[1] - room), min(first[row + 1], item[2] + room)
                most = int(MOST_EDITS * len(item_words))
                if np.isin(item_words, words[begin:end]).sum() < len(item_words) - most:
                    continue  # each word that is missing is an edit
                distance, stop = edit_distance(item_words, words[begin:end])
                if distance <= most:
                    found[row].append((self.ids[which], distance, len(item_words), int(begin + stop - first[row])))
        return found

    def _find_short(self, words: np.ndarray, rows: np.ndarray, first: np.ndarray, found: dict[int, list]) -> None:
        """Add the items of fewer than LEAST_WORDS words that stand in a text unchanged, at their first place."""
        for size, items in self.short.items():
            if not items or len(words) < size:
                continue
            runs, at = W.shingles(words, rows, size)
            at = at[hit := np.isin(runs, np.fromiter(items, np.uint64, len(items)))]
            pairs = np.stack([rows[at].astype(np.uint64), runs[hit]])
            for k in np.unique(pairs, axis=1, return_index=True)[1]:
                row = int(rows[at[k]])
                found[row] += [(name, 0, size, int(at[k] + size - first[row])) for name in items[runs[hit][k]]]

    def _known(self, triples: np.ndarray) -> np.ndarray:
        """Which word triples the benchmark has; a table over their upper bits sorts most others out."""
        hit = np.flatnonzero(self.maybe[triples >> np.uint64(44)])
        place = np.searchsorted(self.triples[:-1], triples[hit])
        return hit[self.triples[place] == triples[hit]] if len(hit) else hit

    def _candidates(self, words, rows, starts, shortest, keys, members) -> Iterator[tuple]:
        """(text, (item, first start, last start)) for windows that share a key with an item, near ones together."""
        if not len(starts):
            return
        found = [np.zeros(0, np.int64)]  # member and start of each hit, as one number
        for first in range(0, len(starts), WINDOWS):
            some = starts[first:first + WINDOWS]
            windows = words[np.minimum(some[:, None] + np.arange(shortest), len(words) - 1)]
            for walk in range(WALKS):
                for key in self.keys(_walk(windows, walk), walk):
                    low = np.searchsorted(keys[:-1], key)
                    hit = np.flatnonzero(keys[low] == key)
                    low, high = low[hit], np.searchsorted(keys, key[hit], side="right")
                    found.append(members[W.spread(low, high - low)] * len(words) + np.repeat(some[hit], high - low))
            found = [np.unique(np.concatenate(found))]
        member, start = np.divmod(found[0], len(words))
        # Hits of one item in one text, no farther apart than a window, are looked at together.
        new = np.flatnonzero((np.diff(member, prepend=-1) != 0) | (np.diff(start, prepend=0) > shortest)
                             | (np.diff(rows[start], prepend=-1) != 0))
        for a, b in zip(new, [*new[1:], len(start)]):
            yield int(rows[start[a]]), (int(member[a]), int(start[a]), int(start[b - 1]))


def _with_rows(column: pa.Array, values: list) -> Iterator[tuple]:
    done = 0
    for data, offsets in W.text_slices(column):
        yield (data, offsets), values[done:done + len(offsets) - 1]
        done += len(offsets) - 1


def item_blocks(benchmark: DataFrame, key: str) -> Iterator[ItemIndex]:
    """Indexes over blocks of items of about BLOCK_WORDS words."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(key, "text").where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].split())
        if size >= BLOCK_WORDS:
            yield ItemIndex(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemIndex(ids, texts)


def with_benchmark_items(documents: DataFrame, benchmark: DataFrame, key: str = "item_id",
                         name: str = "leaks") -> DataFrame:
    """Add ``name``: the benchmark items that each whole text holds, as an array of ``item``, ``edits``, ``words``, ``end``.

    An item counts as held if some part of the text differs from it in a fifth of its
    words or fewer. Items of fewer than LEAST_WORDS words must stand there unchanged;
    items without words are held by no text. Null and empty texts hold none. All other columns
    stay; one called ``name`` is replaced.
    """
    kind = benchmark.schema[key].dataType.simpleString()
    made = f"array<struct<item:{kind},edits:int,words:int,end:int>>"
    arrow = pa.list_(pa.struct([("item", _arrow_type(benchmark, key)), ("edits", pa.int32()), ("words", pa.int32()),
                                ("end", pa.int32())]))
    columns = []
    for index in item_blocks(benchmark, key):
        columns.append(_finder(documents.sparkSession.sparkContext.broadcast(index), made, arrow)("text"))
    return documents.withColumn(name, F.concat(*columns) if columns else F.array().cast(made))


def _arrow_type(table: DataFrame, key: str) -> pa.DataType:
    return table.select(key).limit(0).toArrow().schema.field(0).type


def _finder(shared: Broadcast, made: str, arrow: pa.DataType):
    @F.arrow_udf(made)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in W.text_slices(pc.utf8_lower(texts)):
            found = shared.value.find(data, offsets)
            out += [_best(found.get(row, [])) for row in range(len(offsets) - 1)]
        return pa.array(out, arrow)

    return find.asNondeterministic()


def _best(found: list[tuple]) -> list[dict]:
    """The closest match of each item."""
    best = {}
    for item, edits, words, end in sorted(found, key=lambda x: (x[1], x[3])):
        best.setdefault(item, {"item": item, "edits": edits, "words": words, "end": end})
    return list(best.values())


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the words that differ."""
    found = with_benchmark_items(read_table(spark, root, "documents").select("doc_id", "text"),
                                 read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.edits", "leak.words", "leak.end")
