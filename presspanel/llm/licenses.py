"""Finding licence notices in documents.

Known notices are compared with windows of a text that are as long as the notice
and overlap. MinHash values of a window, taken in bands, retrieve the notices that
it may hold; then the share of the notice's word shingles in the window decides.
Windows begin only at shingles that some notice of their length has, since others can
be moved to the next such shingle without losing one. A notice counts only if the
window has its version numbers and names no other variant of the licence (lesser, share
alike and the like). Where windows of several notices overlap, the one with the most
shingles in common stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.llm import words as W
from presspanel.llm.decontamination import WORD
from presspanel.sources.tables import read_table

#: Words of a shingle, and the least share of a notice's shingles that a window must hold.
SHINGLE, LEAST_SHARE = 5, 0.8
#: A window that holds 0.8 of a notice has a Jaccard similarity of 2/3 or more with it; then the chance
#: that all 24 bands of 2 values differ is (1 - 4/9) ** 24, less than one in a million.
BANDS, ROWS = 24, 2

#: Words that name another variant of a licence when they occur in its notice.
VARIANT_WORDS = ["lesser", "affero", "sharealike", "noncommercial", "noderivatives", "noderivs", "sa", "nc", "nd"]

#: Names and versions of the GNU licences, whose notices differ in nothing else.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
GNU_NOTICES = ["under the {0}, version {1}", "under the {0} v{1}", "under version {1} of the {0}",
               "you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software "
               "Foundation; either version {1} of the License, or (at your option) any later version"]

#: Names of the Creative Commons licences, which exist in several versions.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_NOTICES = ["licensed under CC {0} {2}", "licensed under a Creative Commons {1} {2}",
                            "licensed under the Creative Commons {1} {2}"]

#: Conditions that the BSD licences share.
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
       "the following conditions are met")
BSD_CONDITIONS = (
    BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
#: What the MIT licences permit, and what the ISC licences do.
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
MIT_PERMISSION = (
    MIT + ' (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, '
    "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
    "whom the Software is furnished to do so")
ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
       "granted")

#: Licence notices by SPDX identifier, as projects and pages state them.
NOTICES = {
    "Apache-2.0": ["under the Apache License, Version 2.0", "under the Apache License 2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License"],
    "MIT": ["licensed under the MIT License", "released under the MIT License", "distributed under the MIT License",
            "available under the MIT License", "under the terms of the MIT License", MIT,
            MIT_PERMISSION + ", subject to the following conditions: The above copyright notice and this permission "
            "notice shall be included in all copies or substantial portions of the Software."],
    "MIT-0": [MIT_PERMISSION + '. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED'],
    "BSD-2-Clause": [BSD_CONDITIONS + " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"],
    "BSD-3-Clause": [BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software without specific prior written "
                     "permission."],
    "BSD-2-Clause OR BSD-3-Clause": [BSD],
    "ISC": [ISC + ", provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [ISC + '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0",
                "under the Mozilla Public License, version 2.0", "under the Mozilla Public License 2.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License 2.0",
                "under the terms of the Eclipse Public License v. 2.0"],
    "BSL-1.0": ["under the Boost Software License, Version 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions"],
    **{name: [notice.format(*of) for notice in GNU_NOTICES] for name, of in GNU.items()},
    **{f"CC-{code}-{version}": [notice.format(code, title, version) for notice in CREATIVE_COMMONS_NOTICES]
       for code, title in CREATIVE_COMMONS.items() for version in ("3.0", "4.0")},
}


#: Shingles of the windows that are compared at once.
CELLS = 1 << 20


@dataclass(frozen=True)
class Notice:
    """A notice: its licence, its different shingles, its version numbers and its variant words, all as hashes."""

    license: str
    shingles: np.ndarray
    versions: np.ndarray
    variants: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and each text's first word."""
    starts, ends = W.word_spans(WORD[data], offsets)
    return W.Runs(data)(starts, ends), W.first_words(starts, offsets)


def _hashes(words: list[str]) -> np.ndarray:
    """The hash of each word of a list."""
    return np.concatenate([_words(*part)[0] for part in W.text_slices(pa.array(words, pa.string()))] or [np.zeros(0, np.uint64)])


def _bands(windows: np.ndarray) -> Iterator[np.ndarray]:
    """The key of each band for each window, a row of shingle hashes."""
    for band in range(BANDS):
        key = np.full(len(windows), band + 1, dtype=np.uint64)
        for row in range(ROWS):
            salt = np.uint64((2 * (band * ROWS + row) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            key = key * W._STEP + W.mixed(windows ^ salt).min(axis=1)
        yield W.mixed(key)


class NoticeIndex:
    """Notices by length in words, with the bands of each."""

    def __init__(self, notices: dict[str, list[str]]):
        self.notices, self.by_size, self.variants = [], {}, _hashes(VARIANT_WORDS)
        for name, texts in notices.items():
            for text in texts:
                (data, offsets), = W.text_slices(pa.array([text.lower()]))
                words, first = _words(data, offsets)
                shingles = np.unique(W.shingles(words, W.rows_of(first), SHINGLE)[0])
                if not len(shingles):
                    raise ValueError(f"a notice needs {SHINGLE} words or more: {text}")
                keys = self.by_size.setdefault(len(words), {})
                for key in _bands(shingles[None, :]):
                    keys.setdefault(int(key[0]), []).append(len(self.notices))
                self.notices.append(Notice(name, shingles, _hashes(re.findall(r"\bv?[0-9]+\b", text.lower())),
                                           np.intersect1d(words, self.variants)))
        self.known = {size: np.unique(np.concatenate([self.notices[k].shingles for of in keys.values() for k in of]))
                      for size, keys in self.by_size.items()}

    def _windows(self, shingles: np.ndarray, last: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """(first shingle, notice, shingles) of the windows that share a band with a notice of ``size`` words.

        ``last`` is the last shingle of the text that each shingle belongs to.
        """
        known, keys, length = self.known[size], self.by_size[size], size - SHINGLE + 1
        held = np.isin(shingles, known)
        before = np.concatenate([[0], np.cumsum(held)])
        begin = np.flatnonzero(held)
        # A window that would leave its text ends with it.
        end = np.minimum(begin + length - 1, last[begin])
        least = min(len(self.notices[k].shingles) for of in keys.values() for k in of) * LEAST_SHARE
        begin = begin[before[end + 1] - before[begin] >= least]
        step = max(1, CELLS // length)
        for some in (begin[k:k + step] for k in range(0, len(begin), step)):
            windows = shingles[np.minimum(some[:, None] + np.arange(length), last[some][:, None])]
            seen = set()
            for key in _bands(windows):
                for k in np.flatnonzero(np.isin(key, np.fromiter(keys, np.uint64))):
                    seen.update((int(k), notice) for notice in keys[int(key[k])])
            yield from ((int(some[k]), notice, windows[k]) for k, notice in sorted(seen))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, dict[str, tuple[float, int, int]]]:
        """For texts that hold notices: the best window of each licence as (share, first word, words)."""
        words, first = _words(data, offsets)
        rows = W.rows_of(first)
        shingles, at = W.shingles(words, rows, SHINGLE)
        last = np.searchsorted(at, first[rows[at] + 1]) - 1
        matches = []
        for size in self.by_size if len(at) else ():
            for begin, number, window in self._windows(shingles, last, size):
                notice, word = self.notices[number], int(at[begin])
                common = int(np.isin(notice.shingles, window).sum())
                own = words[word:min(word + size, first[rows[word] + 1])]
                if (common >= LEAST_SHARE * len(notice.shingles) and np.isin(notice.versions, own).all()
                        and np.isin(np.intersect1d(own, self.variants), notice.variants).all()):
                    matches.append((-common, -common / len(notice.shingles), word, len(own), notice.license))
        found, taken = {}, np.zeros(len(words), dtype=bool)
        for _, share, word, size, name in sorted(matches):
            if not taken[word:word + size].any():
                taken[word:word + size] = True
                row = int(rows[word])
                own = found.setdefault(row, {})
                if -share > own.get(name, (0.0,))[0]:
                    own[name] = (-share, word - int(first[row]), size)
        return found


def with_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None,
                  name: str = "licenses") -> DataFrame:
    """Add ``name``: the licences whose notice each whole text holds, with the best window of each.

    The array has ``license``, ``share`` of the notice's shingles, ``first_word`` and
    ``words``; it is empty for null and empty texts. All other columns stay; one
    called ``name`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(NoticeIndex(notices or NOTICES))
    arrow = pa.list_(pa.struct([("license", pa.string()), ("share", pa.float64()), ("first_word", pa.int32()),
                                ("words", pa.int32())]))

    @F.arrow_udf("array<struct<license:string,share:double,first_word:int,words:int>>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in W.text_slices(pc.utf8_lower(texts)):
            found = shared.value.find(data, offsets)
            out += [[{"license": k, "share": v[0], "first_word": v[1], "words": v[2]}
                     for k, v in sorted(found.get(row, {}).items())] for row in range(len(offsets) - 1)]
        return pa.array(out, arrow)

    return documents.withColumn(name, find.asNondeterministic()("text"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice that a document holds."""
    found = with_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("licenses").alias("x")).select("doc_id", "x.*")
