"""License notices in documents: where they stand and how much of each is there.

Winnowed word n-grams of the notices form an inverted index. Its hits in a
text, grouped by diagonal, pick candidate stretches; a banded alignment then
tells which words of the notice are matched, and from where to where.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hustings.llm.arrays import RangeHasher, lower_ascii, segment_sums, text_chunks, word_bounds

# Short notices by which common licenses are declared.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "Proprietary": "All rights reserved.",
}
OTHER_NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "ISC": "Released under the ISC License.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    "Unlicense": "Released under the Unlicense.",
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
TEXTS = Path(__file__).resolve().parent / "license_texts"
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def common_licenses() -> dict[str, list[str]]:
    """Short notices, file headers, SPDX tags and texts of common licenses; of long texts, the opening passage."""
    known: dict[str, list[str]] = {}
    for name, notice in [*NOTICES.items(), *OTHER_NOTICES.items()]:
        known.setdefault(name, []).append(notice)
    for kind, title in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            known.setdefault(f"CC-{kind}-{version}", []).extend(
                [f"Licensed under CC {kind} {version}.", f"licensed under a Creative Commons {title} {version} {scope} License"])
    for file in sorted(TEXTS.glob("*.txt")):
        known.setdefault(file.stem.rpartition(".")[0], []).append(file.read_text())
    for name in known.keys() - {"Proprietary"}:
        endings = ("", "-only", "-or-later") if "GPL" in name else ("",)
        known[name] += [f"SPDX-License-Identifier: {name}{ending}" for ending in endings]
    return {name: list(dict.fromkeys(notices)) for name, notices in known.items()}


def bare_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each lower-cased word without punctuation around it, its place among all words of its text, and words per text.

    Runs of punctuation alone, such as comment marks, are left out.
    """
    first, end, counts = word_bounds(data, offsets)
    inner = ~PUNCTUATION[data]
    at, before = np.flatnonzero(inner), np.concatenate([[0], np.cumsum(inner)])
    kept = before[end] > before[first]
    place = np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = RangeHasher(lower_ascii(data), 1)(at[before[first[kept]]], at[before[end[kept]] - 1] + 1)
    return hashes, place[kept], segment_sums(kept.astype(np.int64), counts)


def fingerprints(words: np.ndarray, gram: int, window: int) -> list[tuple[int, int]]:
    """(n-gram hash, place) of the lowest hash in each window of n-grams; shorter texts give their whole as one."""
    width = min(gram, len(words))
    at = np.arange(len(words) - width + 1)
    hashes = RangeHasher(words, 5)(at, at + width).tolist() if width else []
    starts = range(max(1, len(hashes) - window + 1)) if hashes else ()
    return sorted({min((hashes[i], i) for i in range(s, min(s + window, len(hashes)))) for s in starts})


def align(notice: list[int], words: list[int], shift: int, band: int) -> tuple[int, int, int]:
    """Most words matched in order near the diagonal ``shift``: (matched, first word, end)."""
    row = {}
    for i, word in enumerate(notice):
        new, left = {}, (0, 0, 0)
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            top = max(row.get(j, (0, 0, 0)), left)
            if words[j] == word:
                n, start, _ = row.get(j - 1, (0, 0, 0))
                top = max(top, (n + 1, start if n else -j, -j - 1))
            new[j] = left = top
        row = new
    matched, first, end = max(row.values(), default=(0, 0, 0))
    return matched, -first, -end


def find_notices(docs: DataFrame, notices: dict[str, str | list[str]], coverage: float = 0.75, gram: int = 3, window: int = 4, band: int = 3,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, license, coverage, first_word, end_word`` for each place where at least ``coverage`` of a notice stands.

    Words are compared without regard to the case of A-Z and to punctuation
    around them. Where notices overlap, the one with most words matched counts.
    Null and empty texts hold no notice. ``notices`` is a fixed set, one or more
    per license, and held in memory.
    """
    listing = [(n, t.encode()) for n in sorted(notices) for t in ([notices[n]] if isinstance(notices[n], str) else notices[n])]
    names = [n for n, _ in listing]
    words = [bare_words(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for _, t in listing]
    index: dict[int, dict[int, list[tuple[int, int]]]] = {}
    for k, w in enumerate(words):
        for h, place in fingerprints(w, gram, window):
            index.setdefault(min(gram, len(w)), {}).setdefault(h, []).append((k, place))
    listed = [w.tolist() for w in words]
    columns = [id_col, "license", "coverage", "first_word", "end_word"]

    # Longer notices gather more inserted or missing words on their way.
    bands = [max(band, len(w) // 25) for w in words]

    def search(data: np.ndarray, offsets: np.ndarray):
        hashes, places, counts = bare_words(data, offsets)
        ends, found, tried = np.cumsum(counts), {}, set()
        hasher = RangeHasher(hashes, 5)
        for width, table in index.items():
            at = np.arange(max(0, len(hashes) - width + 1))
            grams = hasher(at, at + width)
            for i in np.flatnonzero(np.isin(grams, np.array(sorted(table), np.uint64))).tolist():
                text = int(np.searchsorted(ends, i, "right"))
                begin = int(ends[text] - counts[text])
                for k, place in table[int(grams[i])]:
                    if (text, k, i - place) in tried:
                        continue
                    tried.add((text, k, i - place))
                    low = max(begin, i - place - bands[k])
                    stretch = hashes[low:min(int(ends[text]), i - place + len(listed[k]) + bands[k])].tolist()
                    matched, first, end = align(listed[k], stretch, i - place - low, bands[k])
                    if matched >= coverage * len(listed[k]):
                        found.setdefault(text, set()).add((-matched, -matched / len(listed[k]), low + first, low + end, k))
        for text in sorted(found):
            best = []
            for one in sorted(found[text]):
                if all(one[3] <= other[2] or one[2] >= other[3] for other in best):
                    best.append(one)
            for _, share, first, end, k in sorted(best, key=lambda one: one[2]):
                yield text, k, -share, int(places[first]), int(places[end - 1]) + 1

    def run(batches):
        for batch in batches:
            for top, _, data, offsets in text_chunks(batch.column(1)):
                rows = [(top + text, names[k], *rest) for text, k, *rest in search(data, offsets)]
                if rows:
                    at, *rest = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, rest)], columns)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, license string, coverage double, first_word long, end_word long")
