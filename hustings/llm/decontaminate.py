"""Benchmark passages found in documents, reworded ones included.

Passages of documents and benchmark items are set in a latent space: hashed
words weighted by their rarity, reduced by a randomised singular value
decomposition that is worked out over the cluster. Items near a passage in
that space are candidates; the longest common subsequence of words decides,
together with the item's answer where it has one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import text_chunks, word_hashes

FEATURE_BITS = 16
HALF = 16
PARTS = 32
# Columns of the random matrix of a fit: more than the space keeps, for accuracy.
COLUMNS = 128
# Each task of a fit sends sums as large as the whole space, so it takes at least about so many runs of words.
FIT_RUNS = 2_000_000
SEARCH_BYTES = 200_000


def half_passages(data: np.ndarray, offsets: np.ndarray, half: int = HALF) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word features of texts, first word of each run of ``half`` words, its text, and words per text."""
    hashes, counts = word_hashes(data, offsets)
    runs = -(-counts // half)
    text = np.repeat(np.arange(len(counts)), runs)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    first = (np.cumsum(counts) - counts)[text] + half * inside
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), first, text, counts


@dataclass
class LatentSpace:
    """Rarity of each hashed word, and its place in the space (already weighted)."""

    rarity: np.ndarray
    places: np.ndarray

    def passages(self, features: np.ndarray, first: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Unit vectors of passages: each run of words together with the next one of its text."""
        if not len(first):
            return np.zeros((0, self.places.shape[1]), np.float32)
        runs = np.add.reduceat(self.places[features], first)
        sums = runs.copy()
        sums[:-1] += runs[1:] * (text[1:] == text[:-1])[:, None]
        return sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]


def word_rarity(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Inverse frequency of each hashed word over all runs of words of all texts, and the number of runs."""

    def run(batches):
        counts, runs = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                features, first, _, _ = half_passages(data, offsets)
                counts += np.bincount(features, minlength=len(counts))
                runs += len(first)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], runs))], ["feature", "n"])

    rows = docs.mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << FEATURE_BITS) + 1)
    counts[rows["feature"]] = rows["n"]
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)).clip(0).astype(np.float32), int(counts[-1])


def fit_space(docs: DataFrame, items: list[str], rarity: np.ndarray, runs: int, rank: int = 96) -> LatentSpace:
    """Randomised decomposition of the runs of words of all texts and all items.

    How often words share a run makes a symmetric matrix. Its product with a
    sparse random one takes a single pass on the cluster and holds enough to
    work out the leading directions (Nystrom's method); what returns has as
    many rows as hashed words. All directions get the same strength, so that
    common words don't outweigh the others.
    """
    spark = docs.sparkSession
    dice = np.random.default_rng(0)
    column, sign = dice.integers(0, COLUMNS, len(rarity)), dice.choice(np.float32([-1, 1]), len(rarity))
    # The last place stands for no word.
    shared = spark.sparkContext.broadcast((np.append(column, 0), np.append(sign * rarity, np.float32(0))))

    def run(batches):
        total = np.zeros((1 + (1 << FEATURE_BITS)) * COLUMNS)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), SEARCH_BYTES):
                _add_products(total, data, offsets, *shared.value)
        parts = np.split(total[:-COLUMNS], PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS)), pa.array([x.astype(np.float32).tobytes() for x in parts])], ["part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x.as_buffer(), np.float32) for x in table.column("sums"))
        return pa.table([table.column("part").slice(0, 1), pa.array([np.asarray(sums, np.float32).tobytes()])], ["part", "sums"])

    total = np.zeros((1 + len(rarity)) * COLUMNS, np.float32)
    _add_products(total, *_joined(items), *shared.value)
    total = total[:-COLUMNS].reshape(-1, COLUMNS)
    total *= np.float32(10)
    parts = np.split(total, PARTS)
    few = docs.coalesce(max(spark.sparkContext.defaultParallelism, runs // FIT_RUNS))
    for row in few.mapInArrow(run, "part long, sums binary").groupBy("part").applyInArrow(add, "part long, sums binary").toLocalIterator():
        parts[row.part] += np.frombuffer(row.sums, np.float32).reshape(parts[row.part].shape)
    shared.destroy()
    total *= rarity[:, None]
    core = np.zeros((COLUMNS, COLUMNS))
    for part, at, signs in zip(parts, np.split(column, PARTS), np.split(sign, PARTS)):
        np.add.at(core, at, part * signs[:, None])
    spread, turn = np.linalg.eigh(sum(p.T @ p for p in (x.astype(np.float64) for x in parts)))
    spread = np.sqrt(np.maximum(spread, 1e-12 * max(spread[-1], 1e-9)))
    strength, lead = np.linalg.eigh((turn * spread).T @ np.linalg.pinv((core + core.T) / 2, 1e-6, hermitian=True) @ (turn * spread))
    lead = lead[:, -rank:] / np.sqrt(np.maximum(strength[-rank:], 1e-6 * max(strength[-1], 1e-9)))
    by = (turn / spread) @ lead
    return LatentSpace(rarity, np.concatenate([(p @ by).astype(np.float32) for p in parts]) * rarity[:, None])


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = [t.encode("utf-8") for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


def _add_products(total: np.ndarray, data: np.ndarray, offsets: np.ndarray, column: np.ndarray, weight: np.ndarray) -> None:
    """Add, for each word of these texts, the weights of all words of its run to the word's row, each in its own column."""
    features, first, _, _ = half_passages(data, offsets)
    runs = np.full((len(first), HALF), len(column) - 1)
    runs[np.arange(HALF) < np.diff(np.append(first, len(features)))[:, None]] = features
    rows, columns, weights = runs * COLUMNS, column[runs], weight[runs].astype(total.dtype)
    for turn in range(HALF):
        np.add.at(total, (rows + np.roll(columns, turn, 1)).ravel(), np.roll(weights, turn, 1).ravel())


class Item:
    """A benchmark item's words as bit masks, for the longest common subsequence."""

    def __init__(self, words: np.ndarray, answer: np.ndarray):
        self.size = len(words)
        self.masks: dict[int, int] = {}
        for i, w in enumerate(words.tolist()):
            self.masks[w] = self.masks.get(w, 0) | 1 << i
        self.answer = answer.tolist()

    def common(self, words: list[int]) -> int:
        full = (1 << self.size) - 1
        row, masks = full, self.masks
        for w in words:
            found = row & masks.get(w, 0)
            if found:
                row = ((row + found) | (row - found)) & full
        return self.size - row.bit_count()


def half_for(size: int) -> int:
    """Passages are twice as long as this: short enough that an item of ``size`` words stands out in one."""
    return HALF if size >= 15 else HALF // 2 if size >= 8 else HALF // 4


def item_pieces(size: int) -> list[tuple[int, int]]:
    """An item in pieces as long as a passage, each half over the last; items up to three halves stay whole."""
    if size <= 3 * HALF:
        return [(0, size)]
    return [(min(a, size - 2 * HALF), min(a, size - 2 * HALF) + 2 * HALF) for a in range(0, size - HALF, HALF)]


def _piece_vectors(space: LatentSpace, words: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per passage length in use: its half, the item of each piece, and the pieces as unit columns."""
    pieces: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, w in enumerate(words):
        places = space.places[(w >> np.uint64(64 - FEATURE_BITS)).astype(int)]
        pieces.setdefault(half_for(len(w)), []).extend((i, places[a:b].sum(0)) for a, b in item_pieces(len(w)))
    found = []
    for half, members in sorted(pieces.items()):
        vectors = np.array([v for _, v in members])
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
        found.append((half, np.array([i for i, _ in members]), vectors.T.astype(np.float32)))
    return found


def find_leaks(docs: DataFrame, items: DataFrame, near: float = 0.55, common: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text", answer_col: str | None = None) -> DataFrame:
    """``id_col, item_id, first_word, overlap``: items found in a document, each once, at its best place.

    ``overlap`` is the share of the item's words that follow in order within a
    stretch of the document half as long again as the item. With ``answer_col``
    an item's answer words must stand there too. Items and texts without words
    match nothing. ``items`` is a benchmark and is held in memory, at some
    bytes per word. Long items are looked for piece by piece, short ones in
    shorter passages.
    """
    rows = [r for r in items.select(item_col, item_text, *([answer_col] if answer_col else [])).dropDuplicates().collect() if (r[1] or "").strip()]
    texts = [r[1] for r in rows]
    column = docs.select(text_col)
    space = fit_space(column, texts, *word_rarity(column))
    words = [word_hashes(*_joined([t]))[0] for t in texts]
    answers = [word_hashes(*_joined([r[2] or ""]))[0] if answer_col else np.zeros(0, np.uint64) for r in rows]
    held = [np.unique((w >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)) | i << FEATURE_BITS for i, w in enumerate(words)]
    shared = docs.sparkSession.sparkContext.broadcast(
        (space, [Item(w, a) for w, a in zip(words, answers)], _piece_vectors(space, words), np.concatenate([*held, [1 << 62]])))
    names = [r[0] for r in rows]
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (items, item_col)))

    def search(hashes, first, text, ends, candidates):
        items = shared.value[1]
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for run, i in candidates:
            if best.get((int(text[run]), i), (0.0, 0))[0] == 1:
                continue
            item, end = items[i], int(ends[text[run]])
            begin = int(ends[text[run] - 1]) if text[run] else 0
            window = item.size + item.size // 2
            at = max(begin, int(first[run]) - item.size)
            stop = min(end, int(first[run]) + 2 * HALF + item.size)
            if item.common(hashes[at:stop]) < common * item.size:
                continue
            for start in range(at, max(at + 1, stop - window + 1), max(1, item.size // 8)):
                stretch = hashes[start:min(start + window, stop)]
                share = item.common(stretch) / item.size
                if share >= common and all(a in stretch for a in item.answer):
                    key = (int(text[run]), i)
                    best[key] = max(best.get(key, (0.0, 0)), (share, begin - start))
        return best

    def run(batches):
        space, items, groups, held = shared.value
        enough = np.array([0.9 * common * min(item.size, 3 * half_for(item.size) // 2) for item in items])
        for batch in batches:
            for top, _, data, offsets in text_chunks(batch.column(1), SEARCH_BYTES):
                best = {}
                for half, owners, vectors in groups:
                    features, first, text, counts = half_passages(data, offsets, half)
                    if not len(first):
                        continue
                    close = np.argwhere(space.passages(features, first, text) @ vectors >= near)
                    close[:, 1] = owners[close[:, 1]]
                    close = np.unique(close, axis=0)
                    at = first[close[:, 0], None] + np.arange(2 * half)
                    inside = at < np.cumsum(counts)[text[close[:, 0]], None]
                    keys = features[np.minimum(at, len(features) - 1)] | close[:, 1, None] << FEATURE_BITS
                    shared_words = (held[np.searchsorted(held, keys)] == keys) & inside
                    close = close[shared_words.sum(1) >= enough[close[:, 1]]]
                    if len(close):
                        best |= search(word_hashes(data, offsets)[0].tolist(), first, text, np.cumsum(counts), close.tolist())
                if best:
                    found = [(t, names[i], -at, share) for (t, i), (share, at) in sorted(best.items())]
                    if found:
                        at, item, place, share = zip(*found)
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at) if top == 0 else pa.array([top + x for x in at])),
                                                          pa.array(item), pa.array(place, pa.int64()), pa.array(share)], columns)

    columns = [id_col, "item_id", "first_word", "overlap"]
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, item_id {item_type}, first_word long, overlap double")
