"""The similarity join against all pairs, and components against a simple search."""

import random
import re

import numpy as np
import pytest

from hustings.llm import components, jaccard
from hustings.llm.components import connected_components


def shingles(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    ids = sorted(i for i in sets if sets[i])
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {(i, len(sets[i]), c) for i, c in groups(sets, links).items()}


@pytest.mark.parametrize("long_column", [24, 3])
def test_equals_all_pairs(spark, odd_texts, monkeypatch, long_column):
    monkeypatch.setattr(jaccard, "LONG_COLUMN", long_column)
    dice = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = dice.choices(vocabulary, k=40)
    texts = list(odd_texts[:60])
    for _ in range(12):
        base = dice.choices(vocabulary, k=dice.randint(4, 90)) + passage * dice.randint(0, 1)
        for _ in range(dice.randint(1, 12)):
            copy = list(base)
            for _ in range(dice.randint(0, 3)):
                copy[dice.randrange(len(copy))] = dice.choice(vocabulary)
            texts.append(dice.choice([" ", "\n"]).join(copy).capitalize())
    rows = [(i * 3 + 1, t) for i, t in enumerate(dice.sample(texts, len(texts)))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(5)
    got = {tuple(r) for r in jaccard.similar_documents(docs).collect()}
    assert got == expected(rows)


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("chunk_rows", [500_000, 20])
def test_components_of_paths_and_stars(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(components, "CHUNK_ROWS", chunk_rows)
    dice = random.Random(5)
    path = dice.sample(range(100), 100)
    links = list(zip(path, path[1:])) + [(200, i) for i in range(201, 240)] + [(300, 300), (401, 400), (400, 401)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups(nodes, [x for x in links if x[0] != x[1]])


def test_bit_maps_bound_the_overlap_closely():
    dice = np.random.default_rng(1)
    for size, other_size, shared in ((300, 300, 200), (40, 900, 40), (5, 6, 0), (700, 650, 600)):
        pool = dice.integers(0, 1 << 48, size + other_size, dtype=np.uint64)
        one, other = (jaccard.spread_of(x) for x in (pool[:size], pool[size - shared:size - shared + other_size]))
        width = min(len(one), len(other))
        most = jaccard.most_shared(jaccard.fold(one, width), jaccard.fold(other, width), size, other_size)
        assert shared <= most <= shared + 0.3 * (min(size, other_size) - shared) + 2
