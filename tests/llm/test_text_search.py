"""BM25 search against scores worked out one by one."""

import random
import re
from collections import Counter
from math import log

import pytest

from hustings.llm import text_search


def direct(docs, queries, k):
    """The same scores for every query and document, without an index."""
    counts = [(i, Counter(re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()))) for i, t in docs]
    mean = sum(sum(c.values()) for _, c in counts) / len(counts)
    held = Counter(w for _, c in counts for w in c)
    result = {}
    for q, text in queries:
        words = set(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()))
        scores = []
        for i, c in counts:
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            score = sum(log(1 + (len(docs) - held[w] + 0.5) / (held[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm) for w in words if c[w])
            if score:
                scores.append((-round(score, 9), i))
        if scores:
            result[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return result


@pytest.mark.parametrize("shard", [100, 2_000_000])
def test_search_equals_direct_scores(spark, monkeypatch, shard):
    monkeypatch.setattr(text_search, "SHARD_POSTINGS", shard)
    dice = random.Random(3)
    words = ["the", "of", "and", *(f"w{i}" for i in range(200))]
    weights = [80, 60, 40, *(200 / (i + 3) for i in range(200))]
    docs = [(i, " ".join(dice.choices(words, weights, k=dice.choice([1, 5, 40, 200])))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(430, None), (431, ""), (432, "The\tOF unique"), (433, "long word " * 3000)]
    queries = [d for d in docs if d[0] % 9 == 0 or d[0] > 425]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "doc_id long, text string")
    got = {}
    for r in text_search.search(table, asked, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    expected = direct(docs, queries, 5)
    assert got.keys() == expected.keys()
    for q, rows in expected.items():
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in rows], abs=1e-6)
        assert [i for i, _ in got[q]] == [i for i, _ in rows]


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (None, "a"), (2, None), (3, " ")], "doc_id long, text string")
    assert text_search.search(empty, some).collect() == []
    assert text_search.search(some, empty).collect() == []
    found = text_search.search(some.withColumn("score", some.doc_id), some)
    assert {(r.query_id, r["rank"], r.doc_id) for r in found.collect()} == {(1, 1, 1), (1, 2, None), (None, 1, None), (None, 2, 1)}
