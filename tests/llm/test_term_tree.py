import random
import re
from collections import Counter
from math import floor, log

import pytest

from hustings.llm import term_tree


def terms_of(text: str | None) -> list[str]:
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counted = [(i, Counter(terms_of(t))) for i, t in docs if i is not None and terms_of(t)]
    total, length = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, counts in counted:
            m = 100 - 75 + 75 * counts.total() * total // length
            score = sum(floor(1000 * log((2 * total + 2) / (2 * held[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms_of(text))
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize(("entries", "branch", "query_bytes"), [(2_000_000, 512, 1_000_000), (400, 8, 700)])
def test_results_match_full_scoring(spark, monkeypatch, odd_texts, entries, branch, query_bytes):
    monkeypatch.setattr(term_tree, "TREE_ENTRIES", entries)
    monkeypatch.setattr(term_tree, "BRANCH_DOCUMENTS", branch)
    monkeypatch.setattr(term_tree, "QUERY_BYTES", query_bytes)
    dice = random.Random(branch)
    words = [f"{w}{i}" for i in range(40) for w in ("a", "É", "Z")]
    common = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(dice.choices(words, common, k=dice.randint(1, 60))) for _ in range(400)]
    docs = list(enumerate([*texts, *texts[:40], *odd_texts])) + [(None, "a0 a1")]
    items = [(i, " ".join(dice.choices(words, k=dice.randint(1, 30)))) for i in range(40)]
    items += [(50, None), (51, "..."), (52, "unheard"), (53, texts[3]), (54, "don't the 日本 word Zebra"), (None, texts[5])]
    docs_table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    items_table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    rows = [tuple(r) for r in term_tree.search(docs_table, items_table).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_search(docs, items, 10)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert term_tree.search(some.limit(0), items).count() == 0
    assert term_tree.search(some, items.limit(0)).count() == 0
