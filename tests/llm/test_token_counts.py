"""Shared-prefix scores against a direct search over segmentations."""

import random

import regex

from hustings.llm.token_counts import PrefixScorer, count_tokens

PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SCORES = {bytes([i]): -5.0 for i in range(256)} | {b"wo": -4.5, b"rd": -4.0, b"wor": -6.0, b" word": -7.0, b"xx": -6.0, b"xxxx": -9.0, b"  ": -3.0}


def direct(word, scores):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        best.append(max((best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(max(0, end - 5), end) if word[s:end] in scores))
    return -best[-1][1]


def test_sorted_words_equal_direct_search():
    dice = random.Random(1)
    words = sorted({bytes(dice.choices(b"word x", k=dice.randint(1, 12))) for _ in range(500)})
    scorer = PrefixScorer(SCORES)
    assert [scorer.count(w) for w in words] == [direct(w, SCORES) for w in words]
    assert PrefixScorer({b"a": -1.0}).count(b"zaz") == 3


def test_documents(spark, odd_texts, tmp_path):
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").repartition(3).write.parquet(path)
    got = {r.doc_id: (r.n_pretokens, r.n_tokens) for r in count_tokens(spark.read.parquet(path), SCORES).collect()}
    split = {i: [w.encode() for w in PATTERN.findall(t or "")] for i, t in enumerate(odd_texts)}
    assert got == {i: (len(w), sum(direct(x, SCORES) for x in w)) for i, w in split.items()}
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), SCORES).collect() == []
