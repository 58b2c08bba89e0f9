"""Removal of repeated strings against a count of every string."""

import random
from collections import Counter

import pytest

from hustings.llm import repeats
from hustings.llm.repeats import remove_repeats


def expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(t)))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [60, 100])
def test_equals_count_of_all_strings(spark, odd_texts, length):
    dice = random.Random(length)
    letters = "abcdefgh ñ"
    pool = ["".join(dice.choices(letters, k=dice.randint(20, 400))) for _ in range(12)]
    texts = [t if t is None or len(t) < 3000 else t[:700] for t in odd_texts[:40]]
    for _ in range(60):
        texts.append("".join(dice.choice(pool)[dice.randint(0, 9):] if dice.random() < 0.6 else "".join(dice.choices(letters, k=70))
                             for _ in range(dice.randint(1, 5))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length).collect()}
    assert got == dict(enumerate(expected(texts, length)))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab" * 40 + str(10 ** 60))] * 2 + [(None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs, 50).collect()) == [0, 141, 141]
    assert remove_repeats(docs.limit(0), 50).collect() == []


def test_passage_with_many_surroundings(spark):
    dice = random.Random(3)
    passage, ends = ("".join(dice.choices("abcdefgh", k=k)) for k in (130, 40))
    texts = ["".join(dice.choices("ijklmnop", k=90)) + ends[:i % 30] + passage + "".join(dice.choices("ijklmnop", k=90)) for i in range(60)]
    texts += texts[:5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for length in (100, 160):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length, crowd=20).collect()}
        assert got == dict(enumerate(expected(texts, length)))


def test_only_recurring_anchors_travel_and_without_their_shared_bytes(spark, monkeypatch):
    dice = random.Random(9)
    own, passage = (lambda k: "".join(dice.choices("abcdefgh", k=k))), "".join(dice.choices("ijklmnop", k=300))
    docs = spark.createDataFrame([(i, own(2000) + passage * (i < 2) + own(2000)) for i in range(6)], "doc_id long, text string")
    sent, compared = [], repeats._compared
    monkeypatch.setattr(repeats, "_compared", lambda rows, length: sent.extend(rows.collect()) or compared(rows, length))
    assert sorted(r.n_removed for r in remove_repeats(docs, 200).collect()) == [0, 0, 0, 0, 300, 300]
    assert 0 < len(sent) < 20
    assert max(len(r.bytes) for r in sent) < 200


def test_a_text_travels_once_however_often_it_holds_a_crowded_passage(spark, monkeypatch):
    dice = random.Random(5)
    passage = "".join(dice.choices("abcdefgh", k=260))
    texts = ["".join("".join(dice.choices("ijklmnop", k=20)) + passage for _ in range(8)) for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    alone, sent = repeats._recurring, []

    class Watched:
        def __init__(self, rows):
            self.rows = rows

        def union(self, crowds):
            sent.extend(crowds.collect())
            return self.rows.union(crowds)

    monkeypatch.setattr(repeats, "_recurring", lambda rows: Watched(alone(rows)))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, 200, crowd=20).collect()}
    assert got == dict(enumerate(expected(texts, 200)))
    assert len(sent) == len({r.doc for r in sent}) == 6
