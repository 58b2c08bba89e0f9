"""The unigram base against a plain count, and the model against the base on held-out texts."""

import re
from collections import Counter
from math import log10

import numpy as np
from pyspark.sql import functions as F

from hustings.llm.language_model import START, _row_sums, own_classes, score_texts, train_bilinear, train_on_all


def tokens(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table)) + [None]


def test_base_equals_plain_count(spark, odd_texts, tmp_path):
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").repartition(3).write.parquet(path)
    got = {r.doc_id: r for r in score_texts(spark.read.parquet(path), F.col("doc_id") % 3 != 0).collect()}
    count = Counter(w for i, t in enumerate(odd_texts) if i % 3 for w in tokens(t))
    total, smooth = sum(count.values()), log10(sum(count.values()) + 0.5 * (len(count) + 1))
    assert len(got) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        words = tokens(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in count for w in words), total)
        assert abs(got[i].base_score - sum(log10(count[w] + 0.5) - smooth for w in words)) < 1e-6 * len(words) + 1e-9
        assert got[i].score < 0


def test_model_beats_base_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = score_texts(docs, F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_probabilities_sum_to_one():
    classes = np.random.default_rng(0).integers(0, START, 600)
    model = train_bilinear(classes, np.array([600]), rounds=1)
    before = np.full((START, 4), 3)
    assert abs(np.exp(model.log_probabilities(before, np.arange(START))).sum() - 1) < 1e-4


def test_every_row_trains_and_classes_grow(spark):
    texts = spark.createDataFrame([(i, "one two three") for i in range(4000)], "doc_id long, text string").repartition(3)
    share = np.full(START, 1 / START)
    model, seen = train_on_all(texts, {b"one": 0, b"two": 1, b"three": 2}, share, rounds=2)
    assert seen == 16_000 and len(model.bias) == START
    assert own_classes(10 ** 9) > own_classes(10 ** 7) > own_classes(1000)


def test_texts_are_read_once_for_all_rounds(spark, tmp_path):
    seen = str(tmp_path / "seen")

    def noted(batches):
        with open(seen, "a") as file:
            file.write("read ")
        yield from batches

    rows = spark.createDataFrame([(0, "one two"), (1, None), (2, ""), (3, "one two")], "doc_id long, text string").coalesce(1)
    texts = rows.mapInArrow(noted, rows.schema)
    _, tokens = train_on_all(texts, {b"one": 0, b"two": 1}, np.full(START, 1 / START), rounds=3)
    assert open(seen).read() == "read " and tokens == 8


def test_row_sums_equal_plain_addition():
    values = np.arange(12, dtype=np.float32).reshape(6, 2)
    for kind in (np.int16, np.int64):
        total = _row_sums(np.array([3, 0, 3, 3, 1, 0], kind), values, 5)
        assert total.tolist() == [[12, 14], [8, 9], [0, 0], [10, 13], [0, 0]]
    assert _row_sums(np.array([2], np.int16), values[:1], 3).tolist() == [[0, 0], [0, 0], [0, 1]]
