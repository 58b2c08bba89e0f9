"""Held-out accuracy of the toxicity scores, and rows that hold next to nothing."""

import numpy as np

from hustings.llm import queries, toxicity
from hustings.llm.arrays import segment_sums


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = np.array([r.toxic for r in rows])
    order = np.argsort(np.argsort([r.score for r in rows]))
    area = (order[toxic == 1].mean() - (toxic.sum() - 1) / 2) / (len(toxic) - toxic.sum())
    assert area > 0.9
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.93


def test_odd_rows_keep_their_columns(spark, odd_texts):
    # Insults and filler made up for the test.
    clean = ["the quick morning river runs over stones number " + "abcdefgh"[i % 8] * 4 for i in range(40)]
    model = toxicity.fit(clean + [c + " you wretched gnurkel" for c in clean], np.repeat([0, 1], 40))
    docs = spark.createDataFrame([(t, 1.5) for t in odd_texts] + [("a gnur-kel here", 0.0), ("a g n u r k e l here", 0.0)], "text string, toxicity double")
    rows = toxicity.add_scores(docs, model).collect()
    assert len(rows) == len(odd_texts) + 2 and docs.columns == ["text", "toxicity"]
    assert all(0 <= r.toxicity <= 1 for r in rows)
    found = {r.text: r.toxicity for r in rows}
    assert found["a gnur-kel here"] > 0.5 and found["a g n u r k e l here"] > 0.5 and found[None] < 0.5


def test_one_label_only_and_empty_table(spark):
    model = toxicity.fit(["a b c"], np.array([0]))
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.add_scores(docs, model).collect() == []
    labels = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels).document[1] == 0


def test_word_scores_equal_direct_kernel():
    letters, sizes = np.frombuffer(bytes([1, 2, 3, 4, 2, 5, 1]), np.uint8), np.array([4, 3])
    weights = np.random.default_rng(0).normal(size=toxicity.TRIPLES).astype(np.float32)
    expected = []
    for word in ([1, 2, 3, 4], [2, 5, 1]):
        expected.append(sum(toxicity.DECAY ** (b - 2) * weights[word[i] * 1024 + word[i + a] * 32 + word[i + b]]
                            for i in range(len(word)) for a, b in toxicity.GAPS if i + b < len(word)))
    total = sum(d * weights[t] * fits for t, d, fits in toxicity.triples(letters, sizes))
    assert np.allclose(segment_sums(total, sizes), expected, atol=1e-5)
