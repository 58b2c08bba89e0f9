"""Benchmark items planted in texts, copied and reworded; unrelated texts stay out."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.llm.arrays import word_hashes
from hustings.llm.decontaminate import FEATURE_BITS, find_leaks, fit_space, word_rarity


def test_copies_and_rewordings(spark, odd_texts):
    dice = random.Random(2)
    vocabulary = ["".join(dice.choices("abcdefghijklmnop", k=dice.randint(3, 8))) for _ in range(4000)]
    items = [(i, " ".join(dice.choices(vocabulary, k=dice.randint(15, 60))), vocabulary[i]) for i in range(20)]
    texts, expected = list(odd_texts[:30]), set()
    for i in range(200):
        words = dice.choices(vocabulary, k=dice.randint(50, 400))
        if i < 40:
            planted = items[i % 20][1].split()
            if i >= 20:
                planted[5] = "other"
                del planted[9]
            place = dice.randint(0, len(words))
            words[place:place] = planted
            expected.add((len(texts), i % 20))
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int").repartition(4)
    table = spark.createDataFrame([*items, (50, None, ""), (51, " ", "")], "item_id long, text string, answer string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()} == expected
    assert find_leaks(docs, table, answer_col="answer").count() == 0
    assert find_leaks(docs.limit(0), table).collect() == [] == find_leaks(docs, table.limit(0)).collect()


@pytest.mark.parametrize("size", [5, 8, 12, 30, 120, 240, 400])
def test_copies_of_any_length_are_found(spark, size):
    dice = random.Random(size)
    vocabulary = ["".join(dice.choices("abcdefghijklmnop", k=dice.randint(3, 8))) for _ in range(4000)]
    items = [(i, " ".join(dice.choices(vocabulary, k=size))) for i in range(20)]
    texts = [dice.choices(vocabulary, k=dice.randint(50, 400)) for _ in range(120)]
    for i, (_, item) in enumerate(items):
        place = dice.randint(0, len(texts[i]))
        texts[i][place:place] = item.split()
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()]
    assert len(found) == len(set(found)) >= 18 and all(a == b for a, b in found)


def test_the_space_reflects_every_text(spark):
    texts = [f"common{i % 50} common{i % 7} filler{i % 90} other{i % 11}" for i in range(6000)]
    near = ["amber", "cobalt"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)

    def likeness(docs):
        space = fit_space(docs, ["an item"], *word_rarity(docs))
        a, b = (space.places[int(word_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]))[0][0] >> np.uint64(64 - FEATURE_BITS))]
                for w in near)
        return float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-9))

    # The added texts are few and come last by hash.
    together = (spark.range(2000).select(F.concat(F.lit(" ".join(near) + " word"), F.col("id").cast("string")).alias("text"))
                .orderBy(F.xxhash64("text").desc()).limit(40))
    assert likeness(docs) == 0
    assert likeness(docs.unionByName(together)) > 0.9
