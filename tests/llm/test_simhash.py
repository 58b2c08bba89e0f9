import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from hustings.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall("[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: dict[int, int]) -> dict[int, int]:
    lowest = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            for j in values:
                if (values[i] ^ values[j]).bit_count() <= 3 and lowest[j] < lowest[i]:
                    lowest[i], changed = lowest[j], True
    return lowest


def test_fingerprints_match_plain_count(odd_texts, monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    texts = [*odd_texts[:5], *odd_texts[6:], "ÀB c\td  E", "long " * 900]
    found = simhash.text_fingerprints(pa.array(texts)).view(np.uint64).tolist()
    assert found == [plain_fingerprint(t) for t in texts]


def test_groups_match_brute_force(spark):
    dice = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(0, 240, 6):
        base = dice.choices(words, k=dice.choice([1, 2, 40, 300]))
        for j in range(6):
            texts[i + j] = " ".join(w if dice.random() > 0.01 * j else dice.choice(words) for w in base)
    texts |= {300: None, 301: "", 302: " \n", 303: "x " * 50_000}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(0, texts[0], 0), (None, "w1", 0)], "doc_id long, text string, fingerprint int")
    rows = simhash.near_copies(docs).collect()
    values = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_components(values)
    assert len(rows) == len(texts) + 1
    assert {(r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in rows} == {(i, values[i], expected[i]) for i in texts}
    assert len(set(expected.values())) < len(texts) - 20
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_crowded_variants_lose_no_link(spark):
    """Few rows within reach, and fingerprints that share a half without being close."""
    dice = random.Random(5)
    values = set()
    for top in (0x0123456789ABCDEF, 0x0123456700000000):
        for _ in range(150):
            near = top ^ dice.getrandbits(32)
            values |= {near, near ^ 1 << dice.randrange(64) ^ 1 << dice.randrange(64) ^ 1 << dice.randrange(64)}
    values = sorted(values)
    table = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    expected = plain_components(dict(enumerate(values)))
    for reach in (8, 256):
        found = {r.node & (1 << 64) - 1: r.component & (1 << 64) - 1 for r in simhash.link_fingerprints(table, reach).collect()}
        pairs = {(values[i], values[j]) for i, j in expected.items() if i != j}
        assert pairs and all(found[a] == found[b] for a, b in pairs)
        assert len({found.get(v, v) for v in values}) == len(set(expected.values()))


def test_variant_hash_is_the_one_of_spark(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("a b c")).alias("h")).first()
    assert row.h & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"a b c", 42)
