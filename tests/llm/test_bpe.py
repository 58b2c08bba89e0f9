"""Encoding against the library's whole-text encoder, and the round trip."""

import os

import pytest
import tiktoken

from hustings.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_equals_whole_text_encoder(spark, ranks, odd_texts, tmp_path):
    path = str(tmp_path / "docs")
    rows = [(i % 300, t, "clash") for i, t in enumerate(odd_texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3).write.parquet(path)
    encoder = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode(bpe.encode(spark.read.parquet(path), ranks), ranks).collect()
    expected = sorted((i, encoder.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in got) == expected


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, ranks), ranks).collect() == []


def test_null_ids_decode_to_null(spark, ranks):
    encoded = spark.createDataFrame([(1, None), (2, []), (3, [5, 6])], "doc_id long, ids array<int>")
    tokens = {v: k for k, v in ranks.items()}
    got = {r.doc_id: r.decoded and bytes(r.decoded) for r in bpe.decode(encoded, ranks).collect()}
    assert got[1] is None and got[3] == tokens[5] + tokens[6]
