"""The corpus jobs over a folder of Parquet tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm import bpe, decontaminate, jaccard, language_model, licenses, line_templates, repeats, simhash, term_tree, text_search, toxicity
from hustings.llm import token_counts as token_counter

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_vocabulary(file: str = MULTILINGUAL_RANKS) -> dict[bytes, int]:
    """Token bytes and ids of a rank file in the folder that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids, and report digests of both.

    ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the decoded bytes). Null texts count as empty.
    """
    ranks = read_vocabulary()
    encoded = bpe.encode(_table(spark, folder, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _crc_of_id(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside a held-out fifth.

    ``doc_id, held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _crc_of_id(5) == 0
    model = toxicity.train(documents, _table(spark, folder, "labels").where(~held_out))
    return toxicity.add_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a Jaccard coefficient of 0.75 or more."""
    return jaccard.similar_documents(_table(spark, folder, "documents"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand elsewhere too.

    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` (of the bytes left).
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents, with their coverage and places."""
    return licenses.find_notices(_table(spark, folder, "documents"), licenses.common_licenses())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, reworded ones included."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram model of the multilingual vocabulary."""
    return token_counter.count_tokens(_table(spark, folder, "documents"), token_counter.rank_scores(read_vocabulary()))


def closest_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match, by BM25, each document whose id is divisible by 100."""
    documents = _table(spark, folder, "documents")
    return text_search.search(documents, documents.where(F.col("doc_id") % 100 == 0))


def boilerplate_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines whose template recurs across them."""
    return line_templates.drop_boilerplate(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the bilinear model and a unigram base; a fifth is held out."""
    held_out = _crc_of_id(5) == 1
    scores = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document in hexadecimal, and the smallest id among its near-copies."""
    copies = simhash.near_copies(_table(spark, folder, "documents"))
    return copies.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their terms."""
    return term_tree.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
