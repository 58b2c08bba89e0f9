"""Exact BM25 search: the best documents for each of many queries.

Documents are indexed in shards, each built and searched within a task. Every
shard weighs words by counts over all documents, so that its best documents
merge into the exact result. Word lists are pruned as in block-max MaxScore: lists
of frequent words, which alone lift no document into the result, are not
walked. Their largest entry in each block of documents bounds what they can
add, and only documents that can still reach the result are looked up there.

Queries are taken in blocks of bounded size. A block is searched in rounds, each
over several times the documents of all rounds before. The scores that a
document must reach by then go into the next round, so that the shards return
few documents that don't last. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from hustings.llm.arrays import text_chunks, word_hashes
from hustings.llm.storage import stored

QUERY_BYTES = 64_000_000
SHARD_POSTINGS = 2_000_000
DOCUMENT_BLOCK = 4
QUERIES_AT_ONCE = 256
ROUND_GROWTH = 4
FREQUENT_SHARE = 1 / 16
SATURATION, LENGTH_EFFECT = 1.2, 0.75


@dataclass
class Queries:
    """Distinct words of a block of queries, as codes into ``words``, and what the corpus says of each word."""

    ids: pa.Array
    words: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    weights: np.ndarray | None = None
    frequent: np.ndarray | None = None
    mean_length: float = 1.0
    floors: np.ndarray | None = None


def _distinct_words(queries: DataFrame) -> Queries:
    """Bring a block of queries to the driver, each as the hashes of its distinct words."""
    name = queries.columns[0]

    def run(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                hashes, counts = word_hashes(data, offsets)
                words = [np.unique(w).tobytes() for w in np.split(hashes, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(words, pa.binary())], [name, "words"])

    rows = queries.mapInArrow(run, f"`{name}` {queries.schema[0].dataType.simpleString()}, words binary").toArrow()
    hashes = [np.frombuffer(w.as_buffer(), np.uint64) for w in rows.column(1)]
    words, codes = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
    return Queries(rows.column(0).combine_chunks(), words, codes, np.cumsum([0, *map(len, hashes)]))


def _postings(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, word code and count of each pair of a text and one of ``words``; also all words per text."""
    hashes, lengths = word_hashes(data, offsets)
    codes = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    known = words[codes] == hashes
    text = np.repeat(np.arange(len(lengths)), lengths)
    pairs, counts = np.unique(text[known] * len(words) + codes[known], return_counts=True)
    return pairs // len(words), pairs % len(words), counts, lengths


def _weigh(docs: DataFrame, queries: Queries) -> Queries:
    """Add the weight of each word by the number of documents that hold it, and the mean document length."""
    words = docs.sparkSession.sparkContext.broadcast(queries.words)

    def run(batches):
        held, texts, length = np.zeros(len(words.value), np.int64), 0, 0
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                _, codes, _, lengths = _postings(data, offsets, words.value)
                held += np.bincount(codes, minlength=len(held))
                texts, length = texts + len(lengths), length + int(lengths.sum())
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [-1, -2])), pa.array(np.append(held[seen], [texts, length]))], ["code", "n"])

    rows = docs.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(len(queries.words) + 2, np.int64)
    held[rows["code"]] = rows["n"]
    texts, length, held = held[-1], held[-2], held[:-2]
    queries.weights = np.log1p((texts - held + 0.5) / (held + 0.5))
    queries.frequent = np.flatnonzero(held > FREQUENT_SHARE * texts)
    queries.mean_length = max(length / max(texts, 1), 1.0)
    queries.floors = np.zeros(len(queries.ids))
    return queries


class Shard:
    """Word lists of some documents, those of frequent words as a matrix with the largest entry per block."""

    def __init__(self, ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]], queries: Queries):
        self.ids = pa.concat_arrays(ids)
        text, codes, counts, lengths = (np.concatenate(p) for p in zip(*parts))
        self.size = len(lengths)
        norm = SATURATION * (1 - LENGTH_EFFECT + LENGTH_EFFECT * lengths[text] / queries.mean_length)
        scores = (queries.weights[codes] * counts * (SATURATION + 1) / (counts + norm))
        column = np.full(len(queries.words), -1)
        column[queries.frequent] = np.arange(len(queries.frequent))
        often = column[codes] >= 0
        self.matrix = np.zeros((self.size, len(queries.frequent)))
        self.matrix[text[often], column[codes[often]]] = scores[often]
        self.peaks = np.maximum.reduceat(self.matrix, np.arange(0, self.size, DOCUMENT_BLOCK), axis=0)
        text, codes, scores = text[~often], codes[~often], scores[~often]
        order = np.argsort(codes, kind="stable")
        self.texts, self.scores = text[order], scores[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(queries.words)))])
        self.place = np.empty(self.size, np.int64)
        self.place[pc.sort_indices(self.ids, null_placement="at_start").to_numpy()] = np.arange(self.size)

    def _scores(self, walked: np.ndarray, texts: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return walked[texts] + np.ascontiguousarray(self.matrix[np.ix_(texts, columns)]).sum(1)

    def most(self, columns: list[np.ndarray]) -> np.ndarray:
        """What the frequent words of some queries add at most, per query and block."""
        asked = np.zeros((len(columns), self.peaks.shape[1]))
        for row, c in zip(asked, columns):
            row[c] = 1
        return asked @ self.peaks.T

    def best(self, rare: np.ndarray, columns: np.ndarray, most: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best texts that score ``floor`` or more, and their scores; ties go to the smaller id."""
        first, lengths = self.starts[rare], self.starts[rare + 1] - self.starts[rare]
        ends = np.cumsum(lengths)
        entries = np.repeat(first - (ends - lengths), lengths) + np.arange(lengths.sum())
        walked = np.bincount(self.texts[entries], self.scores[entries], minlength=self.size)
        bound = walked + np.repeat(most, DOCUMENT_BLOCK)[:self.size]
        if self.size > k:
            likely = np.argpartition(bound, self.size - k)[self.size - k:]
            floor = max(floor, self._scores(walked, likely, columns).min())
        texts = np.flatnonzero((bound >= floor * (1 - 1e-9)) & (bound > 0))
        scores = self._scores(walked, texts, columns)
        good = (scores >= floor) & (scores > 0)
        texts, scores = texts[good], scores[good]
        order = np.lexsort((self.place[texts], -scores))[:k]
        return texts[order], scores[order]


def _shards(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[Shard]:
    """Shards of bounded size; each document also counts for its row in the matrix of frequent words."""
    row_size = 1 + len(queries.frequent) // 8
    ids, parts, size, texts = [], [], 0, 0
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column(1)):
            text, *rest = _postings(data, offsets, queries.words)
            ids.append(batch.column(0).slice(first, end - first))
            parts.append((text + texts, *rest))
            size, texts = size + len(text) + row_size * (end - first), texts + end - first
            if size >= SHARD_POSTINGS:
                yield Shard(ids, parts, queries)
                ids, parts, size, texts = [], [], 0, 0
    if ids:
        yield Shard(ids, parts, queries)


def _search_shards(docs: DataFrame, queries: Queries, id_type: str, k: int) -> DataFrame:
    """``query, query_id, doc, score``: each shard's best documents for each query of a block."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    doc_type = docs.schema[0].dataType.simpleString()

    def run(batches):
        queries = shared.value
        often = np.isin(queries.codes, queries.frequent)
        split = [(c[~o], np.searchsorted(queries.frequent, c[o])) for c, o in
                 zip(np.split(queries.codes, queries.starts[1:-1]), np.split(often, queries.starts[1:-1]))]
        floors = queries.floors.copy()
        for shard in _shards(batches, queries):
            found = []
            for q, (rare, columns) in enumerate(split):
                if q % QUERIES_AT_ONCE == 0:
                    most = shard.most([c for _, c in split[q:q + QUERIES_AT_ONCE]])
                texts, scores = shard.best(rare, columns, most[q % QUERIES_AT_ONCE], k, floors[q])
                found.append((np.full(len(texts), q), texts, scores))
                if len(texts) == k:
                    floors[q] = scores[-1]
            query, texts, scores = (np.concatenate(f) for f in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(query), queries.ids.take(pa.array(query)), shard.ids.take(pa.array(texts)), pa.array(scores)],
                                             ["query", "query_id", "doc", "score"])

    return docs.mapInArrow(run, f"query long, query_id {id_type}, doc {doc_type}, score double")


def _search_block(docs: DataFrame, queries: Queries, id_type: str, k: int) -> DataFrame:
    """The best documents for each query of a block, with their rank."""
    tasks = docs.rdd.getNumPartitions()
    rounds = ceil(log(tasks, ROUND_GROWTH))
    place = F.pmod(F.xxhash64("doc"), F.lit(ROUND_GROWTH ** rounds))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    best, begin = None, 0
    for turn in range(rounds + 1):
        end = ROUND_GROWTH ** turn
        some = docs.where((place >= begin) & (place < end))
        if turn < rounds:
            some = some.repartition(ceil(tasks * (end - begin) / ROUND_GROWTH ** rounds))
        found = _search_shards(some, queries, id_type, k)
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "found")
        if turn < rounds:
            reached = best.where(F.col("rank") == k).select("query", "score").toPandas()
            queries.floors[reached["query"]] = reached["score"]
        begin = end
    return best


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "doc_id", query_text: str = "text") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` documents of ``docs`` with the highest BM25 score for each query.

    Words are lower-cased runs without blanks; a word repeated in a query counts
    once. Ties go to the smaller id. Documents without any word of a query are
    not returned, so queries without words (null or empty) have no rows.
    Repeated query rows are answered once, repeated documents stand each for itself.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    wanted = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text")).where("text is not null").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // QUERY_BYTES + 1
    results = []
    for part in range(parts):
        block = _distinct_words(wanted.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(parts)) == part))
        if len(block.words):
            results.append(_search_block(rows, _weigh(rows.select("text"), block), wanted.schema[0].dataType.simpleString(), k))
    if not results:
        schema = StructType([wanted.schema[0], StructField("rank", IntegerType()), StructField(id_col, rows.schema[0].dataType), StructField("score", DoubleType())])
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, results).select("query_id", "rank", F.col("doc").alias(id_col), "score")
