"""Exact ranked search with documents kept as paths of a tree.

Each document is reduced to the terms that some query asks for, the commonest
first. Documents with the same first terms share a path, so a common term is a
few nodes near the root instead of a list of all its documents. A node knows
how often its term stands at most in a document below it, and the smallest
length factor there.

The search of a query goes down branch by branch, the most promising one first.
A branch (neighbouring subtrees with a few hundred documents) is left out when
its terms cannot reach the scores already found. Inside, the nodes on each path
bound the documents below them, and only documents that may still enter the
result are scored. Scores are whole numbers, so bounds and ties are exact.
"""

from __future__ import annotations

from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.arrays import text_chunks, word_hashes
from hustings.llm.storage import stored

QUERY_BYTES = 1_000_000
TREE_ENTRIES = 2_000_000
BRANCH_DOCUMENTS = 512


def _term_bytes() -> np.ndarray:
    """ASCII letters (lower-cased), digits and all bytes beyond ASCII stay; the others part terms."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalnum()]] = 0x20
    return table


TERM_BYTES = _term_bytes()


def _term_lists(texts: pa.Array, terms: np.ndarray | None = None):
    """Per slice of texts: first row, end row, terms per text, and the (text, term, count) entries.

    Terms are hashes, or codes into the sorted hashes ``terms`` if given; others are left out then.
    """
    for first, end, data, offsets in text_chunks(texts):
        hashes, lengths = word_hashes(TERM_BYTES[data], offsets)
        text = np.repeat(np.arange(len(lengths)), lengths)
        if terms is None:
            terms_here, codes = np.unique(hashes, return_inverse=True)
        else:
            codes = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[codes] == hashes
            text, codes, terms_here = text[known], codes[known], np.arange(len(terms))
        width = max(len(terms_here), 1)
        pairs, counts = np.unique(text * width + codes, return_counts=True)
        yield first, end, lengths, pairs // width, terms_here[pairs % width], counts


def _list_array(values: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32), pa.array(values))


def _vectors(texts: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """``id, n`` (all terms, with repeats), ``terms, counts`` of each text; only texts with a term."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)
    kind = texts.schema[0].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for first, end, lengths, text, codes, counts in _term_lists(batch.column(1), shared.value):
                rows = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(lengths), _list_array(codes.astype(np.int64), text, end - first),
                     _list_array(counts.astype(np.int64), text, end - first)], ["id", "n", "terms", "counts"])
                yield rows.filter(pa.array(lengths > 0))

    return texts.mapInArrow(run, f"id {kind}, n long, terms array<long>, counts array<long>")


def _holders(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term stands."""

    def run(batches):
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["term", "n"])

    rows = vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(size, np.int64)
    held[rows["term"].to_numpy(np.int64)] = rows["n"]
    return held


def part_score(count: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What a term adds per unit of its weight: more with its count, less with the document's length."""
    return 1_000_000_000 * count // (1000 * count + 8 * length_factor)


class TermTree:
    """Documents as paths of term ranks (0: the commonest term), in the order of a walk through the tree."""

    def __init__(self, owners: np.ndarray, ranks: np.ndarray, counts: np.ndarray, factors: np.ndarray, n_terms: int):
        order = np.lexsort((ranks, owners))
        owners, ranks, counts = owners[order], ranks[order], counts[order]
        bounds = np.searchsorted(owners, np.arange(len(factors) + 1))
        packed = ranks.astype(">u4").tobytes()
        paths = [packed[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        self.documents = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        place = np.empty(len(paths), np.int64)
        place[self.documents] = np.arange(len(paths))
        self.factors, self.n_terms = factors[self.documents], n_terms
        order = np.argsort(place[owners], kind="stable")
        self.at, self.ranks, self.counts = place[owners][order], ranks[order], counts[order]
        self.keys = self.at * n_terms + self.ranks
        self._make_nodes()
        self._make_branches()

    def _make_nodes(self) -> None:
        starts = np.searchsorted(self.at, np.arange(len(self.factors) + 1))
        depth = np.arange(len(self.at)) - starts[self.at]
        before = np.maximum(self.at - 1, 0)
        same = (self.at > 0) & (depth < (starts[before + 1] - starts[before]))
        same &= self.ranks[np.where(same, starts[before] + depth, 0)] == self.ranks
        parted = np.cumsum(~same)
        fresh = parted > (parted - ~same)[starts[self.at]]
        level = np.argsort(depth, kind="stable")
        first = np.flatnonzero(fresh[level])
        if not len(first):
            first = np.zeros(0, np.int64)
        last = np.append(first[1:], len(level))[:len(first)] - 1
        most = np.maximum.reduceat(self.counts[level], first) if len(first) else first
        least = np.minimum.reduceat(self.factors[self.at[level]], first) if len(first) else first
        rank, begin, end = self.ranks[level[first]], self.at[level[first]], self.at[level[last]] + 1
        order = np.lexsort((begin, rank))
        self.node_begin, self.node_end = begin[order], end[order]
        self.node_part = part_score(most, least)[order]
        size = len(self.factors) + 1
        self.node_begins = rank[order] * size + self.node_begin
        self.node_ends = rank[order] * size + self.node_end

    def _make_branches(self) -> None:
        """Best part of each term in each branch."""
        n = -(-len(self.factors) // BRANCH_DOCUMENTS)
        key = self.at // BRANCH_DOCUMENTS * self.n_terms + self.ranks
        order = np.argsort(key, kind="stable")
        self.branch_parts = np.zeros(n * self.n_terms, np.int64)
        if len(key):
            first = np.flatnonzero(np.append(True, np.diff(key[order]) > 0))
            most = np.maximum.reduceat(self.counts[order], first)
            least = np.minimum.reduceat(self.factors[self.at[order]], first)
            self.branch_parts[key[order][first]] = part_score(most, least)
        self.branch_parts = self.branch_parts.reshape(n, self.n_terms)

    def _bounds_below(self, begin: int, end: int, ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Most that each document from ``begin`` to ``end`` can score, from the nodes on its path."""
        size = len(self.factors) + 1
        first = np.searchsorted(self.node_ends, ranks * size + begin, "right")
        lengths = np.maximum(np.searchsorted(self.node_begins, ranks * size + end, "left") - first, 0)
        ends = np.cumsum(lengths)
        nodes = np.repeat(first - (ends - lengths), lengths) + np.arange(ends[-1])
        parts = (self.node_part[nodes] * np.repeat(weights, lengths)).astype(np.float64)
        change = np.bincount(np.maximum(self.node_begin[nodes], begin) - begin, parts, end - begin + 1)
        change -= np.bincount(np.minimum(self.node_end[nodes], end) - begin, parts, end - begin + 1)
        return np.cumsum(change[:-1])

    def _scores(self, places: np.ndarray, ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
        wanted = places[:, None] * self.n_terms + ranks
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        counts = np.where(self.keys[found] == wanted, self.counts[found], 0)
        return part_score(counts, self.factors[places][:, None]) @ weights

    def best(self, ranks: np.ndarray, weights: np.ndarray, k: int, least: int, order_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that score ``least`` or more, and their scores; ties go by ``order_of``."""
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds = self.branch_parts[:, ranks] @ weights
        for branch in np.argsort(-bounds, kind="stable"):
            if bounds[branch] < least:
                break
            begin = branch * BRANCH_DOCUMENTS
            end = min(begin + BRANCH_DOCUMENTS, len(self.factors))
            places = begin + np.flatnonzero(self._bounds_below(begin, end, ranks, weights) >= least)
            found = np.concatenate([found, self.documents[places]])
            scores = np.concatenate([scores, self._scores(places, ranks, weights)])
            kept = np.lexsort((order_of[found], -scores))[:k]
            kept = kept[scores[kept] >= least]
            found, scores = found[kept], scores[kept]
            if len(found) == k:
                least = int(scores[-1])
        return found, scores


def _search_trees(vectors: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], rank_of: np.ndarray, texts: int, length: int, k: int) -> DataFrame:
    """``query, id, score``: the best documents of each tree for each query."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, rank_of))
    kind = vectors.schema["id"].dataType.simpleString()

    def trees(batches, rank_of):
        ids, parts, size, seen = [], [], 0, 0
        for batch in batches:
            terms = batch.column(2)
            lengths = pc.list_value_length(terms).to_numpy()
            owners = np.repeat(np.arange(len(lengths)), lengths) + seen
            ids.append(batch.column(0))
            parts.append((owners, rank_of[terms.flatten().to_numpy()], batch.column(3).flatten().to_numpy()))
            parts[-1] += (25 + 75 * batch.column(1).to_numpy() * texts // length,)
            size, seen = size + len(owners) + len(lengths), seen + len(lengths)
            if size >= TREE_ENTRIES:
                yield pa.concat_arrays(ids), TermTree(*(np.concatenate(p) for p in zip(*parts)), len(rank_of))
                ids, parts, size, seen = [], [], 0, 0
        if seen:
            yield pa.concat_arrays(ids), TermTree(*(np.concatenate(p) for p in zip(*parts)), len(rank_of))

    def run(batches):
        queries, rank_of = shared.value
        least = np.ones(len(queries), np.int64)
        for ids, tree in trees(batches, rank_of):
            order_of = np.empty(len(ids), np.int64)
            order_of[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            found = []
            for q, (ranks, weights) in enumerate(queries):
                places, scores = tree.best(ranks, weights, k, int(least[q]), order_of)
                found.append((np.full(len(places), q), places, scores))
                if len(places) == k:
                    least[q] = scores[-1]
            query, places, scores = (np.concatenate(f) for f in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(places)), pa.array(scores)], ["query", "id", "score"])

    return vectors.mapInArrow(run, f"query long, id {kind}, score long")


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame | None:
    asked = queries.toArrow()
    rows = [np.frombuffer(h.as_buffer(), np.int64) for h in asked.column("hashes")]
    terms = np.unique(np.concatenate([*rows, np.zeros(0, np.int64)]).view(np.uint64))
    vectors = stored(_vectors(docs, terms), "vectors") if len(terms) else None
    texts, length = vectors.agg(F.count("*"), F.sum("n")).first() if vectors else (0, 0)
    if not texts:
        return None
    held = _holders(vectors, len(terms))
    order = np.argsort(-held, kind="stable")
    rank_of = np.empty(len(terms), np.int64)
    rank_of[order] = np.arange(len(terms))
    weights = np.array([floor(1000 * log((2 * texts + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    wanted = []
    for hashes, counts in zip(rows, asked.column("counts")):
        codes = np.searchsorted(terms, hashes.view(np.uint64))
        wanted.append((rank_of[codes], weights[codes] * np.frombuffer(counts.as_buffer(), np.int64)))
    found = _search_trees(vectors, wanted, rank_of, texts, length, k)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = stored(found.withColumn("rank", place).where(F.col("rank") <= k), "found")
    names = docs.sparkSession.createDataFrame(pa.table({"query": np.arange(len(rows)), "query_id": asked.column("id")}))
    return best.join(names, "query").select("query_id", "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` documents with the highest score above 0 for each query.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    A-Z lower-cased; a term repeated in a query counts as often. A term weighs
    more the fewer documents hold it; its part of a document's score grows with
    its count there and shrinks with the document's length. Ties go to the
    smaller id. Queries or documents without terms (null, empty) have no rows.
    Documents without an id are left out; a repeated document stands for itself
    each time, repeated query rows are answered once.

    Queries come to the driver in blocks of about ``QUERY_BYTES`` of text; each
    block takes a pass over the documents.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    kind = asked.schema[0].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for first, end, lengths, text, hashes, counts in _term_lists(batch.column(1)):
                cuts = np.searchsorted(text, np.arange(1, end - first))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *(
                    pa.array([x.tobytes() for x in np.split(values, cuts)], pa.binary()) for values in (hashes, counts.astype(np.int64)))],
                    ["id", "hashes", "counts"])

    results = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        results.append(_search_block(texts, part.mapInArrow(run, f"id {kind}, hashes binary, counts binary"), k))
    results = [r for r in results if r is not None]
    if not results:
        return docs.sparkSession.createDataFrame([], f"{query_id} {kind}, rank int, {id_col} {texts.schema[0].dataType.simpleString()}, score long")
    return reduce(DataFrame.unionByName, results).toDF(query_id, "rank", id_col, "score")
