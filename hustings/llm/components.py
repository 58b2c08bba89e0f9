"""Connected components of a graph given as a table of links, without gathering it anywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.storage import stored

CHUNK_ROWS = 500_000
LINKS = "a long, b long"


def _as_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes from which these links lead to a smaller one, and the smallest one they lead to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    top = np.arange(len(nodes))
    while True:
        one, other = top[at[:len(a)]], top[at[len(a):]]
        if (one == other).all():
            moved = np.flatnonzero(top != np.arange(len(nodes)))
            return nodes[moved], nodes[top[moved]]
        np.minimum.at(top, np.maximum(one, other), np.minimum(one, other))
        while (top[top] != top).any():
            top = top[top]


def _contracted(links: DataFrame) -> DataFrame:
    """The same components with fewer links: runs of rows are replaced by stars."""

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                yield _as_links(*lowest_reachable(*map(np.concatenate, zip(*held))))
                held, rows = [], 0
        if held:
            yield _as_links(*lowest_reachable(*map(np.concatenate, zip(*held))))

    return links.mapInArrow(run, LINKS)


def _hung(links: DataFrame, smaller: bool) -> DataFrame:
    """Each node's larger neighbours (or its ``smaller`` ones and itself) hung on the smallest of all."""

    def run(batches):
        node = low = None
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (c.to_numpy() for c in batch.columns)
            first = np.concatenate([[a[0] != node], a[1:] != a[:-1]])
            lowest = np.minimum(a, b)[first]
            lowest = (lowest if first[0] else np.append(low, lowest))[np.cumsum(first) - int(first[0])]
            node, low = a[-1], lowest[-1]
            kept = (b != lowest if smaller else b > a) & (first | np.append(True, b[1:] != b[:-1]))
            yield _as_links(b[kept], lowest[kept])
            if smaller:
                yield _as_links(a[first], lowest[first])

    return links.repartition("a").sortWithinPartitions("a", "b").mapInArrow(run, LINKS)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for each node of ``links`` (``a, b``, integers).

    Links are contracted in blocks of ``CHUNK_ROWS``. Between two contractions
    each node's larger and then its smaller neighbours are hung on the
    smallest one, until only stars are left; the number of turns grows with
    the logarithm of the longest path. Self-links and nulls are left out.
    """
    edges = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b"), "links")
    before = None
    while True:
        blocks = -(-edges.count() // CHUNK_ROWS)
        edges = stored(_contracted(edges.coalesce(max(blocks, 1))), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()) if blocks > 1 else before
        if state == before:
            return edges.toDF("node", "component").unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_hung(_hung(both, False), True), "links")
