"""Near-copies by SimHash: one 64-bit fingerprint per text, linked where few bits differ.

Fingerprints that differ in at most three bits agree in one of their halves up
to a single bit. So each half is indexed once for each of its bits, with that
bit left out, and an equality join on these variants finds every link.

The rows of a variant are sorted, and each is compared with the next ``REACH``
ones only; they stream through their task and are never gathered. A variant
with more rows is crowded. Most crowded variants lie within one group of near
copies, which the links found so far hold together, and need nothing more. The
others are split by variants of the half still open, then of its quarters and
so on, until no more than ``REACH`` fingerprints can be alike in all the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import lower_ascii, text_chunks, word_bounds
from hustings.llm.components import connected_components
from hustings.llm.storage import stored

BITS, MOST_DIFFERING = 64, 3
HASH_SEED = 42
REACH = 256
# Rows alike in all but half of this many bits can differ in those 4 and in the bits left out at 4 levels: 256 values.
LAST_WIDTH = 8
SHINGLES_AT_ONCE = 100_000


def _spaced_words(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[memoryview, np.ndarray, np.ndarray]:
    """The lower-cased words with one space after each; first byte and end of each word there."""
    lengths = end - first
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    spaced = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    inside = np.ones(len(spaced), bool)
    inside[ends] = False
    covered = np.zeros(len(data) + 1, np.int8)
    covered[first] += 1
    np.subtract.at(covered, end, 1)
    spaced[inside] = lower_ascii(data[np.cumsum(covered[:-1], dtype=np.int8).astype(bool)])
    return memoryview(spaced), starts, ends


def text_fingerprints(texts: pa.Array, width: int = 3) -> np.ndarray:
    """SimHash of each text over its shingles of ``width`` words, repeats included, as signed 64-bit numbers."""
    found = [np.zeros(0, np.int64)]
    for _, _, data, offsets in text_chunks(texts):
        first, end, words = word_bounds(data, offsets)
        spaced, starts, ends = _spaced_words(data, first, end)
        shingles = np.where(words < width, np.minimum(words, 1), words - width + 1)
        text = np.repeat(np.arange(len(words)), shingles)
        inside = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
        one = (np.cumsum(words) - words)[text] + inside
        last = one + np.minimum(width, words[text]) - 1
        ones = np.zeros((len(words), BITS), np.int64)
        for at in range(0, len(one), SHINGLES_AT_ONCE):
            part = slice(at, at + SHINGLES_AT_ONCE)
            hashes = np.array([xxhash.xxh64_intdigest(spaced[a:b], HASH_SEED)
                               for a, b in zip(starts[one[part]].tolist(), ends[last[part]].tolist())], ">u8")
            owner, begins = np.unique(text[part], return_index=True)
            ones[owner] += np.add.reduceat(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), begins, axis=0, dtype=np.int64)
        found.append(np.packbits(2 * ones > shingles[:, None], axis=1).view(">i8").ravel().astype(np.int64))
    return np.concatenate(found)


def add_fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (a signed 64-bit number) of every document; 0 without words."""

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_fingerprints(batch.column(1), width))], [id_col, "fingerprint"])

    docs = docs.select(id_col, text_col)
    return docs.mapInArrow(run, f"{id_col} {docs.schema[0].dataType.simpleString()}, fingerprint long")


def _variants(rows: DataFrame, width: int) -> DataFrame:
    """One row per one-wildcard variant of both halves of the open bits.

    ``rows`` has ``key`` (what the rows of a group agree in so far),
    ``fingerprint`` and ``low``, the lowest of the ``width`` open bits.
    """
    half = width // 2
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("place"))
    return rows.selectExpr(
        f"xxhash64(key, place, shiftrightunsigned(fingerprint, low + {half} * (place div {half}))"
        f" & {(1 << half) - 1}L & ~shiftleft(1L, place % {half})) AS key",
        "fingerprint", f"CAST(low + {half} * (1 - place div {half}) AS INT) AS low")


class _Groups:
    """Which of a few items are connected so far."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Connect ``a`` with ``b`` pairwise; tells which pairs were apart before."""
        apart = self.root[a] != self.root[b]
        a, b = a[apart], b[apart]
        while len(a):
            one, other = self.root[a], self.root[b]
            np.minimum.at(self.root, np.maximum(one, other), np.minimum(one, other))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
            left = self.root[a] != self.root[b]
            a, b = a[left], b[left]
        return apart


def _close_pairs(variants: DataFrame, reach: int) -> DataFrame:
    """Links ``a, b`` between fingerprints of one key; for crowded keys also a row with ``b`` null and the key in ``a``."""

    def run(batches):
        key, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            fresh = len(key)
            key = np.concatenate([key, batch.column(0).to_numpy()])
            value = np.concatenate([value, batch.column(1).to_numpy()])
            distinct, node = np.unique(value, return_inverse=True)
            groups, links = _Groups(len(distinct)), []
            later = np.arange(max(fresh, 1), len(key))
            for distance in range(1, reach + 1):
                later = later[later >= distance]
                later = later[key[later] == key[later - distance]]
                if not len(later):
                    break
                close = later[np.bitwise_count((value[later] ^ value[later - distance]).view(np.uint64)) <= MOST_DIFFERING]
                close = close[groups.join(node[close], node[close - distance])]
                links.append(np.stack([value[close], value[close - distance]]))
            crowded = np.unique(key[later]) if len(later) else later
            found = np.concatenate([np.zeros((2, 0), np.int64), *links], 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([found[0], crowded])),
                                              pa.concat_arrays([pa.array(found[1]), pa.nulls(len(crowded), pa.int64())])], ["a", "b"])
            same = np.flatnonzero(key[-reach:] == key[-1]) if len(key) else []
            key, value = key[-reach:][same], value[-reach:][same]

    rows = variants.select("key", "fingerprint").repartition("key").sortWithinPartitions("key", "fingerprint")
    return rows.mapInArrow(run, "a long, b long")


def link_fingerprints(fingerprints: DataFrame, reach: int = REACH) -> DataFrame:
    """``node, component`` for the distinct ``fingerprint`` values that have a link; the component is its smallest value."""
    rows = fingerprints.select(F.lit(0).cast("long").alias("key"), "fingerprint", F.lit(0).alias("low"))
    width, links = BITS, None
    while True:
        variants = _variants(rows, width)
        last = width == LAST_WIDTH
        found = stored(_close_pairs(variants, 2 * REACH if last else reach), "close")
        new = found.where("b IS NOT NULL")
        links = new if links is None else links.unionByName(new)
        parts = connected_components(links)
        crowded = found.where("b IS NULL").select(F.col("a").alias("key")).distinct()
        if last or crowded.isEmpty():
            return parts
        parts = parts.select(F.col("node").alias("fingerprint"), F.col("component").alias("part"))
        rows = stored(variants.join(crowded, "key").join(parts, "fingerprint", "left")
                      .withColumn("part", F.coalesce("part", "fingerprint")), "crowded")
        apart = rows.groupBy("key").agg(F.min("part").alias("one"), F.max("part").alias("other")).where("one != other").select("key")
        rows = stored(rows.join(apart, "key").select("key", "fingerprint", "low"), "crowded")
        if rows.isEmpty():
            return parts.toDF("node", "component")
        width //= 2


def near_copies(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id_col``, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Documents link where their fingerprints differ in at most three bits. Words
    are runs without blanks, A-Z lower-cased. Null texts count as empty; texts
    without words have fingerprint 0 and link like any other. Ids are integers;
    rows without one are left out, and repeated rows stay.
    """
    each = stored(add_fingerprints(docs.where(F.col(id_col).isNotNull()), width, id_col, text_col), "fingerprints")
    nodes = stored(each.groupBy("fingerprint").agg(F.min(id_col).alias("_first")), "nodes")
    groups = link_fingerprints(nodes).withColumnRenamed("node", "fingerprint")
    named = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = named.join(lowest, "component").select("fingerprint", "component_id")
    return each.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
