"""Exact similarity join of documents on the Jaccard coefficient of their word shingles.

The join is a sparse product of the document-by-shingle matrix with its own
transpose. Size-derived bounds keep most of it from being formed: two sets can
only reach the threshold when their sizes are close and when they share one of
their first shingles in a common order, rare ones first. So only these columns
are multiplied, in runs of equal shingles of a sorted shuffle, and the pairs
that come out have their full overlap counted.

Documents with equal sets count as one node. Whole sets travel only where they
can still connect something: of each node's pairs the most promising one is
counted first, and then those whose nodes are not connected yet. In a column
with many nodes each is first held against a centre and a few neighbours, then
against the most similar node not connected with it, and against all others at
last. No link between different components is lost, and large groups of near
copies do not expand into all their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.lookup import broadcast_bounded
from hustings.llm.arrays import RangeHasher, mixed, segment_sums, text_chunks, word_hashes
from hustings.llm.components import connected_components
from hustings.llm.storage import stored

HASH_BITS = 48
CHUNK_ROWS = 60_000
BLOCK_BYTES = 14_000_000
COMMON_SHINGLES = 200_000
# Nodes from which a column counts as long, and how many of the next nodes each one meets there at first.
LONG_COLUMN, NEIGHBOURS = 24, 4


def shingle_sets(texts: pa.Array, width: int):
    """Distinct shingles of each text as sorted 48-bit hashes: yields (first row, end row, hashes, set sizes).

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    for start in range(0, len(texts), CHUNK_ROWS):
        for first, end, data, offsets in text_chunks(texts.slice(start, CHUNK_ROWS)):
            words, counts = word_hashes(data, offsets)
            ends = np.cumsum(counts)
            begin = np.arange(len(words))
            text = np.repeat(np.arange(len(counts)), counts)
            whole = counts[text] < width
            kept = np.where(whole, begin == (ends - counts)[text], begin + width <= ends[text])
            begin, text = begin[kept], text[kept]
            hashes = RangeHasher(words, 2)(begin, np.minimum(begin + width, ends[text]))
            keys = np.sort((text.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
            sizes = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(counts))
            yield start + first, start + end, keys & np.uint64((1 << HASH_BITS) - 1), sizes


def set_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit key of each set, whatever the order of its members; 0 for the empty set."""
    ends = np.cumsum(sizes)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(1)))])
    keys = mixed((total[ends] - total[ends - sizes]) ^ sizes.astype(np.uint64)).view(np.int64)
    return np.where(sizes > 0, np.where(keys == 0, 1, keys), 0)


def _repeated(hashes: list[np.ndarray], sizes: list[np.ndarray], keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several different sets of a block hold, and how many."""
    key, size = np.concatenate(keys), np.concatenate(sizes)
    fresh = np.zeros(len(key), bool)
    fresh[np.unique(key, return_index=True)[1]] = True
    found = np.sort(np.concatenate(hashes)[np.repeat(fresh, size)])
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(found)))
    return found[first][counts > 1].astype(np.int64), counts[counts > 1]


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Per block: ids, set sizes and set keys of its documents, and its repeated shingles with their counts."""
    id_type = docs.schema[0].dataType.simpleString()

    def row(ids, sizes, keys, hashes):
        shared, counts = _repeated(hashes, sizes, keys)
        columns = [pa.concat_arrays(ids), np.concatenate(sizes), np.concatenate(keys), shared, counts]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)))
                                           for c in columns], ["ids", "sizes", "keys", "shared", "counts"])

    def run(batches):
        parts, seen = ([], [], [], []), 0
        for batch in batches:
            for first, end, hashes, sizes in shingle_sets(batch.column(1), width):
                for part, new in zip(parts, (batch.column(0).slice(first, end - first), sizes, set_keys(hashes, sizes), hashes)):
                    part.append(new)
                seen += 6 * len(hashes) + end - first
                if seen > BLOCK_BYTES:
                    yield row(*parts)
                    parts, seen = ([], [], [], []), 0
        if parts[0]:
            yield row(*parts)

    return docs.mapInArrow(run, f"ids array<{id_type}>, sizes array<long>, keys array<long>, shared array<long>, counts array<long>")


def required_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Members that a set of this size must share with any set linked to it."""
    return -(-size * percent // 100)


def _first_shingles(hashes: np.ndarray, sizes: np.ndarray, percent: int, common: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles by which a set can be found: its first ones in the common order; also how many per set."""
    place = np.searchsorted(common, hashes)
    is_common = common[np.minimum(place, len(common) - 1)] == hashes if len(common) else np.zeros(len(hashes), bool)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mixed_sets = np.zeros(len(sizes), bool)
    mixed_sets[owner[is_common]] = True
    again = np.flatnonzero(mixed_sets[owner])
    weight = np.where(is_common[again], rank[place[again] % max(len(common), 1)] + 1, 0) if len(common) else again
    hashes = hashes.copy()
    hashes[again] = hashes[again][np.lexsort((hashes[again], weight, owner[again]))]
    wanted = np.where(sizes > 0, sizes - required_overlap(sizes, percent) + 1, 0)
    inside = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return hashes[inside < np.repeat(wanted, sizes)], wanted


def _columns(docs: DataFrame, width: int, percent: int, common: np.ndarray, rank: np.ndarray) -> DataFrame:
    """``shingle, node, size`` for the shingles by which each different set of a block can be found."""
    shared = docs.sparkSession.sparkContext.broadcast((common, rank))

    def run(batches):
        known: set[int] = set()
        for batch in batches:
            for _, _, hashes, sizes in shingle_sets(batch.column(1), width):
                keys = set_keys(hashes, sizes)
                fresh = np.zeros(len(keys), bool)
                fresh[np.unique(keys, return_index=True)[1]] = True
                fresh &= (sizes > 0) & np.array([k not in known for k in keys.tolist()], bool)
                known.update(keys[fresh].tolist())
                hashes, sizes, keys = hashes[np.repeat(fresh, sizes)], sizes[fresh], keys[fresh]
                first, wanted = _first_shingles(hashes, sizes, percent, *shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(first.astype(np.int64)), pa.array(np.repeat(keys, wanted)),
                                                  pa.array(np.repeat(sizes, wanted).astype(np.int32))], ["shingle", "node", "size"])

    return docs.mapInArrow(run, "shingle long, node long, size int")


def _first_pairs(columns: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a shingle and whose sizes allow a link (``kind`` 0).

    In long columns each node meets only the first of its size class and the
    next few nodes; the column's rows come out too (``kind`` 1, the shingle
    in ``b``), for the second pass.
    """

    def run_pairs(rows: np.ndarray) -> list[np.ndarray]:
        shingle, node, size = rows
        n = len(node)
        if n > LONG_COLUMN:
            level = np.floor(np.log(size) / np.log(100 / percent))
            centre = np.concatenate([[True], level[1:] != level[:-1]])
            to = np.flatnonzero(centre)[np.cumsum(centre) - 1]
            near = [np.arange(n - d) for d in range(1, NEIGHBOURS + 1)]
            one = np.concatenate([np.flatnonzero(~centre), *near])
            other = np.concatenate([to[~centre], *(x + d for d, x in enumerate(near, 1))])
        else:
            one, other = np.triu_indices(n, 1)
        smaller, larger = np.minimum(size[one], size[other]), np.maximum(size[one], size[other])
        kept = (100 * smaller >= percent * larger) & (node[one] != node[other])
        one, other = one[kept], other[kept]
        pairs = np.stack([node[one], node[other], np.zeros(len(one), np.int64), size[one]])
        return [pairs, np.stack([node, shingle, np.ones(n, np.int64), size])] if n > LONG_COLUMN else [pairs]

    def batch_out(found: list[np.ndarray]) -> pa.RecordBatch:
        a, b, kind, size = np.concatenate(found, 1)
        pair = kind == 0
        a, b = np.where(pair, np.minimum(a, b), a), np.where(pair, np.maximum(a, b), b)
        rows = np.unique(np.stack([kind, a, b, size * (kind == 1)], 1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(rows[:, i].copy()) for i in range(4)], ["kind", "a", "b", "size"])

    def run(batches):
        held, found, count = np.zeros((3, 0), np.int64), [], 0
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], 1)
            cuts = np.flatnonzero(rows[0, 1:] != rows[0, :-1]) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            held = rows[:, last:]
            bounds = np.concatenate([[0], cuts])
            for i in np.flatnonzero(np.diff(bounds) > 1):
                new = run_pairs(rows[:, bounds[i]:bounds[i + 1]])
                found += new
                count += sum(x.shape[1] for x in new)
                if count > 200_000:
                    yield batch_out(found)
                    found, count = [], 0
        found += run_pairs(held)
        if found:
            yield batch_out(found)

    rows = columns.repartition("shingle").sortWithinPartitions("shingle", "size", "node")
    return rows.mapInArrow(run, "kind long, a long, b long, size long")


def _crowded_pairs(rows: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of different ``part`` in long columns whose sizes and spreads allow a link; with ``nearest`` each node's best one only."""

    def column_pairs(node, size, part, spreads):
        width = np.array([len(x) for x in spreads])
        folded = {}
        for n in np.unique(width):
            usable = width >= n
            folded[n] = np.zeros((len(node), n // 8), np.uint64)
            folded[n][usable] = [fold(x, n) for x, u in zip(spreads, usable) if u]
        most = np.searchsorted(size * percent, size * 100, "right")
        best, partner = np.full(len(node), -1.0), np.arange(len(node))
        for i in range(len(node) - 1):
            other = np.arange(i + 1, int(most[i]))
            other = other[part[other] != part[i]]
            if len(other):
                table = folded[width[i]]
                shared = most_shared(table[i], table[other], size[i], size[other])
                alike = shared / (size[i] + size[other] - shared)
                kept = 100 * alike >= percent - 1e-6
                other, alike = other[kept], alike[kept]
                if not nearest:
                    yield np.minimum(node[i], node[other]), np.maximum(node[i], node[other])
                elif len(other):
                    better = alike > best[other]
                    best[other[better]], partner[other[better]] = alike[better], i
                    if alike.max() > best[i]:
                        best[i], partner[i] = alike.max(), other[alike.argmax()]
        if nearest:
            found = np.flatnonzero(best >= 0)
            yield np.minimum(node[found], node[partner[found]]), np.maximum(node[found], node[partner[found]])

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            shingle = held.column(0).to_numpy()
            cuts = np.flatnonzero(shingle[1:] != shingle[:-1]) + 1
            for i, j in zip([0, *cuts[:-1]], cuts):
                yield from out(held.slice(i, j - i))
            held = held.slice(int(cuts[-1]) if len(cuts) else 0)
        if held is not None:
            yield from out(held)

    def out(column):
        found = list(column_pairs(*(column.column(i).to_numpy() for i in (1, 2, 3)), column.column(4).to_pylist()))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return (rows.select("shingle", "node", "size", "part", "spread").repartition("shingle")
            .sortWithinPartitions("shingle", "size", "node").mapInArrow(run, "a long, b long"))


def spread_of(members: np.ndarray) -> bytes:
    """A bit map of the buckets that members fall into, with several times as many buckets as members."""
    buckets = 8 << max(3, len(members).bit_length() - 1)
    used = np.zeros(buckets, bool)
    used[(members & np.uint64(buckets - 1)).astype(np.int64)] = True
    return np.packbits(used).tobytes()


def fold(spread: bytes, n: int) -> np.ndarray:
    """The bit map of the same members over fewer buckets, ``n`` bytes of them."""
    return np.bitwise_or.reduce(np.frombuffer(spread, np.uint64).reshape(-1, n // 8), 0)


def most_shared(one: np.ndarray, other: np.ndarray, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """No two sets with these bit maps and sizes share more members: each bucket that only one set uses holds a member of its own."""
    own, others = np.bitwise_count(one & ~other).sum(-1, dtype=np.int64), np.bitwise_count(other & ~one).sum(-1, dtype=np.int64)
    return np.minimum(size - own, other_size - others)


def _members(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, id_col: str) -> DataFrame:
    """``node, size, spread, members`` of every node in ``pairs``, read from its first document."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select(id_col, "node")
    texts = docs.join(involved, id_col).select("node", docs.columns[1])

    def sets(batches):
        for batch in batches:
            for first, end, hashes, sizes in shingle_sets(batch.column(1), width):
                bounds, ends = np.concatenate([[0], np.cumsum(sizes)]) * 8, np.cumsum(sizes)
                packed = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(hashes)])
                spread = pa.array([spread_of(hashes[e - n:e]) for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(sizes), spread, packed],
                                                 ["node", "size", "spread", "members"])

    return stored(texts.mapInArrow(sets, "node long, size long, spread binary, members binary"), "sets")


def _possible(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose members spread alike enough over hash buckets, and how much they can be ``alike``."""

    def near(batches):
        for batch in batches:
            alike = []
            for n, m, x, y in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                width = min(len(x), len(y))
                most = most_shared(fold(x, width), fold(y, width), n, m)
                alike.append(most / (n + m - most))
            alike = np.array(alike, float)
            kept = pa.array(100 * alike >= percent - 1e-6)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike)], ["a", "b", "alike"]).filter(kept)

    spread = members.select("node", "size", "spread")
    return (pairs.join(spread.toDF("a", "n", "x"), "a").join(spread.toDF("b", "m", "y"), "b")
            .select("a", "b", "n", "m", "x", "y").mapInArrow(near, "a long, b long, alike double"))


def _overlapping(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets reach the threshold, by counting the full overlap."""

    def count(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                same = int((both[1:] == both[:-1]).sum())
                linked.append(100 * same >= percent * (len(both) - same))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    involved = broadcast_bounded(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    members = members.select("node", "members").join(involved, "node", "left_semi")
    return (pairs.select("a", "b").join(members.toDF("a", "one"), "a").join(members.toDF("b", "other"), "b")
            .select("a", "b", "one", "other").mapInArrow(count, "a long, b long"))


def _unconnected(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose nodes are in different parts (``node, component``) so far."""
    return (pairs.join(parts.toDF("a", "_one"), "a", "left").join(parts.toDF("b", "_other"), "b", "left")
            .where(F.coalesce("_one", "a") != F.coalesce("_other", "b")).select("a", "b"))


def _extended(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node, component``) after further links; those known so far take part as stars."""
    return groups if links.isEmpty() else connected_components(groups.toDF("a", "b").unionByName(links))


def _groups(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``node, component`` by the links among ``pairs``: each node's most promising pair is counted first, then what is left."""
    possible = stored(_possible(pairs, members, percent), "possible")
    best = stored(possible.groupBy("a").agg(F.max_by("b", F.struct("alike", "b")).alias("b")), "best")
    groups = connected_components(stored(_overlapping(best, members, percent), "overlaps"))
    rest = stored(_unconnected(possible.join(best, ["a", "b"], "left_anti"), groups), "possible")
    return _extended(groups, stored(_overlapping(rest, members, percent), "overlaps"))


def similar_documents(docs: DataFrame, percent: int = 75, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents link when their shingles' Jaccard coefficient is at least
    ``percent`` hundredths. Words are runs without blanks, A-Z lower-cased.
    Documents without words link with nothing. Ids are integers and unique;
    rows without an id are left out. Sets are compared by 64-bit keys.
    """
    spark = docs.sparkSession
    docs = docs.select(id_col, text_col).where(F.col(id_col).isNotNull())
    described = stored(_describe(docs, width), "shingles")
    common = (described.select(F.explode(F.arrays_zip("shared", "counts")).alias("s")).groupBy("s.shared").agg(F.sum("s.counts").alias("n"))
              .orderBy(F.desc("n"), "shared").limit(COMMON_SHINGLES).toPandas().sort_values(["n", "shared"]))
    hashes = common["shared"].to_numpy(np.uint64)
    order = np.argsort(hashes)
    rank = np.arange(len(hashes))[order]

    each = described.select(F.explode(F.arrays_zip("ids", "sizes", "keys")).alias("d")).select(
        F.col("d.ids").alias(id_col), F.col("d.sizes").alias("n_shingles"), F.col("d.keys").alias("node"))
    nodes = stored(each.where("n_shingles > 0").groupBy("node").agg(F.min(id_col).alias(id_col)), "nodes")

    columns = _columns(docs, width, percent, hashes[order], rank)
    found = stored(_first_pairs(columns, percent), "pairs")
    pairs = found.where("kind = 0").select("a", "b").distinct()
    members = _members(docs, nodes, pairs, width, id_col)
    groups = _groups(pairs, members, percent)
    crowded = found.where("kind = 1").select(F.col("b").alias("shingle"), F.col("a").alias("node")).distinct()
    for nearest in (True, False):
        parts = groups.select("node", F.col("component").alias("part"))
        placed = crowded.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
        apart = placed.groupBy("shingle").agg(F.min("part").alias("one"), F.max("part").alias("other")).where("one != other").select("shingle")
        crowded = stored(placed.join(apart, "shingle", "left_semi"), "crowded")
        if crowded.isEmpty():
            break
        rest = stored(_crowded_pairs(crowded.join(members.select("node", "size", "spread"), "node"), percent, nearest).distinct(), "pairs")
        groups = _extended(groups, stored(_overlapping(rest, members, percent), "overlaps"))
        crowded = crowded.drop("part")
    named = (nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .withColumnRenamed(id_col, "_first"))
    lowest = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = named.join(lowest, "component").select("node", "component_id")
    return each.join(named, "node", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))
