"""Work done once per distinct word of a corpus, handed back to every place where the word stands.

Documents are cut into blocks of whole texts. A block keeps its word sequence
as codes into its own word list; the word lists of all blocks are shuffled by
word, so all copies of a word meet in one task, where its value is worked out
once. The values return to their blocks and are set in by position. What is
shuffled per block is its list of distinct words, not every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import pack_codes, ragged_take, text_chunks, unpack_codes

BLOCK_BYTES = 14_000_000
Splitter = Callable[[np.ndarray, np.ndarray], tuple[pa.Array, np.ndarray]]


class Block:
    """Some documents' ids, words per text, and the words as codes into ``words``, the most frequent first.

    Small codes for frequent words compress best.
    """

    def __init__(self, ids: list[pa.Array], counts: list[np.ndarray], coded: list[pa.Array], digest: bytes):
        self.ids = pa.concat_arrays(ids)
        self.counts = np.concatenate(counts)
        self.key = int.from_bytes(digest, "little", signed=True)
        merged = pa.chunked_array(coded, pa.dictionary(pa.int32(), pa.binary())).unify_dictionaries()
        self.words = merged.chunk(0).dictionary if merged.num_chunks else pa.array([], pa.binary())
        codes = np.concatenate([c.indices.to_numpy(zero_copy_only=False) for c in merged.chunks] or [np.zeros(0, np.int32)])
        order = np.argsort(-np.bincount(codes, minlength=len(self.words)), kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        self.words, self.codes = self.words.take(pa.array(order)), rank[codes]


def blocks(batches: Iterator[pa.RecordBatch], split: Splitter, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of the (id, text) rows of a partition. A block's key follows from its contents."""
    ids, counts, coded, size, digest = [], [], [], 0, blake2b(digest_size=8)
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column(1)):
            words, n = split(data, offsets)
            ids.append(batch.column(0).slice(first, end - first))
            counts.append(n)
            coded.append(words.dictionary_encode())
            digest.update(data.tobytes())
            digest.update(repr(ids[-1].to_pylist()).encode())
            size += len(data)
            if size >= limit:
                yield Block(ids, counts, coded, digest.digest())
                ids, counts, coded, size, digest = [], [], [], 0, blake2b(digest_size=8)
    if ids:
        yield Block(ids, counts, coded, digest.digest())


def block_words(docs: DataFrame, split: Splitter) -> DataFrame:
    """One row per block and distinct word: block, slot (place in the block's word list), word."""

    def run(batches):
        for b in blocks(batches, split):
            n = len(b.words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, b.key)), pa.array(np.arange(n, dtype=np.int32)), b.words], ["block", "slot", "word"])

    return docs.mapInArrow(run, "block long, slot int, word binary")


def block_codes(docs: DataFrame, split: Splitter) -> DataFrame:
    """One row per block: block, ids, counts (words per text), codes (packed places in its word list)."""
    id_type = docs.schema[0].dataType.simpleString()

    def run(batches):
        for b in blocks(batches, split):
            yield pa.RecordBatch.from_arrays(
                [pa.array([b.key]), pa.ListArray.from_arrays([0, len(b.ids)], b.ids), pa.array([b.counts.tolist()], pa.list_(pa.int32())),
                 pa.array([pack_codes(b.codes)], pa.binary()), pa.array([len(b.codes)])], ["block", "ids", "counts", "codes", "n"])

    return docs.mapInArrow(run, f"block long, ids array<{id_type}>, counts array<int>, codes binary, n long")


PACKED = "block long, words long, n long, packed binary"


def packed_values(keys: np.ndarray, slots: np.ndarray, values: pa.Array) -> pa.RecordBatch:
    """One row per block for word values (lists of 32-bit integers) of several blocks."""
    order = np.argsort(keys, kind="stable")
    keys, slots, values = keys[order], slots[order], values.take(pa.array(order))
    flat, bounds = values.values.to_numpy(), values.offsets.to_numpy()
    cuts = np.append(np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])), len(keys))
    packed = [(int(keys[i]), int(j - i), int(2 * (j - i) + bounds[j] - bounds[i]),
               pack_codes(np.concatenate([slots[i:j], np.diff(bounds[i:j + 1]), flat[bounds[i]:bounds[j]]])))
              for i, j in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packed)], ["block", "words", "n", "packed"])


def once_per_word(words: DataFrame, start: Callable[[], Callable[[list[bytes]], pa.Array]]) -> DataFrame:
    """Values (lists of 32-bit integers) for the rows of ``block_words``, packed into several rows per block.

    ``start`` is called once per task and returns the function that works the
    values out; over all tasks it sees every distinct word once, in order.
    Rows are shuffled and sorted by word, so equal words follow each other;
    the value of the last word is carried over to the next batch.
    """

    def run(batches):
        value, last_word, last_value = start(), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            coded = batch.column(2).dictionary_encode()
            listed = coded.dictionary.to_pylist()
            known = listed[0] == last_word
            fresh = value(listed[1:] if known else listed)
            values = pa.concat_arrays([last_value, fresh]) if known else fresh
            last_word, last_value = listed[-1], values.slice(len(values) - 1)
            yield packed_values(batch.column(0).to_numpy(), batch.column(1).to_numpy(), values.take(coded.indices))

    return (words.repartition(F.col("word")).sortWithinPartitions("word")
            .mapInArrow(run, PACKED))


def _word_values(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's values in the order of its word list, end to end, and where each begins."""
    slots, sizes, flat = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for words, n, packed in zip(*(found.column(c).to_pylist() for c in ("words", "n", "packed"))):
        part = unpack_codes(packed, n)
        slots.append(part[:words])
        sizes.append(part[words:2 * words])
        flat.append(part[2 * words:])
    place = np.concatenate(slots)
    order = np.full(int(place.max()) + 1 if len(place) else 0, -1, np.int64)
    order[place] = np.arange(len(place))
    if len(order) and order.min() < 0:
        raise RuntimeError("the documents changed between two reads; store them before this step")
    values, lengths = ragged_take(np.concatenate(flat), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), order)
    return values, np.concatenate([[0], np.cumsum(lengths)])


def set_in(values: DataFrame, codes: DataFrame, schema: str,
           finish: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.Table]) -> DataFrame:
    """Bring each block's word values and codes together.

    ``finish(ids, counts, codes, values, starts)`` gets the values of a
    block's word list end to end with their starts, and returns result rows.
    """

    def run(found: pa.Table, block: pa.Table) -> pa.Table:
        if not block.num_rows:
            return empty
        flat, starts = _word_values(found)
        out = []
        for row in range(block.num_rows):
            at = unpack_codes(block.column("codes")[row].as_buffer(), block.column("n")[row].as_py())
            if len(at) and at.max() >= len(starts) - 1:
                raise RuntimeError("the documents changed between two reads; store them before this step")
            out.append(finish(block.column("ids")[row].values, block.column("counts")[row].values.to_numpy(), at, flat, starts))
        return pa.concat_tables(out)

    empty = _empty_table(schema)
    return values.groupBy("block").cogroup(codes.groupBy("block")).applyInArrow(run, schema)


def _empty_table(schema: str) -> pa.Table:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema)).empty_table()
