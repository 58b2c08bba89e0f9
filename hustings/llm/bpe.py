"""Byte-level BPE: encode every text of a table to token ids, and decode ids to bytes.

Each distinct pre-token of the corpus is encoded once (see ``vocabulary``);
its ids return to the documents by position. Decoding looks ids up in the
vocabulary's table of token bytes, whose size the vocabulary file fixes.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from hustings.llm.arrays import pretoken_array, ragged_take
from hustings.llm.vocabulary import block_codes, block_words, once_per_word, set_in

DECODE_IDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: per line, the token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def word_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoder that takes what it is given as one pre-token."""
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col``, ``ids array<int>``.

    A null or empty text has no ids. Repeated rows each get their own row.
    No special tokens. The table must read the same way twice (a stored table).
    """
    rows = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoder = word_encoder(shared.value)
        return lambda words: pa.array([encoder.encode_ordinary(w.decode("utf-8")) for w in words], pa.list_(pa.int32()))

    def finish(ids: pa.Array, counts: np.ndarray, codes: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> pa.Table:
        out, first, ends = [], 0, np.cumsum(counts)
        while first < len(ids):
            before = ends[first] - counts[first]
            end = max(first + 1, int(np.searchsorted(ends, before + DECODE_IDS, "right")))
            tokens, lengths = ragged_take(flat, starts, codes[before:ends[end - 1]])
            bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends[first:end] - before])]
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens, pa.int32()))
            out.append(pa.table([ids.slice(first, end - first), lists], [id_col, "ids"]))
            first = end
        return pa.concat_tables(out)

    values = once_per_word(block_words(rows, pretoken_array), start)
    id_type = rows.schema[0].dataType.simpleString()
    return set_in(values, block_codes(rows, pretoken_array), f"`{id_col}` {id_type}, ids array<int>", finish)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded binary``, the bytes that ``ids`` stand for; null ids give null."""
    tokens = sorted(ranks, key=ranks.get)
    places = np.zeros(max(ranks.values(), default=0) + 2, np.int64)
    for token in tokens:
        places[ranks[token] + 1] = len(token)
    table = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(places)))
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    names = schema.names
    at = names.index("ids")

    def run(batches):
        data, starts = table.value
        for batch in batches:
            ids = batch.column(at)
            first = 0
            sizes = np.diff(ids.offsets.to_numpy().astype(np.int64))
            ends = np.cumsum(sizes)
            while first < len(ids):
                before = ends[first] - sizes[first]
                end = max(first + 1, int(np.searchsorted(ends, before + DECODE_IDS, "right")))
                part = batch.slice(first, end - first)
                lists = part.column(at)
                text, lengths = ragged_take(data, starts, lists.flatten().to_numpy())
                rows = np.diff(lists.offsets.to_numpy().astype(np.int64)) * lists.is_valid().to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(rows)])]
                valid = None if not lists.null_count else pa.array(lists.is_valid())
                out = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)])
                if valid is not None:
                    out = pc.if_else(valid, out, pa.scalar(None, pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns, out], names)
                first = end

    return encoded.mapInArrow(run, schema)
