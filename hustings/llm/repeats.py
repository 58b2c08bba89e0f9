"""Removal of long byte strings that stand anywhere else in a corpus, exactly.

Every string of the given length has an anchor that follows from its own
bytes: the place of the smallest short hash near its start. Equal strings have
equal anchors, so only the surroundings of anchors that recur need comparing:

1. Each anchor's hash of the bytes that all its strings share is shuffled;
   anchors whose hash stands alone are done.
2. The others send their surroundings without the bytes that the hash covers;
   there all strings of an anchor are compared at once and the recurring ones marked.
   Where an anchor has very many surroundings, the hashes of its strings are
   counted instead, so that no task has to hold them together.
3. The marks return to their texts, and the bytes they cover are cut out.

About one place in a hundred bytes is shuffled, not every place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from hustings.llm.arrays import RangeHasher, mixed, text_chunks
from hustings.llm.storage import stored

SEED_BYTES = 16
PLACE_BITS = 28


def anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """Anchors of all strings of ``length`` bytes within texts: (hash, text, first string, last string, anchor place)."""
    reach = (length - SEED_BYTES) // 2
    n = len(data) - length + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    if n <= 0:
        return (np.zeros(0, np.int64),) * 5
    hasher = RangeHasher(data, 3)
    at = np.arange(len(data) - SEED_BYTES + 1)
    keys = hasher(at, at + SEED_BYTES) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | at.astype(np.uint64)
    keys = np.concatenate([keys, np.full(-len(keys) % reach + reach, np.iinfo(np.uint64).max)]).reshape(-1, reach)
    before = np.minimum.accumulate(keys, axis=1).ravel()
    after = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(after[:n], before[reach - 1:n + reach - 1]) & np.uint64((1 << PLACE_BITS) - 1)
    start = np.flatnonzero(np.arange(n) + length <= ends[:n])
    place = lowest[start].astype(np.int64)
    if not len(place):
        return (np.zeros(0, np.int64),) * 5
    cut = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)]))
    place, first, last = place[cut], start[cut], start[np.append(cut[1:], len(start)) - 1]
    text = np.searchsorted(offsets, first, "right") - 1
    return hasher(place, place + length - reach + 1).view(np.int64), text, first, last, place


def _outside(length: int) -> int:
    """How many bytes of each string lie outside those that an anchor's hash covers."""
    return (length - SEED_BYTES) // 2 - 1


def _recurring(rows: DataFrame) -> DataFrame:
    """``doc, hash`` of each anchor whose hash another row has too; equal hashes lie next to each other."""

    def run(batches):
        last, sent = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, docs = (batch.column(i).to_numpy() for i in range(2))
            if last is not None:
                hashes, docs = np.append(last[0], hashes), np.append(last[1], docs)
            same = hashes[1:] == hashes[:-1]
            found = np.append(same, False) | np.append(False, same)
            if last is not None and sent:
                found[0] = False
            yield pa.RecordBatch.from_arrays([pa.array(docs[found]), pa.array(hashes[found])], ["doc", "hash"])
            last, sent = (hashes[-1], docs[-1]), bool(found[-1]) or (len(hashes) == 1 and sent)

    return rows.repartition("hash").sortWithinPartitions("hash").mapInArrow(run, "doc long, hash long")


def _surroundings(texts: DataFrame, length: int, crowded: np.ndarray, inside: bool | None = None) -> DataFrame:
    """The strings of each recurring anchor, a key of their bytes, and where they stand.

    ``texts`` holds a key, the text and the hashes of its recurring anchors
    that are not ``crowded``. ``bytes`` leaves out those that the anchor's hash
    covers, which all its strings share. ``inside`` picks the anchors with
    crowded hashes, or the others; without it all come, as ``key, doc, first`` only.
    """
    covered = length - _outside(length)

    def run(batches):
        for batch in batches:
            for top, end, data, offsets in text_chunks(batch.column(1)):
                found = anchors(data, offsets, length)
                wanted = [crowded] * (inside is not False)
                if not inside:
                    wanted.append(batch.column(2).slice(top, end - top).flatten().to_numpy())
                chosen = np.isin(found[0], np.concatenate(wanted))
                hashes, text, first, last, place = (column[chosen] for column in found)
                docs = batch.column(0).to_numpy()[top:]
                keys = RangeHasher(data, 5)(first, last + length) if len(first) else np.zeros(0, np.uint64)
                keys = mixed(keys + mixed((place - first).astype(np.uint64))).view(np.int64)
                columns = {"key": pa.array(keys), "doc": pa.array(docs[text]), "first": pa.array(first - offsets[text])}
                if inside is not None:
                    raw = data.tobytes()
                    strings = [raw[i:at] + raw[at + covered:j + length] for i, j, at in zip(first.tolist(), last.tolist(), place.tolist())]
                    columns |= {"hash": pa.array(hashes), "ahead": pa.array(place - first), "bytes": pa.array(strings, pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(run, "key long, doc long, first long" + ("" if inside is None else ", hash long, ahead long, bytes binary"))


def _strings(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of merged surroundings: row, place in its bytes, and a hash of the string and its anchor."""
    hashes, ahead = table.column(0).to_numpy(), table.column(2).to_numpy()
    strings = table.column(3).to_pylist()
    sizes, outside = np.array([len(s) for s in strings], np.int64), _outside(length)
    starts, counts = np.cumsum(sizes) - sizes, sizes - outside + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[row] + step
    keys = RangeHasher(np.frombuffer(b"".join(strings), np.uint8), 4)(at, at + outside)
    return row, step, mixed(keys ^ mixed(hashes.view(np.uint64)[row] + (ahead[row] - step).astype(np.uint64)))


def _merged(rows: DataFrame) -> DataFrame:
    """Equal surroundings once, with their number; they are merged before they are shuffled."""
    return rows.groupBy("hash", "key", "ahead", "bytes").count()


def _counted(rows: DataFrame, length: int) -> DataFrame:
    """``key, from, to`` of runs of strings that recur, from a count of every string's hash."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                row, step, keys = _strings(part, length)
                named, times = part.column(1).to_numpy(), part.column(4).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(named[row]), pa.array(step), pa.array(keys.view(np.int64)), pa.array(times[row])],
                                                 ["key", "at", "string", "n"])

    strings = _merged(rows).mapInArrow(run, "key long, at long, string long, n long")
    recurring = strings.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    place = F.row_number().over(Window.partitionBy("key").orderBy("at"))
    return (strings.join(recurring, "string", "left_semi").select("key", "at", (F.col("at") - place).alias("run"))
            .groupBy("key", "run").agg(F.min("at").alias("from"), (F.max("at") + length).alias("to")).select("key", "from", "to"))


def _compared(rows: DataFrame, length: int) -> DataFrame:
    """``key, from, to`` of runs of strings that recur, from a comparison of each anchor's surroundings in one task."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        named, times = table.column(1).to_numpy(), table.column(4).to_numpy()
        row, step, keys = _strings(table, length)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found = times[row] > 1
        found[order[1:][same]] = True
        found[order[:-1][same]] = True
        opens = found & np.concatenate([[True], ~found[:-1] | (row[1:] != row[:-1])])
        closes = found & np.concatenate([~found[1:] | (row[1:] != row[:-1]), [True]])
        i, j = np.flatnonzero(opens), np.flatnonzero(closes)
        return pa.RecordBatch.from_arrays([pa.array(named[row[i]]), pa.array(step[i]), pa.array(step[j] + length)], ["key", "from", "to"])

    def run(batches):
        held = None
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = pa.Table.from_batches([batch.slice(start, 2000)])
                held = part if held is None else pa.concat_tables([held, part])
                hashes = held.column(0).to_numpy()
                whole = int(np.searchsorted(hashes, hashes[-1]))
                if whole:
                    yield compare(held.slice(0, whole))
                    held = held.slice(whole).combine_chunks()
        if held is not None and held.num_rows:
            yield compare(held)

    return _merged(rows).repartition("hash").sortWithinPartitions("hash").mapInArrow(run, "key long, from long, to long")


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text", crowd: int = 4096) -> DataFrame:
    """All rows of ``docs`` without ``text_col``, and what is left of its UTF-8 bytes.

    Each byte covered by a string of ``length`` bytes that also starts anywhere
    else in the table, the same text included, is removed. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary); columns of
    these names are replaced. Null texts count as empty. Anchors that stand at
    more than ``crowd`` places are not compared in one task; the result is the same.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    rest = [c for c in docs.columns if c != text_col]
    keyed = docs.select(F.xxhash64(*docs.columns).alias("_doc"), *docs.columns)
    texts = keyed.select("_doc", text_col)

    def first_look(batches):
        for batch in batches:
            for top, _, data, offsets in text_chunks(batch.column(1)):
                hashes, text, *_ = anchors(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(batch.column(0).to_numpy()[top:][text])], ["hash", "doc"])

    looks = stored(texts.mapInArrow(first_look, "hash long, doc long"), "anchors")
    crowds = stored(looks.groupBy("hash").count().where(F.col("count") > crowd).select("hash"), "crowds")
    crowded = crowds.toArrow().column(0).to_numpy()

    def in_crowds(batches):
        for batch in batches:
            hashes, docs = (batch.column(i).to_numpy() for i in range(2))
            found = np.unique(docs[np.isin(hashes, crowded)])
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.nulls(len(found), pa.int64())], ["doc", "hash"])

    if len(crowded):
        alone = looks.join(F.broadcast(crowds), "hash", "left_anti")
        # Of a text with crowded anchors only its key travels: their hashes are known everywhere.
        recurring = _recurring(alone).union(looks.mapInArrow(in_crowds, "doc long, hash long"))
    else:
        recurring = _recurring(looks)
    touched = stored(recurring.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("hash").alias("_hashes")), "touched")
    # With all columns, so that the rows shuffled for this join serve the last one too.
    near = keyed.join(touched, "_doc").select("_doc", text_col, "_hashes", *rest)
    found = _compared(_surroundings(near, length, crowded, False), length)
    if len(crowded):
        found = found.union(_counted(_surroundings(near, length, crowded, True), length))
    marks = (_surroundings(near, length, crowded).join(found, "key")
             .groupBy(F.col("doc").alias("_doc"))
             .agg(F.sort_array(F.collect_set(F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to")).alias("end")))).alias("_marks")))
    joined = keyed.join(marks, "_doc", "left").select(*rest, text_col, F.col("_marks.start").alias("_start"), F.col("_marks.end").alias("_end"))
    schema = StructType([*docs.select(rest).schema.fields, *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                         StructField("kept", BinaryType())])
    names, width = schema.names, len(rest)

    def cut(batches):
        for batch in batches:
            out = []
            texts = batch.column(width).cast(pa.binary())
            for text, start, end in zip(texts.to_pylist(), *(batch.column(width + i).to_pylist() for i in (1, 2))):
                text, parts, at, spans = text or b"", [], 0, 0
                for i, j in zip(start or (), end or ()):
                    if i > at or not spans:
                        parts.append(text[at:i])
                        spans += 1
                    at = max(at, j)
                parts.append(text[at:])
                kept = b"".join(parts)
                out.append((len(text), len(text) - len(kept), spans, kept))
            columns = list(zip(*out)) or [[], [], [], []]
            added = [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *added], names)

    return joined.mapInArrow(cut, schema)
