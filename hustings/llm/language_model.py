"""Scores of texts under a log-bilinear neural language model, next to a unigram base.

Word counts of the whole training part of the corpus are gathered by word. The
neural part predicts the class of the next word from the words before it:
common words are classes of their own, the more of them the larger the corpus;
the others share classes by their endings. A context's vector is a position-weighted sum of class vectors, and
its products with all class vectors give a normalised distribution. It is
trained by noise-contrastive estimation on the whole training part: in each
round every task trains on its own rows, and the weights are averaged. A word's share of
its class comes from the counts, so probabilities sum to one over all words.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import binary_array, pack_codes, segment_sums, text_chunks, unpack_codes, word_array
from hustings.llm.storage import stored
from hustings.llm.vocabulary import PACKED, block_codes, block_words, packed_values, set_in

COMMON, ENDINGS, CONTEXT = 64, 64, 4
START = COMMON + ENDINGS
# The values of so many tokens for all classes fit a processor's cache.
SCORE_TOKENS = 1_000


def words_and_end(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words of each text, then an empty word as its end."""
    words, counts = word_array(data, offsets)
    bounds = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
    ends = np.cumsum(counts)
    text = words.buffers()[2]
    return binary_array(np.frombuffer(text, np.uint8) if text else np.zeros(0, np.uint8), np.insert(bounds, ends, bounds[ends])), counts + 1


def _classes(words: list[bytes], common: dict[bytes, int]) -> np.ndarray:
    return np.array([ENDINGS + common[w] if w in common else crc32(w.rstrip(b".,!?;:")[-3:]) % ENDINGS for w in words], np.int32)


def own_classes(tokens: int) -> int:
    """Number of words that are classes of their own; each token is normalised over all of them, so it grows slowly."""
    return max(COMMON, round(tokens ** (1 / 3)))


@dataclass
class BilinearModel:
    """Vectors of context and of predicted classes, weight of each position, bias."""

    context: np.ndarray
    predicted: np.ndarray
    positions: np.ndarray
    bias: np.ndarray

    def log_probabilities(self, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log probability of each class after its context (one row of earlier classes each)."""
        placed = self.context * self.positions[:, None]
        found = np.empty(len(classes), np.float32)
        for i in range(0, len(classes), SCORE_TOKENS):
            rows = slice(i, i + SCORE_TOKENS)
            values = sum(table[at] for table, at in zip(placed, before[rows].T)) @ self.predicted.T
            values += self.bias
            values -= values.max(1, keepdims=True)
            found[rows] = values[np.arange(len(values)), classes[rows]]
            found[rows] -= np.log(np.exp(values, out=values).sum(1))
        return found


def contexts(classes: np.ndarray, counts: np.ndarray, start: int = START) -> np.ndarray:
    """The ``CONTEXT`` classes before each token of its text; ``start`` where the text begins."""
    place = np.arange(len(classes)) - np.repeat(np.cumsum(counts) - counts, counts)
    before = np.arange(len(classes))[:, None] - np.arange(1, CONTEXT + 1)
    return np.where(place[:, None] >= np.arange(1, CONTEXT + 1), classes[before], start).astype(np.int16 if start < 1 << 15 else np.int32)


def first_weights(share: np.ndarray, size: int = 24) -> list[np.ndarray]:
    """Weights before training, then the sums of their squared steps."""
    random, n = np.random.default_rng(0), len(share)
    weights = [random.normal(0, 0.1, (n + 1, size)), random.normal(0, 0.1, (n, size)), np.full((CONTEXT, size), 1 / CONTEXT), np.log(share)]
    return [w.astype(np.float32) for w in weights] + [np.full(w.shape, 1e-3, np.float32) for w in weights]


def _row_sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the vectors ``values`` by their number in ``rows`` (one at least)."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    cuts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    total = np.zeros((n, values.shape[1]), np.float32)
    total[rows[cuts]] = np.add.reduceat(values.take(order, 0), cuts)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


def train_bilinear(classes: np.ndarray, counts: np.ndarray, noise: int = 48, rounds: int = 3, batch: int = 512,
                   share: np.ndarray | None = None, state: list[np.ndarray] | None = None, seed: int = 0) -> BilinearModel:
    """Noise-contrastive estimation: tell each real next class from ``noise`` draws of the class frequencies.

    A batch shares its draws, so that it meets them in one matrix product.
    Vectors are gathered by ``take``, which copies whole rows, and 16-bit class
    numbers are sorted in linear time.
    ``share`` holds the frequencies where they are known; ``state`` (from
    ``first_weights``) is trained on in place.
    """
    random = np.random.default_rng(seed)
    if share is None:
        share = np.bincount(classes, minlength=START) + 1.0
        share /= share.sum()
    n = len(share)
    state = first_weights(share) if state is None else state
    weights, squares = state[:4], state[4:]
    before, log_noise, edges = contexts(classes, counts, n), np.log(noise * share).astype(np.float32), np.cumsum(share)[:-1]
    for _ in range(rounds):
        order = random.permutation(len(classes))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            context, predicted, positions, bias = weights
            real, earlier = classes[rows], before.take(rows, 0)
            drawn = np.searchsorted(edges, random.random(noise), "right")
            seen = context.take(earlier, 0)
            vector = np.einsum("njd,jd->nd", seen, positions)
            truth, others = predicted.take(real, 0), predicted.take(drawn, 0)
            missed = _sigmoid(np.einsum("nd,nd->n", vector, truth) + bias[real] - log_noise[real]) - 1
            taken = _sigmoid(vector @ others.T + (bias - log_noise)[drawn])
            back = missed[:, None] * truth + taken @ others
            picks = np.concatenate([real, drawn])
            steps = [_row_sums(earlier.ravel(), (back[:, None] * positions).reshape(-1, back.shape[1]), n + 1),
                     _row_sums(picks.astype(before.dtype), np.concatenate([missed[:, None] * vector, taken.T @ vector]), n),
                     np.einsum("nd,njd->jd", back, seen), np.bincount(picks, np.concatenate([missed, taken.sum(0)]), n).astype(np.float32)]
            for w, s, step in zip(weights, squares, steps):
                step /= len(rows)
                s += step * step
                w -= 0.05 * step / np.sqrt(s)
    return BilinearModel(*(w.astype(np.float32) for w in weights))


def train_on_all(texts: DataFrame, common: dict[bytes, int], share: np.ndarray, rounds: int = 3) -> tuple[BilinearModel, int]:
    """The model trained on every row of ``texts`` (id, text) in each round, and the tokens seen in a round.

    Words are split and classed once for all rounds. The checkpoint keeps the
    classes in the partitions of their texts, so every round trains on the same rows per task.
    """

    def code(batches):
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(1)):
                words, sizes = words_and_end(data, offsets)
                coded = words.dictionary_encode()
                classes = _classes(coded.dictionary.to_pylist(), common)[coded.indices.to_numpy()]
                yield pa.RecordBatch.from_arrays([pa.array([pack_codes(classes)], pa.binary()), pa.array([len(classes)]),
                                                  pa.array([sizes.tolist()], pa.list_(pa.int32()))], ["classes", "n", "sizes"])

    classed = texts.mapInArrow(code, "classes binary, n long, sizes array<int>").checkpoint()
    state, seen = first_weights(share), 0
    shapes = [w.shape for w in state]
    cuts = np.cumsum([w.size for w in state])[:-1]
    for turn in range(rounds):
        begun = texts.sparkSession.sparkContext.broadcast(np.concatenate([w.ravel() for w in state]))

        def learn(batches, begun=begun, turn=turn):
            own = [w.reshape(shape) for w, shape in zip(np.split(begun.value.copy(), cuts), shapes)]
            tokens = 0
            for batch in batches:
                for packed, n, sizes in zip(*batch.columns):
                    classes = unpack_codes(packed.as_buffer(), n.as_py())
                    train_bilinear(classes, sizes.values.to_numpy(), rounds=1, share=share, state=own, seed=turn)
                    tokens += len(classes)
            if tokens:
                flat = np.concatenate([w.ravel() for w in own])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat.astype(np.float64) * tokens), pa.array(np.full(len(flat), tokens))], ["slot", "value", "n"])

        sums = classed.mapInArrow(learn, "slot long, value double, n long").groupBy("slot").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).toArrow()
        if sums.num_rows:
            slot, value, n = (sums.column(i).to_numpy() for i in range(3))
            flat, seen = np.empty(len(slot), np.float32), int(n[0])
            flat[slot] = value / n
            state = [w.reshape(shape) for w, shape in zip(np.split(flat, cuts), shapes)]
    return BilinearModel(*(w.astype(np.float32) for w in state[:4])), seen


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` of every text.

    Scores are log10 probabilities of the words and the end. Counts and
    bilinear weights come from all rows for which ``training`` holds. Null and
    empty texts consist of their end. The table must read the same way twice (a stored table).
    """
    rows, train = docs.select(id_col, text_col), docs.where(training).select(id_col, text_col)

    def tally(batches):
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(1), 8_000_000):
                found = words_and_end(data, offsets)[0].dictionary_encode()
                yield pa.RecordBatch.from_arrays([found.dictionary, pa.array(np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary)))], ["word", "n"])

    counts = stored(train.mapInArrow(tally, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    own = own_classes(counts.agg(F.sum("n")).first()[0] or 0)
    common = {bytes(r.word): i for i, r in enumerate(counts.orderBy(F.desc("n"), "word").limit(own).collect())}

    def classify(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_classes(batch.column(0).to_pylist(), common)), batch.column(1)], ["class", "n"])

    totals = counts.mapInArrow(classify, "class int, n long").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    mass, distinct = np.zeros(ENDINGS + own), np.zeros(ENDINGS + own)
    for r in totals:
        mass[r["class"]], distinct[r["class"]] = r.n, r.words
    n_all, n_words = int(mass.sum()), int(distinct.sum())

    model, _ = train_on_all(train, common, (mass + 1) / (mass + 1).sum())
    shared = docs.sparkSession.sparkContext.broadcast((model, np.log10(mass + 0.5 * (distinct + 1))))

    def values(batches):
        for batch in batches:
            if batch.num_rows:
                n = batch.column(3).fill_null(0).to_numpy()
                three = np.stack([n & 0x7FFFFFFF, n >> 31, _classes(batch.column(2).to_pylist(), common)], 1).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, 3 * len(n) + 1, 3, dtype=np.int32)), pa.array(three.ravel()))
                yield packed_values(batch.column(0).to_numpy(), batch.column(1).to_numpy(), lists)

    def finish(ids, counts, codes, flat, starts):
        model, class_mass = shared.value
        found = flat.reshape(-1, 3)[codes]
        known = found[:, 0].astype(np.int64) | found[:, 1].astype(np.int64) << 31
        classes, own = found[:, 2], np.log10(known + 0.5)
        before = contexts(classes, counts, len(class_mass))
        chain = model.log_probabilities(before, classes)
        base = segment_sums(own, counts) - counts * np.log10(n_all + 0.5 * (n_words + 1))
        score = segment_sums(chain.astype(np.float64) / np.log(10) + own - class_mass[classes], counts)
        return pa.table([ids, pa.array(counts.astype(np.int64)), pa.array(segment_sums((known > 0).astype(np.int64), counts)),
                         pa.array(np.full(len(ids), n_all)), pa.array(base), pa.array(score)], names)

    names = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    words = block_words(rows, words_and_end).join(counts, "word", "left").select("block", "slot", "word", "n")
    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return set_in(words.mapInArrow(values, PACKED), block_codes(rows, words_and_end), schema, finish)
