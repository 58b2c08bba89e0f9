"""Toxicity of documents, judged word by word with a subsequence string kernel.

Two words are alike when they share letter triples in the same order, gaps
allowed at a discount, so ``st-upid``, ``stuupid`` and unseen compounds of a
known insult still match. A support vector machine on Nyström features of a
few hundred landmark words separates insults from ordinary words. Since the
kernel is an inner product over letter triples, the trained machine folds into
one table of triple weights, and scoring is one pass over the text.

Labels are given per document. The words that mark toxic documents are the
positive examples, words of clean documents the negative ones; a small
logistic model turns the strongest words of a document into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hustings.llm.arrays import binary_array, lower_ascii, segment_sums, text_chunks

# Places of a triple's second and third letter after the first, and the discount per letter of span.
GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
DECAY = 0.6
TRIPLES = 32 ** 3
SHORT_WORD = -1.0
SCORE_BYTES = 6_000_000
# Rounds of adding the clean words that score highest; price of a wrong word; share of the price that insults make up.
ROUNDS, COST, INSULT_SHARE = 4, 20.0, 0.3


def _letter_codes() -> np.ndarray:
    """1 to 26: a to z; 27 to 31: later bytes of other letters; 0: left out."""
    table = np.zeros(256, np.uint8)
    table[97:123] = np.arange(1, 27)
    table[128:192] = 27 + np.arange(64) % 5
    return table


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of texts, letters per word, and words per text.

    Anything put between the letters of a word is left out; neighbouring words
    of a single letter count as one word spelt with spaces.
    """
    data = lower_ascii(data)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    codes = _letter_codes()[data]
    is_letter = codes > 0
    before = np.concatenate([[0], np.cumsum(is_letter)])
    breaks = np.append(blank, False)
    breaks[offsets] = True
    places = before[breaks]
    first = places[np.append(places[1:] != places[:-1], False)]
    sizes = np.diff(np.append(first, before[-1]))
    text_first = before[offsets]
    opens = np.zeros(before[-1] + 1, bool)
    opens[text_first] = True
    joined = np.zeros(len(first), bool)
    joined[1:] = (sizes[1:] == 1) & (sizes[:-1] == 1) & ~opens[first[1:]]
    first = first[~joined]
    return codes[is_letter], np.diff(np.append(first, before[-1])), np.diff(np.searchsorted(first, text_first))


def triples(codes: np.ndarray, sizes: np.ndarray):
    """Per gap pattern: the triple starting at each letter, its discount, and whether it fits into the word."""
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    padded = np.concatenate([codes, np.zeros(4, np.uint8)]).astype(np.int32)
    n = len(codes)
    for a, b in GAPS:
        yield (padded[:n] << 10) | (padded[a:n + a] << 5) | padded[b:n + b], DECAY ** (b - 2), room > b


def word_norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector, each place counted apart."""
    return np.sqrt(sum(DECAY ** (2 * b - 4) * np.maximum(sizes - b, 0) for _, b in GAPS)).clip(1)


@dataclass
class ToxicityModel:
    """Triple weights and bias of the word machine; logistic weights of the document features."""

    weights: np.ndarray
    bias: float
    document: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Decision value of each word, given as letter codes; words under three letters get a fixed low one."""
        codes, bounds = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
        sizes = np.diff(bounds).astype(np.int64)
        total = np.zeros(int(bounds[-1]) if len(words) else 0, np.float32)
        for index, discount, fits in triples(codes[:len(total)], sizes):
            total += np.float32(discount) * self.weights[index] * fits
        return np.where(sizes > 2, segment_sums(total.astype(np.float64), sizes) / word_norms(sizes) + self.bias, SHORT_WORD)

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: 1, its strongest word, and how many words count as insults (log)."""
        codes, sizes, words = letters(data, offsets)
        listed = binary_array(codes, np.concatenate([[0], np.cumsum(sizes)])).dictionary_encode()
        scores = self.word_scores(listed.dictionary)[listed.indices.to_numpy()]
        strongest = np.full(len(words), SHORT_WORD)
        some = words > 0
        if some.any():
            strongest[some] = np.maximum.reduceat(scores, (np.cumsum(words) - words)[some])
        return np.stack([np.ones(len(words)), strongest.clip(-2, 2), np.log1p(segment_sums((scores > 0).astype(np.float64), words))], 1)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(data, offsets) @ self.document)))


def add_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` with ``score_col`` (0 to 1); a column of that name is replaced.

    Null and empty texts are scored as texts without words.
    """
    docs = docs.drop(score_col)
    schema = StructType([*docs.schema.fields, StructField(score_col, DoubleType())])
    names, at = schema.names, docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(at), SCORE_BYTES):
                scores = pa.array(shared.value.score(data, offsets))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, scores], names)

    return docs.mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, per_label: int = 2000, landmarks: int = 800, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``per_label`` documents of each label, chosen by a hash of the id.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1; other rows are left
    out). One task fits the model; only its weights reach the driver. Without toxic or without clean documents every score is the share of
    toxic ones.
    """
    known = labels.select(F.col(id_col), F.col(label_col).alias("_label")).where("_label in (0, 1)").dropDuplicates([id_col])
    chosen = [known.where(F.col("_label") == y).orderBy(F.xxhash64(id_col), id_col).limit(per_label) for y in (0, 1)]
    sample = (docs.select(id_col, text_col).join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col)
              .select(text_col, F.col("_label").cast("int")).dropDuplicates())

    def run(batches):
        rows = sorted((label, text or "") for b in batches for text, label in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        model = fit([text for _, text in rows], np.array([label for label, _ in rows], int), landmarks)
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "bias": model.bias, "document": model.document.tolist()}])

    found = sample.coalesce(1).mapInArrow(run, "weights binary, bias double, document array<double>").first()
    if found is None:
        return fit([], np.zeros(0, int), landmarks)
    return ToxicityModel(np.frombuffer(found.weights, np.float32), found.bias, np.array(found.document))


def fit(texts: list[str], toxic: np.ndarray, landmarks: int = 800) -> ToxicityModel:
    """Train on labelled texts in memory."""
    n_toxic, n_clean = int(toxic.sum()), int((1 - toxic).sum())
    if not n_toxic or not n_clean:
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.001, 0.999)
        return ToxicityModel(np.zeros(TRIPLES, np.float32), SHORT_WORD, np.array([np.log(share / (1 - share)), 0, 0]))
    column = pa.array([t.encode("utf-8") for t in texts], pa.large_binary())
    positive, negative = _example_words(column, toxic)
    chosen, every = negative[::max(1, len(negative) // 3000)], pa.array(negative, pa.binary())
    for _ in range(ROUNDS):
        model = ToxicityModel(*_word_machine(positive, chosen, landmarks), np.zeros(3))
        hardest = np.argsort(-model.word_scores(every), kind="stable")[:1500]
        chosen = sorted(set(chosen) | {negative[i] for i in hardest})
    model.document = _logistic(np.concatenate([model.features(data, offsets) for _, _, data, offsets in text_chunks(column)]), toxic)
    return model


def _example_words(texts: pa.Array, toxic: np.ndarray) -> tuple[dict[bytes, int], list[bytes]]:
    """Words found in toxic documents nearly only, with the number of these, and the words of clean documents."""
    found: tuple[dict[bytes, int], dict[bytes, int]] = ({}, {})
    for first, end, data, offsets in text_chunks(texts):
        codes, sizes, words = letters(data, offsets)
        text, ends, at = codes.tobytes(), np.cumsum(sizes), 0
        listed = [text[e - n:e] for e, n in zip(ends.tolist(), sizes.tolist())]
        for label, n in zip(toxic[first:end].tolist(), words.tolist()):
            for w in set(listed[at:at + n]):
                if len(w) > 2:
                    found[label][w] = found[label].get(w, 0) + 1
            at += n
    clean, bad = found
    n_bad, n_clean = int(toxic.sum()), len(toxic) - int(toxic.sum())
    least = max(3, n_bad // 200)
    positive = {w: n for w, n in sorted(bad.items()) if n >= least and n / n_bad > 20 * (clean.get(w, 0) + 0.2) / n_clean}
    return positive, sorted(clean.keys() - positive.keys(), key=lambda w: (-clean[w], w))


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64)


def _kernel(words: list[bytes], against: np.ndarray) -> np.ndarray:
    """Kernel values of words against the rows of a feature matrix (triples by landmark)."""
    out = []
    for i in range(0, len(words), 500):
        codes, sizes = _features(words[i:i + 500])
        total = np.zeros((len(codes), against.shape[1]), np.float32)
        for index, discount, fits in triples(codes, sizes):
            total += np.float32(discount) * against[index] * fits[:, None]
        out.append(np.add.reduceat(total, np.cumsum(sizes) - sizes) / word_norms(sizes)[:, None])
    return np.concatenate(out)


def _word_machine(positive: dict[bytes, int], negative: list[bytes], landmarks: int) -> tuple[np.ndarray, float]:
    """Support vector machine (squared hinge) on Nyström features, folded into triple weights."""
    if not positive:
        return np.zeros(TRIPLES, np.float32), SHORT_WORD
    chosen = [w[::max(1, -(-len(w) // (landmarks // 2)))] for w in (sorted(positive, key=lambda w: (-positive[w], w)), negative)]
    marks = chosen[0] + chosen[1]
    features = np.zeros((TRIPLES, len(marks)), np.float32)
    codes, sizes = _features(marks)
    owner = np.repeat(np.arange(len(marks)), sizes)
    for index, discount, fits in triples(codes, sizes):
        np.add.at(features, (index[fits], owner[fits]), discount)
    features /= word_norms(sizes)
    values, vectors = np.linalg.eigh(_kernel(marks, features).astype(np.float64))
    kept = values > 1e-3
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    x = _kernel([*positive, *negative], features) @ whiten
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    seen = np.array(list(positive.values()), float)
    cost = np.concatenate([COST * INSULT_SHARE * len(negative) * seen / seen.sum(), np.full(len(negative), COST)])
    ridge, w = np.eye(x.shape[1]), np.zeros(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(20):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return (features @ (whiten @ w[:-1])).astype(np.float32), float(w[-1])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method with a small ridge; the labels weigh as they stand."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w).clip(-5, 5)
    return w
