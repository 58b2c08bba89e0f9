"""Tokens per document under a unigram vocabulary, without building the tokens.

The distinct pre-tokens of the corpus are sorted, which walks their trie depth
first. The forward scores of the best segmentation are kept per depth, so a
shared prefix is scored once; each pre-token's end holds its token count.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hustings.llm.arrays import pretoken_array, segment_sums
from hustings.llm.vocabulary import block_codes, block_words, once_per_word, set_in


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log scores that fall with the rank as word frequencies do (Zipf's law)."""
    return {token: -log(rank + 2) for token, rank in ranks.items()}


class PrefixScorer:
    """Token counts of words that come in sorted order."""

    def __init__(self, scores: dict[bytes, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0.0) - 10
        self._word = b""
        self._best = [(0.0, 0)]

    def count(self, word: bytes) -> int:
        """Tokens of the best segmentation: highest score, then fewest tokens; unknown bytes stand alone."""
        shared, most = 0, min(len(word), len(self._word))
        while shared < most and word[shared] == self._word[shared]:
            shared += 1
        best, scores = self._best, self._scores
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top = (best[end - 1][0] + self._unknown, best[end - 1][1] - 1)
            for start in range(max(0, end - self._longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    top = max(top, (best[start][0] + score, best[start][1] - 1))
            best.append(top)
        self._word = word
        return -best[-1][1]


def count_tokens(docs: DataFrame, scores: dict[bytes, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text ``id_col, n_pretokens, n_tokens``; null and empty texts have none.

    The table must read the same way twice (a stored table).
    """
    rows = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def start():
        scorer = PrefixScorer(shared.value)
        return lambda words: pa.array([[scorer.count(w)] for w in words], pa.list_(pa.int32()))

    def finish(ids, counts, codes, flat, starts):
        return pa.table([ids, pa.array(counts.astype(np.int64)), pa.array(segment_sums(flat[codes].astype(np.int64), counts))],
                        [id_col, "n_pretokens", "n_tokens"])

    values = once_per_word(block_words(rows, pretoken_array), start)
    id_type = rows.schema[0].dataType.simpleString()
    return set_in(values, block_codes(rows, pretoken_array), f"`{id_col}` {id_type}, n_pretokens long, n_tokens long", finish)
