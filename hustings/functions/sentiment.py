"""Lexicon sentiment scoring as a native Spark expression.

A text is named (emoji to words), cleaned, lower-cased and split on spaces.
Each polar word adds its weight, scaled by a directly preceding intensifier
and flipped and halved by a negator standing before it (or before that
intensifier). The label is the sign of the exact sum. Weights are integers in
hundredths, so the sum is computed in integers and "exactly zero" is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.lookup import LookupSet, bounded_rows, lookup_set, map_literal
from hustings.functions.text import EmojiNames, clean_text, emoji_name_map, emoji_to_words


WORD_INFO = "struct<pol:bigint,amp:bigint,neg:bigint>"


@dataclass(frozen=True)
class Lexicon:
    """The three word maps of a lexicon table, as literal map columns, and the set of all its words."""

    polar: Column
    intensifier: Column
    negator: Column
    words: LookupSet = LookupSet()

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        """Build from a ``word, kind, weight`` table (kind: polar, intensifier, negator)."""
        kinds: dict[str, dict[str, int]] = {"polar": {}, "intensifier": {}, "negator": {}}
        for row in bounded_rows(lexicon.select(F.lower("word"), "kind", "weight")):
            if row[0] is not None and row[1] in kinds and row[2] is not None:
                kinds[row[1]].setdefault(row[0], int(row[2]))
        maps = [map_literal(sorted(kinds[k].items())) for k in ("polar", "intensifier", "negator")]
        return cls(*maps, lookup_set([w for k in kinds.values() for w in k]))


def word_info(word: Column, lex: Lexicon) -> Column:
    """A lexicon word's polar weight, intensifier multiplier and negator factor; null for other words.

    Most tokens are not lexicon words; a hash-set test screens them out before
    any map is consulted.
    """
    info = F.struct(F.try_element_at(lex.polar, word).cast("bigint").alias("pol"),
                    F.try_element_at(lex.intensifier, word).cast("bigint").alias("amp"),
                    F.try_element_at(lex.negator, word).cast("bigint").alias("neg"))
    if lex.words:
        return F.when(word.isin(*lex.words), info)
    return F.lit(None).cast(WORD_INFO)


def score_tokens(tokens: Column, lex: Lexicon) -> Column:
    """Integer polarity sum of a token array, in units of 1/10^4 of a weight point.

    One pass over the tokens' lexicon entries carries the two entries before
    the current one in the accumulator, so each token is looked up once and
    the token expression is evaluated once.
    """
    infos = F.transform(tokens, lambda w: word_info(w, lex))
    none = F.lit(None).cast(WORD_INFO)
    start = F.struct(F.lit(0).cast("bigint").alias("s"), none.alias("p1"), none.alias("p2"))

    def step(acc: Column, cur: Column) -> Column:
        p1, p2 = acc["p1"], acc["p2"]
        amp = p1["amp"]
        negation = F.coalesce(p1["neg"], F.when(amp.isNotNull(), p2["neg"]))
        term = (F.coalesce(cur["pol"], F.lit(0).cast("bigint")) * F.coalesce(amp, F.lit(100).cast("bigint"))
                * F.coalesce(negation, F.lit(100).cast("bigint")))
        return F.struct((acc["s"] + term).alias("s"), cur.alias("p1"), p1.alias("p2"))

    return F.aggregate(infos, start, step, lambda acc: acc["s"])


def sentiment_tokens(text: Column, emoji_names: EmojiNames) -> Column:
    """Tokens the scorer sees: cleaned, emoji-named, lower-cased, split on spaces; empty for null text."""
    tokens = F.split(F.lower(clean_text(emoji_to_words(text, emoji_names))), " ")
    return F.coalesce(tokens, F.array().cast("array<string>"))


def sentiment_label(text: Column, lex: Lexicon, emoji_names: EmojiNames) -> Column:
    """-1, 0 or 1: the sign of the text's lexicon polarity; null or empty text is 0."""
    total = score_tokens(sentiment_tokens(text, emoji_names), lex)
    return F.coalesce(F.signum(total).cast("int"), F.lit(0))


@dataclass(frozen=True)
class Scorer:
    """Everything needed to label texts: lexicon maps and the emoji names."""

    lexicon: Lexicon
    emoji_names: EmojiNames

    @classmethod
    def from_tables(cls, lexicon: DataFrame, emoji_names: DataFrame) -> "Scorer":
        return cls(Lexicon.from_table(lexicon), emoji_name_map(emoji_names))

    def label(self, text: Column) -> Column:
        return sentiment_label(text, self.lexicon, self.emoji_names)
