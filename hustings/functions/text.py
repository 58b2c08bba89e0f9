"""Text column expressions: emoji naming, cleaning, word-cloud tokens, handles.

All are native Spark expressions (regular expressions and higher-order array
functions), so they run inside the JVM on whole tables and on streams alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.lookup import LookupSet, bounded_rows, contains_key, lookup_set, map_literal

# What cleaning meets, left to right: a mention (@ plus ASCII letters or
# digits, so "@ann_lee" leaves "lee"), a word of ASCII letters and digits that
# does not begin a URL, or a URL up to the next Unicode white space. Only the
# word is a group. Possessive runs read each character once.
WORD_PATTERN = r"(?U)@[A-Za-z0-9]++|([A-Za-z0-9]++)(?!\w*+://\S)|[A-Za-z0-9]++\w*+://\S++"

# Unicode white space, for splitting raw text.
_UNICODE_SPACE = r"(?U)\s+"

# Outer Unicode white space, for trimming.
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# English stop words dropped from word clouds (the NLTK English list, in its
# published order).
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're",
    "you've", "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he",
    "him", "his", "himself", "she", "she's", "her", "hers", "herself", "it",
    "it's", "its", "itself", "they", "them", "their", "theirs", "themselves",
    "what", "which", "who", "whom", "this", "that", "that'll", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on",
    "off", "over", "under", "again", "further", "then", "once", "here", "there",
    "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same",
    "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "don't",
    "should", "should've", "now", "d", "ll", "m", "o", "re", "ve", "y", "ain",
    "aren", "aren't", "couldn", "couldn't", "didn", "didn't", "doesn",
    "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't", "isn",
    "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't",
    "shan", "shan't", "shouldn", "shouldn't", "wasn", "wasn't", "weren",
    "weren't", "won", "won't", "wouldn", "wouldn't",
]

# Whole tokens dropped from word clouds besides stop words: a dash, an escaped
# ampersand, an ellipsis and a vertical bar.
CLOUD_DROP_TOKENS = ["-", "&amp;", "…", "|"]

# Tokens containing any of these are links, tags or mentions.
CLOUD_DROP_SUBSTRINGS = ["http", "#", "@"]


def trim_space(c: Column) -> Column:
    """Remove outer Unicode white space."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


@dataclass(frozen=True)
class EmojiNames:
    """Emoji graphemes with their names: a literal map, the set of its keys, and a character class
    of the code points an emoji can start with."""

    names: Column
    keys: LookupSet
    starts: str


def emoji_name_map(emoji_names: DataFrame) -> EmojiNames:
    """Emoji names from an ``emoji, name`` table (size-checked; the first row of an emoji wins)."""
    seen: dict[str, str] = {}
    for row in bounded_rows(emoji_names.select("emoji", "name").where(F.col("emoji").isNotNull())):
        seen.setdefault(row[0], row[1])
    firsts = sorted({e[0] for e in seen if e})
    codes = [f"\\x{{{ord(c):X}}}" for c in firsts]
    # The range alone rules out most characters, before each emoji is compared.
    starts = f"[{codes[0]}-{codes[-1]}&&[{''.join(codes)}]]" if codes else ""
    return EmojiNames(map_literal(sorted(seen.items())), lookup_set(list(seen)), starts)


def emoji_to_words(text: Column, names: EmojiNames) -> Column:
    """Replace every known emoji grapheme cluster with ``:name:``.

    The text is split into extended grapheme clusters, so a toned, joined or
    flag sequence is looked up as a whole. A text holding none of the code
    points a known emoji starts with is returned as it is, without a split.
    """
    if not names.keys:
        return text
    graphemes = F.regexp_extract_all(text, F.lit(r"\X"), 0)
    named = F.transform(
        graphemes,
        lambda g: F.when(g.isin(*names.keys), F.concat(F.lit(":"), F.element_at(names.names, g), F.lit(":")))
        .otherwise(g))
    return F.when(~text.rlike(names.starts), text).otherwise(F.array_join(named, ""))


def clean_text(text: Column) -> Column:
    """Blank mentions, URLs and all but ASCII letters and digits; single-space the rest."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 1)
    return F.array_join(F.array_remove(words, ""), " ")


def cloud_tokens(text: Column, stop_words: list[str] | None = None) -> Column:
    """Lower-cased word-cloud tokens of raw text, punctuation kept attached.

    Splits on Unicode white space and drops empty pieces, stop words, a few
    symbol tokens and tokens holding a link, tag or mention. Order and repeats
    are kept; null text gives an empty list.
    """
    words = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    dropped = lookup_set(list(words) + CLOUD_DROP_TOKENS)
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), _UNICODE_SPACE)

    def keep(t: Column) -> Column:
        cond = (t != F.lit("")) & ~contains_key(dropped, t)
        for s in CLOUD_DROP_SUBSTRINGS:
            cond = cond & ~t.contains(s)
        return cond

    return F.filter(pieces, keep)


def avatar_url(url: Column) -> Column:
    """Remove every ``_normal`` from an image address; other suffixes stay."""
    return F.replace(url, F.lit("_normal"), F.lit(""))


def contains_repost_marker(text: Column) -> Column:
    """True when the text contains ``RT`` anywhere (so SUPPORT and PARTY count too)."""
    return F.coalesce(text.contains("RT"), F.lit(False))
