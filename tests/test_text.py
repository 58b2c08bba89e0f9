"""Column functions on small hand-made rows: cleaning, emoji names, tokens, sentiment, times."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from hustings.functions.sentiment import Scorer, sentiment_tokens
from hustings.functions.text import avatar_url, clean_text, cloud_tokens, emoji_name_map, emoji_to_words
from hustings.functions.timefmt import parse_post_time, report_day, report_day_label


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr).collect()[0][0]


def test_clean_text_rules(spark):
    cases = {
        "@ann_lee Great plan! https://example.org/a #Vote": "lee Great plan Vote",
        "don't stop": "don t stop",
        "café &amp; tea": "caf amp tea",
        "https://example.org/x good": "good",
        "  spaced\t\tout  ": "spaced out",
        "": "",
    }
    for raw, want in cases.items():
        assert _one(spark, clean_text(F.col("s")), raw) == want, raw
    assert _one(spark, clean_text(F.col("s")), None) is None


def test_cleaning_time_grows_with_the_text_only(spark):
    word = "a" * 300_000
    start = time.monotonic()
    assert _one(spark, clean_text(F.col("s")), f"{word}! {word}://x @{word} {word}é") == f"{word} {word}"
    assert time.monotonic() - start < 30


def test_emoji_graphemes_match_whole(spark):
    names = spark.createDataFrame(
        [("\U0001F44D", "thumbs_up"), ("\U0001F44D\U0001F3FD", "thumbs_up_medium_skin_tone"),
         ("\U0001F1E6\U0001F1FA", "flag_au")], "emoji string, name string")
    m = emoji_name_map(names)
    assert _one(spark, emoji_to_words(F.col("s"), m), "ok \U0001F44D\U0001F3FD!") == "ok :thumbs_up_medium_skin_tone:!"
    assert _one(spark, emoji_to_words(F.col("s"), m), "\U0001F44D\U0001F1E6\U0001F1FA") == ":thumbs_up::flag_au:"
    # An unknown joined sequence stays as it is, even though its first part is known.
    family = "\U0001F44D‍\U0001F525"
    assert _one(spark, emoji_to_words(F.col("s"), m), family) == family
    assert _one(spark, emoji_to_words(F.col("s"), m), None) is None


def _scorer(spark):
    # A made-up lexicon and emoji table for the test.
    lexicon = spark.createDataFrame(
        [("good", "polar", 70), ("bad", "polar", -70), ("great", "polar", 80), ("thumbs", "polar", 30),
         ("very", "intensifier", 130), ("not", "negator", -50), ("never", "negator", -50)],
        "word string, kind string, weight int")
    emoji = spark.createDataFrame([("\U0001F44D", "thumbs_up")], "emoji string, name string")
    return Scorer.from_tables(lexicon, emoji)


def _brute_force(tokens, polar, intens, negs):
    total = 0
    for i, tok in enumerate(tokens):
        if tok not in polar:
            continue
        value = polar[tok] * 10000
        p1 = tokens[i - 1] if i >= 1 else None
        p2 = tokens[i - 2] if i >= 2 else None
        if p1 in intens:
            value = value * intens[p1] // 100
            if p2 in negs:
                value = value * negs[p2] // 100
        elif p1 in negs:
            value = value * negs[p1] // 100
        total += value
    return (total > 0) - (total < 0)


def test_sentiment_matches_brute_force(spark):
    scorer = _scorer(spark)
    polar = {"good": 70, "bad": -70, "great": 80, "thumbs": 30}
    intens = {"very": 130}
    negs = {"not": -50, "never": -50}
    texts = ["good", "not good", "not very good", "very bad", "good bad", "not bad at all",
             "Great! but BAD bad", "never very great, bad", "", None, "\U0001F44D", "@good bad",
             "good-bad-bad", "nothing here", "very very good", "not not good"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", scorer.label(F.col("s")).alias("y"),
                    sentiment_tokens(F.col("s"), scorer.emoji_names).alias("t")).collect()
    for row in got:
        want = _brute_force(list(row.t), polar, intens, negs)
        assert row.y == want, (row.s, row.t, row.y, want)
    labels = {r.s: r.y for r in got}
    assert labels["not good"] == -1 and labels["not very good"] == -1 and labels[None] == 0
    assert labels["\U0001F44D"] == 1 and labels["@good bad"] == -1 and labels["good bad"] == 0


def test_cloud_tokens_rules(spark):
    text = "The plan, stays  plan, - &amp; … | http://x.y #tag @who Plan the"
    got = _one(spark, cloud_tokens(F.col("s")), text)
    assert got == ["plan,", "stays", "plan,", "plan"]
    assert _one(spark, cloud_tokens(F.col("s")), None) == []


def test_avatar_removes_every_normal(spark):
    assert _one(spark, avatar_url(F.col("s")), "a_normal_normal.jpg") == "a.jpg"
    assert _one(spark, avatar_url(F.col("s")), "b_bigger.png") == "b_bigger.png"
    assert _one(spark, avatar_url(F.col("s")), None) is None


def test_post_time_and_report_day(spark):
    ts = _one(spark, parse_post_time(F.col("s")), "Fri May 17 13:59:59 +0000 2019")
    assert ts == dt.datetime(2019, 5, 17, 13, 59, 59)
    assert _one(spark, parse_post_time(F.col("s")), "Sat May 18 00:30:00 +1000 2019") == dt.datetime(2019, 5, 17, 14, 30)
    assert _one(spark, parse_post_time(F.col("s")), "not a time") is None
    assert _one(spark, parse_post_time(F.col("s")), None) is None
    day = report_day(F.col("t"))
    rows = spark.createDataFrame([(dt.datetime(2019, 5, 17, 13, 59, 59),), (dt.datetime(2019, 5, 17, 14, 0),)],
                                 "t timestamp").select(day.alias("d"), report_day_label(day).alias("l")).collect()
    assert [r.d for r in rows] == [dt.date(2019, 5, 17), dt.date(2019, 5, 18)]
    assert rows[1].l == "May-18-2019"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_emoji_naming_and_labels_match_brute_force_on_stored_posts(spark, data_dir, folder):
    import re

    import regex

    base = f"{data_dir}/{folder}"
    posts = spark.read.parquet(f"{base}/post_archive.parquet").select("ingest_seq", "full_text")
    lexicon = spark.read.parquet(f"{base}/lexicon.parquet")
    emoji = spark.read.parquet(f"{base}/emoji_names.parquet")
    scorer = Scorer.from_tables(lexicon, emoji)
    got = {r.ingest_seq: (r.named, r.label) for r in posts.select(
        "ingest_seq", emoji_to_words(F.col("full_text"), scorer.emoji_names).alias("named"),
        scorer.label(F.col("full_text")).alias("label")).collect()}

    names = {r.emoji: r.name for r in emoji.collect()}
    kinds = {}
    for r in lexicon.collect():
        kinds.setdefault(r.kind, {})[r.word.lower()] = r.weight
    space = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
    pattern = re.compile(rf"@[A-Za-z0-9]+|[^A-Za-z0-9 \\t]|\\w+://[^{space}]+")
    for row in posts.collect():
        text = row.full_text
        if text is None:
            assert got[row.ingest_seq] == (None, 0)
            continue
        named = "".join(f":{names[g]}:" if g in names else g for g in regex.findall(r"\X", text))
        cleaned = re.sub(r"[ \t]+", " ", pattern.sub(" ", named)).strip(" ")
        tokens = cleaned.lower().split(" ")
        want = _brute_force(tokens, kinds.get("polar", {}), kinds.get("intensifier", {}), kinds.get("negator", {}))
        assert got[row.ingest_seq] == (named, want), text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cloud_tokens_match_brute_force_on_stored_posts(spark, data_dir, folder):
    import re

    from hustings.functions.text import CLOUD_DROP_SUBSTRINGS, CLOUD_DROP_TOKENS, ENGLISH_STOP_WORDS

    posts = spark.read.parquet(f"{data_dir}/{folder}/post_archive.parquet").select("ingest_seq", "full_text")
    got = {r.ingest_seq: r.tokens for r in posts.select(
        "ingest_seq", cloud_tokens(F.col("full_text")).alias("tokens")).collect()}
    dropped = set(ENGLISH_STOP_WORDS) | set(CLOUD_DROP_TOKENS)
    space = "[\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"
    for row in posts.collect():
        pieces = re.split(space, (row.full_text or "").lower())
        want = [t for t in pieces if t and t not in dropped and not any(s in t for s in CLOUD_DROP_SUBSTRINGS)]
        assert got[row.ingest_seq] == want, row.full_text
