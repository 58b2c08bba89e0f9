"""Top-k rankings: trending tags and word clouds.

Counts are grouped aggregates; the per-group top k is a ``row_number`` window
filter, which Spark plans with a partial group limit before the shuffle, so a
group with a huge vocabulary still sends only k rows per task. Ties are
broken by text ascending, making results independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.text import cloud_tokens, contains_repost_marker

TOP_TAGS = 5
CLOUD_SIZE = 50


def tag_counts(posts: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each lower-cased tag; every list element counts, repeat rows count again."""
    tags = posts.select(*group, F.explode(F.coalesce("hashtags", F.array().cast("array<string>"))).alias("tag"))
    return (tags.where(F.col("tag").isNotNull())
            .groupBy(*group, F.lower("tag").alias("tag"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def top_per_group(counts: DataFrame, group: tuple[str, ...], item: str, value: str,
                  k: int) -> DataFrame:
    """The k items with the largest ``value`` per group, ties by item ascending, with ``rank`` 1..k."""
    order = [F.col(value).desc(), F.col(item).asc()]
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    if not group:
        counts = counts.orderBy(*order).limit(k)
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def top_hashtags(posts: DataFrame, k: int = TOP_TAGS, group: tuple[str, ...] = ()) -> DataFrame:
    """The k most frequent lower-cased tags (per group), columns ``group..., rank, tag, n``."""
    ranked = top_per_group(tag_counts(posts, group), group, "tag", "n", k)
    return ranked.select(*group, F.col("rank").cast("int"), "tag", "n")


def token_counts(posts: DataFrame, key: str, group: tuple[str, ...] = (),
                 stop_words: list[str] | None = None) -> DataFrame:
    """Word-cloud token counts per key over original posts (text without ``RT``)."""
    originals = posts.where(~contains_repost_marker(F.col("text")))
    tokens = originals.select(*group, F.col(key), F.explode(cloud_tokens(F.col("text"), stop_words)).alias("text"))
    return tokens.groupBy(*group, key, "text").agg(F.count(F.lit(1)).cast("bigint").alias("value"))


def word_cloud(posts: DataFrame, key: str, k: int = CLOUD_SIZE, group: tuple[str, ...] = (),
               stop_words: list[str] | None = None) -> DataFrame:
    """The k most frequent cloud tokens per key: ``group..., key, rank, text, value``."""
    counts = token_counts(posts, key, group, stop_words)
    ranked = top_per_group(counts, (*group, key), "text", "value", k)
    return ranked.select(*group, key, F.col("rank").cast("int"), "text", "value")


def ranked_list(ranked: DataFrame, keys: tuple[str, ...], fields: tuple[str, ...], name: str) -> DataFrame:
    """Collapse ranked rows into one ordered array of structs per key (at most k entries each)."""
    collected = ranked.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", *fields))).alias("_l"))
    return collected.select(*keys, F.transform("_l", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
                            .alias(name))
