"""Per-candidate and per-party scorecard metrics.

Every metric is a grouped aggregate that Spark pre-aggregates in each task
before shuffling, so a heavily mentioned candidate or a prolific author
costs one partial row per task, not one row per post. Metrics are computed
per ``group`` key columns (for example ``report_day``) plus the handle, so the
same code serves a single period, every day at once, or running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.lookup import bounded_rows, map_literal
from hustings.functions.text import contains_repost_marker
from hustings.schemas import ACTIVITY_COUNTS, PROFILE_COUNTS, SENTIMENT_CLASSES


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def own_activity(candidate_posts: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Own-post counts per author: posts, reposts of originals, likes, sentiment classes."""
    original = ~contains_repost_marker(F.col("text"))
    return (candidate_posts.groupBy(*group, F.col("author").alias("handle"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("post_count"),
                 F.coalesce(F.sum(F.when(original, F.coalesce("reposts", _zero())).otherwise(_zero())), _zero())
                 .cast("bigint").alias("repost_total"),
                 F.coalesce(F.sum(F.coalesce("likes", _zero())), _zero()).cast("bigint").alias("like_total"),
                 _count_if(F.col("sentiment") == 1).alias("own_pos"),
                 _count_if(F.col("sentiment") == 0).alias("own_neu"),
                 _count_if(F.col("sentiment") == -1).alias("own_neg")))


def author_leaning(edges: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per handle and mentioning author: number of posts and net sentiment (positive minus negative)."""
    return (edges.groupBy(*group, "handle", "author")
            .agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                 (_count_if(F.col("sentiment") == 1) - _count_if(F.col("sentiment") == -1)).alias("net")))


def mention_stance(edges: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per handle: mention count and the numbers of positive, neutral and negative authors.

    Authors are first reduced per (handle, author), so one prolific author of a
    popular candidate becomes a single row before the per-handle count.
    """
    leaning = author_leaning(edges, group)
    return (leaning.groupBy(*group, "handle")
            .agg(F.sum("posts").cast("bigint").alias("mention_count"),
                 _count_if(F.col("net") > 0).alias("authors_pos"),
                 _count_if(F.col("net") == 0).alias("authors_neu"),
                 _count_if(F.col("net") < 0).alias("authors_neg")))


def region_sentiment(edges: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Distinct authors per handle, post sentiment class and region; null regions dropped."""
    return (edges.where(F.col("region").isNotNull())
            .groupBy(*group, "handle", "sentiment", "region")
            .agg(F.count_distinct("author").cast("bigint").alias("n")))


def region_names(regions: DataFrame) -> list[str]:
    """Region names of the polygon table, in name order (size-checked)."""
    return sorted(r[0] for r in bounded_rows(regions.select("region").distinct()) if r[0] is not None)


def filled_map(counts: Column, names: list[str]) -> Column:
    """A map holding every region name, with the count from ``counts`` or 0."""
    if not names:
        return F.create_map().cast("map<string,bigint>")
    keys = F.array(*[F.lit(n) for n in names])
    return F.map_from_arrays(
        keys, F.transform(keys, lambda r: F.coalesce(F.try_element_at(counts, r), _zero()).cast("bigint")))


def empty_count_map() -> Column:
    return map_literal([]).cast("map<string,bigint>")


def fill_regions(counts: DataFrame, keys: DataFrame, names: list[str], key: str = "handle",
                 group: tuple[str, ...] = ()) -> DataFrame:
    """One row per key and sentiment class with a count map over every region.

    ``counts`` has ``group..., key, sentiment, region, n``; ``keys`` lists the
    keys (and group values) that must appear even without counts. Each class
    map has exactly one entry per region name.
    """
    partial = (counts.groupBy(*group, key, "sentiment")
               .agg(F.map_from_entries(F.collect_list(F.struct("region", "n"))).alias("m")))
    classes = F.array(*[F.lit(c) for c, _ in SENTIMENT_CLASSES])
    grid = keys.select(*group, key).distinct().withColumn("sentiment", F.explode(classes))
    joined = grid.join(partial, [*group, key, "sentiment"], "left")
    return joined.select(*group, key, "sentiment",
                         filled_map(F.coalesce("m", empty_count_map()), names).alias("counts"))


def class_region_maps(counts: DataFrame, names: list[str], key: str = "handle",
                      group: tuple[str, ...] = ()) -> DataFrame:
    """Per key: ``region_pos``, ``region_neu`` and ``region_neg`` maps, each holding every region name.

    One aggregation gathers a key's (class, region) counts, at most three per
    region, and each class map is filled from them with zeros for absent
    regions. Keys without counts get no row; callers fill those with zero maps.
    """
    per_key = counts.groupBy(*group, key).agg(F.collect_list(F.struct("sentiment", "region", "n")).alias("_counts"))

    def class_map(c: int) -> Column:
        of_class = F.filter("_counts", lambda x: x["sentiment"] == c)
        return filled_map(F.map_from_entries(F.transform(of_class, lambda x: F.struct(x["region"], x["n"]))), names)

    return per_key.select(*group, key, *[class_map(c).alias(f"region_{suffix}") for c, suffix in SENTIMENT_CLASSES])


def handle_metric(profiles: DataFrame, metric: DataFrame, columns: list[str]) -> DataFrame:
    """Every profile handle with the given metric columns, zero when absent."""
    handles = profiles.select("handle").where(F.col("handle").isNotNull()).distinct()
    joined = handles.join(metric, "handle", "left")
    return joined.select("handle", *[F.coalesce(F.col(c), _zero()).cast("bigint").alias(c) for c in columns])


def party_totals(candidate_rows: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per party, sums of members' profile counts and activity counts (head counts are not re-deduplicated)."""
    cols = PROFILE_COUNTS + ACTIVITY_COUNTS
    return (candidate_rows.groupBy(*group, "party")
            .agg(*[F.coalesce(F.sum(c), _zero()).cast("bigint").alias(c) for c in cols]))


def party_region_counts(region_counts: DataFrame, profiles: DataFrame,
                        group: tuple[str, ...] = ()) -> DataFrame:
    """Region author counts summed over each party's member handles."""
    members = profiles.select("handle", "party").distinct()
    return (region_counts.join(members, "handle")
            .groupBy(*group, "party", "sentiment", "region")
            .agg(F.sum("n").cast("bigint").alias("n")))
