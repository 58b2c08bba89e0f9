"""Candidate and party scorecards, assembled from per-period metric tables.

A scorecard is computed for every period at once: the metric tables carry
the period columns named by ``group`` (for example ``report_day``), and a
spine of (period, profile) rows makes sure every profile appears in every
period, with zeros, all-zero region maps and an empty word cloud when it
had no activity.

Metric tables are grouped aggregates keyed by (period, handle): their size is
bounded by the number of candidates times the number of periods, not by the
number of posts, so the joins that assemble a scorecard are small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators import metrics
from hustings.operators.mentions import mention_edges, mention_edges_substring
from hustings.operators.ranking import CLOUD_SIZE, ranked_list, word_cloud
from hustings.schemas import ACTIVITY_COUNTS, PROFILE_COLUMNS, PROFILE_COUNTS, SENTIMENT_CLASSES

CLOUD_TYPE = "array<struct<text:string,value:bigint>>"

OWN_COUNTS = ["post_count", "repost_total", "like_total", "own_pos", "own_neu", "own_neg"]
STANCE_COUNTS = ["mention_count", "authors_pos", "authors_neu", "authors_neg"]
REGION_MAPS = [f"region_{suffix}" for _, suffix in SENTIMENT_CLASSES]


@dataclass
class Components:
    """Per-period metric tables a scorecard is assembled from.

    * ``own``: ``group..., handle`` plus ``OWN_COUNTS``
    * ``stance``: ``group..., handle`` plus ``STANCE_COUNTS``
    * ``regions``: ``group..., handle, sentiment, region, n`` (distinct authors)
    * ``clouds``: ``group..., handle, rank, text, value`` (top tokens)
    * ``party_clouds``: ``group..., party, rank, text, value``
    """

    own: DataFrame
    stance: DataFrame
    regions: DataFrame
    clouds: DataFrame
    party_clouds: DataFrame


def period_components(candidate_posts: DataFrame, located: DataFrame, profiles: DataFrame,
                      group: tuple[str, ...] = (), k: int = CLOUD_SIZE,
                      stop_words: list[str] | None = None) -> Components:
    """Metric tables over posts already labelled with their period columns.

    Mention and stance counts use exact handle matches; regional author
    counts use substring matches, as the regional breakdown always has.
    """
    edges = mention_edges(located, profiles, carry=group)
    sub_edges = mention_edges_substring(located, profiles, carry=(*group, "region"))
    return Components(
        own=metrics.own_activity(candidate_posts, group),
        stance=metrics.mention_stance(edges, group),
        regions=metrics.region_sentiment(sub_edges, group),
        clouds=word_cloud(candidate_posts, "author", k, group, stop_words).withColumnRenamed("author", "handle"),
        party_clouds=word_cloud(candidate_posts, "party", k, group, stop_words),
    )


def profile_spine(profiles: DataFrame, periods: Column | None = None, name: str = "report_day") -> DataFrame:
    """One row per profile and period; ``periods`` is an array column of the period values."""
    if periods is None:
        return profiles
    return profiles.withColumn(name, F.explode(periods))


def _zero_filled(df: DataFrame, cols: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def _cloud_column(ranked: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return ranked_list(ranked, keys, ("text", "value"), "word_cloud")


def combine_metrics(tables: list[DataFrame], keys: list[str]) -> DataFrame:
    """One row per key from several metric tables that each hold at most one row per key.

    The tables are stacked and gathered with a single grouped aggregation
    (one shuffle on the keys), instead of one join per table.
    """
    stacked = tables[0]
    for t in tables[1:]:
        stacked = stacked.unionByName(t, allowMissingColumns=True)
    values = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.first(c, ignorenulls=True).alias(c) for c in values])


def candidate_scorecard(spine: DataFrame, parts: Components, region_names: list[str],
                        group: tuple[str, ...] = ()) -> DataFrame:
    """One row per profile (and period): profile columns, activity counts, region maps, word cloud.

    Maps and clouds are joined apart from the counts, so that a plan reading
    only the counts (such as the party totals) computes none of them.
    """
    keys = [*group, "handle"]
    maps = metrics.class_region_maps(parts.regions, region_names, "handle", group)
    clouds = _cloud_column(parts.clouds, tuple(keys))
    counts = combine_metrics([parts.own, parts.stance], keys)
    joined = spine.join(counts, keys, "left").join(combine_metrics([maps, clouds], keys), keys, "left")
    empty = metrics.filled_map(metrics.empty_count_map(), region_names)
    return joined.select(
        *group, *PROFILE_COLUMNS,
        *_zero_filled(joined, ACTIVITY_COUNTS),
        *[F.coalesce(F.col(m), empty).alias(m) for m in REGION_MAPS],
        F.coalesce(F.col("word_cloud"), F.array().cast(CLOUD_TYPE)).alias("word_cloud"),
    )


def party_scorecard(candidate_rows: DataFrame, parts: Components, profiles: DataFrame,
                    region_names: list[str], group: tuple[str, ...] = ()) -> DataFrame:
    """One row per party among the profiles (and period): summed counts, merged region maps, party cloud."""
    totals = metrics.party_totals(candidate_rows, group)
    summed = metrics.party_region_counts(parts.regions, profiles, group)
    maps = metrics.class_region_maps(summed, region_names, "party", group)
    keys = [*group, "party"]
    clouds = _cloud_column(parts.party_clouds, tuple(keys))
    joined = totals.join(combine_metrics([maps, clouds], keys), keys, "left")
    empty = metrics.filled_map(metrics.empty_count_map(), region_names)
    return joined.select(
        *group, "party",
        *_zero_filled(joined, PROFILE_COUNTS + ACTIVITY_COUNTS),
        *[F.coalesce(F.col(m), empty).alias(m) for m in REGION_MAPS],
        F.coalesce(F.col("word_cloud"), F.array().cast(CLOUD_TYPE)).alias("word_cloud"),
    )
