"""Daily and cumulative reports for every report day of a range, in one plan each.

Daily figures group every post by its report day (``[D-1 14:00, D 14:00)``
UTC, named after its end), so a whole campaign is one set of grouped
aggregates rather than one job per day.

Cumulative figures cover everything from fixed origins up to each day's
end. Posts are never copied into every later day; instead:

* additive counts (posts, reposts, likes, sentiment classes, mentions) are
  per-day increments summed with a running window over a day spine;
* author stance keeps a running net per (handle, author); when an author's
  class changes the day records -1 for the old class and +1 for the new
  one, and those changes are summed with a running window;
* regional author counts count each (handle, class, region, author) on the
  first day it appears, summed with a running window;
* word clouds carry full running token counts per day and rank afterwards,
  because merging daily top lists would be wrong.

Every running window is partitioned by a bounded key (handle, or handle and
author after a per-day pre-aggregation), ordered by day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.lookup import LookupSet, bounded_rows, lookup_set
from hustings.functions.text import cloud_tokens, contains_repost_marker
from hustings.functions.timefmt import day_bounds, report_day, report_day_label
from hustings.operators import metrics
from hustings.operators.mentions import mention_edges, mention_edges_substring
from hustings.operators.normalize import dedupe_posts
from hustings.operators.periods import day_range
from hustings.operators.ranking import CLOUD_SIZE, TOP_TAGS, ranked_list, top_hashtags, top_per_group
from hustings.plans.scorecards import (
    OWN_COUNTS, Components, candidate_scorecard, party_scorecard, period_components, profile_spine,
)
from hustings.schemas import ACTIVITY_COUNTS, PROFILE_COUNTS

DAY = "report_day"
TAG_LIST_TYPE = "array<struct<tag:string,n:bigint>>"

REPORT_COLUMNS = [
    DAY, "label", "kind", "name", *PROFILE_COUNTS, *ACTIVITY_COUNTS,
    "region_pos", "region_neu", "region_neg", "word_cloud",
]


@dataclass
class ReportInputs:
    """The derived tables a report reads (see ``plans.inputs.Inputs``)."""

    profiles: DataFrame
    candidate_posts: DataFrame
    located: DataFrame
    region_names: list[str]
    hashtag_posts: DataFrame | None = None


def in_days(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose report day lies in ``[first, last]``, labelled with it.

    The bound is also stated on ``ts`` so that it can reach a time-partitioned
    or sorted scan.
    """
    start, _ = day_bounds(first)
    _, end = day_bounds(last)
    if DAY in df.columns:
        df = df.where((F.col(DAY) >= F.lit(first)) & (F.col(DAY) <= F.lit(last)))
    return (df.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
            .withColumn(DAY, report_day(F.col("ts"))))


def _tag_list(ranked: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
    return ranked_list(ranked, keys, ("tag", "n"), name)


def daily_top_tags(posts: DataFrame, first: dt.date, last: dt.date, k: int = TOP_TAGS) -> DataFrame:
    """Per report day: the k most frequent lower-cased tags (``report_day, rank, tag, n``)."""
    return top_hashtags(in_days(posts, first, last), k, group=(DAY,))


def daily_hashtag_posts(tagged_posts_for: Callable[[LookupSet], DataFrame], candidate_posts: DataFrame,
                        first: dt.date, last: dt.date, k: int = TOP_TAGS,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Per report day, everyone's posts of that day carrying one of the day's trending candidate tags.

    A day's trending tags are the k most frequent tags of the candidates'
    posts that day. ``tagged_posts_for(tags)`` gives the normalized archive
    rows having one of ``tags`` among their own tags (``own_tags``,
    lower-cased); it is called with the union of all days' tags (at most k a
    day, size-checked), so rows without any of them are dropped before they
    are normalized and scored. Each remaining post is then tested against its
    own day's list, broadcast for the same reason. One row per post id (its
    latest fetch), labelled with ``report_day``. With ``columns`` only these
    are kept besides the id, so that no other one is computed.
    """
    top = daily_top_tags(candidate_posts, first, last, k)
    days = (last - first).days + 1
    wanted = lookup_set([r[0] for r in bounded_rows(top.select("tag").distinct(), max_rows=k * days)])
    tags = F.broadcast(top.select(F.col(DAY).alias("_day"), F.col("tag").alias("_tag")))
    posts = in_days(tagged_posts_for(wanted), first, last)
    hits = posts.join(tags, (posts[DAY] == tags["_day"]) & F.array_contains(posts["own_tags"], tags["_tag"]),
                      "left_semi")
    kept = hits.drop("own_tags") if columns is None else hits.select("id", "ingest_seq", DAY, *columns)
    return dedupe_posts(kept, keep="last")


def daily_report(inp: ReportInputs, first: dt.date, last: dt.date,
                 public_posts: DataFrame | None = None, k: int = CLOUD_SIZE,
                 stop_words: list[str] | None = None) -> DataFrame:
    """Per report day in ``[first, last]``: a row per profile and per party, with both tag lists.

    ``public_posts`` are the hashtag posts of each day (``report_day`` set);
    the day's public tags are ranked over them together with the day's
    located mentions, a post in both counting twice.
    """
    group = (DAY,)
    posts = in_days(inp.candidate_posts, first, last)
    located = in_days(inp.located, first, last)
    parts = period_components(posts, located, inp.profiles, group, k, stop_words)
    spine = profile_spine(inp.profiles, day_range(first, last), DAY)
    cand = candidate_scorecard(spine, parts, inp.region_names, group)
    party = party_scorecard(cand, parts, inp.profiles, inp.region_names, group)
    rows = report_rows(cand, party)

    cand_tags = _tag_list(top_hashtags(posts, TOP_TAGS, group), group, "top_candidate_tags")
    union = located.select(DAY, "hashtags")
    if public_posts is not None:
        union = union.unionByName(public_posts.select(DAY, "hashtags"))
    public_tags = _tag_list(top_hashtags(union, TOP_TAGS, group), group, "top_public_tags")
    empty = F.array().cast(TAG_LIST_TYPE)
    out = rows.join(cand_tags, DAY, "left").join(public_tags, DAY, "left")
    return out.select(*REPORT_COLUMNS,
                      F.coalesce("top_candidate_tags", empty).alias("top_candidate_tags"),
                      F.coalesce("top_public_tags", empty).alias("top_public_tags"))


def report_rows(cand: DataFrame, party: DataFrame) -> DataFrame:
    """Stack candidate and party scorecards into report rows (``kind``, ``name``)."""
    maps_and_cloud = ["region_pos", "region_neu", "region_neg", "word_cloud"]
    c = cand.select(DAY, F.lit("candidate").alias("kind"), F.col("handle").alias("name"),
                    *PROFILE_COUNTS, *ACTIVITY_COUNTS, *maps_and_cloud)
    p = party.select(DAY, F.lit("party").alias("kind"), F.col("party").alias("name"),
                     *PROFILE_COUNTS, *ACTIVITY_COUNTS, *maps_and_cloud)
    return c.unionByName(p).withColumn("label", report_day_label(F.col(DAY))).select(*REPORT_COLUMNS)


def nest_daily_report(report: DataFrame) -> DataFrame:
    """One row per report day: tag lists plus candidate rows (by handle) and party rows (by party).

    Each day's lists hold one entry per profile or party, a bounded number.
    """
    cand = (report.where(F.col("kind") == "candidate")
            .groupBy(DAY).agg(F.array_sort(F.collect_list(F.struct(
                F.col("name").alias("handle"), "post_count", "mention_count",
                "authors_pos", "authors_neu", "authors_neg"))).alias("candidates")))
    party = (report.where(F.col("kind") == "party")
             .groupBy(DAY).agg(F.array_sort(F.collect_list(F.struct(
                 F.col("name").alias("party"), "post_count", "mention_count"))).alias("parties")))
    days = report.groupBy(DAY).agg(F.first("label").alias("label"),
                                   F.first("top_candidate_tags").alias("top_candidate_tags"),
                                   F.first("top_public_tags").alias("top_public_tags"))
    out = days.join(cand, DAY, "left").join(party, DAY, "left")
    return out.select(DAY, "label", "top_candidate_tags", "top_public_tags",
                      F.coalesce("candidates", F.array().cast(cand.schema["candidates"].dataType))
                      .alias("candidates"),
                      F.coalesce("parties", F.array().cast(party.schema["parties"].dataType))
                      .alias("parties"))


# --- cumulative -----------------------------------------------------------------------------

def _running(col: str, keys: list[str]) -> Column:
    w = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(F.col(col)).over(w)


def prefix_days(df: DataFrame, origin: dt.datetime, first: dt.date, last: dt.date) -> DataFrame:
    """Rows with ``origin <= ts < end of last``, labelled with the first report day whose prefix holds them."""
    _, end = day_bounds(last)
    if DAY in df.columns:
        df = df.where(F.col(DAY) <= F.lit(last))
    return (df.where((F.col("ts") >= F.lit(origin)) & (F.col("ts") < F.lit(end)))
            .withColumn(DAY, F.greatest(report_day(F.col("ts")), F.lit(first))))


def running_counts(daily: DataFrame, spine: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Running totals of per-day ``cols`` over every (day, key) of ``spine``; zero before any activity."""
    joined = spine.join(daily, [DAY, key], "left")
    filled = joined.select(DAY, key, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return filled.select(DAY, key, *[_running(c, [key]).cast("bigint").alias(c) for c in cols])


def cumulative_stance(edges: DataFrame, spine: DataFrame) -> DataFrame:
    """Per day and handle: mention count and author stance over each prefix, recomputed exactly.

    ``edges`` are exact mention edges with ``report_day``. A running net per
    (handle, author) gives each author's class on each day they post; the
    class changes are summed per handle and then accumulated over the spine.
    """
    per_day = (edges.groupBy(DAY, "handle", "author")
               .agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                    F.sum(F.when(F.col("sentiment") == 1, 1).when(F.col("sentiment") == -1, -1)
                          .otherwise(0)).cast("bigint").alias("net")))
    w = Window.partitionBy("handle", "author").orderBy(DAY)
    running = per_day.withColumn("cum", F.sum("net").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    classed = running.withColumn("cls", F.signum("cum").cast("int")).withColumn(
        "prev", F.lag("cls").over(w))

    def delta(c: int) -> Column:
        now = F.when(F.col("cls") == c, 1).otherwise(0)
        before = F.when(F.col("prev") == c, 1).otherwise(0)
        return F.sum(now - before).cast("bigint")

    changes = (classed.groupBy(DAY, "handle")
               .agg(F.sum("posts").cast("bigint").alias("mention_count"),
                    delta(1).alias("authors_pos"), delta(0).alias("authors_neu"),
                    delta(-1).alias("authors_neg")))
    return running_counts(changes, spine, "handle",
                          ["mention_count", "authors_pos", "authors_neu", "authors_neg"])


def cumulative_region_counts(sub_edges: DataFrame, last: dt.date, key: str = "handle") -> DataFrame:
    """Per day, ``key``, class and region: distinct authors over each prefix (rows with n > 0 only).

    Each (key, class, region, author) counts on its first day. The running sum
    of new authors changes on those days only, and each value holds from its
    day until the next change or ``last``. Posts without a class add no author.
    """
    firsts = (sub_edges.where(F.col("region").isNotNull() & (F.col(DAY) <= F.lit(last)))
              .groupBy(key, "sentiment", "region", "author").agg(F.min(DAY).alias(DAY)))
    new = firsts.groupBy(key, "sentiment", "region", DAY).agg(F.count("sentiment").alias("new"))
    w = Window.partitionBy(key, "sentiment", "region").orderBy(DAY)
    running = new.select(
        key, "sentiment", "region", F.col(DAY).alias("_from"),
        F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint").alias("n"),
        F.coalesce(F.date_sub(F.lead(DAY).over(w), 1), F.lit(last)).alias("_to"))
    days = F.sequence("_from", "_to", F.expr("INTERVAL 1 DAY"))
    return running.select(F.explode(days).alias(DAY), key, "sentiment", "region", "n")


def cumulative_cloud(posts: DataFrame, key: str, first: dt.date, last: dt.date, k: int = CLOUD_SIZE,
                     stop_words: list[str] | None = None) -> DataFrame:
    """Per day in ``[first, last]`` and ``key``: the k most frequent tokens over each prefix of original posts.

    Token counts are pre-aggregated per (key, token, day) and turned into
    running totals, each holding from the day it changed until the token's
    next change. Ranking every token on every day would multiply the
    vocabulary by the number of days, so rows that cannot reach the top k are
    never produced:

    * on a day d, the k-th largest running count among the tokens that changed
      on d is at most that day's top-k threshold (those tokens are some of
      the tokens present on d);
    * counts only grow, so the threshold never falls, and the running maximum
      of those per-day values is a lower bound of the threshold on every
      later day;
    * a token whose count is below the bound on day D is not in the top k on
      D, and since the bound only rises, it stays out until its next change.

    Each running total is therefore expanded only over the days of its
    interval where it reaches the bound, and the survivors are ranked per
    (day, key). The result is exactly the ranking of full prefix counts.
    """
    originals = posts.where(~contains_repost_marker(F.col("text")) & F.col(key).isNotNull())
    tokens = originals.select(key, DAY, F.explode(cloud_tokens(F.col("text"), stop_words)).alias("text"))
    daily = tokens.groupBy(key, "text", DAY).agg(F.count(F.lit(1)).cast("bigint").alias("new"))
    w = Window.partitionBy(key, "text").orderBy(DAY)
    running = daily.select(
        key, "text", DAY,
        F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint").alias("value"),
        F.lead(DAY).over(w).alias("_next"))

    changed_rank = Window.partitionBy(key, DAY).orderBy(F.col("value").desc(), F.col("text").asc())
    kth = (running.withColumn("_r", F.row_number().over(changed_rank)).where(F.col("_r") == k)
           .select(key, DAY, F.col("value").alias("_kth")))
    # A key that never changes k tokens on one day has no bound: all its totals are ranked.
    keys = kth.select(key).distinct().withColumn(DAY, F.explode(day_range(first, last)))
    bound_w = Window.partitionBy(key).orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = (keys.join(kth, [key, DAY], "left")
              .withColumn("_bound", F.coalesce(F.max("_kth").over(bound_w), F.lit(0)).cast("bigint"))
              .groupBy(key).agg(F.array_sort(F.collect_list(F.struct(DAY, "_bound"))).alias("_bounds"))
              .select(key, F.transform("_bounds", lambda b: b["_bound"]).alias("_bounds")))

    offset = F.datediff(F.col(DAY), F.lit(first))
    end = F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(last))
    span = F.sequence(offset, F.datediff(end, F.lit(first)))
    reaching = F.filter(span, lambda i: F.coalesce(F.element_at(F.col("_bounds"), i + 1), F.lit(0)) <= F.col("value"))
    live = (running.join(bounds, key, "left")
            .select(key, "text", "value", F.explode(reaching).alias("_i"))
            .select(key, "text", "value", F.date_add(F.lit(first), F.col("_i")).alias(DAY)))
    ranked = top_per_group(live, (DAY, key), "text", "value", k)
    return ranked.select(DAY, key, F.col("rank").cast("int"), "text", "value")


def cumulative_components(inp: ReportInputs, first: dt.date, last: dt.date,
                          post_origin: dt.datetime, mention_origin: dt.datetime,
                          k: int = CLOUD_SIZE, stop_words: list[str] | None = None) -> Components:
    """Per-day prefix metric tables, in the shape ``plans.scorecards`` assembles."""
    posts = prefix_days(inp.candidate_posts, post_origin, first, last)
    located = prefix_days(inp.located, mention_origin, first, last)
    handles = inp.profiles.select("handle").where(F.col("handle").isNotNull()).distinct()
    spine = handles.withColumn(DAY, F.explode(day_range(first, last)))
    own_daily = metrics.own_activity(posts, (DAY,))
    own = running_counts(own_daily, spine, "handle", OWN_COUNTS)
    edges = mention_edges(located, inp.profiles, carry=(DAY,))
    stance = cumulative_stance(edges, spine)
    sub_edges = mention_edges_substring(located, inp.profiles, carry=(DAY, "region"))
    regions = cumulative_region_counts(sub_edges, last)
    clouds = cumulative_cloud(posts.withColumnRenamed("author", "handle"), "handle", first, last, k, stop_words)
    party_clouds = cumulative_cloud(posts, "party", first, last, k, stop_words)
    return Components(own, stance, regions, clouds, party_clouds)


def cumulative_report(inp: ReportInputs, first: dt.date, last: dt.date,
                      post_origin: dt.datetime, mention_origin: dt.datetime,
                      k: int = CLOUD_SIZE, stop_words: list[str] | None = None) -> DataFrame:
    """Per report day: candidate and party scorecards over everything from the origins to its end."""
    group = (DAY,)
    parts = cumulative_components(inp, first, last, post_origin, mention_origin, k, stop_words)
    spine = profile_spine(inp.profiles, day_range(first, last), DAY)
    cand = candidate_scorecard(spine, parts, inp.region_names, group)
    party = party_scorecard(cand, parts, inp.profiles, inp.region_names, group)
    return report_rows(cand, party)
