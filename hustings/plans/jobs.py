"""Jobs that maintain the stored tables and run the nightly analysis.

Each job reads the raw tables (through ``Inputs``) and the tables earlier
jobs wrote, and writes its result below one storage root:

* ``profiles`` (versioned, upserted by id) and ``profile_history``
  (partitioned by ``snapshot_day``);
* ``candidate_posts``, ``mentions`` and ``hashtag_posts`` (versioned,
  upserted by id);
* ``location_cache`` (appended, each location once) and
  ``located_mentions`` (versioned);
* ``daily_report`` and ``cumulative_report`` (partitioned by
  ``report_day``, each day replaced when it is written again).

Versioned tables are never overwritten in place: a merge writes the next
version folder, so a job lost half-way leaves the previous version current,
and every re-run with the same inputs leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hustings.functions.timefmt import day_bounds, report_day
from hustings.operators import geo
from hustings.operators.normalize import dedupe_posts, normalize_rest_posts
from hustings.operators.ranking import TOP_TAGS, top_hashtags
from hustings.plans import reports
from hustings.plans.inputs import (
    CANDIDATE_ORIGIN, MENTION_ORIGIN, REPORT_FIRST_DAY, Inputs, backfill_selection,
)
from hustings.schemas import POST_COLUMNS, POST_SCHEMA
from hustings.sources.search import search_hashtags
from hustings.sources.sinks import (
    append_new_rows, current_version, read_versioned, report_sink, upsert_by_id, upsert_table,
    write_profile_history, write_version,
)
from hustings.sources.tables import time_range_scan
from hustings.streaming.ingest import read_batches


def by_day() -> dict:
    """Post tables are partitioned by the report day of their post time."""
    return {"report_day": report_day(F.col("ts"))}


@dataclass(frozen=True)
class Store:
    """Paths of the stored tables below one root folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        """The current version of a versioned table, or None when never written."""
        return read_versioned(spark, self.path(name))


def profile_refresh(inp: Inputs, store: Store, run_day: dt.date) -> DataFrame:
    """Upsert every candidate's current profile and stamp a copy into the history for ``run_day - 1``."""
    spark = inp.spark
    upsert_table(spark, store.path("profiles"), inp.profiles, "id")
    current = store.read(spark, "profiles")
    write_profile_history(inp.profiles, store.path("profile_history"), run_day)
    return current


def timeline_refresh(inp: Inputs, store: Store, start: dt.datetime = CANDIDATE_ORIGIN) -> DataFrame:
    """Upsert candidates' own posts since ``start`` (latest fetch per id) into the candidate post table."""
    spark = inp.spark
    upsert_table(spark, store.path("candidate_posts"), inp.candidate_posts(start), "id", by_day())
    return store.read(spark, "candidate_posts")


def trending_tags(candidate_posts: DataFrame, day: dt.date, k: int = TOP_TAGS) -> DataFrame:
    """The k most frequent candidate tags of report day ``day``."""
    start, end = day_bounds(day)
    return top_hashtags(time_range_scan(candidate_posts, start, end), k)


def harvest_tagged_posts(inp: Inputs, candidate_posts: DataFrame, day: dt.date) -> DataFrame:
    """Everyone's archived posts carrying a trending tag of ``day``, created since the day's start.

    One row per id, from its latest matching fetch.
    """
    start, _ = day_bounds(day)
    tags = trending_tags(candidate_posts, day)
    found = search_hashtags(inp.table("post_archive"), tags, start)
    return dedupe_posts(normalize_rest_posts(found, inp.scorer), keep="last")


def hashtag_harvest(inp: Inputs, store: Store, day: dt.date) -> DataFrame:
    """Store the posts carrying ``day``'s trending candidate tags, replacing rows with the same id."""
    spark = inp.spark
    candidate_posts = store.read(spark, "candidate_posts")
    if candidate_posts is None:
        candidate_posts = inp.candidate_posts()
    upsert_table(spark, store.path("hashtag_posts"), harvest_tagged_posts(inp, candidate_posts, day), "id",
                 by_day())
    return store.read(spark, "hashtag_posts")


def live_mentions(spark: SparkSession, store: Store) -> DataFrame | None:
    """Rows the live mention stream has written so far (see ``streaming.ingest``)."""
    return read_batches(spark, store.path("live_mentions"), T.StructType([*POST_SCHEMA, T.StructField("ingest_seq", T.LongType())]))


def rest_mention_backfill(inp: Inputs, store: Store) -> DataFrame:
    """Upsert archived mentions and replies into the mention table; stream-only ids keep their row.

    The table is rewritten as a new version. Per id the archive fetch with the
    highest ``ingest_seq`` supplies every column, so a second run with the
    same inputs writes an equal table.
    """
    spark = inp.spark
    cols = [*POST_COLUMNS, "ingest_seq"]
    current = store.read(spark, "mentions")
    if current is not None:
        current = current.select(*cols)
    live = live_mentions(spark, store)
    if live is not None:
        live = live.select(*cols)
        current = live if current is None else current.unionByName(
            live.join(current.select("id"), "id", "left_anti"))
    archived = normalize_rest_posts(backfill_selection(inp.table("post_archive"), inp.roster), inp.scorer)
    updates = dedupe_posts(archived, keep="last")
    merged = upsert_by_id(current, updates, "id")
    write_version(merged.withColumn("report_day", report_day(F.col("ts"))), store.path("mentions"), ("report_day",))
    return store.read(spark, "mentions")


def seed_location_cache(inp: Inputs, store: Store) -> str:
    """Path of the live cache's current version; its first one is the given cache with its row order as ``cache_seq``."""
    root = store.path("location_cache")
    return current_version(inp.spark, root) or write_version(
        inp.location_cache.select("location", "lat", "lng", "cache_seq"), root)


def location_cache_maintenance(inp: Inputs, store: Store, other: DataFrame) -> DataFrame:
    """Merge the cache ``other`` into the live one and write a copy with one row per location.

    The merged cache becomes the next version of the live cache, which the
    geo-enrichment reads from then on; the live cache's rows win. Returns the
    copy, itself a new version of ``location_cache_deduped``. Merging the same
    cache again adds no row.
    """
    spark = inp.spark
    main = spark.read.parquet(seed_location_cache(inp, store))
    last = main.agg(F.max("cache_seq")).first()[0] or 0
    added = other.select("location", "lat", "lng", F.lit(last + 1).cast("bigint").alias("cache_seq"))
    merged = spark.read.parquet(write_version(geo.merge_location_caches(main, added), store.path("location_cache")))
    deduped = geo.dedupe_locations(merged.where(F.col("location").isNotNull()), "cache_seq")
    return spark.read.parquet(write_version(deduped, store.path("location_cache_deduped")))


def locate_posts(inp: Inputs, store: Store, posts: DataFrame, placed: DataFrame | None = None) -> DataFrame:
    """``posts`` with their author's region; locations that the live cache lacks are looked up and added to it first.

    ``placed`` may give the locations of the same posts where they can be
    listed without the posts' other columns.
    """
    spark = inp.spark
    cache_path = seed_location_cache(inp, store)
    cache = spark.read.parquet(cache_path)
    fresh = geo.geocode_locations(geo.new_locations(posts if placed is None else placed, cache), inp.table("gazetteer"))
    next_seq = cache.agg(F.max("cache_seq")).collect()[0][0]
    fresh = fresh.withColumn("cache_seq", F.lit((next_seq or 0) + 1).cast("bigint"))
    append_new_rows(spark, cache_path, fresh, "location")
    cache = spark.read.parquet(cache_path)
    resolved = geo.location_regions(cache, inp.table("regions"), "cache_seq")
    return geo.attach_region(posts, resolved, cache).select(*posts.columns, "region")


def geo_enrich(inp: Inputs, store: Store, mentions: DataFrame | None = None,
               first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Locate the mention table's posts: append new cache rows, then write the located mentions.

    ``first``/``last`` optionally restrict the work to mentions of those
    report days; what is stored for all other days stays. Locations already cached (misses included) are never looked
    up again, so a re-run appends nothing.
    """
    spark = inp.spark
    if mentions is None:
        mentions = store.read(spark, "mentions")
    if first is not None and last is not None:
        start, _ = day_bounds(first)
        _, end = day_bounds(last)
        mentions = time_range_scan(mentions, start, end)
    posts = dedupe_posts(mentions.drop("report_day"), keep="first")
    placed = dedupe_posts(mentions.select("id", "location", "ingest_seq"), keep="first")
    located = locate_posts(inp, store, posts, placed)
    located = located.withColumn("report_day", report_day(F.col("ts")))
    stored = store.read(spark, "located_mentions")
    if stored is not None and first is not None and last is not None:
        chosen = F.coalesce(F.col("report_day").between(F.lit(first), F.lit(last)), F.lit(False))
        located = located.unionByName(stored.where(~chosen))
    write_version(located, store.path("located_mentions"),
                  ("report_day",))
    return store.read(spark, "located_mentions")


def stored_report_inputs(inp: Inputs, store: Store) -> reports.ReportInputs:
    """Report inputs read from the stored tables the earlier jobs wrote."""
    spark = inp.spark
    return reports.ReportInputs(store.read(spark, "profiles"), store.read(spark, "candidate_posts"),
                                store.read(spark, "located_mentions"), inp.region_names)


def write_daily_report(inp: Inputs, store: Store, first: dt.date, last: dt.date) -> DataFrame:
    """Write the daily report for ``[first, last]``, replacing those days; returns the stored rows."""
    spark = inp.spark
    rin = stored_report_inputs(inp, store)
    tagged = inp.tagged_archive_posts
    hashtag_posts = reports.daily_hashtag_posts(tagged, rin.candidate_posts, first, last, columns=["hashtags"])
    rows = reports.daily_report(rin, first, last, hashtag_posts)
    path = store.path("daily_report")
    report_sink(rows, path)
    return read_days(spark, path, first, last)


def write_cumulative_report(inp: Inputs, store: Store, first: dt.date, last: dt.date,
                            post_origin: dt.datetime = CANDIDATE_ORIGIN,
                            mention_origin: dt.datetime = MENTION_ORIGIN) -> DataFrame:
    """Write the cumulative report for ``[first, last]``, replacing those days; returns the stored rows."""
    spark = inp.spark
    rows = reports.cumulative_report(stored_report_inputs(inp, store), first, last, post_origin, mention_origin)
    path = store.path("cumulative_report")
    report_sink(rows, path)
    return read_days(spark, path, first, last)


def read_days(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Stored report rows of ``[first, last]`` (the day bound prunes partitions)."""
    df = spark.read.parquet(path)
    return df.where((F.col("report_day") >= F.lit(first)) & (F.col("report_day") <= F.lit(last)))


def nightly_analysis(inp: Inputs, store: Store, run_day: dt.date,
                     first_day: dt.date = REPORT_FIRST_DAY) -> DataFrame:
    """The nightly run for report day ``run_day``; returns that day's stored daily report rows.

    Order: profiles, candidate timelines, trending-tag harvest, mention
    backfill (after the live stream has been consumed), geo-enrichment, the
    cumulative report for ``[first_day, run_day]`` and the daily report.
    """
    profile_refresh(inp, store, run_day)
    timeline_refresh(inp, store)
    hashtag_harvest(inp, store, run_day)
    rest_mention_backfill(inp, store)
    geo_enrich(inp, store)
    write_cumulative_report(inp, store, first_day, run_day)
    return write_daily_report(inp, store, run_day, run_day)

