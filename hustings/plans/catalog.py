"""Runnable jobs over a folder of raw tables, one per operator or report.

Every function takes a session and the folder holding the raw Parquet tables
(``roster``, ``post_archive``, ``stream_messages``, ``account_snapshots``,
``location_cache``, ``gazetteer``, ``regions``, ``lexicon``, ``emoji_names``)
and returns a lazy DataFrame. Jobs that store tables write them below a fresh
folder under the session's shared checkpoint folder (``spark.checkpoint.dir``)
and return what they stored, read back.

Defaults: the report range is the whole campaign (2019-04-14 to 2019-05-25),
the run day is election day (2019-05-18), candidate posts count from
2019-04-13 14:00 UTC and mentions from 2019-04-13 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions import text as textfn
from hustings.functions import timefmt
from hustings.functions.timefmt import day_bounds, report_day
from hustings.operators import geo, metrics, normalize, periods, ranking
from hustings.operators.mentions import EDGE_COLUMNS, mention_edges, mention_edges_substring
from hustings.plans import jobs, reports, scorecards
from hustings.plans.inputs import (
    CANDIDATE_ORIGIN, DEFAULT_RUN_DAY, MENTION_ORIGIN, REPORT_FIRST_DAY, REPORT_LAST_DAY, REPORT_MENTION_COLUMNS,
    Inputs,
)
from hustings.schemas import POST_COLUMNS, PROFILE_COLUMNS, ROSTER_FIELDS
from hustings.session import new_run_root
from hustings.sources import search, sinks, tables
from hustings.streaming import ingest

POST_SEQ = [*POST_COLUMNS, "ingest_seq"]


def _inputs(spark: SparkSession, sf_dir: str, keep: bool = True) -> Inputs:
    """Raw tables of ``sf_dir``.

    With ``keep``, derived tables that the job's plan reads in several places
    are stored once in a fresh work folder. Jobs that read each derived table
    once pass ``keep=False``: their plan then computes only the columns it
    needs, and nothing is stored.
    """
    return Inputs(spark, sf_dir, work_dir=new_run_root(spark, "work") if keep else None)


def _report_inputs(spark: SparkSession, sf_dir: str) -> Inputs:
    """Raw tables for jobs that read of mention posts only what reports and scorecards count."""
    return Inputs(spark, sf_dir, work_dir=new_run_root(spark, "work"), mention_columns=REPORT_MENTION_COLUMNS)


def _store(spark: SparkSession, label: str) -> jobs.Store:
    return jobs.Store(new_run_root(spark, label))


# --- scans, selections and sinks -------------------------------------------------------------

def roster_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The candidate list: trimmed handle, name, home region, electorate and party of complete rows."""
    return _inputs(spark, sf_dir).roster.select("handle", "name", "home_region", "electorate", "party")


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored post archive exactly as stored (key columns first)."""
    df = tables.table_scan(spark, sf_dir, "post_archive")
    return df.select("ingest_seq", "fetched_at", "id_str", "created_at", "full_text")


def time_range_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalized archive posts of election day, ``[2019-05-17 14:00, 2019-05-18 14:00)`` UTC."""
    inp = _inputs(spark, sf_dir)
    start, end = day_bounds(DEFAULT_RUN_DAY)
    posts = normalize.normalize_rest_posts(inp.table("post_archive"), inp.scorer)
    return tables.time_range_scan(posts, start, end).select(*POST_COLUMNS)


def search_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive rows mentioning any candidate, ignoring case."""
    inp = _inputs(spark, sf_dir)
    return search.search_mentions(inp.table("post_archive"), inp.roster).select("ingest_seq", "id_str")


def search_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive rows replying to any candidate, ignoring case."""
    inp = _inputs(spark, sf_dir)
    return search.search_replies(inp.table("post_archive"), inp.roster).select(
        "ingest_seq", "id_str", "in_reply_to_screen_name")


def search_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive rows carrying one of the candidates' five most used tags, created since the campaign origin."""
    inp = _inputs(spark, sf_dir)
    tags = ranking.top_hashtags(inp.candidate_posts())
    return search.search_hashtags(inp.table("post_archive"), tags, CANDIDATE_ORIGIN).select(
        "ingest_seq", "id_str")


def candidate_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive rows written by a candidate since the campaign origin."""
    inp = _inputs(spark, sf_dir)
    return search.candidate_timeline(inp.table("post_archive"), inp.roster, CANDIDATE_ORIGIN).select(
        "ingest_seq", "id_str")


def profile_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each candidate account's latest snapshot with the roster handle it matched."""
    inp = _inputs(spark, sf_dir)
    return search.profile_lookup(inp.table("account_snapshots"), inp.roster).select(
        "id_str", "screen_name", "matched_handle", "observed_at", "followers_count")


def append_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Geocode every mention location and append to a copy of the cache those it does not hold."""
    inp = _inputs(spark, sf_dir)
    store = _store(spark, "append_rows")
    path = store.path("location_cache")
    inp.table("location_cache").select("location", "lat", "lng").write.parquet(path)
    locations = inp.mention_table.select("location").where(F.col("location").isNotNull()).distinct()
    geocoded = geo.geocode_locations(locations, inp.table("gazetteer"))
    sinks.append_new_rows(spark, path, geocoded, "location")
    return spark.read.parquet(path)


def upsert_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the engagement counts of stored posts from later fetches, as a new table version.

    The stored table holds each post as first fetched before 2019-05-01; the
    update carries ``id, likes, reposts`` of each post's latest fetch from that
    day on, so re-fetched posts get new counts and posts first seen later are
    inserted with only those columns.
    """
    inp = _inputs(spark, sf_dir)
    cutoff = dt.datetime(2019, 5, 1)
    archive = inp.table("post_archive")
    before = normalize.normalize_rest_posts(archive.where(F.col("fetched_at") < F.lit(cutoff)), inp.scorer)
    after = normalize.normalize_rest_posts(archive.where(F.col("fetched_at") >= F.lit(cutoff)), inp.scorer)
    stored = normalize.dedupe_posts(before, keep="first").select(*POST_COLUMNS)
    updates = normalize.dedupe_posts(after, keep="last").select("id", "likes", "reposts")
    store = _store(spark, "upsert_by_id")
    sinks.write_version(stored, store.path("posts"))
    sinks.upsert_table(spark, store.path("posts"), updates, "id")
    return store.read(spark, "posts").select(*POST_COLUMNS)


def report_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the daily report of the whole campaign, write its last week again, and read everything back."""
    inp = _report_inputs(spark, sf_dir)
    rows = inp.keep("report_rows", _daily_report_rows(inp, REPORT_FIRST_DAY, REPORT_LAST_DAY))
    path = _store(spark, "report_sink").path("daily_report")
    sinks.report_sink(rows, path)
    sinks.report_sink(rows.where(F.col("report_day") > F.lit(REPORT_LAST_DAY - dt.timedelta(days=7))), path)
    return spark.read.parquet(path).select(*reports.REPORT_COLUMNS, "top_candidate_tags", "top_public_tags")


def profile_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stamp the current profiles with the day before the run day into a history table."""
    inp = _inputs(spark, sf_dir)
    path = _store(spark, "profile_snapshot").path("profile_history")
    sinks.write_profile_history(inp.profiles, path, DEFAULT_RUN_DAY)
    return spark.read.parquet(path).select(*PROFILE_COLUMNS, "snapshot_day")


# --- normalization and column functions ------------------------------------------------------

def normalize_rest_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every archived post row flattened to the 16 post columns plus ``ingest_seq``."""
    inp = _inputs(spark, sf_dir)
    return normalize.normalize_rest_posts(inp.table("post_archive"), inp.scorer)


def normalize_stream_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stream post line flattened to the 16 post columns plus ``arrival_seq``."""
    inp = _inputs(spark, sf_dir)
    lines = normalize.drop_control_messages(inp.table("stream_messages"))
    return normalize.normalize_stream_posts(lines, inp.scorer)


def normalize_candidate_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archived posts written by candidates, normalized, with the author's roster fields."""
    inp = _inputs(spark, sf_dir)
    return normalize.normalize_candidate_posts(inp.table("post_archive"), inp.roster, inp.scorer)


def normalize_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 14-column profile of every candidate account."""
    return _inputs(spark, sf_dir).profiles.select(*PROFILE_COLUMNS)


def drop_control_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream lines that are JSON objects without a top-level ``limit`` key."""
    inp = _inputs(spark, sf_dir)
    return normalize.drop_control_messages(inp.table("stream_messages")).select("arrival_seq", "value")


def original_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalized archive rows whose text does not contain ``RT``."""
    inp = _inputs(spark, sf_dir)
    return normalize.original_posts(normalize.normalize_rest_posts(inp.table("post_archive"), inp.scorer))


def dedupe_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first fetch (lowest ``ingest_seq``) of every archived post."""
    inp = _inputs(spark, sf_dir)
    return normalize.dedupe_posts(normalize.normalize_rest_posts(inp.table("post_archive"), inp.scorer))


def parse_post_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each archived post's creation time text and the instant it denotes."""
    archive = _inputs(spark, sf_dir).table("post_archive")
    return archive.select("ingest_seq", "created_at", timefmt.parse_post_time(F.col("created_at")).alias("ts"))


def full_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each archived post's text (reposts rebuilt) and own length in code points."""
    archive = _inputs(spark, sf_dir).table("post_archive")
    return archive.select("ingest_seq", normalize.rest_text(archive).alias("text"),
                          F.length("full_text").cast("int").alias("length"))


def extract_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each archived post's sorted distinct own and reposted tags."""
    archive = _inputs(spark, sf_dir).table("post_archive")
    return archive.select("ingest_seq", normalize.extract_hashtags(archive).alias("hashtags"))


def extract_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each archived post's mentioned handles in order."""
    archive = _inputs(spark, sf_dir).table("post_archive")
    return archive.select("ingest_seq", normalize.extract_mentions(F.col("entities")).alias("mentions"))


def avatar_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each account snapshot's image address without ``_normal``."""
    snaps = _inputs(spark, sf_dir).table("account_snapshots")
    return snaps.select("id_str", "observed_at", "profile_image_url",
                        textfn.avatar_url(F.col("profile_image_url")).alias("avatar"))


def emoji_to_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each archived post's text with known emoji replaced by ``:name:``."""
    inp = _inputs(spark, sf_dir)
    return inp.table("post_archive").select(
        "ingest_seq", textfn.emoji_to_words(F.col("full_text"), inp.scorer.emoji_names).alias("text"))


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each archived post's text cleaned to ASCII words."""
    archive = _inputs(spark, sf_dir).table("post_archive")
    return archive.select("ingest_seq", textfn.clean_text(F.col("full_text")).alias("clean"))


def sentiment_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each archived post's lexicon sentiment label (-1, 0, 1)."""
    inp = _inputs(spark, sf_dir)
    return inp.table("post_archive").select("ingest_seq", inp.scorer.label(F.col("full_text")).alias("sentiment"))


def cloud_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each archived post's word-cloud tokens."""
    archive = _inputs(spark, sf_dir).table("post_archive")
    return archive.select("ingest_seq", textfn.cloud_tokens(F.col("full_text")).alias("tokens"))


def report_day_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every report day holding an archived post, with its ``May-18-2019`` label."""
    archive = _inputs(spark, sf_dir).table("post_archive")
    days = archive.select(report_day(timefmt.parse_post_time(F.col("created_at"))).alias("report_day")).where(
        F.col("report_day").isNotNull()).distinct()
    return days.select("report_day", timefmt.report_day_label(F.col("report_day")).alias("label"))


# --- windows ---------------------------------------------------------------------------------

def daily_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each normalized archive row with the report day its time falls in."""
    inp = _inputs(spark, sf_dir)
    posts = normalize.normalize_rest_posts(inp.table("post_archive"), inp.scorer)
    return periods.daily_window(posts).select("ingest_seq", "id", "ts", "report_day")


def cumulative_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each campaign report day, every archived post from the candidate origin up to the day's end."""
    inp = _inputs(spark, sf_dir)
    posts = normalize.dedupe_posts(normalize.normalize_rest_posts(inp.table("post_archive"), inp.scorer))
    return periods.cumulative_window(posts, CANDIDATE_ORIGIN, REPORT_FIRST_DAY, REPORT_LAST_DAY).select(
        "report_day", "id", "ts")


# --- mention edges and metrics ---------------------------------------------------------------

def exact_mention_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each mention post linked to every profile it names exactly."""
    inp = _inputs(spark, sf_dir)
    return mention_edges(inp.mention_table, inp.profiles).select(*EDGE_COLUMNS)


def substring_mention_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each mention post linked to every profile whose handle occurs inside one of its mentions."""
    inp = _inputs(spark, sf_dir)
    return mention_edges_substring(inp.mention_table, inp.profiles).select(*EDGE_COLUMNS)


def _own(spark: SparkSession, sf_dir: str, cols: list[str]) -> DataFrame:
    inp = _inputs(spark, sf_dir, keep=False)
    return metrics.handle_metric(inp.profiles, metrics.own_activity(inp.candidate_posts()), cols)


def post_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Own posts per profile, reposts included."""
    return _own(spark, sf_dir, ["post_count"])


def repost_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repost counts summed over each profile's original posts."""
    return _own(spark, sf_dir, ["repost_total"])


def like_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likes summed over each profile's own posts."""
    return _own(spark, sf_dir, ["like_total"])


def own_sentiment_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each profile's own posts per sentiment class."""
    return _own(spark, sf_dir, ["own_pos", "own_neu", "own_neg"])


def _stance(spark: SparkSession, sf_dir: str, cols: list[str]) -> DataFrame:
    inp = _inputs(spark, sf_dir, keep=False)
    stance = metrics.mention_stance(mention_edges(inp.mention_table, inp.profiles))
    return metrics.handle_metric(inp.profiles, stance, cols)


def mention_stance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per profile: mention posts naming it and the mentioning authors leaning for, neutral and against."""
    return _stance(spark, sf_dir, ["mention_count", "authors_pos", "authors_neu", "authors_neg"])


def mention_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mention posts naming each profile exactly."""
    return _stance(spark, sf_dir, ["mention_count"])


def author_stance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mentioning authors per profile who lean positive, neutral or negative overall."""
    return _stance(spark, sf_dir, ["authors_pos", "authors_neu", "authors_neg"])


def _region_counts(inp: Inputs) -> DataFrame:
    edges = mention_edges_substring(inp.located_mentions, inp.profiles, carry=("region",))
    return metrics.region_sentiment(edges)


def region_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct located mentioning authors per profile, sentiment class and region."""
    inp = _report_inputs(spark, sf_dir)
    return _region_counts(inp).select("handle", F.col("sentiment").cast("int"), "region", "n")


def fill_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per profile and sentiment class, a count map holding every region (zero when absent)."""
    inp = _report_inputs(spark, sf_dir)
    return metrics.fill_regions(_region_counts(inp), inp.profiles.select("handle"), inp.region_names).select(
        "handle", F.col("sentiment").cast("int"), "counts")


def party_region_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per party and sentiment class, members' region author counts summed key-wise, every region present."""
    inp = _report_inputs(spark, sf_dir)
    summed = metrics.party_region_counts(_region_counts(inp), inp.profiles)
    return metrics.fill_regions(summed, inp.profiles.select("party"), inp.region_names, "party").select(
        "party", F.col("sentiment").cast("int"), "counts")


def _whole_period(inp: Inputs):
    posts = inp.candidate_posts()
    parts = scorecards.period_components(posts, inp.located_mentions, inp.profiles)
    cand = scorecards.candidate_scorecard(inp.profiles, parts, inp.region_names)
    return parts, cand


def candidate_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One scorecard row per profile over all candidate posts and located mentions."""
    _, cand = _whole_period(_report_inputs(spark, sf_dir))
    return cand


def party_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One scorecard row per party over all candidate posts and located mentions."""
    inp = _report_inputs(spark, sf_dir)
    parts, cand = _whole_period(inp)
    return scorecards.party_scorecard(cand, parts, inp.profiles, inp.region_names)


def party_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per party, members' profile and activity counts summed."""
    _, cand = _whole_period(_report_inputs(spark, sf_dir))
    return metrics.party_totals(cand)


def top_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most frequent lower-cased tags of the candidates' posts."""
    return ranking.top_hashtags(_inputs(spark, sf_dir, keep=False).candidate_posts())


def candidate_word_cloud(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per profile, the 50 most frequent word-cloud tokens of its original posts."""
    inp = _inputs(spark, sf_dir)
    handles = inp.profiles.select(F.col("handle").alias("author"))
    posts = inp.candidate_posts().join(handles, "author", "left_semi")
    return ranking.word_cloud(posts, "author").select(
        F.col("author").alias("handle"), "rank", "text", "value")


def party_word_cloud(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per party, the 50 most frequent word-cloud tokens of its candidates' original posts."""
    return ranking.word_cloud(_inputs(spark, sf_dir, keep=False).candidate_posts(), "party").select(
        "party", "rank", "text", "value")


# --- geography -------------------------------------------------------------------------------

def new_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct mention locations the location cache does not hold."""
    inp = _inputs(spark, sf_dir)
    posts = normalize.dedupe_posts(inp.mention_table)
    return geo.new_locations(posts, inp.table("location_cache"))


def geocode_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gazetteer coordinates (or a miss) for every new mention location."""
    inp = _inputs(spark, sf_dir)
    fresh = geo.new_locations(normalize.dedupe_posts(inp.mention_table), inp.table("location_cache"))
    return geo.geocode_locations(fresh, inp.table("gazetteer"))


def attach_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mention posts with coordinates from the cache (new locations geocoded first)."""
    inp = _inputs(spark, sf_dir)
    posts = normalize.dedupe_posts(inp.mention_table)
    cache = inp.location_cache
    fresh = geo.geocode_locations(geo.new_locations(posts, cache), inp.table("gazetteer"))
    full = cache.select("location", "lat", "lng", "cache_seq").unionByName(
        fresh.withColumn("cache_seq", F.lit(2 ** 62).cast("bigint")))
    return geo.attach_coordinates(posts, full, "cache_seq")


def point_in_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The region strictly containing each distinct cached coordinate pair."""
    inp = _inputs(spark, sf_dir)
    return geo.point_in_region(inp.table("location_cache"), inp.table("regions"))


def attach_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every deduplicated mention post with its resolved region (null when unresolved)."""
    return _inputs(spark, sf_dir).located_mentions.select("id", "location", "region")


def geo_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate every mention: new cache rows appended, located mentions stored and returned."""
    inp = _inputs(spark, sf_dir)
    store = _store(spark, "geo_enrich")
    jobs.geo_enrich(inp, store, inp.mention_table)
    return store.read(spark, "located_mentions").select(*POST_SEQ, "region")


def _second_cache(inp: Inputs) -> DataFrame:
    """A cache built afresh from the gazetteer for every distinct mention location."""
    locations = inp.mention_table.select("location").where(F.col("location").isNotNull()).distinct()
    return geo.geocode_locations(locations, inp.table("gazetteer"))


def merge_location_caches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored cache plus the rows of a freshly geocoded cache for locations it lacks."""
    inp = _inputs(spark, sf_dir)
    return geo.merge_location_caches(inp.table("location_cache"), _second_cache(inp))


def dedupe_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The location cache reduced to its first row per location, written to a new table."""
    inp = _inputs(spark, sf_dir)
    path = _store(spark, "dedupe_locations").path("location_cache_deduped")
    geo.dedupe_locations(inp.location_cache, "cache_seq").write.parquet(path)
    return spark.read.parquet(path)


def location_cache_maintenance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a freshly geocoded cache into the live one, then write it deduplicated to a new table."""
    inp = _inputs(spark, sf_dir)
    return jobs.location_cache_maintenance(inp, _store(spark, "location_cache_maintenance"), _second_cache(inp))


# --- unions and trending tags ----------------------------------------------------------------

def _harvest(inp: Inputs, day: dt.date) -> DataFrame:
    return jobs.harvest_tagged_posts(inp, inp.candidate_posts(), day)


def trending_tag_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Everyone's archived posts (first fetch) carrying one of the candidates' top five tags of election day.

    The day's tags are at most five, so they are fetched and tested per row
    as a literal array.
    """
    inp = _inputs(spark, sf_dir)
    tags = jobs.trending_tags(inp.candidate_posts(), DEFAULT_RUN_DAY)
    wanted = [r[0] for r in tags.select("tag").collect()]
    if not wanted:
        return inp.archive_posts.select(*POST_COLUMNS).where(F.lit(False))
    posts = normalize.dedupe_posts(normalize.normalize_rest_posts(inp.table("post_archive"), inp.scorer))
    lowered = F.transform(F.coalesce("hashtags", F.array().cast("array<string>")), lambda t: F.lower(t))
    return posts.where(F.arrays_overlap(lowered, F.array(*[F.lit(t) for t in wanted]))).select(*POST_COLUMNS)


def public_posts_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Election day's trending-tag posts together with every located mention, matched by column name."""
    inp = _inputs(spark, sf_dir)
    tagged = _harvest(inp, DEFAULT_RUN_DAY).select(*POST_COLUMNS)
    located = inp.located_mentions.select(*POST_COLUMNS, "region")
    return tagged.unionByName(located, allowMissingColumns=True).select(*POST_COLUMNS, "region")


# --- reports ---------------------------------------------------------------------------------

def daily_candidate_top_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every campaign report day, the five most frequent tags of the candidates' posts that day."""
    inp = _inputs(spark, sf_dir, keep=False)
    return reports.daily_top_tags(inp.candidate_posts(), REPORT_FIRST_DAY, REPORT_LAST_DAY)


def daily_public_top_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every campaign report day, the five most frequent tags of that day's tagged posts and mentions."""
    inp = _report_inputs(spark, sf_dir)
    first, last = REPORT_FIRST_DAY, REPORT_LAST_DAY
    tagged = reports.daily_hashtag_posts(inp.tagged_archive_posts, inp.candidate_posts(), first, last, columns=["hashtags"])
    located = reports.in_days(inp.located_mentions, first, last)
    union = located.select("report_day", "hashtags").unionByName(tagged.select("report_day", "hashtags"))
    return ranking.top_hashtags(union, group=("report_day",))


def daily_mention_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mentions of each profile on every campaign report day, zero days included."""
    inp = _inputs(spark, sf_dir)
    first, last = REPORT_FIRST_DAY, REPORT_LAST_DAY
    edges = mention_edges(reports.in_days(inp.mention_table, first, last), inp.profiles, carry=("report_day",))
    counts = edges.groupBy("report_day", "handle").agg(F.count(F.lit(1)).cast("bigint").alias("mention_count"))
    spine = (inp.profiles.select("handle").distinct()
             .withColumn("report_day", F.explode(periods.day_range(first, last))))
    return spine.join(counts, ["report_day", "handle"], "left").select(
        "report_day", "handle", F.coalesce("mention_count", F.lit(0)).cast("bigint").alias("mention_count"))


def _day_edges(inp: Inputs) -> DataFrame:
    posts = reports.in_days(inp.mention_table, REPORT_FIRST_DAY, REPORT_LAST_DAY)
    return mention_edges(posts, inp.profiles, carry=("report_day",))


def party_daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per party and report day, mentions and the share of supporting authors, with the change from the day before.

    Members' counts are summed. The share is null on days without authors, a
    change is null on the first day and where either share is.
    """
    inp = _inputs(spark, sf_dir)
    members = (inp.profiles.select("handle", "party").distinct()
               .withColumn("report_day", F.explode(periods.day_range(REPORT_FIRST_DAY, REPORT_LAST_DAY))))
    counts = ["mention_count", "authors_pos", "authors_neu", "authors_neg"]
    daily = (members.join(metrics.mention_stance(_day_edges(inp), ("report_day",)), ["report_day", "handle"], "left")
             .groupBy("report_day", "party").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))
    authors = F.col("authors_pos") + F.col("authors_neu") + F.col("authors_neg")
    daily = daily.withColumn("supporter_share", F.when(authors > 0, F.col("authors_pos") / authors))
    by_day = Window.partitionBy("party").orderBy("report_day")
    return daily.select("report_day", "party", "mention_count",
                        (F.col("mention_count") - F.lag("mention_count").over(by_day)).alias("mention_change"), "supporter_share",
                        (F.col("supporter_share") - F.lag("supporter_share").over(by_day)).alias("share_change"))


def candidate_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per profile and report day, the distinct authors mentioning it and their current followers added up.

    An author's followers are those of the latest snapshot under that name, in
    any case (the highest count at equal times); authors without one add 0.
    """
    inp = _inputs(spark, sf_dir)
    columns = [F.lower("screen_name").alias("name"), "observed_at", "followers_count"]
    seen = inp.table("account_snapshots").select(*columns).unionByName(inp.table("author_snapshots").select(*columns))
    current = seen.groupBy("name").agg(F.max(F.struct("observed_at", "followers_count"))["followers_count"].alias("followers"))
    authors = _day_edges(inp).select("report_day", "handle", "author").distinct().withColumn("name", F.lower("author"))
    reach = (authors.join(current, "name", "left").groupBy("report_day", "handle")
             .agg(F.count(F.lit(1)).alias("authors"), F.sum("followers").alias("reach")))
    spine = (inp.profiles.select("handle").distinct()
             .withColumn("report_day", F.explode(periods.day_range(REPORT_FIRST_DAY, REPORT_LAST_DAY))))
    return spine.join(reach, ["report_day", "handle"], "left").select(
        "report_day", "handle", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("authors", "reach")])


def _cumulative_parts(inp: Inputs) -> scorecards.Components:
    return reports.cumulative_components(inp.report_inputs(), REPORT_FIRST_DAY, REPORT_LAST_DAY,
                                         CANDIDATE_ORIGIN, MENTION_ORIGIN)


def cumulative_author_stance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every campaign report day, each profile's author stance over all mentions up to that day."""
    parts = _cumulative_parts(_report_inputs(spark, sf_dir))
    return parts.stance.select("report_day", "handle", "authors_pos", "authors_neu", "authors_neg")


def cumulative_region_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every campaign report day, regional author counts over all located mentions up to that day."""
    parts = _cumulative_parts(_report_inputs(spark, sf_dir))
    return parts.regions.select("report_day", "handle", F.col("sentiment").cast("int"), "region", "n")


def cumulative_word_cloud(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every campaign report day, each profile's top 50 tokens over its original posts up to that day."""
    inp = _inputs(spark, sf_dir)
    handles = inp.profiles.select(F.col("handle").alias("author"))
    posts = reports.prefix_days(inp.candidate_posts().join(handles, "author", "left_semi"),
                                CANDIDATE_ORIGIN, REPORT_FIRST_DAY, REPORT_LAST_DAY)
    cloud = reports.cumulative_cloud(posts.withColumnRenamed("author", "handle"), "handle", REPORT_FIRST_DAY,
                                     REPORT_LAST_DAY)
    return cloud.select("report_day", "handle", "rank", "text", "value")


def _daily_report_rows(inp: Inputs, first: dt.date, last: dt.date) -> DataFrame:
    rin = inp.report_inputs()
    tagged = reports.daily_hashtag_posts(inp.tagged_archive_posts, rin.candidate_posts, first, last, columns=["hashtags"])
    return reports.daily_report(rin, first, last, tagged)


def daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily report of every campaign day, written partitioned by day and read back."""
    inp = _report_inputs(spark, sf_dir)
    path = _store(spark, "daily_report").path("daily_report")
    sinks.report_sink(_daily_report_rows(inp, REPORT_FIRST_DAY, REPORT_LAST_DAY), path)
    return spark.read.parquet(path).select(*reports.REPORT_COLUMNS, "top_candidate_tags", "top_public_tags")


def daily_report_nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One nested document per campaign report day."""
    inp = _report_inputs(spark, sf_dir)
    return reports.nest_daily_report(_daily_report_rows(inp, REPORT_FIRST_DAY, REPORT_LAST_DAY))


def cumulative_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cumulative report of every campaign day, written partitioned by day and read back."""
    inp = _report_inputs(spark, sf_dir)
    rows = reports.cumulative_report(inp.report_inputs(), REPORT_FIRST_DAY, REPORT_LAST_DAY,
                                     CANDIDATE_ORIGIN, MENTION_ORIGIN)
    path = _store(spark, "cumulative_report").path("cumulative_report")
    sinks.report_sink(rows, path)
    return spark.read.parquet(path).select(*reports.REPORT_COLUMNS)


# --- stored-table jobs -----------------------------------------------------------------------

def profile_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert current profiles and stamp the history for the run day."""
    inp = _inputs(spark, sf_dir)
    return jobs.profile_refresh(inp, _store(spark, "profile_refresh"), DEFAULT_RUN_DAY).select(*PROFILE_COLUMNS)


def timeline_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert candidates' own posts since the campaign origin into the candidate post table."""
    inp = _inputs(spark, sf_dir)
    out = jobs.timeline_refresh(inp, _store(spark, "timeline_refresh"))
    return out.select(*POST_COLUMNS, *ROSTER_FIELDS, "ingest_seq")


def hashtag_harvest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store everyone's posts carrying election day's trending candidate tags."""
    inp = _inputs(spark, sf_dir)
    return jobs.hashtag_harvest(inp, _store(spark, "hashtag_harvest"), DEFAULT_RUN_DAY).select(*POST_SEQ)


def rest_mention_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the live stream, then upsert archived mentions and replies into the mention table."""
    inp = _inputs(spark, sf_dir)
    store = _store(spark, "rest_mention_backfill")
    ingest.run_mention_ingest(spark, inp, store)
    return jobs.rest_mention_backfill(inp, store).select(*POST_SEQ)


def nightly_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nightly run for election day; returns that day's daily report rows."""
    inp = _inputs(spark, sf_dir)
    store = _store(spark, "nightly_analysis")
    ingest.run_mention_ingest(spark, inp, store)
    out = jobs.nightly_analysis(inp, store, DEFAULT_RUN_DAY)
    return out.select(*reports.REPORT_COLUMNS, "top_candidate_tags", "top_public_tags")


# --- streaming -------------------------------------------------------------------------------

def stream_mention_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume the live stream into the mention table: tracked posts, once per id."""
    inp = _inputs(spark, sf_dir)
    store = _store(spark, "stream_mention_ingest")
    ingest.run_mention_ingest(spark, inp, store)
    return jobs.live_mentions(spark, store).select(*POST_SEQ)


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume the live stream into the post table: every post line once, bad lines quarantined."""
    inp = _inputs(spark, sf_dir)
    store = _store(spark, "stream_ingest")
    ingest.run_post_ingest(spark, inp, store)
    return ingest.read_batches(spark, store.path("live_posts")).select(*POST_COLUMNS, "arrival_seq")


def stream_track_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the live stream and keep the posts mentioning a tracked handle, one row per line."""
    inp = _inputs(spark, sf_dir)
    store = _store(spark, "stream_track_mentions")
    ingest.run_tracked_posts(spark, inp, store)
    return ingest.read_batches(spark, store.path("tracked_posts")).select(*POST_COLUMNS, "arrival_seq")


def stream_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Live and archived posts as one arrival-ordered stream, reduced to one row per id within an hour."""
    inp = _inputs(spark, sf_dir)
    store = _store(spark, "stream_dedupe")
    ingest.run_stream_dedupe(spark, inp, store)
    return ingest.read_batches(spark, store.path("deduped_posts")).select(*POST_COLUMNS, "arrived_at")

