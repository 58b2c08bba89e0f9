"""The derived inputs every report needs, built from the stored raw tables.

``Inputs`` reads a folder of raw tables and exposes, lazily, the tables the
reports read: roster, profiles, candidate posts, the mention table (live
stream plus archive backfill) and located mentions. Each is a lazy DataFrame;
nothing is collected except bounded dimension lookups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.lookup import LookupSet, contains_key, rows_with_key
from hustings.functions.sentiment import Scorer
from hustings.operators import geo
from hustings.operators.metrics import region_names
from hustings.operators.normalize import (
    dedupe_posts, normalize_candidate_posts, normalize_profiles, normalize_rest_posts, tag_texts,
)
from hustings.schemas import POST_COLUMNS
from hustings.session import apply_job_conf
from hustings.sources.search import candidate_timeline, lower_all, profile_lookup, roster_keys
from hustings.sources.tables import read_table, roster_scan
from hustings.streaming.ingest import mention_stream_batch

# Candidate posts count from this instant (the start of the first full report day).
CANDIDATE_ORIGIN = dt.datetime(2019, 4, 13, 14, 0)
# Mention posts count from this instant.
MENTION_ORIGIN = dt.datetime(2019, 4, 13, 0, 0)
# Default report range: the first full day after the origins to the end of the campaign.
REPORT_FIRST_DAY = dt.date(2019, 4, 14)
REPORT_LAST_DAY = dt.date(2019, 5, 25)
# Default run day of the nightly job (election day).
DEFAULT_RUN_DAY = dt.date(2019, 5, 18)
# What reports and scorecards read of a mention post. Its text, the largest part, is not among it.
REPORT_MENTION_COLUMNS = ("id", "author", "ts", "sentiment", "mentions", "hashtags", "location")


def backfill_selection(archive: DataFrame, roster: DataFrame) -> DataFrame:
    """Archive rows that mention a candidate or reply to one (handles ignoring case), each once."""
    named = F.concat(F.coalesce(F.col("entities.user_mentions.screen_name"), F.array().cast("array<string>")), F.array("in_reply_to_screen_name"))
    return rows_with_key(archive, lower_all(named), roster_keys(roster), "ingest_seq")


def backfill_mentions(stream_mentions: DataFrame | None, archive: DataFrame, roster: DataFrame,
                      scorer: Scorer, columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """The mention table after the archive backfill: one row per id, with ``columns`` and ``ingest_seq``.

    Archive rows selected as mentions or replies are normalized; per id the
    fetch with the highest ``ingest_seq`` supplies every column. Ids seen only
    in the stream keep their stream row.
    """
    selected = normalize_rest_posts(backfill_selection(archive, roster), scorer).select(*columns, "ingest_seq")
    latest = dedupe_posts(selected, keep="last")
    if stream_mentions is None:
        return latest
    stream_only = stream_mentions.select(*columns, "ingest_seq").join(
        latest.select("id"), "id", "left_anti")
    return latest.unionByName(stream_only)


class Inputs:
    """Raw tables under ``base_dir`` and the derived tables the reports read.

    When ``work_dir`` is given, each derived table that several parts of a
    plan read (roster, profiles, candidate posts, the mention table, located
    mentions) is written there once, on first use, and read back, so it is
    computed once and later plans start from stored rows instead of
    re-running its lineage. ``work_dir`` must be a shared folder on a cluster.

    ``mention_columns`` are the post columns that the mention tables hold, for
    jobs that need only some: the others are neither computed nor stored.
    """

    def __init__(self, spark: SparkSession, base_dir: str, tables: dict[str, DataFrame] | None = None,
                 work_dir: str | None = None, mention_columns: Sequence[str] = POST_COLUMNS):
        apply_job_conf(spark)
        self.spark = spark
        self.base_dir = base_dir
        self.work_dir = work_dir.rstrip("/") if work_dir else None
        self.mention_columns = mention_columns
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written to the work folder and read back, or ``df`` itself without one."""
        if self.work_dir is None:
            return df
        path = f"{self.work_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        """A raw table: a supplied frame when one was given for ``name``, else the stored table."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.base_dir, name)
        return self._tables[name]

    def table_path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{name}.parquet"

    @cached_property
    def roster(self) -> DataFrame:
        return self.keep("roster", roster_scan(self.table("roster")))

    @cached_property
    def scorer(self) -> Scorer:
        return Scorer.from_tables(self.table("lexicon"), self.table("emoji_names"))

    @cached_property
    def profiles(self) -> DataFrame:
        return self.keep("profiles", normalize_profiles(
            profile_lookup(self.table("account_snapshots"), self.roster), self.roster))

    def candidate_posts(self, start: dt.datetime | None = CANDIDATE_ORIGIN) -> DataFrame:
        """Candidates' own posts since ``start``, one row per id (latest fetch), with roster fields."""
        if start == CANDIDATE_ORIGIN:
            return self._candidate_posts
        return self._select_candidate_posts(start)

    def _select_candidate_posts(self, start: dt.datetime | None) -> DataFrame:
        rows = candidate_timeline(self.table("post_archive"), self.roster, start)
        return dedupe_posts(normalize_candidate_posts(rows, self.roster, self.scorer), keep="last")

    @cached_property
    def _candidate_posts(self) -> DataFrame:
        return self.keep("candidate_posts", self._select_candidate_posts(CANDIDATE_ORIGIN))

    @cached_property
    def stream_mentions(self) -> DataFrame:
        """Live posts mentioning a candidate, one per id (earliest arrival)."""
        return mention_stream_batch(self.table("stream_messages"), self.roster, self.scorer, self.mention_columns).posts

    @cached_property
    def mention_table(self) -> DataFrame:
        return self.keep("mentions", backfill_mentions(
            self.stream_mentions, self.table("post_archive"), self.roster, self.scorer, self.mention_columns))

    @cached_property
    def location_cache(self) -> DataFrame:
        """The stored cache with ``cache_seq``: its row order, used to pick a location's first row."""
        return self.table("location_cache").withColumn("cache_seq", F.monotonically_increasing_id())

    @cached_property
    def geo(self) -> "geo.GeoResult":
        return geo.geo_enrich(self.mention_table, self.location_cache, self.table("gazetteer"),
                              self.table("regions"))

    @cached_property
    def located_mentions(self) -> DataFrame:
        return self.keep("located_mentions", self.geo.located)

    @cached_property
    def region_names(self) -> list[str]:
        return region_names(self.table("regions"))

    @cached_property
    def archive_posts(self) -> DataFrame:
        """Every archived post normalized, one row per id (its latest fetch)."""
        return dedupe_posts(normalize_rest_posts(self.table("post_archive"), self.scorer), keep="last")

    def tagged_archive_posts(self, tags: LookupSet | None = None) -> DataFrame:
        """Normalized archive rows with ``own_tags``: the post's own tag texts, lower-cased and distinct.

        Tag searches match a post's own tags only, not those of a reposted
        original. With ``tags``, rows carrying none of them are dropped before
        normalization.
        """
        own = F.array_distinct(F.transform(tag_texts(F.col("entities")), lambda t: F.lower(t)))
        archive = self.table("post_archive").withColumn("own_tags", own)
        if tags is not None:
            archive = archive.where(F.exists("own_tags", lambda t: contains_key(tags, t)))
        return normalize_rest_posts(archive, self.scorer, keep=("own_tags",))

    def report_inputs(self, hashtag_posts: DataFrame | None = None):
        from hustings.plans.reports import ReportInputs
        return ReportInputs(self.profiles, self.candidate_posts(), self.located_mentions,
                            self.region_names, hashtag_posts)
