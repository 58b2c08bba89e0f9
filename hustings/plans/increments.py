"""The nightly run over new rows only.

``nightly_update`` leaves the same reports as ``jobs.nightly_analysis``, but
remembers how far it has read the archive and the live stream. It reads only
what came since, and rewrites only the days of the post tables that new rows
fall in:

* ``candidate_posts``, ``mentions``, ``located_mentions`` and ``hashtag_posts``
  below ``by_day/<roster>``, partitioned by report day. A changed candidate list
  selects other posts, so it gets tables of its own, filled by its first run;
* the shared ``profiles``, ``location_cache`` and report tables of the store.

The marks are written last. A run that was lost half-way is repeated from the
old ones, and merging the same rows again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hustings.functions.timefmt import day_bounds, report_day
from hustings.operators.normalize import dedupe_posts, normalize_candidate_posts, normalize_rest_posts
from hustings.plans import jobs, reports
from hustings.plans.inputs import CANDIDATE_ORIGIN, MENTION_ORIGIN, REPORT_FIRST_DAY, Inputs, backfill_selection
from hustings.schemas import POST_COLUMNS, POST_SCHEMA
from hustings.sources.search import candidate_timeline, search_hashtags
from hustings.sources.sinks import merge_days, path_exists, read_versioned, report_sink, write_version
from hustings.streaming.ingest import read_written


@dataclass
class Marks:
    """Last archive row and live batch taken in, and a fingerprint of the profiles in the reports."""

    ingest_seq: int = -1
    batch_id: int = -1
    profiles: int = 0


def _fingerprint(rows: DataFrame) -> int:
    columns = sorted(rows.columns)
    return rows.agg(F.bit_xor(F.xxhash64(*columns))).first()[0] or 0


def _with_day(posts: DataFrame) -> DataFrame:
    return posts.withColumn("report_day", report_day(F.col("ts")))


def _new_live_posts(inp: Inputs, store: jobs.Store, after: int) -> DataFrame | None:
    path = store.path("live_mentions")
    if not path_exists(inp.spark, path):
        return None
    columns = T.StructType([*POST_SCHEMA, T.StructField("ingest_seq", T.LongType())])
    return read_written(inp.spark, path, columns, by_day=True).where(F.col("batch_id") > after)


def nightly_update(inp: Inputs, store: jobs.Store, run_day: dt.date, first_day: dt.date = REPORT_FIRST_DAY) -> DataFrame:
    """Take in what is new, then write the reports for ``run_day``; returns that day's stored daily rows.

    The live stream is to be consumed before. Cumulative days are rewritten from
    the earliest day with a new row on; all of them if profiles have changed,
    as they carry the profiles' current counts.
    """
    spark = inp.spark
    tables = jobs.Store(store.path(f"by_day/{_fingerprint(inp.roster) & (1 << 64) - 1:016x}"))
    stored = read_versioned(spark, tables.path("marks"))
    marks = Marks(*stored.first()) if stored is not None else Marks()

    profiles = jobs.profile_refresh(inp, store, run_day)
    new = inp.table("post_archive").where(F.col("ingest_seq") > marks.ingest_seq)
    upto = new.agg(F.max("ingest_seq")).first()[0]
    upto = marks.ingest_seq if upto is None else upto
    new = new.where(F.col("ingest_seq") <= upto)

    own = normalize_candidate_posts(candidate_timeline(new, inp.roster, CANDIDATE_ORIGIN), inp.roster, inp.scorer)
    touched = merge_days(tables.path("candidate_posts"), _with_day(dedupe_posts(own, keep="last")))

    columns = [*POST_COLUMNS, "ingest_seq", "report_day"]
    archived = _with_day(dedupe_posts(normalize_rest_posts(backfill_selection(new, inp.roster), inp.scorer), keep="last")).select(columns).checkpoint()
    live = _new_live_posts(inp, store, marks.batch_id)
    batch = marks.batch_id
    if live is not None:
        live = live.checkpoint()
        last = live.agg(F.max("batch_id")).first()[0]
        batch = batch if last is None else last
        touched += merge_days(tables.path("mentions"), live.select(columns), replace=False)
        located = jobs.locate_posts(inp, store, live.select(columns).join(archived.select("id"), "id", "left_anti"))
        merge_days(tables.path("located_mentions"), located, replace=False)
    touched += merge_days(tables.path("mentions"), archived)
    merge_days(tables.path("located_mentions"), jobs.locate_posts(inp, store, archived))

    posts, mentions = (spark.read.parquet(tables.path(name)) for name in ("candidate_posts", "located_mentions"))
    start, _ = day_bounds(run_day)
    recent = inp.table("post_archive").where(F.col("fetched_at") >= F.lit(start))
    tagged = search_hashtags(recent, jobs.trending_tags(posts, run_day), start)
    merge_days(tables.path("hashtag_posts"), _with_day(dedupe_posts(normalize_rest_posts(tagged, inp.scorer), keep="last")))

    rin = reports.ReportInputs(profiles, posts, mentions, inp.region_names)
    known = _fingerprint(profiles)
    since = min((max(day, first_day) for day in touched if day is not None), default=run_day) if known == marks.profiles else first_day
    path = store.path("cumulative_report")
    if path_exists(spark, path):
        written = spark.read.parquet(path).agg(F.max("report_day")).first()[0]
        since = min(since, written + dt.timedelta(days=1))
    if since <= run_day:
        report_sink(reports.cumulative_report(rin, since, run_day, CANDIDATE_ORIGIN, MENTION_ORIGIN), path)
    hashtag_posts = reports.daily_hashtag_posts(inp.tagged_archive_posts, posts, run_day, run_day, columns=["hashtags"])
    report_sink(reports.daily_report(rin, run_day, run_day, hashtag_posts), store.path("daily_report"))
    write_version(spark.createDataFrame([(upto, batch, known)], "ingest_seq long, batch_id long, profiles long"), tables.path("marks"))
    return jobs.read_days(spark, store.path("daily_report"), run_day, run_day)
