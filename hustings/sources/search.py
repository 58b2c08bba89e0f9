"""Selections over the raw post archive and account snapshots, for all candidates at once.

Handles and tags are compared lower-cased, and an archive row is returned at
most once however many candidates it matches. A small list of handles or tags
is tested row by row, so that the archive is never shuffled; a long one is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.lookup import broadcast_bounded, rows_with_key
from hustings.functions.timefmt import parse_post_time


def _handle_keys(roster: DataFrame) -> DataFrame:
    return broadcast_bounded(roster.select(F.lower("handle").alias("handle_key")).distinct())


def lower_all(names: Column) -> Column:
    return F.transform(names, lambda n: F.lower(n))


def roster_keys(roster: DataFrame) -> DataFrame:
    """The roster's handles, lower-cased."""
    return roster.select(F.lower("handle"))


def search_mentions(archive: DataFrame, roster: DataFrame) -> DataFrame:
    """Archive rows whose mention list names a candidate, ignoring case, each once; no date bound."""
    mentions = lower_all(F.col("entities.user_mentions.screen_name"))
    return rows_with_key(archive, mentions, roster_keys(roster), "ingest_seq")


def search_replies(archive: DataFrame, roster: DataFrame) -> DataFrame:
    """Archive rows replying to a candidate, comparing the reply-to handle ignoring case."""
    keys = _handle_keys(roster)
    return archive.join(keys, F.lower(archive["in_reply_to_screen_name"]) == keys["handle_key"],
                        "left_semi")


def search_hashtags(archive: DataFrame, tags: DataFrame, start: dt.datetime | None) -> DataFrame:
    """Archive rows carrying any tag of ``tags`` (column ``tag``), ignoring case, created at or after ``start``.

    Rows whose creation time does not parse are not selected when a start is given.
    """
    if start is not None:
        archive = archive.where(parse_post_time(F.col("created_at")) >= F.lit(start))
    return rows_with_key(archive, lower_all(F.col("entities.hashtags.text")), tags.select(F.lower("tag")), "ingest_seq")


def candidate_timeline(archive: DataFrame, roster: DataFrame, start: dt.datetime | None) -> DataFrame:
    """Archive rows written by a candidate (author handle ignoring case) created at or after ``start``."""
    keys = _handle_keys(roster)
    rows = archive
    if start is not None:
        rows = rows.where(parse_post_time(F.col("created_at")) >= F.lit(start))
    return rows.join(keys, F.lower(rows["user.screen_name"]) == keys["handle_key"], "left_semi")


def profile_lookup(snapshots: DataFrame, roster: DataFrame) -> DataFrame:
    """Each candidate account's latest snapshot, with the roster handle it matched.

    Snapshots are matched to roster handles ignoring case; per account id the
    snapshot with the greatest ``observed_at`` wins (equal ones are copies).
    Unknown accounts and candidates never observed give no row.
    """
    keys = broadcast_bounded(
        roster.groupBy(F.lower("handle").alias("handle_key")).agg(F.min("handle").alias("matched_handle")))
    matched = snapshots.join(keys, F.lower(snapshots["screen_name"]) == keys["handle_key"], "inner")
    cols = [c for c in snapshots.columns if c != "id_str"] + ["matched_handle"]
    latest = (matched.groupBy("id_str")
              .agg(F.max_by(F.struct(*cols), F.col("observed_at")).alias("_row")))
    return latest.select("id_str", *[F.col(f"_row.{c}").alias(c) for c in cols])
