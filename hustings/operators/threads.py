"""Replies put together into conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.sentiment import Scorer


def climb_to_roots(replies: DataFrame) -> DataFrame:
    """``replies`` with ``root``, the first id on the way up that is no reply itself, and ``steps``, the way's length.

    ``replies`` has a unique ``id`` and ``reply_to_id``. Each round doubles the
    steps taken, so the number of rounds grows with the logarithm of the
    longest way. Some ways end in every round as long as any can end; once none
    does, those left run in circles, and their replies are left out. Each
    round is written to the session's checkpoint folder.
    """
    ways = replies.select("*", F.col("reply_to_id").alias("root"), F.lit(1).alias("steps")).checkpoint()
    before = None
    while True:
        further = ways.select(F.col("id").alias("root"), F.col("root").alias("_up"), F.col("steps").alias("_more"))
        climbed = ways.join(further, "root", "left")
        open_ways = climbed.where("_up IS NOT NULL").count()
        if open_ways in (0, before):
            return climbed.where("_up IS NULL").select(ways.columns)
        before = open_ways
        ways = climbed.select(*replies.columns, F.coalesce("_up", "root").alias("root"),
                              (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps")).checkpoint()


def reply_threads(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """One row per post with replies below it that is no reply itself: how many, how deep, by how many people, in which mood.

    ``posts`` has a unique ``id``, ``author``, ``reply_to_id`` and ``own_text``.
    Only replies are scored. A starting post that is not among the posts has a
    null author.
    """
    replies = posts.where("reply_to_id IS NOT NULL").select("id", "reply_to_id", "author", scorer.label(F.col("own_text")).alias("sentiment"))
    threads = climb_to_roots(replies).groupBy(F.col("root").alias("root_id")).agg(
        F.count("*").alias("replies"), F.count_if(F.col("steps") == 1).alias("direct"), F.count_distinct("author").alias("participants"),
        F.max("steps").alias("depth"), *[F.count_if(F.col("sentiment") == s).alias(name) for s, name in ((1, "pos"), (0, "neu"), (-1, "neg"))])
    starts = posts.where("reply_to_id IS NULL").select(F.col("id").alias("root_id"), "author")
    return threads.join(starts, "root_id", "left").select(
        "root_id", "author", "replies", "direct", "participants", "depth", "pos", "neu", "neg")
