"""When candidates and the public post, and what about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def activity_hours(candidate_posts: DataFrame, edges: DataFrame, profiles: DataFrame, zone: str) -> DataFrame:
    """Posts and mentions of each profile per weekday (1 Monday to 7 Sunday) and hour of the local time in ``zone``."""
    own = candidate_posts.select(F.col("author").alias("handle"), "ts", F.lit(1).alias("post"), F.lit(0).alias("mention"))
    own = own.join(profiles.select("handle").distinct(), "handle", "left_semi")
    named = edges.select("handle", "ts", F.lit(0).alias("post"), F.lit(1).alias("mention"))
    local = F.from_utc_timestamp("ts", zone)
    return (own.unionByName(named).where("ts IS NOT NULL")
            .groupBy("handle", (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"))
            .agg(F.sum("post").alias("posts"), F.sum("mention").alias("mentions")))


def _tags(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per post and lower-cased tag, however often and in whatever case the post has it."""
    lowered = F.array_distinct(F.transform("hashtags", lambda t: F.lower(t)))
    return posts.select(*keep, F.explode(lowered).alias("tag")).where("tag IS NOT NULL")


def issue_agenda(candidate_posts: DataFrame, mentions: DataFrame, roster: DataFrame) -> DataFrame:
    """Each party's use of every tag its candidates post, beside that of the public.

    The public is everyone in ``mentions`` who is not on the roster. Shares are
    of all posts, those without tags included.
    """
    used = _tags(candidate_posts, "party", "author").groupBy("party", "tag", "author").agg(F.count("*").alias("n"))
    used = used.groupBy("party", "tag").agg(F.sum("n").alias("posts"), F.count("*").alias("candidates"))
    totals = candidate_posts.groupBy("party").agg(F.count("*").alias("party_posts"))
    listed = roster.select(F.lower("handle").alias("name")).distinct()
    public = mentions.select("hashtags", F.lower("author").alias("name")).join(listed, "name", "left_anti")
    shared = _tags(public).groupBy("tag").agg(F.count("*").alias("public"))
    everyone = public.count()
    public_posts = F.coalesce("public", F.lit(0).cast("bigint"))
    return (used.join(totals, used["party"].eqNullSafe(totals["party"])).drop(totals["party"])
            .join(shared, "tag", "left")
            .select("party", "tag", "posts", "candidates", (F.col("posts") / F.col("party_posts")).alias("party_share"),
                    public_posts.alias("public_posts"),
                    (public_posts / F.lit(everyone or None)).alias("public_share")))
