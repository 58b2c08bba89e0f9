"""Who supports whom: people shared between parties, races within electorates, growth of accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.timefmt import report_day
from hustings.operators.metrics import handle_metric, mention_stance
from hustings.operators.periods import day_range


def party_balance(edges: DataFrame, profiles: DataFrame, period: tuple[str, ...] = ()) -> DataFrame:
    """``author, party, net``: positive minus negative posts by which an author names a party, per ``period`` columns.

    A post counts once for a party, however many of its members it names.
    """
    members = profiles.select("handle", "party").distinct()
    posts = edges.where("author IS NOT NULL").join(members, "handle").select("id", "author", "sentiment", "party", *period).distinct()
    return posts.groupBy(*period, "author", "party").agg(F.sum("sentiment").alias("net"))


def party_supporters(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """``author, party`` for each party that an author backs on balance."""
    return party_balance(edges, profiles).where("net > 0").select("author", "party")


def audience_overlap(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per pair of parties, the people who support either and both.

    People are never joined to people: each one's parties, at most as many as
    there are, are collected and counted in pairs.
    """
    backed = party_supporters(edges, profiles)
    single = backed.groupBy("party").agg(F.count("*").alias("n"))
    sets = backed.groupBy("author").agg(F.array_sort(F.collect_set("party")).alias("parties")).where(F.size("parties") > 1)
    pairs = (sets.select("parties", F.posexplode("parties").alias("at", "party_a"))
             .select("party_a", F.explode(F.slice("parties", F.col("at") + 2, F.size("parties"))).alias("party_b"))
             .groupBy("party_a", "party_b").agg(F.count("*").alias("shared")))
    parties = profiles.select("party").where("party IS NOT NULL").distinct().join(single, "party", "left")
    a = parties.select(F.col("party").alias("party_a"), F.col("n").alias("supporters_a"))
    b = parties.select(F.col("party").alias("party_b"), F.col("n").alias("supporters_b"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("supporters_a", "supporters_b", "shared")]
    return a.join(b, F.col("party_a") < F.col("party_b")).join(pairs, ["party_a", "party_b"], "left").select("party_a", "party_b", *counts)


def electorate_race(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each profile's standing among those of its electorate, by supporting authors.

    ``place`` is 1 plus the number of rivals with more supporters; ``lead`` is
    the distance to the strongest rival, null without one; ``supporter_share``
    is null where nobody in the electorate has a supporter.
    """
    stance = handle_metric(profiles, mention_stance(edges), ["mention_count", "authors_pos", "authors_neg"])
    rows = profiles.select("id", "handle", "electorate", "party").join(stance, "handle").withColumnsRenamed(
        {"authors_pos": "supporters", "authors_neg": "opponents"})
    ranked = Window.partitionBy("electorate").orderBy(F.desc("supporters"), "id")
    everyone = Window.partitionBy("electorate")
    best_rival = F.when(F.row_number().over(ranked) == 1, F.lead("supporters").over(ranked)).otherwise(F.max("supporters").over(everyone))
    total = F.sum("supporters").over(everyone)
    return rows.select(
        "id", "handle", "electorate", "party", "mention_count", "supporters", "opponents",
        F.when(total > 0, F.col("supporters") / total).alias("supporter_share"),
        F.rank().over(Window.partitionBy("electorate").orderBy(F.desc("supporters"))).alias("place"),
        (F.col("supporters") - best_rival).alias("lead"))


def profile_growth(snapshots: DataFrame, roster: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Follower and post counts of candidate accounts at the end of each report day.

    Each day takes the latest snapshot before its end, from before ``first``
    too; days without a new one repeat the last values, and days before the
    first snapshot have nulls.
    """
    handles = roster.select(F.lower("handle").alias("name")).distinct()
    seen = snapshots.withColumn("name", F.lower("screen_name")).join(handles, "name", "left_semi")
    day = F.greatest(report_day(F.col("observed_at")), F.lit(first)).alias("report_day")
    counts = F.struct(F.col("followers_count").alias("followers"), F.col("statuses_count").alias("lifetime_posts"))
    daily = seen.groupBy(F.col("id_str").alias("id"), day).agg(F.max_by(counts, "observed_at").alias("new"))
    spine = daily.select("id").distinct().withColumn("report_day", F.explode(day_range(first, last)))
    by_day = Window.partitionBy("id").orderBy("report_day")
    held = spine.join(daily, ["id", "report_day"], "left").withColumn("held", F.last("new", ignorenulls=True).over(by_day))
    return held.select("report_day", "id", "held.followers", "held.lifetime_posts",
                       (F.col("held.followers") - F.lag("held.followers").over(by_day)).alias("followers_change"))


def supporter_flow(edges: DataFrame, profiles: DataFrame, first: dt.date, weeks: int = 6) -> DataFrame:
    """People who sided with one party in a week and with the same or another one in the next.

    Weeks are numbered from 1 and have seven report days each, beginning with
    ``first``. In a week an author sides with the party of the highest balance,
    if it is positive and no other party equals it.
    """
    week = F.floor(F.datediff(report_day(F.col("ts")), F.lit(first)) / 7).cast("int") + 1
    weekly = party_balance(edges.withColumn("week", week).where(F.col("week").between(1, weeks)), profiles, ("week",))
    ranked = weekly.where("net > 0").groupBy("author", "week").agg(
        F.sort_array(F.collect_list(F.struct("net", "party")), asc=False).alias("parties"))
    clear = (F.size("parties") == 1) | (F.col("parties")[0]["net"] > F.get("parties", F.lit(1))["net"])
    sides = ranked.where(clear).select("author", "week", F.col("parties")[0]["party"].alias("to_party"))
    before = F.lag(F.struct("week", "to_party")).over(Window.partitionBy("author").orderBy("week"))
    return (sides.withColumn("before", before).where("before.week = week - 1")
            .groupBy("week", F.col("before.to_party").alias("from_party"), "to_party").agg(F.count("*").alias("authors")))


def home_support(edges: DataFrame, profiles: DataFrame, regions: dict[str, str]) -> DataFrame:
    """Per profile: supporters, those with a known region, and those from the candidate's own region.

    ``edges`` carry the author's ``region``; ``regions`` gives the name of each
    region by the abbreviation that profiles use. Authors are counted per set
    of regions first, so a popular candidate is a few rows in the join.
    """
    authors = edges.groupBy("handle", "author").agg(F.sum("sentiment").alias("net"), F.array_sort(F.collect_set("region")).alias("found"))
    groups = authors.where("net > 0").groupBy("handle", "found").agg(F.count("*").alias("n"))
    name = F.create_map(*[F.lit(x) for pair in regions.items() for x in pair])[F.col("home_region")]

    def people(chosen):
        return F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0).cast("bigint"))

    counts = (profiles.select("id", "handle", "home_region").join(groups, "handle", "left").groupBy("id", "handle", "home_region")
              .agg(people(F.lit(True)).alias("supporters"), people(F.size("found") > 0).alias("located"),
                   people(F.array_contains("found", name)).alias("home")))
    return counts.withColumn("home_share", F.when(F.col("located") > 0, F.col("home") / F.col("located")))
