"""Which parties accounts lean to, told by whose posts they repost.

A candidate leans to the own party. Everyone else's share for a party is the
mean of the shares of the accounts they repost. In other words: follow reposts
at random until a candidate is met; the share is the chance that it is one of
that party.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A walk that is still under way with this chance cannot change a share of 0.001 by more than a hundredth.
LEFT_OPEN = 1e-5


def _with_a_way(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """``handle`` of the accounts from which reposts lead to some candidate, found one step further per round."""
    reached = newest = candidates.select("handle").checkpoint()
    while not newest.isEmpty():
        before = links.join(newest, F.col("original") == F.col("handle"), "left_semi").select(F.col("reposter").alias("handle")).distinct()
        newest = before.join(reached, "handle", "left_anti").checkpoint()
        reached = reached.unionByName(newest)
    return reached.join(candidates, "handle", "left_anti").checkpoint()


def party_leaning(links: DataFrame, candidates: DataFrame, left_open: float = LEFT_OPEN) -> DataFrame:
    """``handle, party, share`` of every account that is no candidate, for each party it leans to.

    ``links`` has ``reposter, original, reposts``; ``candidates`` has a unique
    lower-cased ``handle`` and its ``party``. Accounts that lead to no candidate
    have no share, and are left out before the rounds begin. What has not
    arrived yet moves along as the share of no party; the rounds end when no
    account has more than ``left_open`` of it. Accounts that repost hardly
    anyone but each other take more rounds. Each round is written to the
    session's checkpoint folder.
    """
    links = links.join(candidates.select(F.col("handle").alias("reposter")), "reposter", "left_anti").checkpoint()
    given = links.groupBy("reposter").agg(F.sum("reposts").alias("given"))
    people = _with_a_way(links, candidates)
    steps = (links.join(given, "reposter").join(people.withColumnRenamed("handle", "reposter"), "reposter", "left_semi")
             .select("reposter", F.col("original").alias("handle"), (F.col("reposts") / F.col("given")).alias("weight")).checkpoint())
    passed = (candidates.select("handle", "party", F.lit(1.0).alias("share"), F.lit(False).alias("open"))
              .unionByName(people.select("handle", F.lit(None).cast("string").alias("party"), F.lit(1.0).alias("share"), F.lit(True).alias("open"))))
    total = None
    while True:
        passed = (steps.join(passed, "handle").groupBy(F.col("reposter").alias("handle"), "party", "open")
                  .agg(F.sum(F.col("weight") * F.col("share")).alias("share")).checkpoint())
        arrived = passed.where("NOT open AND party IS NOT NULL").select("handle", "party", "share")
        total = arrived if total is None else total.unionByName(arrived).groupBy("handle", "party").agg(F.sum("share").alias("share")).checkpoint()
        if (passed.where("open").agg(F.max("share")).first()[0] or 0) <= left_open:
            return total
