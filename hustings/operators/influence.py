"""Influence of accounts in the network of reposts.

An account is influential when others repost it, the more so the more
influential they are themselves. The scores are the solution of
``x = (1 - damping) / N + damping * received``, where each account passes its
whole score on to those it reposts, and evenly to all if it reposts nobody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
RELATIVE_ERROR = 5e-4


def repost_links(reposts: DataFrame) -> DataFrame:
    """``reposter, original, reposts``: how often an account reposted another one.

    ``reposts`` has ``id, reposter, original``. Handles are compared
    lower-cased; repeats of a repost count once, reposts of oneself or without
    a handle do not count.
    """
    named = reposts.select("id", F.lower("reposter").alias("reposter"), F.lower("original").alias("original"))
    valid = named.where((F.col("reposter") != F.col("original")) & (F.col("reposter") != "") & (F.col("original") != ""))
    return valid.distinct().groupBy("reposter", "original").agg(F.count("*").alias("reposts"))


def account_influence(links: DataFrame, damping: float = DAMPING, error: float = RELATIVE_ERROR) -> DataFrame:
    """``handle, reposts, reposters, influence`` of every account in ``links``; the influences add up to 1.

    What accounts without reposts of their own pass to everyone only scales all
    scores alike. So each account starts with 1, and every round passes on what
    the last one brought; the sums are scaled to 1 at the end. The rounds end
    with the longest chain of reposts, or once all that is still to come cannot
    change any score by more than the share ``error``. Each round is written to
    the session's checkpoint folder, so a lost executor repeats one round only.
    """
    links = links.checkpoint()
    given = links.groupBy("reposter").agg(F.sum("reposts").alias("given"))
    shares = links.join(given, "reposter").select("reposter", "original", (damping * F.col("reposts") / F.col("given")).alias("share")).checkpoint()
    received = links.groupBy(F.col("original").alias("handle")).agg(F.sum("reposts").alias("reposts"), F.count("*").alias("reposters"))
    accounts = links.select(F.explode(F.array("reposter", "original")).alias("handle")).distinct().join(received, "handle", "left")

    passed = shares.groupBy(F.col("original").alias("handle")).agg(F.sum("share").alias("score")).checkpoint()
    total = passed
    while (passed.agg(F.sum("score")).first()[0] or 0) * damping / (1 - damping) > error:
        passed = (passed.join(shares, F.col("handle") == F.col("reposter")).groupBy("original")
                  .agg(F.sum(F.col("score") * F.col("share")).alias("score")).withColumnRenamed("original", "handle").checkpoint())
        total = total.unionByName(passed).groupBy("handle").agg(F.sum("score").alias("score")).checkpoint()
    scored = accounts.join(total, "handle", "left").withColumn("score", 1 + F.coalesce("score", F.lit(0.0)))
    whole = scored.agg(F.sum("score").alias("whole"))
    return scored.join(F.broadcast(whole)).select(
        "handle", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("reposts", "reposters")], (F.col("score") / F.col("whole")).alias("influence"))
