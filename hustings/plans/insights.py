"""Jobs that look beyond single scorecards: influence, leanings, conversations, audiences, races, growth, habits, issues, stream health.

Like the jobs in ``plans.catalog``, each takes a session and the folder of raw
tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators import agenda, audience, influence, leaning, threads
from hustings.operators.mentions import mention_edges
from hustings.plans import jobs
from hustings.plans.inputs import REPORT_FIRST_DAY, REPORT_LAST_DAY, Inputs
from hustings.session import new_run_root
from hustings.sources.tables import latest_per_key
from hustings.streaming import health, ingest

# Local time of the campaign, with its daylight saving.
LOCAL_ZONE = "Australia/Sydney"
# Region names by the abbreviations of the candidate list.
HOME_REGIONS = {
    "NMK": "Northmark", "EHV": "Easthaven", "SRH": "Southreach", "WFD": "Westfold", "MLP": "Midland Plain",
    "CRR": "Coral Reach", "HVD": "Highveld", "BRM": "Brennmoor", "TLS": "Tallow Shore", "CEN": "Capital Enclave",
}


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder, work_dir=new_run_root(spark, "work"))


def _live_posts(inp: Inputs) -> DataFrame:
    """Complete posts among the stream's lines, parsed."""
    return ingest.classify_lines(inp.table("stream_messages"), ingest.POST_REQUIRED).where("kind = 'post'")


def _repost_links(inp: Inputs) -> DataFrame:
    archived = inp.table("post_archive").select(
        F.col("id_str").alias("id"), F.col("user.screen_name").alias("reposter"), F.col("retweeted_status.user.screen_name").alias("original"))
    live = _live_posts(inp).select(F.col("post.id_str").alias("id"), F.col("post.user.screen_name").alias("reposter"),
                                   F.col("post.retweeted_status.user.screen_name").alias("original"))
    return influence.repost_links(archived.unionByName(live))


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every account that reposts or is reposted, in the archive or live, with its influence."""
    return influence.account_influence(_repost_links(_inputs(spark, folder)))


def party_leaning(spark: SparkSession, folder: str) -> DataFrame:
    """The parties that each account leans to, by whose posts it reposts, directly or through others."""
    inp = _inputs(spark, folder)
    candidates = inp.profiles.groupBy(F.lower("handle").alias("handle")).agg(F.min_by("party", "id").alias("party"))
    return leaning.party_leaning(_repost_links(inp), candidates)


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """The conversation below each starting post: its size, depth, people and mood.

    Of a post that was fetched several times the latest fetch counts, and one
    that is not in the archive is taken from its first delivery by the stream.
    """
    inp = _inputs(spark, folder)
    archived = inp.table("post_archive").select(
        F.col("id_str").alias("id"), F.col("user.screen_name").alias("author"), F.col("in_reply_to_status_id_str").alias("reply_to_id"),
        F.col("full_text").alias("own_text"), F.struct(F.lit(0).alias("live"), (-F.col("ingest_seq")).alias("seq")).alias("order"))
    live = _live_posts(inp).select(
        F.col("post.id_str").alias("id"), F.col("post.user.screen_name").alias("author"), F.col("post.in_reply_to_status_id_str").alias("reply_to_id"),
        F.coalesce("post.extended_tweet.full_text", "post.text").alias("own_text"),
        F.struct(F.lit(1).alias("live"), F.col("arrival_seq").alias("seq")).alias("order"))
    posts = latest_per_key(archived.unionByName(live), "id", "order", keep="first").drop("order")
    return threads.reply_threads(posts.checkpoint(), inp.scorer)


def party_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of parties, how many people support either and both."""
    inp = _inputs(spark, folder)
    return audience.audience_overlap(mention_edges(inp.mention_table, inp.profiles), inp.profiles)


def electorate_race(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate's place, share and lead among the candidates of the same electorate."""
    inp = _inputs(spark, folder)
    return audience.electorate_race(mention_edges(inp.mention_table, inp.profiles), inp.profiles)


def profile_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Followers of every candidate account at the end of each campaign day, and the change from the day before."""
    inp = _inputs(spark, folder)
    return audience.profile_growth(inp.table("account_snapshots"), inp.roster, REPORT_FIRST_DAY, REPORT_LAST_DAY)


def live_hourly_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Live posts per hour, candidate and sentiment, counted while the stream is read."""
    inp = _inputs(spark, folder)
    store = jobs.Store(new_run_root(spark, "live_hourly_mentions"))
    ingest.run_mention_ingest(spark, inp, store, hourly=True)
    return ingest.hourly_totals(spark, store.path("hourly_mentions"))


def stream_health(spark: SparkSession, folder: str) -> DataFrame:
    """What the live stream delivered on each report day."""
    return health.stream_health(_inputs(spark, folder).table("stream_messages"))


def activity_hours(spark: SparkSession, folder: str) -> DataFrame:
    """When in the week, by local time, each candidate posts and is mentioned."""
    inp = _inputs(spark, folder)
    return agenda.activity_hours(inp.candidate_posts(), mention_edges(inp.mention_table, inp.profiles), inp.profiles, LOCAL_ZONE)


def issue_agenda(spark: SparkSession, folder: str) -> DataFrame:
    """How much each party's candidates and the public talk about every issue, by hashtag."""
    inp = _inputs(spark, folder)
    return agenda.issue_agenda(inp.candidate_posts(), inp.mention_table, inp.roster)


def supporter_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How many people stayed with their party from week to week, and how many moved to which other one."""
    inp = _inputs(spark, folder)
    return audience.supporter_flow(mention_edges(inp.mention_table, inp.profiles), inp.profiles, REPORT_FIRST_DAY)


def home_support(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each candidate's supporters live where they can vote for them."""
    inp = _inputs(spark, folder)
    edges = mention_edges(inp.located_mentions, inp.profiles, carry=("region",))
    return audience.home_support(edges, inp.profiles, HOME_REGIONS)
