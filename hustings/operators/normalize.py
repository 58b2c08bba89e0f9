"""Flatten raw posts and account records into the normalized post and profile tables.

Archived (search-form) and live (stream-form) posts share one output schema
but differ in how text, length and tags are taken; both are single
``select`` projections over nested fields, so they run the same way on batch
tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.lookup import broadcast_bounded
from hustings.functions.sentiment import Scorer
from hustings.functions.text import avatar_url, contains_repost_marker
from hustings.functions.timefmt import parse_post_time
from hustings.schemas import POST_COLUMNS, ROSTER_FIELDS, STREAM_POST
from hustings.sources.tables import latest_per_key, roster_by_handle


def tag_texts(entities: Column) -> Column:
    """Tag texts of an entities struct; missing lists are empty."""
    return F.coalesce(entities.getField("hashtags").getField("text"), F.array().cast("array<string>"))


def merged_tags(own: Column, reposted: Column) -> Column:
    """Distinct union of two tag lists, case kept, sorted by code point, never null."""
    both = F.concat(F.coalesce(own, F.array().cast("array<string>")),
                    F.coalesce(reposted, F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(F.filter(both, lambda t: t.isNotNull())))


def extract_mentions(entities: Column) -> Column:
    """Mentioned handles in stored order, repeats and case kept; empty when none."""
    return F.coalesce(entities.getField("user_mentions").getField("screen_name"),
                      F.array().cast("array<string>"))


def extract_hashtags(post: DataFrame) -> Column:
    """Archive form: own tags merged with the reposted original's tags."""
    return merged_tags(tag_texts(F.col("entities")), tag_texts(F.col("retweeted_status.entities")))


def rest_text(post: DataFrame) -> Column:
    """Archive form: ``RT @author: original`` for reposts, else the own full text."""
    rs = F.col("retweeted_status")
    rebuilt = F.concat(F.lit("RT @"), F.coalesce(rs.getField("user").getField("screen_name"), F.lit("")),
                       F.lit(": "), F.coalesce(rs.getField("full_text"), F.lit("")))
    return F.when(rs.isNotNull(), rebuilt).otherwise(F.col("full_text"))


def normalize_rest_posts(archive: DataFrame, scorer: Scorer, keep: tuple[str, ...] = ()) -> DataFrame:
    """Archived posts to the 16 post columns plus ``ingest_seq``; one row per input row.

    ``keep`` names extra input columns carried through at the end.
    """
    return archive.select(
        F.col("id_str").alias("id"),
        F.col("user.screen_name").alias("author"),
        parse_post_time(F.col("created_at")).alias("ts"),
        rest_text(archive).alias("text"),
        scorer.label(F.col("full_text")).alias("sentiment"),
        F.length("full_text").cast("int").alias("length"),
        "lang",
        F.col("favorite_count").alias("likes"),
        F.col("retweet_count").alias("reposts"),
        extract_mentions(F.col("entities")).alias("mentions"),
        F.col("in_reply_to_screen_name").alias("reply_to_handle"),
        F.col("in_reply_to_status_id_str").alias("reply_to_id"),
        extract_hashtags(archive).alias("hashtags"),
        F.col("user.location").alias("location"),
        "coordinates",
        "source",
        "ingest_seq",
        *keep,
    )


def parse_stream_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Classify raw stream lines and parse the posts among them.

    Adds ``kind``: ``malformed`` for lines that are not a JSON object,
    ``control`` for objects with a top-level ``limit`` key, else ``post``;
    and ``post``: the parsed struct (null unless kind is post).
    """
    keys = F.col("_keys")
    kind = (F.when(keys.isNull(), F.lit("malformed"))
            .when(F.array_contains(keys, "limit"), F.lit("control"))
            .otherwise(F.lit("post")))
    post = F.when(kind == "post", F.from_json(F.col(value_col), STREAM_POST))
    # A generated row is worked out once; plain columns would be parsed again for each condition on them.
    return lines.withColumn("_keys", F.json_object_keys(F.col(value_col))).select(
        *lines.columns, F.inline(F.array(F.struct(kind.alias("kind"), post.alias("post")))))


def drop_control_messages(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that are JSON objects without a top-level ``limit`` key, unchanged."""
    keys = F.json_object_keys(F.col(value_col))
    return lines.where(keys.isNotNull() & ~F.array_contains(keys, "limit"))


def stream_post_columns(post: Column, scorer: Scorer) -> list[Column]:
    """The 16 post columns of a parsed stream post, by the stream-form rules."""
    ext = post.getField("extended_tweet")
    own = F.coalesce(ext.getField("full_text"), post.getField("text"))
    rs = post.getField("retweeted_status")
    rs_text = F.coalesce(rs.getField("extended_tweet").getField("full_text"), rs.getField("text"))
    repost = F.concat(F.lit("RT @"), F.coalesce(rs.getField("user").getField("screen_name"), F.lit("")),
                      F.lit(": "), F.coalesce(rs_text, F.lit("")))
    text = F.when(rs.isNotNull(), F.concat(F.coalesce(own, F.lit("")), repost)).otherwise(own)
    own_tags = F.when(ext.isNotNull(), tag_texts(ext.getField("entities"))).otherwise(
        tag_texts(post.getField("entities")))
    user = post.getField("user")
    return [
        post.getField("id_str").alias("id"),
        user.getField("screen_name").alias("author"),
        parse_post_time(post.getField("created_at")).alias("ts"),
        text.alias("text"),
        scorer.label(own).alias("sentiment"),
        F.length(post.getField("text")).cast("int").alias("length"),
        post.getField("lang").alias("lang"),
        post.getField("favorite_count").alias("likes"),
        post.getField("retweet_count").alias("reposts"),
        extract_mentions(post.getField("entities")).alias("mentions"),
        post.getField("in_reply_to_screen_name").alias("reply_to_handle"),
        post.getField("in_reply_to_status_id_str").alias("reply_to_id"),
        merged_tags(own_tags, tag_texts(rs.getField("entities"))).alias("hashtags"),
        user.getField("location").alias("location"),
        post.getField("coordinates").alias("coordinates"),
        post.getField("source").alias("source"),
    ]


def normalize_stream_posts(post_lines: DataFrame, scorer: Scorer,
                           keep: tuple[str, ...] = ("arrival_seq",)) -> DataFrame:
    """Stream post lines (control messages already dropped) to the 16 post columns.

    ``keep`` names input columns carried through after the post columns.
    """
    parsed = F.from_json(F.col("value"), STREAM_POST)
    return post_lines.select(*stream_post_columns(parsed, scorer), *keep)


def original_posts(posts: DataFrame) -> DataFrame:
    """Posts whose text does not contain ``RT`` anywhere; null text is kept."""
    return posts.where(~contains_repost_marker(F.col("text")))


def dedupe_posts(posts: DataFrame, keep: str = "first", seq_col: str = "ingest_seq") -> DataFrame:
    """One row per post id: the lowest (``first``) or highest (``last``) ingest sequence."""
    return latest_per_key(posts, "id", seq_col, keep="last" if keep == "last" else "first")


def normalize_candidate_posts(archive: DataFrame, roster: DataFrame, scorer: Scorer) -> DataFrame:
    """Archived posts by candidates, normalized, with the author's roster fields.

    Authors are matched to roster handles ignoring case; rows of unknown
    authors are dropped. The roster is a dimension table; it is broadcast
    after its size is checked.
    """
    posts = normalize_rest_posts(archive, scorer)
    dims = broadcast_bounded(roster_by_handle(roster).select("handle_key", *ROSTER_FIELDS))
    joined = posts.join(dims, F.lower(posts["author"]) == dims["handle_key"], "inner")
    return joined.select(*POST_COLUMNS, *ROSTER_FIELDS, "ingest_seq")


def normalize_profiles(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Account records (one per account, with ``matched_handle``) to 14-column profiles."""
    dims = broadcast_bounded(roster_by_handle(roster).select("handle_key", *ROSTER_FIELDS))
    joined = records.join(dims, F.lower(records["matched_handle"]) == dims["handle_key"], "inner")
    return joined.select(
        F.col("id_str").alias("id"),
        "name",
        F.col("screen_name").alias("handle"),
        avatar_url(F.col("profile_image_url")).alias("avatar"),
        *ROSTER_FIELDS,
        F.col("friends_count").alias("friends"),
        F.col("followers_count").alias("followers"),
        F.col("listed_count").alias("listed"),
        F.col("statuses_count").alias("lifetime_posts"),
        parse_post_time(F.col("created_at")).alias("created_at"),
        "location",
        "description",
    )
