"""Declared schemas of the raw inputs and the normalized post and profile tables."""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()

HASHTAGS = T.ArrayType(T.StructType([T.StructField("text", STRING)]))
MENTIONS = T.ArrayType(T.StructType([T.StructField("screen_name", STRING)]))
ENTITIES = T.StructType([
    T.StructField("hashtags", HASHTAGS),
    T.StructField("user_mentions", MENTIONS),
])
USER = T.StructType([
    T.StructField("id_str", STRING),
    T.StructField("screen_name", STRING),
    T.StructField("name", STRING),
    T.StructField("location", STRING),
])
EXTENDED = T.StructType([
    T.StructField("full_text", STRING),
    T.StructField("entities", ENTITIES),
])

# A post as delivered by the live stream. ``coordinates`` is declared as a
# string so the parser keeps the object's JSON text.
STREAM_POST = T.StructType([
    T.StructField("created_at", STRING),
    T.StructField("id_str", STRING),
    T.StructField("text", STRING),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("extended_tweet", EXTENDED),
    T.StructField("entities", ENTITIES),
    T.StructField("source", STRING),
    T.StructField("in_reply_to_status_id_str", STRING),
    T.StructField("in_reply_to_screen_name", STRING),
    T.StructField("user", USER),
    T.StructField("coordinates", STRING),
    T.StructField("retweet_count", LONG),
    T.StructField("favorite_count", LONG),
    T.StructField("lang", STRING),
    T.StructField("timestamp_ms", STRING),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("created_at", STRING),
        T.StructField("id_str", STRING),
        T.StructField("user", USER),
        T.StructField("entities", ENTITIES),
        T.StructField("text", STRING),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("extended_tweet", EXTENDED),
    ])),
])

# A post as stored by the search archive (one row per fetch), for reading JSON archives
# with a declared schema instead of inferring one.
ARCHIVE_POST = T.StructType([
    T.StructField("ingest_seq", LONG),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("id_str", STRING),
    T.StructField("created_at", STRING),
    T.StructField("lang", STRING),
    T.StructField("source", STRING),
    T.StructField("full_text", STRING),
    T.StructField("entities", ENTITIES),
    T.StructField("user", USER),
    T.StructField("favorite_count", LONG),
    T.StructField("retweet_count", LONG),
    T.StructField("in_reply_to_screen_name", STRING),
    T.StructField("in_reply_to_status_id_str", STRING),
    T.StructField("coordinates", STRING),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("full_text", STRING),
        T.StructField("user", T.StructType([T.StructField("screen_name", STRING)])),
        T.StructField("entities", ENTITIES),
    ])),
])

# The 16 columns of a normalized post, in order.
POST_COLUMNS = [
    "id", "author", "ts", "text", "sentiment", "length", "lang", "likes", "reposts",
    "mentions", "reply_to_handle", "reply_to_id", "hashtags", "location", "coordinates",
    "source",
]

POST_SCHEMA = T.StructType([
    T.StructField("id", STRING),
    T.StructField("author", STRING),
    T.StructField("ts", T.TimestampType()),
    T.StructField("text", STRING),
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("lang", STRING),
    T.StructField("likes", LONG),
    T.StructField("reposts", LONG),
    T.StructField("mentions", T.ArrayType(STRING)),
    T.StructField("reply_to_handle", STRING),
    T.StructField("reply_to_id", STRING),
    T.StructField("hashtags", T.ArrayType(STRING)),
    T.StructField("location", STRING),
    T.StructField("coordinates", STRING),
    T.StructField("source", STRING),
])

# Roster fields stamped on candidates' own posts.
ROSTER_FIELDS = ["electorate", "party", "home_region"]

# The 14 columns of a profile, in order.
PROFILE_COLUMNS = [
    "id", "name", "handle", "avatar", "electorate", "party", "home_region", "friends",
    "followers", "listed", "lifetime_posts", "created_at", "location", "description",
]

# Profile counts summed per party.
PROFILE_COUNTS = ["friends", "followers", "listed", "lifetime_posts"]

# Per-candidate activity counts, in report order.
ACTIVITY_COUNTS = [
    "post_count", "repost_total", "like_total", "own_pos", "own_neu", "own_neg",
    "mention_count", "authors_pos", "authors_neu", "authors_neg",
]

# Sentiment classes with the suffix their columns carry.
SENTIMENT_CLASSES = [(1, "pos"), (0, "neu"), (-1, "neg")]
