"""Live post ingest with Structured Streaming.

Raw stream lines are classified (malformed, control message, post), posts are
normalized with the same column expressions as archived posts, and each
micro-batch is written with ``foreachBatch`` into tables partitioned by batch
id. Rewriting a batch's own partition makes a replayed batch (after a
failure or restart from the checkpoint) replace, not repeat, its output, so
the sinks are exactly-once. One bad line never discards the good lines of its
batch: it goes to the quarantine table.

The same transformations run on a static table (``*_batch`` functions), which
is how a stream's result is checked against the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from hustings.functions.lookup import bounded_rows, broadcast_bounded, explode_known, rows_with_key
from hustings.functions.timefmt import report_day
from hustings.functions.sentiment import Scorer
from hustings.operators.normalize import (
    dedupe_posts, normalize_rest_posts, parse_stream_lines, stream_post_columns,
)
from hustings.schemas import POST_COLUMNS, SENTIMENT_CLASSES
from hustings.sources.search import lower_all, roster_keys
from hustings.sources.sinks import clustered, hadoop_fs, path_exists
from hustings.sources.tables import deal

# Fields a post needs for the mention table, and for the general post ingest.
MENTION_REQUIRED = ("id_str", "created_at", "text", "user.screen_name", "entities")
POST_REQUIRED = ("id_str", "created_at", "user")

LINE_SCHEMA = "arrival_seq bigint, arrived_at timestamp, value string"
HOURLY_SCHEMA = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("handle", T.StringType()),
                              *[T.StructField(c, T.LongType()) for c in ("posts", "pos", "neu", "neg")]])


@dataclass
class StreamSplit:
    """Normalized posts kept from a set of lines, and the quarantined lines."""

    posts: DataFrame
    quarantine: DataFrame


def _field(post: Column, dotted: str) -> Column:
    for part in dotted.split("."):
        post = post.getField(part)
    return post


def classify_lines(lines: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Add ``kind`` (post, control, malformed) and the parsed ``post`` to raw lines.

    A post missing any ``required`` field counts as malformed. Only malformed
    lines keep their ``value``: it is most of a line's size, also when cached.
    """
    parsed = parse_stream_lines(lines)
    complete = F.lit(True)
    for name in required:
        complete = complete & _field(F.col("post"), name).isNotNull()
    kind = F.when((F.col("kind") == "post") & ~complete, F.lit("malformed")).otherwise(F.col("kind"))
    return parsed.withColumn("kind", kind).withColumn("value", F.when(F.col("kind") == "malformed", F.col("value")))


def split_lines(lines: DataFrame, scorer: Scorer, required: tuple[str, ...],
                keep: tuple[str, ...] = ("arrival_seq",)) -> StreamSplit:
    """Normalized posts and quarantined lines (``arrival_seq, value``); control messages are dropped."""
    return split_classified(classify_lines(lines, required), scorer, keep)


def split_classified(classified: DataFrame, scorer: Scorer, keep: tuple[str, ...] = ("arrival_seq",)
                     ) -> StreamSplit:
    """Posts and quarantined lines of lines already classified by ``classify_lines``."""
    posts = classified.where(F.col("kind") == "post").select(
        *stream_post_columns(F.col("post"), scorer), *keep)
    quarantine = classified.where(F.col("kind") == "malformed").select("arrival_seq", "value")
    return StreamSplit(posts, quarantine)


def track_mentions(posts: DataFrame, roster: DataFrame) -> DataFrame:
    """Posts (told apart by ``arrival_seq``) with some mention that is a roster handle, ignoring case."""
    return rows_with_key(posts, lower_all(F.col("mentions")), roster_keys(roster), "arrival_seq")


def mention_stream_batch(lines: DataFrame, roster: DataFrame, scorer: Scorer,
                         columns: Sequence[str] = POST_COLUMNS) -> StreamSplit:
    """Mention ingest over a static set of lines: tracked posts with ``columns``, one per id (lowest arrival)."""
    split = split_lines(lines, scorer, MENTION_REQUIRED)
    tracked = track_mentions(split.posts, roster).select(*columns, "arrival_seq")
    first = dedupe_posts(tracked, keep="first", seq_col="arrival_seq")
    return StreamSplit(first.select(*columns, F.col("arrival_seq").alias("ingest_seq")),
                       split.quarantine)


def first_arrivals(posts: DataFrame, delay: str = "1 hour", arrival_col: str = "arrived_at", groups: int = 256) -> DataFrame:
    """One row per id within ``delay`` of its first arrival.

    On a static table this is exactly each id's first-arriving row. A stream
    keeps the earliest arrival of each recent id as state, in ``groups`` groups
    of ids. A copy is dropped while a known one arrived before it; a copy that
    arrived earlier than all known ones is always emitted, in whatever batch it
    comes. A group forgets ids once its posts arrive more than twice the
    ``delay`` later, so state grows with the posts of that time, not with the
    stream. Post time plays no part: old posts that arrive late are kept.
    """
    if not posts.isStreaming:
        cols = [c for c in posts.columns if c != "id"]
        first = posts.groupBy("id").agg(F.min_by(F.struct(*cols), F.col(arrival_col)).alias("_r"))
        return first.select(*[F.col("id") if c == "id" else F.col(f"_r.{c}").alias(c) for c in posts.columns])

    def earliest(key, frames, state):
        found = pd.DataFrame()
        for frame in frames:
            found = pd.concat([found, frame]).sort_values(arrival_col, kind="stable").drop_duplicates("id")
        arrived = dict(zip(found["id"], found[arrival_col].astype("datetime64[us]").astype("int64")))
        known = dict(zip(*state.get)) if state.exists else {}
        new = {i: at for i, at in arrived.items() if i not in known or at < known[i]}
        known |= new
        oldest = max(known.values()) - keep
        recent = [(i, at) for i, at in known.items() if at >= oldest]
        state.update(([i for i, _ in recent], [at for _, at in recent]))
        yield found[[i in new for i in found["id"]]].drop(columns="_group")

    keep = int(2 * pd.Timedelta(delay).total_seconds() * 1_000_000)
    # Pandas would turn whole numbers into fractions where some are null, so they travel as text.
    whole = [f.name for f in posts.schema if isinstance(f.dataType, (T.IntegerType, T.LongType))]
    packed = posts.withColumns({c: F.col(c).cast("string") for c in whole})
    first = packed.withColumn("_group", F.pmod(F.xxhash64("id"), F.lit(groups))).groupBy("_group").applyInPandasWithState(
        earliest, packed.schema, "ids array<string>, arrivals array<bigint>", "append", GroupStateTimeout.NoTimeout)
    return first.select(*[F.col(f.name).cast(f.dataType) for f in posts.schema])


def read_line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw stream lines (``arrival_seq, arrived_at, value``) landing as Parquet files in ``folder``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int, by_day: bool = False) -> None:
    """Write a micro-batch's rows as its own partition(s), replacing them if the batch is replayed.

    With ``by_day`` the rows are also partitioned by the report day of their
    post time, ahead of the batch id, so later batches can look up earlier
    copies of a post in the partitions of its day only.
    """
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    cols = ["batch_id"]
    if by_day:
        out = clustered(out.withColumn("report_day", report_day(F.col("ts"))), ("report_day",))
        cols = ["report_day", "batch_id"]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def read_written(spark: SparkSession, path: str, columns: T.StructType, by_day: bool = False) -> DataFrame:
    """A batch-partitioned sink read by its declared columns, also while it holds no row."""
    parts = [T.StructField("report_day", T.DateType())] * by_day + [T.StructField("batch_id", T.LongType())]
    return spark.read.schema(T.StructType([*columns.fields, *parts])).parquet(path)


def read_batches(spark: SparkSession, path: str, columns: T.StructType | None = None) -> DataFrame | None:
    """All rows written by a batch-partitioned stream sink, without the partition columns; None before its first batch.

    A sink that may hold no row yet needs its ``columns`` declared.
    """
    if not path_exists(spark, path):
        return None
    rows = read_written(spark, path, columns) if columns else spark.read.parquet(path)
    return rows.drop("batch_id", "report_day")


def hourly_mentions(posts: DataFrame, roster: DataFrame) -> DataFrame:
    """Posts per UTC hour and (lower-cased) handle they name, in all and by sentiment; each post once per handle."""
    timed = posts.where("ts IS NOT NULL").withColumn("hour", F.date_trunc("hour", "ts"))
    rows = explode_known(timed, lower_all(F.col("mentions")), roster_keys(roster), "handle")
    classes = [F.count_if(F.col("sentiment") == c).alias(name) for c, name in SENTIMENT_CLASSES]
    return rows.groupBy("hour", "handle").agg(F.count("*").alias("posts"), *classes)


def hourly_totals(spark: SparkSession, path: str) -> DataFrame:
    """The hourly counts of all batches written so far, added up."""
    rows = read_written(spark, path, HOURLY_SCHEMA)
    return rows.groupBy("hour", "handle").agg(*[F.sum(c).alias(c) for c in ("posts", "pos", "neu", "neg")])


def start_mention_ingest(lines: DataFrame, roster: DataFrame, scorer: Scorer, mention_path: str,
                         quarantine_path: str, checkpoint: str,
                         trigger: dict | None = None, hourly_path: str | None = None) -> StreamingQuery:
    """Continuously append tracked live posts to the mention table, each id once.

    Per micro-batch: quarantine malformed lines, keep tracked posts, take the
    lowest arrival per id, drop ids already written by earlier batches, and
    write the rest as this batch's partition.

    The check against earlier batches reads only the stored partitions of the
    report days the batch's posts belong to (a post's copies share its post
    time, so an earlier copy can only be there), and never shuffles them: the
    batch's own ids (bounded by the trigger size, and size-checked) are
    broadcast and probed while those partitions' id column is scanned.

    With ``hourly_path`` each batch also writes its posts per hour and
    candidate there. A post counts in its own hour however late it arrives,
    and a replayed batch replaces its counts; ``hourly_totals`` adds them up.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Parsed once, read by the quarantine write and the post write.
        classified = classify_lines(deal(batch), MENTION_REQUIRED).persist()
        split = split_classified(classified, scorer)
        _write_batch_partition(split.quarantine, quarantine_path, batch_id)
        tracked = track_mentions(split.posts, roster)
        first = dedupe_posts(tracked, keep="first", seq_col="arrival_seq").select(
            *POST_COLUMNS, F.col("arrival_seq").alias("ingest_seq")).persist()
        try:
            out = first
            if path_exists(spark, mention_path):
                days = first.select(report_day(F.col("ts")).alias("d")).distinct()
                wanted = [r[0] for r in bounded_rows(days)]
                in_days = F.col("report_day").isin(*[d for d in wanted if d is not None]) if any(
                    d is not None for d in wanted) else F.lit(False)
                if None in wanted:
                    in_days = in_days | F.col("report_day").isNull()
                ids = broadcast_bounded(first.select("id"))
                seen = (read_written(spark, mention_path, first.schema, by_day=True).where(in_days & (F.col("batch_id") < batch_id))
                        .select("id").join(ids, "id", "left_semi"))
                out = first.join(seen, "id", "left_anti")
            if hourly_path:
                _write_batch_partition(hourly_mentions(out, roster), hourly_path, batch_id)
            _write_batch_partition(out, mention_path, batch_id, by_day=True)
        finally:
            first.unpersist()
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_post_ingest(lines: DataFrame, scorer: Scorer, post_path: str, quarantine_path: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Continuously append every live post (normalized, with ``arrival_seq``) and quarantine bad lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(deal(batch), POST_REQUIRED).persist()
        try:
            split = split_classified(classified, scorer)
            _write_batch_partition(split.quarantine, quarantine_path, batch_id)
            _write_batch_partition(split.posts, post_path, batch_id)
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_tracked_posts(lines: DataFrame, roster: DataFrame, scorer: Scorer, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Continuously append the live posts that mention a tracked handle, one row per line."""
    posts = split_lines(lines, scorer, ()).posts

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(track_mentions(batch, roster), path, batch_id)

    writer = posts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_stream_dedupe(posts: DataFrame, path: str, checkpoint: str, delay: str = "1 hour",
                        arrival_col: str = "arrived_at", trigger: dict | None = None) -> StreamingQuery:
    """Continuously write posts once per id within ``delay``, by ``first_arrivals``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, path, batch_id)

    writer = first_arrivals(posts, delay, arrival_col).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_table_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """A stored Parquet table (a file or a folder of files) read as a stream of its files."""
    schema = spark.read.parquet(table_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hpath = hadoop_fs(spark, table_path)
    if fs.getFileStatus(hpath).isFile():
        # A single-file table: watch its folder for that file name only.
        folder, name = table_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table_path)


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def run_mention_ingest(spark: SparkSession, inp, store, max_files_per_trigger: int | None = None, hourly: bool = False) -> None:
    """Consume the raw stream lines available now into ``live_mentions`` and ``quarantine`` (and ``hourly_mentions``)."""
    lines = read_table_stream(spark, inp.table_path("stream_messages"), max_files_per_trigger)
    _await(start_mention_ingest(lines, inp.roster, inp.scorer, store.path("live_mentions"),
                                store.path("quarantine"), store.path("_checkpoints/live_mentions"),
                                hourly_path=store.path("hourly_mentions") if hourly else None))


def run_post_ingest(spark: SparkSession, inp, store, max_files_per_trigger: int | None = None) -> None:
    """Consume the raw stream lines available now into ``live_posts`` and ``post_quarantine``."""
    lines = read_table_stream(spark, inp.table_path("stream_messages"), max_files_per_trigger)
    _await(start_post_ingest(lines, inp.scorer, store.path("live_posts"), store.path("post_quarantine"),
                             store.path("_checkpoints/live_posts")))


def run_tracked_posts(spark: SparkSession, inp, store, max_files_per_trigger: int | None = None) -> None:
    """Consume the raw stream lines available now, keeping posts that mention a tracked handle."""
    lines = read_table_stream(spark, inp.table_path("stream_messages"), max_files_per_trigger)
    _await(start_tracked_posts(lines, inp.roster, inp.scorer, store.path("tracked_posts"),
                               store.path("_checkpoints/tracked_posts")))


def arrival_ordered_posts(spark: SparkSession, inp, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live posts (arrival = ``arrived_at``) and archived fetches (arrival = ``fetched_at``) as one stream."""
    lines = read_table_stream(spark, inp.table_path("stream_messages"), max_files_per_trigger)
    live = split_lines(lines, inp.scorer, POST_REQUIRED, keep=("arrived_at",)).posts
    archive = read_table_stream(spark, inp.table_path("post_archive"), max_files_per_trigger)
    fetched = normalize_rest_posts(archive, inp.scorer, keep=("fetched_at",)).drop("ingest_seq")
    return live.unionByName(fetched.withColumnRenamed("fetched_at", "arrived_at"))


def run_stream_dedupe(spark: SparkSession, inp, store, delay: str = "1 hour",
                      max_files_per_trigger: int | None = None) -> None:
    """Deduplicate live and archived posts by id within ``delay`` of arrival into ``deduped_posts``."""
    posts = arrival_ordered_posts(spark, inp, max_files_per_trigger)
    _await(start_stream_dedupe(posts, store.path("deduped_posts"), store.path("_checkpoints/deduped_posts"),
                               delay))
