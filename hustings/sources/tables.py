"""Readers for the stored tables and the candidate roster."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.functions.text import trim_space
from hustings.functions.timefmt import report_day
from hustings.schemas import ARCHIVE_POST

# Placeholder the roster uses for a candidate without an account.
NO_HANDLE = "NF"

ROSTER_COLUMNS = {
    "screen_name": "handle",
    "name": "name",
    "state": "home_region",
    "electorate": "electorate",
    "party": "party",
}


# Tables that grow with the post volume; their rows carry the per-row parsing and scoring work.
GROWING_TABLES = ("post_archive", "stream_messages", "account_snapshots")
# Spread tables get this many partitions for each piece (128 MB of a stored file at most) that the scan plans.
PARTS_PER_PIECE = 4


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<base_dir>/<name>.parquet``; growing tables are spread over the cluster."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in GROWING_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows evenly over at least as many partitions as the cluster runs tasks at once.

    A scan cuts large files into pieces, but a row group is read by one task
    and leaves the other pieces of its file empty. A table of few files may
    thus be scanned by as many tasks, and every per-row expression after the
    scan (JSON parsing, text cleaning, sentiment) would run in those. Such a
    table is redistributed. A table of at least as many files as tasks, or rows
    from elsewhere in as many partitions, are left as they are and pay no extra
    shuffle.
    """
    pieces = len(df.inputFiles()) or df.rdd.getNumPartitions()
    return df if pieces >= df.sparkSession.sparkContext.defaultParallelism else deal(df)


def deal(df: DataFrame) -> DataFrame:
    """Rows dealt round-robin over all tasks, into more partitions the larger the scan is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, PARTS_PER_PIECE * df.rdd.getNumPartitions()))


def table_scan(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Every row of a stored table, with its stored schema, nulls and repeats."""
    return read_table(spark, base_dir, name)


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "json") -> DataFrame:
    """A stored table in ``fmt`` (JSON lines or Parquet) read with a declared schema, nothing inferred.

    Rows that do not parse keep nulls in the fields they could not fill.
    """
    return spark.read.schema(schema).format(fmt).load(path)


def read_archive_json(spark: SparkSession, path: str) -> DataFrame:
    """A post archive stored as JSON lines (one fetched post per line), in the archive schema."""
    return read_declared(spark, path, ARCHIVE_POST, "json")


def roster_scan(roster: DataFrame) -> DataFrame:
    """The candidate list: five trimmed columns, complete rows with a real handle, no exact repeats."""
    cols = [trim_space(F.col(src)).alias(dst) for src, dst in ROSTER_COLUMNS.items()]
    trimmed = roster.select(*cols)
    complete = F.lit(True)
    for dst in ROSTER_COLUMNS.values():
        complete = complete & F.col(dst).isNotNull() & (F.col(dst) != "")
    return (trimmed.where(complete & (F.col("handle") != NO_HANDLE))
            .select("handle", "name", "home_region", "electorate", "party")
            .distinct())


def roster_by_handle(roster: DataFrame) -> DataFrame:
    """One roster row per lower-cased handle, for case-insensitive lookups.

    A handle listed more than once (in different case or with different
    details) keeps its smallest row, so joins never multiply rows.
    """
    fields = ["handle", "name", "home_region", "electorate", "party"]
    return (roster.groupBy(F.lower("handle").alias("handle_key"))
            .agg(F.min(F.struct(*fields)).alias("r"))
            .select("handle_key", *[F.col(f"r.{f}").alias(f) for f in fields]))


def time_range_scan(posts: DataFrame, start: dt.datetime, end: dt.datetime,
                    ts_col: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < end``; null times are excluded.

    When the table is partitioned by ``report_day`` the matching day bound is
    added as well, so whole partitions are pruned at planning time.
    """
    cond = (F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end))
    if "report_day" in posts.columns:
        first = report_day(F.lit(start))
        last = report_day(F.lit(end))
        cond = cond & (F.col("report_day") >= first) & (F.col("report_day") <= last)
    return posts.where(cond)


def latest_per_key(df: DataFrame, key: str, order_col: str, keep: str = "last") -> DataFrame:
    """One row per ``key``: the row with the greatest (``keep='last'``) or least ``order_col``.

    Written as a grouped ``max_by``/``min_by`` so each task pre-aggregates its
    rows before the shuffle and no sort of the whole table is needed.
    """
    others = [c for c in df.columns if c != key]
    pick = F.max_by if keep == "last" else F.min_by
    picked = df.groupBy(key).agg(pick(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])
