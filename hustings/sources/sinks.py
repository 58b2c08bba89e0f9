"""Writers: keyed appends, upserts into versioned tables and day-partitioned reports.

Parquet has no in-place merge, so an upsert writes the merged table as a new
version folder and never overwrites the path being read. A version becomes
visible only when Spark has committed it (its ``_SUCCESS`` marker exists), so
a job lost half-way leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.lookup import bounded_rows

VERSION_PREFIX = "version="


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    fs, hpath = hadoop_fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = status.getPath().toString() + "/_SUCCESS"
            if path_exists(spark, marker):
                found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None for an empty table."""
    versions = committed_versions(spark, root)
    return f"{root}/{VERSION_PREFIX}{versions[-1]:06d}" if versions else None


def read_versioned(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None


def clustered(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows rebalanced on the folder-partition columns ahead of a partitioned write.

    Rows of one partition value meet in the same task, so each task writes a
    file for few partition folders instead of every task writing a small file
    into every folder. Adaptive execution splits a value holding a large
    share of the rows over several tasks and merges small ones, with no
    extra pass over the input.
    """
    return df.hint("rebalance", *partition_by)


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its path.

    ``partition_by`` names columns to partition the version folder by (for
    example ``report_day``), so readers bounded on them skip other partitions.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    path = f"{root}/{VERSION_PREFIX}{(versions[-1] + 1 if versions else 1):06d}"
    # A new version folder is written whole; its commit marker makes it current.
    if partition_by:
        df = clustered(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def upsert_by_id(target: DataFrame | None, updates: DataFrame, key: str = "id") -> DataFrame:
    """Merge ``updates`` into ``target`` by ``key``.

    New keys are inserted (columns the update lacks are null); known keys take
    every column the update carries, nulls included, and keep the others. One
    full outer join on the key: both sides are shuffled once by key (or the
    smaller side is broadcast by adaptive execution), and neither side is
    computed twice. Presence flags, not null tests, decide which side a value
    comes from, so a null in the update overwrites.
    """
    if target is None:
        return updates
    ucols = set(updates.columns)
    t = target.alias("t")
    u = updates.withColumn("_in_u", F.lit(True)).alias("u")
    merged = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
    in_u = F.col("u._in_u").isNotNull()
    cols = [F.when(in_u, F.col(f"u.{key}")).otherwise(F.col(f"t.{key}")).alias(key)]
    for c in target.columns:
        if c == key:
            continue
        if c in ucols:
            cols.append(F.when(in_u, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    cols += [F.col(f"u.{c}").alias(c) for c in updates.columns if c not in target.columns]
    return merged.select(*cols)


def upsert_table(spark: SparkSession, root: str, updates: DataFrame, key: str = "id",
                 derived: dict[str, Column] | None = None) -> str:
    """Upsert ``updates`` into the versioned table at ``root``; returns the new version's path.

    ``derived`` maps partition columns to the expressions that compute them
    from the merged row (for example ``report_day`` from ``ts``); they are
    recomputed after the merge and the version is partitioned by them.
    """
    derived = derived or {}
    current = read_versioned(spark, root)
    if current is not None and derived:
        current = current.drop(*derived)
    merged = upsert_by_id(current, updates.drop(*derived) if derived else updates, key)
    for name, expr in derived.items():
        merged = merged.withColumn(name, expr)
    return write_version(merged, root, tuple(derived))


def append_new_rows(spark: SparkSession, path: str, rows: DataFrame, key: str | None) -> DataFrame:
    """Append to the table at ``path`` the rows whose key it lacks; returns the appended rows.

    Re-running with the same rows appends nothing the second time. The rows to
    append are checkpointed to the shared checkpoint folder first, so the
    returned frame does not depend on the table it was just appended to.
    """
    if key is not None and path_exists(spark, path):
        held = spark.read.parquet(path).select(key)
        rows = rows.join(held, key, "left_anti")
    rows = rows.checkpoint(eager=True)
    rows.write.mode("append").parquet(path)
    return rows


def report_sink(rows: DataFrame, path: str, day_col: str = "report_day", fmt: str = "parquet") -> None:
    """Store rows partitioned by day, replacing exactly the days present in ``rows``.

    ``fmt`` is ``parquet`` or ``json`` (one nested document per line, for
    consumers that read reports as documents).
    """
    (clustered(rows, (day_col,)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).format(fmt).save(path))


def merge_days(path: str, rows: DataFrame, key: str = "id", replace: bool = True, day_col: str = "report_day") -> list:
    """Merge ``rows`` by ``key`` into a table partitioned by day; returns the days that were written again.

    Only the days of ``rows`` are read and rewritten. Rows with a known key
    replace the stored ones, or are left out without ``replace``. A key must
    keep its day. Merging the same rows again changes nothing, so a run that
    was lost half-way is simply repeated.
    """
    spark = rows.sparkSession
    rows = rows.checkpoint()
    days = [r[0] for r in bounded_rows(rows.select(day_col).distinct())]
    if days and path_exists(spark, path):
        known = [d for d in days if d is not None]
        held = spark.read.schema(rows.schema).parquet(path).where(F.col(day_col).isin(known) | (F.lit(None in days) & F.col(day_col).isNull()))
        if replace:
            rows = upsert_by_id(held, rows, key).select(rows.columns)
        else:
            rows = held.unionByName(rows.join(held.select(key), key, "left_anti"))
        rows = rows.checkpoint()
    report_sink(rows, path, day_col)
    return days


def profile_snapshot(profiles: DataFrame, run_day: dt.date) -> DataFrame:
    """Profiles stamped with ``snapshot_day`` = the day before the run."""
    return profiles.withColumn("snapshot_day", F.date_sub(F.lit(run_day), 1))


def write_profile_history(profiles: DataFrame, path: str, run_day: dt.date) -> None:
    """Write the run's snapshot into the history, replacing that snapshot day if present."""
    report_sink(profile_snapshot(profiles, run_day), path, day_col="snapshot_day")
