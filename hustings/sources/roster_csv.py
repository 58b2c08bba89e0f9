"""The candidate list as people keep it: a CSV file exported from a spreadsheet.

``import_roster`` stores the usable candidates and, apart from them, every
other row with the reason it was set aside, so the list's keepers can mend it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import trim_space
from hustings.sources.sinks import write_version
from hustings.sources.tables import NO_HANDLE, ROSTER_COLUMNS

CANDIDATE_COLUMNS = ["name", "home_region", "electorate", "party", "handle"]


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a CSV file (or a folder of them) with a header line; every column is text.

    Quoted values may hold commas, doubled quotes and line breaks. Rows that
    are too short have nulls at their end.
    """
    return (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
            .csv(path))


def roster_status(roster: DataFrame) -> DataFrame:
    """One row per roster row: its trimmed values and ``status``.

    ``missing`` when a value is absent, ``placeholder`` for a candidate without
    an account, ``repeat`` for all but one of several equal rows, else
    ``accepted``. Equal rows are counted first and listed again afterwards, so
    any number of copies costs one row in the shuffle.
    """
    values = roster.select(*[F.nullif(trim_space(F.col(source)), F.lit("")).alias(name) for source, name in ROSTER_COLUMNS.items()])
    copies = (values.groupBy(*CANDIDATE_COLUMNS).agg(F.count("*").alias("rows"))
              .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("rows")))))
    status = (F.when(reduce(or_, [F.col(c).isNull() for c in CANDIDATE_COLUMNS]), "missing")
              .when(F.col("handle") == NO_HANDLE, "placeholder")
              .when(F.col("copy") > 1, "repeat")
              .otherwise("accepted"))
    return copies.select(*CANDIDATE_COLUMNS, status.alias("status"))


def import_roster(spark: SparkSession, csv_path: str, store: str) -> DataFrame:
    """Load a candidate list into ``store``; returns all its rows as stored.

    Accepted rows become the next version of the table ``candidates``, all
    others that of ``candidates_set_aside``.
    """
    rows = roster_status(read_roster_csv(spark, csv_path)).checkpoint()
    accepted = F.col("status") == "accepted"
    stored = [write_version(rows.where(chosen), f"{store.rstrip('/')}/{name}")
              for name, chosen in (("candidates", accepted), ("candidates_set_aside", ~accepted))]
    return spark.read.schema(rows.schema).parquet(*stored)
