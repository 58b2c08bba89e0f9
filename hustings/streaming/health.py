"""What the live stream delivered, day by day: a table to watch for outages, floods and late posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.timefmt import parse_post_time, report_day
from hustings.streaming.ingest import POST_REQUIRED, classify_lines


def stream_health(lines: DataFrame) -> DataFrame:
    """Counts of raw stream lines per report day of arrival.

    ``repeats`` are posts whose id had arrived before, on whatever day;
    ``late`` ones arrived after the report day of their own time had ended, so
    that day's report went out without them.
    """
    is_post = F.col("kind") == "post"
    day = report_day(F.col("arrived_at"))
    arrivals = classify_lines(lines, POST_REQUIRED).select(
        day.alias("report_day"), "kind", F.when(is_post, F.col("post.id_str")).alias("id"), "arrival_seq",
        (is_post & (day > report_day(parse_post_time(F.col("post.created_at"))))).alias("late"))
    # At most one row per id and day is left, however often a post was sent.
    daily = arrivals.groupBy("id", "kind", "report_day").agg(
        F.count("*").alias("lines"), F.count_if("late").alias("late"), F.min("arrival_seq").alias("seq"))
    first = F.min(F.struct("seq", "report_day")).over(Window.partitionBy("id"))
    marked = daily.withColumn("new", is_post & (first["report_day"] == F.col("report_day")))

    def of_kind(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("lines")).otherwise(0))

    return marked.groupBy("report_day").agg(
        F.sum("lines").alias("lines"), of_kind("post").alias("posts"), of_kind("control").alias("control_messages"),
        of_kind("malformed").alias("malformed"), (of_kind("post") - F.count_if("new")).alias("repeats"), F.sum("late").alias("late"))
