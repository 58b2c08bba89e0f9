"""Report periods: daily tumbling windows and cumulative (expanding) windows.

Daily periods are a ``report_day`` key. Cumulative periods never copy posts
into every later day; running totals are built from per-day increments over
a day spine instead (see ``plans.cumulative``). ``cumulative_window`` exists
for callers that need the explicit per-day membership.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.timefmt import report_day


def daily_window(posts: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``report_day``: day D covers ``[D-1 14:00, D 14:00)`` UTC; null time gives null."""
    return posts.withColumn("report_day", report_day(F.col(ts_col)))


def day_range(first: dt.date, last: dt.date) -> Column:
    """An array of every date from ``first`` to ``last`` inclusive."""
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))


def days_from(start: Column, last: dt.date) -> Column:
    """Dates from ``start`` to ``last`` inclusive; empty when ``start`` is after ``last``."""
    return F.when(start <= F.lit(last), F.sequence(start, F.lit(last), F.expr("INTERVAL 1 DAY"))) \
        .otherwise(F.array().cast("array<date>"))


def clamp_day(ts: Column, first: dt.date) -> Column:
    """The report day of ``ts``, moved up to ``first`` when earlier (earlier rows count from the first day)."""
    return F.greatest(report_day(ts), F.lit(first))


def cumulative_window(posts: DataFrame, origin: dt.datetime, first: dt.date, last: dt.date,
                      ts_col: str = "ts") -> DataFrame:
    """For each day D in ``[first, last]``, every post with ``origin <= ts < D 14:00``.

    A post is listed on its own day (or the first day) and every later day
    up to ``last``; days without new posts still list all earlier posts.
    """
    eligible = posts.where((F.col(ts_col) >= F.lit(origin)) & (report_day(F.col(ts_col)) <= F.lit(last)))
    return eligible.withColumn("report_day", F.explode(days_from(clamp_day(F.col(ts_col), first), last)))
