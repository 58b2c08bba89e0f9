"""Recompute stored report days after late rows arrive.

Mentions and posts can reach the tables days after they were posted. A
report day is affected when a row added since the report was written falls
in it; only those daily partitions are rewritten, and the cumulative report
is rewritten from the earliest affected day on, because every later prefix
contains the late rows too. Unaffected partitions are left as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.lookup import bounded_rows
from hustings.functions.timefmt import report_day
from hustings.plans import jobs, reports
from hustings.plans.inputs import CANDIDATE_ORIGIN, MENTION_ORIGIN, REPORT_FIRST_DAY, REPORT_LAST_DAY, Inputs
from hustings.sources import sinks


def _row_days(added: DataFrame, last: dt.date) -> list[dt.date]:
    """Report days up to ``last`` that hold an added row; rows from before any report counts them are ignored."""
    day = report_day(F.col("ts"))
    days = added.where((F.col("ts") >= F.lit(MENTION_ORIGIN)) & (day <= F.lit(last))).select(day.alias("d")).distinct()
    return sorted(r[0] for r in bounded_rows(days, max_rows=(last - MENTION_ORIGIN.date()).days + 1))


def affected_days(added: DataFrame, first: dt.date, last: dt.date) -> list[dt.date]:
    """Report days in ``[first, last]`` from which on some report changes.

    Rows from before the first day, but after the origin of the cumulative
    reports, count for it.
    """
    return sorted({max(day, first) for day in _row_days(added, last)})


def write_reports(inp: Inputs, store: jobs.Store, first: dt.date, last: dt.date,
                  days: list[dt.date] | None = None, since: dt.date | None = None) -> None:
    """Write daily rows for ``days`` (all of ``[first, last]`` when None) and cumulative rows from ``since`` on."""
    rin = inp.report_inputs()
    if days is None:
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    if days:
        lo, hi = days[0], days[-1]
        tagged = reports.daily_hashtag_posts(inp.tagged_archive_posts, rin.candidate_posts, lo, hi, columns=["hashtags"])
        daily = reports.daily_report(rin, lo, hi, tagged).where(F.col("report_day").isin(days))
        sinks.report_sink(daily, store.path("daily_report"))
    cumulative = reports.cumulative_report(rin, since or first, last, CANDIDATE_ORIGIN, MENTION_ORIGIN)
    sinks.report_sink(cumulative, store.path("cumulative_report"))


def rerun_report_days(inp: Inputs, store: jobs.Store, added: DataFrame,
                      first: dt.date = REPORT_FIRST_DAY, last: dt.date = REPORT_LAST_DAY) -> list[dt.date]:
    """Rewrite the stored report days that hold ``added`` rows (column ``ts``); returns those days.

    The cumulative days from the earliest affected one to ``last`` are
    recomputed as well, starting each prefix at its origin, so the result
    equals a full recomputation while untouched days are not rewritten.
    """
    days = _row_days(added, last)
    daily = [day for day in days if day >= first]
    if days:
        write_reports(inp, store, first, last, daily, max(days[0], first))
    return daily


def stored_daily_report(inp: Inputs, store: jobs.Store) -> DataFrame:
    return inp.spark.read.parquet(store.path("daily_report"))


def stored_cumulative_report(inp: Inputs, store: jobs.Store) -> DataFrame:
    return inp.spark.read.parquet(store.path("cumulative_report"))
