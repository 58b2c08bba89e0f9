"""Post time parsing and report-day arithmetic.

A report day D covers ``[D-1 14:00, D 14:00)`` UTC and is named after its end
date: the date of ``ts + 10 hours``. The offset is a fixed parameter (no
daylight saving), as the reporting schedule runs at a fixed UTC hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour (UTC) at which a report day ends.
DAY_END_HOUR_UTC = 14

# Time pattern of the service's post times after the weekday is removed,
# e.g. "May 17 14:00:00 +0000 2019".
POST_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def parse_post_time(text: Column) -> Column:
    """Parse ``Fri May 17 14:00:00 +0000 2019`` to an instant; bad or null text gives null.

    The weekday is dropped unchecked (the parser rejects weekday patterns).
    """
    rest = F.regexp_extract(text, r"^\s*\S+\s+(.*)$", 1)
    return F.try_to_timestamp(rest, F.lit(POST_TIME_PATTERN))


def report_day(ts: Column, end_hour: int = DAY_END_HOUR_UTC) -> Column:
    """The report day a UTC instant belongs to; null stays null."""
    return F.to_date(ts + F.expr(f"INTERVAL {24 - end_hour} HOURS"))


def day_end(day: Column, end_hour: int = DAY_END_HOUR_UTC) -> Column:
    """The exclusive end instant of a report day: ``day`` at ``end_hour`` UTC."""
    return F.to_timestamp(day) + F.expr(f"INTERVAL {end_hour} HOURS")


def day_start(day: Column, end_hour: int = DAY_END_HOUR_UTC) -> Column:
    """The inclusive start instant of a report day: the previous day at ``end_hour`` UTC."""
    return day_end(F.date_sub(day, 1), end_hour)


def report_day_label(day: Column) -> Column:
    """``May-18-2019`` for 2019-05-18."""
    return F.date_format(day, "MMM-dd-yyyy")


def day_bounds(day: dt.date, end_hour: int = DAY_END_HOUR_UTC) -> tuple[dt.datetime, dt.datetime]:
    """The ``[start, end)`` UTC instants of a report day, as Python values."""
    end = dt.datetime.combine(day, dt.time(end_hour))
    return end - dt.timedelta(days=1), end
