"""The command line runs the report jobs over a folder of tables into a store folder."""

from __future__ import annotations

import datetime as dt

from hustings.__main__ import main


def test_reports_command_writes_both_reports(spark, small, tmp_path):
    store = tmp_path / "store"
    main(["reports", "--tables", small, "--store", str(store), "--first", "2019-05-16", "--last", "2019-05-18"])
    daily = spark.read.parquet(str(store / "daily_report"))
    cumulative = spark.read.parquet(str(store / "cumulative_report"))
    days = {dt.date(2019, 5, 16), dt.date(2019, 5, 17), dt.date(2019, 5, 18)}
    assert {r[0] for r in daily.select("report_day").distinct().collect()} == days
    assert {r[0] for r in cumulative.select("report_day").distinct().collect()} == days
    assert daily.count() == daily.select("report_day", "kind", "name").distinct().count()
