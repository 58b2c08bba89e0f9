"""Physical plans: no Python evaluation anywhere, day bounds reach partitioned scans, lookups are hash sets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hustings.functions.timefmt import day_bounds, report_day
from hustings.plans import catalog
from hustings.sources.tables import time_range_scan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sentiment_label", "substring_mention_edges", "candidate_scorecard",
                                  "cumulative_author_stance", "point_in_region"])
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(catalog, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_time_range_scan_prunes_day_partitions(spark, small, tmp_path):
    posts = catalog.normalize_rest_posts(spark, small).withColumn("report_day", report_day(F.col("ts")))
    path = str(tmp_path / "posts")
    posts.write.partitionBy("report_day").parquet(path)
    start, end = day_bounds(dt.date(2019, 5, 18))
    scan = time_range_scan(spark.read.parquet(path), start, end)
    plan = _plan(scan)
    assert "PartitionFilters: [isnotnull(report_day" in plan
    assert "report_day#" in plan and "2019-05-18" in plan
    assert scan.count() == posts.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))).count()


def test_handle_lookups_are_hash_sets(spark, small):
    plan = catalog.search_mentions(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan.upper()
