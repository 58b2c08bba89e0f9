"""Runs over part of the days, and late rows from before the first report day."""

import datetime as dt

from hustings.plans import jobs
from hustings.plans.inputs import Inputs
from hustings.plans.rerun import affected_days


def test_one_day_run_leaves_other_days(spark, small, tmp_path):
    inp, store = Inputs(spark, small), jobs.Store(str(tmp_path / "store"))
    mentions = inp.mention_table
    full = {tuple(r) for r in jobs.geo_enrich(inp, store, mentions).select("id", "region", "report_day").collect()}
    day = dt.date(2019, 5, 18)
    again = {tuple(r) for r in jobs.geo_enrich(inp, store, mentions, day, day).select("id", "region", "report_day").collect()}
    assert len(full) > 100 and again == full


def test_rows_before_the_first_day_affect_it(spark):
    added = spark.createDataFrame([(dt.datetime(2019, 4, 13, 5),), (dt.datetime(2019, 4, 20, 5),), (None,)], "ts timestamp")
    assert affected_days(added, dt.date(2019, 4, 14), dt.date(2019, 5, 25)) == [dt.date(2019, 4, 14), dt.date(2019, 4, 20)]


def test_new_locations_are_listed_without_texts(spark, small, tmp_path, monkeypatch):
    """A repeated post counts by its first row, and a missing location is never looked up."""
    rows = [(1, "Sydney", 1), (1, "Nowhere in particular", 2), (2, None, 3), (3, "Nowhere at all", 4)]
    mentions = spark.createDataFrame(rows, "id long, location string, ingest_seq long").selectExpr("*", "timestamp'2019-05-01' AS ts", "'text' AS text")
    inp, store = Inputs(spark, small), jobs.Store(str(tmp_path / "store"))
    asked, known = [], jobs.geo.new_locations
    monkeypatch.setattr(jobs.geo, "new_locations", lambda posts, cache: asked.append(posts.columns) or known(posts, cache))
    located = jobs.geo_enrich(inp, store, mentions)
    assert asked == [["id", "location", "ingest_seq"]]
    assert {(r.id, r.location) for r in located.collect()} == {(1, "Sydney"), (2, None), (3, "Nowhere at all")}
    cached = spark.read.parquet(jobs.seed_location_cache(inp, store))
    assert [r.location for r in cached.where("location LIKE 'Nowhere%'").collect()] == ["Nowhere at all"]
