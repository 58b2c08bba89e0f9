"""Stored-table jobs: upserts, keyed appends, day-partitioned sinks, streaming ingest and the nightly run."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from hustings.plans import jobs
from hustings.plans.inputs import Inputs
from hustings.schemas import POST_COLUMNS
from hustings.sources import sinks
from hustings.streaming import ingest

POST_SEQ = [*POST_COLUMNS, "ingest_seq"]


def _sorted(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_upsert_overwrites_supplied_columns_and_is_idempotent(spark, tmp_path):
    # Made-up rows for the test.
    target = spark.createDataFrame([("1", "a", 10), ("2", "b", 20)], "id string, name string, likes int")
    update = spark.createDataFrame([("2", None), ("3", 30)], "id string, likes int")
    merged = sinks.upsert_by_id(target, update)
    assert _sorted(merged, ["id", "name", "likes"]) == [("1", "a", 10), ("2", "b", None), ("3", None, 30)]
    root = str(tmp_path / "t")
    sinks.write_version(target, root)
    sinks.upsert_table(spark, root, update)
    first = _sorted(sinks.read_versioned(spark, root), ["id", "name", "likes"])
    sinks.upsert_table(spark, root, update)
    assert _sorted(sinks.read_versioned(spark, root), ["id", "name", "likes"]) == first
    assert sinks.committed_versions(spark, root) == [1, 2, 3]


def test_append_new_rows_skips_held_keys(spark, tmp_path):
    # Made-up cache rows for the test.
    path = str(tmp_path / "cache")
    schema = "location string, lat double"
    spark.createDataFrame([("x", 1.0), (None, 2.0)], schema).write.parquet(path)
    rows = spark.createDataFrame([("x", 9.0), ("y", 3.0), ("y", 4.0), (None, 5.0)], schema)
    sinks.append_new_rows(spark, path, rows, "location")
    sinks.append_new_rows(spark, path, rows, "location")
    got = _sorted(spark.read.parquet(path))
    assert got == sorted([("x", 1.0), (None, 2.0), ("y", 3.0), ("y", 4.0), (None, 5.0), (None, 5.0)], key=repr)


def test_report_sink_replaces_only_written_days(spark, tmp_path):
    path = str(tmp_path / "report")
    d1, d2 = dt.date(2019, 5, 1), dt.date(2019, 5, 2)
    schema = "report_day date, kind string, name string, n long"
    sinks.report_sink(spark.createDataFrame([(d1, "candidate", "a", 1), (d2, "candidate", "a", 2)], schema), path)
    sinks.report_sink(spark.createDataFrame([(d2, "candidate", "a", 5), (d2, "party", "p", 6)], schema), path)
    sinks.report_sink(spark.createDataFrame([(d2, "candidate", "a", 5), (d2, "party", "p", 6)], schema), path)
    got = _sorted(spark.read.parquet(path), ["report_day", "kind", "name", "n"])
    assert got == sorted([(d1, "candidate", "a", 1), (d2, "candidate", "a", 5), (d2, "party", "p", 6)], key=repr)


@pytest.fixture()
def split_stream_dir(spark, small, tmp_path):
    """A copy of the small tables whose stream table is a folder of four files, in arrival order."""
    base = tmp_path / "tables"
    base.mkdir()
    for name in os.listdir(small):
        if name != "stream_messages.parquet":
            os.symlink(f"{small}/{name}", base / name)
    lines = spark.read.parquet(f"{small}/stream_messages.parquet")
    bounds = [r[0] for r in lines.selectExpr("percentile_disc(array(0.25, 0.5, 0.75)) within group (order by arrival_seq)").collect()][0]
    edges = [-1, *bounds, 1 << 62]
    staging = tmp_path / "staging"
    for i in range(4):
        part = lines.where((F.col("arrival_seq") > edges[i]) & (F.col("arrival_seq") <= edges[i + 1]))
        part.coalesce(1).write.parquet(str(staging / f"p{i}"))
    return base, staging


def _land(staging, base, i):
    target = base / "stream_messages.parquet"
    target.mkdir(exist_ok=True)
    src = next(p for p in (staging / f"p{i}").iterdir() if p.name.endswith(".parquet"))
    shutil.copy(src, target / f"part-{i}.parquet")


def test_mention_stream_equals_batch_across_restarts(spark, small, split_stream_dir, tmp_path):
    base, staging = split_stream_dir
    store = jobs.Store(str(tmp_path / "store"))
    inp = Inputs(spark, str(base))
    _land(staging, base, 0)
    _land(staging, base, 1)
    ingest.run_mention_ingest(spark, inp, store, max_files_per_trigger=1)
    _land(staging, base, 2)
    _land(staging, base, 3)
    ingest.run_mention_ingest(spark, inp, store, max_files_per_trigger=1)
    # Lose the record of the last batch's commit: the restarted stream replays it.
    commits = tmp_path / "store" / "_checkpoints" / "live_mentions" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    ingest.run_mention_ingest(spark, inp, store, max_files_per_trigger=1)
    streamed = jobs.live_mentions(spark, store).select(*POST_SEQ)
    whole = Inputs(spark, small)
    batch = ingest.mention_stream_batch(whole.table("stream_messages"), whole.roster, whole.scorer)
    assert streamed.count() == streamed.select("id").distinct().count()
    assert _sorted(streamed) == _sorted(batch.posts.select(*POST_SEQ))
    quarantined = spark.read.parquet(store.path("quarantine")).select("arrival_seq", "value")
    assert _sorted(quarantined) == _sorted(batch.quarantine)


def test_nightly_run_is_idempotent(spark, small, tmp_path):
    store = jobs.Store(str(tmp_path / "store"))
    inp = Inputs(spark, small)
    day = dt.date(2019, 5, 18)
    ingest.run_mention_ingest(spark, inp, store)
    first = _sorted(jobs.nightly_analysis(inp, store, day))
    tables = {name: _sorted(store.read(spark, name)) for name in ("profiles", "candidate_posts", "mentions",
                                                                    "hashtag_posts", "located_mentions")}
    cache = _sorted(spark.read.parquet(store.path("location_cache")))
    cumulative = _sorted(spark.read.parquet(store.path("cumulative_report")))
    ingest.run_mention_ingest(spark, inp, store)
    again = _sorted(jobs.nightly_analysis(Inputs(spark, small), store, day))
    assert again == first
    for name, rows in tables.items():
        assert _sorted(store.read(spark, name)) == rows, name
    assert _sorted(spark.read.parquet(store.path("location_cache"))) == cache
    assert _sorted(spark.read.parquet(store.path("cumulative_report"))) == cumulative
    report = spark.read.parquet(store.path("daily_report"))
    assert report.select("report_day").distinct().count() == 1
    assert report.count() == report.select("kind", "name").distinct().count()
    history = spark.read.parquet(store.path("profile_history"))
    assert history.count() == history.select("id").distinct().count()
    assert {r[0] for r in history.select("snapshot_day").distinct().collect()} == {day - dt.timedelta(days=1)}


def test_json_archive_and_json_reports_round_trip(spark, small, tmp_path):
    from hustings.sources.tables import read_archive_json

    archive = spark.read.parquet(f"{small}/post_archive.parquet")
    path = str(tmp_path / "archive_json")
    archive.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = read_archive_json(spark, path)
    assert _sorted(back.select(*archive.columns)) == _sorted(archive)
    report = str(tmp_path / "report_json")
    d1 = dt.date(2019, 5, 1)
    rows = spark.createDataFrame([(d1, "candidate", "a", [("x", 1)])],
                                 "report_day date, kind string, name string, word_cloud array<struct<text:string,value:bigint>>")
    sinks.report_sink(rows, report, fmt="json")
    sinks.report_sink(rows, report, fmt="json")
    stored = spark.read.schema(rows.schema).json(report)
    assert _sorted(stored.select(*rows.columns)) == _sorted(rows)


def test_post_ingest_quarantines_bad_lines_and_keeps_every_post(spark, small, tmp_path):
    store = jobs.Store(str(tmp_path / "store"))
    inp = Inputs(spark, small)
    ingest.run_post_ingest(spark, inp, store)
    posts = ingest.read_batches(spark, store.path("live_posts"))
    bad = ingest.read_batches(spark, store.path("post_quarantine"))
    lines = inp.table("stream_messages")
    keys = F.json_object_keys("value")
    objects = lines.where(keys.isNotNull() & ~F.array_contains(keys, "limit"))
    parsed = F.from_json("value", "id_str string, created_at string, user struct<screen_name:string>")
    complete = objects.where(parsed["id_str"].isNotNull() & parsed["created_at"].isNotNull() & parsed["user"].isNotNull())
    assert posts.count() == complete.count() == posts.select("arrival_seq").distinct().count()
    unparsed = lines.where(keys.isNull()).count()
    assert bad.count() == unparsed + objects.count() - complete.count()
    assert bad.join(posts, "arrival_seq").count() == 0


def test_stream_dedupe_emits_each_first_arrival(spark, small, tmp_path):
    store = jobs.Store(str(tmp_path / "store"))
    inp = Inputs(spark, small)
    ingest.run_stream_dedupe(spark, inp, store)
    out = ingest.read_batches(spark, store.path("deduped_posts"))
    live = ingest.split_lines(inp.table("stream_messages"), inp.scorer, ingest.POST_REQUIRED,
                              keep=("arrived_at",)).posts
    from hustings.operators.normalize import normalize_rest_posts
    archived = normalize_rest_posts(inp.table("post_archive"), inp.scorer, keep=("fetched_at",)).drop("ingest_seq")
    everything = live.unionByName(archived.withColumnRenamed("fetched_at", "arrived_at"))
    firsts = everything.groupBy("id").agg(F.min("arrived_at").alias("arrived_at"))
    assert {r.id for r in out.select("id").collect()} == {r.id for r in firsts.select("id").collect()}
    emitted = {(r.id, r.arrived_at) for r in out.select("id", "arrived_at").collect()}
    assert all((r.id, r.arrived_at) in emitted for r in firsts.collect())
    # Within one hour of the first arrival no second copy is written.
    joined = out.alias("o").join(firsts.alias("f"), "id").where(
        (F.col("o.arrived_at") > F.col("f.arrived_at"))
        & (F.col("o.arrived_at") <= F.col("f.arrived_at") + F.expr("INTERVAL 1 HOUR")))
    assert joined.count() == 0


def test_backfill_takes_latest_fetch_keeps_stream_only_rows_and_repeats_nothing(spark, small, tmp_path):
    store = jobs.Store(str(tmp_path / "store"))
    inp = Inputs(spark, small)
    ingest.run_mention_ingest(spark, inp, store)
    first = _sorted(jobs.rest_mention_backfill(inp, store).select(*POST_SEQ))
    again = _sorted(jobs.rest_mention_backfill(Inputs(spark, small), store).select(*POST_SEQ))
    assert again == first
    table = {r[0]: r for r in first}
    assert len(table) == len(first)
    live = {r.id: tuple(r) for r in jobs.live_mentions(spark, store).select(*POST_SEQ).collect()}
    archive = inp.table("post_archive")
    archived_ids = {r[0] for r in archive.select("id_str").distinct().collect()}
    latest = {r.id_str: r.seq for r in archive.groupBy("id_str").agg(F.max("ingest_seq").alias("seq")).collect()}
    for post_id, row in table.items():
        if post_id in live and post_id not in archived_ids:
            assert row == live[post_id]
    for post_id, row in table.items():
        if post_id in archived_ids and post_id not in live:
            assert row[-1] == latest[post_id]


def test_spread_only_redistributes_coarse_tables(spark):
    from hustings.sources.tables import spread

    slots = spark.sparkContext.defaultParallelism
    coarse = spark.range(1000).coalesce(1)
    fine = spark.range(0, 1000, 1, slots * 2)
    assert spread(coarse).rdd.getNumPartitions() == slots
    assert spread(fine).rdd.getNumPartitions() == slots * 2
    assert sorted(r[0] for r in spread(coarse).collect()) == list(range(1000))
