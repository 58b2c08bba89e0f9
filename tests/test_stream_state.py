"""Streams whose result must not depend on how the lines fall into batches."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from hustings.plans import jobs
from hustings.plans.inputs import Inputs
from hustings.streaming import ingest

NOON = dt.datetime(2019, 5, 1, 12)
POSTS = "id string, arrived_at timestamp, text string, likes bigint, tags array<string>"


def _at(minutes: int) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def test_first_arrivals_over_batches_out_of_order_and_a_restart(spark, tmp_path):
    """Made-up posts; the second batch arrived before the first, and a copy follows after a restart."""
    big = 2 ** 60 + 1
    batches = [
        [("a", _at(30), "later copy", None, None), ("b", _at(31), "first b", big, ["x"]), ("b", _at(40), "again", 1, [])],
        [("a", _at(5), "first a", 3, ["y"]), ("c", _at(6), "first c", None, None)],
        [("a", _at(45), "third a", 3, []), ("b", _at(59), "third b", 2, []), ("c", _at(20), "second c", 0, []), ("d", _at(50), "first d", 1, None)],
    ]
    folder, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    for rows in batches:
        spark.createDataFrame(rows, POSTS).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(POSTS).parquet(folder)
        ingest.start_stream_dedupe(stream, out, checkpoint).awaitTermination()
    found = {(r.id, r.text, r.likes, r.tags and tuple(r.tags)) for r in ingest.read_batches(spark, out).collect()}
    assert found == {("a", "later copy", None, None), ("a", "first a", 3, ("y",)), ("b", "first b", big, ("x",)),
                     ("c", "first c", None, None), ("d", "first d", 1, None)}


def test_hourly_counts_do_not_depend_on_batches(spark, small, tmp_path):
    base = tmp_path / "tables"
    shutil.copytree(small, base, ignore=shutil.ignore_patterns("stream_messages.parquet"))
    base.chmod(0o755)  # The copied folder may be read-only.
    (base / "stream_messages.parquet").mkdir()
    lines = spark.read.parquet(f"{small}/stream_messages.parquet")
    parts = [lines.where(F.pmod(F.xxhash64("arrival_seq"), F.lit(3)) == i) for i in range(3)]
    store = jobs.Store(str(tmp_path / "store"))
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(base / "stream_messages.parquet"))
        ingest.run_mention_ingest(spark, Inputs(spark, str(base)), store, hourly=True)
    commits = tmp_path / "store" / "_checkpoints" / "live_mentions" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    ingest.run_mention_ingest(spark, Inputs(spark, str(base)), store, hourly=True)

    whole = Inputs(spark, small)
    expected = {}
    handles = {r.handle.lower() for r in whole.roster.collect()}
    for post in whole.stream_mentions.collect():
        for handle in {m.lower() for m in post.mentions} & handles if post.ts else ():
            counts = expected.setdefault((post.ts.replace(minute=0, second=0, microsecond=0), handle), [0, 0, 0, 0])
            counts[0] += 1
            counts[{1: 1, 0: 2, -1: 3}[post.sentiment]] += 1
    found = {(r.hour, r.handle): [r.posts, r.pos, r.neu, r.neg] for r in ingest.hourly_totals(spark, store.path("hourly_mentions")).collect()}
    assert found == expected and len(found) > 20


def test_a_stream_without_posts_leaves_an_empty_mention_table(spark, small, tmp_path):
    base = tmp_path / "tables"
    shutil.copytree(small, base, ignore=shutil.ignore_patterns("stream_messages.parquet"))
    base.chmod(0o755)  # The copied folder may be read-only.
    spark.read.parquet(f"{small}/stream_messages.parquet").limit(0).coalesce(1).write.parquet(str(base / "stream_messages.parquet"))
    store = jobs.Store(str(tmp_path / "store"))
    inp = Inputs(spark, str(base))
    ingest.run_mention_ingest(spark, inp, store, hourly=True)
    live = jobs.live_mentions(spark, store)
    assert live is None or live.count() == 0
    assert jobs.rest_mention_backfill(inp, store).count() > 0


def test_only_malformed_lines_keep_their_text(spark):
    # Lines made up for the test: a post, a control message and a broken line.
    values = ['{"id_str": "1"}', '{"limit": {"track": 1}}', '{"id_str": ']
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "arrival_seq long, value string")
    rows = ingest.classify_lines(lines, ("id_str",)).orderBy("arrival_seq").collect()
    assert [(r.kind, r.value) for r in rows] == [("post", None), ("control", None), ("malformed", values[2])]
