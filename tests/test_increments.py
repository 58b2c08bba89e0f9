"""A second night reads and writes only what is new, and ends where a full run does."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from hustings.plans import increments, jobs
from hustings.plans.inputs import Inputs
from hustings.streaming import ingest

FIRST, RUN_DAY = dt.date(2019, 5, 14), dt.date(2019, 5, 18)


def _rows(df):
    return sorted(map(repr, (r.asDict(recursive=True) for r in df.select(sorted(df.columns)).collect())))


def _files(folder: str) -> dict[str, set[str]]:
    return {d.name: {p.name for p in d.glob("*.parquet")} for d in Path(folder).glob("report_day=*")}


def test_second_night_equals_a_full_run(spark, small, tmp_path):
    store, whole = jobs.Store(str(tmp_path / "store")), Inputs(spark, small)
    archive = whole.table("post_archive")
    # The last few fetches of posts from 16 May on come in the second night.
    seq = archive.where(F.col("created_at").contains("May 17")).agg(F.percentile_approx("ingest_seq", 0.9)).first()[0]
    late = (F.col("ingest_seq") > seq) & F.col("created_at").contains("May 17")
    numbered = archive.withColumn("ingest_seq", F.when(late, F.col("ingest_seq") + 10_000_000).otherwise(F.col("ingest_seq")))
    ingest.run_mention_ingest(spark, whole, store)
    before = Inputs(spark, small, {"post_archive": numbered.where("ingest_seq < 10000000")})
    increments.nightly_update(before, store, RUN_DAY, FIRST)
    (folder,) = (tmp_path / "store" / "by_day").iterdir()
    first = _files(f"{folder}/mentions")

    after = Inputs(spark, small, {"post_archive": numbered})
    daily = increments.nightly_update(after, store, RUN_DAY, FIRST)
    second = _files(f"{folder}/mentions")
    changed = {day for day in second if second[day] != first.get(day)}
    assert changed and changed <= {"report_day=2019-05-17", "report_day=2019-05-18"} and len(second) > 10

    full = jobs.Store(str(tmp_path / "full"))
    ingest.run_mention_ingest(spark, whole, full)
    expected = jobs.nightly_analysis(after, full, RUN_DAY, FIRST)
    assert _rows(daily) == _rows(expected)
    for table in ("mentions", "located_mentions", "candidate_posts"):
        assert _rows(spark.read.parquet(f"{folder}/{table}")) == _rows(full.read(spark, table)), table
    cumulative = [spark.read.parquet(s.path("cumulative_report")) for s in (store, full)]
    assert _rows(cumulative[0]) == _rows(cumulative[1])
