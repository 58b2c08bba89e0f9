"""Reports over the small tables: cumulative days equal prefix recomputation, daily rows equal day slices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hustings.functions.timefmt import day_bounds
from hustings.operators import metrics
from hustings.operators.mentions import mention_edges_substring
from hustings.plans import reports, scorecards
from hustings.plans.inputs import CANDIDATE_ORIGIN, MENTION_ORIGIN, REPORT_MENTION_COLUMNS, Inputs

FIRST, LAST = dt.date(2019, 4, 14), dt.date(2019, 5, 25)
CHECK_DAYS = [dt.date(2019, 4, 14), dt.date(2019, 4, 30), dt.date(2019, 5, 18), dt.date(2019, 5, 25)]


@pytest.fixture(scope="module")
def inp(spark, small, tmp_path_factory):
    return Inputs(spark, small, work_dir=str(tmp_path_factory.mktemp("work")))


@pytest.fixture(scope="module")
def rin(inp):
    return inp.report_inputs()


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def _scans(df):
    """File scans of a run of ``df``; what a reused exchange delivers is not read again."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan")


def _prefix(df, origin, day):
    _, end = day_bounds(day)
    return df.where((F.col("ts") >= F.lit(origin)) & (F.col("ts") < F.lit(end)))


@pytest.fixture(scope="module")
def cumulative(rin):
    parts = reports.cumulative_components(rin, FIRST, LAST, CANDIDATE_ORIGIN, MENTION_ORIGIN)
    return {"own": _rows(parts.own, ("report_day", "handle")),
            "stance": _rows(parts.stance, ("report_day", "handle")),
            "regions": _rows(parts.regions, ("report_day", "handle", "sentiment", "region")),
            "clouds": _rows(parts.clouds, ("report_day", "handle", "rank"))}


@pytest.mark.parametrize("day", CHECK_DAYS)
def test_cumulative_equals_prefix(rin, cumulative, day):
    posts = _prefix(rin.candidate_posts, CANDIDATE_ORIGIN, day)
    located = _prefix(rin.located, MENTION_ORIGIN, day)
    parts = scorecards.period_components(posts, located, rin.profiles)
    handles = {r.handle for r in rin.profiles.select("handle").collect()}
    own = _rows(parts.own, ("handle",))
    stance = _rows(parts.stance, ("handle",))
    for h in handles:
        got_own = cumulative["own"][(day, h)]
        for c in scorecards.OWN_COUNTS:
            assert got_own[c] == own.get((h,), {}).get(c, 0), (day, h, c)
        got_stance = cumulative["stance"][(day, h)]
        for c in scorecards.STANCE_COUNTS:
            assert got_stance[c] == stance.get((h,), {}).get(c, 0), (day, h, c)
    want_regions = {(h, s, r): v["n"] for (h, s, r), v in _rows(parts.regions, ("handle", "sentiment", "region")).items()}
    got_regions = {(h, s, r): v["n"] for (d, h, s, r), v in cumulative["regions"].items() if d == day}
    assert got_regions == want_regions
    want_cloud = {(v["handle"], v["rank"]): (v["text"], v["value"]) for v in _rows(parts.clouds, ("handle", "rank")).values()
                  if v["handle"] in handles}
    got_cloud = {(h, k): (v["text"], v["value"]) for (d, h, k), v in cumulative["clouds"].items()
                 if d == day and h in handles}
    assert got_cloud == want_cloud


def test_daily_report_rows_equal_day_slice(rin):
    day = dt.date(2019, 5, 18)
    report = reports.daily_report(rin, FIRST, LAST)
    assert report.select("report_day").distinct().count() == (LAST - FIRST).days + 1
    got = _rows(report.where(F.col("report_day") == F.lit(day)), ("kind", "name"))
    start, end = day_bounds(day)
    posts = rin.candidate_posts.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    located = rin.located.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    parts = scorecards.period_components(posts, located, rin.profiles)
    cand = scorecards.candidate_scorecard(rin.profiles, parts, rin.region_names)
    party = scorecards.party_scorecard(cand, parts, rin.profiles, rin.region_names)
    for r in cand.collect():
        row = got[("candidate", r.handle)]
        for c in ["post_count", "like_total", "mention_count", "authors_pos", "authors_neg", "region_pos",
                  "word_cloud"]:
            assert row[c] == r[c], (r.handle, c)
    for r in party.collect():
        row = got[("party", r.party)]
        for c in ["friends", "post_count", "mention_count", "region_neg", "word_cloud"]:
            assert row[c] == r[c], (r.party, c)
    n_profiles = rin.profiles.count()
    n_parties = rin.profiles.select("party").distinct().count()
    assert len(got) == n_profiles + n_parties
    tags = {r.report_day: r.top_candidate_tags for r in report.select("report_day", "top_candidate_tags").distinct().collect()}
    assert len(tags) == (LAST - FIRST).days + 1


def test_party_rows_sum_members(rin):
    parts = scorecards.period_components(rin.candidate_posts, rin.located, rin.profiles)
    cand = scorecards.candidate_scorecard(rin.profiles, parts, rin.region_names)
    party = {r.party: r for r in scorecards.party_scorecard(cand, parts, rin.profiles, rin.region_names).collect()}
    members = cand.groupBy("party").agg(F.sum("post_count").alias("p"), F.sum("authors_neu").alias("a")).collect()
    for m in members:
        assert party[m.party].post_count == m.p and party[m.party].authors_neu == m.a
    for r in cand.collect():
        assert r.own_pos + r.own_neu + r.own_neg == r.post_count
        assert all(len(r[m]) == len(rin.region_names) for m in scorecards.REGION_MAPS)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_pruned_cumulative_cloud_equals_brute_force(rin, k):
    from hustings.operators.periods import cumulative_window
    from hustings.operators.ranking import word_cloud

    posts = rin.candidate_posts
    brute = word_cloud(cumulative_window(posts, CANDIDATE_ORIGIN, FIRST, LAST), "author", k, group=("report_day",))
    want = {(r.report_day, r.author, r.rank): (r.text, r.value) for r in brute.collect()}
    pruned = reports.cumulative_cloud(reports.prefix_days(posts, CANDIDATE_ORIGIN, FIRST, LAST), "author",
                                      FIRST, LAST, k)
    got = {(r.report_day, r.author, r.rank): (r.text, r.value) for r in pruned.collect()}
    assert got == want
    party_brute = word_cloud(cumulative_window(posts, CANDIDATE_ORIGIN, FIRST, LAST), "party", k,
                             group=("report_day",))
    party_pruned = reports.cumulative_cloud(reports.prefix_days(posts, CANDIDATE_ORIGIN, FIRST, LAST), "party",
                                            FIRST, LAST, k)
    assert ({(r.report_day, r.party, r.rank): (r.text, r.value) for r in party_pruned.collect()}
            == {(r.report_day, r.party, r.rank): (r.text, r.value) for r in party_brute.collect()})


def test_affected_days_follow_post_time(spark):
    from hustings.plans.rerun import affected_days

    added = spark.createDataFrame(
        [(dt.datetime(2019, 5, 17, 13, 59),), (dt.datetime(2019, 5, 17, 14, 0),), (dt.datetime(2019, 5, 17, 20, 0),),
         (dt.datetime(2019, 3, 1, 0, 0),), (None,)], "ts timestamp")
    assert affected_days(added, FIRST, LAST) == [dt.date(2019, 5, 17), dt.date(2019, 5, 18)]


def test_results_do_not_depend_on_partitioning(spark, rin):
    def scorecards_with(partitions: int):
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            parts = scorecards.period_components(rin.candidate_posts.repartition(partitions), rin.located,
                                                 rin.profiles)
            cand = scorecards.candidate_scorecard(rin.profiles, parts, rin.region_names)
            return sorted((tuple(r) for r in cand.collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)

    assert scorecards_with(1) == scorecards_with(13)


def test_reports_need_only_some_columns_of_mentions(spark, small, inp, rin, tmp_path):
    """The same daily report from mention tables that hold nothing else, and from tagged posts without their text."""
    lean = Inputs(spark, small, work_dir=str(tmp_path), mention_columns=REPORT_MENTION_COLUMNS)
    assert set(lean.located_mentions.columns) == {*REPORT_MENTION_COLUMNS, "ingest_seq", "region"}
    day = dt.date(2019, 5, 18)
    whole = reports.daily_hashtag_posts(inp.tagged_archive_posts, rin.candidate_posts, day, day)
    tagged = reports.daily_hashtag_posts(lean.tagged_archive_posts, lean.candidate_posts(), day, day, columns=["hashtags"])
    assert set(tagged.columns) == {"id", "ingest_seq", "report_day", "hashtags"}
    expected = _rows(reports.daily_report(rin, day, day, whole), ("kind", "name"))
    assert expected and _rows(reports.daily_report(lean.report_inputs(), day, day, tagged), ("kind", "name")) == expected


def test_party_totals_read_no_regions_or_clouds(rin):
    parts = scorecards.period_components(rin.candidate_posts, rin.located, rin.profiles)
    cand = scorecards.candidate_scorecard(rin.profiles, parts, rin.region_names)
    assert _scans(metrics.party_totals(cand)) == 3  # profiles, candidate posts and mentions


def test_cumulative_tables_read_posts_once(rin):
    located = reports.prefix_days(rin.located, MENTION_ORIGIN, FIRST, LAST)
    edges = mention_edges_substring(located, rin.profiles, carry=("report_day", "region"))
    assert _scans(reports.cumulative_region_counts(edges, LAST)) == 1
    posts = reports.prefix_days(rin.candidate_posts, CANDIDATE_ORIGIN, FIRST, LAST)
    assert _scans(reports.cumulative_cloud(posts, "author", FIRST, LAST)) == 1


def test_cumulative_region_counts_of_odd_rows(spark):
    """Repeated authors, missing classes and regions, and a post from after the last day."""
    rows = [("a", 1, "R", "x", 15), ("a", 1, "R", "x", 17), ("a", 1, "R", "y", 17), ("a", 1, "R", None, 17),
            ("a", None, "R", "z", 17), ("a", 1, None, "x", 15), ("a", 1, "R", "w", 19), ("b", 0, "R", "w", 19)]
    edges = spark.createDataFrame([(*r[:4], dt.date(2019, 4, r[4])) for r in rows],
                                  "handle string, sentiment int, region string, author string, report_day date")
    got = {(r.report_day.day, r.handle, r.sentiment, r.region): r.n
           for r in reports.cumulative_region_counts(edges, dt.date(2019, 4, 18)).collect()}
    assert got == {(15, "a", 1, "R"): 1, (16, "a", 1, "R"): 1, (17, "a", 1, "R"): 3, (18, "a", 1, "R"): 3,
                   (17, "a", None, "R"): 0, (18, "a", None, "R"): 0}


def test_cumulative_cloud_leaves_out_posts_without_key(spark):
    day = dt.date(2019, 4, 15)
    posts = spark.createDataFrame([("a", "garden party", day), (None, "garden party", day), ("a", None, day), ("a", "", day)],
                                  "author string, text string, report_day date")
    got = reports.cumulative_cloud(posts, "author", day, day, k=2).collect()
    assert [(r.author, r.rank, r.text, r.value) for r in sorted(got, key=lambda r: r.rank)] == [("a", 1, "garden", 1), ("a", 2, "party", 1)]
