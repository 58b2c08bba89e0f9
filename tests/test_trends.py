"""Daily party trends and candidate reach against sums over the stored posts."""

import datetime as dt
from collections import defaultdict

import pytest

from hustings.plans import catalog


def test_party_trend_adds_up(spark, small):
    rows = defaultdict(list)
    for r in catalog.party_daily_trend(spark, small).orderBy("report_day").collect():
        rows[r.party].append(r)
    total = sum(r.mention_count for r in catalog.daily_mention_counts(spark, small).collect())
    assert sum(r.mention_count for party in rows.values() for r in party) == total > 0
    for days in rows.values():
        assert [r.report_day for r in days] == [dt.date(2019, 4, 14) + dt.timedelta(i) for i in range(42)]
        assert days[0].mention_change is None and days[0].share_change is None
        assert sum(r.mention_change for r in days[1:]) == days[-1].mention_count - days[0].mention_count
        for before, r in zip(days, days[1:]):
            if None in (before.supporter_share, r.supporter_share):
                assert r.share_change is None
            else:
                assert r.share_change == pytest.approx(r.supporter_share - before.supporter_share)


def test_reach_sums_latest_followers(spark, small):
    latest = {}
    for table in ("account_snapshots", "author_snapshots"):
        for r in spark.read.parquet(f"{small}/{table}.parquet").collect():
            name = r.screen_name.lower()
            latest[name] = max(latest.get(name, (r.observed_at, 0)), (r.observed_at, r.followers_count))
    authors = defaultdict(set)
    for r in catalog.exact_mention_edges(spark, small).where("ts is not null").collect():
        authors[(r.ts.astimezone(dt.timezone.utc) + dt.timedelta(hours=10)).date(), r.handle].add(r.author)
    got = {(r.report_day, r.handle): (r.authors, r.reach) for r in catalog.candidate_reach(spark, small).collect()}
    assert any(reach for _, reach in got.values())
    for key, found in got.items():
        assert found == (len(authors[key]), sum(latest.get(a.lower(), (None, 0))[1] for a in authors[key]))
