"""Posting hours and issues against plain computations on made-up posts."""

import datetime as dt
import random
from collections import Counter
from zoneinfo import ZoneInfo

from hustings.operators import agenda

POSTS = "author string, party string, ts timestamp, hashtags array<string>"


def made_up_posts(dice: random.Random, authors: list[str], n: int) -> list[tuple]:
    parties = {a: f"P{i % 3}" for i, a in enumerate(authors)}
    tags = ["Vote", "vote", "Jobs", "reef", "ß", None]
    return [(a, parties[a], dice.choice([None] + [dt.datetime(2019, 4, 5) + dt.timedelta(minutes=dice.randrange(5000))] * 9),
             dice.choice([None, [], dice.sample(tags, 2), dice.sample(tags, 3)])) for a in dice.choices(authors, k=n)]


def test_hours_follow_local_time(spark):
    own = [("a", None, dt.datetime(2019, 4, 6, 13, 30), None), ("a", None, dt.datetime(2019, 4, 7, 13, 30), None), ("stranger", None, dt.datetime(2019, 4, 7), None)]
    own += made_up_posts(random.Random(5), ["a", "b", "A"], 80)
    edges = [(a, ts) for a, _, ts, _ in made_up_posts(random.Random(6), ["a", "b"], 80)]
    found = agenda.activity_hours(spark.createDataFrame(own, POSTS), spark.createDataFrame(edges, "handle string, ts timestamp"),
                                  spark.createDataFrame([("a",), ("b",), ("silent",)], "handle string"), "Australia/Sydney")
    rows = {(r.handle, r.weekday, r.hour): (r.posts, r.mentions) for r in found.collect()}

    def slot(handle, ts):
        local = ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Australia/Sydney"))
        return handle, local.isoweekday(), local.hour

    posts = Counter(slot(a, ts) for a, _, ts, _ in own if ts and a in "ab")
    mentions = Counter(slot(a, ts) for a, ts in edges if ts)
    assert rows == {k: (posts[k], mentions[k]) for k in posts | mentions}
    assert rows["a", 7, 0][0] and rows["a", 7, 23][0]


def test_issues_match_plain_counts(spark):
    own = made_up_posts(random.Random(7), [f"c{i}" for i in range(8)], 120)
    public = made_up_posts(random.Random(8), ["C1", "x", "y", "z"], 90) + [(None, None, None, ["reef"])]
    roster = spark.createDataFrame([(f"c{i}",) for i in range(8)], "handle string")
    found = agenda.issue_agenda(spark.createDataFrame(own, POSTS), spark.createDataFrame(public, POSTS), roster).collect()

    def lowered(tags):
        return {t.lower() for t in tags or [] if t}

    everyone = [lowered(t) for a, _, _, t in public if a != "C1"]
    expected = {}
    for party in {p for _, p, _, _ in own}:
        posts = [(a, lowered(t)) for a, p, _, t in own if p == party]
        for tag in set().union(*[t for _, t in posts]):
            users = [a for a, t in posts if tag in t]
            heard = sum(tag in t for t in everyone)
            expected[party, tag] = (len(users), len(set(users)), len(users) / len(posts), heard, heard / len(everyone))
    assert {(r.party, r.tag): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    alone = agenda.issue_agenda(spark.createDataFrame(own, POSTS), spark.createDataFrame(public[:0], POSTS), roster)
    assert {(r.public_posts, r.public_share) for r in alone.collect()} == {(0, None)}
