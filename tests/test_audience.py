"""Influence, shared audiences, close races and growth against plain computations on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from hustings.operators import audience, influence
from hustings.operators.periods import day_range
from pyspark.sql import functions as F

EDGES = "id string, handle string, author string, sentiment int"
PROFILES = "id string, handle string, electorate string, party string"


def plain_influence(links: dict[tuple[str, str], int]) -> dict[str, float]:
    accounts = sorted({a for pair in links for a in pair})
    given = Counter()
    for (reposter, _), n in links.items():
        given[reposter] += n
    x = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(400):
        idle = sum(v for a, v in x.items() if a not in given)
        y = dict.fromkeys(accounts, (0.15 + 0.85 * idle) / len(accounts))
        for (reposter, original), n in links.items():
            y[original] += 0.85 * x[reposter] * n / given[reposter]
        x = y
    return x


def test_influence_solves_its_equation(spark):
    dice = random.Random(1)
    names = [f"Acc{i}" for i in range(40)]
    rows = [(str(i), dice.choice(names), dice.choice(names[:25])) for i in range(150)]
    rows += rows[:20] + [(rows[0][0], rows[0][1].upper(), rows[0][2]), ("x", None, "Acc1"), ("y", "Acc1", None), ("z", "Acc1", "acc1")]
    links = influence.repost_links(spark.createDataFrame(rows, "id string, reposter string, original string"))
    distinct = {(i, a.lower(), b.lower()) for i, a, b in rows if a and b and a.lower() != b.lower()}
    plain = Counter((a, b) for _, a, b in distinct)
    assert {(r.reposter, r.original): r.reposts for r in links.collect()} == plain
    found = {r.handle: r for r in influence.account_influence(links).collect()}
    expected = plain_influence(plain)
    assert found.keys() == expected.keys() and abs(sum(r.influence for r in found.values()) - 1) < 1e-9
    assert all(abs(found[a].influence / x - 1) < 1e-3 for a, x in expected.items())
    assert all(r.reposts == sum(n for (_, b), n in plain.items() if b == a) for a, r in found.items())
    assert all(r.reposters == sum(b == a for _, b in plain) for a, r in found.items())
    assert influence.account_influence(links.limit(0)).count() == 0


def test_overlap_and_race_match_plain_counts(spark):
    dice = random.Random(2)
    profiles = [(str(i), f"h{i}", f"seat{i % 5}", f"P{i % 4}") for i in range(14)] + [("99", "alone", "far", "P|x")]
    edges = [(str(post), f"h{h}", author, sentiment) for post in range(300) for author, sentiment in [(f"a{dice.randrange(40)}", dice.choice([-1, 0, 1, 1]))]
             for h in dice.sample(range(14), dice.randint(1, 3))]
    table, people = spark.createDataFrame(edges, EDGES), spark.createDataFrame(profiles, PROFILES)
    party = {h: p for _, h, _, p in profiles}
    net, stance = Counter(), defaultdict(int)
    for _, p, author, s in {(i, party[h], a, s) for i, h, a, s in edges}:
        net[author, p] += s
    for _, h, author, s in edges:
        stance[h, author] += s
    backers = {p: {a for (a, q), n in net.items() if q == p and n > 0} for p in set(party.values())}
    expected = {(a, b, len(backers[a]), len(backers[b]), len(backers[a] & backers[b])) for a in backers for b in backers if a < b}
    assert {tuple(r) for r in audience.audience_overlap(table, people).collect()} == expected and len(expected) == 10

    supporters = {h: sum(n > 0 for (g, _), n in stance.items() if g == h) for h in party}
    rows = {r.handle: r for r in audience.electorate_race(table, people).collect()}
    assert rows.keys() == party.keys()
    for _, h, seat, _ in profiles:
        rivals = [supporters[g] for _, g, s, _ in profiles if s == seat and g != h]
        total = sum(rivals) + supporters[h]
        row = rows[h]
        assert (row.supporters, row.place, row.lead) == (supporters[h], 1 + sum(r > supporters[h] for r in rivals), supporters[h] - max(rivals) if rivals else None)
        assert row.supporter_share == (supporters[h] / total if total else None)


def test_growth_carries_the_last_snapshot_forward(spark):
    first, last = dt.date(2019, 4, 14), dt.date(2019, 4, 20)
    dice = random.Random(3)
    seen = [(f"{i % 4}", f"Name{i % 4}", dt.datetime(2019, 4, 12) + dt.timedelta(minutes=dice.randrange(11_000)), dice.randrange(1000), i) for i in range(14)]
    seen += [seen[0], ("5", "name1", dt.datetime(2019, 4, 16, 14), 7, 1), ("6", "stranger", dt.datetime(2019, 4, 15), 1, 1)]
    snapshots = spark.createDataFrame(seen, "id_str string, screen_name string, observed_at timestamp, followers_count long, statuses_count long")
    roster = spark.createDataFrame([(f"NAME{i}",) for i in range(4)], "handle string")
    found = {(r.report_day, r.id): tuple(r)[2:] for r in audience.profile_growth(snapshots, roster, first, last).collect()}
    days = [r[0] for r in spark.range(1).select(F.explode(day_range(first, last))).collect()]
    assert len(found) == 5 * len(days)
    for account in "01235":
        before = None
        for day in days:
            end = dt.datetime.combine(day, dt.time(14))
            held = max(((at, n, posts) for i, _, at, n, posts in seen if i == account and at < end), default=(None, None, None))
            change = held[1] - before if before is not None and held[1] is not None else None
            assert found[day, account] == (held[1], held[2], change)
            before = held[1]


def test_flow_between_parties_matches_a_plain_loop(spark):
    dice = random.Random(4)
    first = dt.date(2019, 4, 14)
    profiles = [(str(i), f"h{i}", "seat", f"P{i % 3}") for i in range(6)]
    party = {h: p for _, h, _, p in profiles}
    edges = []
    for post in range(900):
        author, ts = f"a{dice.randrange(30)}", dt.datetime(2019, 4, 12) + dt.timedelta(minutes=dice.randrange(30 * 1440))
        edges += [(str(post), f"h{h}", author, (post % 3) - 1, ts) for h in dice.sample(range(6), dice.randint(1, 2))]
    edges.append(("none", "h1", None, 1, dt.datetime(2019, 4, 20)))
    net = defaultdict(Counter)
    for _, p, author, sentiment, ts in {(i, party[h], a, s, ts) for i, h, a, s, ts in edges if a}:
        week = ((ts + dt.timedelta(hours=10)).date() - first).days // 7 + 1
        if 1 <= week <= 4:
            net[author, week][p] += sentiment
    side = {}
    for key, balance in net.items():
        best = [p for p, n in balance.items() if n == max(balance.values()) and n > 0]
        if len(best) == 1:
            side[key] = best[0]
    expected = Counter((week, side[author, week - 1], p) for (author, week), p in side.items() if (author, week - 1) in side)
    flow = audience.supporter_flow(spark.createDataFrame(edges, EDGES + ", ts timestamp"), spark.createDataFrame(profiles, PROFILES), first, weeks=4)
    assert {(r.week, r.from_party, r.to_party): r.authors for r in flow.collect()} == expected and len(expected) > 5


def test_home_support_matches_a_plain_loop(spark):
    dice = random.Random(5)
    regions = {"N": "North", "S": "South"}
    profiles = [("1", "h1", "N"), ("2", "h2", "S"), ("3", "h3", "elsewhere"), ("4", "h4", None), ("5", "silent", "N")]
    edges = [(str(i), f"h{dice.randint(1, 4)}", f"a{dice.randrange(25)}", dice.choice([-1, 0, 1, 1]), dice.choice(["North", "South", None, None])) for i in range(300)]
    found = audience.home_support(spark.createDataFrame(edges, EDGES + ", region string"),
                                  spark.createDataFrame(profiles, "id string, handle string, home_region string"), regions)
    expected = {}
    for i, handle, home in profiles:
        people = defaultdict(lambda: (0, set()))
        for _, h, author, sentiment, region in edges:
            if h == handle:
                n, places = people[author]
                people[author] = n + sentiment, places | {region}
        places = [p - {None} for n, p in people.values() if n > 0]
        located, at_home = sum(bool(p) for p in places), sum(regions.get(home) in p for p in places)
        expected[i] = (handle, home, len(places), located, at_home, at_home / located if located else None)
    assert {r.id: tuple(r)[1:] for r in found.collect()} == expected
