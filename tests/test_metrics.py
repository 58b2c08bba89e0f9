"""Mention edges, stance, regional counts and rankings on small hand-made rows, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hustings.operators import metrics
from hustings.operators.mentions import mention_edges, mention_edges_substring
from hustings.operators.ranking import top_hashtags, word_cloud

POSTS = "id string, author string, ts timestamp, sentiment int, mentions array<string>, region string"
T0 = dt.datetime(2019, 5, 1, 3, 0)


def _profiles(spark, handles):
    return spark.createDataFrame([(h, "P" + str(len(h) % 2)) for h in handles], "handle string, party string")


def _random_posts(seed=7, n=300):
    # Made-up posts for the test: random authors, classes, regions and mention lists.
    rnd = random.Random(seed)
    pool = ["bob", "Bob", "bobcat", "ann", "ann_lee", "zed", "xbobx", None, "amy"]
    rows = []
    for i in range(n):
        mentions = [rnd.choice(pool) for _ in range(rnd.randint(0, 4))]
        rows.append((f"p{i}", rnd.choice(["u1", "u2", "u3", "u4", "bob"]), T0,
                     rnd.choice([-1, 0, 1]), mentions if rnd.random() > 0.05 else None,
                     rnd.choice(["North", "South", None])))
    return rows


def test_mention_edges_exact_and_substring(spark):
    handles = ["bob", "ann", "Bob", "amy"]
    rows = _random_posts()
    posts = spark.createDataFrame(rows, POSTS)
    exact = {(r.id, r.handle) for r in mention_edges(posts, _profiles(spark, handles)).collect()}
    sub = {(r.id, r.handle) for r in mention_edges_substring(posts, _profiles(spark, handles)).collect()}
    want_exact = {(i, h) for i, _, _, _, ms, _ in rows for h in handles if ms and h in ms}
    want_sub = {(i, h) for i, _, _, _, ms, _ in rows for h in handles if ms and any(m and h in m for m in ms)}
    assert exact == want_exact
    assert sub == want_sub
    n_exact = mention_edges(posts, _profiles(spark, handles)).count()
    assert n_exact == len(want_exact)


def test_author_stance_counts_people(spark):
    handles = ["bob", "ann"]
    rows = _random_posts(seed=11, n=400)
    posts = spark.createDataFrame(rows, POSTS)
    got = {r.handle: r for r in metrics.mention_stance(mention_edges(posts, _profiles(spark, handles))).collect()}
    for h in handles:
        net = defaultdict(int)
        count = 0
        for _, author, _, s, ms, _ in rows:
            if ms and h in ms:
                count += 1
                net[author] += s
        cls = Counter((v > 0) - (v < 0) for v in net.values())
        assert got[h].mention_count == count
        assert (got[h].authors_pos, got[h].authors_neu, got[h].authors_neg) == (cls[1], cls[0], cls[-1])
        assert got[h].authors_pos + got[h].authors_neu + got[h].authors_neg == len(net)


def test_region_counts_distinct_authors_and_fill(spark):
    handles = ["bob", "ann", "amy"]
    rows = _random_posts(seed=5, n=200)
    posts = spark.createDataFrame(rows, POSTS)
    edges = mention_edges_substring(posts, _profiles(spark, handles), carry=("region",))
    counts = metrics.region_sentiment(edges)
    got = {(r.handle, r.sentiment, r.region): r.n for r in counts.collect()}
    want = defaultdict(set)
    for _, author, _, s, ms, region in rows:
        for h in handles:
            if ms and region and any(m and h in m for m in ms):
                want[(h, s, region)].add(author)
    assert got == {k: len(v) for k, v in want.items()}
    names = ["North", "South", "West"]
    filled = metrics.fill_regions(counts, _profiles(spark, handles + ["nobody"]).select("handle"), names)
    out = {(r.handle, r.sentiment): r.counts for r in filled.collect()}
    assert len(out) == 4 * 3
    for (h, s), m in out.items():
        assert sorted(m) == names
        for region in names:
            assert m[region] == len(want.get((h, s, region), ()))
    wide = {r.handle: r for r in metrics.class_region_maps(counts, names).collect()}
    for (h, s), m in out.items():
        if h in wide:
            assert wide[h][{1: "region_pos", 0: "region_neu", -1: "region_neg"}[s]] == m
        else:
            assert set(m.values()) == {0}


def test_top_hashtags_ties_and_case(spark):
    # Made-up tag lists for the test.
    rows = [(["Vote", "vote", "b"],), (["a", "B"],), (["c"],), (["a"],), (None,), (["d", "e", "f"],)]
    posts = spark.createDataFrame(rows, "hashtags array<string>")
    got = [(r.rank, r.tag, r.n) for r in top_hashtags(posts, 5).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "vote", 2), (4, "c", 1), (5, "d", 1)]


def test_word_cloud_top_k_per_key(spark):
    rnd = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "eps", "the", "RT", "x"]
    rows = [(rnd.choice(["h1", "h2"]), " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 8))))
            for _ in range(200)]
    posts = spark.createDataFrame(rows, "author string, text string")
    got = defaultdict(list)
    for r in word_cloud(posts, "author", k=3).orderBy("author", "rank").collect():
        got[r.author].append((r.text, r.value))
    for key in ("h1", "h2"):
        counts = Counter(t.lower() for a, txt in rows if a == key and "RT" not in txt
                         for t in txt.split() if t.lower() not in ("the",))
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        assert got[key] == want


def test_party_totals_equal_member_sums(spark):
    rows = [("a", "P1", 1, 2), ("b", "P1", 3, 4), ("c", "P2", 5, 6)]
    cand = spark.createDataFrame(rows, "handle string, party string, friends long, post_count long")
    for c in ["followers", "listed", "lifetime_posts", "repost_total", "like_total", "own_pos", "own_neu",
              "own_neg", "mention_count", "authors_pos", "authors_neu", "authors_neg"]:
        cand = cand.withColumn(c, F.lit(1).cast("bigint"))
    got = {r.party: r for r in metrics.party_totals(cand).collect()}
    assert got["P1"].friends == 4 and got["P1"].post_count == 6 and got["P1"].authors_pos == 2
    assert got["P2"].friends == 5 and got["P2"].mention_count == 1


def test_region_names_may_hold_any_character(spark):
    counts = spark.createDataFrame([("h", 1, "North|South", 3), ("h", -1, "1|x", 2)], "handle string, sentiment int, region string, n long")
    row = metrics.class_region_maps(counts, ["1|x", "North|South"]).first()
    assert (row.region_pos, row.region_neg) == ({"1|x": 0, "North|South": 3}, {"1|x": 2, "North|South": 0})
