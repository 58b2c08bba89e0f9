"""Conversations and party leanings against plain computations on made-up rows."""

import random
from collections import Counter, defaultdict

import numpy as np

from hustings.operators import leaning, threads
from hustings.plans.inputs import Inputs


def plain_threads(posts):
    """Rows per root by following every reply upwards, one step at a time."""
    by_id = {p[0]: p for p in posts}
    below = defaultdict(list)
    for post in posts:
        if post[2] is None:
            continue
        at, steps, seen = post[0], 0, set()
        while at in by_id and by_id[at][2] is not None and at not in seen:
            seen.add(at)
            at, steps = by_id[at][2], steps + 1
        if at not in seen:
            below[at].append((steps, post[1], post[3]))
    return {(root, by_id[root][1] if root in by_id else None, len(r), sum(s == 1 for s, _, _ in r), len({a for _, a, _ in r} - {None}),
             max(s for s, _, _ in r), *(sum(t == mood for _, _, t in r) for mood in ("good", "table", "bad"))) for root, r in below.items()}


def test_threads_match_following_every_reply(spark, small):
    dice = random.Random(1)
    words = {"good", "table", "bad"}
    posts = [(str(i), dice.choice(["ann", "bob", "cy", None]), dice.choice([None, str(dice.randrange(i + 1)), str(max(i - 1, 0)), f"gone{i % 4}"]),
              dice.choice(sorted(words))) for i in range(300)]
    posts += [(f"long{i}", "ann", f"long{i - 1}" if i else None, "good") for i in range(70)]
    posts += [("r1", "bob", "r2", "bad"), ("r2", "bob", "r3", "bad"), ("r3", "bob", "r1", "bad"), ("tail", "cy", "r1", "bad"), ("self", "cy", "self", "bad")]
    table = spark.createDataFrame(posts, "id string, author string, reply_to_id string, own_text string")
    scorer = Inputs(spark, small).scorer
    found = {tuple(r) for r in threads.reply_threads(table, scorer).collect()}
    assert found == plain_threads(posts) and max(r[5] for r in found) == 69
    assert threads.reply_threads(table.where("reply_to_id IS NULL"), scorer).count() == 0


def test_leaning_solves_its_equations(spark):
    dice = random.Random(2)
    party = {"c1": "Red", "c2": "Blue", "c3": "Red", "quiet": "Green", "free": None}
    names = [f"a{i}" for i in range(40)]
    links = Counter((dice.choice(names), dice.choice(names[:15] + [*party] * 2)) for _ in range(120))
    links += Counter({("loop1", "loop2"): 3, ("loop2", "loop1"): 1, ("c1", "a1"): 5, ("near", "far"): 2, ("far", "near"): 1, ("far", "c2"): 1, ("idle", "nobody"): 2})
    links = {pair: n for pair, n in links.items() if pair[0] != pair[1]}
    people = sorted({a for pair in links for a in pair} - party.keys())
    given = Counter()
    for (a, _), n in links.items():
        given[a] += n
    shares = np.zeros((len(people), 3))
    for _ in range(3000):
        held = {**{a: shares[i] for i, a in enumerate(people)}, **{c: np.array([p == q for q in ("Red", "Blue", "Green")], float) for c, p in party.items()}}
        shares = np.array([sum((n * held[b] for (x, b), n in links.items() if x == a), np.zeros(3)) / max(given[a], 1) for a in people])
    expected = {(a, p): s for a, row in zip(people, shares) for p, s in zip(("Red", "Blue", "Green"), row) if s > 0}
    table = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "reposter string, original string, reposts long")
    candidates = spark.createDataFrame([*party.items()], "handle string, party string")
    found = {(r.handle, r.party): r.share for r in leaning.party_leaning(table, candidates).collect()}
    assert found.keys() <= expected.keys() and len(expected) > 30 and ("near", "Blue") in found
    assert all(abs(found.get(key, 0) - s) <= 0.01 * s for key, s in expected.items() if s >= 0.001)
    assert leaning.party_leaning(table.limit(0), candidates).count() == 0
