import random
import re
from collections import defaultdict

import pytest

from hustings.llm import prefix_tree as module


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], min(ends[n]) if n in ends else None)
            for n, m in members.items()}


@pytest.mark.parametrize("columns", [12, 2])
def test_tree_matches_plain_one(spark, monkeypatch, columns):
    monkeypatch.setattr(module, "COLUMNS", columns)
    dice = random.Random(columns)
    # Made-up chat turns.
    said = [("user", "hi there"), ("user", "a\xa0b  c"), ("assistant", ""), ("assistant", "well yes\nno"), ("", "user")]
    talks = {i: dice.choices(said[:3], k=dice.randint(0, 5)) for i in range(60)}
    long = dice.choices(said, k=30)
    talks |= {100: long, 90: long, 101: [*long[:27], said[0]], 102: dice.choices(said, k=40), 103: [*long[:5]], 104: []}
    rows = [(i, None if at == 0 else at, role or None, text or None, 0) for i, turns in talks.items() for at, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "lost", 0))
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    nodes, same = module.prefix_tree(turns, spark.createDataFrame([(i,) for i in talks], "conv_id long"))
    found = [tuple(r) for r in nodes.collect()]
    expected = plain_tree(talks)
    assert len(found) == len(expected) and set(found) == expected
    first = {}
    for i in sorted(talks):
        first.setdefault(tuple(talks[i]), i)
    assert {r.conv_id: r.ends_as for r in same.collect()} == {i: first[tuple(t)] for i, t in talks.items()}


def test_no_conversations(spark):
    nodes, same = module.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == same.count() == 0
