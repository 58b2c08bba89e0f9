"""Daily counts of the live stream against a plain loop over made-up lines."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from hustings.streaming.health import stream_health

SHIFT = dt.timedelta(hours=10)


def test_counts_match_a_plain_loop(spark):
    dice = random.Random(4)
    start = dt.datetime(2019, 5, 1)
    lines, expected, seen = [], defaultdict(Counter), set()
    for seq in range(400):
        arrived = start + dt.timedelta(minutes=dice.randrange(6000))
        written = dice.choice([arrived, arrived - dt.timedelta(minutes=dice.randrange(2000)), None])
        post = {"id_str": str(dice.randrange(150)), "user": {"screen_name": "someone"},
                "created_at": written.strftime("Wed %b %d %H:%M:%S +0000 %Y") if written else "no time"}
        kind = dice.choice(["post"] * 6 + ["control", "broken", "partial"])
        value = {"control": '{"limit": {"track": 3}}', "broken": '{"id_str": ', "partial": '{"id_str": "1"}'}.get(kind, json.dumps(post))
        lines.append((seq, arrived, value))
        day = expected[(arrived + SHIFT).date()]
        day["lines"] += 1
        day[{"post": "posts", "control": "control_messages"}.get(kind, "malformed")] += 1
        if kind == "post":
            day["repeats"] += post["id_str"] in seen
            day["late"] += written is not None and (written + SHIFT).date() < (arrived + SHIFT).date()
            seen.add(post["id_str"])
    dice.shuffle(lines)
    table = spark.createDataFrame(lines, "arrival_seq long, arrived_at timestamp, value string").repartition(5)
    found = {r.report_day: r.asDict() for r in stream_health(table).collect()}
    assert found == {day: {"report_day": day, **{c: n[c] for c in ("lines", "posts", "control_messages", "malformed", "repeats", "late")}}
                     for day, n in expected.items()}
    assert sum(r["posts"] - r["repeats"] for r in found.values()) == len(seen)
    assert stream_health(table.limit(0)).count() == 0
