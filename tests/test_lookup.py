"""Handle and tag look-ups give the same rows from a literal set and, beyond its size, from a join."""

from pyspark.sql import functions as F

from hustings.functions import lookup
from hustings.operators.mentions import mention_edges, mention_edges_substring
from hustings.plans.inputs import Inputs, backfill_selection
from hustings.sources import search


def test_joined_lookups_equal_literal_ones(spark, small, monkeypatch):
    inp = Inputs(spark, small)
    archive, roster, profiles = inp.table("post_archive"), inp.roster, inp.profiles.persist()
    posts = inp.stream_mentions.persist()
    tags = spark.createDataFrame([("auspol",), ("fairgo",), ("Budget19",), (None,)], "tag string")

    def results():
        selections = [search.search_mentions(archive, roster), search.search_hashtags(archive, tags, None), backfill_selection(archive, roster)]
        edges = [mention_edges(posts, profiles), mention_edges_substring(posts, profiles, ("location",))]
        return [sorted(r[0] for r in s.select("ingest_seq").collect()) for s in selections] + [sorted(map(repr, e.collect())) for e in edges]

    literal = results()
    monkeypatch.setattr(lookup, "MAX_LOOKUP_ROWS", 2)
    assert results() == literal and all(literal)


def test_more_handles_than_a_literal_set_may_hold(spark):
    n = lookup.MAX_LOOKUP_ROWS + 1
    roster = spark.range(n).select(F.concat(F.lit("H"), "id").alias("handle"))
    posts = spark.createDataFrame([(1, ["h5", "h6"]), (2, [f"h{n}"]), (3, None), (4, [f"h{n - 1}", None])], "seq long, mentions array<string>")
    found = lookup.rows_with_key(posts, F.col("mentions"), search.roster_keys(roster), "seq")
    assert sorted(r.seq for r in found.collect()) == [1, 4]
