"""Point-in-region, geocoding and cache maintenance on small hand-made polygons and caches."""

from __future__ import annotations

from hustings.operators import geo

REGIONS = "region string, ordinal int, rings array<array<struct<lng double, lat double>>>"


def _ring(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def _regions(spark):
    # Made-up regions: A is a square with a square hole and an island inside the hole;
    # B overlaps A's right edge band; C is a triangle.
    a = [_ring(130.0, -30.0, 140.0, -20.0), _ring(133.0, -27.0, 137.0, -23.0), _ring(134.0, -26.0, 136.0, -24.0)]
    b = [_ring(139.0, -30.0, 145.0, -20.0)]
    c = [[(146.0, -30.0), (150.0, -30.0), (148.0, -26.0), (146.0, -30.0)]]
    return spark.createDataFrame([("A", 2, a), ("B", 1, b), ("C", 3, c)], REGIONS)


def test_point_in_region_rules(spark):
    pts = [
        (-21.0, 131.0),   # inside A only
        (-25.0, 133.5),   # in A's hole
        (-25.0, 135.0),   # on the island inside the hole
        (-25.0, 139.5),   # in A and B: lower ordinal (B) wins
        (-25.0, 130.0),   # on A's outer edge: outside
        (-30.0, 131.0),   # on A's bottom edge: outside
        (-28.0, 148.0),   # inside the triangle
        (-26.0, 148.0),   # triangle apex: outside
        (-25.0, 160.0),   # outside the national box
        (-25.0, 159.1092),  # on the box edge: tested, in no region
        (-25.0, 138.0),   # inside A, beside the hole
    ]
    df = spark.createDataFrame(pts, "lat double, lng double")
    got = {(r.lat, r.lng): r.region for r in geo.point_in_region(df, _regions(spark)).collect()}
    want = ["A", None, "A", "B", None, None, "C", None, None, None, "A"]
    assert got == {p: w for p, w in zip(pts, want)}


def test_point_in_region_band_size_does_not_matter(spark):
    pts = spark.createDataFrame([(-21.0 - i * 0.37, 131.0 + i * 0.61) for i in range(30)], "lat double, lng double")
    coarse = {(r.lat, r.lng): r.region for r in geo.point_in_region(pts, _regions(spark), band=5.0).collect()}
    fine = {(r.lat, r.lng): r.region for r in geo.point_in_region(pts, _regions(spark), band=0.1).collect()}
    assert coarse == fine


def test_geocode_best_rank_trimmed_case_insensitive(spark):
    gaz = spark.createDataFrame([("Springfield", 2, -30.0, 140.0), ("springfield ", 1, -31.0, 141.0),
                                 ("Shelbyville", 1, -20.0, 130.0)], "place string, rank int, lat double, lng double")
    locs = spark.createDataFrame([(" SPRINGFIELD",), ("Nowhere",), ("shelbyville",)], "location string")
    got = {r.location: (r.lat, r.lng) for r in geo.geocode_locations(locs, gaz).collect()}
    assert got == {" SPRINGFIELD": (-31.0, 141.0), "Nowhere": (None, None), "shelbyville": (-20.0, 130.0)}


def test_cache_merge_append_and_dedupe(spark):
    schema = "location string, lat double, lng double"
    a = spark.createDataFrame([("x", 1.0, 1.0), ("y", None, None), (None, 5.0, 5.0)], schema)
    b = spark.createDataFrame([("x", 2.0, 2.0), ("z", 3.0, 3.0), ("z", 4.0, 4.0), (None, 6.0, 6.0)], schema)
    merged = sorted(map(tuple, geo.merge_location_caches(a, b).collect()), key=str)
    assert merged == sorted([("x", 1.0, 1.0), ("y", None, None), (None, 5.0, 5.0), ("z", 3.0, 3.0),
                             ("z", 4.0, 4.0)], key=str)
    appended = sorted(map(tuple, geo.append_rows(a, b, "location").collect()), key=str)
    assert appended == sorted([("x", 1.0, 1.0), ("y", None, None), (None, 5.0, 5.0), ("z", 3.0, 3.0),
                               ("z", 4.0, 4.0), (None, 6.0, 6.0)], key=str)
    seq = spark.createDataFrame([("x", 1.0, 1.0, 2), ("x", 9.0, 9.0, 1), ("w", 2.0, 2.0, 3)],
                                schema + ", seq long")
    deduped = {r.location: (r.lat, r.lng) for r in geo.dedupe_locations(seq, "seq").collect()}
    assert deduped == {"x": (9.0, 9.0), "w": (2.0, 2.0)}


def test_cache_maintenance_feeds_the_live_cache(spark, small, tmp_path):
    from hustings.plans import jobs
    from hustings.plans.inputs import Inputs

    inp, store = Inputs(spark, small), jobs.Store(str(tmp_path / "store"))
    held = {r.location for r in inp.location_cache.collect()}
    # Made-up places, one of them cached already.
    other = spark.createDataFrame([("New Harbour", 1.0, 2.0), (min(held), 9.0, 9.0), ("Nowhere", None, None)], "location string, lat double, lng double")
    rows = {r.location: (r.lat, r.lng) for r in jobs.location_cache_maintenance(inp, store, other).collect()}
    assert rows.keys() == held | {"New Harbour", "Nowhere"}
    assert rows["New Harbour"] == (1.0, 2.0) and rows[min(held)] != (9.0, 9.0)
    live = spark.read.parquet(jobs.seed_location_cache(inp, store))
    assert live.count() == inp.location_cache.count() + 2
    assert jobs.location_cache_maintenance(inp, store, other).count() == len(rows)
    assert spark.read.parquet(jobs.seed_location_cache(inp, store)).count() == live.count()


def test_new_locations_are_listed_without_moving_texts(spark, tmp_path, capsys):
    rows = [("1", "Perth", "late", 2), ("1", "Hobart", "early", 1), ("2", "Cairns", "other", 3)]
    spark.createDataFrame(rows, "id string, location string, text string, ingest_seq long").write.parquet(str(tmp_path / "posts"))
    cache = spark.createDataFrame([("Cairns", -17.0, 145.5)], "location string, lat double, lng double")
    gazetteer = spark.createDataFrame([("hobart", 1, -25.0, 131.0), ("perth", 1, -31.0, 115.0)], "place string, rank int, lat double, lng double")
    result = geo.geo_enrich(spark.read.parquet(str(tmp_path / "posts")), cache, gazetteer, _regions(spark))
    assert [tuple(r) for r in result.new_cache_rows.collect()] == [("Hobart", -25.0, 131.0)]
    assert {(r.text, r.region) for r in result.located.collect()} == {("early", "A"), ("other", None)}
    result.new_cache_rows.explain()
    assert "text:string" not in capsys.readouterr().out
