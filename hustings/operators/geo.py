"""Location resolution: cache maintenance, gazetteer geocoding and point-in-polygon.

Locations are resolved once per distinct string and regions once per distinct
coordinate pair, never per post; posts get their region through one join on
the location string.

Point-in-polygon is an even-odd ray test. Polygon edges are cut into
latitude bands and joined to points on the band id, so a point is tested only
against edges that can cross its horizontal ray; no point is paired with
every edge or every polygon.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.lookup import broadcast_if_source_bounded
from hustings.functions.text import trim_space
from hustings.operators.normalize import dedupe_posts


@dataclass(frozen=True)
class Box:
    """An inclusive longitude/latitude rectangle."""

    lng_min: float
    lng_max: float
    lat_min: float
    lat_max: float


# The national bounding box: points outside it are rejected before any polygon test.
NATIONAL_BOX = Box(96.8168, 159.1092, -43.7405, -9.1422)

# Height, in degrees, of the latitude bands edges are bucketed into.
BAND_DEGREES = 0.5


def new_locations(posts: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct non-null post locations the cache does not hold (a cached miss counts as held)."""
    locs = posts.select("location").where(F.col("location").isNotNull()).distinct()
    return locs.join(cache.select("location").where(F.col("location").isNotNull()), "location", "left_anti")


def geocode_locations(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates of each location's best gazetteer match (lowest rank), or nulls for a miss.

    Both sides are compared trimmed and lower-cased; the gazetteer is reduced
    to its best row per key and broadcast after a size check.
    """
    best = (gazetteer.groupBy(F.lower(trim_space(F.col("place"))).alias("key"))
            .agg(F.min(F.struct("rank", "lat", "lng")).alias("b"))
            .select("key", F.col("b.lat").alias("lat"), F.col("b.lng").alias("lng")))
    keyed = locations.withColumn("key", F.lower(trim_space(F.col("location"))))
    joined = keyed.join(broadcast_if_source_bounded(best, gazetteer), "key", "left")
    return joined.select("location", "lat", "lng")


def append_rows(target: DataFrame, rows: DataFrame, key: str | None = None) -> DataFrame:
    """``target`` plus the rows of ``rows`` whose key it lacks (null keys never match); repeats in ``rows`` stay."""
    if key is None:
        return target.unionByName(rows)
    return target.unionByName(rows.join(target.select(key), key, "left_anti"))


def merge_location_caches(main: DataFrame, other: DataFrame) -> DataFrame:
    """``main`` unchanged plus every row of ``other`` whose location ``main`` lacks (null matches null)."""
    held = main.select(F.col("location").alias("held")).distinct()
    extra = other.join(held, other["location"].eqNullSafe(held["held"]), "left_anti")
    return main.unionByName(extra)


def dedupe_locations(cache: DataFrame, order_col: str | None = None) -> DataFrame:
    """One row per location string: the first row by ``order_col`` (or the smallest coordinates)."""
    if order_col:
        pick = F.min_by(F.struct("lat", "lng"), F.col(order_col))
    else:
        pick = F.min(F.struct("lat", "lng"))
    return (cache.groupBy("location").agg(pick.alias("c"))
            .select("location", F.col("c.lat").alias("lat"), F.col("c.lng").alias("lng")))


def cached_coordinates(cache: DataFrame, order_col: str | None = None) -> DataFrame:
    """One coordinate pair per location, from its first cache row that has coordinates."""
    found = cache.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("location").isNotNull())
    return dedupe_locations(found, order_col)


def attach_coordinates(posts: DataFrame, cache: DataFrame, order_col: str | None = None) -> DataFrame:
    """Posts whose exact location string has cached coordinates: ``id, location, lat, lng``.

    The coordinates (one row per cached location) are broadcast when the cache
    is within the broadcast bound, so a very common location does not gather
    its posts into one task.
    """
    coords = broadcast_if_source_bounded(cached_coordinates(cache, order_col), cache)
    return posts.select("id", "location").join(coords, "location", "inner").select("id", "location", "lat", "lng")


def region_edges(regions: DataFrame, band: float = BAND_DEGREES) -> DataFrame:
    """Every polygon edge, once per latitude band it spans.

    Columns: ``region, ordinal, ring, band, lng1, lat1, lng2, lat2``. A
    region's rings (outer boundaries, islands and holes alike) are numbered so
    that the even-odd count runs per ring.
    """
    rings = regions.select("region", "ordinal", F.posexplode("rings").alias("ring", "pts"))
    edges = rings.select(
        "region", "ordinal", "ring",
        F.explode(F.arrays_zip(F.slice("pts", 1, F.size("pts") - 1).alias("a"),
                               F.slice("pts", 2, F.size("pts")).alias("b"))).alias("e"))
    flat = edges.select("region", "ordinal", "ring",
                        F.col("e.a.lng").alias("lng1"), F.col("e.a.lat").alias("lat1"),
                        F.col("e.b.lng").alias("lng2"), F.col("e.b.lat").alias("lat2"))
    lo = F.floor(F.least("lat1", "lat2") / band).cast("bigint")
    hi = F.floor(F.greatest("lat1", "lat2") / band).cast("bigint")
    return flat.withColumn("band", F.explode(F.sequence(lo, hi)))


def point_in_region(points: DataFrame, regions: DataFrame, box: Box = NATIONAL_BOX,
                    band: float = BAND_DEGREES) -> DataFrame:
    """For each distinct ``(lat, lng)``, the region strictly containing it, lowest ordinal first.

    A point outside ``box`` gets null. A region contains a point when the point
    lies strictly inside an odd number of its rings and on none of its edges.
    """
    pts = points.select("lat", "lng").where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).distinct()
    in_box = ((F.col("lng") >= box.lng_min) & (F.col("lng") <= box.lng_max)
              & (F.col("lat") >= box.lat_min) & (F.col("lat") <= box.lat_max))
    candidates = pts.where(in_box).withColumn("band", F.floor(F.col("lat") / band).cast("bigint"))
    edges = region_edges(regions, band)
    # An edge lying wholly west of the point can neither cross its eastward ray nor touch it.
    pairs = candidates.join(edges, (candidates["band"] == edges["band"])
                            & (candidates["lng"] <= F.greatest(edges["lng1"], edges["lng2"])))
    px, py = F.col("lng"), F.col("lat")
    x1, y1, x2, y2 = F.col("lng1"), F.col("lat1"), F.col("lng2"), F.col("lat2")
    spans = (y1 > py) != (y2 > py)
    crossing_x = (x2 - x1) * (py - y1) / F.when(spans, y2 - y1) + x1
    crosses = spans & (px < crossing_x)
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    on_edge = ((cross == 0) & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
               & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))
    per_ring = (pairs.groupBy("lat", "lng", "region", "ordinal", "ring")
                .agg(F.sum(F.when(crosses, 1).otherwise(0)).alias("crossings"),
                     F.max(F.when(on_edge, 1).otherwise(0)).alias("touches")))
    per_region = (per_ring.groupBy("lat", "lng", "region", "ordinal")
                  .agg(F.sum(F.col("crossings") % 2).alias("inside_rings"),
                       F.max("touches").alias("touches"))
                  .where((F.col("inside_rings") % 2 == 1) & (F.col("touches") == 0)))
    best = per_region.groupBy("lat", "lng").agg(F.min_by("region", "ordinal").alias("region"))
    return pts.join(best, ["lat", "lng"], "left").select("lat", "lng", "region")


def attach_region(posts: DataFrame, location_regions: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """Every post with the region of its location string (null when unresolved).

    ``location_regions`` has one row per cached location; with ``cache`` given
    it is broadcast when the cache is within the broadcast bound, so posts are
    not shuffled by location (a very common location would otherwise gather
    its posts into one task). Beyond the bound adaptive execution splits
    skewed partitions.
    """
    resolved = location_regions.select("location", "region")
    if cache is not None:
        resolved = broadcast_if_source_bounded(resolved, cache)
    return posts.join(resolved, "location", "left")


def location_regions(cache: DataFrame, regions: DataFrame, order_col: str | None = None,
                     box: Box = NATIONAL_BOX) -> DataFrame:
    """Region of each cached location with coordinates: ``location, lat, lng, region``."""
    coords = cached_coordinates(cache, order_col)
    resolved = point_in_region(coords, regions, box)
    return coords.join(resolved, ["lat", "lng"], "left")


@dataclass
class GeoResult:
    """Located mentions and the cache rows geocoded for locations seen for the first time."""

    located: DataFrame
    new_cache_rows: DataFrame


def geo_enrich(mentions: DataFrame, cache: DataFrame, gazetteer: DataFrame, regions: DataFrame,
               box: Box = NATIONAL_BOX) -> GeoResult:
    """Resolve each mention's author location to a region.

    Steps: keep the first row per post id; find locations the cache lacks;
    geocode them against the gazetteer (a miss is recorded with null
    coordinates); resolve every cached coordinate pair to a region; attach
    the region to every post by its exact location string. The cache's own
    row order (``cache_seq`` when present) decides a location's first row;
    new rows come after all stored ones.
    """
    posts = dedupe_posts(mentions, keep="first")
    # The same first rows without their texts, so that listing the locations does not move whole posts.
    placed = dedupe_posts(mentions.select("id", "location", "ingest_seq"), keep="first")
    fresh = geocode_locations(new_locations(placed, cache), gazetteer)
    order_col = "cache_seq" if "cache_seq" in cache.columns else None
    if order_col:
        tail = fresh.withColumn("cache_seq", F.lit(None).cast("bigint"))
        full = cache.select("location", "lat", "lng", "cache_seq").unionByName(tail).withColumn(
            "cache_seq", F.coalesce("cache_seq", F.lit(2**62).cast("bigint")))
    else:
        full = cache.select("location", "lat", "lng").unionByName(fresh)
    resolved = location_regions(full, regions, order_col, box)
    located = attach_region(posts, resolved, full)
    return GeoResult(located.select(*posts.columns, "region"), fresh)
