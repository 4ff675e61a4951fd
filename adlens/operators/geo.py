"""Geo enrichment: geohash cells of log events and the business areas of each cell.

A cell's areas come from the cell cache when it holds the cell, otherwise from
the latest usable stored geocoder reply for that cell.  Cells are resolved
once per cell, not once per event: events meet the cell table in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import cell_indices, geohash_of_indices, in_service_area, parsed_coordinates
from adlens.sources.geocoder import extract_business_areas

CELL_PRECISION = 8
# Business-area placeholders: "unknown region" (outside the service area) and
# "no business area" (inside it, but the cell has no area or is unresolved).
UNKNOWN_REGION = "未知区域"
NO_BUSINESS_AREA = "没有商业圈"


def with_geo_cell(log: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Add ``geohash``: the row's cell, or null when the row is out of area.

    Coordinates are parsed once and scaled once, each in its own projection,
    so the forty bit extractions of the cell text read plain columns.
    """
    lon, lat = parsed_coordinates(
        F.coalesce(F.col("long"), F.lit("")), F.coalesce(F.col("lat"), F.lit(""))
    )
    located = log.withColumn("_lon", lon).withColumn("_lat", lat)
    x, y = cell_indices(F.col("_lat"), F.col("_lon"), precision)
    indexed = located.withColumn("_gx", x).withColumn("_gy", y)
    cell = F.when(
        in_service_area(F.col("_lon"), F.col("_lat")),
        geohash_of_indices(F.col("_gx"), F.col("_gy"), precision),
    )
    return indexed.withColumn("geohash", cell).drop("_lon", "_lat", "_gx", "_gy")


def assign_geo_cells(log: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """In-area events with their cell: ``sessionid, long, lat, geohash``."""
    return (
        with_geo_cell(log.select("sessionid", "long", "lat"), precision)
        .where(F.col("geohash").isNotNull())
    )


def latest_reply_areas(replies: DataFrame) -> DataFrame:
    """Per cell, the business areas of its latest usable reply (``geohash, areas``)."""
    return (
        extract_business_areas(replies, keep=["geohash", "fetched_at"])
        .groupBy("geohash")
        .agg(F.max_by("areas", "fetched_at").alias("areas"))
    )


def cell_areas(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Every resolvable cell with its areas: cached cells first, then cells known from replies."""
    cached = cache.select("geohash", "areas")
    from_replies = latest_reply_areas(replies).join(cached.select("geohash"), "geohash", "left_anti")
    return cached.unionByName(from_replies)


def _cell_join_key(cell: Column, salt_cols: list[str]) -> Column:
    # Out-of-area rows have no cell; give them distinct keys that match no
    # cell so they spread over the shuffle instead of piling into one task.
    return F.coalesce(cell, F.concat(F.lit("~"), F.xxhash64(*salt_cols).cast("string")))


def lookup_business_areas(log_with_cell: DataFrame, cells: DataFrame) -> DataFrame:
    """Attach ``areas`` of each row's cell: null when out of area or unresolved.

    Out-of-area rows get spread keys that match no cell, so a shuffle never
    sends them to one task.
    """
    side = cells.select(F.col("geohash").alias("_cell"), F.col("areas"))
    salt = [c for c in ("sessionid", "long", "lat") if c in log_with_cell.columns]
    keyed = log_with_cell.withColumn("_cell_key", _cell_join_key(F.col("geohash"), salt))
    return keyed.join(side, F.col("_cell_key") == F.col("_cell"), "left").drop("_cell_key", "_cell")


def area_tags(geohash_col: Column, areas_col: Column) -> Column:
    """Business-area tags of a row as ``array<struct<tag, weight>>``.

    Out of area: ``未知区域`` weight 0.  In area with areas: each name,
    weight 1.  Otherwise: ``没有商业圈`` weight 0.
    """

    def placeholder(name: str) -> Column:
        return F.array(F.struct(F.lit(name).alias("tag"), F.lit(0).alias("weight")))

    named = F.transform(areas_col, lambda a: F.struct(a.alias("tag"), F.lit(1).alias("weight")))
    return (
        F.when(geohash_col.isNull(), placeholder(UNKNOWN_REGION))
        .when(F.coalesce(F.size(areas_col), F.lit(0)) > 0, named)
        .otherwise(placeholder(NO_BUSINESS_AREA))
    )


def area_names(geohash_col: Column, areas_col: Column) -> Column:
    """The area groups of a row as ``array<string>`` (names or one placeholder)."""
    return F.transform(area_tags(geohash_col, areas_col), lambda t: t["tag"])


def pending_geo_cells(log: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Cells of in-area rows with neither a cached area nor a usable reply, with row counts."""
    counts = (
        assign_geo_cells(log)
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = cache.select("geohash").unionByName(
        extract_business_areas(replies, keep=["geohash"]).select("geohash")
    )
    return counts.join(known, "geohash", "left_anti")


def refresh_geo_cells(log: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """The cache plus every uncached in-area cell of the log that a usable reply resolves.

    Cells without a usable reply are not added, so a later reply can still
    resolve them; an empty area list is cached as "no area".
    """
    cached = cache.select("geohash", "areas")
    wanted = (
        assign_geo_cells(log)
        .select("geohash")
        .distinct()
        .join(cached.select("geohash"), "geohash", "left_anti")
    )
    resolved = latest_reply_areas(replies).join(wanted, "geohash", "left_semi")
    return cached.unionByName(resolved)
