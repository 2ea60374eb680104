"""Both layers as a pyramid of web map tiles."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import WEB_MERCATOR_MAX_LAT, WEB_MERCATOR_RADIUS, bbox, lonlat_to_mercator_xy, planar_area, point
from ..operators.crs import to_web_mercator, to_wgs84
from ..operators.overlay import clipped
from ..operators.window_layout import BOX
from ..session import work_path
from ..sources.geojson import feature_json, output_size_mb
from . import layers
from .publish_jobs import WEB_PLACE_FIELDS, WEB_REGION_FIELDS

log = logging.getLogger(__name__)

TILE = ["zoom", "tile_x", "tile_y"]
# Half the width and height of the map in metres.
_WIDE = math.pi * WEB_MERCATOR_RADIUS
_HIGH = math.asinh(math.tan(math.radians(WEB_MERCATOR_MAX_LAT))) * WEB_MERCATOR_RADIUS
_GRID = 2.0**-10  # metres, to which cuts are rounded
_FEATURES = 50_000  # of a tile in one file, and places that one task writes at most


def _number(share: Column, count: Column) -> Column:
    """Tile that holds a place at a ``share`` of the map's width or height; the map's far edge belongs to the last tile."""
    return F.least(F.floor(share * count), count - 1).cast("int")


def tile_places(places: DataFrame, zooms: Iterable[int]) -> DataFrame:
    """Each place (``_x``, ``_y`` in degrees) once for every zoom, with its tile; places off the map are left out."""
    xy, count = lonlat_to_mercator_xy(F.struct(F.col("_x").alias("x"), F.col("_y").alias("y"))), F.expr("shiftleft(1, zoom)")
    on_map = F.col("_x").between(-180, 180) & F.col("_y").between(-WEB_MERCATOR_MAX_LAT, WEB_MERCATOR_MAX_LAT)
    return (places.filter(on_map).withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
            .withColumn("tile_x", _number((F.col("_x") + 180) / 360, count)).withColumn("tile_y", _number((1 - xy["y"] / _HIGH) / 2, count)))


def tile_regions(regions: DataFrame, zooms: Iterable[int]) -> DataFrame:
    """Each region's part in every tile where it has an area, with ``geometry`` in Web Mercator metres.

    Only regions that cross a tile's border are cut.
    """
    flat = regions.filter(F.size("geometry.polygons") > 0).withColumn("geometry", to_web_mercator(F.col("geometry")))
    boxed = flat.select("*", F.inline(F.array(bbox(F.col("geometry"))))).withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    count = F.expr("shiftleft(1, zoom)")

    def numbers(low: Column, high: Column) -> Column:
        """Tiles between two shares of the map that may lie beyond it."""
        first, last = F.greatest(F.floor(low * count), F.lit(0)), F.least(F.floor(high * count), count - 1)
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<long>"))

    x = boxed.withColumn("tile_x", F.explode(numbers((F.col("xmin") / _WIDE + 1) / 2, (F.col("xmax") / _WIDE + 1) / 2)))
    pairs = x.withColumn("tile_y", F.explode(numbers((1 - F.col("ymax") / _HIGH) / 2, (1 - F.col("ymin") / _HIGH) / 2)))
    width, height = 2 * _WIDE / count, 2 * _HIGH / count
    frame = [F.col("tile_x") * width - _WIDE, _HIGH - (F.col("tile_y") + 1) * height, (F.col("tile_x") + 1) * width - _WIDE, _HIGH - F.col("tile_y") * height]
    whole = (F.col("xmin") >= frame[0]) & (F.col("ymin") >= frame[1]) & (F.col("xmax") <= frame[2]) & (F.col("ymax") <= frame[3])
    columns = [*regions.columns, *TILE]
    cut = pairs.filter(~whole).withColumn("key", F.monotonically_increasing_id()).checkpoint()
    parts = clipped(cut.select("key", F.col("geometry.polygons").alias("polygons"), *[edge.alias(c) for edge, c in zip(frame, BOX)]), _GRID)
    found = pairs.filter(whole).select(columns).unionByName(cut.drop("geometry").join(parts, "key").select(columns))
    return (found.filter(planar_area(F.col("geometry")) > 0)
            .withColumns({"tile_x": F.col("tile_x").cast("int"), "tile_y": F.col("tile_y").cast("int")}))


def write_tiles(regions: DataFrame, places: DataFrame, zooms: Iterable[int], files: int, path: str) -> None:
    """Write a folder for each tile with its features as GeoJSON in degrees, one a line, in gzip files; tiles with many features get several.

    ``regions`` come cut to their tiles.  Places belong to a tile of every zoom and
    take most of the room, so each moves once and is repeated only where it is
    written.  About ``files`` tasks write either layer.
    """
    crowded = regions.groupBy(*TILE).agg(F.ceil(F.count("*") / _FEATURES).alias("pieces")).filter("pieces > 1")
    shapes = (regions.join(F.broadcast(crowded), TILE, "left")
              .repartition(files, *TILE, F.pmod(F.xxhash64("geometry"), F.coalesce("pieces", F.lit(1)))).withColumn("geometry", to_wgs84(F.col("geometry"))))
    placed = tile_places(places, [max(zooms)]).repartitionByRange(files, "tile_x", "tile_y", "_x", "_y").drop(*TILE)
    points = placed.withColumn("geometry", point(F.col("_x"), F.col("_y")))

    def features(table: DataFrame, layer: str, fields: list[str], keep: list[str]) -> DataFrame:
        return feature_json(table.withColumn("layer", F.lit(layer)), properties=["layer", *[c for c in fields if c in table.columns]], keep=keep)

    repeated = tile_places(features(points, "places", WEB_PLACE_FIELDS, ["_x", "_y"]), zooms).select(*TILE, "feature")
    both = features(shapes, "regions", WEB_REGION_FIELDS, TILE).unionByName(repeated)
    both.write.mode("overwrite").option("compression", "gzip").partitionBy(*TILE).text(path)


def publish_map_tiles(spark: SparkSession, data_dir: str, zooms: Iterable[int] = range(7), path: str | None = None) -> DataFrame:
    """Publish both standardized layers as map tiles and count the features of each tile."""
    zooms, target = list(zooms), path or work_path(spark, "tiles")
    regions = tile_regions(layers.regions(spark, data_dir).select(*WEB_REGION_FIELDS, "geometry"), zooms).checkpoint()
    places = layers.places(spark, data_dir).select(*WEB_PLACE_FIELDS, "_x", "_y")
    smallest = tile_places(places, [max(zooms)]).groupBy(*TILE).count().withColumnRenamed("zoom", "deepest").checkpoint()
    total = smallest.agg(F.sum("count")).first()[0] or 0
    # Few places can still have thousands of tiles, which all cores then write.
    write_tiles(regions, places, zooms, max(spark.sparkContext.defaultParallelism, math.ceil(total / _FEATURES)), target)
    log.info("wrote %s: %.3f MB", target, output_size_mb(spark, target))
    # A tile holds what the tiles in it hold.
    outer = [F.expr(f"shiftright({c}, deepest - zoom)").alias(c) for c in TILE[1:]]
    n_places = (smallest.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms)))).select("zoom", *outer, "count")
                .groupBy(*TILE).agg(F.sum("count").alias("n_places")))
    n_regions = regions.groupBy(*TILE).agg(F.count("*").alias("n_regions"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return n_regions.join(n_places, TILE, "full").select(*TILE, none("n_regions"), none("n_places"))
