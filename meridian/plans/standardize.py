"""Standardization of the raw region and place layers.

Region layer: parse GeoJSON text, bring every row to EPSG:4326, repair invalid
shapes (even-odd interior), snake-case the column names, drop shapes that are
empty after repair (NULL geometries stay).

Place layer: decode WKB points (either byte order), bring rows to EPSG:4326,
snake-case names, drop NULL, empty (NaN) and invalid (infinite) points.

Both cleaners return the engine's internal form (geometry struct, or ``_x`` /
``_y`` degree columns for points); the ``*_output`` functions give the
published form with 2D WKB geometry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import is_empty, parse_geojson, point
from ..functions.wkb import geometry_to_wkb, point_wkb, wkb_point
from ..operators.columns import snake_case_columns
from ..operators.crs import normalize_geometry_crs, normalize_xy_crs
from ..operators.repair import repair_geometries
from ..session import spread

REGION_HELPERS = ("_was_valid", "_is_valid", "_planar_area")
PLACE_HELPERS = ("_x", "_y", "_pt")


def parse_regions(raw: DataFrame) -> DataFrame:
    """Raw region rows with column names snake-cased and geometry text parsed.

    Adds ``_geojson_ok`` (False when the text is not readable GeoJSON).
    """
    df = spread(snake_case_columns(raw))
    parsed = parse_geojson(F.col("geometry"))
    return df.withColumn("_geojson_ok", F.col("geometry").isNull() | parsed.isNotNull()).withColumn("geometry", parsed)


def clean_regions(raw: DataFrame, *, repair: bool = True) -> DataFrame:
    """Standardized region layer in internal form.

    Columns: the renamed attribute columns, ``crs`` = 'EPSG:4326', geometry
    struct in degrees, plus ``_was_valid`` / ``_is_valid`` validity flags from
    the repair step.
    """
    df = parse_regions(raw).drop("_geojson_ok")
    df = normalize_geometry_crs(df)
    df = repair_geometries(df) if repair else df.withColumn("_was_valid", F.lit(None).cast("boolean")).withColumn("_is_valid", F.lit(None).cast("boolean"))
    g = F.col("geometry")
    return df.where(g.isNull() | ~is_empty(g))


def regions_output(clean: DataFrame) -> DataFrame:
    """Published region layer: attributes unchanged, geometry as 2D WKB in degrees."""
    cols = [c for c in clean.columns if c not in REGION_HELPERS]
    return clean.select(*[geometry_to_wkb(F.col(c)).alias(c) if c == "geometry" else F.col(c) for c in cols])


def decode_places(raw: DataFrame) -> DataFrame:
    """Raw place rows, names snake-cased, with ``_pt`` = decoded WKB struct."""
    df = spread(snake_case_columns(raw))
    return df.withColumn("_pt", wkb_point(F.col("geometry")))


def place_flags(df: DataFrame):
    """(null, empty, invalid) flag columns of decoded places (stored coordinates).

    Empty: a point with NaN coordinates.  Invalid: an infinite coordinate or
    bytes that are not a 2D geometry.  Coordinates out of lon/lat range are valid.
    """
    pt = F.col("_pt")
    is_null = F.col("geometry").isNull()
    decoded = pt["ok"]
    empty = ~is_null & decoded & (F.isnan(pt["x"]) | F.isnan(pt["y"]))
    infinite = (F.abs(pt["x"]) == float("inf")) | (F.abs(pt["y"]) == float("inf"))
    invalid = ~is_null & (~decoded | (~empty & infinite))
    return is_null, empty, invalid


def clean_places(raw: DataFrame) -> DataFrame:
    """Standardized place layer in internal form: attributes, crs, ``_x``, ``_y`` degrees."""
    df = decode_places(raw)
    is_null, empty, invalid = place_flags(df)
    df = df.where(~is_null & ~empty & ~invalid)
    df = df.withColumn("_x", F.col("_pt.x")).withColumn("_y", F.col("_pt.y")).drop("_pt")
    return normalize_xy_crs(df, "_x", "_y")


def places_output(clean: DataFrame) -> DataFrame:
    """Published place layer: attributes unchanged, geometry as little-endian 2D WKB."""
    cols = [c for c in clean.columns if c not in PLACE_HELPERS]
    return clean.select(*[point_wkb(F.col("_x"), F.col("_y")).alias(c) if c == "geometry" else F.col(c) for c in cols])


def places_geometry(clean: DataFrame) -> DataFrame:
    """Clean places with geometry as the point struct (for geometry-generic operators)."""
    return clean.withColumn("geometry", point(F.col("_x"), F.col("_y")))
