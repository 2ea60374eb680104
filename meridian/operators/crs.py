"""Coordinate reference systems: labelling and WGS84 / Web Mercator conversion.

Only the two systems the layers use are supported; any other label fails the
job with its name (the check runs inside the plan, so no extra pass is made).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import (
    map_vertices,
    mercator_to_lonlat_xy,
    lonlat_to_mercator_xy,
)

WGS84 = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"
SUPPORTED_CRS = (WGS84, WEB_MERCATOR)


def _checked(crs: Column, value: Column) -> Column:
    bad = crs.isNotNull() & ~crs.isin(*SUPPORTED_CRS)
    return F.when(bad, F.raise_error(F.concat(F.lit("unsupported CRS: "), crs))).otherwise(value)


def normalize_geometry_crs(df: DataFrame, geometry: str = "geometry", crs: str = "crs") -> DataFrame:
    """Bring a geometry-struct layer to EPSG:4326 row by row.

    NULL crs means degrees (labelled EPSG:4326); EPSG:3857 vertices are
    converted from metres; the crs column becomes 'EPSG:4326'.
    """
    c = F.col(crs)
    g = F.col(geometry)
    converted = F.when(c == WEB_MERCATOR, map_vertices(g, mercator_to_lonlat_xy)).otherwise(g)
    return df.withColumn(geometry, _checked(c, converted)).withColumn(crs, F.lit(WGS84))


def normalize_xy_crs(df: DataFrame, x: str, y: str, crs: str = "crs") -> DataFrame:
    """Same as :func:`normalize_geometry_crs` for a point layer held as x/y columns."""
    c = F.col(crs)
    p = mercator_to_lonlat_xy(F.struct(F.col(x).alias("x"), F.col(y).alias("y")))
    is_merc = c == WEB_MERCATOR
    return (
        df.withColumn(x, _checked(c, F.when(is_merc, p["x"]).otherwise(F.col(x))))
        .withColumn(y, F.when(is_merc, p["y"]).otherwise(F.col(y)))
        .withColumn(crs, F.lit(WGS84))
    )


def to_web_mercator(g: Column) -> Column:
    """Geometry in degrees -> Web Mercator metres (latitude clamped)."""
    return map_vertices(g, lonlat_to_mercator_xy)


def to_wgs84(g: Column) -> Column:
    """Geometry in Web Mercator metres -> degrees."""
    return map_vertices(g, mercator_to_lonlat_xy)
