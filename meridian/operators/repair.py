"""Validity flags and even-odd repair of a region layer.

A quick check of every row finds the invalid ones.  Their edges are overlaid, and
the area that lies within an odd number of rings takes the old shape's place.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrow_geometry import rows_from_arrow
from ..functions.geometry import make_geometry, planar_area
from ..session import shared_dir
from . import planar
from .overlay import covered_area, ring_edges

_GRID = 2.0**-38  # new corners are rounded to this many units


@F.arrow_udf(T.BooleanType())
def _valid_udf(geoms: pa.Array) -> pa.Array:
    return pa.array([planar.is_valid(g) for g in rows_from_arrow(geoms)], pa.bool_())


def is_valid(g: Column) -> Column:
    """OGC validity of a geometry struct (planar; NULL is not valid, empty is valid)."""
    return _valid_udf.asNondeterministic()(g)


def repair_geometries(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Replace invalid geometries by the even-odd interior of all their rings.

    Adds ``_was_valid``, ``_is_valid`` (after repair) and ``_planar_area``
    (square units of the result).  NULL stays NULL and counts as invalid.
    Corners and points that are not finite are left out of repaired shapes.
    """
    shared_dir(df.sparkSession)
    g = F.col(geometry)
    flagged = df.withColumn("_was_valid", F.coalesce(is_valid(g), F.lit(False))).checkpoint()
    fine = flagged.filter(F.col("_was_valid") | g.isNull()).withColumn("_is_valid", F.col("_was_valid"))
    broken = flagged.filter(~F.col("_was_valid") & g.isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    if not broken.isEmpty():
        finite = lambda points: F.filter(points, lambda p: (F.abs(p["x"]) < float("inf")) & (F.abs(p["y"]) < float("inf")))
        rings = F.transform(g["polygons"], lambda part: F.filter(F.transform(part, finite), lambda ring: F.size(ring) > 0))
        area = covered_area(broken.select(F.col("_row").alias("key"), F.inline(ring_edges(rings))), _GRID, odd=True)
        polygons = F.coalesce(F.col("_area.polygons"), F.filter(g["polygons"], lambda part: F.lit(False)))
        kind = F.when(F.size(g["polygons"]) == 0, g["kind"]).when(F.size(polygons) > 1, "MultiPolygon").otherwise("Polygon")
        repaired = make_geometry(kind, finite(g["points"]), F.transform(g["lines"], finite), polygons)
        fixed = (broken.join(area.select(F.col("key").alias("_row"), F.col("geometry").alias("_area")), "_row", "left")
                 .withColumn(geometry, repaired).select(*flagged.columns).withColumn("_is_valid", is_valid(g)))
        fine = fine.unionByName(fixed)
    return fine.withColumn("_planar_area", planar_area(g))
