"""Points that lie in the holes of regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import make_geometry
from .spatial_join import spatial_join


def points_in_holes(points: DataFrame, regions: DataFrame, *, x: str, y: str) -> DataFrame:
    """One row per (point row, region row) where the point lies strictly inside a hole of the region.

    A point that the region covers all the same, such as one on the hole's edge
    or on an island in the hole, gives no row.  Holes are joined as polygons of
    their own; only the points found there are then joined with the regions
    they may belong to.  ``regions`` must be materialized, as its rows are
    numbered, and has its shape in ``geometry``; column names of the two sides
    must not clash.  Repeated rows on either side repeat pairs.
    """
    numbered = regions.withColumn("_region", F.monotonically_increasing_id())
    inner = F.flatten(F.transform("geometry.polygons", lambda part: F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))))
    holes = numbered.select(*[c for c in numbered.columns if c != "geometry"], F.posexplode(inner).alias("_hole", "ring")).select(
        "*", make_geometry(F.lit("Polygon"), polygons=F.array(F.array("ring"))).alias("geometry")).drop("ring")
    found = spatial_join(points.withColumn("_point", F.monotonically_increasing_id()), holes, x=x, y=y, region_key=["_region", "_hole"])
    found = found.drop("_rid", "_hole", "_side").dropDuplicates(["_point", "_region"]).checkpoint()

    around = numbered.join(found.select("_region").distinct(), "_region", "left_semi").select(F.col("_region").alias("_other"), "geometry")
    covered = spatial_join(found.select("_point", "_region", x, y), around, x=x, y=y, region_key=["_other"]).where("_region = _other")
    return found.join(covered.select("_point", "_region"), ["_point", "_region"], "left_anti").drop("_point", "_region")
