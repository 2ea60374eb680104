"""What changed between successive versions of the same feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import all_vertices


def same_shape(a: Column, b: Column, tolerance: float) -> Column:
    """Whether two geometries have the same kind, parts, rings and vertices, none moved by more than ``tolerance``; null equals null only."""
    sizes = lambda g: F.transform(g["polygons"], lambda part: F.transform(part, F.size))
    lines = lambda g: F.transform(g["lines"], F.size)
    moved = F.exists(F.zip_with(all_vertices(a), all_vertices(b), lambda p, q: F.hypot(p["x"] - q["x"], p["y"] - q["y"]) > tolerance), lambda far: far)
    alike = (a["kind"] == b["kind"]) & (sizes(a) == sizes(b)) & (lines(a) == lines(b)) & (F.size(a["points"]) == F.size(b["points"]))
    return F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).otherwise(alike & ~moved)


def change_log(versions: DataFrame, key: str, order: list[str], compared: list[str], tolerance: float, geometry: str = "geometry") -> DataFrame:
    """Number the versions of each ``key`` from 1 in ``order`` and list, by name, the ``compared`` columns that differ from the version before.

    Values are compared exactly, and null equals null only; ``geometry`` by shape.
    The first version has an empty list.
    """
    window = Window.partitionBy(key).orderBy(*order)
    before = versions.withColumn("version", F.row_number().over(window)).withColumn("_before", F.lag(F.struct(*compared)).over(window))
    old = lambda c: F.col("_before")[c]
    differs = [F.when(~(same_shape(F.col(c), old(c), tolerance) if c == geometry else F.col(c).eqNullSafe(old(c))), F.lit(c)) for c in sorted(compared)]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return before.withColumn("changed", changed).drop("_before")
