"""Window queries over the standardized region layer, answered from its stored layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import all_vertices, bbox, planar_area
from ..functions.wkb import geometry_to_wkb
from ..operators.overlay import clipped
from ..operators.window_layout import BOX, cells, windows_met, write_layout
from ..session import work_path
from ..sources.tables import read_table
from . import layers

DEFAULT_ENVELOPE = (-141.0, 41.0, -52.0, 84.0)


def within(g: F.Column, xmin, ymin, xmax, ymax) -> F.Column:
    """True when every point of ``g`` lies in the closed rectangle and some point in its interior.

    For an areal feature bounding-box containment decides; a point or line
    must also have a vertex (or a segment midpoint) strictly inside.  NULL,
    empty and inverted rectangles give False.
    """
    b = bbox(g)
    closed = (b["xmin"] >= xmin) & (b["xmax"] <= xmax) & (b["ymin"] >= ymin) & (b["ymax"] <= ymax)
    areal = F.size(g["polygons"]) > 0

    def strictly(p):
        return (p["x"] > xmin) & (p["x"] < xmax) & (p["y"] > ymin) & (p["y"] < ymax)

    vertices = all_vertices(g)
    mids = F.flatten(F.transform(g["lines"], lambda ln: F.transform(
        F.arrays_zip(F.slice(ln, 1, F.greatest(F.size(ln) - 1, F.lit(0))), F.slice(ln, 2, F.greatest(F.size(ln) - 1, F.lit(0)))),
        lambda z: F.struct(((z["0"]["x"] + z["1"]["x"]) / 2).alias("x"), ((z["0"]["y"] + z["1"]["y"]) / 2).alias("y")))))
    interior = areal | F.exists(vertices, strictly) | F.exists(mids, strictly)
    ok = (F.lit(xmin) <= F.lit(xmax)) & (F.lit(ymin) <= F.lit(ymax))
    return F.coalesce(ok & b.isNotNull() & closed & interior, F.lit(False))


def within_envelope(spark: SparkSession, data_dir: str, envelope=DEFAULT_ENVELOPE) -> DataFrame:
    """Region features lying wholly within a lon/lat rectangle (repeats kept).

    The comparison with the stored boxes reaches the scan of the layout, so
    Parquet statistics skip files outside the rectangle.
    """
    xmin, ymin, xmax, ymax = (float(v) for v in envelope)
    boxed = (F.col("xmin") >= xmin) & (F.col("ymin") >= ymin) & (F.col("xmax") <= xmax) & (F.col("ymax") <= ymax)
    return layers.region_layout(spark, data_dir).where(boxed & within(F.col("geometry"), xmin, ymin, xmax, ymax)).select("ne_id", "adm1_code", "name")


def envelope_region_count(spark: SparkSession, data_dir: str, envelope=DEFAULT_ENVELOPE) -> DataFrame:
    """Number of standardized regions within a fixed rectangle, with the rectangle."""
    xmin, ymin, xmax, ymax = (float(v) for v in envelope)
    n = within_envelope(spark, data_dir, envelope).agg(F.count(F.lit(1)).alias("region_count"))
    return n.select(F.lit(xmin).alias("xmin"), F.lit(ymin).alias("ymin"), F.lit(xmax).alias("xmax"),
                    F.lit(ymax).alias("ymax"), "region_count")


def envelope_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every query window, the regions lying wholly within it."""
    windows = read_table(spark, data_dir, "query_windows")
    proper = windows.where((F.col("xmin") <= F.col("xmax")) & (F.col("ymin") <= F.col("ymax")))
    areal = F.size("geometry.polygons") > 0
    # Boxes decide for areas, so only points and lines travel with their geometry.
    boxes = layers.region_layout(spark, data_dir).select(*BOX, areal.alias("areal"), F.when(~areal, F.col("geometry")).alias("geometry"))
    edges = [F.col(f"window.{c}") for c in BOX]
    hits = windows_met(boxes, proper).where(_holds(*edges) & (F.col("areal") | within(F.col("geometry"), *edges)))
    counts = hits.groupBy(F.col("window.window_id").alias("window_id")).agg(F.count(F.lit(1)).alias("region_count"))
    return windows.select("window_id", "label").join(counts, "window_id", "left").select(
        "window_id", "label", F.coalesce("region_count", F.lit(0)).cast("bigint").alias("region_count"))


def _holds(xmin: F.Column, ymin: F.Column, xmax: F.Column, ymax: F.Column) -> F.Column:
    """Whether a rectangle holds the whole box of a stored region."""
    return (F.col("xmin") >= xmin) & (F.col("ymin") >= ymin) & (F.col("xmax") <= xmax) & (F.col("ymax") <= ymax)


def extracts(layout: DataFrame, windows: DataFrame) -> DataFrame:
    """The part of each stored region that lies in each window: the pair's columns with ``geometry`` cut, ``whole`` and ``planar_area``.

    Only parts with an area count.  Windows without width or height have none.
    Regions wholly within a window are returned as they are; the edges of the
    others are overlaid with the window's frame.
    """
    proper = windows.where((F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")))
    edges = [F.col(f"window.{c}") for c in BOX]
    pairs = windows_met(layout.where(F.size("geometry.polygons") > 0), proper).withColumn("whole", _holds(*edges))
    cut = pairs.where(~F.col("whole")).withColumn("key", F.monotonically_increasing_id()).checkpoint()
    parts = clipped(cut.select("key", F.col("geometry.polygons").alias("polygons"), *[e.alias(c) for e, c in zip(edges, BOX)]))
    found = pairs.where("whole").unionByName(cut.drop("geometry").join(parts, "key").select(*pairs.columns))
    return found.withColumn("planar_area", planar_area(F.col("geometry"))).where("planar_area > 0")


def window_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every query window, the part of each region that lies in it."""
    return extracts(layers.region_layout(spark, data_dir), read_table(spark, data_dir, "query_windows")).select(
        "window.window_id", F.col("ne_id").alias("region_ne_id"), "adm1_code", "whole", "planar_area", geometry_to_wkb(F.col("geometry")).alias("geometry"))


def spatial_layout(spark: SparkSession, data_dir: str, cell: float = 1.0, path: str | None = None) -> DataFrame:
    """Store the region layer for window queries, and list the grid cells that each region's box meets."""
    target = path or work_path(spark, "spatial_layout")
    write_layout(layers.regions(spark, data_dir), target, cell)
    return spark.read.parquet(target).select("ne_id", "adm1_code", *BOX, F.inline(cells(*map(F.col, BOX), cell)))
