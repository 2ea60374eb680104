"""The standardized layers of a data folder and the point-in-region pairs between them.

Every analysis job starts from these three plans.  They are lazy: a job that
only needs a few columns gets them pruned down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spatial_join import RegionIndex, build_index, join_index, spatial_join
from ..operators.window_layout import write_layout
from ..session import shared_dir, work_path
from ..sources.tables import read_table, table_version
from .standardize import clean_places, clean_regions

REGION_KEY = ["source_file", "feature_index"]


_MATERIALIZED: dict = {}


def _memo_key(spark: SparkSession, data_dir: str, *extra) -> tuple:
    return (spark.sparkContext.applicationId, table_version(spark, data_dir, "admin_areas"), *extra)


def regions(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """Standardized region layer (internal form) of ``data_dir``.

    The layer feeds several branches of most jobs (index cells, edges, corner
    parities), so it is checkpointed to the shared folder once per application
    and input version: repair runs a single time, lineage is cut before the
    join, and later jobs of the same run reuse it.
    """
    if not materialize:
        return clean_regions(read_table(spark, data_dir, "admin_areas"))
    key = _memo_key(spark, data_dir, "regions")
    if key not in _MATERIALIZED:
        shared_dir(spark)
        _MATERIALIZED[key] = clean_regions(read_table(spark, data_dir, "admin_areas")).checkpoint(eager=True)
    return _MATERIALIZED[key]


def region_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized region layer as stored for window queries, written once per application and input version."""
    key = _memo_key(spark, data_dir, "layout")
    if key not in _MATERIALIZED:
        path = work_path(spark, "region_layout")
        write_layout(regions(spark, data_dir), path)
        _MATERIALIZED[key] = spark.read.parquet(path)
    return _MATERIALIZED[key]


def _pair_region_columns(region_layer: DataFrame) -> DataFrame:
    return region_layer.select(
        F.col("ne_id").alias("region_ne_id"), "admin", F.col("name").alias("admin1_name"), "adm1_code",
        F.col("adm0_a3").alias("region_adm0_a3"),
        F.col("source_file").alias("r_source_file"), F.col("feature_index").alias("r_feature_index"),
        "geometry",
    )


def region_index(spark: SparkSession, data_dir: str, cell_size: float | None = None) -> RegionIndex:
    """Cell index of the whole standardized region layer, built once per application and input version."""
    key = _memo_key(spark, data_dir, "index", cell_size)
    if key not in _MATERIALIZED:
        _MATERIALIZED[key] = build_index(_pair_region_columns(regions(spark, data_dir)), region_key=None,
                                         cell_size=cell_size)
    return _MATERIALIZED[key]


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized place layer (internal form) of ``data_dir``."""
    return clean_places(read_table(spark, data_dir, "populated_places"))


def pair_regions_places(region_layer: DataFrame, place_layer: DataFrame,
                        cell_size: float | None = None) -> DataFrame:
    """Every (place row, region row) pair where the place lies in the region's closed set.

    Columns: place_ne_id, place_name, adm0name, adm0_a3, pop_max, _x, _y,
    region_ne_id, admin, admin1_name, adm1_code, region_adm0_a3, _rid.
    """
    pts = place_points(place_layer)
    regs = _pair_region_columns(region_layer)
    key = None if _is_materialized(region_layer) else ["r_source_file", "r_feature_index"]
    return spatial_join(pts, regs, x="_x", y="_y", region_key=key,
                        cell_size=cell_size).drop("r_source_file", "r_feature_index")


def _is_materialized(df: DataFrame) -> bool:
    """True when the plan reads a checkpointed RDD through filters and projections only."""
    plan = df._jdf.queryExecution().optimizedPlan()
    node = plan
    while True:
        name = node.nodeName()
        if name == "LogicalRDD":
            return True
        if name not in ("Project", "Filter") or node.children().size() != 1:
            return False
        node = node.children().apply(0)


def place_points(place_layer: DataFrame) -> DataFrame:
    return place_layer.select(
        F.col("ne_id").alias("place_ne_id"), F.col("name").alias("place_name"),
        "adm0name", "adm0_a3", "pop_max", "_x", "_y",
    )


def pairs(spark: SparkSession, data_dir: str, cell_size: float | None = None) -> DataFrame:
    """Point-in-region pairs of the standardized layers of ``data_dir`` (index reused within a run)."""
    index = region_index(spark, data_dir, cell_size)
    return join_index(place_points(places(spark, data_dir)), index, x="_x", y="_y").drop(
        "r_source_file", "r_feature_index")


PAIR_COLUMNS = ["place_ne_id", "place_name", "adm0name", "adm0_a3", "pop_max",
                "region_ne_id", "admin", "admin1_name", "adm1_code"]
