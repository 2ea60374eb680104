"""Area jobs over the standardized region layer: per-feature areas, rankings, totals, density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import latest_by, ranked
from ..operators.label_point import with_label_points
from ..operators.measure import geodesic_area as _geodesic_area
from . import layers
from .join_reports import default_country
from .reports import publish_report


def region_areas(region_layer: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus area_m2 for every standardized region row."""
    return _geodesic_area(region_layer, keep=keep)


def geodesic_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of each region on the WGS84 ellipsoid, in square metres."""
    return region_areas(layers.regions(spark, data_dir), ["ne_id", "adm1_code"])


def _km2(col: str = "area_m2") -> F.Column:
    return F.round(F.col(col) / 1e6, 2)


def admin_area_ranking(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Geodesic area in km^2 of each region of one country, largest first, with its rank."""
    regs = layers.regions(spark, data_dir)
    country = country if country is not None else default_country(regs)
    areas = region_areas(regs.where(F.col("admin") == F.lit(country)), ["name", "adm1_code"])
    order = [F.col("area_km2").desc_nulls_last(), F.col("adm1_code").asc_nulls_last()]
    out = ranked(areas.withColumn("area_km2", _km2()), order)
    return publish_report(out.select("rank", "name", "adm1_code", "area_km2"), "admin_area_ranking", [F.col("rank")])


def area_ranking_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country's regions ranked by geodesic area in one pass (window per country)."""
    areas = region_areas(layers.regions(spark, data_dir), ["admin", "ne_id", "name", "adm1_code"])
    order = [F.col("area_km2").desc_nulls_last(), F.col("adm1_code").asc_nulls_last(), F.col("ne_id").asc()]
    out = ranked(areas.withColumn("area_km2", _km2()), order, group=["admin"])
    return out.select("admin", "rank", "ne_id", "name", "adm1_code", "area_km2")


def _latest_per(df: DataFrame, key: list[str]) -> DataFrame:
    """The row with the greatest (source_file, feature_index) for each ``key``."""
    return latest_by(df, key, ["source_file", "feature_index"])


def country_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total geodesic area (latest version of each feature) and region count per country code."""
    regs = layers.regions(spark, data_dir).dropDuplicates(["source_file", "feature_index"])
    areas = region_areas(regs, ["adm0_a3", "admin", "ne_id", "source_file", "feature_index"])
    names = areas.groupBy("adm0_a3").agg(F.array_sort(F.collect_set("admin")).alias("admin_names"),
                                         F.countDistinct("ne_id").alias("region_count"))
    latest = _latest_per(areas, ["adm0_a3", "ne_id"])
    totals = latest.groupBy("adm0_a3").agg((F.sum(F.coalesce(F.col("area_m2"), F.lit(0.0))) / 1e6).alias("area_km2"))
    totals = totals.withColumnRenamed("adm0_a3", "_code")
    return names.join(totals, names["adm0_a3"].eqNullSafe(totals["_code"]), "left").select(
        "adm0_a3", "admin_names", "region_count", F.coalesce("area_km2", F.lit(0.0)).alias("area_km2"))


def region_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places per thousand km^2 for each matched region."""
    regs = layers.regions(spark, data_dir)
    pairs = layers.pair_regions_places(regs, layers.places(spark, data_dir))
    counts = pairs.groupBy("region_ne_id").agg(F.countDistinct("place_ne_id").alias("city_count"))
    areas = _latest_per(region_areas(regs, ["ne_id", "adm1_code", "source_file", "feature_index"]), ["ne_id"])
    joined = counts.join(areas.withColumnRenamed("ne_id", "region_ne_id"), "region_ne_id", "left")
    km2 = F.col("area_m2") / 1e6
    return joined.select(
        "region_ne_id", "adm1_code", "city_count", km2.alias("area_km2"),
        F.when(km2.isNull() | (km2 == 0), F.lit(None).cast("double")).otherwise(F.col("city_count") / km2 * 1000).alias("density"),
    )


def label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to print each region's name on the web map: the inner point farthest from all borders, and its distance from them in map metres."""
    return with_label_points(layers.regions(spark, data_dir).select("ne_id", "adm1_code", "name", "geometry"))
