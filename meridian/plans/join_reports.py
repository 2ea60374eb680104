"""Jobs over the point-in-region pairs of a data folder.

Each job takes ``(spark, data_dir)`` plus optional parameters and returns a
lazy DataFrame.  The pairs come from :func:`meridian.plans.layers.pairs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rollups
from ..operators.holes import points_in_holes
from ..operators.nearest import nearest_regions
from ..operators.quality import attach_row
from ..operators.spatial_join import RegionIndex, join_index
from . import layers
from .reports import publish_report


def default_country(region_layer: DataFrame, column: str = "admin") -> str | None:
    """The country value held by the most region rows (ties: smallest value).

    Used when a one-country job is run without naming a country.
    """
    row = (
        region_layer.where(F.col(column).isNotNull())
        .groupBy(column).count()
        .orderBy(F.col("count").desc(), F.col(column).asc())
        .select(column).first()
    )
    return row[0] if row else None


def spatial_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (place, region) pair where the place's point lies in the region, boundary included."""
    return layers.pairs(spark, data_dir).select(*layers.PAIR_COLUMNS)


def spatial_join_country(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Point-in-region pairs restricted to regions whose admin equals ``country``.

    The filter is applied to the regions before the join, so only that
    country's cells are indexed.
    """
    regs = layers.regions(spark, data_dir)
    country = country if country is not None else default_country(regs)
    regs = regs.where(F.col("admin") == F.lit(country))
    p = layers.pair_regions_places(regs, layers.places(spark, data_dir))
    return p.select("place_ne_id", "place_name", "pop_max", "region_ne_id",
                    F.col("admin1_name").alias("province"), "adm1_code")


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place count and summed population for every matched region."""
    return rollups.region_rollup(layers.pairs(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str, k: int = 50, csv_path: str | None = None) -> DataFrame:
    """The 50 regions containing the most places, with the summed population of those places.

    The ranking is also written as a CSV report (header, plain-notation numbers).
    """
    top = rollups.top_regions(region_rollup(spark, data_dir), k)
    return publish_report(top, "top_regions", rollups.rank_regions(top), csv_path)


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place count and population per country of the containing regions."""
    return rollups.country_rollup(layers.pairs(spark, data_dir))


def country_breakdown(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Place count and population per region for one country, ranked."""
    regs = layers.regions(spark, data_dir)
    country = country if country is not None else default_country(regs)
    regs = regs.where(F.col("admin") == F.lit(country))
    p = layers.pair_regions_places(regs, layers.places(spark, data_dir))
    ranked = rollups.country_breakdown(p, country)
    order = [F.col("city_count").desc(), F.col("sum_pop_max").desc(), F.col("adm1_code").asc_nulls_last(),
             F.col("province").asc_nulls_last()]
    return publish_report(ranked, "country_breakdown", order)


def country_breakdown_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country region rankings by place count and population for all countries."""
    return rollups.country_breakdown_all(layers.pairs(spark, data_dir))


def count_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, places matched, regions matched, and distinct ids of both layers."""
    p = layers.pairs(spark, data_dir).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("place_ne_id").alias("places_matched"),
        F.countDistinct("region_ne_id").alias("regions_matched"),
    )
    pt = layers.places(spark, data_dir).agg(F.countDistinct("ne_id").alias("places_total"))
    rg = layers.regions(spark, data_dir).agg(F.countDistinct("ne_id").alias("regions_total"))
    return attach_row(attach_row(p, pt), rg)


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized places (repeats kept) that fall in no region.

    Pairs are reduced to distinct place keys before the anti-join, so each
    place row is tested against a set, not against its pairs.
    """
    pl = layers.places(spark, data_dir)
    key = ["source_file", "feature_index"]
    pts = pl.select(F.col("ne_id").alias("place_ne_id"), F.col("name").alias("place_name"), "adm0name", "adm0_a3",
                    "pop_max", "_x", "_y", *[F.col(k).alias(f"p_{k}") for k in key])
    matched = join_index(pts, layers.region_index(spark, data_dir), x="_x", y="_y")
    matched_keys = matched.select("p_source_file", "p_feature_index").distinct()
    out = pts.join(matched_keys, ["p_source_file", "p_feature_index"], "left_anti")
    return out.select(F.col("place_ne_id").alias("ne_id"), F.col("place_name").alias("name"), "adm0_a3",
                      F.col("_x").alias("lon"), F.col("_y").alias("lat"))


def region_hole_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places strictly inside a hole of a region and not covered by it, to audit how the join treats holes."""
    regs = layers.regions(spark, data_dir).select(
        F.col("ne_id").alias("region_ne_id"), "admin", F.col("name").alias("admin1_name"), "adm1_code", "geometry")
    pts = layers.places(spark, data_dir).select(
        F.col("ne_id").alias("place_ne_id"), F.col("name").alias("place_name"), F.col("_x").alias("lon"), F.col("_y").alias("lat"))
    return points_in_holes(pts, regs, x="lon", y="lat").select(
        "region_ne_id", "admin", "admin1_name", "adm1_code", "place_ne_id", "place_name", "lon", "lat")


def multi_region_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places matched by two or more distinct region features."""
    p = layers.pairs(spark, data_dir)
    return (
        p.groupBy("place_ne_id")
        .agg(F.countDistinct("region_ne_id").alias("region_count"),
             F.array_sort(F.collect_set("adm1_code")).alias("adm1_codes"))
        .where(F.col("region_count") >= 2)
    )


def country_attribute_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (place, region) pairs, with their country codes, where the codes differ or either is null."""
    same = F.coalesce(F.col("adm0_a3") == F.col("region_adm0_a3"), F.lit(False))
    return layers.pairs(spark, data_dir).where(~same).select(
        "place_ne_id", F.col("adm0_a3").alias("place_adm0_a3"), "region_ne_id", "region_adm0_a3").distinct()


def nearest_to_places(places: DataFrame, regions: DataFrame, index: RegionIndex) -> DataFrame:
    """Add ``region_ne_id`` and ``distance_km`` of the nearest region to places (``lon``, ``lat``) that lie in none.

    Longitudes 360 degrees apart are the same, so a place that lies in a region
    after such a shift is at distance zero.  A place beyond 90 degrees of
    latitude has no nearest region.
    """
    turned = places.select("lon", "lat", F.explode(F.array(F.lit(-360.0), F.lit(360.0))).alias("turn")).distinct().withColumn("x", F.col("lon") + F.col("turn"))
    inside = (join_index(turned.filter(F.abs("lat") <= 90), index, x="x", y="lat").groupBy("lon", "lat").agg(F.min("region_ne_id").alias("inside_id")))
    near = nearest_regions(places.select(F.col("lon").alias("x"), F.col("lat").alias("y")), regions.select(F.col("ne_id").alias("id"), "geometry"))
    found = (near.withColumnsRenamed({"x": "lon", "y": "lat"}).join(inside, ["lon", "lat"], "left")
             .select("lon", "lat", F.coalesce("inside_id", "id").alias("region_ne_id"),
                     F.when(F.col("inside_id").isNotNull(), 0.0).otherwise(F.col("metres") / 1000).alias("distance_km")))
    return places.join(found, ["lon", "lat"], "left")


def nearest_region_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest region of every place that lies in none, whatever its country, and the distance to it."""
    lost = unmatched_places(spark, data_dir).withColumnsRenamed({"ne_id": "place_ne_id", "name": "place_name"})
    return (nearest_to_places(lost, layers.regions(spark, data_dir), layers.region_index(spark, data_dir))
            .select("place_ne_id", "place_name", "region_ne_id", "distance_km"))
