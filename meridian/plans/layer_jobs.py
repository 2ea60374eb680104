"""Column, subset, decoding and coordinate jobs over the two layers of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import (
    all_vertices,
    flip_xy,
    is_empty,
    is_json,
    lonlat_to_mercator_xy,
    mercator_to_lonlat_xy,
    part_count,
    ring_count,
    vertex_count,
)
from ..functions.wkb import geometry_to_wkb, point_wkb, wkb_point
from ..operators import columns
from ..operators.crs import WGS84, normalize_xy_crs
from ..sources.tables import read_table
from . import layers
from .join_reports import default_country
from .standardize import decode_places, parse_regions, place_flags

PRESENT_COLUMNS = ["name", "pop_max", "adm0_a3", "adm0name", "population"]


def snake_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column renamed to snake case; values and rows unchanged."""
    return columns.snake_case_columns(read_table(spark, data_dir, "admin_areas"))


def keep_present_columns(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The listed place columns that exist, in list order, then geometry."""
    return columns.keep_present_columns(read_table(spark, data_dir, "populated_places"), keep or PRESENT_COLUMNS)


def exclude_and_alias_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region rows with the geometry column moved to the end under the name geom."""
    df = read_table(spark, data_dir, "admin_areas").select("ne_id", "adm1_code", "admin", "name", "crs", "geometry")
    return columns.exclude_and_alias(df, "geometry", "geom")


def filter_by_country(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Region rows whose admin equals ``country`` exactly."""
    raw = read_table(spark, data_dir, "admin_areas")
    country = country if country is not None else default_country(raw)
    return columns.filter_attribute(raw, "admin", country).select("ne_id", "adm1_code", "admin", "name")


def country_subset_sample(spark: SparkSession, data_dir: str, country_name: str | None = None,
                          country_code: str | None = None) -> DataFrame:
    """One-country sample of the standardized region layer, filter column chosen by presence."""
    regs = layers.regions(spark, data_dir)
    if country_name is None:
        country_name = default_country(regs)
    if country_code is None:
        country_code = default_country(regs, "adm0_a3")
    sample = columns.country_subset(regs, country_name=country_name, country_code=country_code)
    return sample.select("ne_id", "adm1_code", "admin", "adm0_a3", "name", geometry_to_wkb(F.col("geometry")).alias("geometry"))


def drop_empty_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region rows without empty geometries (NULL geometries kept), geometry text unchanged."""
    raw = read_table(spark, data_dir, "admin_areas")
    parsed = parse_regions(raw.withColumn("_text", F.col("geometry")))
    g = F.col("geometry")
    kept = parsed.where(g.isNull() | ~F.coalesce(is_empty(g), F.lit(False)))
    return kept.select("ne_id", "source_file", "feature_index", F.col("_text").alias("geometry"))


def drop_bad_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place rows whose geometry is present, not empty and valid; bytes unchanged."""
    df = decode_places(read_table(spark, data_dir, "populated_places"))
    is_null, empty, invalid = place_flags(df)
    return df.where(~is_null & ~empty & ~invalid).select("ne_id", "source_file", "feature_index", "geometry")


def points_from_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point WKB (EPSG:4326) built from the longitude and latitude attribute columns."""
    df = read_table(spark, data_dir, "populated_places")
    geom = point_wkb(F.col("longitude"), F.col("latitude"))
    out = df.select("ne_id", "name", "longitude", "latitude", geom.alias("geometry"))
    meta = {"crs": WGS84, "encoding": "WKB"}
    return out.withMetadata("geometry", meta)


def head_rows(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """First ``n`` place rows in source order (source_file, feature_index)."""
    df = read_table(spark, data_dir, "populated_places")
    top = columns.head_rows(df.select("ne_id", "source_file", "feature_index", "name"), n, ["source_file", "feature_index"])
    return top.select("rank", "ne_id", "source_file", "feature_index", "name")


def read_geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw region features with their GeoJSON geometry decoded and summarized."""
    raw = read_table(spark, data_dir, "admin_areas")
    text = F.col("geometry")
    kind = F.from_json(text, "type string")["type"]
    parsed = raw.withColumn("_kind", kind).withColumn("_g", is_json(text))
    from ..functions.geometry import parse_geojson

    g = parse_geojson(text)
    parsed = parsed.withColumn("_geom", g)
    ok = text.isNull() | F.col("_g")
    return parsed.select(
        "ne_id", "source_file", "feature_index",
        F.when(ok, F.col("_kind")).alias("kind"),
        part_count(F.col("_geom")).cast("int").alias("n_parts"),
        ring_count(F.col("_geom")).cast("int").alias("n_rings"),
        vertex_count(F.col("_geom")).cast("int").alias("n_vertices"),
        ok.alias("parse_ok"),
    )


def read_geoparquet_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place rows with the WKB point coordinates as stored and the row's CRS."""
    df = read_table(spark, data_dir, "populated_places").withColumn("_pt", wkb_point(F.col("geometry")))
    return df.select("ne_id", "source_file", "feature_index", F.col("_pt.x").alias("x"), F.col("_pt.y").alias("y"),
                     F.coalesce(F.col("crs"), F.lit(WGS84)).alias("crs"))


def load_geometry_table(df: DataFrame, column: str = "geometry", alias: str = "geom") -> DataFrame:
    """Expose a layer's geometry as ``alias`` in engine form, deciding from the schema alone.

    A binary column is decoded from WKB; a struct column is kept as is.  No row
    is read to decide, so an empty table works.
    """
    dtype = df.schema[column].dataType.simpleString()
    if dtype == "binary":
        decoded = wkb_point(F.col(column))
    else:
        decoded = F.col(column)
    rest = [F.col(c) for c in df.columns if c != column]
    return df.select(*rest, decoded.alias(alias), F.col(column).alias("_raw_" + column))


def decode_wkb_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place layer with the WKB geometry decoded: kind, x, y and byte order."""
    df = load_geometry_table(read_table(spark, data_dir, "populated_places"))
    return df.select("ne_id", F.col("geom.kind").alias("kind"), F.col("geom.x").alias("x"), F.col("geom.y").alias("y"),
                     F.col("geom.byte_order").alias("byte_order"))


def dedupe_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct place row (all columns equal, NULL = NULL, NaN = NaN) with its copy count."""
    df = read_table(spark, data_dir, "populated_places")
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).select(
        "ne_id", "source_file", "feature_index", "name", "copies")


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def point_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of the finite longitude and latitude attribute values."""
    df = read_table(spark, data_dir, "populated_places")
    lon, lat = F.col("longitude"), F.col("latitude")
    return df.agg(
        F.min(F.when(_finite(lon), lon)).alias("min_lon"), F.min(F.when(_finite(lat), lat)).alias("min_lat"),
        F.max(F.when(_finite(lon), lon)).alias("max_lon"), F.max(F.when(_finite(lat), lat)).alias("max_lat"),
    )


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of every vertex of the standardized region layer."""
    regs = layers.regions(spark, data_dir)
    v = all_vertices(F.col("geometry"))
    per = regs.where(F.col("geometry").isNotNull() & (F.size(v) > 0)).select(
        F.array_min(F.transform(v, lambda p: p["x"])).alias("x0"), F.array_min(F.transform(v, lambda p: p["y"])).alias("y0"),
        F.array_max(F.transform(v, lambda p: p["x"])).alias("x1"), F.array_max(F.transform(v, lambda p: p["y"])).alias("y1"))
    return per.agg(F.min("x0").alias("xmin"), F.min("y0").alias("ymin"), F.max("x1").alias("xmax"),
                   F.max("y1").alias("ymax"), F.count(F.lit(1)).alias("feature_count"))


def flip_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region geometries with x and y swapped; first vertex and vertex count returned."""
    regs = layers.regions(spark, data_dir)
    flipped = flip_xy(F.col("geometry"))
    first = F.get(all_vertices(flipped), 0)
    return regs.select("ne_id", first["x"].alias("first_x"), first["y"].alias("first_y"),
                       vertex_count(flipped).cast("int").alias("n_vertices"))


def reproject_to_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place coordinates in Web Mercator metres, and converted back to degrees."""
    pl = layers.places(spark, data_dir)
    merc = lonlat_to_mercator_xy(F.struct(F.col("_x").alias("x"), F.col("_y").alias("y")))
    back = mercator_to_lonlat_xy(merc)
    return pl.select("ne_id", merc["x"].alias("x"), merc["y"].alias("y"), back["x"].alias("lon_back"), back["y"].alias("lat_back"))


def normalize_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place row brought to EPSG:4326 (NULL and empty geometries stay so)."""
    df = read_table(spark, data_dir, "populated_places").withColumn("_pt", wkb_point(F.col("geometry")))
    df = df.withColumn("lon", F.col("_pt.x")).withColumn("lat", F.col("_pt.y"))
    return normalize_xy_crs(df, "lon", "lat").select("ne_id", "lon", "lat", "crs")


def place_grid_density(spark: SparkSession, data_dir: str, cell: float = 1.0) -> DataFrame:
    """Place count and population per lon/lat grid cell of ``cell`` degrees."""
    pl = layers.places(spark, data_dir)
    return (
        pl.groupBy(F.floor(F.col("_x") / cell).alias("cell_x"), F.floor(F.col("_y") / cell).alias("cell_y"))
        .agg(F.count(F.lit(1)).alias("place_count"), F.sum(F.coalesce(F.col("pop_max"), F.lit(0))).cast("bigint").alias("sum_pop_max"))
    )


def approx_distinct_place_names(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct place names per country code, with exact row counts."""
    df = read_table(spark, data_dir, "populated_places")
    return df.groupBy("adm0_a3").agg(F.approx_count_distinct("name", rsd).alias("approx_names"),
                                     F.count(F.lit(1)).alias("place_rows"))
