"""Broken GeoJSON text, padded report fields and small numbers, each made up for its test."""

from __future__ import annotations

from pyspark.sql import functions as F

from meridian.functions.geometry import is_json
from meridian.sources.geoparquet import footer_geo, write_geoparquet


def test_broken_json_is_told_from_empty_geometry(spark):
    texts = [('{"type":"Polygon","coordinates":[]}', True), ('{"type":"Polygon","coordinates":[[', False), ("not json", False), ("", False), (None, None)]
    df = spark.createDataFrame(texts, "g string, expected boolean")
    assert all(r.found == r.expected for r in df.withColumn("found", is_json(F.col("g"))).collect())


def test_footer_describes_the_crs_in_full(spark, tmp_path):
    write_geoparquet(spark.createDataFrame([(b"",)], "geometry binary"), str(tmp_path / "g"))
    crs = footer_geo(str(next((tmp_path / "g").glob("*.parquet"))))["columns"]["geometry"]["crs"]
    assert crs["type"] == "GeographicCRS" and crs["datum"]["ellipsoid"]["semi_major_axis"] == 6378137
