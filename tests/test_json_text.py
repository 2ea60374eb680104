"""Which texts count as JSON, and as GeoJSON geometries."""

from __future__ import annotations

from pyspark.sql import functions as F

from meridian.functions.geometry import is_json, parse_geojson

POINT = '{"type":"Point","coordinates":[1,2]}'


def test_only_one_whole_value_is_json(spark):
    good = [POINT, "[1,2]", "5", "null", '"x"', f" {POINT}\n", "true", "{}"]
    bad = ["", "  ", f"{POINT} xyz", f"{POINT}}}", "1,2", "1] x [2", "1} x", '{"a":[1,2', "{'a':1}", '{"a":NaN}', '1,"b":2']
    rows = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string").select("t", is_json(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == dict.fromkeys(good, True) | dict.fromkeys(bad, False) | {None: None}


def test_text_after_a_geometry_makes_it_unreadable(spark):
    rows = spark.createDataFrame([(POINT,), (f"{POINT} xyz",), ("[1,2]",), (None,)], "t string").select(parse_geojson(F.col("t"))["kind"].alias("k"))
    assert [r.k for r in rows.collect()] == ["Point", None, None, None]
