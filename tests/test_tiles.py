"""Map tiles: which tile holds what, and what is written."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from meridian.functions.geometry import GEOMETRY, parse_geojson, planar_area
from meridian.operators.crs import to_web_mercator
from meridian.plans import layers, tile_jobs


def test_places_on_borders(spark):
    places = [(0.0, 0.0), (-180.0, 85.051129), (180.0, -85.051129), (180.5, 0.0), (0.0, 85.06), (-90.0, 10.0)]
    found = tile_jobs.tile_places(spark.createDataFrame(places, "_x double, _y double"), [0, 1, 2]).collect()
    tiles = {(r._x, r._y, r.zoom): (r.tile_x, r.tile_y) for r in found}
    assert len(found) == 12 and {tiles[x, y, 0] for x, y in places if (x, y, 0) in tiles} == {(0, 0)}
    assert [tiles[0.0, 0.0, z] for z in (1, 2)] == [(1, 1), (2, 2)]
    assert tiles[-180.0, 85.051129, 2] == (0, 0) and tiles[180.0, -85.051129, 2] == (3, 3) and tiles[-90.0, 10.0, 2] == (1, 1)


def test_regions_are_cut_to_their_tiles(spark):
    ring = lambda x0, y0, x1, y1: [[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]
    shapes = {"centre": ring(-10, -10, 10, 10), "touching": ring(-10, 0, 0, 10), "polar": ring(-10, 80, -5, 89), "off": ring(190, 0, 200, 10)}
    rows = spark.createDataFrame([(k, json.dumps({"type": "Polygon", "coordinates": r})) for k, r in shapes.items()], "name string, g string")
    regions = rows.select("name", parse_geojson(F.col("g")).alias("geometry"))
    found = tile_jobs.tile_regions(regions, [0, 1]).withColumn("area", planar_area(F.col("geometry"))).collect()
    assert sorted((r.name, r.zoom, r.tile_x, r.tile_y) for r in found) == sorted(
        [("centre", 0, 0, 0), *[("centre", 1, x, y) for x in (0, 1) for y in (0, 1)], ("touching", 0, 0, 0), ("touching", 1, 0, 0), ("polar", 0, 0, 0), ("polar", 1, 0, 0)])
    whole = {r.name: r.area for r in found if r.zoom == 0}
    assert all(abs(r.area * 4 - whole["centre"]) < 1e5 for r in found if r.zoom == 1 and r.name == "centre")


def test_pyramid_of_a_real_layer(spark, sf01, tmp_path):
    found = tile_jobs.publish_map_tiles(spark, sf01, path=str(tmp_path)).collect()
    on_map = layers.places(spark, sf01).filter("_x between -180 and 180 and _y between -85.051129 and 85.051129").count()
    assert {sum(r.n_places for r in found if r.zoom == z) for z in range(7)} == {on_map}
    regions = layers.regions(spark, sf01).filter("size(geometry.polygons) > 0")
    assert [r.n_regions for r in found if r.zoom == 0] == [regions.count()]
    lines = spark.read.text(str(tmp_path)).select("zoom", "tile_x", "tile_y", F.get_json_object("value", "$.properties.layer").alias("layer"), "value")
    counts = {tuple(r)[:4]: r["count"] for r in lines.groupBy("zoom", "tile_x", "tile_y", "layer").count().collect()}
    assert counts == {(r.zoom, r.tile_x, r.tile_y, layer): n for r in found for layer, n in (("regions", r.n_regions), ("places", r.n_places)) if n}
    shapes = lines.filter("layer = 'regions'").select("zoom", planar_area(to_web_mercator(parse_geojson(F.get_json_object("value", "$.geometry")))).alias("a"))
    total = {r.zoom: r.a for r in shapes.groupBy("zoom").agg(F.sum("a").alias("a")).collect()}
    assert max(total.values()) - min(total.values()) < 1e-6 * max(total.values())


def test_places_of_all_zooms_take_little_room(spark, tmp_path):
    """The pyramid repeats each place at every zoom, but its files take less room than the places' text at one."""
    places = spark.range(20_000).selectExpr("concat('Town ', id) name", "id pop_max", "'ABC' adm0_a3", "'Land' adm0name", "id % 200 / 2.0 _x", "id / 500.0 _y")
    regions = spark.createDataFrame([], f"name string, adm1_code string, admin string, geometry {GEOMETRY.simpleString()}, zoom int, tile_x int, tile_y int")
    tile_jobs.write_tiles(regions, places, range(7), 3, str(tmp_path))
    lines = spark.read.text(str(tmp_path))
    assert {r.zoom: r["count"] for r in lines.groupBy("zoom").count().collect()} == dict.fromkeys(range(7), 20_000)
    text = lines.filter("zoom = 0").agg(F.sum(F.length("value"))).first()[0]
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < text
