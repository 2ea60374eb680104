"""Point-in-region join against a brute-force even-odd test."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from meridian.functions.geometry import parse_geojson
from meridian.operators.spatial_join import build_index, join_index, spatial_join


def _brute(px, py, rings, points=()):
    inside = False
    for r in rings:
        for (ax, ay), (bx, by) in zip(r[:-1], r[1:]):
            c = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if c == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return True
            if (ay > py) != (by > py) and ((c > 0 and by > ay) or (c < 0 and by < ay)):
                inside = not inside
    return inside or any((px, py) == p for p in points)


REGIONS = {
    # id: (geojson, rings-for-brute-force, points)
    1: ('{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4],[0,0]],[[1,1],[3,1],[3,3],[1,3],[1,1]]]}',
        [[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]], ()),
    2: ('{"type":"MultiPolygon","coordinates":[[[[5,0],[7.5,0],[5,2.5],[5,0]]],[[[6,1],[9,1],[9,3.5],[6,3.5],[6,1]]]]}',
        [[(5, 0), (7.5, 0), (5, 2.5), (5, 0)], [(6, 1), (9, 1), (9, 3.5), (6, 3.5), (6, 1)]], ()),
    3: ('{"type":"Polygon","coordinates":[[[-3.3,-2.1],[2.7,-1.9],[0.2,5.7],[-3.3,-2.1]]]}',
        [[(-3.3, -2.1), (2.7, -1.9), (0.2, 5.7), (-3.3, -2.1)]], ()),
    4: ('{"type":"Point","coordinates":[2.5,2.5]}', [], ((2.5, 2.5),)),
    # Diamond spanning several grid cells, vertices on cell corners.
    5: ('{"type":"Polygon","coordinates":[[[10,-3],[13,0],[10,3],[7,0],[10,-3]]]}',
        [[(10, -3), (13, 0), (10, 3), (7, 0), (10, -3)]], ()),
}


@pytest.mark.parametrize("cell_size", [0.5, 1.0, 4.0])
def test_join_matches_brute_force(spark, cell_size):
    rnd = random.Random(7)
    pts = [(i, rnd.randint(-16, 56) / 4.0, rnd.randint(-16, 28) / 4.0) for i in range(600)]
    # Vertices, edge points and a repeated point (odd rows).
    extra = [(0.0, 0.0), (4.0, 2.0), (2.0, 1.0), (2.5, 2.5), (7.5, 0.0), (6.0, 2.0), (13.0, 0.0), (10.0, 3.0), (2.5, 2.5)]
    pts += [(1000 + k, x, y) for k, (x, y) in enumerate(extra)]
    points = spark.createDataFrame(pts, "pid long, x double, y double")
    regions = spark.createDataFrame([(k, v[0]) for k, v in REGIONS.items()], "rid long, g string").withColumn(
        "geometry", parse_geojson(F.col("g"))).drop("g")
    # Region 1 twice: repeated rows give repeated pairs.
    regions = regions.unionByName(regions.where("rid = 1"))
    got = spatial_join(points, regions, x="x", y="y", region_key=["rid"], cell_size=cell_size)
    got_pairs = sorted((r.pid, r.rid) for r in got.select("pid", "rid").collect())
    expected = []
    for (pid, x, y), (rid, (_, rings, ppts)) in itertools.product(pts, REGIONS.items()):
        if _brute(x, y, rings, ppts):
            expected.extend([(pid, rid)] * (2 if rid == 1 else 1))
    assert got_pairs == sorted(expected)


def test_join_plan_has_no_nested_loop(spark):
    points = spark.createDataFrame([(1, 0.5, 0.5)], "pid long, x double, y double")
    regions = spark.createDataFrame([(1, REGIONS[1][0])], "rid long, g string").withColumn(
        "geometry", parse_geojson(F.col("g"))).drop("g")
    plan = spatial_join(points, regions, x="x", y="y", region_key=["rid"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_shuffle_path_with_salting_matches_broadcast(spark):
    rnd = random.Random(3)
    pts = [(i, rnd.uniform(-1, 14), rnd.uniform(-3, 6)) for i in range(400)]
    points = spark.createDataFrame(pts, "pid long, x double, y double")
    regions = spark.createDataFrame([(k, v[0]) for k, v in REGIONS.items()], "rid long, g string").withColumn(
        "geometry", parse_geojson(F.col("g"))).drop("g")
    a = spatial_join(points, regions, x="x", y="y", region_key=["rid"])
    b = spatial_join(points, regions, x="x", y="y", region_key=["rid"], broadcast_limit=0, hot_cell_rows=5)
    assert sorted(a.select("pid", "rid").collect()) == sorted(b.select("pid", "rid").collect())


def test_very_wide_region_gets_wider_cells(spark):
    """Coordinates in metres without a label must not fill the grid with cells of one degree."""
    wide = '{"type":"Polygon","coordinates":[[[-4000000,-3000000],[5000000,-2500000],[1000000,6000000],[-4000000,-3000000]]]}'
    ring = [(-4e6, -3e6), (5e6, -2.5e6), (1e6, 6e6), (-4e6, -3e6)]
    rnd = random.Random(5)
    pts = [(i, rnd.uniform(-5e6, 6e6), rnd.uniform(-4e6, 7e6)) for i in range(300)] + [(900, 2.5, 2.5), (901, -4e6, -3e6), (902, 0.5, 0.5)]
    regions = spark.createDataFrame([(1, REGIONS[1][0]), (9, wide)], "rid long, g string").withColumn(
        "geometry", parse_geojson(F.col("g"))).drop("g")
    expected = sorted((i, r) for i, x, y in pts for r, rings in ((1, REGIONS[1][1]), (9, [ring])) if _brute(x, y, rings))
    for limits in ({}, {"broadcast_limit": 0, "hot_cell_rows": 5}):
        got = spatial_join(spark.createDataFrame(pts, "pid long, x double, y double"), regions, x="x", y="y", region_key=["rid"], **limits)
        assert sorted((r.pid, r.rid) for r in got.select("pid", "rid").collect()) == expected


def test_small_regions_get_small_cells(spark):
    """Hundreds of regions within one degree must not share a cell, or every point there meets them all."""
    side, across = 1 / 32, 20
    corner = [(k, (k % across) * side, (k // across) * side) for k in range(across * across)]
    rings = {k: [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)] for k, x, y in corner}
    regions = spark.createDataFrame([(k, f'{{"type":"Polygon","coordinates":[{[list(p) for p in ring]}]}}') for k, ring in rings.items()],
                                    "rid long, g string").withColumn("geometry", parse_geojson(F.col("g"))).drop("g")
    index = build_index(regions, region_key=["rid"])
    assert index.cells.groupBy("_side", "cx", "cy").count().agg(F.max("count")).first()[0] <= 16
    rnd = random.Random(11)
    pts = [(i, rnd.randint(-8, 168) / 256, rnd.randint(-8, 168) / 256) for i in range(200)]
    got = join_index(spark.createDataFrame(pts, "pid long, x double, y double"), index, x="x", y="y")
    expected = sorted((i, k) for i, x, y in pts for k, ring in rings.items() if _brute(x, y, [ring]))
    assert sorted((r.pid, r.rid) for r in got.select("pid", "rid").collect()) == expected


def test_cells_hold_what_points_are_compared_with(spark):
    """A triangle over two cells: edges carry their range of heights, and only those that leave a cell eastwards are steps."""
    triangle = '{"type":"Polygon","coordinates":[[[0.25,0.25],[1.75,0.5],[0.5,0.75],[0.25,0.25]]]}'
    regions = spark.createDataFrame([(1, triangle)], "rid long, g string").withColumn("geometry", parse_geojson(F.col("g"))).drop("g")
    cells = {r.cx: r for r in build_index(regions, region_key=["rid"], cell_size=1.0).cells.collect()}
    assert sorted((e.lo, e.hi) for e in cells[0].cell_edges) == [(0.25, 0.5), (0.25, 0.75), (0.5, 0.75)]
    assert cells[0].steps == [0.5, 0.5] and cells[1].steps == []
