"""Places in the holes of regions, on hand-made shapes and against the join's own pairs."""

from __future__ import annotations

from pyspark.sql import functions as F

from meridian.functions.geometry import parse_geojson
from meridian.operators.holes import points_in_holes
from meridian.plans import join_reports

# A 10 x 10 square with a hole from 2 to 8; in the hole an island from 3 to 7 that has a hole from 4 to 6.
NESTED = ('{"type":"MultiPolygon","coordinates":[[[[0,0],[10,0],[10,10],[0,10],[0,0]],[[2,2],[2,8],[8,8],[8,2],[2,2]]],'
          '[[[3,3],[7,3],[7,7],[3,7],[3,3]],[[4,4],[4,6],[6,6],[6,4],[4,4]]]]}')


def test_only_points_strictly_in_holes(spark, tmp_path):
    where = {1: (2.5, 2.5), 2: (5.0, 5.0), 3: (3.5, 3.5), 4: (2.0, 5.0), 5: (4.0, 5.0), 6: (1.0, 1.0), 7: (20.0, 5.0), 8: (None, 5.0)}
    rows = [(k, x, y) for k, (x, y) in where.items()] + [(1, 2.5, 2.5)]
    points = spark.createDataFrame(rows, "place long, lon double, lat double")
    shapes = [(1, NESTED), (1, NESTED), (2, '{"type":"Polygon","coordinates":[[[0,0],[9,0],[9,9],[0,0]]]}'), (3, None)]
    spark.createDataFrame(shapes, "region long, g string").write.parquet(str(tmp_path / "regions"))
    regions = spark.read.parquet(str(tmp_path / "regions")).select("region", parse_geojson(F.col("g")).alias("geometry"))
    found = points_in_holes(points, regions, x="lon", y="lat")
    assert found.columns == ["place", "lon", "lat", "region"]
    assert sorted((r.place, r.region) for r in found.collect()) == [(1, 1)] * 4 + [(2, 1)] * 2
    assert points_in_holes(points, regions.where("region > 1"), x="lon", y="lat").count() == 0


def test_no_hole_pair_is_a_joined_pair(spark, sf01):
    pair = ["place_ne_id", "region_ne_id"]
    holes = join_reports.region_hole_places(spark, sf01)
    assert holes.join(join_reports.spatial_join_pairs(spark, sf01), pair, "left_semi").count() == 0
