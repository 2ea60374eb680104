"""Repaired shapes against exact even-odd areas, and against JTS (shipped with Spark)."""

from __future__ import annotations

import json
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.functions.geometry import parse_geojson
from meridian.functions.wkb import geometry_to_wkb
from meridian.operators.repair import repair_geometries

SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
CASES = [
    # parts, valid, even-odd area
    ([[SQUARE]], True, 16),
    ([[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]], False, 2),
    ([], True, 0),
    ([[SQUARE, [(5, 5), (6, 5), (6, 6), (5, 6), (5, 5)]]], False, 17),
    ([[[(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]], [[(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]]], False, 6),
    ([[SQUARE, [(0, 2), (2, 1), (2, 3), (0, 2)]]], True, 14),
    ([[SQUARE, [(0, 2), (2, 1), (4, 2), (2, 3), (0, 2)]]], False, 12),
    ([[[(0, 0), (4, 0), (6, 0), (4, 0), (4, 4), (0, 4), (0, 0)]]], False, 16),
    ([[[(0, 0), (1, 1), (0, 0)]]], False, 0),
    ([[[(0, 0), (4, 0), (4, 4), (0, 4)]]], False, 16),
    ([[SQUARE, SQUARE[::-1]]], False, 0),
    ([[SQUARE, [(0, 2), (1, 1), (2, 2), (1, 3), (0, 2)], [(2, 2), (3, 1), (4, 2), (3, 3), (2, 2)]]], False, 12),
    ([[[(0, 2), (4, 6), (6, 5), (0, 4), (3, 5), (0, 2)]]], False, 3),
]


def shapes(spark, parts: list):
    texts = [(i, json.dumps({"type": "MultiPolygon", "coordinates": p})) for i, p in enumerate(parts)]
    return spark.createDataFrame(texts, "id long, text string").select("id", parse_geojson(F.col("text")).alias("geometry"))


def even_odd_area(ring: np.ndarray) -> float:
    """Exact area by vertical slabs between all corners and crossings."""
    corners = [(Fraction(float(x)), Fraction(float(y))) for x, y in ring]
    edges = [(min(e), max(e)) for e in zip(corners, corners[1:]) if e[0][0] != e[1][0]]
    slope = [(b[1] - a[1]) / (b[0] - a[0]) for a, b in edges]
    cuts = {x for x, _ in corners}
    for i, (a, b) in enumerate(edges):
        for j, (c, d) in enumerate(edges[:i]):
            if slope[i] != slope[j]:
                x = (c[1] - a[1] + slope[i] * a[0] - slope[j] * c[0]) / (slope[i] - slope[j])
                if max(a[0], c[0]) <= x <= min(b[0], d[0]):
                    cuts.add(x)
    cuts, total = sorted(cuts), Fraction(0)
    for left, right in zip(cuts, cuts[1:]):
        middle = (left + right) / 2
        heights = sorted(a[1] + (middle - a[0]) * m for (a, b), m in zip(edges, slope) if a[0] <= left and b[0] >= right)
        total += (sum(heights[1::2]) - sum(heights[::2])) * (right - left)
    return float(total)


def test_hand_checked_shapes(spark):
    first = repair_geometries(shapes(spark, [parts for parts, _, _ in CASES]))
    again = {r.id: r for r in repair_geometries(first.select("id", "geometry")).collect()}
    for row in first.collect():
        _, valid, area = CASES[row.id]
        assert (row._was_valid, row._is_valid) == (valid, True) and row._planar_area == pytest.approx(area, abs=1e-9)
        assert again[row.id]._was_valid and again[row.id].geometry == row.geometry


def test_null_and_infinite_points(spark):
    rows = spark.createDataFrame([(1, None), (2, '{"type":"Point","coordinates":[1e999,1]}')], "id long, text string")
    found = {r.id: r for r in repair_geometries(rows.select("id", parse_geojson(F.col("text")).alias("geometry"))).collect()}
    assert (found[1].geometry, found[1]._was_valid, found[1]._is_valid) == (None, False, False)
    assert (found[2].geometry.points, found[2]._was_valid, found[2]._is_valid) == ([], False, True)


@pytest.mark.parametrize("grid", [10, None])
def test_random_rings(spark, grid):
    """Rings of 5 to 20 corners, most of them crossing themselves; every second one is given both ways round."""
    random = np.random.default_rng(11)
    rings = [random.integers(0, grid, (5 + i % 16, 2)).astype(float) if grid else random.random((5 + i % 16, 2)) * 10 for i in range(500)]
    rings = [np.vstack([r, r[:1]]) for r in rings]
    parts = [[[r.tolist()]] for r in rings] + [[[r[::-1].tolist()]] for r in rings[::2]]
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    found = {r.id: r for r in repair_geometries(shapes(spark, parts)).select("*", geometry_to_wkb(F.col("geometry")).alias("wkb")).collect()}
    for i, ring in enumerate(rings):
        shape = reader.read(bytes(found[i].wkb))
        assert found[i]._is_valid and shape.isValid() and shape.getArea() == pytest.approx(even_odd_area(ring), abs=1e-8), i
    for i in range(250):
        assert found[500 + i]._planar_area == pytest.approx(found[2 * i]._planar_area, abs=1e-9)
