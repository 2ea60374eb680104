"""Groups of close places against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.functions.wkb import parse_wkb
from meridian.operators import clusters
from meridian.plans import place_jobs

PLACE = "ne_id long, name string, pop_max long, lon double, lat double"


def test_hulls_without_area(spark):
    rows = [(1, "a", 1, 0.0, 0.0), (2, "b", 2, 0.0, 0.0), (3, None, 3, 0.0, 0.0), (4, "d", None, 9.0, 0.0), (5, "e", None, 9.01, 0.0), (6, "f", None, 9.02, 0.0),
            (7, "far", 1, 50.0, 50.0), (8, "odd", 1, float("nan"), 0.0), (9, "odd", 1, None, 0.0), (10, "odd", 1, 0.0, 91.0)]
    places = spark.createDataFrame(rows, PLACE)
    found = {r.area_id: (r.name, r.n_places, r.population, r.geometry.kind) for r in clusters.group_places(places).collect()}
    assert found == {1: (None, 3, 6, "Point"), 4: ("d", 3, 0, "LineString")}
    assert clusters.group_places(places.limit(0)).count() == 0


def test_hull():
    square = np.array([[0, 0], [2, 0], [2, 2], [0, 2], [1, 1], [1, 0], [0, 0]], float)
    assert clusters.hull(square).tolist() == [[0, 0], [2, 0], [2, 2], [0, 2]]


def test_areas_of_a_real_layer(spark, sf01):
    rows = place_jobs.urban_areas(spark, sf01).collect()
    assert rows and all(r.n_places >= 3 for r in rows) and parse_wkb(bytes(rows[0].geometry))
