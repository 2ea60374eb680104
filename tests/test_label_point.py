"""Label points against shapes with a known answer and a dense search."""

from __future__ import annotations

import time

import numpy as np
import pytest

from meridian.operators.label_point import roomiest_point, room_at
from meridian.plans import measures

BOX = lambda x0, y0, x1, y1: np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1]], float)


@pytest.mark.parametrize("rings, room", [
    ([BOX(0, 0, 10, 4)], 2.0),
    ([BOX(0, 0, 10, 4)[::-1]], 2.0),
    ([BOX(0, 0, 4, 4), BOX(10, 0, 20, 10)], 5.0),  # the larger part
    ([BOX(0, 0, 10, 10), BOX(2, 2, 8, 8)], 2 * (2 - np.sqrt(2))),  # in a corner of the frame around a hole
    ([BOX(1e7, 1e7, 1e7 + 1, 1e7 + 1000)], 0.5),
    ([BOX(0, 0, 1, 1), BOX(5, 5, 5, 5)], 0.5),
    ([np.array([[0, 0], [3, 0], [0, 4]], float)], 1.0),
])
def test_known_rooms(rings, room):
    x, y, found = roomiest_point(rings)
    assert room * 0.99 <= found <= room * (1 + 1e-9)
    edges = np.concatenate([np.hstack([r, np.roll(r, -1, axis=0)]) for r in rings])
    assert room_at(np.array([[x, y]]), edges)[0] == pytest.approx(found, rel=1e-6)


def test_shapes_without_area():
    assert roomiest_point([]) is None and roomiest_point([np.zeros((3, 2))]) is None and roomiest_point([np.array([[0, 0], [5, 0]], float)]) is None


def test_random_stars_against_a_dense_grid():
    random = np.random.default_rng(4)
    for corners in (5, 12, 60):
        angles = np.sort(random.uniform(0, 2 * np.pi, corners))
        ring = (np.array([np.cos(angles), np.sin(angles)]) * random.uniform(20, 100, corners)).T
        grid = np.stack(np.meshgrid(*[np.linspace(-100, 100, 401)] * 2), axis=-1).reshape(-1, 2)
        assert roomiest_point([ring])[2] >= 0.99 * room_at(grid, np.hstack([ring, np.roll(ring, -1, axis=0)])).max()


def test_thin_shapes_end():
    began = time.monotonic()
    assert roomiest_point([BOX(0, 0, 1e6, 1e-3)])[2] > 0.99 * 5e-4
    assert time.monotonic() - began < 20


def test_labels_of_a_real_layer(spark, sf001):
    rows = measures.label_points(spark, sf001).collect()
    assert rows and all((r.room_m is None) == (r.lon is None) for r in rows)
    assert sum(r.room_m is not None and r.room_m > 0 for r in rows) > 0.9 * len(rows)
