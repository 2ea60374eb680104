"""Decoding of large point batches."""

from __future__ import annotations

import struct
import tracemalloc

import pyarrow as pa

from meridian.functions.wkb import _point_batch


def test_points_of_both_byte_orders():
    line = struct.pack("<BIIdddd", 1, 2, 2, 5, 6, 7, 8)
    rows = [struct.pack("<BIdd", 1, 1, 1, 2), None, struct.pack(">BIdd", 0, 1, 3, 4), struct.pack("<BIdd", 1, 9, 1, 2), line]
    found = [p and (p["kind"], p["byte_order"], p["ok"], p["ok"] and (p["x"], p["y"])) for p in _point_batch(pa.array(rows)).to_pylist()]
    assert found == [("Point", "little", True, (1, 2)), None, ("Point", "big", True, (3, 4)), (None, None, False, False), ("LineString", "little", True, (5, 6))]


def test_points_need_no_python_objects():
    points = pa.array([struct.pack("<BIdd", 1, 1, k, -k) for k in range(20_000)])
    tracemalloc.start()
    try:
        _point_batch(points)
        assert tracemalloc.get_traced_memory()[1] < 120 * len(points)
    finally:
        tracemalloc.stop()
