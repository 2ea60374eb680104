"""GeoParquet files of several CRS and byte orders read as one layer."""

from __future__ import annotations

import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meridian.functions.arrow_geometry import in_pieces
from meridian.sources import geoparquet

SHAPES = ['{"type":"MultiPolygon","coordinates":[[[[0,0],[9,0],[9,9],[0,0]],[[5,1],[6,1],[6,2],[5,1]]],[[[20,0],[21,0],[21,-1],[20,0]]]]}',
          '{"type":"Polygon","coordinates":[]}', '{"type":"Point","coordinates":[3,4]}', None]


def big_endian(square: list[tuple[float, float]]) -> bytes:
    return struct.pack(">BIII", 0, 3, 1, len(square)) + b"".join(struct.pack(">dd", *p) for p in square)


def test_names_of_crs():
    name = lambda crs: geoparquet.crs_name({"primary_column": "g", "columns": {"g": {"crs": crs}}})
    assert name(None) == name({"id": {"authority": "OGC", "code": "CRS84"}}) == geoparquet.crs_name(None) == "EPSG:4326"
    assert name({"id": {"authority": "EPSG", "code": 2056}}) == "EPSG:2056"
    with pytest.raises(ValueError, match="no EPSG code"):
        name({"name": "local grid"})


def test_large_row_groups_are_stamped_in_pieces(tmp_path, monkeypatch):
    monkeypatch.setattr(geoparquet, "_GROUP_BYTES", 1000)
    table, path = pa.table({"ne_id": range(5000), "name": [None, "a", "b", "c", "d"] * 1000}), f"{tmp_path}/part.parquet"
    pq.write_table(table, path)
    geoparquet._stamp(path, geoparquet.geo_metadata())
    assert pq.read_table(path).equals(table) and geoparquet.footer_geo(path)["primary_column"] == "geometry"
    assert pq.ParquetFile(path).metadata.num_row_groups > 5


def test_few_shapes_are_converted_at_a_time():
    sizes = []
    found = in_pieces(pa.array(range(1000)), lambda piece: sizes.append(len(piece)) or piece)
    assert found.to_pylist() == list(range(1000)) and max(sizes) <= 100
    assert len(in_pieces([], lambda piece: pa.array(piece, pa.int64()))) == 0
