"""Tables as single files or folders, and GeoParquet footers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.sources import geoparquet
from meridian.sources.tables import MissingInputError, read_table
from meridian.streaming.land_files import stream_land_files


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    rows = [(1, "a", 200, 5, 10), (2, "a", 200, 3, 11), (3, "b", 404, 1, 12), (4, "c", 200, 2, 13)]
    arrivals = spark.createDataFrame(rows, "arrival_id long, path string, http_status int, fetched_at long, size_bytes long")
    arrivals.repartition(3).write.parquet(str(tmp_path / "file_arrivals.parquet"))
    arrivals.write.parquet(str(tmp_path / "file_arrivals.parquet.old"))
    found = stream_land_files(spark, str(tmp_path), str(tmp_path / "state"))
    assert sorted((r.path, r.landed_arrival_id) for r in found.collect()) == [("a", 2), ("c", 4)]


def test_missing_table_is_named(spark, tmp_path):
    with pytest.raises(MissingInputError, match="places"):
        read_table(spark, str(tmp_path), "places")


def test_written_layer_names_its_crs(spark, tmp_path):
    layer = spark.range(50).select("id", F.lit(None).cast("binary").alias("geometry")).repartition(3)
    target = str(tmp_path / "a layer")
    geoparquet.write_geoparquet(layer, target)
    stored = geoparquet.read_geoparquet(spark, target)
    assert sorted(r.id for r in stored.collect()) == list(range(50)) and stored.columns == ["id", "geometry"]
    for file in stored.inputFiles():
        assert geoparquet.footer_geo(file)["columns"]["geometry"]["crs"]["id"] == {"authority": "EPSG", "code": 4326}
