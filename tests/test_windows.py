"""Window queries on the stored layout, and parts of regions against JTS (shipped with Spark)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from meridian.functions.wkb import geometry_to_wkb
from meridian.plans import envelope_jobs, layers

RING = [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]
HOLE = [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]]


def test_extracts_of_a_real_layer(spark, sf01):
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    factory = spark._jvm.org.locationtech.jts.geom.GeometryFactory()
    regions = {}
    for row in layers.regions(spark, sf01).select("ne_id", geometry_to_wkb(F.col("geometry")).alias("wkb")).collect():
        if row.wkb is not None:
            regions.setdefault(row.ne_id, []).append(reader.read(bytes(row.wkb)))
    found = {}
    for row in envelope_jobs.window_extracts(spark, sf01).collect():
        found.setdefault((row.window_id, row.region_ne_id), []).append(row)
    met = 0
    for w in spark.read.parquet(f"{sf01}/query_windows.parquet").collect():
        if w.xmin >= w.xmax or w.ymin >= w.ymax:
            continue
        frame = factory.toGeometry(spark._jvm.org.locationtech.jts.geom.Envelope(w.xmin, w.xmax, w.ymin, w.ymax))
        for ne_id, shapes in regions.items():
            expected = sorted(a for s in shapes if (a := s.intersection(frame).getArea()) > 0)
            own = found.pop((w.window_id, ne_id), [])
            assert sorted(r.planar_area for r in own) == pytest.approx(expected, abs=1e-8)
            for row in own:
                shape = reader.read(bytes(row.geometry))
                assert shape.isValid() and frame.buffer(1e-9).contains(shape)
                met += not row.whole
    assert not found and met > 10


def test_boxes_reach_the_scan(spark, sf01):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = envelope_jobs.within_envelope(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThanOrEqual(xmin,-141.0)" in plan and "LessThanOrEqual(ymax,84.0)" in plan
