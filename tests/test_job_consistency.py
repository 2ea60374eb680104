"""Jobs that compute the same thing in different ways agree on real tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meridian.functions.geometry import bbox
from meridian.plans import envelope_jobs, join_reports, landing_jobs, layers
from meridian.streaming import land_files


@pytest.fixture(scope="module")
def data_dir():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.01")


def _key(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_streamed_landing_equals_batch_landing(spark, data_dir):
    cols = ["path", "landed_arrival_id", "landed_at", "size_bytes"]
    batch = landing_jobs.land_raw_files(spark, data_dir).select(*cols).collect()
    stream = land_files.stream_land_files(spark, data_dir).select(*cols).collect()
    assert _key(stream) == _key(batch)


def test_envelope_jobs_agree_with_bbox_test(spark, data_dir):
    regs = layers.regions(spark, data_dir)
    boxes = regs.select(bbox(F.col("geometry")).alias("b"), (F.size("geometry.polygons") > 0).alias("areal")).collect()
    windows = spark.read.parquet(os.path.join(data_dir, "query_windows.parquet")).collect()
    got = {r.window_id: r.region_count for r in envelope_jobs.envelope_batch_counts(spark, data_dir).collect()}
    for w in windows:
        n = sum(1 for r in boxes if r.b is not None and r.areal and w.xmin <= r.b.xmin and r.b.xmax <= w.xmax
                and w.ymin <= r.b.ymin and r.b.ymax <= w.ymax and w.xmin <= w.xmax and w.ymin <= w.ymax)
        pts = sum(1 for r in boxes if r.b is not None and not r.areal and w.xmin < r.b.xmin and r.b.xmax < w.xmax
                  and w.ymin < r.b.ymin and r.b.ymax < w.ymax)
        assert got[w.window_id] == n + pts, w.window_id
    single = envelope_jobs.envelope_region_count(spark, data_dir).first().region_count
    assert single == got[1]


def test_pair_counts_are_consistent(spark, data_dir):
    pairs = join_reports.spatial_join_pairs(spark, data_dir)
    counts = join_reports.count_join_pairs(spark, data_dir).first()
    assert counts.pairs == pairs.count()
    assert counts.places_matched == pairs.select("place_ne_id").distinct().count()
    unmatched = {r.ne_id for r in join_reports.unmatched_places(spark, data_dir).select("ne_id").collect()}
    matched = {r.place_ne_id for r in pairs.select("place_ne_id").distinct().collect()}
    total = {r.ne_id for r in layers.places(spark, data_dir).select("ne_id").distinct().collect()}
    assert not (unmatched & matched)
    assert unmatched | matched == total
