"""Changes between versions of small made-up features."""

from __future__ import annotations

from datetime import datetime

from meridian.plans import landing_jobs

SQUARE = '{"type":"Polygon","coordinates":[[[0,0],[10,0],[10,10],[0,10],[0,0]]]}'
MOVED = SQUARE.replace("[10,0]", "[10.0000011,0]")
NEARLY = SQUARE.replace("[10,0]", "[10.0000009,0]")
IN_METRES = '{"type":"Polygon","coordinates":[[[0,0],[1113194.9079327357,0],[1113194.9079327357,1118889.9748579594],[0,1118889.9748579594],[0,0]]]}'
COLUMNS = "ne_id long, source_file string, feature_index long, name string, type string, crs string, geometry string"


def test_versions_and_changes(spark):
    rows = [
        (1, "a", 0, "x", None, None, SQUARE), (1, "b", 5, "X", None, "EPSG:4326", NEARLY), (1, "b", 2, "old", "old", None, None),
        (1, "c", 0, "X", "t", "EPSG:3857", IN_METRES), (1, "d", 0, "X", "t", None, MOVED), (1, "e", 0, None, "t", None, "no geometry"), (1, "never", 0, "n", "n", None, None),
        (2, "c", 1, "y", None, None, None), (2, "a", 1, "y", None, None, "{"), (2, "f", 1, "y", None, None, SQUARE),
    ]
    # Files a and f landed at the same time, the others one by one.
    landed = [(f, datetime(2026, 1, day)) for f, day in zip("abcdef", (2, 3, 4, 5, 6, 2))]
    found = landing_jobs.region_changes(spark.createDataFrame(rows + rows[:4], COLUMNS), spark.createDataFrame(landed, "path string, landed_at timestamp"))
    assert {(r.ne_id, r.version): (r.source_file, r.changed) for r in found.collect()} == {
        (1, 1): ("a", []), (1, 2): ("b", ["name"]), (1, 3): ("c", ["type"]), (1, 4): ("d", ["geometry"]), (1, 5): ("e", ["geometry", "name"]),
        (2, 1): ("a", []), (2, 2): ("f", ["geometry"]), (2, 3): ("c", ["geometry"])}


def test_job_lists_each_landed_version(spark, sf01):
    found = landing_jobs.feature_change_log(spark, sf01)
    rows = spark.read.parquet(f"{sf01}/admin_areas.parquet").join(
        landing_jobs.land_raw_files(spark, sf01).selectExpr("path as source_file"), "source_file")
    assert found.count() == rows.select("ne_id", "source_file").distinct().count() > 0
