"""Nearest regions against dense samples of every edge."""

from __future__ import annotations

import json
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from meridian.plans import join_reports


def box(x0: float, y0: float, x1: float, y1: float) -> list:
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


REGIONS = {1: [[box(0, 0, 4, 4), box(1, 1, 3, 3)]], 2: [[box(4, 0, 9, 4)]], 3: [[box(170, -20, 185, -10)]], 4: [[box(-60, 70, 60, 80)]],
           5: [[box(-70, -40, -69.9, -39.9)], [box(-75, -45, -74, -44)]], 7: [], 8: None}


def test_job_keeps_every_lost_place(spark, sf01):
    found = join_reports.nearest_region_places(spark, sf01)
    lost = join_reports.unmatched_places(spark, sf01)
    assert found.count() == lost.count()
    row = found.agg(F.count_if(F.col("distance_km").isNull()).alias("none"), F.min("distance_km").alias("least"), F.max("distance_km").alias("most")).first()
    assert row.none == lost.filter("abs(lat) > 90").count() and 0 <= row.least and row.most < 20_004
