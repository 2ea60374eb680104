"""Column operators: renaming, presence-based projection, ranking and latest-per-key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meridian.operators import columns


def test_snake_case_rules_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Pop-Max ` long, `A/B` long, `camelCase Name` long")
    assert columns.snake_case_columns(df).columns == ["pop_max", "a_b", "camelcase_name"]
    assert columns.snake_case_columns(columns.snake_case_columns(df)).columns == ["pop_max", "a_b", "camelcase_name"]
    clash = spark.createDataFrame([(1, 2)], "`A-B` long, `a b` long")
    with pytest.raises(ValueError, match="a_b"):
        columns.snake_case_columns(clash)


def test_keep_present_columns_in_list_order(spark):
    df = spark.createDataFrame([(1, "x", 3, b"g")], "pop_max long, name string, Population long, geometry binary")
    out = columns.keep_present_columns(df, ["name", "pop_max", "adm0_a3", "population"])
    assert out.columns == ["name", "pop_max", "geometry"]


def test_ranked_equals_window_numbering(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 30), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v long, id long").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.rank for r in columns.ranked(df, order, group=["g"]).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want
    got_all = {r.id: r.rank for r in columns.ranked(df, order).collect()}
    want_all = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got_all == want_all


def test_latest_by_picks_greatest_and_smallest(spark):
    df = spark.createDataFrame([(1, "f1", 3, "x"), (1, "f2", 1, "y"), (2, "f1", 5, "z")],
                               "k long, src string, pos long, v string")
    hi = {r.k: r.v for r in columns.latest_by(df, ["k"], ["src", "pos"]).collect()}
    lo = {r.k: r.v for r in columns.latest_by(df, ["k"], ["src", "pos"], smallest=True).collect()}
    assert hi == {1: "y", 2: "z"} and lo == {1: "x", 2: "z"}
