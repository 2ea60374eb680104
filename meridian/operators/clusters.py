"""Groups of places that lie close together.

Places are sorted into cubes in space, small enough that all places of a cube
are within reach of each other.  So cubes, not places, are linked and grouped,
and a crowded town costs no more than a few cubes.  Positions are compared only
between neighbouring cubes.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geodesic import WGS84_A, WGS84_F
from ..functions.geometry import make_geometry
from ..session import shared_dir
from .components import connected_components
from .nearest import distance, in_space

_SIDE_BITS = 21  # of a cube's number along each axis
_CHUNK = 500  # positions of a part of a cube that are compared at once
_HULL = 100_000  # places of one area whose hull a task finds at once


def _space(lon: Column, lat: Column) -> list[Column]:
    """Column form of :func:`~meridian.operators.nearest.in_space`."""
    lon, lat, e2 = F.radians(lon), F.radians(lat), WGS84_F * (2 - WGS84_F)
    n = F.lit(WGS84_A) / F.sqrt(1 - e2 * F.sin(lat) * F.sin(lat))
    return [n * F.cos(lat) * F.cos(lon), n * F.cos(lat) * F.sin(lon), n * (1 - e2) * F.sin(lat)]


def _cube(lon: Column, lat: Column, side: float) -> Column:
    """Number of the cube that holds a position; neighbours differ by a fixed amount for each direction."""
    number = F.lit(0).cast("long")
    for at in _space(lon, lat):
        number = number * (1 << _SIDE_BITS) + F.floor(at / side) + (1 << _SIDE_BITS - 1)
    return number


def _side(reach: float) -> float:
    """Side of cubes whose places are all within ``reach``, however much the ellipsoid bends."""
    bend = WGS84_A * (1 - WGS84_F) ** 2
    return float(0.999 * 2 * bend * np.sin(reach / bend / 2) / np.sqrt(3))


def close_cubes(positions: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b) of neighbouring cubes that hold positions (cube, x, y) at most ``reach`` metres apart."""

    @F.pandas_udf(T.BooleanType())
    def linked(ax: pd.Series, ay: pd.Series, bx: pd.Series, by: pd.Series) -> pd.Series:
        found = []
        for x0, y0, x1, y1 in zip(ax, ay, bx, by):
            chord = np.linalg.norm(in_space(x0, y0)[:, None] - in_space(x1, y1), axis=2)
            # No geodesic is shorter than the chord; the nearest pairs are tried first.
            i, j = np.nonzero(chord <= reach)
            order = np.argsort(chord[i, j])
            found.append(any((distance(x0[i[part]], y0[i[part]], x1[j[part]], y1[j[part]]) <= reach).any()
                             for part in np.array_split(order, len(order) // 1000 + 1) if len(part)))
        return pd.Series(found, dtype=bool)

    # Boxes around parts of a cube settle nearly all pairs; only parts whose boxes can't tell are compared place by place.
    inner = positions.withColumn("part", _cube(F.col("x"), F.col("y"), _side(reach) / 4)).withColumn("at", F.array(*_space(F.col("x"), F.col("y"))))
    corner = lambda pick: F.array(*[pick(F.col("at")[axis]) for axis in range(3)])
    boxes = inner.groupBy("cube", "part").agg(corner(F.min).alias("low"), corner(F.max).alias("high"), F.ceil(F.count("*") / _CHUNK).alias("chunks")).checkpoint()
    steps = [sum(d << _SIDE_BITS * (2 - axis) for axis, d in enumerate(step)) for step in product(range(-2, 3), repeat=3)]
    cubes = boxes.select("cube").distinct()
    near = (cubes.select(F.col("cube").alias("a"), F.explode(F.array(*[F.lit(s).cast("long") for s in steps if s > 0])).alias("step"))
            .select("a", (F.col("a") + F.col("step")).alias("b")).join(cubes.select(F.col("cube").alias("b")), "b", "left_semi"))
    side = lambda table, name: table.select(F.col("cube").alias(name), *[F.col(c).alias(name + c) for c in table.columns if c != "cube"])
    length = lambda along: F.sqrt(sum(along(axis) * along(axis) for axis in range(3)))
    gap = length(lambda i: F.greatest(F.lit(0.0), F.col("blow")[i] - F.col("ahigh")[i], F.col("alow")[i] - F.col("bhigh")[i]))
    far = length(lambda i: F.greatest(F.col("bhigh")[i] - F.col("alow")[i], F.col("ahigh")[i] - F.col("blow")[i]))
    pairs = (near.join(side(boxes, "a"), "a").join(side(boxes, "b"), "b").filter(gap <= reach)
             .select("a", "b", "apart", "bpart", (far <= _side(reach) * np.sqrt(3)).alias("sure"))).checkpoint()
    sure = pairs.filter("sure").select("a", "b").distinct()
    chunks = (inner.join(boxes.select("cube", "part", "chunks"), ["cube", "part"])
              .groupBy("cube", "part", F.pmod(F.xxhash64("x", "y"), F.col("chunks"))).agg(F.collect_list(F.struct("x", "y")).alias("at"))
              .select("cube", "part", F.col("at.x").alias("x"), F.col("at.y").alias("y")))
    found = (pairs.join(sure, ["a", "b"], "left_anti").join(side(chunks, "a"), ["a", "apart"]).join(side(chunks, "b"), ["b", "bpart"])
             .filter(linked.asNondeterministic()("ax", "ay", "bx", "by")).select("a", "b").distinct())
    return sure.unionByName(found)


def hull(points: np.ndarray) -> np.ndarray:
    """Corners of the convex hull of points, counter-clockwise; two for points on a line and one for equal points."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points

    def chain(ordered: np.ndarray) -> list:
        kept: list = []
        for p in ordered:
            while len(kept) > 1 and (kept[-1][0] - kept[-2][0]) * (p[1] - kept[-2][1]) <= (kept[-1][1] - kept[-2][1]) * (p[0] - kept[-2][0]):
                kept.pop()
            kept.append(p)
        return kept[:-1]

    return np.array(chain(points.tolist()) + chain(points[::-1].tolist()))


@F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _corners(x: pd.Series, y: pd.Series) -> pd.Series:
    """Corners (x, y) of the hull of each row's positions."""
    return pd.Series([hull(np.column_stack(at)).tolist() for at in zip(x, y)], dtype=object)


def group_places(places: DataFrame, reach: float = 10_000.0, least: int = 3) -> DataFrame:
    """Join places at most ``reach`` metres apart, directly or through others, into areas of at least ``least`` places.

    ``places`` has one row for each ``ne_id``, with ``name``, ``pop_max``, ``lon``
    and ``lat``; latitudes beyond 90 degrees and positions that are not finite
    take no part.  Returns ``area_id`` (the smallest ``ne_id``), the ``name`` of
    the largest place (ties: smallest ``ne_id``), ``n_places``, ``population``
    (missing ones count as 0) and ``geometry``, the convex hull in degrees, with
    longitudes moved by full turns to lie within 180 degrees of ``area_id``'s.
    """
    shared_dir(places.sparkSession)
    if not 50 <= reach <= 5_000_000:
        raise ValueError("reach must lie between 50 metres and 5,000 km")
    usable = F.col("lat").between(-90, 90) & (F.abs("lon") < float("inf"))
    placed = places.filter(usable).withColumn("cube", _cube(F.col("lon"), F.col("lat"), _side(reach))).checkpoint()
    positions = placed.select("cube", F.col("lon").alias("x"), F.col("lat").alias("y")).distinct()
    roots = connected_components(close_cubes(positions, reach)).withColumnRenamed("node", "cube")
    grouped = placed.join(roots, "cube", "left").withColumn("root", F.coalesce("root", "cube")).checkpoint()

    people = F.coalesce("pop_max", F.lit(0))
    areas = grouped.groupBy("root").agg(
        F.min("ne_id").alias("area_id"), F.max_by(F.struct("name"), F.struct(people, -F.col("ne_id")))["name"].alias("name"),
        F.count("*").alias("n_places"), F.sum(people).alias("population"), F.min_by("lon", "ne_id").alias("start"),
    ).filter(F.col("n_places") >= least).checkpoint()
    off = F.col("lon") - F.col("start")
    turns = F.when(F.abs(off) > 180, F.signum(off) * F.ceil((F.abs(off) - 180) / 360)).otherwise(0)
    # Parts of a large area shrink to their own corners first, so that it never meets in one task whole.
    part = F.pmod(F.xxhash64("ne_id"), F.ceil(F.col("n_places") / _HULL))
    corners = grouped.join(areas.select("root", "area_id", "start", "n_places"), "root").select(
        "area_id", part.alias("part"), (F.col("lon") - 360 * turns).alias("x"), F.col("lat").alias("y"))
    hulls = lambda table, *keys: (table.groupBy(*keys).agg(F.collect_list(F.struct("x", "y")).alias("at"))
                                  .select("area_id", _corners("at.x", "at.y").alias("ring")))
    parts = hulls(corners, "area_id", "part").select("area_id", F.explode("ring").alias("at"))
    shapes = (hulls(parts.select("area_id", F.col("at")[0].alias("x"), F.col("at")[1].alias("y")), "area_id")
              .withColumn("ring", F.transform("ring", lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))))
    ring = F.col("ring")
    shape = (F.when(F.size(ring) == 1, make_geometry(F.lit("Point"), points=ring))
             .when(F.size(ring) == 2, make_geometry(F.lit("LineString"), lines=F.array(ring)))
             .otherwise(make_geometry(F.lit("Polygon"), polygons=F.array(F.array(F.concat(ring, F.slice(ring, 1, 1)))))))
    return areas.join(shapes, "area_id").select("area_id", "name", "n_places", "population", shape.alias("geometry"))
