"""Overlay of polygon edges as joins: what several shapes cover together, as valid polygons.

Edges carry the key of their group (a feature to repair, a country to merge) and
run with the covered side on their left.  The steps are:

1. Edges are cut wherever another edge of the group crosses or touches them, so
   that they only meet at end points.  Candidates share a grid cell.  New points
   are rounded, which can bend an edge onto a third one, so this repeats until
   nothing is left to cut.
2. Edges that coincide are added up; those that run equally often in both
   directions vanish, which removes the borders between adjoining shapes.
3. How many shapes cover either side of an edge follows from the edges east of
   its middle, found by a join on horizontal bands.
4. Edges with a covered and an uncovered side are the outline.  Only here does
   one task see a whole group, as its polygons end up in one value.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrow_geometry import GEOMETRY_ARROW, to_arrow
from ..functions.geometry import GEOMETRY, ring_turn
from ..session import shared_dir
from .planar import point_in_ring, probe, ring_area

_ENDS = ["ax", "ay", "bx", "by"]


def ring_edges(polygons: Column) -> Column:
    """Edges of all rings as array<struct<ax, ay, bx, by>>, each ring closed.

    Shells run counter-clockwise and holes clockwise, whatever their direction
    was, so that the covered side lies on the left.
    """
    def edge(a: Column, b: Column) -> Column:
        return F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))

    def edges(ring: Column, is_shell: Column) -> Column:
        after = F.concat(F.slice(ring, 2, F.greatest(F.size(ring), F.lit(1))), F.slice(ring, 1, 1))
        # Chosen once for a ring, not once for each edge.
        return F.when((ring_turn(ring) >= 0) == is_shell, F.zip_with(ring, after, edge)).otherwise(F.zip_with(after, ring, edge))

    return F.flatten(F.flatten(F.transform(polygons, lambda part: F.transform(part, lambda ring, k: edges(ring, k == 0)))))


def _added_up(edges: DataFrame, odd: bool) -> DataFrame:
    """One row for each distinct edge, directed upwards (or east), with how often it runs that way less how often back."""
    up = (F.col("ay") < F.col("by")) | (F.col("ay") == F.col("by")) & (F.col("ax") < F.col("bx"))
    turned = [F.when(up, F.col(c)).otherwise(F.col(o)).alias(c) for c, o in zip(_ENDS, ["bx", "by", "ax", "ay"])]
    total = F.sum("n") % 2 if odd else F.sum("n")
    return (edges.filter("ax != bx or ay != by").select("key", *turned, F.when(up, F.col("n")).otherwise(-F.col("n")).alias("n"))
            .groupBy("key", *_ENDS).agg(total.cast("long").alias("n")).filter("n != 0"))


def _cuts(edges: DataFrame, grid: float) -> DataFrame:
    """Points at which other edges of the group cut an edge: end points that lie on it, else the crossing, rounded to ``grid``."""
    near = 0.75 * grid
    size = edges.groupBy("key").agg((2 * F.avg(F.greatest(F.abs(F.col("bx") - F.col("ax")), F.abs(F.col("by") - F.col("ay")))) + 4 * grid).alias("s"))
    # In each row of cells, only those that the edge passes; edges run upwards.
    passed = f"""flatten(transform(sequence(cast(floor((ay - {near}) / s) as long), cast(floor((by + {near}) / s) as long)), r -> transform(
        sequence(cast(floor((least(x_at(r), x_at(r + 1)) - {near}) / s) as long), cast(floor((greatest(x_at(r), x_at(r + 1)) + {near}) / s) as long)),
        c -> struct(r, c))))"""
    for row in ("r + 1", "r"):
        at = f"(greatest(ay, least(by, ({row}) * s)))"
        passed = passed.replace(f"x_at({row})", f"if(by - ay <= {grid}, {'bx' if row == 'r + 1' else 'ax'}, ax + (bx - ax) * (({at} - ay) / (by - ay)))")
    placed = edges.join(size, "key").select("key", *_ENDS, F.explode(F.expr(passed)).alias("cell"))
    other = placed.select("key", "cell", *[F.col(c).alias(o) for c, o in zip(_ENDS, ["cx", "cy", "dx", "dy"])])
    pairs = (placed.join(other, ["key", "cell"]).filter(
        f"(ax != cx or ay != cy or bx != dx or by != dy) and ay <= dy + {near} and cy <= by + {near}"
        f" and least(ax, bx) <= greatest(cx, dx) + {near} and least(cx, dx) <= greatest(ax, bx) + {near}"))

    def on(px: str, py: str, a: str, b: str) -> str:
        """Whether a point lies on the inside of an edge, as near as rounding can tell."""
        length = f"(({b}x - {a}x) * ({b}x - {a}x) + ({b}y - {a}y) * ({b}y - {a}y))"
        along = f"(({px} - {a}x) * ({b}x - {a}x) + ({py} - {a}y) * ({b}y - {a}y))"
        off = f"(({b}x - {a}x) * ({py} - {a}y) - ({b}y - {a}y) * ({px} - {a}x))"
        end = f"({px} = {a}x and {py} = {a}y or {px} = {b}x and {py} = {b}y)"
        return f"(not {end} and {along} > 0 and {along} < {length} and abs({off}) <= {near} * sqrt({length}))"

    # Both edges of a pair compute their crossing from the same numbers in the same order.
    first = "(struct(ax, ay, bx, by) < struct(cx, cy, dx, dy))"
    p, q = ([f"if({first}, {u}, {v})" for u, v in zip(*ends)] for ends in ((_ENDS, ["cx", "cy", "dx", "dy"]), (["cx", "cy", "dx", "dy"], _ENDS)))
    side = lambda a, b, c: f"(({b}x - {a}x) * ({c}y - {a}y) - ({b}y - {a}y) * ({c}x - {a}x))"
    crosses = f"{side('a', 'b', 'c')} * {side('a', 'b', 'd')} < 0 and {side('c', 'd', 'a')} * {side('c', 'd', 'b')} < 0"
    t = "((qx - px) * (sy - qy) - (qy - py) * (sx - qx)) / ((rx - px) * (sy - qy) - (ry - py) * (sx - qx))"
    named = pairs.select("*", *[F.expr(e).alias(n) for e, n in zip([*p, *q], ["px", "py", "rx", "ry", "qx", "qy", "sx", "sy"])])
    rounded = lambda x: f"round(({x}) / {grid}) * {grid}"
    crossing = f"struct({rounded(f'px + (rx - px) * {t}')} as x, {rounded(f'py + (ry - py) * {t}')} as y)"
    own = [f"if({on('cx', 'cy', 'a', 'b')}, struct(cx as x, cy as y), null)", f"if({on('dx', 'dy', 'a', 'b')}, struct(dx as x, dy as y), null)"]
    touched = f"({on('ax', 'ay', 'c', 'd')} or {on('bx', 'by', 'c', 'd')})"
    points = f"""filter(array({own[0]}, {own[1]}, if({crosses} and not {touched} and {own[0]} is null and {own[1]} is null, {crossing}, null)), p -> p is not null)"""
    cut = named.select("key", *_ENDS, F.explode(F.expr(points)).alias("p")).filter("(p.x != ax or p.y != ay) and (p.x != bx or p.y != by)")
    return cut.groupBy("key", *_ENDS).agg(F.collect_set("p").alias("cuts"))


def noded(edges: DataFrame, grid: float, odd: bool = False) -> DataFrame:
    """Cut the edges (key, ax, ay, bx, by, n) until they only meet at end points, and add up equal ones.

    Groups that had nothing to cut are done; only the others go round again.
    """
    shared_dir(edges.sparkSession)
    rounded = [(F.round(F.col(c) / grid) * grid).alias(c) for c in _ENDS]
    open_edges, done = _added_up(edges.select("key", *rounded, "n"), odd).checkpoint(), None
    while True:
        cuts = _cuts(open_edges, grid).checkpoint()
        changed = cuts.select("key").distinct()
        finished = open_edges.join(changed, "key", "left_anti")
        done = finished if done is None else done.unionByName(finished)
        if cuts.isEmpty():
            return done
        along = F.array_sort("cuts", lambda p, q: F.signum(
            (p["x"] - q["x"]) * (F.col("bx") - F.col("ax")) + (p["y"] - q["y"]) * (F.col("by") - F.col("ay"))).cast("int"))
        ends = F.concat(F.array(F.struct(F.col("ax").alias("x"), F.col("ay").alias("y"))), F.coalesce(along, F.array().cast("array<struct<x:double,y:double>>")),
                        F.array(F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))))
        pieces = (open_edges.join(changed, "key", "left_semi").join(cuts, ["key", *_ENDS], "left").select("key", "n", ends.alias("ends"))
                  .select("key", "n", F.explode(F.arrays_zip(F.expr("slice(ends, 1, size(ends) - 1)").alias("a"), F.expr("slice(ends, 2, size(ends) - 1)").alias("b"))).alias("e")))
        open_edges = _added_up(pieces.select("key", F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"), F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"), "n"), odd).checkpoint()


def covered_sides(edges: DataFrame) -> DataFrame:
    """Add to noded edges how many shapes cover their ``left`` and ``right`` side.

    A point is covered as often as the edges east of it add up to.
    """
    height = edges.groupBy("key").agg((2 * F.avg(F.col("by") - F.col("ay")) + F.lit(1e-9)).alias("h"))
    sized = edges.join(height, "key").withColumn("my", (F.col("ay") + F.col("by")) / 2)
    asked = sized.select("key", *_ENDS, "n", "my", ((F.col("ax") + F.col("bx")) / 2).alias("mx"), F.floor(F.col("my") / F.col("h")).alias("band"))
    rising = (sized.filter("ay < by").select("key", *[F.col(c).alias(o) for c, o in zip([*_ENDS, "n"], ["cx", "cy", "dx", "dy", "m"])],
                                            F.explode(F.sequence(F.floor(F.col("ay") / F.col("h")), F.floor(F.col("by") / F.col("h")))).alias("band")))
    east = F.expr("cy <= my and my < dy and cx + (dx - cx) * ((my - cy) / (dy - cy)) > mx and (ax != cx or ay != cy or bx != dx or by != dy)")
    # For a level edge the line runs just above it, so this is its left side.
    sums = (asked.join(rising, ["key", "band"], "left").groupBy("key", *_ENDS, "n").agg(F.coalesce(F.sum(F.when(east, F.col("m"))), F.lit(0)).alias("east")))
    level = F.col("ay") == F.col("by")
    return sums.select("key", *_ENDS, F.when(level, F.col("east")).otherwise(F.col("east") + F.col("n")).alias("left"),
                       F.when(level, F.col("east") - F.col("n")).otherwise(F.col("east")).alias("right"))


def trace(a: np.ndarray, b: np.ndarray) -> list[list[np.ndarray]]:
    """Polygons (shell, then holes) bounded by directed edges with the covered side on their left.

    A walk keeps to the same covered area at every corner.  When it comes back to
    a corner, the loop since then is a ring of its own, so no ring touches itself.
    """
    leaving: dict[tuple, list[int]] = {}
    starts, ends = list(map(tuple, a.tolist())), list(map(tuple, b.tolist()))
    for k, p in enumerate(starts):
        leaving.setdefault(p, []).append(k)
    rings, used = [], [False] * len(starts)
    for begin in range(len(starts)):
        if used[begin]:
            continue
        path, passed, k = [starts[begin]], {starts[begin]: 0}, begin
        while k is not None:
            used[k] = True
            at, came = ends[k], starts[k]
            if at in passed:
                first = passed[at]
                rings.append(np.array([*path[first:], at]))
                for p in path[first + 1 :]:
                    del passed[p]
                del path[first + 1 :]
            else:
                passed[at] = len(path)
                path.append(at)
            onward = [c for c in leaving.get(at, ()) if not used[c]]
            if len(onward) > 1:
                back = math.atan2(came[1] - at[1], came[0] - at[0])
                onward.sort(key=lambda c: (back - math.atan2(ends[c][1] - at[1], ends[c][0] - at[0])) % (2 * math.pi) or 2 * math.pi)
            k = onward[0] if onward and not (len(path) == 1 and at == starts[begin]) else None
    areas = [ring_area(r) for r in rings]
    shells = sorted((area, k) for k, area in enumerate(areas) if area > 0)
    polygons = {k: [rings[k]] for _, k in shells}
    boxes = {k: (*rings[k].min(0), *rings[k].max(0)) for _, k in shells}
    for k, area in enumerate(areas):
        if area < 0:
            x, y = rings[k][:, 0], rings[k][:, 1]
            for size, shell in shells:
                box = boxes[shell]
                if size > -area and box[0] <= x.min() and box[1] <= y.min() and x.max() <= box[2] and y.max() <= box[3]:
                    p = probe(rings[k], [rings[shell]])
                    if p is not None and point_in_ring(p[0], p[1], rings[shell]) == 1:
                        polygons[shell].append(rings[k])
                        break
    return list(polygons.values())


def _polygons(edges: DataFrame, by: list[str]) -> DataFrame:
    """Trace the directed outline edges of each group of ``by``."""
    def traced(table: pa.Table) -> pa.Table:
        ends = [table[c].to_numpy() for c in _ENDS]
        polygons = trace(np.column_stack(ends[:2]), np.column_stack(ends[2:]))
        shape = {"kind": "Polygon" if len(polygons) == 1 else "MultiPolygon", "points": [], "lines": [], "polygons": polygons}
        return pa.table([*(table[c].slice(0, 1) for c in by), to_arrow([shape])], [*by, "geometry"])

    keys = ", ".join(f"{c} {edges.schema[c].dataType.simpleString()}" for c in by)
    return edges.select(*by, *_ENDS).groupBy(*by).applyInArrow(traced, f"{keys}, geometry {GEOMETRY.simpleString()}")


_BACK = ["bx", "by", "ax", "ay"]


def covered_area(edges: DataFrame, grid: float = 2.0**-30, odd: bool = False) -> DataFrame:
    """The area that the shapes of each group cover, as one valid polygon geometry: (key, geometry).

    ``edges`` has the columns key, ax, ay, bx and by, with the covered side on the
    left.  With ``odd``, areas count that lie within an odd number of rings, and
    directions don't matter.  Coordinates are rounded to multiples of ``grid``;
    areas narrower than that vanish.  Groups that cover nothing have no row, and
    a null key is no group.
    """
    sides = covered_sides(noded(edges.withColumn("n", F.lit(1)), grid, odd))
    inside = (lambda c: F.pmod(F.col(c), F.lit(2)) == 1) if odd else (lambda c: F.col(c) > 0)
    directed = [F.when(inside("left"), F.col(c)).otherwise(F.col(o)).alias(c) for c, o in zip(_ENDS, _BACK)]
    return _polygons(sides.filter(inside("left") != inside("right")).select("key", *directed), ["key"])


def covered_depths(edges: DataFrame, grid: float = 2.0**-30) -> DataFrame:
    """Like ``covered_area``, but a geometry for each number of shapes that cover the same ground: (key, depth, geometry)."""
    sides = covered_sides(noded(edges.withColumn("n", F.lit(1)), grid))
    # An edge bounds the ground on its left, and seen the other way that on its right.
    side = lambda depth, ends: F.struct(F.col(depth).cast("int").alias("depth"), *[F.col(c).alias(o) for c, o in zip(ends, _ENDS)])
    both = sides.select("key", F.inline(F.array(side("left", _ENDS), side("right", _BACK))))
    return _polygons(both.filter("depth > 0"), ["key", "depth"])


def clipped(shapes: DataFrame, grid: float = 2.0**-38) -> DataFrame:
    """Cut shapes (key, polygons, xmin, ymin, xmax, ymax), each with a key of its own, to their rectangle: (key, geometry).

    Shapes without area in their rectangle have no row.
    """
    x0, y0, x1, y1 = (F.col(c) for c in ("xmin", "ymin", "xmax", "ymax"))
    # Sides are found by looking east from within the rectangle, so edges wholly above, below or west of it don't matter.
    near = ~((F.greatest("ax", "bx") < x0) | (F.greatest("ay", "by") < y0) | (F.least("ay", "by") > y1))
    side = lambda *ends: F.struct(*[e.alias(c) for e, c in zip(ends, _ENDS)])
    frame = F.array(side(x0, y0, x1, y0), side(x1, y0, x1, y1), side(x1, y1, x0, y1), side(x0, y1, x0, y0))
    own = shapes.select("key", "xmin", "ymin", "xmax", "ymax", F.inline(ring_edges(F.col("polygons")))).filter(near).select("key", *_ENDS)
    edges = own.unionByName(shapes.select("key", F.inline(frame))).withColumn("n", F.lit(1))
    sides = covered_sides(noded(edges, grid)).join(shapes.select("key", "xmin", "ymin", "xmax", "ymax"), "key")
    mx, my = (F.col("ax") + F.col("bx")) / 2, (F.col("ay") + F.col("by")) / 2
    within = mx.between(x0 - grid, x1 + grid) & my.between(y0 - grid, y1 + grid)
    inside = lambda c: F.col(c) > 1
    directed = [F.when(inside("left"), F.col(c)).otherwise(F.col(o)).alias(c) for c, o in zip(_ENDS, _BACK)]
    return _polygons(sides.filter(within & (inside("left") != inside("right"))).select("key", *directed), ["key"])
