"""Where to print a region's name: the inner point with the most room around it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrow_geometry import rows_from_arrow
from ..functions.geometry import mercator_to_lonlat_xy
from .crs import to_web_mercator

_PAIRS = 1 << 20  # distances from points to edges measured at once
_SQUARES = 1 << 22  # squares searched in one shape
_FOUND = T.StructType([T.StructField(name, T.DoubleType()) for name in ("x", "y", "room")])


def room_at(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Distance from each point to the nearest of ``edges`` (x0, y0, x1, y1), negative outside the shape."""
    out, step = np.empty(len(points)), max(1, _PAIRS // len(edges))
    x0, y0, x1, y1 = edges.T
    dx, dy = x1 - x0, y1 - y0
    squared = np.maximum(dx * dx + dy * dy, np.finfo(float).tiny)
    for at in range(0, len(points), step):
        px, py = points[at : at + step, :1] - x0, points[at : at + step, 1:] - y0
        along = np.clip((px * dx + py * dy) / squared, 0, 1)
        near = np.sqrt(((px - along * dx) ** 2 + (py - along * dy) ** 2).min(1))
        # A ray to the right crosses the border an odd number of times from inside.
        crosses = ((py < 0) != (py < dy)) & ((px * dy < py * dx) == (dy > 0))
        out[at : at + step] = np.where(crosses.sum(1) % 2 == 1, near, -near)
    return out


def _encloses(ring: np.ndarray) -> bool:
    """Whether a ring is more than a point or a line that runs there and back."""
    (x, y), (x1, y1) = (ring - ring[0]).T, np.roll(ring - ring[0], -1, axis=0).T
    return bool((x * y1 - x1 * y).sum())


def _first_points(edges: np.ndarray, lines: int = 32) -> np.ndarray:
    """Middles of the longest inner stretches of some horizontal lines, which lie inside however thin the shape is."""
    levels = np.unique(edges[:, [1, 3]])
    levels = (levels[1:] + levels[:-1]) / 2
    found = []
    for y in levels[np.unique(np.linspace(0, len(levels) - 1, lines).astype(int))] if len(levels) else []:
        x0, y0, x1, y1 = edges[(edges[:, 1] < y) != (edges[:, 3] < y)].T
        x = np.sort(x0 + (y - y0) / (y1 - y0) * (x1 - x0))
        if len(x) > 1:
            widest = 2 * np.argmax(x[1::2] - x[0 : len(x) - 1 : 2])
            found.append(((x[widest] + x[widest + 1]) / 2, y))
    return np.array(found).reshape(-1, 2)


def roomiest_point(rings: list[np.ndarray], share: float = 0.99) -> tuple[float, float, float] | None:
    """A point inside the shape with at least ``share`` of the largest possible distance to its border, and that distance.

    Squares that cover the shape are quartered, those with the most possible
    room first, and dropped once they can't beat the best point.  The search
    ends early, with the best point so far, only in shapes some 10,000 times
    longer than wide.  None if no inner point is found.
    """
    rings = [ring for ring in rings if len(ring) and _encloses(ring)]
    edges = np.concatenate([np.hstack([ring, np.roll(ring, -1, axis=0)]) for ring in rings] or [np.zeros((0, 4))])
    edges = edges[(edges[:, :2] != edges[:, 2:]).any(1)]
    if not len(edges):
        return None
    origin = edges[:, :2].min(0)
    edges = edges - np.tile(origin, 2)
    best, room = None, 0.0

    def measure(points: np.ndarray) -> np.ndarray:
        nonlocal best, room
        rooms = room_at(points, edges)
        if len(rooms) and rooms.max() > room:
            best, room = points[rooms.argmax()], rooms.max()
        return rooms

    measure(_first_points(edges))
    size = edges[:, :2].max(0)
    half = max(size.min(), size.max() / 64) / 2
    count = np.maximum(1, np.ceil(size / half / 2)).astype(int)
    grid = np.stack(np.meshgrid(*[np.arange(n) for n in count]), axis=-1).reshape(-1, 2)
    waiting, searched = [((2 * grid + 1) * half, half, np.full(len(grid), np.inf))], 0
    while waiting and searched < _SQUARES:
        centres, half, most = waiting.pop()
        centres = centres[most * share > room]
        searched += len(centres)
        most = measure(centres) + half * np.sqrt(2)
        left = np.flatnonzero(most * share > room)
        left = left[np.argsort(most[left])]
        corners = np.array([[-1, -1], [-1, 1], [1, -1], [1, 1]]) * half / 2
        waiting += [((centres[part, None] + corners).reshape(-1, 2), half / 2, np.repeat(most[part], 4))
                    for part in np.array_split(left, len(left) // 256 + 1) if len(part)]
    return None if best is None else (*(best + origin).tolist(), float(room))


@F.arrow_udf(_FOUND)
def _roomiest(shapes: pa.Array) -> pa.Array:
    found = [roomiest_point([ring for part in shape["polygons"] for ring in part]) if shape else None for shape in rows_from_arrow(shapes)]
    return pa.array([f and dict(zip(_FOUND.names, f)) for f in found], pa.struct([(name, pa.float64()) for name in _FOUND.names]))


def with_label_points(regions: DataFrame) -> DataFrame:
    """``regions`` with ``lon``, ``lat`` and ``room_m`` in place of ``geometry`` (in degrees), measured on the Web Mercator map.

    All three are null without an area there.  Only polygons count, so stray
    points and lines don't matter.
    """
    rest = [c for c in regions.columns if c != "geometry"]
    flat = regions.withColumn("geometry", to_web_mercator(F.col("geometry")))
    found = flat.select(*rest, _roomiest.asNondeterministic()("geometry").alias("_at"))
    at = mercator_to_lonlat_xy(F.struct(F.col("_at.x").alias("x"), F.col("_at.y").alias("y")))
    return found.select(*rest, at["x"].alias("lon"), at["y"].alias("lat"), F.col("_at.room").alias("room_m"))
