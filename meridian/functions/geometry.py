"""Geometry column model and JVM-side geometry expressions.

A geometry is a plain nested struct, so every built-in array function and
higher-order function can work on it without a Python round trip:

    xy       = struct<x: double, y: double>
    geometry = struct<kind: string,
                      points:   array<xy>,
                      lines:    array<array<xy>>,
                      polygons: array<array<array<xy>>>>   -- part > ring > vertex

A NULL struct is a missing geometry; a struct whose arrays hold no vertex is an
empty one.  Coordinates are x = longitude, y = latitude when the layer is in
EPSG:4326.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("points", T.ArrayType(XY)),
        T.StructField("lines", T.ArrayType(T.ArrayType(XY))),
        T.StructField("polygons", T.ArrayType(T.ArrayType(T.ArrayType(XY)))),
    ]
)
EDGE = T.StructType(
    [
        T.StructField("ax", T.DoubleType()),
        T.StructField("ay", T.DoubleType()),
        T.StructField("bx", T.DoubleType()),
        T.StructField("by", T.DoubleType()),
        T.StructField("areal", T.BooleanType()),
    ]
)

# Web Mercator sphere radius (metres) and its latitude limit (degrees).
WEB_MERCATOR_RADIUS = 6378137.0
WEB_MERCATOR_MAX_LAT = 85.051129



def _empty_points() -> Column:
    return F.array().cast(T.ArrayType(XY))


def _empty_lines() -> Column:
    return F.array().cast(T.ArrayType(T.ArrayType(XY)))


def _empty_polygons() -> Column:
    return F.array().cast(T.ArrayType(T.ArrayType(T.ArrayType(XY))))


def make_geometry(kind: Column, points: Column | None = None, lines: Column | None = None,
                  polygons: Column | None = None) -> Column:
    """Assemble a geometry struct; missing parts become empty arrays."""
    return F.struct(
        kind.alias("kind"),
        (points if points is not None else _empty_points()).alias("points"),
        (lines if lines is not None else _empty_lines()).alias("lines"),
        (polygons if polygons is not None else _empty_polygons()).alias("polygons"),
    )


def point(x: Column, y: Column) -> Column:
    """Point geometry from two double columns; NULL when either is NULL.

    A NaN coordinate gives an empty point (no vertex), following the WKB convention.
    """
    pts = F.when(F.isnan(x) | F.isnan(y), _empty_points()).otherwise(
        F.array(F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))
    )
    return F.when(x.isNull() | y.isNull(), F.lit(None).cast(GEOMETRY)).otherwise(
        make_geometry(F.lit("Point"), points=pts)
    )


def _xy(p: Column) -> Column:
    return F.struct(F.get(p, 0).cast("double").alias("x"), F.get(p, 1).cast("double").alias("y"))


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value, with nothing after it; null for null.

    Spark's parsers stop at the end of the first value.  Inside brackets, text
    after the value ends the list early, gives it more items or breaks it.
    """
    within = lambda before, after: F.concat(F.lit(before), text, F.lit(after))
    read = F.from_json(within('{"v":', "}"), "v string, _broken string", {"columnNameOfCorruptRecord": "_broken", "allowSingleQuotes": "false"})
    return F.when(text.isNotNull(), F.coalesce(F.json_array_length(within("[", "]")) == 1, F.lit(False)) & read["_broken"].isNull())


def parse_geojson(text: Column) -> Column:
    """Decode a GeoJSON geometry object (text) into the geometry struct.

    The coordinates member is first read as raw text and then decoded with the
    array depth that its ``type`` implies, so mixed-depth coordinates never
    degrade schema inference.  Malformed JSON or unknown kinds give NULL.
    """
    head = F.from_json(text, "type string, coordinates string")
    kind = head["type"]
    coords = head["coordinates"]
    a1 = F.from_json(coords, "array<double>")
    a2 = F.from_json(coords, "array<array<double>>")
    a3 = F.from_json(coords, "array<array<array<double>>>")
    a4 = F.from_json(coords, "array<array<array<array<double>>>>")

    def line(arr):
        return F.transform(arr, _xy)

    geom = (
        F.when(kind == "Point", make_geometry(kind, points=F.when(F.size(a1) >= 2, F.array(_xy(a1))).otherwise(_empty_points())))
        .when(kind == "MultiPoint", make_geometry(kind, points=F.transform(a2, _xy)))
        .when(kind == "LineString", make_geometry(kind, lines=F.when(F.size(a2) > 0, F.array(line(a2))).otherwise(_empty_lines())))
        .when(kind == "MultiLineString", make_geometry(kind, lines=F.transform(a3, line)))
        .when(kind == "Polygon", make_geometry(kind, polygons=F.when(F.size(a3) > 0, F.array(F.transform(a3, line))).otherwise(_empty_polygons())))
        .when(kind == "MultiPolygon", make_geometry(kind, polygons=F.transform(a4, lambda poly: F.transform(poly, line))))
    )
    # A kind whose coordinates fail to decode at the expected depth is treated as unreadable.
    decodes = (
        F.when(kind == "Point", a1.isNotNull())
        .when(kind.isin("MultiPoint", "LineString"), a2.isNotNull())
        .when(kind.isin("MultiLineString", "Polygon"), a3.isNotNull())
        .when(kind == "MultiPolygon", a4.isNotNull())
        .otherwise(F.lit(False))
    )
    return F.when(decodes & is_json(text), geom)


def all_rings(g: Column) -> Column:
    """Every polygon ring of a geometry, parts flattened (array<array<xy>>)."""
    return F.flatten(g["polygons"])


def vertex_count(g: Column) -> Column:
    """Number of coordinate pairs as stored, closing points included; NULL for NULL."""
    ring_n = F.aggregate(F.transform(all_rings(g), lambda r: F.size(r)), F.lit(0), lambda a, b: a + b)
    line_n = F.aggregate(F.transform(g["lines"], lambda r: F.size(r)), F.lit(0), lambda a, b: a + b)
    return F.when(g.isNotNull(), F.size(g["points"]) + ring_n + line_n)


def part_count(g: Column) -> Column:
    """Polygon parts (0 for non-areal kinds)."""
    return F.when(g.isNotNull(), F.size(g["polygons"]))


def ring_count(g: Column) -> Column:
    return F.when(g.isNotNull(), F.size(all_rings(g)))


def is_empty(g: Column) -> Column:
    """True when a non-NULL geometry has no vertex at all."""
    return F.when(g.isNotNull(), vertex_count(g) == 0)


def ring_turn(ring: Column) -> Column:
    """Twice the signed area of a ring, open or closed; positive if it runs counter-clockwise."""
    # Seen from the first corner, so that large coordinates cost no digits.
    x0, y0 = F.get(ring, 0)["x"], F.get(ring, 0)["y"]
    pairs = F.arrays_zip(ring.alias("a"), F.concat(F.slice(ring, 2, F.greatest(F.size(ring), F.lit(1))), F.slice(ring, 1, 1)).alias("b"))
    return F.aggregate(pairs, F.lit(0.0), lambda s, e: s + (e["a"]["x"] - x0) * (e["b"]["y"] - y0) - (e["b"]["x"] - x0) * (e["a"]["y"] - y0))


def planar_area(g: Column) -> Column:
    """Shells less holes in square units, whatever the ring direction; NULL for NULL."""
    total = lambda items: F.aggregate(items, F.lit(0.0), lambda s, x: s + x)
    ring = lambda r, k: F.abs(ring_turn(r)) / 2 * F.when(k == 0, 1.0).otherwise(-1.0)
    return F.when(g.isNotNull(), total(F.transform(g["polygons"], lambda part: total(F.transform(part, ring)))))


def all_vertices(g: Column) -> Column:
    """Every vertex of a geometry as one flat array<xy>."""
    return F.concat(g["points"], F.flatten(g["lines"]), F.flatten(all_rings(g)))


def map_vertices(g: Column, fn) -> Column:
    """Apply ``fn(xy) -> xy`` to every vertex, keeping the structure."""
    return F.when(
        g.isNotNull(),
        make_geometry(
            g["kind"],
            points=F.transform(g["points"], fn),
            lines=F.transform(g["lines"], lambda ln: F.transform(ln, fn)),
            polygons=F.transform(g["polygons"], lambda poly: F.transform(poly, lambda ring: F.transform(ring, fn))),
        ),
    )


def flip_xy(g: Column) -> Column:
    """Swap x and y of every vertex."""
    return map_vertices(g, lambda p: F.struct(p["y"].alias("x"), p["x"].alias("y")))


def bbox(g: Column) -> Column:
    """struct<xmin, ymin, xmax, ymax> over all vertices; NULL for NULL or empty."""
    v = all_vertices(g)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.when(
        g.isNotNull() & (F.size(v) > 0),
        F.struct(
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
        ),
    )


def lonlat_to_mercator_xy(p: Column) -> Column:
    """EPSG:4326 degrees -> EPSG:3857 metres, latitude clamped to the Mercator limit."""
    lat = F.least(F.greatest(p["y"], F.lit(-WEB_MERCATOR_MAX_LAT)), F.lit(WEB_MERCATOR_MAX_LAT))
    return F.struct(
        (F.radians(p["x"]) * WEB_MERCATOR_RADIUS).alias("x"),
        (F.asinh(F.tan(F.radians(lat))) * WEB_MERCATOR_RADIUS).alias("y"),
    )


def mercator_to_lonlat_xy(p: Column) -> Column:
    """EPSG:3857 metres -> EPSG:4326 degrees."""
    return F.struct(
        F.degrees(p["x"] / WEB_MERCATOR_RADIUS).alias("x"),
        F.degrees(F.atan(F.exp(p["y"] / WEB_MERCATOR_RADIUS)) * 2.0 - math.pi / 2.0).alias("y"),
    )


def to_geojson(g: Column) -> Column:
    """GeoJSON geometry text of a geometry struct (lon/lat as stored)."""
    def coords(p):
        return F.array(p["x"], p["y"])

    def line(ln):
        return F.transform(ln, coords)

    def poly(pg):
        return F.transform(pg, line)

    kind = g["kind"]
    polys = g["polygons"]
    body = (
        F.when(kind == "Point", F.to_json(F.struct(kind.alias("type"), F.coalesce(coords(F.get(g["points"], 0)), F.array().cast("array<double>")).alias("coordinates"))))
        .when(kind == "MultiPoint", F.to_json(F.struct(kind.alias("type"), F.transform(g["points"], coords).alias("coordinates"))))
        .when(kind == "LineString", F.to_json(F.struct(kind.alias("type"), F.coalesce(line(F.get(g["lines"], 0)), F.array().cast("array<array<double>>")).alias("coordinates"))))
        .when(kind == "MultiLineString", F.to_json(F.struct(kind.alias("type"), F.transform(g["lines"], line).alias("coordinates"))))
        .when((kind == "Polygon") & (F.size(polys) <= 1), F.to_json(F.struct(F.lit("Polygon").alias("type"), F.coalesce(poly(F.get(polys, 0)), F.array().cast("array<array<array<double>>>")).alias("coordinates"))))
        .otherwise(F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), F.transform(polys, poly).alias("coordinates"))))
    )
    return F.when(g.isNotNull(), body)


def _ring_edges(ring: Column, areal: bool) -> Column:
    """Edges between consecutive vertices; an unclosed ring gets its closing edge."""
    n = F.size(ring)
    first = F.get(ring, 0)
    last = F.get(ring, n - 1)

    def edge(a, b):
        return F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"),
                        F.lit(areal).alias("areal"))

    body = F.transform(F.sequence(F.lit(0), n - 2), lambda k: edge(F.get(ring, k), F.get(ring, k + 1)))
    closing = F.when((first["x"] != last["x"]) | (first["y"] != last["y"]), F.array(edge(last, first))).otherwise(
        F.array().cast(T.ArrayType(EDGE)))
    if areal:
        return F.when(n >= 2, F.concat(body, closing)).otherwise(F.array().cast(T.ArrayType(EDGE)))
    return F.when(n >= 2, body).when(n == 1, F.array(edge(first, first))).otherwise(F.array().cast(T.ArrayType(EDGE)))


def edges(g: Column) -> Column:
    """All edges of a geometry (array<edge>).

    Ring edges are areal (they bound area and count for parity); line segments
    and points (as zero-length edges) only form boundary.
    """
    ring_e = F.flatten(F.transform(all_rings(g), lambda r: _ring_edges(r, True)))
    line_e = F.flatten(F.transform(g["lines"], lambda ln: _ring_edges(ln, False)))
    point_e = F.transform(
        g["points"],
        lambda p: F.struct(p["x"].alias("ax"), p["y"].alias("ay"), p["x"].alias("bx"), p["y"].alias("by"),
                           F.lit(False).alias("areal")),
    )
    return F.when(g.isNotNull(), F.concat(ring_e, line_e, point_e))


def component_boxes(g: Column) -> Column:
    """One bbox per polygon part, line and point, so scattered parts stay compact."""
    def box_of(vs):
        xs = F.transform(vs, lambda p: p["x"])
        ys = F.transform(vs, lambda p: p["y"])
        return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))

    parts = F.transform(F.filter(g["polygons"], lambda pg: F.size(F.flatten(pg)) > 0), lambda pg: box_of(F.flatten(pg)))
    lines = F.transform(F.filter(g["lines"], lambda ln: F.size(ln) > 0), box_of)
    pts = F.transform(g["points"], lambda p: F.struct(p["x"].alias("xmin"), p["y"].alias("ymin"),
                                                       p["x"].alias("xmax"), p["y"].alias("ymax")))
    return F.when(g.isNotNull(), F.concat(parts, lines, pts))
