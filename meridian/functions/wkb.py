"""Well-known binary (WKB) codec as Arrow-batched column functions.

WKB only appears at file boundaries (GeoParquet in and out).  The codec runs
as Arrow UDFs: a whole record batch of binary values is decoded with NumPy,
with a vectorized fast path for 2D points, which make up the large layers.
Inside the engine a geometry is the struct of :mod:`meridian.functions.geometry`.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_geometry import in_pieces
from .geometry import GEOMETRY

# WKB geometry type codes (ISO / OGC simple features), 2D.
WKB_POINT = 1
WKB_LINESTRING = 2
WKB_POLYGON = 3
WKB_MULTIPOINT = 4
WKB_MULTILINESTRING = 5
WKB_MULTIPOLYGON = 6
WKB_GEOMETRYCOLLECTION = 7

_KIND_NAMES = {
    WKB_POINT: "Point",
    WKB_LINESTRING: "LineString",
    WKB_POLYGON: "Polygon",
    WKB_MULTIPOINT: "MultiPoint",
    WKB_MULTILINESTRING: "MultiLineString",
    WKB_MULTIPOLYGON: "MultiPolygon",
    WKB_GEOMETRYCOLLECTION: "GeometryCollection",
}

_KIND_CODES = {name: code for code, name in _KIND_NAMES.items()}

_XY_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_POINT_RESULT = pa.struct(
    [("kind", pa.string()), ("x", pa.float64()), ("y", pa.float64()), ("byte_order", pa.string()), ("ok", pa.bool_())]
)
_GEOM_ARROW = pa.struct(
    [
        ("kind", pa.string()),
        ("points", pa.list_(_XY_TYPE)),
        ("lines", pa.list_(pa.list_(_XY_TYPE))),
        ("polygons", pa.list_(pa.list_(pa.list_(_XY_TYPE)))),
    ]
)


class WkbError(ValueError):
    """Raised for bytes that are not a readable 2D WKB geometry."""


def _parse(buf: bytes, pos: int, out: dict, depth: int = 0) -> int:
    """Parse one WKB geometry at ``pos`` into ``out`` (points/lines/polygons lists)."""
    if depth > 32 or pos + 5 > len(buf):
        raise WkbError("truncated header")
    order = buf[pos]
    if order not in (0, 1):
        raise WkbError("bad byte order")
    e = "<" if order == 1 else ">"
    (code,) = struct.unpack_from(e + "I", buf, pos + 1)
    pos += 5
    if code not in _KIND_NAMES:
        raise WkbError(f"unsupported geometry type {code}")
    if out.get("kind") is None:
        out["kind"] = _KIND_NAMES[code]

    def coords(n: int, p: int):
        if n < 0 or p + 16 * n > len(buf):
            raise WkbError("truncated coordinates")
        arr = np.frombuffer(buf, dtype=e + "f8", count=2 * n, offset=p).reshape(n, 2)
        return [{"x": float(x), "y": float(y)} for x, y in arr], p + 16 * n

    def count(p: int):
        if p + 4 > len(buf):
            raise WkbError("truncated count")
        return struct.unpack_from(e + "I", buf, p)[0], p + 4

    if code == WKB_POINT:
        pts, pos = coords(1, pos)
        if not (np.isnan(pts[0]["x"]) and np.isnan(pts[0]["y"])):
            out["points"].extend(pts)
    elif code == WKB_LINESTRING:
        n, pos = count(pos)
        ln, pos = coords(n, pos)
        if ln:
            out["lines"].append(ln)
    elif code == WKB_POLYGON:
        nr, pos = count(pos)
        rings = []
        for _ in range(nr):
            n, pos = count(pos)
            ring, pos = coords(n, pos)
            rings.append(ring)
        if rings:
            out["polygons"].append(rings)
    else:
        n, pos = count(pos)
        for _ in range(n):
            pos = _parse(buf, pos, out, depth + 1)
    return pos


def parse_wkb(buf: bytes) -> dict:
    """Decode WKB bytes into a geometry dict; raises :class:`WkbError`."""
    out = {"kind": None, "points": [], "lines": [], "polygons": []}
    end = _parse(bytes(buf), 0, out)
    if end != len(buf):
        raise WkbError("trailing bytes")
    return out


def _named(names: list[str | None], codes: np.ndarray) -> pa.Array:
    """The name of each code, null for a negative one."""
    return pa.array(names, pa.string()).take(pa.array(codes, mask=codes < 0))


def _point_batch(values: pa.Array) -> pa.StructArray:
    """Vectorized decode of 21-byte 2D WKB points; other values fall back to the parser."""
    values = values.cast(pa.binary())
    n = len(values)
    # Names are looked up at the end, as a Python object for each row would take most of the time.
    kind = np.full(n, -1)
    xs = np.full(n, np.nan)
    ys = np.full(n, np.nan)
    order = np.full(n, -1)
    valid = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    if n:
        bufs = values.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int32)[values.offset: values.offset + n + 1].astype(np.int64)
        data_buf = bufs[2]
        data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
        start = offsets[:-1]
        length = offsets[1:] - start
        fast = valid & (length == 21)
        if fast.any():
            idx, s = np.flatnonzero(fast), start[fast]
            together = s[-1] - s[0] == 21 * (len(s) - 1)
            raw = data[s[0]:s[-1] + 21].reshape(-1, 21) if together else data[s[:, None] + np.arange(21)]
            for bo, e in ((1, "<"), (0, ">")):
                code = np.ascontiguousarray(raw[:, 1:5]).view(e + "u4").ravel()
                good = (raw[:, 0] == bo) & (code == WKB_POINT)
                xy = np.ascontiguousarray(raw[good, 5:]).view(e + "f8")
                xs[idx[good]], ys[idx[good]] = xy[:, 0], xy[:, 1]
                kind[idx[good]], order[idx[good]] = WKB_POINT, bo
            fast[idx[kind[idx] < 0]] = False
        for i in np.flatnonzero(valid & ~fast):
            raw = values[int(i)].as_py()
            try:
                g = parse_wkb(raw)
            except WkbError:
                continue
            kind[i] = _KIND_CODES[g["kind"]]
            first = (g["points"] or [None])[0]
            if first is None and g["lines"]:
                first = g["lines"][0][0]
            if first is None and g["polygons"] and g["polygons"][0] and g["polygons"][0][0]:
                first = g["polygons"][0][0][0]
            if first is not None:
                xs[i], ys[i] = first["x"], first["y"]
            order[i] = raw[0]
    mask = pa.array(~valid)
    return pa.StructArray.from_arrays(
        [_named([None, *_KIND_NAMES.values()], kind), pa.array(xs, pa.float64()), pa.array(ys, pa.float64()),
         _named(["big", "little"], order), pa.array(kind >= 0, pa.bool_())],
        fields=list(_POINT_RESULT),
        mask=mask,
    )


@F.arrow_udf(T.StructType([T.StructField("kind", T.StringType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                            T.StructField("byte_order", T.StringType()), T.StructField("ok", T.BooleanType())]))
def _wkb_point_udf(values: pa.Array) -> pa.Array:
    return _point_batch(values)


def wkb_point(col: Column) -> Column:
    """Decode WKB into ``struct<kind, x, y, byte_order, ok>``.

    x, y are the first vertex as stored (NaN for an empty point).  ``ok`` is
    False for bytes that do not decode as 2D WKB; NULL input gives NULL.
    """
    return _wkb_point_udf.asNondeterministic()(col)


def _parsed(raw: bytes | None) -> dict | None:
    try:
        return None if raw is None else parse_wkb(raw)
    except WkbError:
        return None


def _geometry_batch(values: pa.Array) -> pa.Array:
    values = values.cast(pa.binary())
    return in_pieces(values, lambda piece: pa.array([_parsed(raw) for raw in piece.to_pylist()], type=_GEOM_ARROW))


@F.arrow_udf(GEOMETRY)
def _wkb_geometry_udf(values: pa.Array) -> pa.Array:
    return _geometry_batch(values)


def wkb_to_geometry(col: Column) -> Column:
    """Decode any 2D WKB value into the geometry struct (NULL when unreadable)."""
    return _wkb_geometry_udf.asNondeterministic()(col)


def _flat_xy(xy: pa.StructArray):
    x = np.asarray(xy.field("x").to_numpy(zero_copy_only=False), dtype="<f8")
    y = np.asarray(xy.field("y").to_numpy(zero_copy_only=False), dtype="<f8")
    return np.column_stack([x, y]) if len(x) else np.zeros((0, 2), "<f8")


def _encode_batch(geoms: pa.StructArray) -> pa.BinaryArray:
    """Encode a batch of geometry structs as little-endian 2D WKB."""
    kinds = geoms.field("kind").to_pylist()
    valid = geoms.is_valid().to_pylist()

    pts = geoms.field("points")
    p_off = np.asarray(pts.offsets.to_numpy(), dtype=np.int64)
    p_xy = _flat_xy(pts.values)

    lines = geoms.field("lines")
    l_off = np.asarray(lines.offsets.to_numpy(), dtype=np.int64)
    l_vert_off = np.asarray(lines.values.offsets.to_numpy(), dtype=np.int64)
    l_xy = _flat_xy(lines.values.values)

    polys = geoms.field("polygons")
    g_off = np.asarray(polys.offsets.to_numpy(), dtype=np.int64)
    rings = polys.values
    r_off = np.asarray(rings.offsets.to_numpy(), dtype=np.int64)
    v_off = np.asarray(rings.values.offsets.to_numpy(), dtype=np.int64)
    r_xy = _flat_xy(rings.values.values)

    def header(code):
        return struct.pack("<BI", 1, code)

    def seq(xy, a, b):
        return struct.pack("<I", b - a) + xy[a:b].tobytes()

    def polygon(part):
        ring_lo, ring_hi = r_off[part], r_off[part + 1]
        body = [header(WKB_POLYGON), struct.pack("<I", ring_hi - ring_lo)]
        for r in range(ring_lo, ring_hi):
            body.append(seq(r_xy, v_off[r], v_off[r + 1]))
        return b"".join(body)

    def line(li):
        return header(WKB_LINESTRING) + seq(l_xy, l_vert_off[li], l_vert_off[li + 1])

    def pnt(pi):
        return header(WKB_POINT) + p_xy[pi].tobytes()

    out = []
    for i, kind in enumerate(kinds):
        if not valid[i]:
            out.append(None)
            continue
        parts = [polygon(k) for k in range(g_off[i], g_off[i + 1])]
        lns = [line(k) for k in range(l_off[i], l_off[i + 1])]
        ps = [pnt(k) for k in range(p_off[i], p_off[i + 1])]
        members = parts + lns + ps
        if kind == "Point" and len(ps) <= 1:
            out.append(ps[0] if ps else header(WKB_POINT) + struct.pack("<dd", np.nan, np.nan))
        elif kind == "LineString" and len(lns) <= 1 and not parts and not ps:
            out.append(lns[0] if lns else header(WKB_LINESTRING) + struct.pack("<I", 0))
        elif kind == "Polygon" and len(parts) <= 1 and not lns and not ps:
            out.append(parts[0] if parts else header(WKB_POLYGON) + struct.pack("<I", 0))
        elif parts and not lns and not ps:
            out.append(header(WKB_MULTIPOLYGON) + struct.pack("<I", len(parts)) + b"".join(parts))
        elif lns and not parts and not ps:
            out.append(header(WKB_MULTILINESTRING) + struct.pack("<I", len(lns)) + b"".join(lns))
        elif ps and not parts and not lns:
            out.append(header(WKB_MULTIPOINT) + struct.pack("<I", len(ps)) + b"".join(ps))
        elif not members:
            code = {"MultiPolygon": WKB_MULTIPOLYGON, "MultiLineString": WKB_MULTILINESTRING,
                    "MultiPoint": WKB_MULTIPOINT}.get(kind, WKB_GEOMETRYCOLLECTION)
            out.append(header(code) + struct.pack("<I", 0))
        else:
            out.append(header(WKB_GEOMETRYCOLLECTION) + struct.pack("<I", len(members)) + b"".join(members))
    return pa.array(out, type=pa.binary())


@F.arrow_udf(T.BinaryType())
def _geometry_wkb_udf(geoms: pa.Array) -> pa.Array:
    return _encode_batch(geoms)


def geometry_to_wkb(col: Column) -> Column:
    """Encode the geometry struct as little-endian 2D WKB (NULL stays NULL)."""
    return _geometry_wkb_udf.asNondeterministic()(col)


def _point_wkb_batch(xs: pa.Array, ys: pa.Array) -> pa.BinaryArray:
    n = len(xs)
    x = np.asarray(xs.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False), dtype="<f8").copy()
    y = np.asarray(ys.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False), dtype="<f8").copy()
    # A NaN in either coordinate is the empty point, written as (NaN, NaN).
    empty = np.isnan(x) | np.isnan(y)
    x[empty] = np.nan
    y[empty] = np.nan
    rec = np.zeros((n, 21), dtype=np.uint8)
    rec[:, 0] = 1
    rec[:, 1] = WKB_POINT
    rec[:, 5:13] = x.view(np.uint8).reshape(n, 8)
    rec[:, 13:21] = y.view(np.uint8).reshape(n, 8)
    offsets = pa.array(np.arange(0, 21 * n + 1, 21, dtype=np.int32))
    mask = pc.or_(xs.is_null(), ys.is_null())
    out = pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets.buffers()[1], pa.py_buffer(rec.tobytes())])
    return pc.if_else(mask, pa.nulls(n, pa.binary()), out)


@F.arrow_udf(T.BinaryType())
def _point_wkb_udf(xs: pa.Array, ys: pa.Array) -> pa.Array:
    return _point_wkb_batch(xs, ys)


def point_wkb(x: Column, y: Column) -> Column:
    """Little-endian 2D WKB point from two double columns (NULL if either is NULL).

    NaN coordinates encode the empty point, as GEOS and GDAL do.
    """
    return _point_wkb_udf(x, y)
