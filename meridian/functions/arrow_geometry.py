"""Conversion between Arrow geometry-struct batches and per-feature NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

_PIECE = 64  # rows held as Python objects at a time

XY_ARROW = pa.struct([("x", pa.float64()), ("y", pa.float64())])
GEOMETRY_ARROW = pa.struct(
    [
        ("kind", pa.string()),
        ("points", pa.list_(XY_ARROW)),
        ("lines", pa.list_(pa.list_(XY_ARROW))),
        ("polygons", pa.list_(pa.list_(pa.list_(XY_ARROW)))),
    ]
)


def _xy(arr: pa.StructArray) -> np.ndarray:
    x = np.asarray(arr.field("x").to_numpy(zero_copy_only=False), dtype=np.float64)
    y = np.asarray(arr.field("y").to_numpy(zero_copy_only=False), dtype=np.float64)
    return np.column_stack([x, y]) if len(x) else np.zeros((0, 2))


def rows_from_arrow(geoms: pa.Array) -> list[dict | None]:
    """Per-row dicts ``{kind, points, lines, polygons}`` with ``(n, 2)`` vertex arrays."""
    if isinstance(geoms, pa.ChunkedArray):
        geoms = geoms.combine_chunks()
    kinds = geoms.field("kind").to_pylist()
    valid = geoms.is_valid().to_numpy(zero_copy_only=False)

    pts = geoms.field("points")
    p_off = pts.offsets.to_numpy()
    p_xy = _xy(pts.values)

    lines = geoms.field("lines")
    l_off = lines.offsets.to_numpy()
    lv_off = lines.values.offsets.to_numpy()
    l_xy = _xy(lines.values.values)

    polys = geoms.field("polygons")
    g_off = polys.offsets.to_numpy()
    r_off = polys.values.offsets.to_numpy()
    v_off = polys.values.values.offsets.to_numpy()
    r_xy = _xy(polys.values.values.values)

    out: list[dict | None] = []
    for i in range(len(geoms)):
        if not valid[i]:
            out.append(None)
            continue
        polygons = []
        for part in range(g_off[i], g_off[i + 1]):
            polygons.append([r_xy[v_off[r]:v_off[r + 1]] for r in range(r_off[part], r_off[part + 1])])
        out.append({
            "kind": kinds[i],
            "points": p_xy[p_off[i]:p_off[i + 1]],
            "lines": [l_xy[lv_off[k]:lv_off[k + 1]] for k in range(l_off[i], l_off[i + 1])],
            "polygons": polygons,
        })
    return out


def in_pieces(rows: Sequence, convert: Callable[[Sequence], pa.Array]) -> pa.Array:
    """Convert a batch some rows at a time, as vertices that are Python objects take many times the room of Arrow's."""
    pieces = [rows[k:k + _PIECE] for k in range(0, len(rows), _PIECE)] or [rows]
    return pa.concat_arrays([convert(piece) for piece in pieces])


def _seq(a: np.ndarray) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in np.asarray(a).reshape(-1, 2)]


def to_arrow(rows: list[dict | None]) -> pa.StructArray:
    """Inverse of :func:`rows_from_arrow`."""
    return in_pieces(rows, _to_arrow)


def _to_arrow(rows: list[dict | None]) -> pa.StructArray:
    py = []
    for g in rows:
        if g is None:
            py.append(None)
            continue
        py.append({
            "kind": g["kind"],
            "points": _seq(g["points"]) if len(g["points"]) else [],
            "lines": [_seq(ln) for ln in g["lines"]],
            "polygons": [[_seq(r) for r in part] for part in g["polygons"]],
        })
    return pa.array(py, type=GEOMETRY_ARROW)
