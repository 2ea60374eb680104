"""Topology-guarded Douglas-Peucker simplification of a layer (Arrow-batched per feature)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrow_geometry import GEOMETRY_ARROW, rows_from_arrow, to_arrow
from ..functions.geometry import GEOMETRY
from ..operators.crs import to_wgs84, to_web_mercator
from . import planar

_RESULT = T.StructType([
    T.StructField("n_vertices_in", T.IntegerType()),
    T.StructField("n_vertices_out", T.IntegerType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("geometry", GEOMETRY),
])


def _simplify_batch(geoms: pa.Array, tolerance: pa.Array) -> pa.StructArray:
    rows = rows_from_arrow(geoms)
    tol = np.asarray(tolerance.to_numpy(zero_copy_only=False), dtype=float)
    n_in, n_out, valid, out = [], [], [], []
    for g, t in zip(rows, tol):
        s = planar.simplify(g, float(t))
        n_in.append(planar.vertex_total(g))
        n_out.append(planar.vertex_total(s))
        valid.append(planar.is_valid(s) if s is not None else False)
        out.append(s)
    return pa.StructArray.from_arrays(
        [pa.array(n_in, pa.int32()), pa.array(n_out, pa.int32()), pa.array(valid, pa.bool_()), to_arrow(out)],
        fields=[pa.field("n_vertices_in", pa.int32()), pa.field("n_vertices_out", pa.int32()),
                pa.field("is_valid", pa.bool_()), pa.field("geometry", GEOMETRY_ARROW)],
    )


@F.arrow_udf(_RESULT)
def _simplify_udf(geoms: pa.Array, tolerance: pa.Array) -> pa.Array:
    return _simplify_batch(geoms, tolerance)


def simplify(g: Column, tolerance: float) -> Column:
    """struct<n_vertices_in, n_vertices_out, is_valid, geometry> of the simplified geometry.

    Tolerance is in the geometry's own units.  Kept vertices are a subset of
    the input (ring start points included), valid input stays valid and no
    ring collapses.
    """
    return _simplify_udf.asNondeterministic()(g, F.lit(float(tolerance)))


def simplify_for_web(g: Column, meters: float = 5000.0) -> Column:
    """Simplify a lon/lat geometry with a Web Mercator tolerance and return it in lon/lat."""
    s = simplify(to_web_mercator(g), meters)
    return F.struct(s["n_vertices_in"].alias("n_vertices_in"), s["n_vertices_out"].alias("n_vertices_out"),
                    s["is_valid"].alias("is_valid"), to_wgs84(s["geometry"]).alias("geometry"))
