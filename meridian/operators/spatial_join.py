"""Point-in-region join: a grid-partitioned filter-and-refine equi-join.

Spark has no spatial join; a bare range predicate would plan as a nested-loop
join.  This operator turns the containment test into an equi-join on a grid
cell and an exact refinement that only looks at the region edges inside that
cell:

1. Every point gets one cell ``(floor(x / h), floor(y / h))``.
2. Every region row gets the cells that its part-level bounding boxes cover,
   each with the list of the region's edges whose bounding box touches it.
   The side ``h`` suits the region: its boxes fill about one cell for 16 edges, so
   a point meets few edges and the index grows with the layer, be its regions towns
   or continents.  Points look up every side in use.
3. Point-in-polygon parity (even-odd rule, exact comparisons, no tolerance)
   is the crossing count of the ray from the point towards +x.  That ray is
   split at the cell's east side ``X``: crossings inside the cell come from
   the cell's own edges; crossings east of ``X`` at the point's height are
   the parity ``C`` at the cell's south-east corner (a suffix sum over the
   grid row, computed once per region and cell with a window) corrected by
   the edges that straddle ``X`` with their east endpoint between the cell's
   south side and the point.  Both corrections are local to the cell, so a
   point never meets edges of distant cells.
4. A point on any edge (interior or hole ring, stray line, or a point-kind
   region) matches: the closed point set is used.

Cells with their edge lists are broadcast as long as they fit a limit, those of the
rarest sides first; for the rest, points and regions shuffle on the cell, and cells
holding many points are salted so that no task receives a whole hot cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import EDGE, component_boxes, edges, vertex_count
from ..session import shared_dir

DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
DEFAULT_HOT_CELL_ROWS = 2_000_000
MAX_CELLS_ACROSS = 512
CELL = ["_side", "cx", "cy"]
CELL_EDGE = T.StructType([*EDGE.fields, T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])


def _check_cell_size(h: float | None) -> float | None:
    """Cell sizes are powers of two, so ``y / h`` and ``j * h`` are exact in doubles."""
    if h is None:
        return None
    if h <= 0 or not math.isfinite(h) or 2.0 ** round(math.log2(h)) != h:
        raise ValueError(f"cell_size must be a power of two (e.g. 0.5, 1, 2), got {h}")
    return float(h)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _fitted_side(boxes: Column, n_edges: Column) -> Column:
    """The power of four at which the boxes fill about one cell for 16 edges; 1 for mere points.

    Powers of four keep the number of sides small that points have to look up.
    """
    width, height = (lambda b, lo=lo, hi=hi: F.least(b[hi] - b[lo], F.lit(1e100)) for lo, hi in (("xmin", "xmax"), ("ymin", "ymax")))
    total = lambda size: F.aggregate(boxes, F.lit(0.0), lambda s, b: s + size(b)) / F.greatest(n_edges, F.lit(1))
    side = F.greatest(F.sqrt(16 * total(lambda b: width(b) * height(b))), total(lambda b: width(b) + height(b)))
    return F.pow(F.lit(4.0), F.when(side > 0, F.greatest(F.round(F.log2(side) / 2), F.lit(-10))).otherwise(0))


def _cell_side(boxes: Column, h: Column) -> Column:
    """``h`` doubled until no box is more than ``MAX_CELLS_ACROSS`` cells wide or high."""
    half = F.array_max(F.transform(boxes, lambda b: F.greatest(b["xmax"] / 2 - b["xmin"] / 2, b["ymax"] / 2 - b["ymin"] / 2)))
    doublings = F.ceil(F.log2(half / (h * MAX_CELLS_ACROSS / 2)))
    return h * F.pow(F.lit(2.0), F.greatest(F.coalesce(doublings, F.lit(0)), F.lit(0)))


def _cell_range(lo: Column, hi: Column, h: Column) -> Column:
    return F.sequence(F.floor(lo / h), F.floor(hi / h))


def _box_cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, h: Column) -> Column:
    return F.flatten(
        F.transform(
            _cell_range(xmin, xmax, h),
            lambda cx: F.transform(_cell_range(ymin, ymax, h), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))),
        )
    )


def region_cells(regions: DataFrame, *, geometry: str = "geometry", key: list[str] | None,
                 cell_size: float | None = None) -> DataFrame:
    """Index a region layer as one row per (region row, grid cell).

    Cells suit each region, or have the side ``cell_size`` where the region isn't too wide for it.

    Output columns: every non-geometry column of ``regions``, ``_rid`` (unique
    per distinct row), ``_copies`` (how many input rows it stands for),
    ``_side`` (of the region's cells), ``cx``, ``cy``, ``corner`` (crossing
    parity at the cell's south-east corner), ``cell_edges`` (edges whose
    bounding box touches the cell, with their lowest and highest y) and ``steps``
    (heights within or above the cell at which edges that cross its east side end there).
    """
    h = _check_cell_size(cell_size)
    g = F.col(geometry)
    if key:
        # Rows sharing the key are copies: index each distinct row once and carry
        # its copy count (a map-side partial aggregation, so a large group of
        # copies never lands whole in one task); pairs are replicated after matching.
        others = [c for c in regions.columns if c not in key]
        base = (
            regions.where(g.isNotNull())
            .groupBy(*key).agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("_copies"))
            .withColumn("_rid", F.struct(*[F.col(k) for k in key]))
        )
    else:
        # A materialized (checkpointed) layer reads back identically, so row ids are stable.
        base = regions.where(g.isNotNull()).withColumn("_rid", F.monotonically_increasing_id()).withColumn(
            "_copies", F.lit(1).cast("bigint"))
    boxes = F.filter(
        component_boxes(g),
        lambda b: _finite(b["xmin"]) & _finite(b["ymin"]) & _finite(b["xmax"]) & _finite(b["ymax"]),
    )
    base = base.withColumn("_side", _cell_side(boxes, F.lit(h) if h else _fitted_side(boxes, vertex_count(g))))
    attrs, side = [c for c in base.columns if c != geometry], F.col("_side")
    cells = base.select(
        *attrs,
        F.explode(F.flatten(F.transform(
            boxes, lambda b: _box_cells(b["xmin"], b["ymin"], b["xmax"], b["ymax"], side)))).alias("cell"),
    ).select(*attrs, F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy")).dropDuplicates(["_rid", "cx", "cy"])

    e = base.select("_rid", "_side", F.explode(edges(g)).alias("e")).where(
        _finite(F.col("e.ax")) & _finite(F.col("e.ay")) & _finite(F.col("e.bx")) & _finite(F.col("e.by"))
    )
    e = e.select(
        "_rid", "_side", "e",
        F.least("e.ax", "e.bx").alias("minx"), F.greatest("e.ax", "e.bx").alias("maxx"),
        F.least("e.ay", "e.by").alias("lo"), F.greatest("e.ay", "e.by").alias("hi"),
    )

    # Edge lists per touched cell.
    east, south = (F.col("cell.cx") + 1).cast("double") * side, F.col("cell.cy").cast("double") * side
    y_east = F.when(F.col("e.ax") > F.col("e.bx"), F.col("e.ay")).otherwise(F.col("e.by"))
    cell_edges = (
        e.select("*", F.explode(_box_cells(F.col("minx"), F.col("lo"), F.col("maxx"), F.col("hi"), side)).alias("cell"))
        .groupBy("_rid", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy"))
        .agg(F.collect_list(F.struct("e.*", "lo", "hi")).alias("cell_edges"),
             F.collect_list(F.when(F.col("e.areal") & (F.col("maxx") >= east) & (y_east > south), y_east)).alias("steps"))
    )

    # Areal edges crossing grid row line y = j * side (half-open: lo <= j * side < hi),
    # keyed by the first column m whose east side X is at or west of the edge.
    first_row = F.ceil(F.col("lo") / side)
    last_row = F.ceil(F.col("hi") / side) - 1
    straddle = (
        e.where(F.col("e.areal") & (first_row <= last_row))
        .select("_rid", F.floor(F.col("minx") / side).alias("m"),
                F.explode(F.sequence(first_row, last_row)).alias("j"))
        .groupBy("_rid", "j", "m").agg((F.count("*") % 2).alias("c"))
        .where(F.col("c") == 1)
    )
    marks = cells.select("_rid", F.col("cy").alias("j"), F.col("cx").alias("col"), F.lit(0).cast("bigint").alias("c"), F.lit(0).alias("ord"))
    steps = straddle.select("_rid", "j", F.col("m").alias("col"), F.col("c").cast("bigint").alias("c"), F.lit(1).alias("ord"))
    w = Window.partitionBy("_rid", "j").orderBy(F.col("col").desc(), F.col("ord").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    corners = (
        marks.unionByName(steps)
        .withColumn("corner", (F.sum("c").over(w) % 2).cast("int"))
        .where(F.col("ord") == 0)
        .select("_rid", F.col("col").alias("cx"), F.col("j").alias("cy"), "corner")
    )

    return (
        cells.join(corners, ["_rid", "cx", "cy"], "inner")
        .join(cell_edges, ["_rid", "cx", "cy"], "left")
        .withColumn("cell_edges", F.coalesce("cell_edges", F.array().cast(T.ArrayType(CELL_EDGE))))
        .withColumn("steps", F.coalesce("steps", F.array().cast("array<double>")))
    )


def _contains(px: Column, py: Column, corner: Column, cell_edges: Column, steps: Column) -> Column:
    """Exact closed-set point-in-region test for a point and the region's part in its cell."""
    def crossed(inside, e):
        """``inside`` after one more edge; null, and null it stays, once the point lies on an edge."""
        c = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
        on_edge = (c == 0) & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
        hit = e["areal"] & ((e["ay"] > py) != (e["by"] > py)) & (((c > 0) & (e["by"] > e["ay"])) | ((c < 0) & (e["by"] < e["ay"])))
        return F.when(~on_edge, inside != hit)

    # Most edges of a cell lie above or below the point, so they are left out by the cheapest test.
    level = F.filter(cell_edges, lambda e: (e["lo"] <= py) & (e["hi"] >= py))
    from_east = (corner + F.size(F.filter(steps, lambda y: y <= py))) % 2 == 1
    return F.coalesce(F.aggregate(level, from_east, crossed), F.lit(True))


class RegionIndex:
    """A materialized cell index of a region layer, and the measured bytes of each cell side in use."""

    def __init__(self, cells: DataFrame, sides: dict[float, int]):
        self.cells, self.sides = cells, sides


def build_index(regions: DataFrame, *, geometry: str = "geometry", region_key: list[str] | None,
                cell_size: float | None = None) -> RegionIndex:
    """Build, checkpoint and measure the cell index of a region layer (reusable across joins)."""
    shared_dir(regions.sparkSession)
    idx = region_cells(regions, geometry=geometry, key=region_key, cell_size=cell_size)
    # Materialize the index once: it cuts lineage and lets its size be measured exactly.
    idx = idx.checkpoint(eager=True)
    stats = idx.groupBy("_side").agg(F.count("*").alias("n"), F.sum(F.size("cell_edges")).alias("ne")).collect()
    # An edge in an array takes its place in the array, its null bits and eight bytes a field; it may also be a step.
    return RegionIndex(idx, {r["_side"]: r["n"] * 512 + r["ne"] * 8 * (3 + len(CELL_EDGE.fields)) for r in stats})


def _shuffled(pts: DataFrame, idx: DataFrame, hot_cell_rows: int) -> DataFrame:
    """Join placed points and cells by a shuffle on the cell."""
    if pts.isStreaming:
        # A stream cannot be pre-counted per cell; each micro-batch shuffles on the cell.
        return pts.join(idx, CELL, "inner")
    # Salt cells that hold many points: the point side spreads over n salts,
    # the (small per cell) region side is copied to each salt.
    hot = (
        pts.groupBy(*CELL).count()
        .where(F.col("count") > hot_cell_rows)
        .select(*CELL, F.ceil(F.col("count") / hot_cell_rows).cast("int").alias("n_salt"))
    )
    # At most (rows / hot_cell_rows) cells qualify, so this side is bounded by construction.
    pts = pts.join(F.broadcast(hot), CELL, "left").withColumn(
        "_salt", F.when(F.col("n_salt").isNull(), F.lit(0)).otherwise(F.floor(F.rand(17) * F.col("n_salt")).cast("int"))
    ).drop("n_salt")
    idx = idx.join(F.broadcast(hot), CELL, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salt"), F.lit(1)) - 1))
    ).drop("n_salt")
    return pts.join(idx, [*CELL, "_salt"], "inner").drop("_salt")


def join_index(points: DataFrame, index: RegionIndex, *, x: str, y: str,
               broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
               hot_cell_rows: int = DEFAULT_HOT_CELL_ROWS) -> DataFrame:
    """Match points against a built region index (see :func:`spatial_join`)."""
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull() & _finite(F.col(x)) & _finite(F.col(y)))
    small, room = [], broadcast_limit
    for size, h in sorted((size, h) for h, size in index.sides.items()):
        room -= size
        if room >= 0:
            small.append(h)
    large = [h for h in index.sides if h not in small]

    def placed(sides: list[float]) -> DataFrame:
        looked_up = pts.withColumn("_side", F.explode(F.array(*map(F.lit, sides))) if len(sides) > 1 else F.lit(sides[0]))
        return looked_up.withColumn("cx", F.floor(F.col(x) / F.col("_side"))).withColumn("cy", F.floor(F.col(y) / F.col("_side")))

    joined = None
    if small or not large:
        joined = placed(small or [1.0]).join(F.broadcast(index.cells.where(F.col("_side").isin(small))), CELL, "inner")
    if large:
        shuffled = _shuffled(placed(large), index.cells.where(F.col("_side").isin(large)), hot_cell_rows)
        joined = joined.unionByName(shuffled) if joined else shuffled

    matched = joined.where(_contains(F.col(x), F.col(y), F.col("corner"), F.col("cell_edges"), F.col("steps")))
    repeated = matched.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))
    return repeated.drop(*CELL, "corner", "cell_edges", "steps", "_copies", "_copy")


def spatial_join(points: DataFrame, regions: DataFrame, *, x: str, y: str, geometry: str = "geometry",
                 region_key: list[str] | None, cell_size: float | None = None,
                 broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
                 hot_cell_rows: int = DEFAULT_HOT_CELL_ROWS) -> DataFrame:
    """Inner join of points to the regions whose closed point set contains them.

    ``points`` needs double columns ``x`` and ``y``; ``regions`` a geometry
    struct column and key columns that, with repeats counted, identify a row
    (``region_key=None`` when ``regions`` is materialized, e.g. checkpointed,
    so that generated row ids are stable).
    Column names of the two sides must not clash.  One output row per matching
    (point row, region row) pair; repeated rows on either side repeat pairs.
    """
    index = build_index(regions, geometry=geometry, region_key=region_key, cell_size=cell_size)
    return join_index(points, index, x=x, y=y, broadcast_limit=broadcast_limit, hot_cell_rows=hot_cell_rows)
