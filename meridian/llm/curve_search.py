"""Nearest neighbours along shifted Hilbert curves.

Each curve projects the vectors to a few random directions, shifts them and
orders them along a Hilbert curve, so vectors close in space tend to be close
in the order.  Spark range-partitions the table by that order; a query is
compared with the rows in the window around its own place on every curve, and
the windows' finds are merged by their exact inner products.  The window width
comes from a bounded sample on which the true neighbours are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

_BITS, _AXES = 10, 6  # 60-bit keys
_QUERIES = 20_000  # query vectors that tasks hold at once
_ROWS = 2048  # rows compared in one product


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of integer points (rows) whose coordinates have ``bits`` bits.

    Works from the highest bit down: the part of the space that a point lies in
    decides how the curve is turned and mirrored inside that part.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(axes):
            inside = (x[i] >> bit & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | x[i] >> bit & 1
    return key


@dataclass
class Curve:
    """A random projection, its range and a shift."""

    directions: np.ndarray
    low: np.ndarray
    span: np.ndarray
    shift: np.ndarray
    cuts: np.ndarray = None  # keys at even steps of the order, from the sample

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        # The shifted range takes half of the grid, so points outside the sample's range rarely meet its edge.
        at = (vectors @ self.directions - self.low) / self.span / 2 + self.shift
        return hilbert_keys(np.clip(at * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64), _BITS)

    def windows(self, keys: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest key of each window that reaches ``width`` of all rows to either side."""
        steps = len(self.cuts) - 1
        place, reach = np.searchsorted(self.cuts, keys) / steps, width + 1 / steps
        # A window that would leave the curve at one end reaches further at the other.
        low, high = place - reach - np.maximum(0, place + reach - 1), place + reach + np.maximum(0, reach - place)
        whole = np.iinfo(np.int64)
        return (np.where(low <= 0, whole.min, self.cuts[np.clip(np.floor(low * steps), 0, steps).astype(int)]),
                np.where(high >= 1, whole.max, self.cuts[np.clip(np.ceil(high * steps), 0, steps).astype(int)]))


def plan_curves(sample: np.ndarray, curves: int, k: int, recall: float) -> tuple[list[Curve], float]:
    """Curves fitted to a sample, and the narrowest window that finds ``recall`` of its true neighbours."""
    random, out = np.random.default_rng(7), []
    for _ in range(curves):
        axes = np.linalg.qr(random.normal(size=(sample.shape[1], min(_AXES, sample.shape[1]))))[0]
        flat = sample @ axes
        low, span = flat.min(0), np.maximum(np.ptp(flat, axis=0), 1e-12)
        curve = Curve(axes, low, span, random.uniform(0.05, 0.45, len(low)))
        curve.cuts = np.quantile(curve.keys(sample), np.linspace(0, 1, 1025), method="nearest")
        out.append(curve)
    queries = np.unique(np.linspace(0, len(sample) - 1, 300).astype(int))
    scores = sample[queries] @ sample.T
    scores[np.arange(len(queries)), queries] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    keys = [c.keys(sample) for c in out]
    for width in np.arange(0.01, 0.5, 0.01):
        found = np.zeros(near.shape, bool)
        for curve, key in zip(out, keys):
            low, high = curve.windows(key[queries], width)
            found |= (key[near] >= low[:, None]) & (key[near] <= high[:, None])
        if not found.size or found.mean() >= recall:
            return out, float(width)
    return out, 1.0


class BestRows:
    """Keeps the ``k`` best rows of each query over several blocks of rows."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.bar = np.full(len(queries), -np.inf)
        self.kept = (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))

    def add(self, active: np.ndarray, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Compare the ``active`` queries with a block of rows, where ``allowed`` (query, row)."""
        queries = self.queries[active]
        rough = np.where(allowed, queries @ vectors.T, -np.inf)
        bar = self.bar[active]
        if rough.shape[1] > self.k:
            bar = np.maximum(bar, np.partition(rough, -self.k, axis=1)[:, -self.k])
        # The product may round equal vectors differently, so near ties stay in and are summed again one by one.
        q, row = np.nonzero(allowed & (rough >= (bar - 1e-9 * (1 + np.abs(np.nan_to_num(bar, neginf=0.0))))[:, None]))
        score = np.einsum("ij,ij->i", queries[q], vectors[row])
        q, found, score = (np.concatenate(x) for x in zip(self.kept, (active[q], ids[row], score)))
        order = np.lexsort((found, -score, q))
        q, found, score = q[order], found[order], score[order]
        starts = np.searchsorted(q, q)
        first = np.arange(len(q)) - starts < self.k
        self.kept = q[first], found[first], score[first]
        full = np.arange(len(q)) - starts == self.k - 1
        self.bar[q[full]] = score[full]


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column).astype(float)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 4, recall: float = 0.97, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, itself left out.

    Both tables have ``vec_id`` and ``embedding``.  Vectors that are null, zero,
    of another length than most, or hold null or non-finite numbers take no part.
    At most ``sample_rows`` rows fit the curves and the window width, which aims
    at ``recall`` on the sample; every row is indexed and searched.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller ``vec_id``.  Queries without candidates have no rows; repeated ids count once.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vectors, queries = _usable(vectors), _usable(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    schema = "query_id long, vec_id long, score double"
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = int(sample["embedding"].map(len).mode()[0])
    vectors, queries = (t.filter(F.size("embedding") == length) for t in (vectors, queries))
    plan, width = plan_curves(_vectors(sample["embedding"][sample["embedding"].map(len) == length]), curves, k, recall)

    @F.pandas_udf("array<long>")
    def places(column: pd.Series) -> pd.Series:
        rows = _vectors(column) if len(column) else np.zeros((0, length))
        return pd.Series(list(np.stack([c.keys(rows) for c in plan], axis=1)))

    placed = vectors.select("vec_id", "embedding", places("embedding").alias("places")).checkpoint()
    ordered = placed.select("vec_id", "embedding", F.posexplode("places").alias("curve", "place"))
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["curve", "place", "vec_id"]
    ordered = ordered.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    pieces, found = queries.count() // _QUERIES + 1, None
    for i in range(pieces):
        asked = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(pieces)) == i).toPandas()
        if asked.empty:
            continue
        points = _vectors(asked["embedding"])
        windows = [c.windows(c.keys(points), width) for c in plan]
        shared = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), points, windows))
        part = ordered.mapInPandas(_search(shared, k), schema)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector; of rows that repeat an id, the one with the smallest vector stays."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .filter(~bad & F.exists("embedding", lambda x: x != 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _search(shared, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, points, windows = shared.value
        best = BestRows(points, k)
        for batch in batches:
            for curve, rows in batch.groupby("curve"):
                low, high = windows[curve]
                for start in range(0, len(rows), _ROWS):
                    block = rows.iloc[start : start + _ROWS]
                    place, ids, vectors = block["place"].to_numpy(), block["vec_id"].to_numpy(), _vectors(block["embedding"])
                    touched = np.flatnonzero((low <= place[-1]) & (high >= place[0]))
                    for at in range(0, len(touched), 512):
                        active = touched[at : at + 512]
                        allowed = (place >= low[active, None]) & (place <= high[active, None]) & (ids != names[active, None])
                        best.add(active, vectors, ids, allowed)
        q, ids, score = best.kept
        # Another curve may have brought the same row.
        yield pd.DataFrame({"query_id": names[q], "vec_id": ids, "score": score}).drop_duplicates()

    return search
