"""Mixing sources to target token counts by entropy balancing.

Each document gets a repetition rate as close to 1 as the targets allow, in
relative entropy weighted by its tokens.  The solution tilts rates
exponentially: ``exp(sum of the multipliers of the document's groups)``, cut at
the largest allowed rate.  Newton steps on the convex dual find the
multipliers; each step sums tokens over the whole table in Spark.  Rates become
whole copies by a hash of the document, steered so that the rounding errors of
a source cancel out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

_BINS = 1024


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than blank, tab, newline, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(sizes: dict, weights: dict, limit: float) -> dict:
    """Split the total of ``sizes`` by ``weights``, no group above ``limit`` times its size; the excess is shared again by weight."""
    targets, free, rest = {}, dict(weights), float(sum(sizes.values()))
    while free:
        unit = rest / sum(free.values())
        full = [g for g in free if unit * free[g] > limit * sizes[g]]
        if not full:
            return targets | {g: unit * w for g, w in free.items()}
        for g in full:
            targets[g] = limit * sizes[g]
            rest -= targets[g]
            del free[g]
    return targets


def balance(sizes: DataFrame, targets: dict[str, dict], limit: float, tolerance: float = 1e-9, steps: int = 100) -> dict[str, dict]:
    """Multipliers of each grouping column's values so that the tilted tokens meet all targets.

    ``sizes`` has a column ``size`` and the columns named in ``targets``, which
    map each value to its tokens.  Only sums by group are collected.
    Columns are balanced in turn, which converges when their targets agree.  A
    group that even the highest rate leaves below its target is held there.
    """
    shared_dir(sizes.sparkSession)
    cells = sizes.groupBy(*targets).agg(F.sum("size").alias("size")).filter("size > 0").checkpoint()
    tilt = {column: dict.fromkeys(of, 0.0) for column, of in targets.items()}
    top = float(np.log(limit))
    for _ in range(steps):
        worst = 0.0
        for column, wanted in targets.items():
            rate = F.least(F.exp(_tilted(tilt)), F.lit(limit))
            moving = F.when(_tilted(tilt) < top, F.col("size") * rate).otherwise(0.0)
            sums = cells.groupBy(column).agg(F.sum(F.col("size") * rate), F.sum(moving)).collect()
            for group, total, slope in sums:
                off = wanted[group] - total
                if abs(off) <= tolerance * max(1.0, wanted[group]) or (off > 0 and slope == 0):
                    continue
                worst = max(worst, abs(off) / max(1.0, wanted[group]))
                step = off / slope if slope else -1.0
                tilt[column][group] += float(np.clip(step, -1.0, 1.0))
                if len(targets) == 1:
                    tilt[column][group] = min(tilt[column][group], top)
        if worst <= tolerance:
            break
    return tilt


def _tilted(tilt: dict[str, dict]) -> Column:
    """Sum of a row's multipliers; the values of each column are looked up in a literal map."""
    total = F.lit(0.0)
    for column, of in tilt.items():
        known = [x for group, value in of.items() if group is not None for x in (F.lit(group), F.lit(value))]
        found = F.create_map(*known)[F.col(column)] if known else F.lit(None).cast("double")
        total = total + F.coalesce(F.when(F.col(column).isNull(), F.lit(of.get(None, 0.0))).otherwise(found), F.lit(0.0))
    return total


def mix_sizes(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """Decide how often each document of a table with ``doc_id``, ``source`` and ``size`` (words) enters the mix.

    Sources, by code point and null last, take the ``weights`` in turn and share
    all words; no source aims above ``limit`` times its own words, and no
    document is taken more than ``limit`` times.  The choice depends on document
    ids and sizes only, so reruns agree and repeated rows are decided alike.

    Returns the columns of ``docs`` with ``source_size``, ``target`` (both of the
    source), ``copies`` and ``taken`` (words in the mix), replacing columns of
    these names.  Documents without words cost nothing and are kept once.
    """
    shared_dir(docs.sparkSession)
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.col("size")), F.lit(_BINS)).cast("int")
    marked = docs.withColumns({"_class": F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0), "_bin": place})
    cells = (marked.groupBy("source", F.col("_class").alias("klass"), F.col("_bin").alias("bin"))
             .agg(F.sum("size").alias("size")).checkpoint())
    sizes = {r[0]: r[1] for r in cells.groupBy("source").agg(F.sum("size")).collect()}
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = capped_shares(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, limit)
    tilt = balance(cells, {"source": targets}, limit)["source"]
    rates = {s: min(float(limit), float(np.exp(x))) for s, x in tilt.items()}

    def steer(bins: pd.DataFrame) -> pd.DataFrame:
        """How far one source hands out one more copy in each size class, large documents first.

        A class passes the words it is over or short on to the next smaller one.
        """
        source = bins["source"].iloc[0]
        source = None if pd.isna(source) else source
        whole, owed, rows = int(rates[source] + 1e-9), 0.0, []
        for klass, of in bins.sort_values(["klass", "bin"], ascending=[False, True]).groupby("klass", sort=False):
            owed += max(0.0, rates[source] - whole) * of["size"].sum()
            total = np.concatenate(([0], of["size"].cumsum()))
            taken = int(np.abs(total - owed).argmin()) if whole < limit else 0
            owed -= total[taken]
            rows.append((source, klass, whole, int(of["bin"].iloc[taken - 1]) if taken else -1, sizes[source], float(targets[source])))
        return pd.DataFrame(rows, columns=["_source", "_klass", "_whole", "_last", "source_size", "target"])

    plan = cells.groupBy("source").applyInPandas(
        steer, "_source string, _klass int, _whole int, _last int, source_size long, target double").checkpoint()
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("_whole") + (F.col("_bin") <= F.col("_last")).cast("int"))
    return (marked.drop("source_size", "target")
            .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_klass")))
            .withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_class", "_bin", "_source", "_klass", "_whole", "_last"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """:func:`mix_sizes` for documents whose ``size`` is the word count of their whole ``text`` (null: 0)."""
    return mix_sizes(docs.withColumn("size", word_count("text")), weights, limit)


def repeat_copies(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as :func:`mix` takes it, with its own columns only."""
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    return (mix(whole, weights, limit).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*"))
