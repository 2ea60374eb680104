"""Column-level operators: renaming, projection by presence, attribute filters, ordered heads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snake_name(name: str) -> str:
    """Trim, lower-case, and turn space, '-' and '/' into '_' (nothing else changes)."""
    out = name.strip().lower()
    for ch in (" ", "-", "/"):
        out = out.replace(ch, "_")
    return out


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`snake_name`; fails when two names collide."""
    new = [snake_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both rename to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def keep_present_columns(df: DataFrame, keep: list[str], geometry: str = "geometry") -> DataFrame:
    """The listed columns that exist (exact, case-sensitive), in list order, then geometry."""
    present = set(df.columns)
    cols = [c for c in keep if c in present and c != geometry]
    return df.select(*[F.col(f"`{c}`") for c in cols], F.col(f"`{geometry}`"))


def exclude_and_alias(df: DataFrame, column: str = "geometry", alias: str = "geom") -> DataFrame:
    """Every column but ``column`` in order, then ``column`` appended as ``alias``."""
    rest = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*rest, F.col(f"`{column}`").alias(alias))


def filter_attribute(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def latest_by(df: DataFrame, key: list[str], order: list[str], smallest: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest (or smallest) ``order`` tuple.

    An aggregation (``max_by`` / ``min_by`` over a struct), so partial
    aggregation shrinks every group map-side and a hot key never sorts in one task.
    """
    rest = [c for c in df.columns if c not in key]
    pick = F.min_by if smallest else F.max_by
    row = pick(F.struct(*[F.col(f"`{c}`") for c in rest]), F.struct(*[F.col(f"`{c}`") for c in order]))
    return df.groupBy(*key).agg(row.alias("_row")).select(*key, *[F.col(f"_row.`{c}`").alias(c) for c in rest])


def ranked(df: DataFrame, order: list, group: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` (within ``group``) without a single-task window.

    The rows are range-partitioned by (group, order) and materialized; each
    task numbers its own rows per group, and the counts of earlier partitions
    (one small row per partition and group) give the offsets.
    """
    group = group or []
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    s = df.orderBy(*keys).withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    local = s.withColumn("_i", F.row_number().over(Window.partitionBy("_p", *group).orderBy(*order)))
    counts = s.groupBy("_p", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    join_on = [local["_p"] == offsets["_p"]] + [local[g].eqNullSafe(offsets[g]) for g in group]
    out = local.join(offsets, join_on, "inner")
    return out.select(*[local[c] for c in df.columns], (F.col("_off") + F.col("_i")).cast("int").alias(name))


def head_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    Uses a global top-k (``TakeOrderedAndProject``-style limit after sort), so
    only n rows per partition travel to the final task.
    """
    ranked = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return ranked.withColumn("rank", F.row_number().over(w))


def country_subset(df: DataFrame, *, country_name: str | None, country_code: str | None,
                   name_column: str = "admin", code_column: str = "adm0_a3",
                   fallback_rows: int = 25, order: tuple[str, ...] = ("source_file", "feature_index"),
                   limit: int | None = None) -> DataFrame:
    """One-country subset chosen by column presence.

    Filters on ``name_column`` if it exists, else on ``code_column``, else takes
    the first ``fallback_rows`` rows in ``order``.  The choice depends only on
    the schema, so a filter that matches nothing yields an empty result.
    ``limit`` caps the sample (first rows in ``order``) when set.
    """
    cols = set(df.columns)
    if name_column in cols:
        out = df.where(F.col(name_column) == F.lit(country_name))
    elif code_column in cols:
        out = df.where(F.col(code_column) == F.lit(country_code))
    else:
        return df.orderBy(*order).limit(fallback_rows)
    if limit is not None:
        out = out.orderBy(*order).limit(limit)
    return out
