"""Data-quality aggregates: geometry flags, null counts, duplicate keys, side-by-side reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGION_KEY_CANDIDATES = [["adm1_code"], ["iso_3166_2"], ["gn_id"], ["adm0_a3", "name"], ["admin", "name"]]
PLACE_KEY_CANDIDATES = [["ne_id"], ["adm0_a3", "name"]]
REGION_NULL_FIELDS = ["admin", "adm0_a3", "name", "name_en", "iso_3166_2", "adm1_code", "gn_id", "type", "region", "geonunit"]
PLACE_NULL_FIELDS = ["name", "adm0name", "adm0_a3", "sov_a3", "pop_max"]


def attach_row(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``left`` (broadcast equi-join)."""
    return left.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def pick_key(columns: list[str], candidates: list[list[str]]) -> list[str] | None:
    """The first candidate key whose columns all exist (exact, case-sensitive)."""
    present = set(columns)
    for cand in candidates:
        if all(c in present for c in cand):
            return cand
    return None


def key_label(key: list[str] | None) -> str:
    return " / ".join(key) if key else "None found"


def duplicate_key_rows(df: DataFrame, key: list[str] | None) -> Column | None:
    """Rows whose key value occurs in two or more rows, all members counted (NULL = NULL).

    Returns a one-row DataFrame with column ``duplicate_rows`` (NULL without a key).
    """
    if not key:
        return df.sparkSession.createDataFrame([(None,)], "duplicate_rows bigint")
    groups = df.groupBy(*key).count()
    return groups.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def null_count(df: DataFrame, field: str) -> Column:
    """NULL count of a column; NaN also counts for floating columns."""
    c = F.col(f"`{field}`")
    dtype = df.schema[field].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.count_if(c.isNull() | F.isnan(c))
    return F.count_if(c.isNull())


def null_profile(df: DataFrame, fields: list[str]) -> DataFrame:
    """One row per listed field present in ``df`` (list order): field, nulls."""
    present = [f for f in fields if f in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "field string, nulls bigint")
    wide = df.agg(*[null_count(df, f).alias(f"c{i}") for i, f in enumerate(present)])
    stack = "stack({n}, {pairs}) as (pos, field, nulls)".format(
        n=len(present), pairs=", ".join(f"{i}, '{f}', c{i}" for i, f in enumerate(present)))
    return wide.selectExpr(stack).orderBy("pos").select("field", F.col("nulls").cast("bigint"))


def crs_summary(df: DataFrame, crs: str = "crs") -> DataFrame:
    """One-row DataFrame: distinct non-NULL CRS labels sorted and joined by ',' (or 'None')."""
    labels = F.array_sort(F.collect_set(F.col(crs)))
    return df.agg(F.when(F.size(labels) == 0, F.lit("None")).otherwise(F.array_join(labels, ",")).alias("crs"))


def report_side(df: DataFrame, *, n_cols: int, crs: Column | None, null_geom: Column, empty_geom: Column,
                invalid_geom: Column, key: list[str] | None, null_fields: list[str], all_fields: list[str]) -> DataFrame:
    """Long-form (check, value) rows of one side of a QA report, values as text."""
    aggs = [
        F.count(F.lit(1)).cast("string").alias("rows"),
        F.lit(str(n_cols)).alias("cols"),
        (crs if crs is not None else F.lit("EPSG:4326")).alias("crs"),
        F.count_if(null_geom).cast("string").alias("null_geom"),
        F.count_if(empty_geom).cast("string").alias("empty_geom"),
        F.count_if(invalid_geom).cast("string").alias("invalid_geom"),
    ]
    for f in all_fields:
        if f in df.columns:
            aggs.append(null_count(df, f).cast("string").alias(f"nulls_{f}"))
        else:
            aggs.append(F.lit("n/a").alias(f"nulls_{f}"))
    wide = df.agg(*aggs)
    dup = duplicate_key_rows(df, key)
    wide = attach_row(wide, dup.select(F.col("duplicate_rows").cast("string").alias("duplicate_rows_on_key")))
    wide = wide.withColumn("unique_key_used", F.lit(key_label(key)))
    checks = ["rows", "cols", "crs", "null_geom", "empty_geom", "invalid_geom", "unique_key_used"]
    if key:
        checks.append("duplicate_rows_on_key")
    checks += [f"nulls_{f}" for f in all_fields]
    stack = "stack({n}, {pairs}) as (seq, check, value)".format(
        n=len(checks), pairs=", ".join(f"{i + 1}, '{c}', `{c}`" for i, c in enumerate(checks)))
    return wide.selectExpr(stack)


def side_by_side(raw: DataFrame, std: DataFrame) -> DataFrame:
    """Join two long-form sides on the check name, keeping the listed order."""
    r = raw.select("seq", "check", F.col("value").alias("raw"))
    s = std.select(F.col("check"), F.col("value").alias("standardized"))
    return r.join(s, "check", "left").select(F.col("seq").cast("int"), "check", "raw", "standardized").orderBy("seq")
