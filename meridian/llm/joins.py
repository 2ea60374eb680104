"""Joins of a large table with one that is usually, but not surely, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def small_side(table: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """``table``, computed once, and marked for broadcast if its rows take at most ``limit`` bytes as text.

    A larger one is left to Spark's shuffled joins, which split skewed keys.
    """
    shared_dir(table.sparkSession)
    table = table.checkpoint()
    size = table.agg(F.sum(F.length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0
    return F.broadcast(table) if size <= limit else table
