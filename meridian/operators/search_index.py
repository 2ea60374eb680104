"""The largest places for every beginning of a name."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir

_PLACES = 100_000  # in one task, about; each has a row for every beginning of its name


def search_form(name: str | None) -> str | None:
    """A name as visitors type it: lower case, without accents, single blanks, none at the ends."""
    if name is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    return " ".join(plain.split())


@F.pandas_udf(T.StringType())
def _search_forms(names: pd.Series) -> pd.Series:
    return names.map(search_form)


def by_form(places: DataFrame) -> DataFrame:
    """``places`` with their search form ``_form``, which isn't empty, in its order and in parts of about ``_PLACES`` rows."""
    shared_dir(places.sparkSession)
    named = places.withColumn("_form", _search_forms.asNondeterministic()("name")).filter("_form != ''").checkpoint()
    return named.repartitionByRange(max(1, math.ceil(named.count() / _PLACES)), "_form", "ne_id")


def best_by_prefix(places: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` places with the highest ``pop_max`` for every beginning of a search form that doesn't end in a blank.

    ``places`` has one row for each ``ne_id``, with ``name``, ``pop_max``, ``lon``
    and ``lat``.  A missing population counts as 0 and ties go to the smaller
    ``ne_id``; names that are null or blank are left out.  Each task keeps only
    its own ``k`` best of a prefix before rows are shuffled, so short prefixes,
    which many places share, stay small.  Tasks hold neighbours in the alphabet,
    so they settle most long prefixes on their own.
    """
    beginnings = F.transform(F.sequence(F.lit(1), F.length("_form")), lambda n: F.substring(F.col("_form"), F.lit(1), n))
    each = by_form(places).withColumn("prefix", F.explode(F.filter(beginnings, lambda p: ~p.endswith(" "))))
    order = Window.partitionBy("prefix").orderBy(F.coalesce("pop_max", F.lit(0)).desc(), "ne_id")
    return each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "prefix", "rank", "ne_id", "name", "pop_max", "lon", "lat")
