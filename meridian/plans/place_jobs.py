"""Jobs that make places easier to use: populations without gaps, a search index, urban areas."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.wkb import geometry_to_wkb
from ..operators.clusters import group_places
from ..operators.columns import latest_by
from ..operators.population import fill_population
from ..operators.search_index import best_by_prefix
from ..session import work_path
from ..sources.lookup_files import write_lookup
from . import layers

log = logging.getLogger(__name__)


def distinct_places(places: DataFrame, *columns: str) -> DataFrame:
    """One row for each ``ne_id`` of standardized places, the last delivered one, with ``columns``, ``lon`` and ``lat``."""
    slim = places.select("ne_id", *columns, F.col("_x").alias("lon"), F.col("_y").alias("lat"), "source_file", "feature_index")
    return latest_by(slim, ["ne_id"], ["source_file", "feature_index"]).select("ne_id", *columns, "lon", "lat")


def fill_missing_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every standardized place with a population, estimated where the source has none, so that totals leave no place out."""
    return fill_population(layers.places(spark, data_dir)).select("ne_id", "source_file", "feature_index", "population", "estimated")


def place_search_index(spark: SparkSession, data_dir: str, k: int = 10, path: str | None = None) -> DataFrame:
    """Write the files behind the map's search box and return their rows: the ``k`` largest places for all that a visitor may type."""
    target = path or work_path(spark, "search")
    best = best_by_prefix(distinct_places(layers.places(spark, data_dir), "name", "pop_max"), k).checkpoint()
    log.info("wrote %d files to %s", write_lookup(best, target, "prefix", "rank"), target)
    return best


def urban_areas(spark: SparkSession, data_dir: str, reach: float = 10_000.0, least: int = 3) -> DataFrame:
    """Places within 10 km of each other, directly or through others, as urban areas with outline and population, so that maps can show whole cities."""
    places = distinct_places(layers.places(spark, data_dir).filter("_y between -90 and 90"), "name", "pop_max")
    return group_places(places, reach, least).withColumn("geometry", geometry_to_wkb(F.col("geometry")))
