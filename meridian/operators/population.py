"""Population estimates for places that lack one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

_RANKS = 20  # display ranks above this count as this one, so that the model stays a few rows


def known(population: Column) -> Column:
    """Whether a population is given: null and negative numbers such as -99 mark missing ones, 0 is a value."""
    return population.isNotNull() & (population >= 0)


def fill_population(places: DataFrame, prior: float = 10.0) -> DataFrame:
    """Add ``population`` and ``estimated`` to places with ``ne_id``, ``pop_max``, ``pop_min`` and ``scalerank``.

    A known ``pop_max`` stays.  Otherwise a known ``pop_min`` above 0 is scaled
    by the usual ratio of the two.  Without one, places get the typical size of
    their display rank: the mean logarithm of its known places, drawn towards a
    straight line over all ranks as if ``prior`` places lay on it, which also
    covers ranks without known places.  One factor then makes the estimates of
    all known places add up to their true total, as logarithms alone would
    underrate large places.  Estimates are at least 1; repeated rows count once.
    """
    shared_dir(places.sparkSession)
    rank = F.least(F.greatest(F.col("scalerank"), F.lit(0)), F.lit(_RANKS))
    learned = (places.filter(F.col("pop_max") > 0).select("ne_id", rank.alias("_rank"), "pop_max", "pop_min").distinct()
               .withColumn("size", F.ln("pop_max")))
    both = F.col("pop_min") > 0
    ranks = learned.groupBy("_rank").agg(
        F.count("*").alias("n"), F.sum("size").alias("sizes"), F.sum("pop_max").alias("people"),
        F.sum(F.when(both, F.col("pop_max"))).alias("most"), F.sum(F.when(both, F.col("pop_min"))).alias("least")).checkpoint()
    # Least squares over places from sums over ranks.
    ranked = lambda value: F.sum(F.when(F.col("_rank").isNotNull(), value))
    n, x, y = F.col("n"), F.col("_rank"), F.col("sizes")
    line = ranks.agg(
        (F.sum(y) / F.sum(n)).alias("mean"), ranked(n).alias("rn"), ranked(n * x).alias("rx"), ranked(n * x * x).alias("rxx"),
        ranked(y).alias("ry"), ranked(x * y).alias("rxy"), (F.sum("most") / F.sum("least")).alias("ratio"))
    spread = F.col("rn") * F.col("rxx") - F.col("rx") * F.col("rx")
    slope = F.when(spread > 0, (F.col("rn") * F.col("rxy") - F.col("rx") * F.col("ry")) / spread).otherwise(0.0)
    line = line.withColumn("slope", slope).withColumn("start", (F.col("ry") - F.col("slope") * F.col("rx")) / F.col("rn"))

    every = places.sparkSession.range(1).select(F.explode(F.array(F.lit(None).cast("int"), *map(F.lit, range(_RANKS + 1)))).alias("_rank"))
    on_line = F.coalesce(F.col("start") + F.col("slope") * F.col("_rank"), F.col("mean"))
    typical = (every.alias("e").join(ranks.alias("r"), F.expr("e._rank <=> r._rank"), "left").select("e._rank", "n", "sizes", "people")
               .join(F.broadcast(line), F.lit(True), "left")
               .withColumn("typical", F.exp((F.coalesce("sizes", F.lit(0.0)) + prior * on_line) / (F.coalesce("n", F.lit(0)) + prior))))
    factor = typical.agg((F.sum("people") / F.sum(F.col("n") * F.col("typical"))).alias("factor"))
    model = typical.join(F.broadcast(factor), F.lit(True), "left").select(
        F.col("_rank").alias("_of"), (F.col("typical") * F.col("factor")).alias("_typical"), F.col("ratio").alias("_ratio"))

    guess = F.coalesce(F.when(both, F.col("pop_min") * F.col("_ratio")), F.col("_typical"), F.lit(1.0))
    is_known = known(F.col("pop_max"))
    return (places.withColumn("_rank", rank).join(F.broadcast(model), F.col("_rank").eqNullSafe(F.col("_of")), "left")
            .withColumns({"population": F.when(is_known, F.col("pop_max")).otherwise(F.greatest(F.round(guess), F.lit(1.0)).cast("long")),
                          "estimated": ~is_known})
            .drop("_rank", "_of", "_typical", "_ratio"))
