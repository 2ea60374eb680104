"""Populations without gaps and the search index of places."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from meridian.operators import search_index
from meridian.operators.population import fill_population
from meridian.operators.search_index import best_by_prefix, search_form
from meridian.plans import layers, place_jobs
from meridian.sources.lookup_files import write_lookup

PLACE = "ne_id long, pop_max long, pop_min long, scalerank int"


def test_known_populations_stay(spark):
    rows = [(1, 0, None, 8), (2, 1000, 500, 7), (2, 1000, 500, 7), (3, 4000, 2000, 7), (4, -99, 3000, 7), (5, None, None, None), (6, None, 0, 3)]
    found = {r.ne_id: (r.population, r.estimated) for r in fill_population(spark.createDataFrame(rows, PLACE)).collect()}
    assert found[1] == (0, False) and found[2] == (1000, False) and found[4] == (6000, True)
    assert found[5][1] and found[6][1] and min(found[5][0], found[6][0]) > 0
    nothing = spark.createDataFrame([(1, None, None, 3), (2, -99, -99, None)], PLACE)
    assert {(r.population, r.estimated) for r in fill_population(nothing).collect()} == {(1, True)}
    assert fill_population(nothing.limit(0)).count() == 0


def test_hidden_populations_are_met(spark, sf01):
    """Each tenth of the places is hidden in turn."""
    places = layers.places(spark, sf01).select("ne_id", "pop_max", "pop_min", "scalerank").checkpoint()
    for fold in range(3):
        hidden = (F.pmod(F.xxhash64("ne_id"), F.lit(10)) == fold) & (F.col("pop_max") > 0)
        blank = lambda c: F.when(~F.coalesce(hidden, F.lit(False)), F.col(c)).alias(c)
        truth = places.filter(hidden).select("ne_id", F.col("pop_max").alias("truth")).distinct()
        filled = fill_population(places.select("ne_id", blank("pop_max"), blank("pop_min"), "scalerank")).select("ne_id", "population").distinct()
        both = filled.join(truth, "ne_id").toPandas()
        assert len(both) >= 2000 and (np.abs(np.log(both["population"] / both["truth"])) <= np.log(2)).mean() > 0.5
        assert 0.7 < both["population"].sum() / both["truth"].sum() < 1.4


def test_search_forms():
    assert search_form("  São\t\tPAULO ") == "sao paulo" and search_form("Ærøskøbing") == "ærøskøbing"
    assert search_form("́ ") == "" and search_form(None) is None


def test_every_beginning_finds_the_largest(spark, tmp_path):
    names = ["Sankt Pölten", "san  jose", "San José", "SAN", None, " ", "Ösaka", 'S"an, \\x', "東京", "s" * 40]
    rows = [(i, names[i % len(names)], [None, 5, 0, 5, 7][i % 7 % 5], float(i), 0.5) for i in range(60)]
    best = best_by_prefix(spark.createDataFrame(rows, "ne_id long, name string, pop_max long, lon double, lat double"), 3).checkpoint()
    expected = defaultdict(list)
    for i, name, people, *_ in rows:
        form = search_form(name) or ""
        for n in range(1, len(form) + 1):
            if form[n - 1] != " ":
                expected[form[:n]].append((-(people or 0), i))
    expected = {prefix: [i for _, i in sorted(found)[:3]] for prefix, found in expected.items()}
    found = defaultdict(list)
    for r in best.orderBy("prefix", "rank").collect():
        found[r.prefix].append(r.ne_id)
        assert r["rank"] == len(found[r.prefix]) and r.name == rows[r.ne_id][1] and r.lon == r.ne_id
    assert found == expected

    files = write_lookup(best, str(tmp_path), "prefix", "rank")
    assert json.loads((tmp_path / "index.json").read_text()) == {"files": files}
    for prefix, ids in expected.items():
        page = json.loads((tmp_path / f"{zlib.crc32(prefix.encode()) % files}.json").read_text())
        assert [place["ne_id"] for place in page[prefix]] == ids


def test_index_of_a_real_layer(spark, sf001, tmp_path):
    best = place_jobs.place_search_index(spark, sf001, path=str(tmp_path))
    places = layers.places(spark, sf001)
    one = places.filter("length(trim(name)) > 3").orderBy(F.desc_nulls_last("pop_max"), "ne_id").first()
    top = best.filter((F.col("prefix") == search_form(one.name)[:1]) & (F.col("rank") == 1)).first()
    assert top.pop_max == one.pop_max
    files = json.loads((tmp_path / "index.json").read_text())["files"]
    assert files > 1 and sum(len(json.loads((tmp_path / f"{n}.json").read_text())) for n in range(files)) == best.select("prefix").distinct().count()


def test_search_index_is_built_in_parts_of_bounded_size(spark, monkeypatch):
    """However many places there are, also of one name, no task gets them all."""
    monkeypatch.setattr(search_index, "_PLACES", 100)
    places = spark.range(0, 2000, 1, 1).selectExpr("id ne_id", "if(id % 2 = 0, 'Newtown', concat('Town ', id)) name", "id pop_max", "0D lon", "0D lat")
    sizes = [len(part) for part in search_index.by_form(places).rdd.glom().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 300
    best = {(r.prefix, r["rank"]): r.ne_id for r in best_by_prefix(places, 2).collect()}
    assert [best[x] for x in (("newtown", 1), ("newtown", 2), ("t", 1), ("town 7", 1))] == [1998, 1996, 1999, 799]
