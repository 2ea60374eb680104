"""Near duplicates, benchmark passages and token blocks against brute force and exact round trips, on made-up texts."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import decontaminate, simhash, token_store
from meridian.llm.components import connected_components
from meridian.llm.queries import tokenizer_file


def _groups(marks: dict[int, int], distance: int) -> dict[int, int]:
    group = {k: k for k in marks}
    for a, b in combinations(sorted(marks), 2):
        if (marks[a] ^ marks[b]).bit_count() <= distance and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("chunk", [4096, 5])
def test_links_connect_what_brute_force_connects(spark, chunk):
    random, marks = np.random.default_rng(2), {}
    for i in range(300):
        base = marks[int(random.integers(i))] if i and i % 3 else int(random.integers(1 << 62))
        for bit in random.integers(0, 64, random.integers(0, 6)):
            base ^= 1 << int(bit)
        marks[i] = base
    rows = [(i, m - (1 << 64) if m >> 63 else m) for i, m in marks.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, mark long"), 4, chunk)
    found = dict(map(tuple, connected_components(links).collect()))
    assert {i: found.get(i, i) for i in marks} == _groups(marks, 4)


def test_odd_documents_are_grouped(spark):
    rows = [(3, "a b c d e"), (1, "A B  c\nd e"), (7, None), (5, ""), (9, " \t"), (None, "a b c d e"), (4, "one"), (4, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, None), (1, 1), (3, 1), (4, 4), (4, 4), (5, 5), (7, 5), (9, 5)]
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [1, 4, 5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_texts_decide_which_documents_stay(spark):
    """Ids may repeat or be missing; every different text stays once."""
    rows = [(1, "a b c d e"), (1, "quite another text here"), (1, "a b c d e"), (None, "a b c d e"), (None, "only without id"), (None, "only without id"),
            (2, "quite another text here")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d e"), (1, "quite another text here"), (None, "only without id")]


def test_passages_survive_two_replaced_words():
    passage = [f"word{i}" for i in range(decontaminate.PASSAGE)]
    index = decontaminate.BenchmarkIndex([(1, " ".join(passage))])
    for places in combinations(range(len(passage)), 2):
        changed = ["other" if i in places else w for i, w in enumerate(passage)]
        assert index.search([None, "before, " + " ".join(changed).upper() + " after"]) == [(1, 0, 1, len(passage) - 2)]
    assert index.search([" ".join(passage[:7] + ["x"] * 3 + passage[7:]), "", None]) == []


@pytest.mark.parametrize("size, replaced", [(4, None), (5, 0), (6, 0), (7, 1), (8, 1), (9, 1), (10, 1), (12, 1)])
def test_short_items(size, replaced):
    """An exact copy is found from five words on, one with any single word replaced from seven."""
    item = [f"word{i}" for i in range(size)]
    index = decontaminate.BenchmarkIndex([(1, " ".join(item)), (2, " ".join(f"long{i}" for i in range(20)))])
    assert bool(index.search(["before " + " ".join(item) + " after"])) == (replaced is not None)
    for at in range(size):
        changed = " ".join("other" if i == at else w for i, w in enumerate(item))
        assert bool(index.search([f"before {changed} after"])) == bool(replaced), at


def test_leaking_documents_are_listed_and_dropped(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "start " + item), (2, "clean words"), (3, None), (1, "start " + item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, item), (9, None), (10, "short")], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()] == [(1, 8, 1, 30, 30)] * 2
    assert sorted(r.doc_id for r in decontaminate.without_benchmark(docs, benchmark).collect()) == [2, 3]
    assert decontaminate.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_boundaries_round_trip():
    random = np.random.default_rng(4)
    for sizes in ([1], [1] * 500, random.integers(1, 5000, 700), [1, 10**7, 1]):
        ends = np.cumsum(sizes)
        ids = random.integers(0, 60_000, min(int(ends[-1]), 50)).astype("<u2")
        read, boundaries = token_store.read_block(token_store.write_block(ids, ends))
        assert (read == ids).all() and (boundaries.all() == ends).all()
        assert [boundaries.end(i) for i in range(len(ends))] == ends.tolist()


def test_stored_ids_equal_the_tokenizer(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = {5: "Plain words, and\n\nlines.", 2: " two  blanks \n and\ttabs ", 9: None, 1: "", 7: "café <|endoftext|> x  y", 3: "a\n b", 4: " a"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = token_store.tokenize(docs, tokenizer_file(), str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, (doc, text) in zip(found, sorted(texts.items()), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(ids))
        start += len(ids)
