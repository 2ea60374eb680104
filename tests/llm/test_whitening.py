"""Whitened vectors against numpy's eigenvalues, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.llm import whitening
from meridian.llm.queries import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 1), (7, 7), (12, 5), (33, 33)])
def test_components_are_eigenvectors(size, rank):
    half = np.random.default_rng(size).normal(size=(size, rank)) * np.geomspace(1, 1e-4, rank)
    matrix = half @ half.T
    vectors, values = whitening.principal_components(matrix, size)
    assert len(values) == rank and np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(rank), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * values[0])


def test_products_of_large_numbers_are_exact():
    a = np.array([[2**40 + 1, 3], [5, -(2**52)], [7, 1]])
    assert (whitening.exact_product(a, a) == a.astype(object).T @ a.astype(object)).all()
    b = np.random.default_rng(1).integers(-(2**24), 2**24, (1000, 3))
    assert (whitening.exact_product(b, b) == b.astype(object).T @ b.astype(object)).all()


def test_job_whitens_every_usable_vector(spark, tmp_path):
    random = np.random.default_rng(4)
    points = (random.normal(size=(400, 6)) @ random.normal(size=(6, 40)) + random.normal(size=(400, 40)) * 0.1 + 3).astype("float32")
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1.0], [1e30] * 40]
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(points)] + [(900 + i, v, None) for i, v in enumerate(odd)]
    rows += [(None, points[0].tolist(), None), (3, points[3].tolist(), None)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whiten_embeddings(spark, str(tmp_path)).toPandas()

    x = np.floor(64 * np.vstack([points, points[:1], points[3:4]]).astype(float)).astype(int) + 1_000_000
    n, away = len(x), len(x) * x - x.sum(0)
    values, vectors = np.linalg.eigh((away / n).T @ (away / n) / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    expected = away / n @ vectors / np.sqrt(values)
    assert len(found) == 402 * 32 and set(found["n"]) == {402} and 0 < found["identity_error"].max() < 1e-10
    for row in (0, 7, 399):
        own = found[found["vec_id"] == row].sort_values("component")
        assert set(own["deviation"]) == {int((away[row] ** 2).sum())}
        assert np.allclose(own["explained"], values / ((away / n) ** 2).mean(0).sum(), rtol=1e-10)
        assert np.allclose(np.abs(own["whitened"]), np.abs(expected[row]), atol=1e-8)


def test_few_or_equal_or_huge_vectors(spark):
    make = lambda *vectors: spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    assert whitening.whiten(make([1.0]).limit(0)).count() == whitening.whiten(make(None, [])).count() == 0
    alone = whitening.whiten(make([1.0, 2.0])).first()
    assert (alone.n, alone.deviation, alone.whitened, alone.explained) == (1, 0, [], [])
    assert [r.whitened for r in whitening.whiten(make([1.0], [3.0])).orderBy("vec_id").collect()] in ([[-1.0], [1.0]], [[1.0], [-1.0]])
    huge = whitening.whiten(make([2.0**40, 0.0], [0.0, 0.0], [0.0, 1.0])).orderBy("vec_id").collect()
    assert [r.deviation for r in huge] == [None] * 3 and abs(huge[0].whitened[0]) == pytest.approx(2**0.5)
