"""Whitening against a direct eigendecomposition of the covariance."""

import math

import numpy as np
import pytest

from trialframe.llm.spectrum import Spectrum, rank_one_update
from trialframe.llm.whitening import fixed_point, whitened


def matrices():
    rng = np.random.default_rng(7)
    yield "spread", rng.integers(-500, 500, (400, 12)) * np.arange(1, 13) + 100_000
    yield "repeated", np.repeat(rng.integers(-9, 9, (5, 12)), 30, axis=0)
    yield "equal variances", np.concatenate([np.eye(8, dtype=int), -np.eye(8, dtype=int)]) * 50 + 7
    yield "few", rng.integers(0, 1000, (3, 10))
    yield "constant column", np.column_stack([rng.integers(0, 99, (200, 5)), np.full(200, 10**9)])


@pytest.mark.parametrize(("name", "rows"), list(matrices()), ids=lambda x: x if isinstance(x, str) else "")
def test_spectrum_of_parts_matches_the_scatter(name, rows):
    parts = [Spectrum.empty(rows.shape[1]) for _ in range(4)]
    for i, block in enumerate(np.array_split(rows, 9)):
        parts[i % 4].add(block)
    total = Spectrum.empty(rows.shape[1])
    for part in parts:
        total.merge(part)
    away = rows - rows.mean(axis=0)
    scatter = away.T @ away
    assert total.count == len(rows) and (total.sums == rows.sum(axis=0)).all()
    assert np.allclose(total.vectors * total.values @ total.vectors.T, scatter, atol=1e-12 * np.trace(scatter) + 1e-9)
    assert np.allclose(total.vectors.T @ total.vectors, np.eye(len(total.values)), atol=1e-12)


def test_rank_one_updates_one_by_one():
    rng = np.random.default_rng(1)
    values, vectors, matrix = np.zeros(0), np.zeros((9, 0)), np.zeros((9, 9))
    vector = rng.normal(size=9)
    for i in range(300):
        vector = vector if i % 3 == 0 else rng.normal(size=9) * 10.0 ** rng.integers(-9, 3)
        weight = 10.0 ** rng.integers(-3, 3)
        values, vectors = rank_one_update(values, vectors, weight, vector)
        matrix += weight * np.outer(vector, vector)
        assert np.allclose(vectors * values @ vectors.T, matrix, rtol=0, atol=1e-13 * (i + 1) * np.trace(matrix))
    assert np.allclose(np.sort(values), np.linalg.eigvalsh(matrix), rtol=0, atol=1e-11 * np.trace(matrix))


def expected(rows, components=8):
    exact = rows.astype(object)
    count, sums = len(rows), exact.sum(axis=0)
    away = (count * exact - sums).astype(float) / count
    covariance = away.T @ away / count
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    deviations = ((count * exact - sums) ** 2).sum(axis=1)
    return deviations, away @ directions[:, order] / np.sqrt(variances[order]), variances[order] / np.trace(covariance)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(700, 20)) * 0.8 ** np.arange(20) * 300).astype(int) + 100_000
    table = spark.createDataFrame([(i, row) for i, row in enumerate(rows.tolist())], "vec_id bigint, vector array<bigint>").repartition(40)
    found = whitened(table).toPandas().sort_values(["vec_id", "component"])
    deviations, coordinates, explained = expected(rows)
    assert len(found) == 700 * 8 and (found["n"] == 700).all()
    assert [int(d) for d in found["deviation"][found["component"] == 1]] == deviations.tolist()
    measured = found["whitened"].to_numpy().reshape(700, 8)
    signs = np.sign((measured * coordinates).sum(axis=0))
    assert np.allclose(measured * signs, coordinates, atol=1e-9)
    assert np.allclose(found["explained"][:8], explained, rtol=1e-10)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-10


def test_deviation_beyond_64_bits_is_exact(spark):
    rows = np.array([[10**15, 5], [0, 3], [-(10**15), 1], [7, 7]])
    found = whitened(spark.createDataFrame([(i, row) for i, row in enumerate(rows.tolist())], "vec_id bigint, vector array<bigint>"))
    assert {r.vec_id: int(r.deviation) for r in found.collect()} == dict(enumerate(expected(rows)[0]))


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, None), (3, [nan, 0.0]), (4, [inf, 0.0]), (5, [None, 0.0]), (6, []), (7, [1.0]), (None, [0.5, 3.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, vector array<float>, n int")
    found = whitened(table.withColumn("vector", fixed_point(table["vector"]))).collect()
    assert sorted((str(r.vec_id), r.component, r.n) for r in found) == sorted((i, c, 3) for i in ("1", "1", "None") for c in (1, 2))
    assert all((r.whitened is None) == (r.component == 2) for r in found)  # only one direction has variance
    assert found[0].identity_error < 1e-12


def test_tables_without_variance(spark):
    one = spark.createDataFrame([(1, [3, 4])], "vec_id bigint, vector array<bigint>")
    assert [(r.component, r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in whitened(one).collect()] == [(1, None, None, None, 0), (2, None, None, None, 0)]
    assert whitened(one.limit(0)).collect() == []
