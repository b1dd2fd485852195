"""Whitening and vector codes against plain recomputations on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from segmint.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, entries string, n string"


def _rows(vectors, start=0):
    return [(start + k, [float(x) for x in v], None if k % 7 == 0 else k % 3, "x", "y") for k, v in enumerate(vectors)]


def _odd():
    """Made-up rows that take no part."""
    return [(1000, None, 1, "x", "y"), (1001, [1.0, None] * 8, 1, "x", "y"), (1002, [float("nan")] * 16, 1, "x", "y"),
            (1003, [float("inf")] * 16, None, "x", "y"), (1004, [], 2, "x", "y")]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    # float32 values, as stored; two equal rows
    found = (rng.standard_normal((300, 16)) * np.linspace(0.2, 3, 16) + np.linspace(-40, 900, 16)).astype(np.float32)
    found[11] = found[5]
    return found


def test_scatter_is_exact():
    numbers = np.random.default_rng(1).integers(-10 ** 12, 10 ** 12, (130, 5))
    numbers[:, 2] = 7
    sums, products = whitening.scatter_of(numbers)
    plain = numbers.astype(object)
    assert (sums == plain.sum(axis=0)).all()
    assert (products == plain.T @ plain).all()


def test_whitening_matches_plain_computation(spark, vectors):
    found = whitening.whiten(spark.createDataFrame(_rows(vectors) + _odd(), SCHEMA), 6).toPandas()
    x = np.floor(vectors.astype(np.float64) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 6 * n and set(found.n) == {n}
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ directions[:, :6] / np.sqrt(values[:6])
    signs = np.sign((wide * expected).sum(axis=0))
    np.testing.assert_allclose(wide * signs, expected, atol=1e-8)
    first = found[found.component == 1].sort_values("vec_id")
    assert [int(d) for d in first.deviation] == [int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))) for row in x]
    explained = found.drop_duplicates("component").sort_values("component").explained
    np.testing.assert_allclose(explained, values[:6] / np.trace(covariance), rtol=1e-9)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    assert abs(np.cov(wide.T, bias=True) - np.eye(6)).max() < 1e-9


def test_whitening_without_variance(spark):
    equal = spark.createDataFrame(_rows(np.ones((4, 16))), SCHEMA)
    assert whitening.whiten(equal).count() == 0
    assert whitening.whiten(equal.limit(0)).count() == 0
    three = spark.createDataFrame(_rows(np.eye(16)[:3]), SCHEMA)
    assert whitening.whiten(three).select("component").distinct().count() == 2
    mixed = spark.createDataFrame([(1, [1.0], 1, "x", "y"), (2, [1.0, 2.0], 1, "x", "y")], SCHEMA)
    with pytest.raises(ValueError):
        whitening.whiten(mixed)


def _plain_codes(vectors, rounds=6, size=16):
    """Every round compares everything."""
    x = np.floor(vectors.astype(np.float64) * 4096).astype(np.int64)
    parts = np.stack(np.split(x, 8, axis=1))
    books = parts[:, :size].copy()

    def nearest():
        distances = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(8):
            for e in range(books.shape[1]):
                if (codes[p] == e).any():
                    books[p, e] = parts[p][codes[p] == e].sum(axis=0) // (codes[p] == e).sum()
    codes, distances = nearest()
    return codes.T, distances.sum(axis=0), books


@pytest.mark.parametrize("count", [1, 5, 16, 300])
@pytest.mark.parametrize("grid", [None, 1.0])
def test_codes_match_full_comparison(spark, vectors, count, grid):
    chosen = vectors[:count] if grid is None else np.round(vectors[:count] / 3)  # a grid has many equal distances
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(_rows(chosen) + _odd(), SCHEMA).repartition(5))
    found = coded.orderBy("vec_id").collect()
    codes, errors, expected_books = _plain_codes(chosen)
    assert [list(r.entries) for r in found] == codes.tolist()
    assert [r.error for r in found] == errors.tolist()
    assert (books == expected_books).all()


def test_codes_of_no_vectors_and_uneven_lengths(spark):
    empty, books = vector_codes.encode_vectors(spark.createDataFrame(_odd()[:1], SCHEMA))
    assert empty.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [1.0] * 12, 1, "x", "y")], SCHEMA))
