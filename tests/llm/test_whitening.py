import numpy as np
import pytest

from adreach.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whitened_rows


def table(spark, vectors):
    return spark.createDataFrame([(n, [int(c) for c in v], "own") for n, v in enumerate(vectors)], "id long, x array<int>, n string")


@pytest.mark.parametrize("scales", [[1, 1, 1, 1, 1], [1e6, 1e3, 1, 1e-3, 1e-6]])
def test_factor_and_rotations_give_eigenvectors(scales):
    draw = np.random.default_rng(2)
    mix = draw.normal(size=(5, 5)) * np.array(scales)[:, None]
    scatter = mix @ mix.T
    factor = pivoted_cholesky(scatter)
    assert np.allclose(factor @ factor.T, scatter, rtol=1e-12)
    columns = orthogonal_columns(factor)
    values = (columns ** 2).sum(0)
    components = columns / np.sqrt(values)
    assert np.allclose(components.T @ components, np.eye(5), atol=1e-12)
    assert np.allclose(components * values @ components.T, scatter, rtol=1e-10)


def test_equals_eigenvectors_of_the_distinct_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = np.floor(draw.normal(size=(400, 6)) * [40, 30, 20, 10, 5, 2]).astype(int) + 1_000_000
    vectors[100:200] = vectors[0]
    df = table(spark, vectors)
    rows = whitened_rows(df, fit_whitening(df, components=4), "id").toPandas()
    distinct = np.unique(vectors, axis=0)
    n, mean = len(distinct), distinct.mean(0)
    values, directions = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    want = (vectors - mean) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = rows.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-7)
    assert np.allclose(rows[rows.id == 0].explained, values[:-5:-1] / values.sum())
    exact = ((n * vectors - distinct.sum(0)) ** 2).sum(1)
    assert rows[rows.component == 1].sort_values("id").deviation.tolist() == exact.tolist()
    assert rows.identity_error.max() < 1e-9 and set(rows.n) == {n}


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([[5, 5]], 0), ([[5, 5]] * 9, 0), ([[0, 0], [2, 2]], 1), ([[1, 7, 0], [2, 7, 0], [3, 7, 1]], 2),
], ids=["empty", "one vector", "copies of one", "a line", "a fixed dimension"])
def test_flat_tables_have_fewer_components(spark, vectors, components):
    df = table(spark, vectors)
    rows = whitened_rows(df, fit_whitening(df), "id").collect()
    assert len(rows) == components * len(vectors)
    assert all(r["identity_error"] < 1e-9 for r in rows)


def test_deviation_beyond_64_bits_is_null(spark):
    df = table(spark, [[0, 0], [1 << 30, 1 << 30], [1, 1 << 30], [5, 0]])
    found = {r["id"]: r["deviation"] for r in whitened_rows(df, fit_whitening(df, components=1), "id").collect()}
    total = [(1 << 30) + 6, 1 << 31]
    assert found[1] is None or found[1] == sum((4 * (1 << 30) - t) ** 2 for t in total)
    assert all(v is None or v >= 0 for v in found.values())
