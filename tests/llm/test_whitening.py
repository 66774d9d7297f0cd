"""Whitening compared with numpy's eigenvectors and exact whole numbers."""

import numpy as np
import pytest

from fieldsurvey.llm.whitening import principal_components, triangular_factor, whiten


def _vectors(n=300, width=12, seed=0):
    random = np.random.default_rng(seed)
    return (random.normal(size=(n, width)) @ random.normal(size=(width, width)) * 500 + 100_000).astype(np.int64)


def test_factor_and_components_of_a_singular_matrix():
    rows = np.random.default_rng(1).normal(size=(5, 9))
    scatter = rows.T @ rows
    factor = triangular_factor(scatter)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, scatter)
    values, axes = principal_components(scatter)
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:5])
    assert np.allclose(axes @ axes.T, np.eye(5)) and np.allclose(axes.T * values @ axes, scatter)


def test_whitened_vectors(spark):
    rows = _vectors()
    table = spark.createDataFrame([(k, v.tolist(), 0.5) for k, v in enumerate(rows)], "id long, vector array<long>, n double")
    bad = spark.createDataFrame([(900, None, 0.0), (901, [1, None] * 6, 0.0), (902, [], 0.0)], table.schema)
    got = whiten(table.union(bad).repartition(3), 4).toPandas().sort_values(["id", "component"])
    assert len(got) == 4 * len(rows) and set(got["n"]) == {len(rows)}
    moved = rows - rows.mean(0)
    values, axes = np.linalg.eigh(moved.T @ moved / len(rows))
    want = (moved @ axes[:, ::-1][:, :4]) / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 4)), np.abs(want))
    assert np.allclose(got["explained"][:4], values[::-1][:4] / values.sum())
    assert got["identity_error"].max() < 1e-10
    exact = [sum((len(rows) * int(c) - int(s)) ** 2 for c, s in zip(v, rows.sum(0))) for v in rows]
    assert [int(d) for d in got["deviation"][::4]] == exact


def test_deviation_beyond_a_long(spark):
    rows = [(k, [(-1) ** k * 2_000_000_000, k]) for k in range(40)]
    got = whiten(spark.createDataFrame(rows, "id long, vector array<long>")).where("component = 1").collect()
    sums = [0, sum(range(40))]
    for row in got:
        assert int(row["deviation"]) == sum((40 * c - s) ** 2 for c, s in zip(rows[row["id"]][1], sums))


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[3, 4]] * 5, [None]])
def test_no_variance_gives_no_rows(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>")
    assert whiten(table).count() == 0


def test_fewer_directions_than_components(spark):
    table = spark.createDataFrame([(None, [0, 0, 5]), (1, [2, 2, 5]), (1, [2, 2, 5])], "id long, vector array<long>")
    got = whiten(table).toPandas()
    assert got["component"].tolist() == [1, 1, 1] and got["explained"].iloc[0] == pytest.approx(1)
