"""Tests for principal component analysis and whitening."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from ledgerloom.llm.kernels import eigen
from ledgerloom.llm.queries.embeddings import whitened_embeddings
from ledgerloom.llm.vectors import has_dimension, quantize, quantized
from ledgerloom.llm.whitening import (
    fit_whitening,
    read_whitening,
    whiten,
    write_whitening,
)
from tests.llm.builders import (
    assert_columns_preserved,
    embeddings,
    with_colliding_columns,
)


def make_matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    return basis * eigenvalues @ basis.T


MATRICES = {
    "spread": make_matrix_with_spectrum(np.linspace(1, 9, 64)),
    "repeated": make_matrix_with_spectrum([5.0] * 12 + [2.0] * 12),
    "clustered": make_matrix_with_spectrum(1 + np.arange(30) * 1e-13),
    "graded": make_matrix_with_spectrum(10.0 ** -np.arange(20)),
    "low rank": make_matrix_with_spectrum([3.0, 1.0] + [0.0] * 20),
    "huge": make_matrix_with_spectrum(np.arange(20.0)) * 1e200,
    "diagonal": np.diag([1.0, 4, 4, 0, 4, 2]),
    "identity": np.eye(20),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "single": np.array([[2.0]]),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    values, vectors = eigen.leading_eigenpairs(matrix, 16)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:16], abs=tolerance)
    assert np.abs(matrix @ vectors - vectors * values).max() <= tolerance
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-12)


def test_fit_is_invariant_to_duplicates_and_large_offset(spark):
    points = np.random.default_rng(2).integers(-99, 99, (200, 6)) * [9, 5, 3, 2, 1, 1]
    rows = [
        (n, point + 10**15, 0) for n, point in enumerate([*points, *[points[0]] * 100])
    ]
    df = embeddings(spark, rows, "bigint")
    model = fit_whitening(df, 4)
    expected = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    assert model.centre.n == 200 and model.variances == pytest.approx(
        expected[:4], rel=1e-12
    )
    whitened = np.array([row.whitened for row in whiten(df, model).collect()[:200]])
    assert whitened.T @ whitened / 200 == pytest.approx(np.eye(4), abs=1e-12)
    assert model.identity_error < 1e-12


@pytest.mark.parametrize("n_fitted", [0, 30])
def test_reloaded_model_whitens_new_rows_identically(spark, tmp_path, n_fitted):
    points = np.random.default_rng(3).normal(10**6, 1, (40, 5))
    df = embeddings(spark, [(n, x, 0) for n, x in enumerate(points)])
    path = f"{tmp_path}/model"
    model = fit_whitening(df.filter(f"vec_id < {n_fitted}"), 3)
    write_whitening(spark, model, path)
    reloaded = read_whitening(spark, path)
    assert (reloaded.centre, reloaded.identity_error) == (
        model.centre,
        model.identity_error,
    )
    assert np.array_equal(reloaded.explained, model.explained)
    assert whiten(df, reloaded).collect() == whiten(df, model).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_whitening(spark, model, path)


def test_quantization_is_not_recomputed_by_downstream_filters(spark, capsys):
    def count_quantizations(input_df):
        input_df.filter(has_dimension(2)).explain()
        return capsys.readouterr().out.count("FLOOR(")

    df = embeddings(
        spark, [(1, [0.5, -0.3], 0), (2, None, 0), (3, [float("nan"), 1.0], 0)]
    )
    quantized_df = quantize(df, 4, 10)
    naive_df = df.withColumn("embedding", quantized("embedding", 4))
    assert [row.embedding for row in quantized_df.collect()] == [
        [12, 8],
        None,
        [None, 14],
    ]
    assert count_quantizations(quantized_df) == 1 < count_quantizations(naive_df)


def test_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = [[1.0, 1.0], [3.0, 3.0], [3.0, 3.0], *invalid]
    df = embeddings(spark, [(None, vector, None) for vector in vectors])
    df = with_colliding_columns(df, "whitened")
    rows = whiten(df, fit_whitening(df)).collect()
    assert np.array([row.whitened for row in rows[:3]]) == pytest.approx(
        np.c_[[-1, 1, 1]]
    )
    assert [row.whitened for row in rows[3:]] == [None] * len(invalid)
    assert_columns_preserved(rows)
    assert whiten(df, fit_whitening(df.limit(1))).first().whitened == []
    assert whiten(df, fit_whitening(df.limit(0))).first().whitened is None


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[1.0]], []),
        ([[0.0], [1.0], [1e30]], [4096] * 2),
        ([[0.0], [1e15]], [None] * 2),
    ],
    ids=["empty", "no variance", "value too large", "deviation too large"],
)
def test_query_handles_edge_case_tables(spark, tmp_path, vectors, expected):
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], "float"
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    assert [row.deviation for row in rows] == expected


def test_query_matches_dense_eigensolver(spark, corpus, column_of):
    vectors = column_of("embeddings", "embedding")
    x = (
        np.floor(64 * np.array([vectors[n] for n in sorted(vectors)])).astype(int)
        + 10**6
    )
    unique_x = np.unique(x, axis=0)
    values, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(unique_x.T, bias=True))
    )
    expected = (x - unique_x.mean(axis=0)) @ components[:, :16] / np.sqrt(values[:16])

    result = whitened_embeddings(spark, corpus).orderBy("vec_id", "component").toArrow()
    actual = {
        name: result[name].to_numpy().reshape(-1, 16) for name in result.column_names
    }
    signs = np.sign(actual["whitened"][0] * expected[0])
    assert actual["whitened"] * signs == pytest.approx(expected, abs=1e-8)
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == len(unique_x)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(unique_x) * x - unique_x.sum(axis=0)) ** 2).sum(1)
    ).all()
    assert actual["explained"][0] == pytest.approx(values[:16] / values.sum())
    assert actual["identity_error"].max() < 1e-12
