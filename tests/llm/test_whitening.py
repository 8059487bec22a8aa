"""Tests for whitening and its eigensolver against dense linear algebra references."""

import numpy as np
import pytest

from duebook.llm import jacobi_davidson
from duebook.llm.jacobi_davidson import largest_eigenpairs, minres, roundoff_tolerance
from duebook.llm.queries import whitened_embeddings
from duebook.llm.whitening import fit_whitening, identity_error, apply_whitening
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"

SPECTRA = {
    "flat": (np.linspace(100, 50, 300), 6),
    "steep": (10.0 ** -np.linspace(0, 12, 200), 20),
    "power law": (1 / np.arange(1, 769), 32),
    "repeated": (np.repeat([9.0, 4.0, 1.0], [3, 12, 100]), 8),
    "clustered": (np.append(5 + 1e-9 * np.arange(10)[::-1], np.linspace(4, 1, 150)), 5),
    "low rank": (np.append([3.0, 2.0], np.zeros(90)), 10),
    "zero": (np.zeros(30), 4),
    "fewer than asked for": (np.array([3.0, 2.0, 1.0]), 32),
}


def build_symmetric_matrix(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    return rotation * eigenvalues @ rotation.T


def numbered(matrix):
    return list(enumerate(np.asarray(matrix, float).tolist()))


def reference_whitening(matrix, num_components):
    centred = matrix - matrix[0]
    centred = centred - centred.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors[:, ::-1][:, :num_components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(num_components)]
    )
    return (
        centred @ eigenvectors / np.sqrt(eigenvalues[:num_components]),
        eigenvalues[:num_components] / eigenvalues.sum(),
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs_reach_double_precision(name):
    (spectrum, num_eigenpairs), matrix = SPECTRA[name], build_symmetric_matrix(
        SPECTRA[name][0]
    )
    eigenvalues, eigenvectors, _ = largest_eigenpairs(
        matrix.__matmul__, len(matrix), num_eigenpairs
    )
    tolerance = 2 * roundoff_tolerance(len(matrix)) * spectrum[0]
    assert np.abs(eigenvalues - spectrum[:num_eigenpairs]).max() <= tolerance
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        <= tolerance
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )


def test_eigensolver_converges_with_small_subspace_and_few_iterations(monkeypatch):
    subspace_sizes = []
    rayleigh_ritz = jacobi_davidson._rayleigh_ritz

    def rayleigh_ritz_spy(basis, images):
        subspace_sizes.append(basis.shape[1])
        return rayleigh_ritz(basis, images)

    monkeypatch.setattr(jacobi_davidson, "_rayleigh_ritz", rayleigh_ritz_spy)
    largest_eigenpairs(build_symmetric_matrix(SPECTRA["flat"][0]).__matmul__, 300, 6)
    assert max(subspace_sizes) <= 60 and len(subspace_sizes) <= 20


def test_eigensolver_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(jacobi_davidson, "MAX_ROUNDS", 2)
    with pytest.raises(ArithmeticError, match="0 of 6"):
        largest_eigenpairs(
            build_symmetric_matrix(SPECTRA["flat"][0]).__matmul__, 300, 6
        )


def test_minres_minimizes_residual_over_each_krylov_subspace():
    matrix = build_symmetric_matrix(np.linspace(-3, 5, 12))
    rhs = np.random.default_rng(1).standard_normal((12, 3))
    rhs[:, 2] = 0
    for steps in (1, 2, 5):
        krylov = np.column_stack(
            [
                np.linalg.matrix_power(matrix, power) @ rhs[:, 0]
                for power in range(steps)
            ]
        )
        expected = krylov @ np.linalg.lstsq(matrix @ krylov, rhs[:, 0])[0]
        assert np.allclose(minres(matrix.__matmul__, rhs, 0, steps)[:, 0], expected)
    assert np.allclose(
        minres(matrix.__matmul__, rhs, 1e-12, 50), np.linalg.solve(matrix, rhs)
    )


def test_whitened_sample_embeddings_match_dense_decomposition(spark):
    ids, vectors = zip(
        *sorted(load_sample_rows("embeddings", "vec_id", "embedding")), strict=True
    )
    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    whitened, explained = reference_whitening(quantized, 32)
    actual = whitened_embeddings(spark, get_data_folder("sf0.01")).toArrow()
    actual = actual.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: actual[name].to_numpy().reshape(len(ids), 32)
        for name in actual.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 33)
    ).all()
    assert (actual["n"] == len(ids)).all()
    assert (
        actual["deviation"].T
        == ((len(ids) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.abs(actual["whitened"] - whitened).max() < 1e-10
    assert np.abs(actual["explained"] / explained - 1).max() < 1e-13
    assert 0 < actual["identity_error"].max() < 1e-13


def test_large_offset_preserves_precision_and_identity_error_detects_drift(spark):
    matrix = (
        np.random.default_rng(2).integers(-9, 10, (200, 7)) * np.arange(1, 8) + 1e15
    )
    vectors_df = create_df(spark, numbered(matrix), VECTORS_SCHEMA)
    model = fit_whitening(vectors_df, 3)
    actual = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                apply_whitening(vectors_df, model), "vec_id", "whitened"
            )
        ]
    )
    assert np.abs(actual - reference_whitening(matrix, 3)[0]).max() < 1e-12
    assert identity_error(
        create_df(spark, numbered(2 * matrix - 1e15), VECTORS_SCHEMA), model
    ) == pytest.approx(3)


def test_invalid_vectors_yield_null_and_duplicate_rows_are_counted(spark):
    valid_rows = [
        (1, [0.0, 1.0]),
        (1, [0.0, 1.0]),
        (None, [4.0, 2.0]),
        (3, [1.0, 7.0]),
        (4, [2.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0],
        [1.0] * 300_000,
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
        ),
        "Whitened",
        "packed",
        "dimension",
    )
    model = fit_whitening(vectors_df)
    result_df = apply_whitening(vectors_df, model)
    whitened_by_id = dict(result_df.select("vec_id", "whitened").collect())
    assert (model.count, result_df.count()) == (5, 12)
    assert [whitened_by_id[vec_id] for vec_id in range(10, 17)] == [None] * 7
    assert np.allclose(
        [whitened_by_id[vec_id] for vec_id, _ in valid_rows],
        reference_whitening(np.array([vector for _, vector in valid_rows]), 2)[0],
    )
    assert_conflicting_columns_preserved(result_df)


def test_whitens_equal_variances_and_drops_zero_variance_components(spark):
    vectors_df = create_df(
        spark,
        numbered([[1, 0, 0.1], [-1, 0, 0.1], [0, 1, 0.1], [0, -1, 0.1]]),
        VECTORS_SCHEMA,
    )
    model = fit_whitening(vectors_df)
    assert (
        np.allclose(model.explained, [0.5, 0.5])
        and identity_error(vectors_df, model) < 1e-14
    )


@pytest.mark.parametrize("vectors", [[], [None, []], [[0.1, 1e30]], [[0.1, 0.7]] * 3])
def test_input_without_variance_has_no_components(spark, tmp_path, vectors):
    create_df(spark, enumerate(vectors), VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
