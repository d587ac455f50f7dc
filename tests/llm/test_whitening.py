from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from haulpay.llm import queries
from haulpay.llm.jacobi_davidson import SolverConfig, compute_largest_eigenpairs, minres
from haulpay.llm.whitening import fit_whitening, whiten
from tests.compare import collect_rows
from tests.llm.corpus import EMBEDDINGS_SCHEMA, make_dataframe, read_rows, write_table

DOUBLE_EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [float("nan")]),
    (93, [float("inf"), 1.0]),
]
SPECTRA = {
    "flat": np.linspace(1.1, 1, 400),
    "falling": 1 / np.arange(1, 401),
    "tied": np.repeat([3.0, 2, 1], [5, 20, 375]),
    "steep": np.append([1e14, 1e7], np.linspace(2, 1, 398)),
    "of low rank": np.append([5.0, 4, 1e-3], np.zeros(397)),
    "zero": np.zeros(400),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    """Return a matrix A such that A @ A.T has the given eigenvalues."""
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return rotation * np.sqrt(eigenvalues)


def test_minres_minimises_residual_of_indefinite_systems():
    rng = np.random.default_rng(1)
    factor = make_matrix_with_spectrum(np.linspace(1, 9, 12))
    matrix = factor @ factor.T - 4.9 * np.eye(12)
    rhs = rng.normal(size=(12, 3)) * [1, 1e-9, 0]
    solution = minres(matrix.dot, rhs, accuracy=1e-12, steps=40)
    assert solution == pytest.approx(np.linalg.solve(matrix, rhs), rel=1e-8, abs=1e-20)

    krylov = np.stack(
        [np.linalg.matrix_power(matrix, n) @ rhs[:, 0] for n in range(4)], axis=1
    )
    lstsq_solution = krylov @ np.linalg.lstsq(matrix @ krylov, rhs[:, 0])[0]
    assert minres(matrix.dot, rhs, accuracy=0, steps=4)[:, 0] == pytest.approx(
        lstsq_solution
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_in_small_subspace(name):
    factor = make_matrix_with_spectrum(SPECTRA[name])
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return factor @ (factor.T @ block)

    eigenvalues, eigenvectors, _ = compute_largest_eigenpairs(multiply, 400, 8)
    assert max(block_widths) <= 36
    assert eigenvalues == pytest.approx(np.trim_zeros(SPECTRA[name][:8]), rel=1e-8)
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )
    residuals = np.linalg.norm(
        multiply(eigenvectors) - eigenvectors * eigenvalues, axis=0
    )
    assert (residuals <= 2e-13 * SPECTRA[name][0]).all()


def test_convergence_requires_solving_correction_equations():
    factor = make_matrix_with_spectrum(SPECTRA["flat"])
    multiply = (factor @ factor.T).dot
    config = SolverConfig(blocks=6, inner_steps=8, outer_steps=25)
    assert len(compute_largest_eigenpairs(multiply, 400, 8, config).values) == 8
    with pytest.raises(ArithmeticError, match="did not converge"):
        compute_largest_eigenpairs(multiply, 400, 8, replace(config, inner_steps=1))


def test_whitening_handles_large_offset_and_invalid_rows(spark):
    base_vectors = np.random.default_rng(2).integers(-9, 9, (40, 3)) * [1, 5, 0]
    base_vectors = np.vstack([base_vectors, base_vectors[:1], base_vectors[:1]])
    rows = [(n % 41 or None, vector + 1e15) for n, vector in enumerate(base_vectors)]
    df = make_dataframe(
        spark,
        rows + INVALID_EMBEDDINGS,
        DOUBLE_EMBEDDINGS_SCHEMA,
        clashing="vector whitened carried a.b",
    )
    model = fit_whitening(df, components=3)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(base_vectors.T, bias=True))
    assert model.count == 42 and model.identity_error < 1e-13
    assert model.explained == pytest.approx(
        eigenvalues[:0:-1] / eigenvalues.sum(), rel=1e-13
    )

    result = collect_rows(whiten(df, model, keep=df.columns))
    assert len(result) == 42 and list(result[0]) == df.columns
    for row in result:
        centred = np.array(row["embedding"]) - 1e15 - base_vectors.mean(axis=0)
        expected = centred @ eigenvectors[:, :0:-1] / np.sqrt(eigenvalues[:0:-1])
        assert np.abs(row["whitened"]) == pytest.approx(abs(expected), abs=1e-12)
        assert row["vector"] == row["a.b"] == "extra"


def assert_whitening_matches_reference(
    spark, data_dir: str, embeddings: list[tuple], components: int
):
    dim = max(len(vector) for _, vector in embeddings)
    scaled = {
        n: np.floor(64 * np.array(v, float)).astype(int) + 10**6 for n, v in embeddings
    }
    scaled = {n: np.pad(x, (0, dim - len(x))) for n, x in scaled.items()}
    unique_vectors = np.unique(list(scaled.values()), axis=0)
    count = len(unique_vectors)
    sums = unique_vectors.sum(axis=0)
    _, singular_values, eigenvectors = np.linalg.svd(
        (count * unique_vectors - sums) / count, full_matrices=False
    )
    eigenvalues = singular_values**2 / count

    result = collect_rows(queries.whitened_embeddings(spark, data_dir))
    signs = {}
    assert len(result) == len(embeddings) * components
    for row in sorted(result, key=lambda row: -abs(row["whitened"])):
        idx = row["component"] - 1
        centred = count * scaled[row["vec_id"]] - sums
        expected = centred / count @ eigenvectors[idx] / np.sqrt(eigenvalues[idx])
        sign = signs.setdefault(idx, np.sign(expected * row["whitened"]))
        assert (row["n"], row["deviation"]) == (count, centred @ centred)
        assert row["whitened"] == pytest.approx(sign * expected, abs=1e-9)
        assert row["explained"] == pytest.approx(
            eigenvalues[idx] / eigenvalues.sum(), rel=1e-9
        )
        assert row["identity_error"] < 1e-9


def test_query_matches_dense_svd(spark, small_dir):
    embeddings = [
        (row["vec_id"], row["embedding"]) for row in read_rows(small_dir, "embeddings")
    ]
    assert_whitening_matches_reference(spark, small_dir, embeddings, components=16)


def test_query_deduplicates_before_fitting_and_pads_short_vectors(spark, tmp_path):
    rows = [
        (1, [1.0, 2.0]),
        (2, [1.001, 2.0]),
        (3, [-0.001, 5.0]),
        (4, [3.0]),
        (None, [0.0, 0.0]),
    ]
    data_dir = write_table(
        tmp_path,
        "embeddings",
        [*rows, *INVALID_EMBEDDINGS, (94, [3e38])],
        EMBEDDINGS_SCHEMA,
    )
    assert_whitening_matches_reference(spark, data_dir, rows, components=2)


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [0.5, 0.1]), (2, [0.5, 0.1])]])
def test_zero_variance_returns_no_components(spark, tmp_path, rows):
    data_dir = write_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)
    assert collect_rows(queries.whitened_embeddings(spark, data_dir)) == []
