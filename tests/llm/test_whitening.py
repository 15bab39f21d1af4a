import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from crewledger.llm.corpus import read_table
from crewledger.llm.queries import whitening_report
from crewledger.llm.spectrum import compute_eigenpairs, pivoted_cholesky
from crewledger.llm.whitening import fit_whitener, identity_error, whiten
from tests.llm.support import documents
from tests.support import values

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_whitening(vectors, n_components):
    centred = vectors - vectors.mean(axis=0)
    scores, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    signs = np.sign([row[np.abs(row).argmax()] for row in components])
    return (scores * signs * math.sqrt(len(vectors)))[:, :n_components], (
        singular_values**2 / (singular_values**2).sum()
    )[:n_components]


@pytest.mark.parametrize(
    ("size", "rank"), [(0, 0), (1, 1), (4, 0), (7, 7), (30, 11), (64, 64)]
)
def test_eigendecomposition_reconstructs_matrix(size, rank):
    random_factor = np.random.default_rng(size).normal(size=(size, rank))
    scatter = random_factor @ random_factor.T
    cholesky_factor, (variances, components) = pivoted_cholesky(
        scatter
    ), compute_eigenpairs(scatter)
    assert list(np.count_nonzero(cholesky_factor, axis=0)) == list(
        range(size, size - rank, -1)
    )
    assert variances == pytest.approx(
        np.linalg.svd(random_factor, compute_uv=False) ** 2, rel=1e-9
    )
    assert components @ components.T == pytest.approx(np.eye(rank), abs=1e-14)
    assert components.T * variances @ components == pytest.approx(scatter, abs=1e-11)


def test_repeated_and_tiny_eigenvalues_retain_precision():
    assert list(compute_eigenpairs(np.diag([2.0, 0, 2, 9]))[0]) == pytest.approx(
        [9, 2, 2]
    )
    scales = 10.0 ** np.array([-12, 0, -6, 3])
    correlation = 0.5 + np.eye(4) / 2
    variances = compute_eigenpairs(correlation * np.outer(scales, scales))[0]
    assert variances.prod() / (
        np.linalg.det(correlation) * scales.prod() ** 2
    ) == pytest.approx(1, rel=1e-12)


def test_whitened_embeddings_match_brute_force(spark, folder):
    arrow_table = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    expected, explained_ratios = brute_force_whitening(
        np.array(arrow_table["embedding"].to_pylist()), None
    )
    embeddings_df = read_table(spark, folder, "embeddings").repartition(3)
    whitener = fit_whitener(embeddings_df)
    whitened_df = whiten(embeddings_df, whitener)
    assert (
        np.abs(
            np.array(
                [vector for _, vector in values(whitened_df, "vec_id", "whitened")]
            )
            - expected
        ).max()
        < 1e-9
    )
    assert (
        whitener.explained == pytest.approx(explained_ratios)
        and identity_error(whitened_df) < 1e-12
    )


def test_handles_large_offsets_and_malformed_vectors(spark):
    base_vectors = np.array([[1, 2, 0], [1, 2, 0], [-3, 5, 0], [4, 4, 0], [0, -7, 0]])
    invalid_vectors = [None, [1.0, None], [math.nan], [1.0, -math.inf, 2.0, 3.0]]
    vectors = [
        *(base_vectors[:4] + [1e12, 1e12, 0]).tolist(),
        (base_vectors[4, :2] + 1e12).tolist(),
        *invalid_vectors,
    ]
    df = documents(spark, enumerate(vectors), VECTOR_SCHEMA)
    whitened_df = whiten(df, fit_whitener(df))
    actual = [vector for _, vector in values(whitened_df, "vec_id", "whitened")]
    assert whitened_df.columns == [*df.columns, "whitened"] and actual[5:] == [None] * 4
    assert np.array(actual[:5]) == pytest.approx(
        brute_force_whitening(base_vectors, 2)[0], abs=1e-4
    )
    assert identity_error(whitened_df) < 1e-12


@pytest.mark.parametrize(
    "vectors", [[], [[]], [[3, 4]] * 3], ids=["none", "empty", "all equal"]
)
def test_zero_variance_yields_no_components(spark, vectors):
    df = documents(spark, enumerate(vectors), "vec_id bigint, embedding array<bigint>")
    assert whitening_report(df).collect() == []
