"""PCA whitening: centre embeddings, project them onto their principal components, and scale to unit variance.

Fitting takes two passes over the vectors, one for the mean and one for the scatter matrix. Each task
emits a partial matrix, Spark sums them, and only the resulting d x d matrix is decomposed on the driver.

A vector is *valid* unless it is null or contains a null or non-finite entry. Shorter vectors are
zero-padded to the longest length, and duplicate rows are all counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    posexplode_outer,
    when,
)

from crewledger.llm.batches import to_list_array
from crewledger.llm.spectrum import compute_eigenpairs


class Moments(NamedTuple):
    """The vector count, per-dimension sums and scatter matrix (sum of mean-centred outer products)."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (divisor `n`)."""
        return self.scatter / max(self.n, 1)


class Whitener(NamedTuple):
    """A fitted whitening model: the training `moments`, leading `components` as rows, and their `variances`."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_valid_vector(vector_col: Column | str) -> Column:
    """Return whether a vector is non-null and all its entries are finite."""
    return coalesce(
        forall(vector_col, lambda entry: F.abs(entry.cast("double")) < math.inf),
        lit(False),
    )


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a matrix of doubles, truncating or zero-padding each to `width`."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix[:, :width]


def compute_moments(df: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, centring before multiplying so a large mean loses no precision."""
    vectors = df.filter(is_valid_vector(vector_col)).select(
        col(vector_col).cast("array<double>").alias("vector")
    )
    totals = (
        vectors.select(posexplode_outer("vector"))
        .groupBy("pos")
        .agg(F.count("*"), F.sum("col"))
        .collect()
    )
    n = sum(count for dimension, count, _ in totals if not dimension)
    sums = np.array(
        [total for *_, total in sorted(row for row in totals if row.pos is not None)]
    )
    if not len(sums):
        return Moments(n, sums, np.zeros((0, 0)))

    # An extra column of ones accumulates the residual caused by rounding error in the mean.
    centre = np.append(sums / n, -1)
    size = len(sums) + 1

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((size, size))
        for batch in batches:
            centred = _to_padded_matrix(batch["vector"], size) - centre
            scatter += centred.T @ centred
        upper = scatter[np.triu_indices(size)]
        yield pa.record_batch(
            {"cell": np.flatnonzero(upper), "value": upper[upper != 0]}
        )

    cells = (
        vectors.mapInArrow(compute_scatter, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    scatter, (row, column) = np.zeros((size, size)), (
        indices[cells[0].to_numpy()] for indices in np.triu_indices(size)
    )
    scatter[row, column] = scatter[column, row] = cells[1].to_numpy()
    if not np.isfinite(scatter).all():
        raise OverflowError(
            "The vectors' variance is too large for a double; scale them down."
        )
    residual = scatter[-1, :-1]
    return Moments(n, sums, scatter[:-1, :-1] - np.outer(residual, residual) / n)


def fit_whitener(
    df: DataFrame, n_components: int | None = None, vector_col: str = "embedding"
) -> Whitener:
    """Fit a whitener with up to `n_components` components (default: all) on every valid vector.

    Zero-variance directions cannot be whitened and are dropped, so rank-deficient input gives fewer components
    and an empty table gives none. Components of equal variance form an arbitrary orthogonal basis of their subspace.
    """
    moments = compute_moments(df, vector_col)
    variances, components = compute_eigenpairs(moments.covariance)
    return Whitener(moments, components[:n_components], variances[:n_components])


def whiten(
    df: DataFrame, whitener: Whitener, vector_col: str = "embedding"
) -> DataFrame:
    """Set the `whitened` column to one coordinate per component, or null for an invalid vector.

    All rows and other columns are preserved. Entries beyond the fitted dimensions are ignored.
    """
    mean = whitener.moments.sums / max(whitener.moments.n, 1)
    projection = whitener.components.T / np.sqrt(whitener.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coordinates = (_to_padded_matrix(vectors, len(mean)) - mean) @ projection
        whitened = to_list_array(
            coordinates, np.full(len(vectors), projection.shape[1])
        )
        return (
            pc.if_else(vectors.is_valid(), whitened, None)
            if vectors.null_count
            else whitened
        )

    return df.withColumn(
        "whitened",
        project(
            when(is_valid_vector(vector_col), col(vector_col).cast("array<double>"))
        ),
    )


def identity_error(df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the vectors' covariance matrix and the identity."""
    covariance = compute_moments(df, vector_col).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
