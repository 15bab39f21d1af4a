"""Eigendecomposition of a scatter matrix using Cholesky and one-sided Jacobi (Veselić and Hari, 1989).

If the matrix is L Lᵀ, rotating pairs of L's columns preserves that product. Once the columns are
orthogonal, their squared norms are the eigenvalues and their directions are the eigenvectors. Unlike
tridiagonal reduction, this computes small eigenvalues to high relative accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A dimension is treated as linearly dependent if its residual variance is below this fraction of its variance.
_ROUNDING_TOLERANCE = 2.0**-36
_MAX_SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor with one column per independent direction, lower triangular in pivot row order."""
    noise_floor = np.diag(scatter) * _ROUNDING_TOLERANCE
    residual = np.diag(scatter).copy()
    factor = np.zeros_like(scatter)
    is_unpivoted = np.ones(len(scatter), bool)
    for rank in range(len(scatter)):
        candidates = np.where(is_unpivoted & (residual > noise_floor), residual, 0)
        if not candidates.any():
            return factor[:, :rank]
        pivot = candidates.argmax()
        column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[is_unpivoted, rank] = column[is_unpivoted] / np.sqrt(residual[pivot])
        residual -= factor[:, rank] ** 2
        is_unpivoted[pivot] = False
    return factor


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of indices below `count` exactly once, in rounds of disjoint pairs."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[len(indices) // 2 :][::-1]
        in_bounds = np.maximum(left, right) < count
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Apply one-sided Jacobi rotations to column pairs until all are orthogonal to double precision."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * np.finfo(float).eps
    for _ in range(_MAX_SWEEPS):
        converged = True
        for left, right in _round_robin_pairs(len(columns)):
            a, b = columns[left], columns[right]
            aa, bb, ab = (
                np.einsum("ij,ij->i", *pair) for pair in ((a, a), (b, b), (a, b))
            )
            to_rotate = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
            converged &= not to_rotate.any()
            zeta = ((bb[to_rotate] - aa[to_rotate]) / (2 * ab[to_rotate]))[:, None]
            tangent = np.copysign(1, zeta) / (np.abs(zeta) + np.hypot(1, zeta))
            cosine, a, b = 1 / np.hypot(1, tangent), a[to_rotate], b[to_rotate]
            columns[left[to_rotate]], columns[right[to_rotate]] = cosine * (
                a - tangent * b
            ), cosine * (b + tangent * a)
        if converged:
            return columns.T
    raise ArithmeticError("The rotations did not settle.")


def compute_eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return positive eigenvalues in descending order and unit eigenvectors as rows, with dominant entry positive."""
    rotated = orthogonalize_columns(pivoted_cholesky(scatter)).T
    norms = np.linalg.norm(rotated, axis=1)
    signs = np.where(
        rotated.max(axis=1, initial=0) >= -rotated.min(axis=1, initial=0), 1, -1
    )
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (rotated * (signs / norms)[:, None])[order]
