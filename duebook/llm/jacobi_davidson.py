"""Matrix-free block Jacobi-Davidson solver for the largest eigenpairs of a symmetric operator.

Implements Sleijpen and van der Vorst, "A Jacobi-Davidson Iteration Method for Linear Eigenvalue Problems" (1996).
Each matrix product is a pass over the data, and costs about the same for one vector as for many. All unconverged Ritz
pairs are therefore corrected together, and their inner solves share one product per iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Applies the operator to every column of a matrix.
MatrixProduct = Callable[[np.ndarray], np.ndarray]

EPSILON = np.finfo(np.float64).eps

# Extra Ritz pairs to correct, so that the last requested eigenpair is not confused with its neighbours.
GUARD_PAIRS = 4

# Maximum size of the search subspace, in blocks. A restart keeps the half with the largest Ritz values.
SPACE_BLOCKS = 6

MAX_ROUNDS = 200
MAX_INNER_STEPS = 24


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and their residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def roundoff_tolerance(dimension: int) -> float:
    """Return the residual tolerance for double-precision round-off, relative to the largest eigenvalue."""
    return 8 * EPSILON * max(dimension, 16) ** 0.5


def largest_eigenpairs(matmul: MatrixProduct, dimension: int, count: int) -> Eigenpairs:
    """Compute the `count` largest eigenpairs of a positive semi-definite operator, to round-off tolerance."""
    rng = np.random.default_rng(0)
    count = min(count, dimension)
    locked = Eigenpairs(np.zeros(0), np.zeros((dimension, 0)), np.zeros(0))
    basis = images = locked.vectors
    block_size = count + GUARD_PAIRS
    corrections = rng.standard_normal((dimension, block_size))
    for iteration in range(1, MAX_ROUNDS + 1):
        new_vectors = _extend_basis(
            corrections, np.hstack([locked.vectors, basis]), rng
        )
        values, basis, images = _rayleigh_ritz(
            np.hstack([basis, new_vectors]), np.hstack([images, matmul(new_vectors)])
        )
        residuals = _project_out(locked.vectors, images - basis * values)
        norms = np.linalg.norm(residuals, axis=0)

        # Lock only the leading converged pairs. An unconverged Ritz value may still grow past a lower converged one.
        converged = (
            norms
            <= roundoff_tolerance(dimension)
            * np.abs(np.append(locked.values, values)).max()
        )
        num_to_lock = int(np.cumprod(converged).sum())
        locked = Eigenpairs(
            *(
                np.hstack([old, new[..., :num_to_lock]])
                for old, new in zip(locked, (values, basis, norms))
            )
        )
        if len(locked.values) >= count:
            top_indices = np.argsort(-locked.values, kind="stable")[:count]
            return Eigenpairs(*(field[..., top_indices] for field in locked))

        active = slice(num_to_lock, num_to_lock + block_size - len(locked.values))
        known = np.hstack([locked.vectors, basis[:, active]])
        unconverged = num_to_lock + np.flatnonzero(~converged[active])
        # Shift to the upper end of each Ritz value's error bound to steer convergence towards larger eigenvalues.
        corrections = _solve_correction_equations(
            matmul,
            known,
            values[unconverged] + norms[unconverged],
            residuals[:, unconverged],
            0.5**iteration,
        )
        corrections = np.hstack(
            [corrections, rng.standard_normal((dimension, block_size - known.shape[1]))]
        )
        needs_restart = (
            len(values) - num_to_lock + corrections.shape[1] > SPACE_BLOCKS * block_size
        )
        retained = slice(
            num_to_lock,
            num_to_lock + SPACE_BLOCKS // 2 * block_size if needs_restart else None,
        )
        basis, images = basis[:, retained], images[:, retained]
    raise ArithmeticError(
        f"only {len(locked.values)} of {count} eigenpairs converged in {MAX_ROUNDS} rounds"
    )


def minres(
    matmul: MatrixProduct, rhs: np.ndarray, tolerance: float, steps: int
) -> np.ndarray:
    """Solve a symmetric, possibly indefinite system for each column of `rhs`, to a relative residual of `tolerance`.

    `matmul` may apply a different operator to each column. Uses the MINRES recurrences of Paige and Saunders (1975).
    """
    residual = initial_norm = np.linalg.norm(rhs, axis=0)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    vector = _safe_divide(rhs, initial_norm)
    beta = 0.0
    (cosine, sine), (prev_cosine, prev_sine) = (1.0, 0.0), (1.0, 0.0)
    for _ in range(steps):
        if (np.abs(residual) <= tolerance * initial_norm).all():
            break
        next_vector = matmul(vector) - beta * prev_vector
        alpha = (vector * next_vector).sum(axis=0)
        next_vector -= alpha * vector
        next_beta = np.linalg.norm(next_vector, axis=0)

        # Apply the previous two Givens rotations and a new one to triangularise the tridiagonal matrix's new column.
        epsilon = prev_sine * beta
        delta = cosine * prev_cosine * beta + sine * alpha
        gamma_bar = cosine * alpha - sine * prev_cosine * beta
        gamma = np.hypot(gamma_bar, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(gamma_bar, gamma)
        sine = _safe_divide(next_beta, gamma)

        prev_direction, direction = direction, _safe_divide(
            vector - delta * direction - epsilon * prev_direction, gamma
        )
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a subspace's Ritz values in descending order, the Ritz vectors and their images under the operator."""
    # Re-orthonormalise the basis. Repeated rotations cause numerical drift that would show up in the residuals.
    inv_cholesky = np.linalg.inv(np.linalg.cholesky(basis.T @ basis)).T
    projected = inv_cholesky.T @ (basis.T @ images) @ inv_cholesky
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    rotation = inv_cholesky @ rotation[:, ::-1]
    return values[::-1], basis @ rotation, images @ rotation


def _solve_correction_equations(
    matmul: MatrixProduct,
    known: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve P (A - shift) P t = -residual for each Ritz pair, where P projects out the `known` vectors."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(known, vectors)
        return _project_out(known, matmul(vectors) - shifts * vectors)

    return minres(
        apply_projected_operator,
        -_project_out(known, residuals),
        tolerance,
        MAX_INNER_STEPS,
    )


def _extend_basis(
    candidates: np.ndarray, known: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return orthonormal columns that extend `known`, up to the dimension of the space.

    Linearly dependent candidates are replaced with random vectors.
    """
    dimension, num_known = known.shape
    for candidate in candidates.T[: dimension - num_known]:
        if np.linalg.norm(
            _project_out(known, candidate)
        ) <= EPSILON**0.5 * np.linalg.norm(candidate):
            candidate = rng.standard_normal(dimension)
        new_vector = _project_out(known, _project_out(known, candidate))
        known = np.column_stack([known, new_vector / np.linalg.norm(new_vector)])
    return known[:, num_known:]


def _project_out(known: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - known @ (known.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the divisor is 0, as happens once a column is solved exactly."""
    return values / np.where(divisors == 0, np.inf, divisors)
