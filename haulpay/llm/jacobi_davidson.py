"""Matrix-free solver for the largest eigenpairs of a positive semi-definite matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, SIAM J. Matrix Anal. Appl.
1996). Each matrix product is a table scan that costs nearly the same for one vector as for twenty,
so all unconverged pairs are corrected together and their inner solvers run in lockstep.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

_EPSILON = float(np.finfo(np.float64).eps)
# Eigenvalues up to this fraction of the largest are rounding noise and treated as zero.
_NEGLIGIBLE_TOLERANCE = 1e-22
# A Rayleigh-Ritz step is reliable for values down to this fraction of its largest.
_RESOLUTION_TOLERANCE = 1e-6
# A unit vector is linearly dependent on a basis if its orthogonal component is smaller than this.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class SolverConfig:
    """Performance settings for the solver. None of them affects accuracy.

    The solver tracks ``spare_pairs`` extra pairs so that the last requested pair does not stall in
    an eigenvalue cluster. It restarts with half the subspace when the basis would exceed ``blocks``
    times the number of tracked pairs.
    """

    spare_pairs: int = 4
    blocks: int = 3
    inner_steps: int = 4
    outer_steps: int = 1000
    seed: int = 0


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def compute_largest_eigenpairs(
    matmul: MatrixProduct, dimension: int, k: int, config: SolverConfig = SolverConfig()
) -> Eigenpairs:
    """Return the ``k`` largest eigenpairs, or all non-zero ones if there are fewer.

    A pair is locked once its residual reaches the rounding error of a matrix product, and the
    search continues in its orthogonal complement. Raises ArithmeticError if the solver does not
    converge within ``outer_steps``.
    """
    rng = np.random.default_rng(config.seed)
    k = min(k, dimension)
    locked = Eigenpairs(np.empty(0), np.empty((dimension, 0)), np.empty(0))
    basis = products = corrections = locked.vectors
    max_basis_size = max(2, config.blocks) * (k + config.spare_pairs)

    for step in range(config.outer_steps):
        if not (num_remaining := k - len(locked.values)):
            return locked
        block_size = min(
            num_remaining + config.spare_pairs, dimension - len(locked.values)
        )
        random_vectors = rng.normal(size=(dimension, block_size - corrections.shape[1]))
        new_vectors = _orthonormalise(
            np.hstack([corrections, random_vectors]), np.hstack([locked.vectors, basis])
        )
        basis = np.hstack([basis, new_vectors])
        if (pending_vectors := basis[:, products.shape[1] :]).size:
            products = np.hstack(
                [products, _project_out(matmul(pending_vectors), locked.vectors)]
            )

        values, basis, products = _rayleigh_ritz(basis, products)
        max_eigenvalue = locked.values.max(initial=values[0])
        if values[0] <= _NEGLIGIBLE_TOLERANCE * max_eigenvalue:
            return locked
        residuals = products - basis * values
        norms = np.linalg.norm(residuals, axis=0)
        tolerance = (
            16
            * _EPSILON
            * np.sqrt(dimension * max_eigenvalue)
            * np.sqrt(values.clip(min=0))
        )
        has_converged = (norms <= tolerance) & (
            values >= _RESOLUTION_TOLERANCE * values[0]
        )
        num_converged = int(np.cumprod(has_converged[:num_remaining]).sum())
        locked = _merge_eigenpairs(
            locked,
            Eigenpairs(
                values[:num_converged], basis[:, :num_converged], norms[:num_converged]
            ),
        )
        if num_converged == num_remaining:
            return locked

        # Each Ritz value is within its residual norm of an eigenvalue. Shifting to the upper bound
        # keeps a poor initial guess from converging to an interior eigenvalue.
        shifts = (values + norms)[num_converged:block_size]
        active_residuals = residuals[:, num_converged:block_size]
        deflation_basis = np.hstack(
            [locked.vectors, basis[:, num_converged:block_size]]
        )
        accuracy = 0.5 ** (step + 1)
        corrections = _solve_correction_equations(
            matmul, deflation_basis, shifts, active_residuals, accuracy, config
        )

        needs_restart = basis.shape[1] + block_size > max_basis_size
        basis = basis[
            :,
            num_converged : (
                num_converged + max_basis_size // 2 if needs_restart else None
            ),
        ]
        if num_converged or needs_restart or not new_vectors.size:
            # Cached products carry rounding errors from the larger pairs. Recompute them as part
            # of the next matrix product, which needs no extra scan.
            products = products[:, :0]
    raise ArithmeticError(
        f"the eigenpairs did not converge in {config.outer_steps} steps"
    )


def minres(
    operator: MatrixProduct, rhs: np.ndarray, accuracy: float, steps: int
) -> np.ndarray:
    """Solve a symmetric system for each column of ``rhs`` with MINRES (Paige and Saunders, 1975).

    Each iteration calls ``operator`` once for all columns. Stops when every relative residual is at
    most ``accuracy``, or after ``steps`` iterations. The systems may be indefinite.
    """
    rhs_norms = residual_norms = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, rhs_norms)
    solutions = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(rhs_norms)
    cosine = prev_cosine = np.ones_like(rhs_norms)
    for _ in range(steps):
        if (abs(residual_norms) <= accuracy * rhs_norms).all():
            break
        product = operator(lanczos) - beta * prev_lanczos
        alpha = (product * lanczos).sum(axis=0)
        product -= alpha * lanczos
        next_beta = np.linalg.norm(product, axis=0)

        # Apply the last two Givens rotations to the new tridiagonal column, then compute the next.
        second_superdiag = prev_sine * beta
        rotated_beta = prev_cosine * beta
        superdiag = cosine * rotated_beta + sine * alpha
        pivot = cosine * alpha - sine * rotated_beta
        gamma = np.hypot(pivot, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(pivot, gamma)
        sine = _safe_divide(next_beta, gamma)

        next_direction = (
            lanczos - superdiag * direction - second_superdiag * prev_direction
        )
        prev_direction = direction
        direction = _safe_divide(next_direction, gamma)
        solutions = solutions + cosine * residual_norms * direction
        residual_norms = -sine * residual_norms
        prev_lanczos = lanczos
        lanczos = _safe_divide(product, next_beta)
        beta = next_beta
    return solutions


def _solve_correction_equations(
    matmul: MatrixProduct,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    accuracy: float,
    config: SolverConfig,
) -> np.ndarray:
    """Solve P (A - shift) P t = -residual per pair, where P projects out ``deflation_basis``."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(matmul(vectors) - shifts * vectors, deflation_basis)

    return minres(
        apply_projected_operator,
        -_project_out(residuals, deflation_basis),
        accuracy,
        config.inner_steps,
    )


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a subspace's Ritz values in descending order, its Ritz vectors and their products."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _orthonormalise(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``vectors`` against an orthonormal basis, dropping dependent directions."""
    orthogonal = _project_out(
        _safe_divide(vectors, np.linalg.norm(vectors, axis=0)), basis
    )
    directions, singular_values, _ = np.linalg.svd(orthogonal, full_matrices=False)
    return np.linalg.qr(
        _project_out(
            directions[:, singular_values > _LINEAR_DEPENDENCE_TOLERANCE], basis
        )
    ).Q


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Subtract the projection onto ``basis``. The second pass corrects for rounding error."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def _merge_eigenpairs(first: Eigenpairs, second: Eigenpairs) -> Eigenpairs:
    order = np.argsort(-np.append(first.values, second.values), kind="stable")
    return Eigenpairs(
        *(np.hstack(parts)[..., order] for parts in zip(first, second, strict=True))
    )


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors > 0)
