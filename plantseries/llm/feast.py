"""FEAST eigensolver: compute the largest eigenpairs of a covariance matrix by contour integration.

See Polizzi, "Density-matrix-based algorithm for solving eigenvalue problems" (2009). Inertia counts partition the top
of the spectrum into intervals that are solved independently, and give the expected number of eigenpairs in each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Thresholds relative to the trace: variance treated as rounding noise, and an eigengap too narrow to split at.
NEGLIGIBLE_VARIANCE = 1e-11
_NARROW_GAP = 1e-13
_QUADRATURE_NODES = 8
# The subspace also covers eigenvalues within this many radii of the centre, which the filter only weakly attenuates.
_SUBSPACE_OVERSAMPLING = 1.25
_MAX_ITERATIONS = 30


class Interval(NamedTuple):
    """A spectral interval containing ``count`` eigenvalues, with a search subspace of dimension ``width``."""

    low: float
    high: float
    count: int
    width: int


class Inertia:
    """Counts a symmetric matrix's eigenvalues above a shift by Sylvester's law of inertia, without computing them."""

    def __init__(self, matrix: np.ndarray):
        reduced = matrix.copy()
        # Tridiagonalize with Householder reflections so that each shifted factorization takes linear time.
        for column in range(len(reduced) - 2):
            reflector = reduced[column + 1 :, column].copy()
            reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
            if norm := np.linalg.norm(reflector):
                reflector /= norm
                rows = reduced[column + 1 :, column:]
                columns = reduced[column:, column + 1 :]
                rows -= 2 * np.outer(reflector, reflector @ rows)
                columns -= 2 * np.outer(columns @ reflector, reflector)
        self._diagonal = reduced.diagonal()
        self._couplings = np.append(0, reduced.diagonal(-1) ** 2)

    def above(self, shifts: np.ndarray | list[float]) -> np.ndarray:
        """Count the eigenvalues above each shift, as the positive pivots in the shifted matrix's LDL factorization."""
        shifts = np.asarray(shifts)
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for diagonal_entry, coupling in zip(self._diagonal, self._couplings):
            pivots = diagonal_entry - shifts - coupling / pivots
            pivots[np.abs(pivots) < 1e-150] = -1e-150
            counts += pivots > 0
        return counts

    def between(self, low: float, high: float) -> int:
        """Count the eigenvalues in the interval ``(low, high]``."""
        return int(np.subtract(*self.above([low, high])))


def slice_spectrum(
    matrix: np.ndarray, n_eigenvalues: int, slice_size: int
) -> list[Interval]:
    """Return descending intervals covering the ``n_eigenvalues`` largest eigenvalues of a unit-trace covariance.

    Negligible eigenvalues are skipped. Each interval holds about ``slice_size`` eigenvalues of similar magnitude and
    ends at the midpoint of an eigengap, so repeated eigenvalues stay together even if that yields more than requested.
    """
    inertia = Inertia(matrix)
    ranks = np.arange(len(matrix))
    n_eigenvalues = min(n_eigenvalues, inertia.between(NEGLIGIBLE_VARIANCE, 2))
    estimates = np.zeros(len(matrix))
    for bisection_step in 0.5 ** np.arange(50):
        estimates += bisection_step * (
            inertia.above(estimates + bisection_step) > ranks
        )
    estimates = np.append(
        estimates, min(estimates[-1] / 2, estimates[-1] - 2 * _NARROW_GAP)
    )

    intervals = []
    n_covered = 0
    high = estimates[0] * 1.01
    for rank in ranks + 1:
        if n_covered >= n_eigenvalues:
            break
        should_split = (
            rank >= min(n_eigenvalues, n_covered + slice_size)
            or estimates[rank] < estimates[n_covered] / 2
        )
        if should_split and estimates[rank - 1] - estimates[rank] > max(
            _NARROW_GAP, 1e-6 * estimates[rank]
        ):
            low = (estimates[rank - 1] + estimates[rank]) / 2
            centre = (low + high) / 2
            search_radius = _SUBSPACE_OVERSAMPLING * (high - low) / 2
            subspace_dim = min(
                inertia.between(centre - search_radius, centre + search_radius) + 2,
                len(matrix),
            )
            intervals.append(
                Interval(low, high, inertia.between(low, high), subspace_dim)
            )
            n_covered, high = rank, low
    return intervals


def compute_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues in an interval and their unit eigenvectors as rows. The matrix norm must be at most 1.

    Integrating the resolvent around the interval projects a trial subspace onto the target eigenspace, and
    Rayleigh-Ritz extracts the eigenpairs. This repeats until the number of converged pairs equals the inertia count.
    """
    size = len(matrix)
    centre = (interval.low + interval.high) / 2
    radius = (interval.high - interval.low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    # Integrate over the upper half of the contour only; the lower half contributes its complex conjugate.
    contour_offsets = radius * np.exp(0.5j * np.pi * (nodes + 1))
    tolerance = 16 * np.sqrt(size) * np.finfo(float).eps * np.linalg.norm(matrix)

    basis = np.random.default_rng(0).standard_normal((size, interval.width))
    for _ in range(_MAX_ITERATIONS):
        terms = (
            offset * np.linalg.solve((centre + offset) * np.eye(size) - matrix, basis)
            for offset in contour_offsets
        )
        basis, _ = np.linalg.qr(
            sum(weight / 2 * term.real for weight, term in zip(weights, terms))
        )
        ritz_values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        residuals = np.linalg.norm(matrix @ basis - basis * ritz_values, axis=0)
        is_converged = (
            (residuals <= tolerance)
            & (ritz_values > interval.low)
            & (ritz_values <= interval.high)
        )
        if is_converged.sum() == interval.count:
            return ritz_values[is_converged], basis.T[is_converged]
    raise ArithmeticError(f"Found {is_converged.sum()} eigenpairs in {interval}.")
