"""Leading eigenvalues and eigenvectors of a covariance matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

# Halvings of an interval at most: enough to reach neighbouring doubles.
MOST_HALVINGS = 128


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and next diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    work = matrix.astype(float).copy()
    for k in range(len(work) - 2):
        column = work[k + 1 :, k].copy()
        column[0] += np.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(column)
        if length:
            column /= length
            work[k + 1 :] -= 2 * np.outer(column, column @ work[k + 1 :])
            work[:, k + 1 :] -= 2 * np.outer(work[:, k + 1 :] @ column, column)
    return np.diag(work).copy(), np.diag(work, 1).copy()


class Spectrum:
    """Counts eigenvalues on either side of any shift, by the signs of the pivots of an LDLᵀ factorisation."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.size = float(np.abs(matrix).sum(1).max(initial=0))
        diagonal, beside = _tridiagonal(matrix)
        self._rows = list(zip(diagonal.tolist(), [0.0, *(beside**2).tolist()]))
        self._least = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, self.size)

    def above(self, shift: float) -> int:
        """How many eigenvalues are greater than ``shift``: positive pivots of the shifted matrix (Sylvester's law of inertia)."""
        count, pivot = 0, 1.0
        for diagonal, square in self._rows:
            pivot = diagonal - shift - square / pivot
            if abs(pivot) < self._least:
                pivot = -self._least
            count += pivot > 0
        return count

    def isolate(self, number: int, low: float, high: float) -> tuple[float, float]:
        """Halve an interval until eigenvalue ``number`` (from 1, by falling value) is alone in it and its neighbours are further off.

        Eigenvalues that are equal in double precision end in an interval of that width.
        """
        for _ in range(MOST_HALVINGS):
            width = high - low
            alone = self.above(low - width) == number and self.above(high + width) == number - 1
            if alone or width <= 4 * np.finfo(float).eps * self.size:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= number else (low, middle)
        return low, high


def _refined(matrix: np.ndarray, low: float, high: float, found: np.ndarray, size: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, at right angles to the vectors already found."""
    value = (low + high) / 2
    vector = np.random.default_rng(found.shape[1]).normal(size=len(matrix))
    eye, slack = np.eye(len(matrix)), np.finfo(float).eps * size
    for step in range(12):
        shift = value if step > 1 else (low + high) / 2
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + 4 * slack) * eye, vector)
        for _ in range(2):
            vector /= np.linalg.norm(vector)
            vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        before, value = value, min(max(float(vector @ matrix @ vector), low), high)
        if step > 2 and abs(value - before) <= slack:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues in falling order, and their unit eigenvectors as columns.

    Inertia counts isolate each eigenvalue by its number, Rayleigh quotient
    iteration finds it and its vector to double precision, and a last count on
    both sides certifies the number. Eigenvalues that rounding cannot tell from
    0 are left out. Equal eigenvalues get some vectors at right angles.
    """
    spectrum = Spectrum(matrix)
    slack = 16 * len(matrix) * np.finfo(float).eps * spectrum.size
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(most, spectrum.above(slack)) + 1):
        low, high = spectrum.isolate(number, 0.0, 2 * spectrum.size)
        value, vector = _refined(matrix, low, high, vectors, spectrum.size)
        if not spectrum.above(value - slack) >= number > spectrum.above(value + slack):
            raise ArithmeticError(f"eigenvalue {number} was not found at {value}")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
