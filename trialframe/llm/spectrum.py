"""Eigendecompositions that grow by rank-one updates, for covariances of vectors that don't fit one task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps
#: Smallest distance of an eigenvalue from its pole, as a share of the interval, as a logarithm.
_CLOSEST = -90.0


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve the secular equation ``1 + sum(weights / (poles - x)) = 0`` for all of its solutions.

    Poles rise and weights are positive, so there is one solution above each pole. Returns the matrix of
    solution minus pole (poles in rows), exact even where a solution nearly touches a pole.
    """
    gaps = np.append(np.diff(poles), weights.sum() * (1 + 8 * _EPS))
    middle = poles + gaps / 2
    upper_half = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(axis=0) < 0
    upper_half[-1] = False
    near = np.arange(len(poles)) + upper_half  # the pole that the solution is measured from
    side = np.where(upper_half, -1.0, 1.0)
    offsets = poles[:, None] - poles[near]
    widest = np.log(np.where(np.arange(len(poles)) == len(poles) - 1, gaps, gaps / 2))
    low, high = widest + _CLOSEST, widest.copy()
    for _ in range(62):
        half = (low + high) / 2
        below = 1 + (weights[:, None] / (offsets - side * np.exp(half))).sum(axis=0) < 0
        further = below != upper_half
        low, high = np.where(further, half, low), np.where(further, high, half)
    return side * np.exp((low + high) / 2) - offsets


def rank_one_update(values: np.ndarray, vectors: np.ndarray, weight: float, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (in columns) of a matrix after adding ``weight * vector vector^T``.

    Directions without a share in the vector are left alone (deflation); so is all but one
    direction of equal eigenvalues, after turning them.
    """
    length = np.linalg.norm(vector)
    if not weight * length > 0:
        return values, vectors
    shares = vectors.T @ vector
    rest = vector - vectors @ shares
    again = vectors.T @ rest
    shares, rest = shares + again, rest - vectors @ again
    beyond = np.linalg.norm(rest)
    if beyond > 64 * _EPS * length and len(values) < len(vector):
        values, shares = np.append(values, 0.0), np.append(shares, beyond)
        vectors = np.column_stack([vectors, rest / beyond])
    order = np.argsort(values)
    values, vectors, shares = values[order], vectors[:, order], shares[order]
    least = 8 * _EPS * max(values[-1], weight * length**2)
    for i in np.flatnonzero(np.diff(values) <= least):
        size = np.hypot(shares[i], shares[i + 1])
        if size > 0:
            turn = np.array([[shares[i + 1], shares[i]], [-shares[i], shares[i + 1]]]) / size
            vectors[:, i : i + 2] = vectors[:, i : i + 2] @ turn
            shares[i], shares[i + 1] = 0, size
    live = np.flatnonzero(weight * np.abs(shares) * length > least)
    if len(live):
        poles = values[live]
        above = _roots(poles, weight * shares[live] ** 2)
        # Weights for which the found solutions are exact keep the eigenvectors at right angles.
        row, column = np.indices((len(live), len(live) - 1))
        exact = above[:, -1] * np.prod(above[:, :-1] / (poles[column + (column >= row)] - poles[row]), axis=1)
        turn = np.copysign(np.sqrt(np.abs(exact)), shares[live])[:, None] / above
        values[live] = poles + np.diagonal(above)
        vectors[:, live] = vectors[:, live] @ (turn / np.linalg.norm(turn, axis=0))
    return values, vectors


@dataclass
class Spectrum:
    """What is known of some integer vectors: number, exact sums, and the eigenpairs of their scatter around the mean."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(0), np.zeros((size, 0)))

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Integer vectors minus the mean, whose whole part is taken off without rounding."""
        whole, rest = np.divmod(self.sums, self.count)
        return (rows - whole) - rest / self.count

    def update(self, weight: float, vector: np.ndarray) -> None:
        self.values, self.vectors = rank_one_update(self.values, self.vectors, weight, vector)

    def _shift(self, count: int, sums: np.ndarray) -> None:
        """Count vectors whose own scatter has been added: what is left is the distance of the means."""
        if self.count:
            distance = Spectrum(count, sums, self.values, self.vectors).centred(self.sums // self.count) + self.sums % self.count / self.count
            self.update(self.count * count / (self.count + count), distance)
        self.count, self.sums = self.count + count, self.sums + sums

    def add(self, rows: np.ndarray) -> None:
        """Add a block of integer vectors.

        More vectors than dimensions are first turned into as many rows as dimensions with the same scatter.
        """
        if len(rows):
            sums = rows.sum(axis=0)
            own = Spectrum(len(rows), sums, self.values, self.vectors).centred(rows)
            for vector in np.linalg.qr(own, mode="r") if len(own) > own.shape[1] else own:
                self.update(1.0, vector)
            self._shift(len(rows), sums)

    def merge(self, other: Spectrum) -> None:
        """Add another spectrum, one eigenpair after the other."""
        if other.count:
            for value, vector in zip(other.values, other.vectors.T):
                self.update(float(value), vector)
            self._shift(other.count, other.sums)

    def basis(self) -> np.ndarray:
        """The eigenvectors, completed to all dimensions, in columns."""
        return np.linalg.qr(np.column_stack([self.vectors[:, ::-1], np.eye(len(self.sums))]))[0]
