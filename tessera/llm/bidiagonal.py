"""Singular values and right singular vectors of a small square matrix, by way of a bidiagonal one."""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
# Squared singular values that lie relatively closer than this share one group of directions.
CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reduce a square matrix by Householder reflections from both sides.

    Returns the diagonal, the elements above it, and the product of the reflections from the
    right: ``matrix @ right`` has the bidiagonal matrix's singular values and directions.
    """
    work, size = np.array(matrix, float), len(matrix)
    right = np.eye(size)

    def reflection(x: np.ndarray) -> np.ndarray | None:
        norm = np.linalg.norm(x)
        if norm == 0 or not np.any(x[1:]):
            return None
        x = x / norm
        x[0] += np.copysign(1.0, x[0])
        return x / np.linalg.norm(x)

    for k in range(size - 1):
        v = reflection(work[k:, k])
        if v is not None:
            work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        v = reflection(work[k, k + 1:])
        if v is not None:
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step with a shift, or None if the shift was too large."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, across in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + across)
        ratio = q[i + 1] / new_q[i]
        new_e.append(across * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first, by the dqds algorithm.

    Each step shifts by a lower bound of the smallest value, so values appear at the end one
    by one, smallest first, each to high relative accuracy.  Values below about 1e-30 of the
    largest are not told apart from zero.
    """
    top = float(max(np.max(diagonal**2, initial=0), np.max(above**2, initial=0)))
    if top == 0:
        return np.zeros(len(diagonal))
    q = [max(float(x) / top, 1e-32) for x in diagonal**2]
    e = [max(float(x) / top, 1e-64) for x in above**2]
    found, shifted = [], 0.0
    while q:
        if len(q) > 1 and e[-1] > EPS**2 * (shifted + q[-1]):
            if q[0] < q[-1]:  # the smallest value should be last
                q, e = q[::-1], e[::-1]
            # The inverse of the matrix has the squared Frobenius norm ``total``.
            total = column = 1 / q[0]
            for i, across in enumerate(e):
                column = (1 + across * column) / q[i + 1]
                total += column
            shift = (1 - 4 * len(q) * EPS) / total
            while (step := _shifted_step(q, e, shift)) is None:
                shift = shift / 2 if shift > 1e-40 else 0.0
            q, e = [max(x, 1e-60) for x in step[0]], [max(x, 1e-100) for x in step[1]]
            shifted += shift
        else:
            found.append((shifted + q.pop()) * top)
            e = e[:-1]
    return np.sort(found)[::-1]


class _Twisted:
    """Twisted factorisation of ``B'B - value``, for an upper bidiagonal B without zeros.

    Elimination runs from both ends and meets at the row where the pivot is smallest, which is
    where the direction that belongs to the value is large.
    """

    def __init__(self, squares: list[float], ratios: list[float], value: float):
        size = len(squares)
        tiny = EPS**2 * max(squares)
        s, p = -value, squares[-1] - value
        down, low, sums = [], [], [s]
        for i in range(size - 1):
            pivot = s + squares[i]
            pivot = pivot if abs(pivot) > tiny else tiny
            down.append(pivot)
            low.append(squares[i] * ratios[i] / pivot)
            s = low[i] * ratios[i] * s - value
            sums.append(s)
        up, high, rests = [0.0] * size, [0.0] * size, [0.0] * size
        rests[-1] = p
        for i in range(size - 2, -1, -1):
            pivot = squares[i] * ratios[i] ** 2 + p
            if abs(pivot) <= tiny:
                p, pivot = p + tiny - pivot, tiny
            up[i + 1] = pivot
            high[i] = ratios[i] * squares[i] / pivot
            p = p * squares[i] / pivot - value
            rests[i] = p
        meeting = [a + b + value for a, b in zip(sums, rests)]
        self.at = min(range(size), key=lambda i: abs(meeting[i]))
        middle = meeting[self.at]
        self.pivots = np.array([*down[:self.at], middle if abs(middle) > tiny else tiny, *up[self.at + 1:]])
        self.low, self.high = low, high

    def solve(self, right: np.ndarray) -> np.ndarray:
        """Solve for ``right`` and scale the result to length 1."""
        x, at = right.tolist(), self.at
        for i in range(at):
            x[i + 1] -= self.low[i] * x[i]
        for i in range(len(x) - 1, at, -1):
            x[i - 1] -= self.high[i - 1] * x[i]
        x = (np.array(x) / self.pivots).tolist()
        for i in range(at - 1, -1, -1):
            x[i] -= self.low[i] * x[i + 1]
        for i in range(at, len(x) - 1):
            x[i + 1] -= self.high[i] * x[i]
        x = np.array(x)
        x /= np.abs(x).max()
        return x / np.linalg.norm(x)


def right_directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, for squared singular values given largest first.

    A value that stands apart needs one solution of its twisted factorisation.  Directions of
    values that lie close together are kept at right angles while they are solved again.
    """
    top = max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    safe = np.where(np.abs(diagonal) > 1e-16 * top, diagonal, 1e-16 * top)
    squares, ratios = (safe**2).tolist(), (above / safe[:-1]).tolist()
    rng, found, first = np.random.default_rng(0), np.zeros((len(diagonal), len(values))), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLOSE * values[i - 1]:
            first = i
        factors = _Twisted(squares, ratios, float(value))
        start = np.zeros(len(diagonal))
        start[factors.at] = 1
        x = factors.solve(start)
        near = found[:, first:i]
        for _ in range(3 if i > first else 0):
            x = x - near @ (near.T @ x)
            if np.linalg.norm(x) < 1e-8:
                x = rng.standard_normal(len(x))
                x -= near @ (near.T @ x)
            x = factors.solve(x / np.linalg.norm(x))
        x = x - near @ (near.T @ x)
        found[:, i] = x / np.linalg.norm(x)
    return found
