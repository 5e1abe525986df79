"""Singular values and right singular vectors of a small square matrix, by qd transforms.

Householder reflections bring the matrix to two diagonals. The differential qd algorithm
with shifts (dqds) finds all singular values to high relative accuracy, and twisted
factorisations give the vectors, each from the elimination that starts at its largest entry.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection maps ``x`` to a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    norm = np.linalg.norm(v)
    return v / norm if norm else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor ``v``: ``matrix = u @ b @ v.T`` with orthogonal ``u``, ``v``."""
    a = np.array(matrix, float)
    n = len(a)
    v = np.eye(n)
    for i in range(n):
        h = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(h, h @ a[i:, i:])
        if i + 2 < n:
            h = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ h, h)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform; also the quantities ``d``, all above zero if ``shift`` is below every eigenvalue."""
    new_q, new_e, ds, d = [], [], [], q[0] - shift
    for i, off in enumerate(e):
        ds.append(d)
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[i] if new_q[i] else np.inf
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*ds, d]


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first."""
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        # Without a shift the d are the inverses of the diagonal of the inverse, whose trace bounds the lowest value.
        ds = _qd_step(q, e, 0.0)[2]
        shift = 1 / sum(1 / d for d in ds) if min(ds) > 0 else 0.0
        step = _qd_step(q, e, shift)
        while shift and not min(step[2]) >= 0:
            shift = shift / 2 if shift > _EPS * q[-1] else 0.0
            step = _qd_step(q, e, shift)
        q, e, shifted = step[0], step[1], shifted + shift
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of ``b.T @ b`` for an eigenvalue ``value``, with ``b`` bidiagonal."""
    n, square, ratio = len(diagonal), diagonal**2, upper / diagonal[:-1]
    tiny = np.finfo(float).tiny
    down, up = np.empty(n - 1), np.empty(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = (s[i] + square[i]) or tiny
        down[i] = square[i] * ratio[i] / pivot
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    p[-1] = square[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = (square[i] * ratio[i] ** 2 + p[i + 1]) or tiny
        up[i] = square[i] * ratio[i] / pivot
        p[i] = p[i + 1] * square[i] / pivot - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def _settle(b: np.ndarray, value: float, z: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """An eigenvector for ``value`` at right angles to those ``earlier`` ones that share it almost or exactly."""
    shifted = b.T @ b - (value + 4 * _EPS * np.linalg.norm(b) ** 2) * np.eye(len(b))
    z = z - earlier.T @ (earlier @ z)
    if np.linalg.norm(z) < 0.5:
        z = np.random.default_rng(len(earlier)).normal(size=len(b))
    for _ in range(4):
        z = z - earlier.T @ (earlier @ z)
        z = np.linalg.solve(shifted, z / np.linalg.norm(z))
        z = z - earlier.T @ (earlier @ z)
        z = z / np.linalg.norm(z)
    return z


def singular_directions(matrix: np.ndarray, most: int, least_share: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest singular values of ``matrix`` and their right singular vectors, as rows.

    Values below ``least_share`` of the largest count as zero and are left out.
    """
    diagonal, upper, v = bidiagonalise(matrix)
    largest = max(np.abs(diagonal).max(initial=0.0), np.abs(upper).max(initial=0.0))
    if not largest:
        return np.empty(0), np.empty((0, len(v)))
    # Exact zeros would divide by zero; this much is far below what the matrix is known to.
    floor = largest * _EPS**1.5
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    upper = np.where(np.abs(upper) < floor, floor, upper)
    values = dqds(diagonal, upper)
    values = values[values > least_share**2 * values[0]][:most]
    b, rows = np.diag(diagonal) + np.diag(upper, 1), []
    for i, value in enumerate(values):
        z = twisted_vector(diagonal, upper, value) if len(v) > 1 else np.ones(1)
        close = [rows[j] for j in range(i) if values[j] - value < 1e-6 * value]
        rows.append(_settle(b, value, z, np.array(close)) if close else z)
    return np.sqrt(values), np.array(rows) @ v.T
