"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of a shifted matrix has the eigenvalues 1 and -1 only, so it
gives the projectors onto the eigenvectors above and below the shift. The matrix splits
into two smaller ones on these subspaces, which are split in turn. Polar factors come
from dynamically weighted Halley iterations, computed with QR factorisations alone.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray | None:
    """The orthogonal factor of a symmetric matrix; None where an eigenvalue is as good as zero."""
    n = len(a)
    x = a / np.linalg.norm(a)
    try:
        least = 1 / np.linalg.norm(np.linalg.inv(x))          # no singular value is smaller
    except np.linalg.LinAlgError:
        return None
    if not least > 1e-13:
        return None
    for _ in range(60):
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        first = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root))
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(n)]))
        after = second / third * x + (first - second / third) / np.sqrt(third) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        least = min(1.0, least * (first + second * square) / (1 + third * square))
        moved, x = np.linalg.norm(after - x), after
        if moved <= 10 * _EPS ** (1 / 3) and abs(1 - least) < 10 * _EPS:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces, larger eigenvalues first."""
    n = len(a)
    middle, spread = np.trace(a) / n, np.linalg.norm(a - np.trace(a) / n * np.eye(n))
    candidates = [np.median(np.diag(a)), middle]
    candidates += [middle + spread * t for t in np.random.default_rng(n).uniform(-1, 1, 20) / np.sqrt(n)]
    for shift in candidates:
        factor = polar_factor(a - shift * np.eye(n))
        if factor is None:
            continue
        above = (factor + np.eye(n)) / 2
        rank = int(round(np.trace(above)))
        if 0 < rank < n:
            # One step of subspace iteration from the projector's largest columns.
            order = np.argsort(-np.diag(above), kind="stable")
            q, _ = np.linalg.qr(above[:, order[:rank]])
            basis, _ = np.linalg.qr(np.hstack([above @ q, np.eye(n)]))
            return basis[:, :rank], basis[:, rank:n]
    raise ArithmeticError("no shift splits the matrix")


def symmetric_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, and unit eigenvectors as columns.

    Of each vector the largest entry is positive. Equal eigenvalues get any orthonormal
    basis of their subspace.
    """
    scale = np.linalg.norm(a)
    values, vectors = [], []

    def divide(basis: np.ndarray) -> None:
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        n = len(part)
        if n == 1 or np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= 4 * n * _EPS * scale:
            values.extend(np.diag(part))
            vectors.append(basis)
            return
        for half in _split(part):
            divide(basis @ half)

    if len(a):
        divide(np.eye(len(a)))
    if not values:
        return np.empty(0), np.empty((0, 0))
    order = np.argsort(-np.array(values), kind="stable")
    vectors = np.hstack(vectors)[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]
    return np.array(values)[order], vectors * np.sign(largest)
