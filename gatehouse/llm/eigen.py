"""Leading eigenvalues and eigenvectors of a symmetric matrix, by way of a tridiagonal one."""

from __future__ import annotations

import numpy as np


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and orthogonal q of a = q t q', by Householder reflections."""
    a, q = np.array(a, float), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        if not v[1:].any():
            continue
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value: the sign changes of its Sturm sequence."""
    below, pivot = np.zeros(len(values), int), np.ones(len(values))
    smallest = np.finfo(float).tiny / np.finfo(float).eps
    for d, s in zip(diagonal, np.concatenate([[0.0], side * side])):
        pivot = d - values - s / pivot
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, n: int) -> np.ndarray:
    """The n largest eigenvalues, falling, each halved in until no double lies between its bounds."""
    reach = np.abs(np.concatenate([[0.0], side])) + np.abs(np.concatenate([side, [0.0]]))
    wanted = len(diagonal) - 1 - np.arange(n)
    low, high = np.full(n, (diagonal - reach).min()), np.full(n, (diagonal + reach).max())
    low, high = low - np.spacing(np.abs(low)) - 1e-300, high + np.spacing(np.abs(high)) + 1e-300
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, side, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_eigenpairs(a: np.ndarray, n: int, steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The n largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Vectors come from inverse iteration; those of close eigenvalues are made orthogonal to each other in every step.
    """
    n = min(n, len(a))
    scale = np.abs(a).max(initial=0.0)
    if not scale:
        return np.zeros(n), np.eye(len(a))[:, :n]
    diagonal, side, q = tridiagonal(a / scale)
    values = leading_eigenvalues(diagonal, side, n)
    t = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    size = np.abs(t).sum(1).max()
    vectors = np.random.default_rng(11).normal(size=(len(a), n))
    for k in range(n):
        close = vectors[:, :k][:, values[:k] - values[k] < 1e-3 * size]
        # Slightly off the eigenvalue, and a little more for each one equal to it, so that the matrix can be solved.
        shifted = t - (values[k] + (2 + close.shape[1]) * np.finfo(float).eps * size) * np.eye(len(a))
        for _ in range(steps):
            v = np.linalg.solve(shifted, vectors[:, k] / np.linalg.norm(vectors[:, k]))
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= close @ (close.T @ v)
            vectors[:, k] = v / np.linalg.norm(v)
    return values * scale, q @ vectors
