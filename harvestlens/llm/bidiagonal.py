"""Principal directions of a triangular factor by way of a bidiagonal matrix.

Householder reflections bring the factor to upper bidiagonal form, the
differential quotient-difference algorithm with shifts finds its singular
values to high relative accuracy, and a twisted factorisation for each wanted
value gives its direction.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector ``v`` so that ``x - 2 v (v . x)`` is ``(value, 0, 0, ...)``, and that value."""
    size = np.linalg.norm(x)
    if size == 0:
        return np.zeros_like(x), 0.0
    v = x / size
    value = -1.0 if v[0] >= 0 else 1.0
    v[0] -= value
    return v / np.linalg.norm(v), value * size


def bidiagonalise(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' square V``, and the orthogonal ``V``."""
    a, n = square.copy(), len(square)
    right = np.eye(n)
    diagonal, upper = np.zeros(n), np.zeros(max(n - 1, 0))
    for k in range(n):
        v, diagonal[k] = _reflector(a[k:, k])
        a[k:, k + 1 :] -= 2 * np.outer(v, v @ a[k:, k + 1 :])
        if k + 1 < n:
            v, upper[k] = _reflector(a[k, k + 1 :])
            a[k + 1 :, k + 1 :] -= 2 * np.outer(a[k + 1 :, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return diagonal, upper, right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step of the algorithm; None if the shift exceeds the least squared value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        top = d + off
        ratio = q[k + 1] / top if top else 0.0
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift if top else q[k + 1] - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, greatest first."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            if len(q) == 1:
                found.append(q.pop() + moved)
                break
            # An off-diagonal that no longer matters parts the matrix in two.
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS**2 * (q[k] + q[k + 1] + moved)), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if q[0] < q[-1]:  # small values leave at the end
                q, e = q[::-1], e[::-1]
            # The least value of the last two rows bounds the least of all from above.
            a, b, c = q[-2], e[-1], q[-1]
            middle = (a + b + c) / 2
            least = a * c / (middle + max(middle**2 - a * c, 0.0) ** 0.5)
            for shift in (least * (1 - 4 * EPS), least / 2, least / 16, 0.0):
                step = _shifted(q, e, shift)
                if step:
                    (q, e), moved = step, moved + shift
                    break
    return np.sort(np.array(found))[::-1]


def _direction(main: np.ndarray, side: np.ndarray, value: float, others: np.ndarray) -> np.ndarray:
    """Unit eigenvector of a symmetric tridiagonal matrix for a known eigenvalue, orthogonal to ``others``.

    Factorisations from the top and from the bottom meet at the row where they
    leave the least, which gives the vector without further iteration.
    """
    n, tiny = len(main), EPS**2 * (np.abs(main).max() + np.abs(side).max(initial=0))
    down, up = main - value, main - value
    for k in range(1, n):
        down[k] -= side[k - 1] ** 2 / (down[k - 1] or tiny)
    for k in range(n - 2, -1, -1):
        up[k] -= side[k] ** 2 / (up[k + 1] or tiny)
    left_over = np.abs(down + up - (main - value))
    best, best_size = np.zeros(n), -1.0
    for twist in np.argsort(left_over, kind="stable"):
        z = np.zeros(n)
        z[twist] = 1.0
        for k in range(twist - 1, -1, -1):
            z[k] = -side[k] * z[k + 1] / (down[k] or tiny)
        for k in range(twist + 1, n):
            z[k] = -side[k - 1] * z[k - 1] / (up[k] or tiny)
        z /= np.linalg.norm(z)
        for _ in range(2):
            z -= others.T @ (others @ z)
        size = np.linalg.norm(z)
        if size > best_size:
            best, best_size = z / (size or 1.0), size
        # Equal eigenvalues can give a direction that is already taken.
        if size > 0.5:
            break
    return best


def principal_directions(square: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of ``square' square``, at most ``most``, and their unit directions as rows.

    Values that are zero to working precision are left out.
    """
    diagonal, upper, right = bidiagonalise(square)
    values = squared_singular_values(diagonal, upper)
    values = values[:most][values[:most] > len(square) * EPS * values[:1].sum()]
    main = diagonal**2
    main[1:] += upper**2
    side = diagonal[:-1] * upper
    found = np.zeros((0, len(square)))
    for value in values:
        found = np.vstack([found, _direction(main, side, value, found)])
    return values, found @ right.T
