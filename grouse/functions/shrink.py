"""Group shrink in eigen coordinates, vectorised over many groups.

For one group with Gram ``G = V diag(lam) V'`` and correlation ``q = A'v``, the
minimiser of ``0.5*||A x - v||^2 + mu*||x||_2`` is zero when ``||q|| <= mu``;
otherwise ``x = (G + nu*I)^-1 q`` for the one ``nu > 0`` with ``nu*||x|| = mu``.
In eigen coordinates ``a = V'q`` this is ``y = a / (lam + nu)``, ``x = V y``,
and ``||x|| = ||y||``, so each bisection step costs ``O(p)`` instead of a solve.

``nu`` is bracketed by ``[mu*lam_min, mu*lam_max] / (||q|| - mu)``, which
scales with the data, and found by geometric bisection to full precision.
At ``mu = 0`` the result is the least-norm least-squares solution.
"""

from __future__ import annotations

import numpy as np

# Bisection steps on log(nu); the bracket spans at most ~70 orders of magnitude.
BISECTION_STEPS = 90
# Eigenvalues below this fraction of a group's largest count as zero.
RANK_TOLERANCE = 1e-12


def shrink_eigen(lam: np.ndarray, a: np.ndarray, mu: float) -> tuple[np.ndarray, np.ndarray]:
    """Shrink many groups at once.

    ``lam`` and ``a`` are ``(groups, r)`` arrays (pad short groups with zeros in
    both). Returns ``y`` of the same shape and the per-group ``nu`` (0 for a
    zero group).
    """
    lam = np.maximum(np.asarray(lam, dtype=float), 0.0)
    a = np.asarray(a, dtype=float)
    top = lam.max(axis=1, keepdims=True) if lam.size else np.zeros((lam.shape[0], 1))
    ranked = lam > RANK_TOLERANCE * np.maximum(top, np.finfo(float).tiny)
    qn = np.sqrt(np.sum(a * a, axis=1))
    nu = np.zeros(lam.shape[0])
    if mu <= 0.0:
        y = np.where(ranked, a / np.where(ranked, lam, 1.0), 0.0)
        return y, nu
    active = qn > mu
    y = np.zeros_like(a)
    if not active.any():
        return y, nu
    la, aa, qa = lam[active], a[active], qn[active]
    big = np.where(ranked[active], la, np.inf).min(axis=1)
    lam_min = np.where(np.isfinite(big), big, 0.0)
    lam_max = la.max(axis=1)
    hi = np.maximum(mu * lam_max / (qa - mu), np.finfo(float).tiny)
    lo = np.maximum(mu * lam_min / (qa - mu), hi * 1e-30)
    for _ in range(BISECTION_STEPS):
        mid = np.sqrt(lo * hi)
        f = mid * np.sqrt(np.sum((aa / (la + mid[:, None])) ** 2, axis=1)) - mu
        below = f < 0
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    root = np.sqrt(lo * hi)
    y[active] = aa / (la + root[:, None])
    nu[active] = root
    return y, nu


def group_shrink_dense(gram: np.ndarray, q: np.ndarray, mu: float) -> np.ndarray:
    """Shrink one group given its Gram and correlation: returns ``x``."""
    lam, vecs = np.linalg.eigh(gram)
    y, _ = shrink_eigen(lam[None, :], (vecs.T @ q)[None, :], mu)
    return vecs @ y[0]


def ridge_solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matrix y = rhs``; least-norm least squares when singular."""
    lam, vecs = np.linalg.eigh((matrix + matrix.T) / 2.0)
    top = np.max(np.abs(lam)) if lam.size else 0.0
    keep = np.abs(lam) > RANK_TOLERANCE * max(top, np.finfo(float).tiny) * max(1, lam.size)
    c = vecs.T @ rhs
    y = np.where(keep, c / np.where(keep, lam, 1.0), 0.0)
    return vecs @ y
