"""ADMM for the group lasso (feature-split "sharing" form).

Minimise ``0.5*||sum_g A_g x_g - b||^2 + penalty * sum_g ||x_g||_2``.

One iteration, all state starting at zero:

====================  ==============================================
group target          ``v_g = A_g x_g + z - abar - u``
coefficients          ``x_g = shrink(A_g, v_g, penalty/rho)``
mean contribution     ``abar = sum_g A_g x_g / N``
relaxation            ``h = alpha*abar + (1-alpha)*z``
shared estimate       ``z = (b + rho*(h + u)) / (N + rho)``
dual                  ``u = u + h - z``
group copy            ``z_g = A_g x_g + z - abar``
====================  ==============================================

with ``r = sqrt(N)*||z - abar||``, ``s = rho*sqrt(sum_g ||A_g'(z_g - z_g_prev)||^2)``,
``eps_pri = sqrt(n)*abs_tol + rel_tol*max(sqrt(sum ||A_g x_g||^2), sqrt(sum ||z_g||^2))``,
``eps_dual = sqrt(n)*abs_tol + rel_tol*rho*sqrt(sum_g ||A_g'u||^2)`` and the logged
objective ``0.5*||N z - b||^2 + penalty*sum ||x_g||``. The fit stops at the first
iteration where **both** residuals are within tolerance, or at the cap.

The iteration runs on a :class:`SharedSpace`, a bounded summary of the data
that Spark computes in one pass (see :mod:`grouse.plans.summary`). Each
group's coefficients live in the eigenbasis of its Gram, ``x_g = V_g y_g``;
there ``A_g' A_g x_g`` is ``lam_g * y_g`` and every shrink is ``O(p)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from grouse.functions.shrink import shrink_eigen


class SharedSpace:
    """The linear algebra a fit needs, over some representation of R^m.

    ``lam``: ``(N, r)`` Gram eigenvalues per group (zero padded).
    ``b``: the response as a shared vector. ``n``: feature count.
    """

    lam: np.ndarray
    b: np.ndarray
    n: int

    @property
    def num_groups(self) -> int:
        return self.lam.shape[0]

    def metric(self, w: np.ndarray) -> np.ndarray:
        """``M w`` such that ``<w1, w2> = w1 . M w2`` in observation space."""
        raise NotImplementedError

    def project(self, mw: np.ndarray) -> np.ndarray:
        """``V_g' A_g' w`` for every group, given ``M w``: ``(N, r)``."""
        raise NotImplementedError

    def combine(self, y: np.ndarray) -> np.ndarray:
        """``sum_g A_g V_g y_g`` as a shared vector."""
        raise NotImplementedError


@dataclass
class Settings:
    penalty: float
    rho: float
    alpha: float = 1.0
    max_iters: int = 100
    abs_tol: float = 1e-4
    rel_tol: float = 1e-2

    def check(self) -> None:
        if not (self.rho > 0):
            raise ValueError(f"rho must be positive, got {self.rho}")
        if not (self.penalty >= 0):
            raise ValueError(f"penalty must be non-negative, got {self.penalty}")
        if not (0 < self.alpha <= 2):
            raise ValueError(f"alpha must lie in (0, 2], got {self.alpha}")
        if self.max_iters < 1:
            raise ValueError(f"max_iters must be at least 1, got {self.max_iters}")
        if self.abs_tol < 0 or self.rel_tol < 0:
            raise ValueError("tolerances must be non-negative")


@dataclass
class State:
    """Iterate after ``iteration`` steps: ``y`` per group, shared ``z`` and ``u``."""

    iteration: int
    y: np.ndarray
    z: np.ndarray
    u: np.ndarray


@dataclass
class FitResult:
    state: State
    history: list[dict] = field(default_factory=list)
    converged: bool = False

    @property
    def iterations(self) -> int:
        return self.state.iteration

    def group_norms(self) -> np.ndarray:
        return np.sqrt(np.sum(self.state.y ** 2, axis=1))


HISTORY_COLUMNS = ["iter", "r_norm", "eps_pri", "s_norm", "eps_dual", "objective"]


def zero_state(space: SharedSpace) -> State:
    return State(0, np.zeros_like(space.lam), np.zeros_like(space.b), np.zeros_like(space.b))


def admm(space: SharedSpace, settings: Settings, start: State | None = None, on_iteration=None) -> FitResult:
    """Run ADMM from ``start`` (zeros when absent) until the stop rule.

    ``on_iteration(state, row)`` is called after every iteration, for saving
    progress; a run resumed from a saved state continues exactly as the
    uninterrupted run would.
    """
    settings.check()
    lam, b = space.lam, space.b
    big_n, n = space.num_groups, space.n
    rho, alpha, mu = settings.rho, settings.alpha, settings.penalty / settings.rho
    root_n = math.sqrt(n)
    state = start or zero_state(space)
    y, z, u = state.y.copy(), state.z.copy(), state.u.copy()
    abar = space.combine(y) / big_n
    d = z - abar
    pd = space.project(space.metric(d))
    pu = space.project(space.metric(u))
    history: list[dict] = []
    converged = False
    t = state.iteration
    while t < settings.max_iters:
        t += 1
        a = lam * y + pd - pu
        y_new, _ = shrink_eigen(lam, a, mu)
        abar = space.combine(y_new) / big_n
        h = alpha * abar + (1.0 - alpha) * z
        z = (b + rho * (h + u)) / (big_n + rho)
        u = u + h - z
        d_new = z - abar
        md = space.metric(d_new)
        pd_new = space.project(md)
        pu = space.project(space.metric(u))
        e = lam * (y_new - y) + pd_new - pd
        s_norm = rho * math.sqrt(float(np.sum(e * e)))
        dd = float(d_new @ md)
        r_norm = math.sqrt(big_n * max(dd, 0.0))
        fit_sq = float(np.sum(lam * y_new * y_new))
        copies_sq = fit_sq + 2.0 * big_n * float(abar @ md) + big_n * dd
        eps_pri = root_n * settings.abs_tol + settings.rel_tol * math.sqrt(max(fit_sq, copies_sq, 0.0))
        eps_dual = root_n * settings.abs_tol + settings.rel_tol * rho * math.sqrt(float(np.sum(pu * pu)))
        err = big_n * z - b
        loss = 0.5 * float(err @ space.metric(err))
        objective = loss + settings.penalty * float(np.sum(np.sqrt(np.sum(y_new * y_new, axis=1))))
        row = {
            "iter": t,
            "r_norm": r_norm,
            "eps_pri": eps_pri,
            "s_norm": s_norm,
            "eps_dual": eps_dual,
            "objective": objective,
        }
        history.append(row)
        y, pd = y_new, pd_new
        state = State(t, y.copy(), z.copy(), u.copy())
        if on_iteration is not None:
            on_iteration(state, row)
        if r_norm <= eps_pri and s_norm <= eps_dual:
            converged = True
            break
    return FitResult(state=State(t, y, z, u), history=history, converged=converged)


def true_objective(space: SharedSpace, y: np.ndarray, penalty: float) -> tuple[float, float]:
    """``(0.5*||Ax - b||^2, sum_g ||x_g||)`` for coefficients ``y``."""
    err = space.combine(y) - space.b
    return 0.5 * float(err @ space.metric(err)), float(np.sum(np.sqrt(np.sum(y * y, axis=1))))


def group_scores(space: SharedSpace) -> np.ndarray:
    """``||A_g' b||`` per group; the largest is ``lambda_max``."""
    pb = space.project(space.metric(space.b))
    return np.sqrt(np.sum(pb * pb, axis=1))


def polish(space: SharedSpace, penalty: float, y: np.ndarray, steps: int = 20000, tol: float = 1e-13) -> np.ndarray:
    """Refine coefficients by accelerated proximal gradient to high accuracy.

    Used where a result is compared with the exact optimum; it starts from an
    ADMM result and never changes the iteration history.
    """
    lip = float(_top_eigen(space))
    if lip <= 0:
        return np.zeros_like(y)
    step = 1.0 / lip
    pb = space.project(space.metric(space.b))
    x, w, tk = y.copy(), y.copy(), 1.0
    for _ in range(steps):
        grad = space.project(space.metric(space.combine(w))) - pb
        target = w - step * grad
        norms = np.sqrt(np.sum(target * target, axis=1, keepdims=True))
        scale = np.where(norms > step * penalty, 1.0 - step * penalty / np.where(norms > 0, norms, 1.0), 0.0)
        x_new = target * scale
        t_new = (1.0 + math.sqrt(1.0 + 4.0 * tk * tk)) / 2.0
        w = x_new + ((tk - 1.0) / t_new) * (x_new - x)
        change = float(np.max(np.abs(x_new - x))) if x.size else 0.0
        x, tk = x_new, t_new
        if change <= tol * max(1.0, float(np.max(np.abs(x))) if x.size else 1.0):
            break
    return x


def _top_eigen(space: SharedSpace, iters: int = 200) -> float:
    """Largest eigenvalue of ``A'A`` by power iteration in eigen coordinates."""
    rng = np.random.default_rng(0)
    v = rng.standard_normal(space.lam.shape)
    v /= np.linalg.norm(v) or 1.0
    est = 0.0
    for _ in range(iters):
        w = space.project(space.metric(space.combine(v)))
        est_new = float(np.linalg.norm(w))
        if est_new == 0:
            return 0.0
        v = w / est_new
        if abs(est_new - est) <= 1e-10 * est_new:
            est = est_new
            break
        est = est_new
    return est * 1.0001
