"""Per-group models: shrink, ridge solves and screening, one Spark task per group.

For a group ``g`` with columns ``A_g`` (``m x p``) the per-group problems only
need the kernel ``K_g = A_g A_g'`` (``m x m``) and the shared vector ``v``:

* ridge / least squares: ``y = (A_g'A_g + nu I)^+ A_g'v = A_g' (K_g + nu I)^+ v``;
* shrink: ``argmin 0.5*||A_g x - v||^2 + mu*||x||`` has ``x = A_g' w`` with
  ``w = (K_g + t I)^-1 v`` for the ``t`` of :mod:`grouse.functions.shrink`.

The kernels are summed over bounded column batches in Spark; each group's
weights ``w_g`` are solved in its own ``applyInPandas`` task; coefficients
``x_g = A_g' w_g`` are a per-column array expression after a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouse.functions.shrink import RANK_TOLERANCE, shrink_eigen
from grouse.operators.algebra import dot
from grouse.operators.blocks import BlockMatrix
from grouse.plans.summary import group_kernels
from grouse.session import checkpoint_dir

_WEIGHTS_SCHEMA = "group_id long, w array<double>, nu double"


def _kernel_matrix(pdf: pd.DataFrame) -> np.ndarray:
    m = int(max(pdf["i"].max(), pdf["k"].max())) + 1
    k = np.zeros((m, m))
    k[pdf["i"].to_numpy(), pdf["k"].to_numpy()] = pdf["value"].to_numpy()
    return (k + k.T) / 2.0


def _with_targets(kernels: DataFrame, targets: list[float] | DataFrame) -> DataFrame:
    """Kernel entries with the group's target vector as one more column, ``k = -1``."""
    if isinstance(targets, DataFrame):
        return kernels.unionByName(targets.select("group_id", F.col("i").cast("int").alias("i"), F.lit(-1).alias("k"), "value"))
    return kernels


def _target(pdf: pd.DataFrame, targets: list[float] | None) -> tuple[pd.DataFrame, np.ndarray]:
    """The kernel's entries, and the group's own target or the shared one."""
    if targets is not None:
        return pdf, np.asarray(targets, dtype=float)
    own, kernel = pdf[pdf["k"] < 0], pdf[pdf["k"] >= 0]
    v = np.zeros(int(kernel["i"].max()) + 1)
    v[own["i"]] = own["value"]
    return kernel, v


def _shrink_weights(shared: list[float] | None, mu: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, v = _target(pdf, shared)
        s, u = np.linalg.eigh(_kernel_matrix(pdf))
        s = np.maximum(s, 0.0)
        a = np.sqrt(s) * (u.T @ v)
        y, nu = shrink_eigen(s[None, :], a[None, :], mu)
        keep = s > RANK_TOLERANCE * max(float(s.max()), np.finfo(float).tiny)
        w = u @ np.where(keep, y[0] / np.sqrt(np.where(keep, s, 1.0)), 0.0)
        return pd.DataFrame({"group_id": [int(pdf["group_id"].iloc[0])], "w": [w.tolist()], "nu": [float(nu[0])]})

    return solve


def _ridge_weights(shared: list[float] | None, nu: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, v = _target(pdf, shared)
        # The columns have no part in the kernel's null space, which a small ridge must not blow up.
        s, u = np.linalg.eigh(_kernel_matrix(pdf))
        keep = s > RANK_TOLERANCE * max(float(np.max(np.abs(s))), np.finfo(float).tiny) * len(s)
        w = u @ np.where(keep, (u.T @ v) / np.where(keep, s + nu, 1.0), 0.0)
        return pd.DataFrame({"group_id": [int(pdf["group_id"].iloc[0])], "w": [w.tolist()], "nu": [float(nu)]})

    return solve


def _apply_weights(blocks: BlockMatrix, weights: DataFrame) -> DataFrame:
    return blocks.columns.join(weights, "group_id").select(
        "group_id", "j", dot(F.col("values"), F.col("w")).alias("value")
    )


def group_shrink(blocks: BlockMatrix, targets: list[float] | DataFrame, mu: float) -> DataFrame:
    """Per-group minimiser of ``0.5*||A_g x - v||^2 + mu*||x||``: ``(group_id, j, value)``.

    ``targets`` is one vector for all groups, or ``(group_id, i, value)`` with one for each; missing entries are 0. Groups with ``||A_g'v|| <= mu`` are exactly zero.
    """
    if mu < 0:
        raise ValueError(f"mu must be non-negative, got {mu}")
    shared = None if isinstance(targets, DataFrame) else targets
    weights = _with_targets(group_kernels(blocks), targets).groupBy("group_id").applyInPandas(_shrink_weights(shared, mu), _WEIGHTS_SCHEMA)
    zero = F.col("nu") == 0
    out = blocks.columns.join(weights, "group_id").select(
        "group_id", "j", F.when(zero & F.lit(mu > 0), F.lit(0.0)).otherwise(dot(F.col("values"), F.col("w"))).alias("value")
    )
    return out


def block_solve(blocks: BlockMatrix, targets: list[float] | DataFrame, nu: float = 0.0) -> DataFrame:
    """Per group, ``y_g`` solving ``(A_g'A_g + nu I) y = A_g'v`` (least norm if singular).

    ``targets`` as in :func:`group_shrink`.
    """
    if nu < 0:
        raise ValueError(f"nu must be non-negative, got {nu}")
    shared = None if isinstance(targets, DataFrame) else targets
    weights = _with_targets(group_kernels(blocks), targets).groupBy("group_id").applyInPandas(_ridge_weights(shared, nu), _WEIGHTS_SCHEMA)
    return _apply_weights(blocks, weights)


def group_screen(correlations: DataFrame, mu: float) -> DataFrame:
    """Score groups by ``||A_g'v||`` from ``(group_id, j, value)`` correlations.

    ``kept`` when the score exceeds ``mu``; ``is_max`` marks the largest score,
    which is ``lambda_max``.
    """
    checkpoint_dir(correlations.sparkSession)
    # Summed once: another order of summation could give a largest score that no group has.
    scores = correlations.groupBy("group_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("score")).checkpoint()
    top = scores.agg(F.max("score")).first()[0]
    return scores.select(
        "group_id",
        "score",
        (F.col("score") > F.lit(float(mu))).alias("kept"),
        (F.col("score") == F.lit(top)).alias("is_max"),
    )
