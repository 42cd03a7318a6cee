"""Group lasso fits on many overlapping training sets, from one pass over the cells.

A fit needs no more of its training set than the *moments*: sums over observations of products of two features, of a feature
and the response, and of the response and 1 with each other. Moments add up, so those of a set are the total less
those of what it leaves out, and those of a later date are the earlier ones plus what changed. Spark
sums them for disjoint parts of the data in one pass; each training set is then fitted in a task of its own.

Features are numbered ``0 .. n-1`` by group; ``n`` stands for the response and ``n + 1`` for the number 1. Prediction
errors are read off the moments of the test observations, without another pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouse.functions.sizing import require_at_most
from grouse.plans.descent import descend, eigen_blocks
from grouse.plans.summary import MAX_TALL_FEATURES, moments

__all__ = ["fit_sets", "moments", "numbered_features", "without_one_part"]

FIT_SCHEMA = (
    "part long, lambda_ratio double, lambda_max double, penalty double, train_observations double, "
    "test_observations double, squared_error double, squared_error_of_mean double, coef array<double>"
)


def numbered_features(cells: DataFrame) -> pd.DataFrame:
    """Features with a cell, ``(feature_id, group_id, f)``, groups together.

    A training set's moments fill one task's memory, so there is a limit to their number.
    """
    used = cells.select("feature_id", "group_id").distinct()
    require_at_most(used.count(), MAX_TALL_FEATURES, "number of used features")
    features = used.toPandas().sort_values(["group_id", "feature_id"]).reset_index(drop=True)
    return features.assign(f=np.arange(len(features), dtype=np.int64))


def without_one_part(parts: DataFrame, count: int) -> DataFrame:
    """Training sets ``0 .. count-1``, each the total less one part, which is its test set; set ``count`` is the total.

    ``parts`` are moments; returns ``(part, a, b, train, test)``.
    """
    entries = parts.groupBy("a", "b").agg(F.sum("value").alias("total"), F.map_from_entries(F.collect_list(F.struct("part", "value"))).alias("by_part"))
    test = F.coalesce(F.element_at("by_part", F.col("part")), F.lit(0.0))
    each = entries.select("a", "b", "total", "by_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count).cast("bigint"))).alias("part"))
    return each.select("part", "a", "b", (F.col("total") - test).alias("train"), test.alias("test"))


def _square(size: int, a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.zeros((size, size))
    out[a, b] = values
    out[b, a] = values
    return out


def fit_sets(sets: DataFrame, features: pd.DataFrame, ratios: Sequence[float]) -> DataFrame:
    """Fit every training set of ``(part, a, b, train, test)`` at each fraction of its own ``lambda_max``.

    One task fits one set, from the largest penalty down. Columns: see ``FIT_SCHEMA``; errors are summed over the
    test observations, the second one for predicting the mean training response. ``coef`` follows ``features``.
    """
    groups, n, falling = features["group_id"].to_numpy(), len(features), sorted(set(ratios), reverse=True)
    if not falling or not all(0 < r <= 1 for r in falling):
        raise ValueError(f"ratios must lie in (0, 1], got {list(ratios)}")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = pdf["a"].to_numpy(), pdf["b"].to_numpy()
        train, test = (_square(n + 2, a, b, pdf[c].to_numpy()) for c in ("train", "test"))
        blocks = eigen_blocks(train[:n, :n], groups)
        lambda_max = max((float(np.linalg.norm(train[g.rows, n])) for g in blocks), default=0.0)
        mean = train[n, n + 1] / train[n + 1, n + 1] if train[n + 1, n + 1] > 0 else 0.0
        of_mean = test[n, n] - 2 * mean * test[n, n + 1] + mean**2 * test[n + 1, n + 1]
        x, rows = np.zeros(n), []
        for ratio in falling:
            x = descend(train[:n, :n], train[:n, n], blocks, ratio * lambda_max, x)
            error = test[n, n] - 2 * x @ test[:n, n] + x @ test[:n, :n] @ x
            counts = train[n + 1, n + 1], test[n + 1, n + 1]
            rows.append((int(pdf["part"].iloc[0]), ratio, lambda_max, ratio * lambda_max, *counts, max(error, 0.0), max(of_mean, 0.0), x.tolist()))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in FIT_SCHEMA.split(", ")])

    return sets.groupBy("part").applyInPandas(fit, FIT_SCHEMA)
