"""The sparse design: clean cells of labelled observations laid out by catalogue group.

``S`` is ``(group_id, i = obs_id, j = position, value)``: one row per stored
cell of a feature with a group, for labelled current observations; missing
cells mean 0. Per-group statistics (Grams, correlations with the response,
ridge fits) are joins of ``S`` with itself or with the response on the
observation, followed by a ``groupBy``. A join key ``(group_id, obs_id)`` holds
at most one cell per feature of the group, so no task pairs more than
``p_g^2`` cells of one observation, whatever the skew of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouse.functions.shrink import ridge_solve
from grouse.functions.sizing import parts_to_sort


@dataclass
class SparseDesign:
    """Cells of the design and the labelled responses.

    ``cells``: ``(obs_id, feature_id, group_id, position, value)``;
    ``response``: ``(obs_id, response)`` of labelled current observations.
    """

    cells: DataFrame
    response: DataFrame

    @property
    def blocks(self) -> DataFrame:
        """``S``: ``(group_id, i, j, value)``."""
        return self.cells.select(
            "group_id", F.col("obs_id").alias("i"), F.col("position").alias("j"), "value"
        )

    def used_features(self) -> DataFrame:
        """Features with at least one cell in ``S``: ``(feature_id, group_id, position)``."""
        return self.cells.select("feature_id", "group_id", "position").distinct()


def sparse_design(clean_cells: DataFrame, current: DataFrame) -> SparseDesign:
    """Build the design from clean cells and current observations.

    Cells that tell by a column ``labelled`` whether their observation has a response are not joined with the observations.
    """
    labelled = current.where(F.col("labelled")).select("obs_id", "response")
    cells = clean_cells.where(F.col("group_id").isNotNull())
    cells = cells.where("labelled") if "labelled" in cells.columns else cells.join(labelled.select("obs_id"), "obs_id", "left_semi")
    return SparseDesign(
        cells=cells.select("obs_id", "feature_id", "group_id", "position", "value"), response=labelled
    )


def group_gram(design: SparseDesign) -> DataFrame:
    """``A_g'A_g`` for every group, both orders; pairs never seen together are omitted."""
    s = design.blocks.repartition(parts_to_sort(design.cells), "group_id", "i")
    left = s.select("group_id", "i", F.col("j").alias("j"), F.col("value").alias("a"))
    right = s.select("group_id", "i", F.col("j").alias("k"), F.col("value").alias("b"))
    return left.join(right, ["group_id", "i"]).groupBy("group_id", "j", "k").agg(
        F.sum(F.col("a") * F.col("b")).alias("value")
    )


def feature_gram(design: SparseDesign) -> DataFrame:
    """``A_g'A_g`` keyed by feature ids: ``(group_id, fa, fb, value)``, pairs seen together only."""
    cells = design.cells.select("group_id", "obs_id", "feature_id", "value").repartition(parts_to_sort(design.cells), "group_id", "obs_id")
    left = cells.select("group_id", "obs_id", F.col("feature_id").alias("fa"), F.col("value").alias("a"))
    right = cells.select("group_id", "obs_id", F.col("feature_id").alias("fb"), F.col("value").alias("b"))
    return left.join(right, ["group_id", "obs_id"]).groupBy("group_id", "fa", "fb").agg(
        F.sum(F.col("a") * F.col("b")).alias("value")
    )


def feature_correlations(design: SparseDesign) -> DataFrame:
    """``(A_g'b)`` per used feature: ``(group_id, feature_id, value)``."""
    return design.cells.join(design.response, "obs_id").groupBy("group_id", "feature_id").agg(
        F.sum(F.col("value") * F.col("response")).alias("value")
    )


def group_correlations(design: SparseDesign) -> DataFrame:
    """``(A_g'b)_j`` for every used feature: ``(group_id, j, value)``."""
    return design.blocks.join(design.response.withColumnRenamed("obs_id", "i"), "i").groupBy("group_id", "j").agg(
        F.sum(F.col("value") * F.col("response")).alias("value")
    )


def group_scores(design: SparseDesign) -> DataFrame:
    """``||A_g'b||`` per group with a cell, ranked (descending score, then group id)."""
    scores = group_correlations(design).groupBy("group_id").agg(
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("score")
    )
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("group_id").asc()))
    return scores.select("group_id", "score", rank.cast("int").alias("rank")).withColumn("is_max", F.col("rank") == 1)


def block_shape(design: SparseDesign, catalogue: DataFrame) -> DataFrame:
    """Per catalogue group: features, observations touched, stored cells and density."""
    m = design.response.count()
    features = catalogue.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(F.count("*").alias("features"))
    # Partitioned first, so that no task has to hold the counts of more observations than its share.
    touched = design.blocks.select("group_id", "i").repartition("i").groupBy("group_id", "i").agg(F.count("*").alias("cells"))
    stats = touched.groupBy("group_id").agg(F.count("*").alias("observations"), F.sum("cells").alias("cells"))
    density = (
        F.when(F.lit(m) == 0, F.lit(0.0)).otherwise(F.col("cells") / (F.col("features") * F.lit(m))).cast("double")
    )
    return (
        features.join(stats, "group_id", "left")
        .fillna(0, subset=["observations", "cells"])
        .select("group_id", "features", "observations", "cells", density.alias("density"))
    )


def _ridge_group(nu: float, yy: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        feats = np.sort(pdf.loc[pdf["fb"] >= 0, "fa"].unique())
        at = {int(f): n for n, f in enumerate(feats)}
        p = len(feats)
        gram = np.zeros((p, p))
        rhs = np.zeros(p)
        for fa, fb, v in zip(pdf["fa"].to_numpy(), pdf["fb"].to_numpy(), pdf["value"].to_numpy()):
            if fb < 0:
                rhs[at[int(fa)]] = v
            else:
                gram[at[int(fa)], at[int(fb)]] = v
        y = ridge_solve(gram + nu * np.eye(p), rhs)
        fit = float(y @ gram @ y) / yy if yy > 0 else float("nan")
        return pd.DataFrame(
            {"group_id": int(pdf["group_id"].iloc[0]), "feature_id": feats.astype(np.int64), "coef": y, "group_fit": fit}
        )

    return solve


def group_ridge(design: SparseDesign, nu: float = 1.0) -> DataFrame:
    """One ridge regression of the response on each group's features alone.

    Each group's ``(A_g'A_g + nu I) y = A_g'b`` is solved in its own task from
    its Gram and correlations, keyed by feature id (positions label the
    output only); ``group_fit = ||A_g y||^2 / ||b||^2``.
    Returns ``(group_id, feature_id, coef, group_fit)``.
    """
    if not nu > 0:
        raise ValueError(f"nu must be positive, got {nu}")
    yy = design.response.agg(F.sum(F.col("response") * F.col("response"))).first()[0] or 0.0
    used = design.used_features().select("group_id", F.col("feature_id").alias("fa"))
    diag = used.select("group_id", "fa", F.col("fa").alias("fb"), F.lit(0.0).alias("value"))
    entries = (
        feature_gram(design)
        .unionByName(diag)
        .unionByName(
            feature_correlations(design).select(
                "group_id", F.col("feature_id").alias("fa"), F.lit(-1).cast("bigint").alias("fb"), "value"
            )
        )
        .unionByName(used.select("group_id", "fa", F.lit(-1).cast("bigint").alias("fb"), F.lit(0.0).alias("value")))
        .groupBy("group_id", "fa", "fb")
        .agg(F.sum("value").alias("value"))
    )
    return entries.groupBy("group_id").applyInPandas(
        _ridge_group(float(nu), float(yy)), "group_id long, feature_id long, coef double, group_fit double"
    )
