"""Jobs on the sparse tables: ``feature_cells``, ``feature_groups``, ``observations``.

Cleaning jobs write their clean and quarantine tables under the checkpoint
folder. Fitting jobs use settings from ``fit_params`` (default run 1022:
ratio 0.8 of ``lambda_max``, rho 10, tight tolerances; ``num_groups`` is
ignored because groups come from the catalogue).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouse.functions.sizing import parts_to_sort
from grouse.operators import sparse as sp
from grouse.plans.admm import HISTORY_COLUMNS, State
from grouse.plans.dense import history_frame, resolve_penalty_value, settings_from_row, write_histories
from grouse.plans.sparse import SparseFit, coefficients_frame, fit_sparse, summarise
from grouse.session import read_table, work_path
from grouse.sources import tables

DEFAULT_RUN = 1022
# The catalogue's base indicator feature, present in a large share of rows.
BASE_FEATURE = 7000000007
# Penalty fractions of lambda_max along a path.
DEFAULT_RATIOS = (1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.current_observations(read_table(spark, data_dir, "observations"))


def _clean(spark: SparkSession, data_dir: str) -> tables.CleanCells:
    return tables.clean_feature_cells(
        read_table(spark, data_dir, "feature_cells"),
        read_table(spark, data_dir, "feature_groups"),
        read_table(spark, data_dir, "observations"),
    )


def validate_fit_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every settings row with resolved defaults and the first failing reason."""
    return tables.validate_fit_params(read_table(spark, data_dir, "fit_params"))


def current_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current version per observation, written as a table keyed by ``obs_id``.

    Writing replaces the whole table with the merge of all versions, so a
    re-run (or a run on input with extra exact repeats) gives the same table.
    """
    path = out_dir or work_path(spark, "current_observations")
    _current(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_feature_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean cells, with quarantine and counts per reason written beside them."""
    path = out_dir or work_path(spark, "clean_feature_cells")
    return _clean(spark, data_dir).write(path).clean


def cleaned_inputs(spark: SparkSession, data_dir: str):
    """Clean cells and current observations written once and read back.

    Each cell tells in ``labelled`` whether its observation has a response, so a design needs no join of the two.
    """
    path = work_path(spark, "sparse_inputs")
    _current(spark, data_dir).write.mode("overwrite").parquet(f"{path}/current")
    current = spark.read.parquet(f"{path}/current")
    cells, groups = (read_table(spark, data_dir, t) for t in ("feature_cells", "feature_groups"))
    return tables.clean_feature_cells(cells, groups, current, keep=("labelled",)).write(path).clean, current


def _design(spark: SparkSession, data_dir: str) -> sp.SparseDesign:
    clean, current = cleaned_inputs(spark, data_dir)
    return sp.sparse_design(clean, current)


def sparse_block_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``S``: clean cells of grouped features and labelled observations."""
    return _design(spark, data_dir).blocks


def sparse_block_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.block_shape(_design(spark, data_dir), read_table(spark, data_dir, "feature_groups"))


def sparse_group_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.group_gram(_design(spark, data_dir))


def sparse_group_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.group_scores(_design(spark, data_dir))


def sparse_group_ridge(spark: SparkSession, data_dir: str, nu: float = 1.0) -> DataFrame:
    """Per-group ridge fits of the response, one row per used feature."""
    design = _design(spark, data_dir)
    ridge = sp.group_ridge(design, nu)
    feats = design.used_features().select("feature_id", "group_id", F.col("position").alias("j"))
    return feats.join(ridge, ["group_id", "feature_id"]).select("feature_id", "group_id", "j", "coef", "group_fit")


def unassigned_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue features without a group, with their clean cells and observations."""
    clean = _clean(spark, data_dir).clean
    cat = read_table(spark, data_dir, "feature_groups").where(F.col("group_id").isNull())
    stats = clean.groupBy("feature_id").agg(F.count("*").alias("cells"), F.countDistinct("obs_id").alias("observations"))
    return (
        cat.select("feature_id", "feature_name")
        .join(stats, "feature_id", "left")
        .fillna(0, subset=["cells", "observations"])
    )


def feature_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue feature: how often it occurs in clean cells and the spread of its values."""
    clean, current = cleaned_inputs(spark, data_dir)
    total = current.count()
    # A feature has at most one clean cell in an observation, so counting cells counts observations.
    stats = (
        clean.groupBy("feature_id")
        .agg(
            F.count("*").alias("cells"),
            F.count(F.when(F.col("value") != 0, 1)).alias("nonzero"),
            F.count("*").alias("observations"),
            F.count_if("labelled").alias("labelled"),
            F.mean("value").alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    cat = read_table(spark, data_dir, "feature_groups").select("feature_id", "feature_name", "group_id")
    out = cat.join(stats, "feature_id", "left").fillna(0, subset=["cells", "nonzero", "observations", "labelled"])
    share = (F.col("cells") / F.lit(total)).cast("double") if total else F.lit(None).cast("double")
    return out.withColumn("share", share).select(
        "feature_id", "feature_name", "group_id", "cells", "nonzero", "observations", "labelled", "mean", "min", "max", "share"
    )


def observation_coverage(spark: SparkSession, data_dir: str, base_feature: int = BASE_FEATURE) -> DataFrame:
    """Per current observation: clean cells, groups touched, base indicator, labelled."""
    clean, current = cleaned_inputs(spark, data_dir)
    # Partitioned first, so that the distinct groups need no shuffle of their own.
    cells = clean.select("obs_id", "feature_id", "group_id").repartition(parts_to_sort(clean), "obs_id")
    stats = cells.groupBy("obs_id").agg(
        F.count("*").alias("cells"),
        F.countDistinct("group_id").alias("groups"),
        F.max(F.col("feature_id") == F.lit(base_feature)).alias("has_base"),
    )
    return (
        current.select("obs_id", "labelled")
        .join(stats, "obs_id", "left")
        .fillna(0, subset=["cells", "groups"])
        .fillna(False, subset=["has_base"])
        .select("obs_id", "cells", "groups", "has_base", "labelled")
    )


# Fits -------------------------------------------------------------------------


def _params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fit_params")


def _fit_run(spark: SparkSession, data_dir: str, run_id: int, summary=None):
    row = tables.settings_row(_params(spark, data_dir), run_id)
    summary = summary or summarise(spark, _design(spark, data_dir))
    settings = settings_from_row(row, resolve_penalty_value(row, summary.lambda_max))
    return summary, fit_sparse(summary, settings)


def _write_fit(spark: SparkSession, fit: SparseFit, run_id: int, path: str) -> DataFrame:
    coefficients_frame(spark, run_id, fit.coefficients()).write.mode("overwrite").parquet(f"{path}/coefficients")
    history_frame(spark, fit.result.history).withColumn("run_id", F.lit(run_id).cast("bigint")).write.mode(
        "overwrite"
    ).parquet(f"{path}/history")
    spark.createDataFrame(
        [(run_id, fit.result.converged, fit.result.iterations, fit.settings.penalty, fit.summary.lambda_max)],
        "run_id long, converged boolean, iterations int, penalty double, lambda_max double",
    ).write.mode("overwrite").parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/coefficients")


def fit_sparse_cells(
    spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN, out_dir: str | None = None, plan: str = "auto"
) -> DataFrame:
    """Fit on the sparse design; one coefficient per used feature.

    ``plan``: ``summary`` (iterate on the cross-Gram), ``distributed`` (all
    state in Spark tables) or ``auto``, which takes the summary while the used
    feature count is within its limit and the distributed plan beyond it.
    """
    from grouse.plans.distributed import coefficients_from_state, distributed_admm
    from grouse.plans.summary import MAX_TALL_FEATURES

    path = out_dir or work_path(spark, f"sparse_fit_{run_id}")
    design = _design(spark, data_dir)
    if plan == "auto":
        plan = "summary" if design.used_features().count() <= MAX_TALL_FEATURES else "distributed"
    if plan == "summary":
        _, fit = _fit_run(spark, data_dir, run_id, summary=summarise(spark, design))
        return _write_fit(spark, fit, run_id, path).select("run_id", "feature_id", "group_id", "coef", "active")
    row = tables.settings_row(_params(spark, data_dir), run_id)
    lambda_max = sp.group_scores(design).agg(F.max("score")).first()[0] or 0.0
    settings = settings_from_row(row, resolve_penalty_value(row, float(lambda_max)))
    fit = distributed_admm(spark, design, settings, path)
    coefficients_from_state(fit.features).select(
        F.lit(run_id).cast("bigint").alias("run_id"), "feature_id", "group_id", "coef", "active"
    ).write.mode("overwrite").parquet(f"{path}/coefficients")
    history_frame(spark, fit.history).withColumn("run_id", F.lit(run_id).cast("bigint")).write.mode(
        "overwrite"
    ).parquet(f"{path}/history")
    return spark.read.parquet(f"{path}/coefficients")


def sparse_fit_history(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN, out_dir: str | None = None) -> DataFrame:
    """One row per ADMM iteration of the sparse fit."""
    _, fit = _fit_run(spark, data_dir, run_id)
    path = out_dir or work_path(spark, f"sparse_fit_{run_id}")
    _write_fit(spark, fit, run_id, path)
    return spark.read.parquet(f"{path}/history").select("run_id", *HISTORY_COLUMNS)


def sparse_rho_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid settings row fitted on one shared summary; a summary row per run."""
    summary = summarise(spark, _design(spark, data_dir))
    path = out_dir or work_path(spark, "sparse_sweep")
    rows, histories = [], []
    for r in tables.validate_fit_params(_params(spark, data_dir)).where("valid").orderBy("run_id").collect():
        row = r.asDict()
        settings = settings_from_row(row, resolve_penalty_value(row, summary.lambda_max))
        fit = fit_sparse(summary, settings)
        histories.append((row["run_id"], fit.result.history))
        rows.append(
            (
                row["run_id"],
                settings.rho,
                summary.lambda_max,
                settings.penalty,
                fit.result.iterations,
                fit.result.converged,
                fit.objective(),
                fit.active_groups(),
            )
        )
    write_histories(spark, histories, f"{path}/history")
    return spark.createDataFrame(
        rows,
        "run_id long, rho double, lambda_max double, penalty double, iterations int, converged boolean, "
        "objective double, active_groups long",
    )


def _group_names(spark: SparkSession, data_dir: str) -> pd.DataFrame:
    cat = read_table(spark, data_dir, "feature_groups").where(F.col("group_id").isNotNull())
    return cat.groupBy("group_id").agg(F.first("group_name", ignorenulls=True).alias("group_name")).toPandas()


def sparse_lambda_path(
    spark: SparkSession,
    data_dir: str,
    run_id: int = DEFAULT_RUN,
    ratios: tuple[float, ...] = DEFAULT_RATIOS,
    out_dir: str | None = None,
) -> DataFrame:
    """Each group's coefficient norm at each penalty fraction, warm-started down the path."""
    row = tables.settings_row(_params(spark, data_dir), run_id)
    summary = summarise(spark, _design(spark, data_dir))
    name_table = _group_names(spark, data_dir)
    names = dict(zip(name_table["group_id"].astype(int), name_table["group_name"]))
    path = out_dir or work_path(spark, f"sparse_lambda_path_{run_id}")
    out, start = [], None
    for ratio in sorted(set(ratios), reverse=True):
        if not (0 < ratio <= 1):
            raise ValueError(f"ratios must lie in (0, 1], got {ratio}")
        pen = ratio * summary.lambda_max
        settings = settings_from_row(row, pen)
        fit = fit_sparse(summary, settings, start=None if start is None else State(0, start.y, start.z, start.u))
        start = fit.result.state
        coefficients_frame(spark, run_id, fit.coefficients()).withColumn("lambda_ratio", F.lit(float(ratio))).write.mode(
            "overwrite"
        ).parquet(f"{path}/coefficients/lambda_ratio={ratio}")
        for gid, norm in fit.group_norms().items():
            out.append((run_id, float(ratio), gid, names.get(gid), pen, norm, bool(norm > 0)))
    return spark.createDataFrame(
        out,
        "run_id long, lambda_ratio double, group_id long, group_name string, penalty double, coef_norm double, "
        "active boolean",
    )


def _fitted_coefficients(spark: SparkSession, data_dir: str, run_id: int):
    design = _design(spark, data_dir)
    summary = summarise(spark, design)
    _, fit = _fit_run(spark, data_dir, run_id, summary=summary)
    coef = coefficients_frame(spark, run_id, fit.coefficients())
    return design, fit, coef


def predict_sparse_observations(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Score every current observation with the fitted model, labelled or not."""
    clean, current = cleaned_inputs(spark, data_dir)
    summary = summarise(spark, sp.sparse_design(clean, current))
    _, fit = _fit_run(spark, data_dir, run_id, summary=summary)
    coef = F.broadcast(coefficients_frame(spark, run_id, fit.coefficients()).select("feature_id", "coef"))
    pred = clean.join(coef, "feature_id").groupBy("obs_id").agg(F.sum(F.col("value") * F.col("coef")).alias("prediction"))
    return (
        current.select("obs_id", "response")
        .join(pred, "obs_id", "left")
        .select(
            F.lit(run_id).cast("bigint").alias("run_id"),
            "obs_id",
            F.coalesce(F.col("prediction"), F.lit(0.0)).alias("prediction"),
            "response",
            (F.col("response") - F.coalesce(F.col("prediction"), F.lit(0.0))).alias("residual"),
        )
    )


def sparse_optimality_certificate(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Check the fit group by group against the optimality conditions, computed from the cells.

    ``r = b - Ax`` over labelled observations, ``c_g = A_g'r``; an inactive
    group's gap is ``||c_g|| - penalty``, an active one's
    ``||c_g - penalty*x_g/||x_g||||``, and ``ok`` when the gap is small.
    """
    design, fit, coef = _fitted_coefficients(spark, data_dir, run_id)
    pen = fit.settings.penalty
    c = F.broadcast(coef.select("feature_id", "coef"))
    pred = design.cells.join(c, "feature_id").groupBy("obs_id").agg(F.sum(F.col("value") * F.col("coef")).alias("p"))
    resid = design.response.join(pred, "obs_id", "left").select(
        "obs_id", (F.col("response") - F.coalesce(F.col("p"), F.lit(0.0))).alias("r")
    )
    corr = design.cells.join(resid, "obs_id").groupBy("feature_id").agg(F.sum(F.col("value") * F.col("r")).alias("c"))
    per_feature = coef.join(corr, "feature_id", "left").fillna(0.0, subset=["c"])
    norms = per_feature.groupBy("group_id").agg(F.sqrt(F.sum(F.col("coef") * F.col("coef"))).alias("coef_norm"))
    joined = per_feature.join(norms, "group_id")
    gap_term = F.col("c") - F.when(F.col("coef_norm") > 0, F.lit(pen) * F.col("coef") / F.col("coef_norm")).otherwise(0.0)
    per_group = joined.groupBy("group_id", "coef_norm").agg(
        F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("corr_norm"), F.sqrt(F.sum(gap_term * gap_term)).alias("active_gap")
    )
    gap = F.when(F.col("coef_norm") > 0, F.col("active_gap")).otherwise(F.col("corr_norm") - F.lit(pen))
    return per_group.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        "group_id",
        F.lit(pen).alias("penalty"),
        "coef_norm",
        "corr_norm",
        gap.alias("gap"),
        (gap <= F.lit(1e-3 * max(1.0, pen))).alias("ok"),
    )


def coefficient_group_report(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Per group with a used feature: size, coefficient norm, activity and rank among active groups."""
    design, fit, coef = _fitted_coefficients(spark, data_dir, run_id)
    names = spark.createDataFrame(_group_names(spark, data_dir))
    per_group = coef.groupBy("group_id").agg(
        F.count("*").alias("size"), F.sqrt(F.sum(F.col("coef") * F.col("coef"))).alias("coef_norm")
    )
    active = F.col("coef_norm") > 0
    w = Window.partitionBy(active).orderBy(F.col("coef_norm").desc(), F.col("group_id").asc())
    return per_group.join(names, "group_id", "left").select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        "group_id",
        "group_name",
        "size",
        "coef_norm",
        active.alias("active"),
        F.when(active, F.row_number().over(w)).cast("int").alias("rank"),
    )



def distributed_fit_history(
    spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN, out_dir: str | None = None
) -> DataFrame:
    """The sparse fit's history from the plan that keeps all state in Spark tables.

    For designs beyond the summary limits; its history equals
    ``sparse_fit_history`` for the same run.
    """
    from grouse.plans.distributed import distributed_admm

    design = _design(spark, data_dir)
    lambda_max = sp.group_scores(design).agg(F.max("score")).first()[0] or 0.0
    row = tables.settings_row(_params(spark, data_dir), run_id)
    settings = settings_from_row(row, resolve_penalty_value(row, float(lambda_max)))
    path = out_dir or work_path(spark, f"distributed_fit_{run_id}")
    fit = distributed_admm(spark, design, settings, path)
    history_frame(spark, fit.history).withColumn("run_id", F.lit(run_id).cast("bigint")).write.mode(
        "overwrite"
    ).parquet(f"{path}/history")
    fit.features.write.mode("overwrite").parquet(f"{path}/coefficients")
    return spark.read.parquet(f"{path}/history").select("run_id", *HISTORY_COLUMNS)
