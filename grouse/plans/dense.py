"""Group lasso fits on dense text data (the column-layout program run).

Pipeline: parse and quarantine matrix lines, parse and validate the response,
assign columns to ``N`` groups, summarise each group by its kernel, iterate
ADMM on the summary, and map the result back to one coefficient per column
with a Spark join. Side tables (quarantine, history, coefficients, run report)
are written under the session's checkpoint folder when a path is given.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouse.functions.sizing import bounded_broadcast
from grouse.operators.algebra import dot
from grouse.operators.blocks import BlockMatrix, group_features
from grouse.plans.admm import HISTORY_COLUMNS, FitResult, Settings, State, admm, group_scores, polish, true_objective
from grouse.plans.summary import WideSpace, wide_space
from grouse.sources.tables import settings_row
from grouse.sources.text import (
    DENSE_OBSERVATIONS,
    MatrixText,
    check_response_length,
    ingest_matrix_text,
    ingest_response_text,
)

HISTORY_SCHEMA = T.StructType(
    [T.StructField("iter", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in HISTORY_COLUMNS[1:]]
)


@dataclass
class DenseInput:
    """Parsed dense input shared by every fit and operator on it."""

    text: MatrixText
    columns: DataFrame
    response: list[float]
    observations: int

    def blocks(self, num_groups: int) -> BlockMatrix:
        return group_features(self.columns, num_groups, self.observations)

    @property
    def n(self) -> int:
        return self.columns.count()


def load_dense(
    matrix_lines: DataFrame, response_lines: DataFrame, observations: int = DENSE_OBSERVATIONS
) -> DenseInput:
    """Parse matrix and response text; validate the response length."""
    text = ingest_matrix_text(matrix_lines, observations)
    columns = text.columns.cache()
    response = ingest_response_text(response_lines)
    check_response_length(response, observations)
    b = [float(r["value"]) for r in response.orderBy("i").collect()]
    return DenseInput(text=text, columns=columns, response=b, observations=observations)


def response_frame(spark: SparkSession, response: list[float]) -> DataFrame:
    return spark.createDataFrame([(i, v) for i, v in enumerate(response)], "i long, value double")


def history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in HISTORY_COLUMNS) for r in history], HISTORY_SCHEMA)


def settings_from_row(row: dict, penalty: float, alpha: float | None = None) -> Settings:
    return Settings(
        penalty=penalty,
        rho=float(row["rho"]),
        alpha=float(row["alpha"] if alpha is None else alpha),
        max_iters=int(row["max_iters"]),
        abs_tol=float(row["abs_tol"]),
        rel_tol=float(row["rel_tol"]),
    )


def resolve_penalty_value(row: dict, lambda_max: float) -> float:
    return float(row["lambda"]) if row["lambda"] is not None else float(row["lambda_ratio"]) * lambda_max


@dataclass
class DenseFit:
    blocks: BlockMatrix
    space: WideSpace
    settings: Settings
    lambda_max: float
    result: FitResult

    @property
    def y(self) -> np.ndarray:
        return self.result.state.y

    def coefficients(self, spark: SparkSession, y: np.ndarray | None = None) -> DataFrame:
        """``(col_id, group_id, j, coef)`` for every kept column: ``x_g = A_g' w_g``."""
        return column_coefficients(spark, self.blocks, self.space, self.y if y is None else y)

    def objective(self, y: np.ndarray | None = None) -> float:
        loss, norms = true_objective(self.space, self.y if y is None else y, self.settings.penalty)
        return loss + self.settings.penalty * norms

    def active_groups(self, y: np.ndarray | None = None) -> int:
        yy = self.y if y is None else y
        return int(np.sum(np.any(yy != 0, axis=1)))


def column_coefficients(spark: SparkSession, blocks: BlockMatrix, space: WideSpace, y: np.ndarray) -> DataFrame:
    weights = space.column_weights(y)
    rows = [(int(g), weights[k].tolist(), bool(np.any(y[k] != 0))) for k, g in enumerate(space.group_ids)]
    w = spark.createDataFrame(rows, "group_id long, w array<double>, active boolean")
    w = bounded_broadcast(w, 1_000_000)
    coef = F.when(F.col("active"), dot(F.col("values"), F.col("w"))).otherwise(F.lit(0.0))
    return blocks.columns.join(w, "group_id").select("col_id", "group_id", "j", coef.alias("coef"))


def fit_dense(
    blocks: BlockMatrix,
    response: list[float],
    row: dict,
    alpha: float | None = None,
    penalty: float | None = None,
    space: WideSpace | None = None,
    start: State | None = None,
    on_iteration=None,
) -> DenseFit:
    """Fit one settings row on a dense block matrix."""
    space = space or wide_space(blocks, response)
    lambda_max = float(np.max(group_scores(space)))
    pen = resolve_penalty_value(row, lambda_max) if penalty is None else penalty
    settings = settings_from_row(row, pen, alpha)
    result = admm(space, settings, start=start, on_iteration=on_iteration)
    return DenseFit(blocks=blocks, space=space, settings=settings, lambda_max=lambda_max, result=result)


def optimum(fit: DenseFit) -> np.ndarray:
    """Coefficients refined to the exact optimum from the ADMM result."""
    return polish(fit.space, fit.settings.penalty, fit.y)


def dense_run(spark: SparkSession, data: DenseInput, params: DataFrame, run_id: int, alpha: float | None = None):
    """Fit the run ``run_id`` of ``params`` on parsed dense data."""
    row = settings_row(params, run_id)
    blocks = data.blocks(int(row["num_groups"]))
    return row, fit_dense(blocks, data.response, row, alpha=alpha)


def write_fit(spark: SparkSession, fit: DenseFit, coefficients: DataFrame, path: str, run_id: int) -> None:
    """Write coefficients, history and a one-row run report under ``path``."""
    coefficients.write.mode("overwrite").parquet(f"{path}/coefficients")
    history_frame(spark, fit.result.history).withColumn("run_id", F.lit(run_id).cast("bigint")).write.mode(
        "overwrite"
    ).parquet(f"{path}/history")
    spark.createDataFrame(
        [(run_id, fit.result.converged, fit.result.iterations, fit.settings.penalty, fit.lambda_max)],
        "run_id long, converged boolean, iterations int, penalty double, lambda_max double",
    ).write.mode("overwrite").parquet(f"{path}/report")


def convergence_rows(history: list[dict], converged: bool) -> list[tuple]:
    rows = []
    for k, r in enumerate(history):
        stop = r["r_norm"] <= r["eps_pri"] and r["s_norm"] <= r["eps_dual"]
        last = k == len(history) - 1
        rows.append((r["iter"], r["r_norm"], r["eps_pri"], r["s_norm"], r["eps_dual"], stop, bool(last and stop)))
    return rows


CONVERGENCE_SCHEMA = (
    "iter int, r_norm double, eps_pri double, s_norm double, eps_dual double, stop boolean, converged boolean"
)


def fit_summary_row(fit: DenseFit, y: np.ndarray | None = None) -> dict:
    yy = fit.y if y is None else y
    loss, norms = true_objective(fit.space, yy, fit.settings.penalty)
    return {
        "loss": loss,
        "objective": loss + fit.settings.penalty * norms,
        "group_norm_sum": norms,
        "active_groups": int(np.sum(np.any(yy != 0, axis=1))),
    }


def active_columns(fit: DenseFit, spark: SparkSession, y: np.ndarray | None = None) -> int:
    return fit.coefficients(spark, y).where(F.col("coef") != 0).count()


def r_squared(loss: float, response: list[float]) -> float:
    b = np.asarray(response)
    tss = float(np.sum((b - b.mean()) ** 2))
    return 1.0 - 2.0 * loss / tss if tss > 0 else math.nan


def write_histories(spark: SparkSession, runs: list[tuple[int, list[dict]]], path: str) -> None:
    """Write the histories of many runs as one table partitioned by ``run_id``."""
    rows = [(int(run_id), *[r[c] for c in HISTORY_COLUMNS]) for run_id, hist in runs for r in hist]
    frame = spark.createDataFrame(
        rows, "run_id long, iter int, " + ", ".join(f"{c} double" for c in HISTORY_COLUMNS[1:])
    )
    frame.write.mode("overwrite").partitionBy("run_id").parquet(path)
