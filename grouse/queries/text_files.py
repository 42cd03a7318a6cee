"""The dense fit from raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouse.plans.dense import fit_dense, load_dense, optimum, write_fit
from grouse.session import work_path
from grouse.sources.files import read_text_lines
from grouse.sources.tables import DEFAULT_ABS_TOL, DEFAULT_ALPHA, DEFAULT_MAX_ITERS, DEFAULT_REL_TOL
from grouse.sources.text import ingest_response_text


def fit_text_files(
    spark: SparkSession,
    matrix_path: str,
    response_path: str,
    num_groups: int = 3,
    penalty: float = 1.95986,
    separator: str | None = None,
    rho: float = 10.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit the group lasso to a matrix file and a response file, each possibly a folder of files.

    The number of observations is that of the response's non-empty lines. Fields are separated by ``separator``, by default by runs
    of spaces or tabs. Bad matrix lines are quarantined with a reason, a bad response line fails the job. ``quarantine``, ``history`` and
    ``coefficients`` are written under ``out_dir``, coefficients in a folder for each group.
    """

    def lines(path: str) -> DataFrame:
        read = read_text_lines(spark, path)
        return read.withColumn("line", F.replace("line", F.lit(separator), F.lit(" "))) if separator else read

    response = lines(response_path).select((F.col("line_id") + 1).alias("line_no"), "line")
    data = load_dense(lines(matrix_path), response, observations=ingest_response_text(response).count())
    settings = {"lambda": penalty, "rho": rho, "alpha": DEFAULT_ALPHA, "max_iters": DEFAULT_MAX_ITERS, "abs_tol": DEFAULT_ABS_TOL, "rel_tol": DEFAULT_REL_TOL}
    fit = fit_dense(data.blocks(num_groups), data.response, settings)
    path = out_dir or work_path(spark, "fit_text_files")
    data.text.quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    write_fit(spark, fit, fit.coefficients(spark, optimum(fit)), path, run_id=0)
    return spark.read.parquet(f"{path}/coefficients").select("col_id", "group_id", "j", "coef")
