"""Jobs on the dense text tables: ``matrix_lines``, ``response_lines``, ``vector_lines``.

Each job parses the text it reads (quarantining bad lines), lays the matrix out
in ``N`` groups and applies one operator. Parameters have defaults so a job
can run from a table folder alone: ``N = 3`` groups, the program's default.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouse.operators import algebra, blocks as blk
from grouse.operators.group_models import block_solve as solve_blocks
from grouse.operators.group_models import group_screen as screen_groups
from grouse.operators.group_models import group_shrink as shrink_groups
from grouse.plans.dense import DenseInput, load_dense, response_frame
from grouse.session import read_table, work_path
from grouse.sources.text import ingest_indexed_vector as parse_vector
from grouse.sources.text import ingest_matrix_text as parse_matrix
from grouse.sources.text import ingest_response_text as parse_response

DEFAULT_GROUPS = 3


def dense_input(spark: SparkSession, data_dir: str) -> DenseInput:
    return load_dense(read_table(spark, data_dir, "matrix_lines"), read_table(spark, data_dir, "response_lines"))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_vector(read_table(spark, data_dir, "vector_lines")).entries


def _blocks_and_vector(spark: SparkSession, data_dir: str, num_groups: int):
    data = dense_input(spark, data_dir)
    b = data.blocks(num_groups)
    return data, b, blk.align_vector_to_groups(b, _entries(spark, data_dir))


def ingest_matrix_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse matrix text; write cells, quarantine and counts; return the cells."""
    text = parse_matrix(read_table(spark, data_dir, "matrix_lines"))
    path = out_dir or work_path(spark, "ingest_matrix_text")
    text.write(path)
    return spark.read.parquet(f"{path}/cells")


def ingest_response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response text into ``(i, value)``; fails on a bad line or a wrong length."""
    data = dense_input(spark, data_dir)
    return response_frame(spark, data.response)


def ingest_indexed_vector(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse index-value lines; write entries and quarantine; return the entries."""
    vec = parse_vector(read_table(spark, data_dir, "vector_lines"))
    path = out_dir or work_path(spark, "ingest_indexed_vector")
    vec.write(path)
    return spark.read.parquet(f"{path}/entries")


def group_features(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    """The block matrix ``D(N)``: ``(group_id, i, j, col_id, value)``."""
    return dense_input(spark, data_dir).blocks(num_groups).cells


def align_vector_to_groups(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    """The indexed vector placed in the blocks of ``D(N)``: ``X(N)``."""
    return _blocks_and_vector(spark, data_dir, num_groups)[2]


def read_indexed_vector(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    """The indexed vector cut into ``N`` zero-padded blocks."""
    return blk.read_indexed_vector(spark, _entries(spark, data_dir), num_groups)


def block_shape(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    return blk.block_shape(dense_input(spark, data_dir).blocks(num_groups).cells)


def block_transpose(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    return blk.block_transpose(dense_input(spark, data_dir).blocks(num_groups).cells)


def block_gram(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    return algebra.block_gram(dense_input(spark, data_dir).blocks(num_groups))


def matrix_add_shared(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS, nu: float = 0.5) -> DataFrame:
    """Every group's Gram plus ``nu`` on its diagonal."""
    return algebra.add_scaled_identity(block_gram(spark, data_dir, num_groups), nu)


def block_matvec(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    _, b, x = _blocks_and_vector(spark, data_dir, num_groups)
    return algebra.block_matvec(b, x)


def block_matvec_shared(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    data = dense_input(spark, data_dir)
    return algebra.block_matvec_shared(data.blocks(num_groups), data.response)


def matvec(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    _, b, x = _blocks_and_vector(spark, data_dir, num_groups)
    return algebra.matvec(b, x)


def vector_scale(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS, c: float = 2.5) -> DataFrame:
    return algebra.vector_scale(align_vector_to_groups(spark, data_dir, num_groups), c)


def _contributions_and_response(spark: SparkSession, data_dir: str, num_groups: int):
    data, b, x = _blocks_and_vector(spark, data_dir, num_groups)
    return algebra.block_matvec(b, x), response_frame(spark, data.response)


def vector_add_shared(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    """Each group's contribution ``A_g x_g`` plus the response."""
    return algebra.vector_add_shared(*_contributions_and_response(spark, data_dir, num_groups))


def vector_subtract_shared(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    """Each group's contribution ``A_g x_g`` minus the response."""
    return algebra.vector_subtract_shared(*_contributions_and_response(spark, data_dir, num_groups))


def vector_subtract(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    """Padded vector blocks minus ``X(N)``, on keys present in both."""
    _, _, x = _blocks_and_vector(spark, data_dir, num_groups)
    v = blk.read_indexed_vector(spark, _entries(spark, data_dir), num_groups)
    return algebra.vector_subtract(v, x)


def group_norm_sum(
    spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS, power: int = 1
) -> DataFrame:
    """``sum_g ||x_g||^power`` of ``X(N)``, in one row."""
    return algebra.group_norm_sum(align_vector_to_groups(spark, data_dir, num_groups), power)


def frobenius_norm(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    return algebra.frobenius_norm(align_vector_to_groups(spark, data_dir, num_groups))


def dense_column_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every kept column; ``unit`` within 1e-5 of 1; ``zero`` when 0."""
    cols = parse_matrix(read_table(spark, data_dir, "matrix_lines")).columns
    norm = F.sqrt(algebra.dot(F.col("values"), F.col("values")))
    return cols.select("col_id", norm.alias("norm")).select(
        "col_id", "norm", (F.abs(F.col("norm") - 1.0) <= 1e-5).alias("unit"), (F.col("norm") == 0).alias("zero")
    )


def group_screen(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS, mu: float = 50.0) -> DataFrame:
    """Group scores ``||A_g'b||``, which groups survive ``mu``, and the ``lambda_max`` group."""
    data = dense_input(spark, data_dir)
    return screen_groups(algebra.block_matvec_shared(data.blocks(num_groups), data.response), mu)


def group_shrink(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS, mu: float = 1.0) -> DataFrame:
    """Per-group minimiser of ``0.5*||A_g x - b||^2 + mu*||x||``."""
    data = dense_input(spark, data_dir)
    return shrink_groups(data.blocks(num_groups), data.response, mu)


def block_solve(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS, nu: float = 0.0) -> DataFrame:
    """Per-group ridge (least-norm least squares at ``nu = 0``) of ``b`` on the group's columns."""
    data = dense_input(spark, data_dir)
    return solve_blocks(data.blocks(num_groups), data.response, nu)


def _predictions(spark: SparkSession, data_dir: str, num_groups: int):
    data, b, x = _blocks_and_vector(spark, data_dir, num_groups)
    resp = response_frame(spark, data.response)
    pred = algebra.matvec(b, x)
    joined = resp.join(pred.withColumnRenamed("value", "prediction"), "i", "left").select(
        "i", F.coalesce(F.col("prediction"), F.lit(0.0)).alias("prediction"), F.col("value").alias("response")
    )
    return joined.withColumn("residual", F.col("response") - F.col("prediction")), b, x, data


def predict_dense(spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    """Predictions ``Ax``, responses and residuals for the indexed coefficient vector."""
    return _predictions(spark, data_dir, num_groups)[0]


def group_lasso_objective(
    spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS, lam: float = 1.0
) -> DataFrame:
    """``0.5*||Ax - b||^2 + lam * sum_g ||x_g||`` for the indexed coefficient vector."""
    pred, _, x, _ = _predictions(spark, data_dir, num_groups)
    loss = pred.agg((0.5 * F.sum(F.col("residual") * F.col("residual"))).alias("loss")).first()["loss"]
    pen = algebra.group_norms(x).agg(F.coalesce(F.sum("norm"), F.lit(0.0))).first()[0]
    return spark.createDataFrame(
        [(float(loss), float(pen), float(loss) + lam * float(pen))], "loss double, penalty_sum double, objective double"
    )


def optimality_certificate(
    spark: SparkSession, data_dir: str, num_groups: int = DEFAULT_GROUPS, lam: float = 1.0
) -> DataFrame:
    """Group-by-group optimality check of the indexed coefficient vector at ``lam``.

    ``c_g = A_g'(b - Ax)``; an active group needs ``c_g = lam * x_g/||x_g||``,
    an inactive one ``||c_g|| <= lam``. A final row with a null group holds the
    largest violation and whether every group is optimal.
    """
    if lam <= 0:
        raise ValueError(f"lambda must be positive, got {lam}")
    pred, b, x, _ = _predictions(spark, data_dir, num_groups)
    resid = [float(r["residual"]) for r in pred.orderBy("i").collect()]
    corr = algebra.block_matvec_shared(b, resid).withColumnRenamed("value", "c")
    xn = algebra.group_norms(x).withColumnRenamed("norm", "x_norm")
    joined = corr.join(x.select("group_id", F.col("i").alias("j"), F.col("value").alias("x")), ["group_id", "j"]).join(
        xn, "group_id"
    )
    gap = F.col("c") - F.when(F.col("x_norm") > 0, F.lit(lam) * F.col("x") / F.col("x_norm")).otherwise(0.0)
    per_group = joined.groupBy("group_id", "x_norm").agg(
        F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("c_norm"), F.sqrt(F.sum(gap * gap)).alias("active_gap")
    ).select(
        "group_id",
        "x_norm",
        "c_norm",
        (F.col("x_norm") > 0).alias("active"),
        F.when(F.col("x_norm") > 0, F.col("active_gap"))
        .otherwise(F.greatest(F.lit(0.0), F.col("c_norm") - F.lit(lam)))
        .alias("violation"),
    )
    tol = 1e-6 * max(1.0, lam)
    per_group = per_group.withColumn("optimal", F.col("violation") <= tol).cache()
    total = per_group.agg(
        F.lit(None).cast("bigint").alias("group_id"),
        F.lit(None).cast("double").alias("x_norm"),
        F.lit(None).cast("double").alias("c_norm"),
        F.lit(None).cast("boolean").alias("active"),
        F.max("violation").alias("violation"),
        F.bool_and("optimal").alias("optimal"),
    )
    return per_group.unionByName(total)


def group_partial_refit(spark: SparkSession, data_dir: str, num_groups: int = 8, nu: float = 1.0, mu: float = 1.0) -> DataFrame:
    """Every group fitted to what the other groups leave unexplained: ``ridge`` with ``nu``, ``shrunk`` with ``mu``.

    Group ``g`` has the target ``v_g = b - sum of A_h x_h over all other groups h``, ``x`` being the indexed vector.
    """
    if not (nu > 0 and mu > 0):
        raise ValueError(f"nu and mu must be positive, got {nu} and {mu}")
    data, b, x = _blocks_and_vector(spark, data_dir, num_groups)
    own = algebra.block_matvec(b, x)
    whole = own.groupBy("i").agg(F.sum("value").alias("whole"))
    response = response_frame(spark, data.response).withColumnRenamed("value", "b")
    targets = own.join(whole, "i").join(response, "i").select("group_id", "i", (F.col("b") - F.col("whole") + F.col("value")).alias("value"))
    ridge = solve_blocks(b, targets, nu).withColumnRenamed("value", "ridge")
    return ridge.join(shrink_groups(b, targets, mu).withColumnRenamed("value", "shrunk"), ["group_id", "j"])
