"""Which categorical attributes of sales explain the price."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouse.functions.parse import is_finite
from grouse.functions.sizing import require_at_most
from grouse.plans.descent import descend, eigen_blocks
from grouse.plans.summary import MAX_TALL_FEATURES
from grouse.session import read_table, work_path

FACTORS = ("l_returnflag", "l_linestatus", "o_orderstatus", "o_orderpriority", "p_brand", "p_type", "c_mktsegment")


def factor_moments(rows: DataFrame, factors: tuple[str, ...], response: str) -> tuple[DataFrame, DataFrame]:
    """Sums that a fit on one 0/1 column for each factor value needs, without building the columns.

    Returns ``pairs (a, b, n)``, how many rows have both values, and ``levels (a, n, total)``, with the response's
    total. A value is ``(factor, value)``, ``factor`` being its number; nulls have no column. Rows are first added up by
    their combination of values, so that pairs are made of combinations and not of rows.
    """
    combined = rows.groupBy(*factors).agg(F.count("*").alias("n"), F.sum(response).alias("total"))
    values = F.array(*(F.struct(F.lit(k).alias("factor"), F.col(f).cast("string").alias("value")) for k, f in enumerate(factors)))
    each = combined.select("n", "total", F.filter(values, lambda v: v["value"].isNotNull()).alias("values"))
    levels = each.select("n", "total", F.explode("values").alias("a")).groupBy("a").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    pairs = each.select("n", "values", F.explode("values").alias("a")).select("n", "a", F.explode("values").alias("b"))
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n")), levels


def select_table_factors(spark: SparkSession, data_dir: str, ratio: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Fit the price of a sales line on categorical attributes, each entering or leaving the model as a whole.

    The response is the price less its mean. The coefficient of every factor value is written under ``out_dir``.
    """
    if not 0 < ratio <= 1:
        raise ValueError(f"ratio must lie in (0, 1], got {ratio}")
    lines = read_table(spark, data_dir, "lineitem").withColumn("price", F.col("l_extendedprice").cast("double")).where(is_finite(F.col("price")))
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderstatus", "o_orderpriority")
    parts = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), "p_brand", "p_type")
    customers = read_table(spark, data_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_mktsegment")
    rows = lines.join(orders, "l_orderkey", "left").join(parts, "l_partkey", "left").join(customers, "o_custkey", "left")
    mean = lines.agg(F.mean("price")).first()[0] or 0.0
    pairs, levels = factor_moments(rows.withColumn("price", F.col("price") - mean), FACTORS, "price")

    found = levels.limit(MAX_TALL_FEATURES + 1).collect()
    require_at_most(len(found), MAX_TALL_FEATURES, "number of factor values")
    found.sort(key=lambda r: (r.a.factor, r.a.value))
    place = {(r.a.factor, r.a.value): n for n, r in enumerate(found)}
    gram = np.zeros((len(found), len(found)))
    for r in pairs.collect():
        gram[place[tuple(r.a)], place[tuple(r.b)]] = r.n
    q, owner = np.array([r.total for r in found]), np.array([r.a.factor for r in found], dtype=int)
    scores = [float(np.linalg.norm(q[owner == k])) for k in range(len(FACTORS))]
    x = descend(gram, q, eigen_blocks(gram, owner), ratio * max(scores), np.zeros(len(q))) if ratio < 1 else np.zeros(len(q))

    values = [(FACTORS[r.a.factor], r.a.value, float(c)) for r, c in zip(found, x)]
    path = out_dir or work_path(spark, "select_table_factors")
    spark.createDataFrame(values, "factor string, value string, coef double").write.mode("overwrite").parquet(f"{path}/coefficients")
    norms = [float(np.linalg.norm(x[owner == k])) for k in range(len(FACTORS))]
    report = [(f, int(np.sum(owner == k)), scores[k], norms[k], norms[k] > 0) for k, f in enumerate(FACTORS)]
    return spark.createDataFrame(report, "factor string, levels long, score double, coef_norm double, active boolean")
