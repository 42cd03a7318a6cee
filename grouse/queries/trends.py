"""Long-term trends of order prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouse.functions.parse import is_finite
from grouse.operators.least_squares import solve_tall_blocks
from grouse.session import read_table


def _days(table: DataFrame, time: str) -> Column:
    """Whole days from 1970-01-01 in UTC, whatever the session's time zone."""
    if dict(table.dtypes)[time] == "date":
        return F.unix_date(time).cast("bigint")
    return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / 86_400_000_000)


def segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cubic trend of order prices in each market segment, by least squares in days from 1970.

    The powers of such dates are nearly collinear. Each segment is therefore fitted on dates moved and
    scaled to -1..1, by QR factors, and the coefficients are turned back. Orders of one day have the same
    powers, so their mean with their number as weight stands for them. Segments with orders on fewer than four days have no coefficients.
    """
    orders = read_table(spark, data_dir, "orders")
    price = F.col("o_totalprice").cast("double")
    orders = orders.select(F.col("o_custkey").alias("c_custkey"), _days(orders, "o_orderdate").alias("t"), price.alias("price"))
    customers = read_table(spark, data_dir, "customer").select("c_custkey", F.col("c_mktsegment").alias("segment"))
    used = orders.where(is_finite(F.col("price")) & F.col("t").isNotNull()).join(customers.where("segment is not null"), "c_custkey")
    daily = used.groupBy("segment", "t").agg(F.count("*").alias("n"), F.mean("price").alias("price"))

    middle, half = (F.min("t") + F.max("t")) / 2, F.greatest((F.max("t") - F.min("t")) / 2, F.lit(1.0))
    spans = daily.groupBy("segment").agg(F.sum("n").alias("orders"), F.count("*").alias("days"), middle.alias("m"), half.alias("h"))
    weight, s = F.sqrt("n"), (F.col("t") - F.col("m")) / F.col("h")
    powers = {f"s{k}": weight * F.pow(s, F.lit(k)) for k in range(4)}
    rows = daily.join(spans, "segment").select("segment", (weight * F.col("price")).alias("y"), *(c.alias(k) for k, c in powers.items()))
    fits = solve_tall_blocks(rows, "segment", list(powers), "y").select("segment", "coef")

    m = F.col("m")
    d0, d1, d2, d3 = (F.col("coef")[k] / F.pow("h", F.lit(k)) for k in range(4))
    coefficients = {"c0": d0 - m * (d1 - m * (d2 - m * d3)), "c1": d1 - m * (2 * d2 - 3 * m * d3), "c2": d2 - 3 * m * d3, "c3": d3}
    return spans.join(fits, "segment").select("segment", "orders", *(F.when(F.col("days") >= 4, c).alias(k) for k, c in coefficients.items()))
