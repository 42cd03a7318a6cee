"""Global ranking of unique keys without a single-partition window.

A window with no ``partitionBy`` sorts every row in one task. Instead, keys
are cut into value ranges ("buckets"); a small table of per-bucket counts gives
each bucket its offset, and rows are numbered inside their bucket by a
partitioned window. Because keys are unique, a bucket of width ``w`` holds at
most ``w`` rows, so no task sees more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many value ranges to cut the keys into; the offset table has this many rows.
TARGET_BUCKETS = 4096


def rank_unique(df: DataFrame, key: str, rank_col: str = "rank") -> tuple[DataFrame, int]:
    """Add ``rank_col``, the 0-based rank of ``key`` (unique, integral) in ascending order.

    Returns the ranked frame and the row count.
    """
    stats = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count("*").alias("n")).first()
    n = int(stats["n"])
    if n == 0:
        return df.withColumn(rank_col, F.lit(None).cast("bigint")), 0
    lo, hi = int(stats["lo"]), int(stats["hi"])
    width = max(1, -(-(hi - lo + 1) // TARGET_BUCKETS))
    bucketed = df.withColumn("_bucket", F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    counts = bucketed.groupBy("_bucket").agg(F.count("*").alias("_cnt"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    ranked = (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(rank_col, (F.col("_offset") + within).cast("bigint"))
        .drop("_bucket", "_offset")
    )
    return ranked, n
