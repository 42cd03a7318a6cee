"""Block layout of the dense matrix and of vectors.

The dense matrix arrives as columns ``(col_id, values array<double>)``. Its
block layout ``D(N)`` assigns each kept column to one of ``N`` penalty groups by
its rank ``r`` among kept column ids: ``group_id = floor(r*N/n)`` and
``j = r - (smallest rank in the group)``. Group sizes then differ by at most one,
every column is kept whether or not ``N`` divides ``n``, and line order never
matters.

Two physical forms are used:

* **column form** ``(col_id, group_id, j, values)``: one row per column, the
  compact form products and Grams work on (a matrix-vector product is an array
  expression per column, not a join per cell);
* **cell form** ``(group_id, i, j, col_id, value)``: one row per cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouse.functions.ranking import rank_unique


@dataclass
class BlockMatrix:
    """Dense matrix in column form with its group assignment.

    ``columns``: ``(col_id, group_id, j, values)``; ``n`` kept columns,
    ``num_groups`` groups, ``observations`` values per column.
    """

    columns: DataFrame
    n: int
    num_groups: int
    observations: int

    @property
    def cells(self) -> DataFrame:
        """Cell form ``(group_id, i, j, col_id, value)``."""
        return self.columns.select(
            "group_id", "j", "col_id", F.posexplode("values").alias("i", "value")
        ).select("group_id", F.col("i").cast("bigint").alias("i"), "j", "col_id", "value")

    def group_sizes(self) -> list[int]:
        """Columns per group, computed from ``n`` and ``num_groups`` alone."""
        starts = [group_start(g, self.n, self.num_groups) for g in range(self.num_groups + 1)]
        return [starts[g + 1] - starts[g] for g in range(self.num_groups)]


def group_start(g: int, n: int, num_groups: int) -> int:
    """Smallest rank in group ``g``: ``ceil(g*n/N)``."""
    return -(-(g * n) // num_groups)


def group_features(columns: DataFrame, num_groups: int, observations: int) -> BlockMatrix:
    """Assign kept columns to ``num_groups`` penalty groups by rank of ``col_id``.

    ``columns`` holds ``(col_id, values)`` with unique ids. Errors when
    ``num_groups`` is below 1 or above the column count.
    """
    if num_groups < 1:
        raise ValueError(f"number of groups must be at least 1, got {num_groups}")
    ranked, n = rank_unique(columns, "col_id", "r")
    if num_groups > n:
        raise ValueError(f"number of groups {num_groups} exceeds the {n} kept columns")
    gid = F.floor(F.col("r") * F.lit(num_groups) / F.lit(n)).cast("bigint")
    start = F.floor((F.col("group_id") * F.lit(n) + F.lit(num_groups - 1)) / F.lit(num_groups)).cast("bigint")
    grouped = (
        ranked.withColumn("group_id", gid)
        .withColumn("j", (F.col("r") - start).cast("bigint"))
        .select("col_id", "group_id", "j", "values")
    )
    return BlockMatrix(columns=grouped, n=n, num_groups=num_groups, observations=observations)


def align_vector_to_groups(blocks: BlockMatrix, entries: DataFrame) -> DataFrame:
    """Place an indexed vector into the group blocks of ``blocks``: ``X(N)``.

    One row ``(group_id, i, value)`` per kept column, ``i`` its position ``j``
    in the group and ``value`` the entry whose index is the column id, else 0.
    Entries whose index is not a kept column are dropped.
    """
    keyed = entries.select(F.col("index").alias("col_id"), F.col("value").alias("entry"))
    return blocks.columns.select("col_id", "group_id", "j").join(keyed, "col_id", "left").select(
        "group_id", F.col("j").alias("i"), F.coalesce(F.col("entry"), F.lit(0.0)).alias("value")
    )


def read_indexed_vector(spark: SparkSession, entries: DataFrame, num_groups: int) -> DataFrame:
    """Cut an indexed vector into ``num_groups`` equal blocks padded with zeros.

    ``L = 1 + largest index``, ``size = ceil(L/N)``; index ``k`` lands in block
    ``floor(k/size)`` at ``i = k mod size``. Every ``(group_id, i)`` with
    ``group_id < N`` and ``i < size`` is output.
    """
    if num_groups < 1:
        raise ValueError(f"number of groups must be at least 1, got {num_groups}")
    top = entries.agg(F.max("index")).first()[0]
    length = 0 if top is None else int(top) + 1
    size = -(-length // num_groups)
    slots = zero_vector(spark, num_groups, size).withColumn("index", F.col("group_id") * size + F.col("i"))
    return slots.join(entries.select("index", F.col("value").alias("entry")), "index", "left").select(
        "group_id", "i", F.coalesce(F.col("entry"), F.col("value")).alias("value")
    )


def zero_vector(spark: SparkSession, num_groups: int, size: int) -> DataFrame:
    """``num_groups`` blocks of ``size`` zeros: ``(group_id, i, value)``."""
    if size <= 0:
        return spark.range(0).select(
            F.lit(0).cast("bigint").alias("group_id"), F.lit(0).cast("bigint").alias("i"), F.lit(0.0).alias("value")
        )
    return spark.range(num_groups * size).select(
        (F.col("id") / size).cast("bigint").alias("group_id"),
        (F.col("id") % size).alias("i"),
        F.lit(0.0).alias("value"),
    )


def block_shape(cells: DataFrame) -> DataFrame:
    """Rows, columns and stored cells of every block; ``complete`` when dense."""
    return cells.groupBy("group_id").agg(
        F.countDistinct("i").alias("rows"), F.countDistinct("j").alias("cols"), F.count("*").alias("cells")
    ).withColumn("complete", F.col("cells") == F.col("rows") * F.col("cols"))


def block_transpose(cells: DataFrame) -> DataFrame:
    """Transpose every block, keeping group keys: a projection, no shuffle."""
    return cells.select("group_id", F.col("j").alias("i"), F.col("i").alias("j"), "value")
