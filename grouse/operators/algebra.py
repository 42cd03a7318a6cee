"""Grouped linear algebra on block vectors and block matrices.

Block vectors are ``(group_id, i, value)``; shared vectors ``(i, value)``;
block matrices are in the column form of :mod:`grouse.operators.blocks`.
Products on the column form are array expressions evaluated per column inside
whole-stage code generation; only the final sums shuffle, after map-side
partial aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouse.functions.sizing import bounded_broadcast
from grouse.operators.blocks import BlockMatrix

# Columns of a tile that a Gram multiplies at a time.
GRAM_STRIP_COLUMNS = 64
# Tiles that a group's columns are cut into for its Gram; a tile has no more columns than the second number.
GRAM_TILES, MAX_TILE_COLUMNS = 16, 8192
# Most coefficient rows a product may broadcast; above it the join shuffles.
VECTOR_BROADCAST_ROWS = 5_000_000


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equally long ``array<double>`` columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def vector_scale(v: DataFrame, c: float) -> DataFrame:
    """``c * v`` for every block; zero entries stay as rows."""
    return v.select("group_id", "i", (F.col("value") * F.lit(float(c))).alias("value"))


def _with_shared(v: DataFrame, shared: DataFrame, sign: float) -> DataFrame:
    s = bounded_broadcast(shared.select("i", F.col("value").alias("shared")), VECTOR_BROADCAST_ROWS)
    joined = v.join(s, "i", "left")
    checked = F.when(
        F.col("shared").isNull(),
        F.raise_error(F.concat(F.lit("shared vector has no entry for i = "), F.col("i").cast("string"))),
    ).otherwise(F.col("value") + F.lit(sign) * F.col("shared"))
    return joined.select("group_id", "i", checked.cast("double").alias("value"))


def vector_add_shared(v: DataFrame, shared: DataFrame) -> DataFrame:
    """Add the same shared vector to every block; a key without an entry is an error."""
    return _with_shared(v, shared, 1.0)


def vector_subtract_shared(v: DataFrame, shared: DataFrame) -> DataFrame:
    """Subtract the same shared vector from every block."""
    return _with_shared(v, shared, -1.0)


def vector_subtract(v: DataFrame, w: DataFrame) -> DataFrame:
    """``v - w`` on keys present in both; keys on one side only drop out."""
    return v.join(w.withColumnRenamed("value", "w"), ["group_id", "i"], "inner").select(
        "group_id", "i", (F.col("value") - F.col("w")).alias("value")
    )


def add_scaled_identity(m: DataFrame, nu: float) -> DataFrame:
    """Add ``nu * I`` to every block matrix ``(group_id, i, j, value)``; absent keys stay absent."""
    return m.select(
        "group_id", "i", "j", F.when(F.col("i") == F.col("j"), F.col("value") + F.lit(float(nu))).otherwise(
            F.col("value")
        ).alias("value")
    )


def matrix_add_shared(m: DataFrame, shared: DataFrame) -> DataFrame:
    """Add one shared matrix ``(i, j, value)`` to every block; only present keys change."""
    s = shared.select("i", "j", F.col("value").alias("shared"))
    return m.join(s, ["i", "j"], "left").select(
        "group_id", "i", "j", (F.col("value") + F.coalesce(F.col("shared"), F.lit(0.0))).alias("value")
    )


def _columns_with_coefficients(blocks: BlockMatrix, x: DataFrame) -> DataFrame:
    coef = bounded_broadcast(x.select("group_id", F.col("i").alias("j"), F.col("value").alias("coef")), VECTOR_BROADCAST_ROWS)
    return blocks.columns.join(coef, ["group_id", "j"], "inner")


def block_matvec(blocks: BlockMatrix, x: DataFrame) -> DataFrame:
    """``A_g x_g`` for every group: ``(group_id, i, value)`` per group and observation."""
    scaled = _columns_with_coefficients(blocks, x).select(
        "group_id", F.posexplode(F.transform("values", lambda v: v * F.col("coef"))).alias("i", "value")
    )
    return scaled.groupBy("group_id", F.col("i").cast("bigint").alias("i")).agg(F.sum("value").alias("value"))


def matvec(blocks: BlockMatrix, x: DataFrame) -> DataFrame:
    """``A x = sum_g A_g x_g``: the model's predictions ``(i, value)``."""
    scaled = _columns_with_coefficients(blocks, x).select(
        F.posexplode(F.transform("values", lambda v: v * F.col("coef"))).alias("i", "value")
    )
    return scaled.groupBy(F.col("i").cast("bigint").alias("i")).agg(F.sum("value").alias("value"))


def block_matvec_shared(blocks: BlockMatrix, shared: list[float]) -> DataFrame:
    """``A_g' b`` for every group: ``(group_id, j, value)``; no shuffle.

    ``shared`` is the dense shared vector (one value per observation), which
    the column layout bounds to the number of values per line.
    """
    b = F.array(*[F.lit(float(v)) for v in shared])
    return blocks.columns.select("group_id", "j", dot(F.col("values"), b).alias("value"))


def _tile_products(batches):
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            jb = np.asarray(row.jb, dtype=np.int64)
            b = np.stack(row.vb)
            for first in range(0, len(row.ja), GRAM_STRIP_COLUMNS):
                ja = np.asarray(row.ja[first : first + GRAM_STRIP_COLUMNS], dtype=np.int64)
                prod = np.stack(row.va[first : first + GRAM_STRIP_COLUMNS]) @ b.T
                ii = np.repeat(ja, len(jb))
                jj = np.tile(jb, len(ja))
                vals = prod.ravel()
                gid = np.full(ii.size, row.group_id, dtype=np.int64)
                yield pd.DataFrame({"group_id": gid, "i": ii, "j": jj, "value": vals})
                if row.tile_a != row.tile_b:
                    yield pd.DataFrame({"group_id": gid, "i": jj, "j": ii, "value": vals})


def gram_tile_columns(group_size: int) -> int:
    """Columns of a tile: every column is copied once for each tile of its group, so their number stays the same as groups grow."""
    return min(MAX_TILE_COLUMNS, max(GRAM_STRIP_COLUMNS, -(-group_size // GRAM_TILES)))


def block_gram(blocks: BlockMatrix, tile: int | None = None) -> DataFrame:
    """``A_g' A_g`` for every group, every pair of local columns, zeros included.

    Columns of a group are packed into tiles of at most ``tile`` columns (:func:`gram_tile_columns` by default). Each
    tile is replicated to the tiles it pairs with (``tile_a <= tile_b``, the
    other half follows by symmetry) and the pairs meet on
    ``(group_id, tile_a, tile_b)``; one task multiplies one tile pair with
    NumPy, so no task holds more than two tiles however large a group is.
    """
    n, k = blocks.n, blocks.num_groups
    tile = tile or gram_tile_columns(-(-n // k))
    g = F.col("group_id")

    def start(gg: Column) -> Column:
        return F.floor((gg * F.lit(n) + F.lit(k - 1)) / F.lit(k))

    tiles = F.floor((start(g + 1) - start(g) + F.lit(tile - 1)) / F.lit(tile)).cast("int")
    packed = (
        blocks.columns.withColumn("tile", (F.col("j") / tile).cast("int"))
        .withColumn("nt", tiles)
        .groupBy("group_id", "tile", "nt")
        .agg(F.sort_array(F.collect_list(F.struct("j", "values"))).alias("cols"))
        .select("group_id", "tile", "nt", F.col("cols.j").alias("js"), F.col("cols.values").alias("vs"))
    )
    left = packed.select(
        "group_id", F.col("tile").alias("tile_a"), F.col("js").alias("ja"), F.col("vs").alias("va"),
        F.explode(F.sequence(F.col("tile"), F.col("nt") - 1)).alias("tile_b"),
    )
    right = packed.select(
        "group_id", F.col("tile").alias("tile_b"), F.col("js").alias("jb"), F.col("vs").alias("vb"),
        F.explode(F.sequence(F.lit(0), F.col("tile"))).alias("tile_a"),
    )
    pairs = left.join(right, ["group_id", "tile_a", "tile_b"])
    return pairs.mapInPandas(_tile_products, "group_id long, i long, j long, value double")


def group_norms(v: DataFrame) -> DataFrame:
    """``||v_g||_2`` per group: ``(group_id, norm)``."""
    return v.groupBy("group_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))


def group_norm_sum(v: DataFrame, power: int) -> DataFrame:
    """``sum_g ||v_g||_2 ** power`` with no final root: ``(power, value)``."""
    if power not in (1, 2):
        raise ValueError(f"power must be 1 or 2, got {power}")
    total = group_norms(v).agg(F.coalesce(F.sum(F.pow(F.col("norm"), F.lit(float(power)))), F.lit(0.0)).alias("value"))
    return total.select(F.lit(power).cast("int").alias("power"), "value")


def frobenius_norm(v: DataFrame) -> DataFrame:
    """Root of the sum of squares over all blocks: one row ``(value)``."""
    return v.agg(F.sqrt(F.coalesce(F.sum(F.col("value") * F.col("value")), F.lit(0.0))).alias("value"))
