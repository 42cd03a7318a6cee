"""Least squares for many tall blocks at once, by a tree of QR factors.

The normal equations square a block's condition number, so nearly collinear columns lose all their digits.
Here every partition reduces its rows of a block to a triangle that is no taller than the block is wide.
The triangles of ``FAN`` partitions at a time are stacked and reduced again, until each block has one. No
task holds more than a few triangles of a block, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partitions whose triangles are joined in one step.
FAN = 32
#: Blocks that a task keeps a triangle for before it hands them on.
HELD_BLOCKS = 4096
#: Singular values below this fraction of the largest count as zero, with all columns scaled to length 1.
RANK_TOLERANCE = 1e-14


def _reduced(rows: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.concatenate(rows), mode="r")


def _solved(triangle: np.ndarray) -> tuple[int, np.ndarray, float]:
    """Rank, coefficients and length of the residual from the triangle of ``[A b]``."""
    a, b = triangle[:, :-1], triangle[:, -1]
    length = np.linalg.norm(a, axis=0)
    length[length == 0] = 1.0
    x, _, rank, _ = np.linalg.lstsq(a / length, b, rcond=RANK_TOLERANCE)
    return int(rank), x / length, float(np.linalg.norm(b - a @ (x / length)))


def solve_tall_blocks(rows: DataFrame, block: str, columns: Sequence[str], response: str) -> DataFrame:
    """Fit ``response`` on ``columns`` by least squares, for each value of ``block`` on its own rows.

    Returns ``(block, rows, rank, coef, residual_norm)``, ``coef`` in the order of ``columns``. If columns depend on each
    other, one of the best fits is returned. Rows with a null block, column or response are left out; no rows give no blocks.
    """
    width = len(columns) + 1
    numbers = [F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate([*columns, response])]
    used = rows.select(F.col(block).alias("block"), *numbers).dropna()
    schema = f"block {dict(used.dtypes)['block']}, part long, rows long, triangle array<double>"

    def frame(held: dict, part: int) -> pd.DataFrame:
        found = [(key, part, count, triangle.ravel()) for key, (count, triangle) in held.items()]
        return pd.DataFrame(found, columns=["block", "part", "rows", "triangle"])

    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held = TaskContext.get().partitionId(), {}
        for batch in batches:
            for key, own in batch.groupby("block", sort=False):
                count, before = held.get(key, (0, np.zeros((0, width))))
                held[key] = count + len(own), _reduced([before, own.iloc[:, 1:].to_numpy(float)])
            if len(held) > HELD_BLOCKS:
                yield frame(held, part)
                held = {}
        yield frame(held, part)

    def joined(same: pd.DataFrame) -> pd.DataFrame:
        triangle = _reduced([np.reshape(t, (-1, width)) for t in same["triangle"]])
        return frame({same["block"].iloc[0]: (int(same["rows"].sum()), triangle)}, int(same["part"].iloc[0]) // FAN)

    def fitted(same: pd.DataFrame) -> pd.DataFrame:
        rank, coef, left = _solved(_reduced([np.reshape(t, (-1, width)) for t in same["triangle"]]))
        return pd.DataFrame([(same["block"].iloc[0], int(same["rows"].sum()), rank, coef, left)], columns=["block", "rows", "rank", "coef", "residual_norm"])

    triangles = used.mapInPandas(of_partition, schema)
    for _ in range(2):
        triangles = triangles.groupBy("block", F.floor(F.col("part") / FAN)).applyInPandas(joined, schema)
    result = schema.partition(", part")[0] + ", rows long, rank int, coef array<double>, residual_norm double"
    return triangles.groupBy("block").applyInPandas(fitted, result).withColumnRenamed("block", block)
