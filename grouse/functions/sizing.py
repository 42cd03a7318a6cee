"""Size-checked broadcasting.

A broadcast side is copied to every executor, so it must have a proven bound.
``bounded_broadcast`` counts the side first and broadcasts it only under the
bound; above it the join falls back to a shuffle join that scales with data.

A shuffle before a sort needs enough parts, too: ``parts_to_sort`` gives their
number, so that tasks get more as data grows, not larger, and none spills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few columns that one task sorts in memory, with room to spare in an executor of a few gigabytes.
ROWS_TO_SORT = 1_000_000


def parts_to_sort(df: DataFrame) -> int:
    """Into how many parts to shuffle ``df`` so that each can be sorted in memory; one for each core at least.

    Counts the rows, so give a frame that is cheap to count, such as a table as it is stored.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_TO_SORT))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def require_at_most(n: int, limit: int, what: str) -> None:
    """Fail early, with a clear message, when a bounded quantity exceeds its limit."""
    if n > limit:
        raise ValueError(f"{what} is {n}, above the limit of {limit}")


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input with fewer partitions than the cluster has cores.

    Row-heavy parsing (regular expressions, casts) then runs on every core
    instead of one task per small file; inputs that are already split are
    left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
