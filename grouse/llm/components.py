"""Connected components of a graph whose edges lie in a DataFrame.

Alternates the "large star" and "small star" steps of Kiveris et al. (Connected
Components in MapReduce and Beyond, 2014): every node links its neighbours to the
least of them until each component is one star around its least node. The number of
edges never grows and the steps needed grow with the logarithm of the path lengths.
Nothing is collected but two numbers per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouse.llm.common import stored


def _star(edges: DataFrame) -> DataFrame:
    """Rows ``(u, v, least)``: ``least`` is the smallest of ``u`` and its ``v``.

    The least neighbour of each node is written first: a hub with very many
    neighbours is then a skewed key of a plain join, which Spark can split.
    """
    least = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "star")
    return edges.join(least, "u").select("u", "v", F.least("u", "m").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges(u, v)``: columns ``node``, ``component``.

    ``component`` is the smallest node id reachable. Loops and rows with a null end
    are ignored; a node without an edge to another node has no row.
    """
    pairs = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    pairs = stored(pairs.distinct(), "edges")
    state = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = stored(large.distinct(), "edges")
        small = _star(large)
        small = small.select(
            F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e")
        ).select("e.*")
        pairs = stored(small.where("u <> v").distinct(), "edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
