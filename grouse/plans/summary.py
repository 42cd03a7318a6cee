"""Bounded summaries of the data that a fit iterates on.

Spark makes one pass over the data and aggregates a summary whose size does
not grow with the row count; the ADMM iterations then run on that summary, as
MLlib's normal-equation solver does. Two shapes:

* **Wide** (dense text: few observations ``m``, many columns): per group the
  kernel ``K_g = A_g A_g'`` (``m x m``), summed over bounded column batches
  with ``mapInPandas`` and a ``groupBy``; its eigendecomposition runs per
  group with ``applyInPandas``. Size ``N*m^2``, checked.
* **Tall** (sparse cells: many observations, a catalogue of features): the
  cross-Gram ``[A b]'[A b]`` over used features. Each observation's cells meet
  in one row, every task adds up the products of its rows, and a ``groupBy`` adds
  up the tasks' sums. The result has at most ``(n+1)^2`` entries, checked.

Both give the same iterates as iterating over the rows themselves, because
``z``, ``u`` and ``abar`` always lie in the span of the columns of ``[A b]``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouse.functions.sizing import parts_to_sort, require_at_most
from grouse.operators.blocks import BlockMatrix
from grouse.plans.admm import SharedSpace

# Largest wide summary, in doubles (N * m * m).
MAX_WIDE_SUMMARY = 64_000_000
# Largest feature count of a tall summary (its Gram has (n+1)^2 entries).
MAX_TALL_FEATURES = 6_000
# Sums of products that a task holds at a time, unless one part alone has more, and about how many it hands on in a batch.
MAX_SUMS_IN_TASK, SUMS_PER_BATCH = 32_000_000, 1_000_000
# Tasks that sum products, for each core: each hands on its own sums.
TASKS_PER_CORE = 4


class WideSpace(SharedSpace):
    """Observation space ``R^m`` with per-group kernel eigensystems."""

    def __init__(self, group_ids: list[int], s: np.ndarray, u: np.ndarray, b: np.ndarray, n: int):
        self.group_ids = list(group_ids)
        self.lam = np.maximum(s, 0.0)
        self.u = u  # (N, m, r)
        self.uh = u * np.sqrt(self.lam)[:, None, :]
        self.uh_t = np.ascontiguousarray(self.uh.transpose(0, 2, 1))
        self.b = np.asarray(b, dtype=float)
        self.n = n

    def metric(self, w):
        return w

    def project(self, mw):
        return self.uh_t @ mw

    def combine(self, y):
        return np.matmul(self.uh, y[:, :, None])[:, :, 0].sum(axis=0)

    def column_weights(self, y: np.ndarray) -> np.ndarray:
        """``w_g`` with ``x_g = A_g' w_g`` for every group: ``(N, m)``."""
        top = self.lam.max(axis=1, keepdims=True)
        keep = self.lam > 1e-12 * np.maximum(top, np.finfo(float).tiny)
        scaled = np.where(keep, y / np.sqrt(np.where(keep, self.lam, 1.0)), 0.0)
        return np.einsum("gmr,gr->gm", self.u, scaled)


class TallSpace(SharedSpace):
    """Span of ``[A b]`` in coefficient form, with the cross-Gram as metric.

    Shared vectors are kept in the eigenbasis of every group's Gram
    (``Q = diag(V_g)``, the response coordinate unchanged) and the metric is
    stored as ``Q' M Q``. A group's correlation ``V_g' A_g' w`` is then a slice
    of one matrix-vector product, and ``sum_g A_g V_g y_g`` is ``y`` itself.
    """

    def __init__(self, gram: np.ndarray, feature_groups: np.ndarray):
        n = gram.shape[0] - 1
        self.n = n
        self.cross_gram = gram
        groups, starts = np.unique(feature_groups, return_index=True)
        order = np.argsort(starts)
        self.group_ids = [int(g) for g in groups[order]]
        bounds = list(np.sort(starts)) + [n]
        sizes = [bounds[k + 1] - bounds[k] for k in range(len(bounds) - 1)]
        pmax = max(sizes) if sizes else 0
        big_n = len(sizes)
        self.index = np.full((big_n, pmax), n + 1, dtype=np.int64)
        self.vecs = np.zeros((big_n, pmax, pmax))
        self.lam = np.zeros((big_n, pmax))
        rotated = np.array(gram, dtype=float, copy=True)
        for g in range(big_n):
            lo, size = bounds[g], sizes[g]
            self.index[g, :size] = np.arange(lo, lo + size)
            block = gram[lo : lo + size, lo : lo + size]
            lam, vecs = np.linalg.eigh((block + block.T) / 2.0)
            self.lam[g, :size] = np.maximum(lam, 0.0)
            self.vecs[g, :size, :size] = vecs
            rotated[lo : lo + size, :] = vecs.T @ rotated[lo : lo + size, :]
        for g in range(big_n):
            lo, size = bounds[g], sizes[g]
            rotated[:, lo : lo + size] = rotated[:, lo : lo + size] @ self.vecs[g, :size, :size]
        self.gram = (rotated + rotated.T) / 2.0
        self.flat_index = self.index.ravel()
        self.b = np.zeros(n + 1)
        self.b[n] = 1.0

    def metric(self, w):
        return self.gram @ w

    def project(self, mw):
        return np.concatenate([mw, [0.0, 0.0]])[self.index]

    def combine(self, y):
        out = np.zeros(self.n + 3)
        out[self.flat_index] = y.ravel()
        out[self.n + 1] = 0.0
        return out[: self.n + 1]

    def coefficients(self, y: np.ndarray) -> np.ndarray:
        """Coefficients in feature order: ``x_g = V_g y_g``."""
        x = np.matmul(self.vecs, y[:, :, None])[:, :, 0]
        out = np.zeros(self.n + 3)
        out[self.flat_index] = x.ravel()
        return out[: self.n]


_KERNEL_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _kernel_parts(batches):
    for pdf in batches:
        if pdf.empty:
            continue
        for gid, sub in pdf.groupby("group_id", sort=False):
            a = np.stack(sub["values"].to_numpy())
            k = a.T @ a
            m = k.shape[0]
            ii, kk = np.meshgrid(np.arange(m, dtype=np.int32), np.arange(m, dtype=np.int32), indexing="ij")
            yield pd.DataFrame({"group_id": np.int64(gid), "i": ii.ravel(), "k": kk.ravel(), "value": k.ravel()})


def _eigen_of_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    m = int(max(pdf["i"].max(), pdf["k"].max())) + 1
    k = np.zeros((m, m))
    k[pdf["i"].to_numpy(), pdf["k"].to_numpy()] = pdf["value"].to_numpy()
    s, u = np.linalg.eigh((k + k.T) / 2.0)
    return pd.DataFrame({"group_id": [int(pdf["group_id"].iloc[0])], "s": [s.tolist()], "u": [u.ravel().tolist()]})


def group_kernels(blocks: BlockMatrix) -> DataFrame:
    """``K_g = A_g A_g'`` entries ``(group_id, i, k, value)`` for every group."""
    parts = blocks.columns.select("group_id", "values").mapInPandas(_kernel_parts, _KERNEL_SCHEMA)
    return parts.groupBy("group_id", "i", "k").agg(F.sum("value").alias("value"))


def wide_space(blocks: BlockMatrix, response: list[float]) -> WideSpace:
    """The wide summary of a dense block matrix and its response."""
    m = blocks.observations
    require_at_most(blocks.num_groups * m * m, MAX_WIDE_SUMMARY, "wide summary size (groups x m x m)")
    eig = (
        group_kernels(blocks)
        .groupBy("group_id")
        .applyInPandas(_eigen_of_kernel, "group_id long, s array<double>, u array<double>")
        .toPandas()
        .sort_values("group_id")
    )
    gids = eig["group_id"].astype(int).tolist()
    s = np.array([np.asarray(v) for v in eig["s"]]).reshape(len(gids), m)
    u = np.array([np.asarray(v) for v in eig["u"]]).reshape(len(gids), m, m)
    missing = set(range(blocks.num_groups)) - set(gids)
    if missing:
        raise ValueError(f"groups without columns: {sorted(missing)[:5]}")
    return WideSpace(gids, s, u, np.asarray(response, dtype=float), blocks.n)


def _pair_sums(size: int):
    """Adds up ``weight * x_a * x_b`` of every two entries ``(f, x)`` of a row, ``a <= b``, by the row's part."""

    def add_up(batches):
        totals: dict[int, np.ndarray] = {}

        def handed_on():
            rows = max(1, SUMS_PER_BATCH // size)
            for part, total in totals.items():
                for first in range(0, size, rows):
                    block = total[first * size : (first + rows) * size]
                    at = np.flatnonzero(block)
                    columns = np.full(at.size, part), first + at // size, at % size, block[at]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "a", "b", "value"])
            totals.clear()

        for batch in batches:
            lists = batch.column("entries")
            entries, length = lists.flatten(), lists.value_lengths().to_numpy()
            f, x = (entries.field(k).to_numpy() for k in (0, 1))
            row = np.repeat(np.arange(len(length)), length)
            others, start = length[row], (np.cumsum(length) - length)[row]
            left = np.repeat(np.arange(len(f)), others)
            right = np.arange(left.size) - np.repeat(np.cumsum(others) - others - start, others)
            once = f[left] <= f[right]
            left, right = left[once], right[once]
            value = batch.column("weight").to_numpy()[row[left]] * x[left] * x[right]
            cell, parts = f[left] * size + f[right], batch.column("part").to_numpy()
            for part in np.unique(parts).tolist():
                if part not in totals:
                    if (len(totals) + 1) * size * size > MAX_SUMS_IN_TASK:
                        yield from handed_on()
                    totals[part] = np.zeros(size * size)
                mine = parts[row[left]] == part
                np.add.at(totals[part], cell[mine], value[mine])
        yield from handed_on()

    return add_up


def moments(cells: DataFrame, observations: DataFrame, features: pd.DataFrame) -> DataFrame:
    """Moments ``(part, a, b, value)``, ``a <= b``, of each part of the observations; those that are 0 are left out.

    ``cells``: ``(obs_id, feature_id, value)``. ``observations``: ``(obs_id, part, response, weight)``; one that counts in
    several parts has a row for each, and a weight of -1 takes it out of its part. ``features`` numbers features by ``f`` from 0 to
    ``n - 1``; ``n`` stands for the response and ``n + 1`` for the number 1.

    Cells are shuffled once, to meet in one row for each observation. Each task hands on only its sums, and there are at most a
    few tasks for each core, so what is shuffled for the sums does not grow with the cells.
    """
    n, spark = len(features), cells.sparkSession
    entry = "array<struct<f: bigint, x: double>>"
    own = F.array(*(F.struct(F.lit(f).alias("f"), x.alias("x")) for f, x in ((n, F.col("response")), (n + 1, F.lit(1.0))))).cast(entry)
    rows = observations.select("obs_id", F.col("part").cast("bigint").alias("part"), "weight", own.alias("entries"))
    if n:
        number = F.broadcast(spark.createDataFrame(features[["feature_id", "f"]]))
        mine = cells.join(number, "feature_id").select("obs_id", "f", "value").repartition(parts_to_sort(cells), "obs_id")
        mine = mine.groupBy("obs_id").agg(F.collect_list(F.struct("f", "value")).cast(entry).alias("cells"))
        both = F.when(F.col("cells").isNull(), F.col("entries")).otherwise(F.concat("cells", "entries"))
        rows = rows.join(mine, "obs_id", "left").withColumn("entries", both)
    sums = rows.select("part", "weight", "entries").coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return sums.mapInArrow(_pair_sums(n + 2), "part long, a long, b long, value double").groupBy("part", "a", "b").agg(F.sum("value").alias("value"))


def tall_space(spark: SparkSession, design: DataFrame, response: DataFrame) -> tuple[TallSpace, pd.DataFrame]:
    """The tall summary of a sparse design.

    ``design``: ``(obs_id, feature_id, group_id, position, value)`` cells of
    used features and labelled observations. ``response``: ``(obs_id, response)``
    of the labelled observations. Returns the space and the feature table
    ``(feature_id, group_id, position, f)`` in coefficient order.
    """
    features = design.select("feature_id", "group_id", "position").distinct()
    n = features.count()
    require_at_most(n, MAX_TALL_FEATURES, "used feature count of a tall summary")
    feats = features.toPandas().sort_values(["group_id", "position", "feature_id"]).reset_index(drop=True)
    feats["f"] = np.arange(len(feats), dtype=np.int64)
    observations = response.select("obs_id", F.lit(0).alias("part"), "response", F.lit(1.0).alias("weight"))
    gram = cross_gram(moments(design, observations, feats), n)
    return TallSpace(gram, feats["group_id"].to_numpy()), feats


def cross_gram(sums: DataFrame, n: int) -> np.ndarray:
    """The cross-Gram of ``n`` features and the response, from the moments of one part."""
    rows = sums.where(F.col("b") <= n).select("a", "b", "value").toPandas()
    gram = np.zeros((n + 1, n + 1))
    a, b, v = (rows[c].to_numpy() for c in ("a", "b", "value"))
    gram[a, b] = v
    gram[b, a] = v
    return gram
