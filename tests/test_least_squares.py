"""Tall least squares against exact rational solutions."""

import datetime as dt
from fractions import Fraction

import numpy as np
import pytest

from grouse.operators.least_squares import solve_tall_blocks
from grouse.queries.trends import segment_trend


def exact_fit(rows, b):
    """Normal equations in fractions, solved by elimination without any rounding."""
    n = len(rows[0])
    m = [[sum(Fraction(r[i]) * Fraction(r[j]) for r in rows) for j in range(n)] + [sum(Fraction(r[i]) * Fraction(y) for r, y in zip(rows, b))] for i in range(n)]
    for i in range(n):
        pivot = next(k for k in range(i, n) if m[k][i])
        m[i], m[pivot] = m[pivot], m[i]
        m[i] = [v / m[i][i] for v in m[i]]
        for k in range(n):
            if k != i:
                m[k] = [v - m[k][i] * w for v, w in zip(m[k], m[i])]
    return [r[n] for r in m]


def test_nearly_collinear_columns_keep_their_accuracy(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=(400, 3))
    # The Gram of these columns has a condition number of 1e14, at which normal equations are worthless.
    a[:, 2] = a[:, 0] + 1e-7 * a[:, 2]
    b = a @ [1.0, 2.0, 3.0]
    rows = [("x" if i % 4 else "y", *a[i].tolist(), float(b[i])) for i in range(400)] + [(None, 1.0, 1.0, 1.0, 1.0), ("x", None, 1.0, 1.0, 1.0), ("z", 1.0, 1.0, 0.0, 4.0)]
    df = spark.createDataFrame(rows, "g string, p double, q double, r double, y double").repartition(70)
    got = {r.g: r for r in solve_tall_blocks(df, "g", ["p", "q", "r"], "y").collect()}
    assert {g: (r.rows, r.rank) for g, r in got.items()} == {"x": (300, 3), "y": (100, 3), "z": (1, 1)}
    for g, own in (("x", np.arange(400) % 4 > 0), ("y", np.arange(400) % 4 == 0)):
        want = [float(v) for v in exact_fit(a[own].tolist(), b[own].tolist())]
        assert np.allclose(got[g].coef, want, rtol=0, atol=1e-8)
    assert np.allclose(got["z"].coef, [2.0, 2.0, 0.0])
    assert solve_tall_blocks(df.limit(0), "g", ["p"], "y").count() == 0


def test_trend_equals_the_exact_solution(spark, scratch):
    rng = np.random.default_rng(4)
    day = dt.date(1992, 1, 1)
    orders = [(k, int(rng.integers(12)), float(np.round(rng.uniform(900, 500_000), 2)), day + dt.timedelta(days=int(rng.integers(2400)))) for k in range(500)]
    orders += [orders[0], (900, 1, float("nan"), day), (901, 1, 5.0, None), (902, 77, 5.0, day), (903, 12, 5.0, day), (904, 13, 5.0, day), (905, None, 5.0, day)]
    customers = [(k, "AB"[k % 2]) for k in range(12)] + [(12, None), (13, "few")]
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate date").write.parquet(f"{scratch}/orders.parquet")
    spark.createDataFrame(customers, "c_custkey long, c_mktsegment string").write.parquet(f"{scratch}/customer.parquet")
    got = {r.segment: r for r in segment_trend(spark, scratch).collect()}
    assert sorted(got) == ["A", "B", "few"] and got["few"][1:] == (1, None, None, None, None)
    for k, segment in enumerate("AB"):
        own = [((d - dt.date(1970, 1, 1)).days, p) for _, c, p, d in orders if c is not None and c < 12 and c % 2 == k and p == p and d]
        far = max(t for t, _ in own)
        want = exact_fit([[t**p for p in range(4)] for t, _ in own], [p for _, p in own])
        scaled = [float(c * far**p) for p, c in enumerate(want)]
        assert got[segment].orders == len(own)
        assert np.allclose([got[segment][2 + p] * float(far) ** p for p in range(4)], scaled, rtol=0, atol=1e-8 * max(map(abs, scaled)))
