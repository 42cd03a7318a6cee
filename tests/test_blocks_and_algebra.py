import math

import numpy as np
import pytest

from grouse.operators import algebra, blocks
from grouse.operators.group_models import block_solve, group_shrink
from grouse.functions.shrink import group_shrink_dense


def columns_frame(spark, cols):
    return spark.createDataFrame([(k, [float(v) for v in vals]) for k, vals in cols], "col_id long, values array<double>")


def test_uneven_groups(spark):
    cols = [(k, [k, 1]) for k in range(10)]
    bm = blocks.group_features(columns_frame(spark, cols), 3, 2)
    sizes = {r.group_id: r.n for r in bm.columns.groupBy("group_id").count().withColumnRenamed("count", "n").collect()}
    assert sizes == {0: 4, 1: 3, 2: 3}
    assert bm.group_sizes() == [4, 3, 3]
    with pytest.raises(ValueError):
        blocks.group_features(columns_frame(spark, cols), 11, 2)


def test_rank_ignores_gaps_and_order(spark):
    cols = [(k * 7, [k, 0]) for k in [5, 1, 9, 0, 3]]
    bm = blocks.group_features(columns_frame(spark, cols), 2, 2)
    got = sorted((r.col_id, r.group_id, r.j) for r in bm.columns.collect())
    assert got == [(0, 0, 0), (7, 0, 1), (21, 0, 2), (35, 1, 0), (63, 1, 1)]


def test_vector_blocks_padded(spark):
    entries = spark.createDataFrame([(k, float(k + 1)) for k in range(10)], "index long, value double")
    v = blocks.read_indexed_vector(spark, entries, 3)
    got = sorted((r.group_id, r.i, r.value) for r in v.collect())
    assert len(got) == 12
    assert got[-2:] == [(2, 2, 0.0), (2, 3, 0.0)]
    assert got[0] == (0, 0, 1.0)


def test_norms(spark):
    v = spark.createDataFrame([(0, 0, 3.0), (0, 1, 4.0), (1, 0, 5.0), (1, 1, 12.0)], "group_id long, i long, value double")
    assert algebra.group_norm_sum(v, 1).first().value == pytest.approx(18.0)
    assert algebra.group_norm_sum(v, 2).first().value == pytest.approx(194.0)
    assert algebra.frobenius_norm(v).first().value == pytest.approx(math.sqrt(194.0))


def product_block(spark):
    # One block with rows (1, 2) and (3, 4): columns are (1, 3) and (2, 4).
    return blocks.group_features(columns_frame(spark, [(0, [1, 3]), (1, [2, 4])]), 1, 2)


def test_products_and_gram(spark):
    bm = product_block(spark)
    x = spark.createDataFrame([(0, 0, 1.0), (0, 1, 1.0)], "group_id long, i long, value double")
    assert sorted((r.i, r.value) for r in algebra.block_matvec(bm, x).collect()) == [(0, 3.0), (1, 7.0)]
    assert sorted((r.i, r.value) for r in algebra.matvec(bm, x).collect()) == [(0, 3.0), (1, 7.0)]
    gram = {(r.i, r.j): r.value for r in algebra.block_gram(bm).collect()}
    assert gram == {(0, 0): 10.0, (0, 1): 14.0, (1, 0): 14.0, (1, 1): 20.0}
    solved = sorted((r.j, r.value) for r in block_solve(bm, [3.0, 7.0]).collect())
    assert [v for _, v in solved] == pytest.approx([1.0, 1.0])


def test_transpose_twice_and_adjoint(spark):
    rng = np.random.default_rng(3)
    cols = [(k, rng.standard_normal(4).tolist()) for k in range(7)]
    bm = blocks.group_features(columns_frame(spark, cols), 3, 4)
    cells = bm.cells.select("group_id", "i", "j", "value")
    twice = blocks.block_transpose(blocks.block_transpose(cells))
    assert sorted(twice.collect()) == sorted(cells.collect())
    x_rows = [(r.group_id, r.j, float(rng.standard_normal())) for r in bm.columns.collect()]
    x = spark.createDataFrame(x_rows, "group_id long, i long, value double")
    u = rng.standard_normal(4).tolist()
    ax = {r.i: r.value for r in algebra.matvec(bm, x).collect()}
    atu = {(r.group_id, r.j): r.value for r in algebra.block_matvec_shared(bm, u).collect()}
    lhs = sum(ax[i] * u[i] for i in range(4))
    rhs = sum(atu[(g, j)] * v for g, j, v in x_rows)
    assert lhs == pytest.approx(rhs)


def test_gram_tiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.standard_normal((4, 11))
    bm = blocks.group_features(columns_frame(spark, [(k, a[:, k].tolist()) for k in range(11)]), 2, 4)
    gram = {(r.group_id, r.i, r.j): r.value for r in algebra.block_gram(bm, tile=2).collect()}
    g0 = a[:, :6].T @ a[:, :6]
    assert len(gram) == 36 + 25
    assert all(gram[(0, i, j)] == pytest.approx(g0[i, j]) for i in range(6) for j in range(6))


def test_shrink_closed_forms():
    eye = np.eye(2)
    q = np.array([3.0, 4.0])
    assert group_shrink_dense(eye, q, 3.0) == pytest.approx([1.2, 1.6])
    assert np.all(group_shrink_dense(eye, q, 5.0) == 0.0)
    assert group_shrink_dense(1e8 * eye, q, 3.0) == pytest.approx([1.2e-8, 1.6e-8], rel=1e-9)


def test_group_shrink_job_zero_test(spark):
    # A = I (2 x 2) in one group; b = (3, 4): G = I and q = (3, 4).
    bm = blocks.group_features(columns_frame(spark, [(0, [1, 0]), (1, [0, 1])]), 1, 2)
    at3 = sorted((r.j, r.value) for r in group_shrink(bm, [3.0, 4.0], 3.0).collect())
    assert [v for _, v in at3] == pytest.approx([1.2, 1.6])
    at5 = [r.value for r in group_shrink(bm, [3.0, 4.0], 5.0).collect()]
    assert at5 == [0.0, 0.0]


def test_block_solve_and_shrink_match_direct_solves(spark, data_root):
    from grouse.queries import dense

    d = f"{data_root}/sf0.001"
    data = dense.dense_input(spark, d)
    bm = data.blocks(3)
    cols = sorted((r.group_id, r.j, r["values"]) for r in bm.columns.collect())
    b = np.asarray(data.response)
    solved = {(r.group_id, r.j): r.value for r in dense.block_solve(spark, d, nu=0.5).collect()}
    shrunk = {(r.group_id, r.j): r.value for r in dense.group_shrink(spark, d, mu=1.0).collect()}
    for g in range(3):
        a = np.array([v for gg, _, v in cols if gg == g]).T
        gram, q = a.T @ a, a.T @ b
        y = np.array([solved[(g, j)] for j in range(a.shape[1])])
        assert np.linalg.norm((gram + 0.5 * np.eye(len(q))) @ y - q) <= 1e-8 * max(1.0, np.linalg.norm(q))
        want = group_shrink_dense(gram, q, 1.0)
        got = np.array([shrunk[(g, j)] for j in range(a.shape[1])])
        assert np.linalg.norm(got - want) <= 1e-6 * max(np.linalg.norm(want), 1e-12) or (
            np.all(want == 0) and np.all(got == 0)
        )


def test_gram_tiles_grow_with_their_group(spark):
    from grouse.operators.blocks import group_features

    assert all(size / algebra.gram_tile_columns(size) <= 17 for size in (100, 5_000, 100_000))
    a = np.random.default_rng(1).normal(size=(150, 4))
    columns = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(a)], "col_id long, values array<double>")
    found = np.full((150, 150), np.nan)
    rows = algebra.block_gram(group_features(columns, 1, 4), tile=100).collect()
    for r in rows:
        found[r.i, r.j] = r.value
    assert len(rows) == 150**2 and np.allclose(found, a @ a.T)
