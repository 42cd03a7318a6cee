import numpy as np
import pytest
from pyspark.sql import functions as F

from grouse.operators import blocks
from grouse.operators.sparse import SparseDesign
from grouse.plans.admm import Settings, admm
from grouse.plans.dense import fit_dense, load_dense
from grouse.plans.summary import tall_space, wide_space
from grouse.queries import sparse
from grouse.session import read_table


def columns_frame(spark, a):
    return spark.createDataFrame(
        [(k, a[:, k].astype(float).tolist()) for k in range(a.shape[1])], "col_id long, values array<double>"
    )


def settings_dict(**kw):
    row = {"lambda": None, "lambda_ratio": None, "rho": 1.0, "alpha": 1.0, "max_iters": 5000, "abs_tol": 1e-10,
           "rel_tol": 1e-10, "num_groups": 2}
    row.update(kw)
    return row


def test_orthonormal_fit_closed_form(spark):
    bm = blocks.group_features(columns_frame(spark, np.eye(4)), 2, 4)
    fit = fit_dense(bm, [3.0, 4.0, 0.6, 0.8], settings_dict(**{"lambda": 2.0}))
    assert fit.lambda_max == pytest.approx(5.0)
    coef = {r.col_id: r.coef for r in fit.coefficients(spark).collect()}
    assert [coef[k] for k in range(4)] == pytest.approx([1.8, 2.4, 0.0, 0.0], abs=1e-6)
    assert coef[2] == 0.0 and coef[3] == 0.0
    assert fit.objective() == pytest.approx(8.5, rel=1e-6)
    assert fit.result.converged


def test_iteration_cap_reports_not_converged(spark):
    bm = blocks.group_features(columns_frame(spark, np.eye(4)), 2, 4)
    fit = fit_dense(bm, [3.0, 4.0, 0.6, 0.8], settings_dict(**{"lambda": 2.0, "max_iters": 2}))
    assert [r["iter"] for r in fit.result.history] == [1, 2]
    assert not fit.result.converged


def random_problem(seed=7, m=12, n=7):
    rng = np.random.default_rng(seed)
    a = rng.standard_normal((m, n))
    a /= np.linalg.norm(a, axis=0)
    b = a[:, :3] @ np.array([1.0, -2.0, 0.5]) + 0.1 * rng.standard_normal(m)
    return a, b


def test_wide_and_tall_plans_give_the_same_history(spark):
    a, b = random_problem()
    m, n = a.shape
    bm = blocks.group_features(columns_frame(spark, a), 3, m)
    wide = wide_space(bm, b.tolist())
    layout = {r.col_id: (r.group_id, r.j) for r in bm.columns.collect()}
    cells = spark.createDataFrame(
        [(i, k, layout[k][0], int(layout[k][1]), float(a[i, k])) for i in range(m) for k in range(n)],
        "obs_id long, feature_id long, group_id long, position int, value double",
    )
    resp = spark.createDataFrame([(i, float(b[i])) for i in range(m)], "obs_id long, response double")
    tall, _ = tall_space(spark, cells, resp)
    settings = Settings(penalty=0.3, rho=2.0, alpha=1.3, max_iters=60, abs_tol=1e-8, rel_tol=1e-8)
    hw = admm(wide, settings).history
    ht = admm(tall, settings).history
    assert len(hw) == len(ht)
    for rw, rt in zip(hw, ht):
        for c in ["r_norm", "eps_pri", "s_norm", "eps_dual", "objective"]:
            assert rt[c] == pytest.approx(rw[c], rel=1e-6, abs=1e-10)


def test_lasso_matches_mllib_with_one_feature_per_group(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import LinearRegression

    a, b = random_problem(seed=11, m=40, n=5)
    lam = 0.5
    bm = blocks.group_features(columns_frame(spark, a), 5, 40)
    fit = fit_dense(bm, b.tolist(), settings_dict(**{"lambda": lam, "rho": 1.0, "num_groups": 5}))
    ours = {r.col_id: r.coef for r in fit.coefficients(spark).collect()}
    train = spark.createDataFrame([(Vectors.dense(a[i].tolist()), float(b[i])) for i in range(40)], ["features", "label"])
    model = LinearRegression(
        elasticNetParam=1.0, regParam=lam / 40, fitIntercept=False, standardization=False, tol=1e-12, maxIter=2000
    ).fit(train)
    assert [ours[k] for k in range(5)] == pytest.approx(list(model.coefficients), abs=1e-4)


def test_dense_fit_meets_optimality_conditions(spark, data_root):
    d = f"{data_root}/sf0.001"
    data = load_dense(read_table(spark, d, "matrix_lines"), read_table(spark, d, "response_lines"))
    row = settings_dict(**{"lambda_ratio": 0.8, "rho": 10.0, "num_groups": 8, "abs_tol": 1e-7, "rel_tol": 1e-7})
    bm = data.blocks(8)
    fit = fit_dense(bm, data.response, row)
    cols = {r.col_id: np.asarray(r.values) for r in bm.columns.collect()}
    coef = {r.col_id: (r.group_id, r.coef) for r in fit.coefficients(spark).collect()}
    b = np.asarray(data.response)
    ax = sum(cols[k] * coef[k][1] for k in cols)
    lam = fit.settings.penalty
    for g in range(8):
        ks = [k for k in cols if coef[k][0] == g]
        xg = np.array([coef[k][1] for k in ks])
        cg = np.array([cols[k] @ (b - ax) for k in ks])
        if np.linalg.norm(xg) > 0:
            assert np.linalg.norm(cg - lam * xg / np.linalg.norm(xg)) <= 1e-3 * lam
        else:
            assert np.linalg.norm(cg) <= lam * (1 + 1e-3)


def test_sparse_fit_passes_its_certificate(spark, data_root):
    d = f"{data_root}/sf0.001"
    cert = sparse.sparse_optimality_certificate(spark, d).collect()
    assert cert and all(r.ok for r in cert)
    coef = sparse.fit_sparse_cells(spark, d)
    inactive = coef.where(~F.col("active")).agg(F.max(F.abs("coef"))).first()[0]
    assert inactive in (None, 0.0)


def test_sparse_design_of_dense_data_is_tall_summary(spark):
    a, b = random_problem(seed=2, m=10, n=4)
    cells = spark.createDataFrame(
        [(i, k, k // 2, k % 2, float(a[i, k])) for i in range(10) for k in range(4)],
        "obs_id long, feature_id long, group_id long, position int, value double",
    )
    resp = spark.createDataFrame([(i, float(b[i])) for i in range(10)], "obs_id long, response double")
    space, feats = tall_space(spark, cells, resp)
    gram = space.cross_gram
    assert np.allclose(gram[:4, :4], a.T @ a) and np.allclose(gram[:4, 4], a.T @ b)
    assert gram[4, 4] == pytest.approx(b @ b)
    assert SparseDesign(cells, resp).used_features().count() == 4
