import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from grouse.functions.shrink import group_shrink_dense, ridge_solve


@settings(max_examples=200, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    p=st.integers(1, 6),
    m=st.integers(1, 8),
    scale=st.floats(1e-4, 1e4),
    frac=st.floats(0.01, 1.5),
)
def test_shrink_meets_its_optimality_conditions(seed, p, m, scale, frac):
    rng = np.random.default_rng(seed)
    a = rng.standard_normal((m, p)) * scale
    v = rng.standard_normal(m)
    gram, q = a.T @ a, a.T @ v
    mu = frac * float(np.linalg.norm(q)) + 1e-300
    x = group_shrink_dense(gram, q, mu)
    norm = np.linalg.norm(x)
    if norm == 0:
        assert np.linalg.norm(q) <= mu * (1 + 1e-12)
    else:
        grad = gram @ x - q + mu * x / norm
        assert np.linalg.norm(grad) <= 1e-7 * max(np.linalg.norm(q), mu)


@settings(max_examples=100, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    p=st.integers(1, 6),
    m=st.integers(1, 8),
    nu=st.one_of(st.just(0.0), st.floats(1e-12, 10.0)),
)
def test_ridge_solve_is_least_norm(seed, p, m, nu):
    rng = np.random.default_rng(seed)
    a = rng.standard_normal((m, p))
    rhs = a.T @ rng.standard_normal(m)
    matrix = a.T @ a + nu * np.eye(p)
    y = ridge_solve(matrix, rhs)
    assert np.linalg.norm(matrix @ y - rhs) <= 1e-8 * max(1.0, np.linalg.norm(rhs))
    if nu == 0.0:
        # Singular systems get the least-norm solution: no part in the null space of A.
        _, sv, vt = np.linalg.svd(a)
        null = vt[int(np.sum(sv > 1e-10 * max(sv.max(initial=0.0), 1e-300))):]
        assert np.linalg.norm(null @ y) <= 1e-6 * max(1.0, np.linalg.norm(y))


def test_cleaning_ignores_partitioning(spark, data_root):
    from grouse.session import read_table
    from grouse.sources.tables import clean_feature_cells, current_observations

    d = f"{data_root}/odd"
    cells = read_table(spark, d, "feature_cells")
    groups = read_table(spark, d, "feature_groups")
    obs = read_table(spark, d, "observations")
    a = clean_feature_cells(cells, groups, obs).clean
    b = clean_feature_cells(cells.repartition(13).sortWithinPartitions("value"), groups, obs.repartition(3)).clean
    assert sorted(a.collect()) == sorted(b.collect())
    c1 = current_observations(obs)
    c2 = current_observations(obs.repartition(7).sortWithinPartitions("loaded_at"))
    assert sorted(c1.collect()) == sorted(c2.collect())
