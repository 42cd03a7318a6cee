"""Jobs on small made-up tables against plain fits on dense matrices."""

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from grouse.plans.training_sets import moments
from grouse.queries import factors, selection, text_files
from grouse.queries.dense import block_solve, group_partial_refit, group_shrink

UTC = dt.timezone.utc


def plain_fit(a, b, groups, penalty):
    """Proximal gradient steps on the whole matrix."""
    x, step = np.zeros(a.shape[1]), 1 / max(np.linalg.norm(a, 2) ** 2, 1e-12)
    for _ in range(60_000):
        new = x - step * a.T @ (a @ x - b)
        for g in set(groups):
            rows = groups == g
            norm = np.linalg.norm(new[rows])
            new[rows] *= max(0.0, 1 - step * penalty / norm) if norm else 0.0
        if np.max(np.abs(new - x)) < 1e-12:
            break
        x = new
    return x


def highest(a, b, groups):
    return max(np.linalg.norm(a[:, groups == g].T @ b) for g in set(groups))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """60 made-up observations of six features in three groups; some corrected months later, some repeated."""
    rng = np.random.default_rng(5)
    a = rng.normal(size=(60, 6)) * (rng.random((60, 6)) < 0.8)
    a[:, 1] = a[:, 0] + 0.1 * a[:, 1]
    b = a @ [2.0, -1.0, 0.5, 0.0, 0.0, 0.1] + rng.normal(size=60)
    groups = np.array([1, 1, 1, 2, 2, 3])
    recorded = [dt.datetime(2026, 1 + i // 20, 1 + i % 20, 12, tzinfo=UTC) for i in range(60)]
    versions = [(i, float(b[i]), recorded[i], recorded[i] + dt.timedelta(days=1)) for i in range(60)]
    versions[3] = (3, 40.0, recorded[3], recorded[3])
    versions.append((3, float(b[3]), recorded[3], dt.datetime(2026, 3, 5, tzinfo=UTC)))
    versions.append((4, None, recorded[4], dt.datetime(2026, 2, 5, tzinfo=UTC)))
    versions.append((59, float(b[59]), recorded[59], recorded[59] + dt.timedelta(days=1)))
    folder = str(tmp_path_factory.mktemp("tables"))
    cells = [(i, 10 + j, float(a[i, j])) for i in range(60) for j in range(6) if a[i, j]]
    spark.createDataFrame(cells + cells[:5], "obs_id long, feature_id long, value double").write.parquet(f"{folder}/feature_cells.parquet")
    catalogue = [(10 + j, int(g), j, f"f{j}", f"g{g}") for j, g in enumerate(groups)]
    spark.createDataFrame(catalogue, "feature_id long, group_id long, position int, feature_name string, group_name string").write.parquet(f"{folder}/feature_groups.parquet")
    spark.createDataFrame(versions, "obs_id long, response double, recorded_at timestamp, loaded_at timestamp").write.parquet(f"{folder}/observations.parquet")
    return folder, a, b, groups, versions


def test_cross_validation_equals_separate_fits(spark, tables, scratch):
    folder, a, b, groups, _ = tables
    known = np.arange(60) != 4
    ratios = (0.5, 0.1, 0.01)
    got = {r.lambda_ratio: r for r in selection.choose_penalty(spark, folder, folds=4, ratios=ratios, out_dir=scratch).collect()}
    want = {}
    for ratio in ratios:
        total = 0.0
        for fold in range(4):
            test = known & (np.arange(60) % 4 == fold)
            train = known & ~test
            x = plain_fit(a[train], b[train], groups, ratio * highest(a[train], b[train], groups))
            total += np.sum((b[test] - a[test] @ x) ** 2)
        want[ratio] = total / known.sum()
        assert got[ratio].cv_error == pytest.approx(want[ratio], rel=1e-5)
        assert got[ratio].penalty == pytest.approx(ratio * highest(a[known], b[known], groups))
    best = min(want, key=want.get)
    assert [r for r in ratios if got[r].best] == [best]
    coef = {r.feature_id: r.coef for r in spark.read.parquet(f"{scratch}/coefficients").collect()}
    assert np.allclose([coef[10 + j] for j in range(6)], plain_fit(a[known], b[known], groups, got[best].penalty), atol=1e-5)
    assert spark.read.parquet(f"{scratch}/fold_errors").count() == 12


def test_backtest_uses_what_was_known(spark, tables):
    folder, a, b, groups, versions = tables
    got = {r.month: r for r in selection.backtest_by_month(spark, folder, ratio=0.2).collect()}
    assert sorted(got) == [dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    final = {}
    for obs, response, recorded, loaded in sorted(versions, key=lambda v: v[3]):
        final[obs] = (response, recorded)
    for month, row in got.items():
        start = dt.datetime(month.year, month.month, 1, tzinfo=UTC)
        known = {}
        for obs, response, _, loaded in sorted(versions, key=lambda v: v[3]):
            if loaded < start:
                known[obs] = response
        train = [i for i, r in known.items() if r is not None]
        target = np.array([known[i] for i in train])
        test = [i for i, (r, when) in final.items() if r is not None and when.month == month.month and i not in train]
        truth = np.array([final[i][0] for i in test])
        x = plain_fit(a[train], target, groups, 0.2 * highest(a[train], target, groups))
        assert (row.train_observations, row.test_observations) == (len(train), len(test))
        assert row.model_error == pytest.approx(np.mean((truth - a[test] @ x) ** 2), rel=1e-5)
        assert row.mean_error == pytest.approx(np.mean((truth - target.mean()) ** 2), rel=1e-8)


def test_screened_groups_are_zero_and_refits_fit_better(spark, tables):
    folder, a, b, groups, _ = tables
    known = np.arange(60) != 4
    a, b = a[known], b[known]
    top, before = highest(a, b, groups), np.zeros(6)
    rows = selection.group_screen_path(spark, folder, ratios=(1.0, 0.9, 0.6, 0.3)).collect()
    assert any(r.discarded for r in rows if r.lambda_ratio < 1)
    for ratio in (1.0, 0.9, 0.6, 0.3):
        x = plain_fit(a, b, groups, ratio * top)
        for r in (r for r in rows if r.lambda_ratio == ratio):
            assert r.score == pytest.approx(np.linalg.norm(a[:, groups == r.group_id].T @ (b - a @ before)), abs=1e-4 * top)
            assert not r.discarded or not x[groups == r.group_id].any()
        before = x
    refit = selection.refit_selected_groups(spark, folder, ratio=0.3).toPandas().sort_values("feature_id")
    x = plain_fit(a, b, groups, 0.3 * top)
    chosen = np.isin(groups, groups[x != 0])
    assert refit["feature_id"].tolist() == (10 + np.flatnonzero(chosen)).tolist()
    assert np.allclose(refit["fit_coef"], x[chosen], atol=1e-5)
    assert np.allclose(refit["refit_coef"], np.linalg.lstsq(a[:, chosen], b, rcond=None)[0], atol=1e-8)
    assert selection.refit_selected_groups(spark, folder, ratio=1.0).count() == 0


def test_stability_equals_a_fit_of_every_half(spark, tables):
    folder, a, b, groups, _ = tables
    known, fold = np.arange(60) != 4, np.arange(60) % 6
    chosen, norms = dict.fromkeys((1, 2, 3), 0), dict.fromkeys((1, 2, 3), 0.0)
    for half in combinations(range(6), 3):
        own = known & np.isin(fold, half)
        x = plain_fit(a[own], b[own], groups, 0.3 * highest(a[own], b[own], groups))
        for g in chosen:
            norm = np.linalg.norm(x[groups == g])
            chosen[g], norms[g] = chosen[g] + (norm > 0), norms[g] + norm / 20
    got = {r.group_id: r for r in selection.selection_stability(spark, folder, ratio=0.3).collect()}
    assert {g: r.times_selected for g, r in got.items()} == chosen
    assert any(0 < n < 20 for n in chosen.values())
    assert all(got[g].mean_norm == pytest.approx(norms[g], abs=1e-5) for g in chosen)


def test_left_out_features_that_enter_would_change_the_fit(spark, tables, scratch):
    folder, a, b, groups, _ = tables
    known = np.arange(60) != 4
    x = plain_fit(a[known], b[known], groups, 0.1 * highest(a[known], b[known], groups))
    left = np.where(known, b - a @ x, 0.0)
    # One feature without a group follows what is left; the catalogue lacks another, and a third has only a zero.
    extra = {20: left + 0.1, 21: np.where(np.arange(60) == 7, 0.001, 0.0)}
    cells = [(i, f, float(v)) for f, column in extra.items() for i, v in enumerate(column) if v] + [(1, 22, 0.0), (4, 23, 1.0), (5, 24, float("nan"))]
    both = spark.createDataFrame(cells, "obs_id long, feature_id long, value double").union(spark.read.parquet(f"{folder}/feature_cells.parquet"))
    both.write.parquet(f"{scratch}/feature_cells.parquet")
    catalogue = spark.read.parquet(f"{folder}/feature_groups.parquet")
    catalogue.union(spark.createDataFrame([(20, None, None, "f", None)], catalogue.schema)).write.parquet(f"{scratch}/feature_groups.parquet")
    spark.read.parquet(f"{folder}/observations.parquet").write.parquet(f"{scratch}/observations.parquet")
    got = {r.feature_id: r for r in selection.left_out_features(spark, scratch, ratio=0.1).collect()}
    penalty = 0.1 * highest(a[known], b[known], groups)
    assert {f: (r.known, r.enters) for f, r in got.items()} == {20: (True, True), 21: (False, False), 22: (False, False)}
    for f, column in extra.items():
        score = column[known] @ left[known]
        assert got[f].score == pytest.approx(abs(score), abs=1e-4)
        want = np.sign(score) * max(0.0, abs(score) - penalty) / np.sum(column[known] ** 2)
        assert got[f].coef == pytest.approx(want, abs=1e-4)


def test_factors_equal_a_fit_on_explicit_columns(spark, scratch):
    rng = np.random.default_rng(2)
    lines = [(int(rng.integers(9)), int(rng.integers(5)), "AB"[int(rng.integers(2))], None if i % 7 == 0 else "O", float(rng.normal())) for i in range(80)]
    orders = [(k, k % 3, "FO"[k % 2], f"{k % 4}") for k in range(8)]
    parts = [(k, f"brand{k % 2}", f"type{k}") for k in range(5)]
    customers = [(k, f"seg{k}") for k in range(2)]
    for name, rows, schema in (
        ("lineitem", lines + [(0, 0, "A", "O", float("nan"))], "l_orderkey long, l_partkey long, l_returnflag string, l_linestatus string, l_extendedprice double"),
        ("orders", orders, "o_orderkey long, o_custkey long, o_orderstatus string, o_orderpriority string"),
        ("part", parts, "p_partkey long, p_brand string, p_type string"),
        ("customer", customers, "c_custkey long, c_mktsegment string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    orders, parts, customers = ({r[0]: r[1:] for r in t} for t in (orders, parts, customers))
    joined = []
    for order, part, flag, status, _ in lines:
        customer, *of_order = orders.get(order, (None, None, None))
        joined.append((flag, status, *of_order, *parts[part], *customers.get(customer, (None,))))
    columns = sorted({(k, v) for row in joined for k, v in enumerate(row) if v is not None})
    a = np.array([[float(row[k] == v) for k, v in columns] for row in joined])
    b, groups = np.array([r[4] for r in lines]), np.array([k for k, _ in columns])
    b = b - b.mean()
    x = plain_fit(a, b, groups, 0.5 * highest(a, b, groups))
    for k, r in enumerate(factors.select_table_factors(spark, scratch).collect()):
        assert (r.factor, r.levels) == (factors.FACTORS[k], int(np.sum(groups == k)))
        assert r.score == pytest.approx(np.linalg.norm(a[:, groups == k].T @ b), abs=1e-9)
        assert r.coef_norm == pytest.approx(np.linalg.norm(x[groups == k]), abs=1e-5)


@pytest.mark.parametrize("separator", [None, ";"])
def test_fit_from_text_files_infers_the_observations(spark, scratch, separator):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(5, 7)), rng.normal(size=5) * 3
    between = separator or " "
    lines = [between.join([str(c), *map(repr, a[:, c].tolist())]) for c in range(7)]
    # A bad line and a column given twice.
    lines += [between.join(["7", "x", "1", "1", "1", "1"]), lines[2]]
    for name, text in (("matrix", lines), ("response", [repr(float(v)) for v in b] + [""])):
        with open(f"{scratch}/{name}.txt", "w") as file:
            file.write("\n".join(text) + "\n")
    got = text_files.fit_text_files(spark, f"{scratch}/matrix.txt", f"{scratch}/response.txt", separator=separator, out_dir=f"{scratch}/out").toPandas()
    got = got.sort_values("col_id")
    x, groups = got["coef"].to_numpy(), got["group_id"].to_numpy()
    objective = lambda x: 0.5 * np.sum((a @ x - b) ** 2) + 1.95986 * sum(np.linalg.norm(x[groups == g]) for g in range(3))
    assert groups.tolist() == [0, 0, 0, 1, 1, 2, 2]
    assert objective(x) <= objective(plain_fit(a, b, groups, 1.95986)) * (1 + 1e-6)
    assert [r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["token"]


def test_partial_refits_have_a_target_for_each_group(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    from grouse.queries.dense import _blocks_and_vector

    data, blocks, x = _blocks_and_vector(spark, folder, 8)
    columns = blocks.columns.toPandas().sort_values(["group_id", "j"])
    coef = {(r.group_id, r.i): r.value for r in x.collect()}
    a, groups = np.stack(columns["values"]).T, columns["group_id"].to_numpy()
    x = np.array([coef[k] for k in zip(groups, columns["j"])])
    got = group_partial_refit(spark, folder).toPandas().sort_values(["group_id", "j"])
    for g in range(8):
        own = groups == g
        target = np.array(data.response) - a[:, ~own] @ x[~own]
        ridge = np.linalg.solve(a[:, own].T @ a[:, own] + np.eye(own.sum()), a[:, own].T @ target)
        assert np.allclose(got["ridge"][own], ridge, atol=1e-7 * np.linalg.norm(ridge))
        shrunk, q = got["shrunk"].to_numpy()[own], a[:, own].T @ target
        if np.linalg.norm(q) <= 1:
            assert not shrunk.any()
        else:
            left = q - a[:, own].T @ (a[:, own] @ shrunk)
            assert np.allclose(left, shrunk / np.linalg.norm(shrunk), atol=1e-6)


def test_shared_target_is_unchanged(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert block_solve(spark, folder).count() == group_shrink(spark, folder).count()


def test_moments_shuffle_the_cells_once(spark):
    cells = spark.createDataFrame([(1, 7, 2.0), (1, 8, 3.0), (2, 8, -1.0)], "obs_id long, feature_id long, value double")
    rows = [(1, 0, 5.0, 1.0), (1, 4, 5.0, -1.0), (2, 0, 0.5, 1.0), (3, 0, 4.0, 1.0)]
    observations = spark.createDataFrame(rows, "obs_id long, part long, response double, weight double")
    found = moments(cells, observations, pd.DataFrame({"feature_id": [7, 8], "f": [0, 1]}))
    # The cells, the observations and the sums.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 3
    vectors = {1: np.array([2.0, 3.0]), 2: np.array([0.0, -1.0]), 3: np.zeros(2)}
    want = {0: np.zeros((4, 4)), 4: np.zeros((4, 4))}
    for obs, part, response, weight in rows:
        v = np.append(vectors[obs], [response, 1.0])
        want[part] += weight * np.outer(v, v)
    assert {(r.part, r.a, r.b): r.value for r in found.collect()} == {
        (p, a, b): m[a, b] for p, m in want.items() for a in range(4) for b in range(a, 4) if m[a, b]
    }
