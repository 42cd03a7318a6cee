import datetime as dt
import math

import pytest

from grouse.operators.sparse import feature_gram, group_gram, sparse_design
from grouse.plans.training_sets import moments, numbered_features
from grouse.sources.tables import clean_feature_cells, current_observations, validate_fit_params
from grouse.sources.text import (
    check_response_length,
    ingest_indexed_vector,
    ingest_matrix_text,
    ingest_response_text,
)


def lines_frame(spark, lines, file_name="m.txt"):
    rows = [(k, file_name, k + 1, line) for k, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_matrix_text_keeps_good_lines_and_quarantines_the_rest(spark):
    # Made-up matrix lines with two observations per column.
    lines = [
        "0 1.0 2.0 ",
        "1\t+3e0  -4.5\r",
        "2 1.0",
        "3 1.0 abc",
        "",
        "4 NaN 1.0",
        "5 1 2",
        "5 1.0 2.0",
        "6 1 2",
        "6 1 3",
        "7 1e999 1",
        "   ",
    ]
    text = ingest_matrix_text(lines_frame(spark, lines), observations=2)
    cells = {(r.col_id, r.i): r.value for r in text.cells.collect()}
    assert cells == {(0, 0): 1.0, (0, 1): 2.0, (1, 0): 3.0, (1, 1): -4.5, (5, 0): 1.0, (5, 1): 2.0}
    bad = {r.line_id: r.reason for r in text.quarantine.collect()}
    assert bad == {2: "ragged", 3: "token", 5: "token", 8: "conflict", 9: "conflict", 10: "token"}


def test_matrix_text_ignores_line_order(spark):
    lines = ["2 5 6", "0 1 2", "1 3 4"]
    a = sorted(ingest_matrix_text(lines_frame(spark, lines), 2).cells.collect())
    b = sorted(ingest_matrix_text(lines_frame(spark, lines[::-1]), 2).cells.collect())
    assert a == b


def test_response_text_parses_and_validates(spark):
    rows = [(1, " 1.5 "), (2, "+2e0\r"), (3, "\t-0.25"), (4, "")]
    resp = ingest_response_text(spark.createDataFrame(rows, "line_no long, line string"))
    assert sorted((r.i, r.value) for r in resp.collect()) == [(0, 1.5), (1, 2.0), (2, -0.25)]
    check_response_length(resp, 3)
    with pytest.raises(ValueError):
        check_response_length(resp, 4)


def test_response_text_fails_on_a_bad_line(spark):
    rows = [(1, "1.0"), (2, "one")]
    with pytest.raises(Exception, match="not a finite number"):
        ingest_response_text(spark.createDataFrame(rows, "line_no long, line string")).collect()


def test_indexed_vector(spark):
    rows = [(0, "3 0.5"), (1, "3 0.5"), (2, "4\t1.5 "), (3, "5"), (4, "6 1 2"), (5, "x 1"), (6, "7 1"), (7, "7 2")]
    vec = ingest_indexed_vector(spark.createDataFrame(rows, "line_id long, line string"))
    assert sorted((r["index"], r["value"]) for r in vec.entries.collect()) == [(3, 0.5), (4, 1.5)]
    assert {r.line_id: r.reason for r in vec.quarantine.collect()} == {
        3: "ragged", 4: "ragged", 5: "token", 6: "conflict", 7: "conflict"
    }


def test_validate_fit_params_reasons_in_order(spark):
    schema = (
        "run_id long, lambda double, lambda_ratio double, rho double, alpha double, max_iters int, "
        "abs_tol double, rel_tol double, num_groups int, note string"
    )
    rows = [
        (1, None, 0.5, 10.0, None, None, None, None, 3, "ok with defaults"),
        (2, None, None, 10.0, 1.0, 10, 1e-4, 1e-2, 3, "no penalty"),
        (3, 1.0, 0.5, 10.0, 1.0, 10, 1e-4, 1e-2, 3, "two penalties"),
        (4, -1.0, None, 0.0, 1.0, 10, 1e-4, 1e-2, 3, "negative first"),
        (5, 1.0, None, 0.0, 1.0, 10, 1e-4, 1e-2, 3, "rho"),
        (6, 1.0, None, 1.0, 2.5, 10, 1e-4, 1e-2, 3, "alpha"),
        (7, 1.0, None, 1.0, 1.0, 0, 1e-4, 1e-2, 3, "iters"),
        (8, 1.0, None, 1.0, 1.0, 5, -1.0, 1e-2, 3, "tol"),
        (9, 1.0, None, 1.0, 1.0, 5, 1e-4, 1e-2, 0, "groups"),
    ]
    out = {r.run_id: r for r in validate_fit_params(spark.createDataFrame(rows, schema)).collect()}
    assert out[1].valid and out[1].alpha == 1.0 and out[1].max_iters == 100 and out[1].rel_tol == 1e-2
    reasons = {k: out[k].reason for k in range(2, 10)}
    assert reasons == {
        2: "penalty_missing", 3: "penalty_twice", 4: "penalty_negative", 5: "rho_not_positive",
        6: "alpha_range", 7: "max_iters_not_positive", 8: "tolerance_negative", 9: "groups_not_positive",
    }


T0 = dt.datetime(2026, 1, 1)


def obs_frame(spark, rows):
    return spark.createDataFrame(rows, "obs_id long, response double, recorded_at timestamp, loaded_at timestamp")


def test_current_observations_tie_rule_and_idempotence(spark):
    h = dt.timedelta(hours=1)
    rows = [
        (1, 1.0, T0, T0 + h),
        (1, 1.0, T0, T0 + h),
        (1, 2.0, T0, T0 + 2 * h),
        (2, 5.0, T0, T0 + h),
        (2, None, T0, T0 + h),
        (2, 4.0, T0, T0 + h),
        (3, None, T0, T0 + h),
    ]
    cur = {r.obs_id: r for r in current_observations(obs_frame(spark, rows)).collect()}
    assert cur[1].response == 2.0 and cur[1].versions == 2 and cur[1].loaded_at == T0 + 2 * h
    assert cur[2].response == 5.0 and cur[2].versions == 3
    assert cur[3].response is None and not cur[3].labelled
    again = {r.obs_id: r for r in current_observations(obs_frame(spark, rows + rows[:3])).collect()}
    assert again == cur


def test_clean_feature_cells_reasons(spark):
    catalogue = spark.createDataFrame(
        [(10, 1, 0), (11, 1, 1), (12, None, None)], "feature_id long, group_id long, position int"
    )
    observations = obs_frame(spark, [(1, 1.0, T0, T0), (2, 2.0, T0, T0)])
    cells = spark.createDataFrame(
        [
            (1, 10, 1.5), (1, 10, 1.5), (1, 11, 0.0), (1, 12, 2.0), (2, 10, None), (2, 11, float("nan")),
            (2, 12, 1.0), (2, 12, 3.0), (1, 99, 1.0), (7, 10, 1.0),
        ],
        "obs_id long, feature_id long, value double",
    )
    result = clean_feature_cells(cells, catalogue, observations)
    clean = sorted((r.obs_id, r.feature_id, r.value, r.group_id) for r in result.clean.collect())
    assert clean == [(1, 10, 1.5, 1), (1, 11, 0.0, 1), (1, 12, 2.0, None)]
    reasons = sorted((r.obs_id, r.feature_id, r.reason) for r in result.quarantine.collect())
    assert reasons == [
        (1, 99, "unknown_feature"), (2, 10, "null_value"), (2, 11, "nan_value"),
        (2, 12, "conflict"), (2, 12, "conflict"), (7, 10, "unknown_observation"),
    ]
    assert not any(math.isnan(v) for _, _, v, _ in clean)


def test_cells_are_shuffled_once_and_written_in_one_pass(spark, scratch):
    catalogue = spark.createDataFrame([(10, 1, 0)], "feature_id long, group_id long, position int")
    current = current_observations(obs_frame(spark, [(1, 1.0, T0, T0), (2, None, T0, T0)]))
    cells = spark.createDataFrame([(1, 10, 0.0), (1, 10, -0.0), (2, 10, 3.0), (3, 10, 1.0)], "obs_id long, feature_id long, value double")
    found = clean_feature_cells(cells, catalogue, current.localCheckpoint(), keep=("labelled",))
    plan = found.classified._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2  # the cells and the observations
    written = found.write(scratch)
    for kind in found, written:
        assert sorted((r.obs_id, r.value, r.labelled) for r in kind.clean.collect()) == [(1, 0.0, True), (2, 3.0, False)]
        assert [(r.obs_id, r.reason) for r in kind.quarantine.collect()] == [(3, "unknown_observation")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/reason_counts").collect()] == [("unknown_observation", 1)]


def test_shuffles_before_a_sort_have_more_parts_for_more_cells(spark, monkeypatch):
    monkeypatch.setattr("grouse.functions.sizing.ROWS_TO_SORT", 10)
    catalogue = spark.createDataFrame([(10, 1, 0), (11, 1, 1)], "feature_id long, group_id long, position int")
    current = current_observations(obs_frame(spark, [(i, 1.0, T0, T0) for i in range(185)])).localCheckpoint()
    cells = spark.createDataFrame([(i, f, 1.0) for i in range(185) for f in (10, 11)], "obs_id long, feature_id long, value double")
    classified = clean_feature_cells(cells, catalogue, current, keep=("labelled",)).classified
    design = sparse_design(classified.where("reason is null").localCheckpoint(), current)
    observations = design.response.selectExpr("obs_id", "0L as part", "response", "1.0D as weight")
    sums = moments(design.cells, observations, numbered_features(design.cells))
    for df in classified, group_gram(design), feature_gram(design), sums:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert ", 37), REPARTITION_BY_NUM" in plan
    assert sorted(r.value for r in group_gram(design).collect()) == [185.0] * 4


def test_text_files_round_trip(spark, scratch):
    from grouse.sources.files import read_text_lines

    # Made-up matrix text in two files, written by Spark and read back as lines.
    first = ["0 1.0 2.0 ", "1 3.0 4.0\r", "2 x 1"]
    second = ["3 5.0 6.0", "", "4 7.0 8.0"]
    for name, lines in [("a", first), ("b", second)]:
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.mode("overwrite").text(
            f"{scratch}/{name}"
        )
    read = read_text_lines(spark, f"{scratch}/*").collect()
    by_file = {}
    for r in read:
        by_file.setdefault(r.file_name.rsplit("/", 2)[-2], []).append((r.line_no, r.line))
    assert sorted(by_file["a"]) == [(1, first[0]), (2, first[1]), (3, first[2])]
    assert sorted(by_file["b"]) == [(1, second[0]), (2, second[1]), (3, second[2])]
    assert sorted(r.line_id for r in read) == list(range(6))
    text = ingest_matrix_text(spark.createDataFrame(read), observations=2)
    assert sorted(r.col_id for r in text.columns.collect()) == [0, 1, 3, 4]
    assert [r.reason for r in text.quarantine.collect()] == ["token"]
