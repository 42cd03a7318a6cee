import numpy as np
import pytest

from grouse.operators import blocks
from grouse.operators.group_models import block_solve, group_screen
from grouse.sources.text import parse_matrix_lines


def test_only_one_trailing_carriage_return_is_dropped(spark):
    # Made-up lines: as they should be, then with a second carriage return, one before a space, and a line break.
    lines = ["0 1 2", "0 1 2\r", "0 1 2 \r", "0 1 2\r\r", "0 1 2\r ", "0 1 2\n"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: r.reason for r in parse_matrix_lines(rows, observations=2).collect()}
    assert got == {0: None, 1: None, 2: None, 3: "token", 4: "token", 5: "token"}


@pytest.mark.parametrize("nu", [1e-9, 1e-6, 0.5])
def test_small_ridges_leave_a_small_residual(spark, nu):
    rng = np.random.default_rng(0)
    a, v = rng.normal(size=(6, 10)), rng.normal(size=6)
    frame = spark.createDataFrame([(k, 0, k, a[:, k].tolist()) for k in range(10)], "col_id long, group_id long, j long, values array<double>")
    solved = block_solve(blocks.BlockMatrix(frame, 10, 1, 6), v.tolist(), nu)
    y = np.array([r.value for r in sorted(solved.collect(), key=lambda r: r.j)])
    assert np.linalg.norm(a.T @ (a @ y) + nu * y - a.T @ v) <= 1e-8 * max(1, np.linalg.norm(v))


def test_some_group_has_the_largest_score(spark):
    rng = np.random.default_rng(1)
    rows = [(g, j, float(x)) for g in range(30) for j, x in enumerate(rng.normal(size=40))]
    frame = spark.createDataFrame(rows, "group_id long, j long, value double").repartition(7)
    got = group_screen(frame, 1.0).collect()
    assert [r.score for r in got if r.is_max] == [max(r.score for r in got)]
