"""Spark jobs against equivalent SQL over the same tables."""

import pytest

from grouse.queries import dense, dense_sql, sparse, sparse_sql
from helpers import assert_frames_match, duckdb_frame

G = dense.DEFAULT_GROUPS
CASES = [
    (dense.group_features, dense_sql.GROUP_FEATURES_SQL.format(groups=G)),
    (dense.block_gram, dense_sql.BLOCK_GRAM_SQL.format(groups=G)),
    (dense.block_matvec, dense_sql.BLOCK_MATVEC_SQL.format(groups=G)),
    (dense.block_matvec_shared, dense_sql.BLOCK_MATVEC_SHARED_SQL.format(groups=G)),
    (dense.vector_subtract, dense_sql.VECTOR_SUBTRACT_SQL.format(groups=G)),
    (dense.read_indexed_vector, dense_sql.READ_INDEXED_VECTOR_SQL.format(groups=G)),
    (dense.group_screen, dense_sql.GROUP_SCREEN_SQL.format(groups=G, mu=50.0)),
    (dense.optimality_certificate, dense_sql.OPTIMALITY_CERTIFICATE_SQL.format(groups=G, lam=1.0)),
    (dense.group_lasso_objective, dense_sql.GROUP_LASSO_OBJECTIVE_SQL.format(groups=G, lam=1.0)),
    (dense.dense_column_norms, dense_sql.DENSE_COLUMN_NORMS_SQL.format(groups=G)),
    (sparse.validate_fit_params, sparse_sql.VALIDATE_FIT_PARAMS_SQL),
    (sparse.current_observations, sparse_sql.CURRENT_OBSERVATIONS_SQL),
    (sparse.clean_feature_cells, sparse_sql.CLEAN_FEATURE_CELLS_SQL),
    (sparse.sparse_group_gram, sparse_sql.SPARSE_GROUP_GRAM_SQL),
    (sparse.sparse_group_scores, sparse_sql.SPARSE_GROUP_SCORES_SQL),
    (sparse.sparse_block_shape, sparse_sql.SPARSE_BLOCK_SHAPE_SQL),
    (sparse.feature_cell_profile, sparse_sql.FEATURE_CELL_PROFILE_SQL),
    (sparse.observation_coverage, sparse_sql.OBSERVATION_COVERAGE_SQL.format(base_feature=sparse.BASE_FEATURE)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_equivalent_sql(spark, data_root, job, sql, scale):
    d = f"{data_root}/{scale}"
    assert_frames_match(job(spark, d).toPandas(), duckdb_frame(sql, d))
