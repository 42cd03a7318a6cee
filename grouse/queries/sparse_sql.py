"""Equivalent SQL (DuckDB dialect) for the cleaning and sparse design jobs.

Templates over the views ``observations``, ``feature_cells``, ``feature_groups``
and ``fit_params``; tests compare them with the Spark jobs.
"""

# Current observations, clean cells and the labelled design S.
SPARSE_BASE_SQL = """
WITH versions AS (
  SELECT DISTINCT obs_id, response, recorded_at, loaded_at FROM observations
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC, (response IS NOT NULL) DESC,
                                 response DESC, recorded_at DESC) AS rn,
         count(*) OVER (PARTITION BY obs_id) AS versions
  FROM versions
), cur AS (
  SELECT obs_id, response, response IS NOT NULL AS labelled, recorded_at, loaded_at, versions FROM ranked WHERE rn = 1
), dcells AS (
  SELECT DISTINCT obs_id, feature_id, CAST(value AS DOUBLE) AS value FROM feature_cells
), counted AS (
  SELECT *, count(value) OVER (PARTITION BY obs_id, feature_id) AS nv FROM dcells
), classified AS (
  SELECT c.obs_id, c.feature_id, c.value, g.group_id, g.position,
    CASE WHEN c.value IS NULL THEN 'null_value'
         WHEN NOT isfinite(c.value) THEN 'nan_value'
         WHEN c.nv >= 2 THEN 'conflict'
         WHEN g.feature_id IS NULL THEN 'unknown_feature'
         WHEN c.obs_id NOT IN (SELECT obs_id FROM observations) THEN 'unknown_observation'
    END AS reason
  FROM counted c LEFT JOIN feature_groups g ON g.feature_id = c.feature_id
), clean AS (
  SELECT obs_id, feature_id, value, group_id, position FROM classified WHERE reason IS NULL
), s AS (
  SELECT c.group_id, c.obs_id AS i, c.position AS j, c.value, c.feature_id
  FROM clean c JOIN cur o ON o.obs_id = c.obs_id AND o.labelled WHERE c.group_id IS NOT NULL
)
"""

CURRENT_OBSERVATIONS_SQL = SPARSE_BASE_SQL + "SELECT * FROM cur"

CLEAN_FEATURE_CELLS_SQL = SPARSE_BASE_SQL + "SELECT * FROM clean"

SPARSE_BLOCK_MATRIX_SQL = SPARSE_BASE_SQL + "SELECT group_id, i, j, value FROM s"

SPARSE_BLOCK_SHAPE_SQL = SPARSE_BASE_SQL + """, m AS (SELECT count(*) AS m FROM cur WHERE labelled),
feats AS (SELECT group_id, count(*) AS features FROM feature_groups WHERE group_id IS NOT NULL GROUP BY group_id),
st AS (SELECT group_id, count(DISTINCT i) AS observations, count(*) AS cells FROM s GROUP BY group_id)
SELECT f.group_id, f.features, coalesce(st.observations, 0) AS observations, coalesce(st.cells, 0) AS cells,
       CASE WHEN m.m = 0 THEN 0.0 ELSE coalesce(st.cells, 0) / (f.features * m.m) END AS density
FROM feats f LEFT JOIN st ON st.group_id = f.group_id, m"""

SPARSE_GROUP_GRAM_SQL = SPARSE_BASE_SQL + """
SELECT a.group_id, a.j, b.j AS k, sum(a.value * b.value) AS value
FROM s a JOIN s b ON a.group_id = b.group_id AND a.i = b.i GROUP BY a.group_id, a.j, b.j"""

SPARSE_GROUP_SCORES_SQL = SPARSE_BASE_SQL + """, corr AS (
  SELECT s.group_id, s.j, sum(s.value * o.response) AS q FROM s JOIN cur o ON o.obs_id = s.i GROUP BY s.group_id, s.j
), sc AS (
  SELECT group_id, sqrt(sum(q * q)) AS score FROM corr GROUP BY group_id
)
SELECT group_id, score, CAST(row_number() OVER (ORDER BY score DESC, group_id) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY score DESC, group_id) = 1 AS is_max FROM sc"""

UNASSIGNED_FEATURES_REPORT_SQL = SPARSE_BASE_SQL + """
SELECT g.feature_id, g.feature_name, count(c.obs_id) AS cells, count(DISTINCT c.obs_id) AS observations
FROM feature_groups g LEFT JOIN clean c ON c.feature_id = g.feature_id
WHERE g.group_id IS NULL GROUP BY g.feature_id, g.feature_name"""

FEATURE_CELL_PROFILE_SQL = SPARSE_BASE_SQL + """
SELECT g.feature_id, g.feature_name, g.group_id, count(c.obs_id) AS cells,
       count(c.obs_id) FILTER (WHERE c.value <> 0) AS nonzero,
       count(DISTINCT c.obs_id) AS observations,
       count(DISTINCT c.obs_id) FILTER (WHERE o.labelled) AS labelled,
       avg(c.value) AS mean, min(c.value) AS min, max(c.value) AS max,
       count(c.obs_id) / (SELECT count(*) FROM cur) AS share
FROM feature_groups g LEFT JOIN clean c ON c.feature_id = g.feature_id LEFT JOIN cur o ON o.obs_id = c.obs_id
GROUP BY g.feature_id, g.feature_name, g.group_id"""

OBSERVATION_COVERAGE_SQL = SPARSE_BASE_SQL + """
SELECT o.obs_id, count(c.feature_id) AS cells, count(DISTINCT c.group_id) AS groups,
       coalesce(bool_or(c.feature_id = {base_feature}), false) AS has_base, o.labelled
FROM cur o LEFT JOIN clean c ON c.obs_id = o.obs_id GROUP BY o.obs_id, o.labelled"""

VALIDATE_FIT_PARAMS_SQL = """
WITH p AS (
  SELECT run_id,
    CASE WHEN isnan("lambda") THEN NULL ELSE "lambda" END AS "lambda",
    CASE WHEN isnan(lambda_ratio) THEN NULL ELSE lambda_ratio END AS lambda_ratio,
    CASE WHEN isnan(rho) THEN NULL ELSE rho END AS rho,
    coalesce(CASE WHEN isnan(alpha) THEN NULL ELSE alpha END, 1.0) AS alpha,
    CAST(coalesce(max_iters, 100) AS INTEGER) AS max_iters,
    coalesce(CASE WHEN isnan(abs_tol) THEN NULL ELSE abs_tol END, 1e-4) AS abs_tol,
    coalesce(CASE WHEN isnan(rel_tol) THEN NULL ELSE rel_tol END, 1e-2) AS rel_tol,
    CAST(num_groups AS INTEGER) AS num_groups
  FROM fit_params
), r AS (
  SELECT *, CASE
    WHEN "lambda" IS NULL AND lambda_ratio IS NULL THEN 'penalty_missing'
    WHEN "lambda" IS NOT NULL AND lambda_ratio IS NOT NULL THEN 'penalty_twice'
    WHEN coalesce("lambda" < 0, false) OR coalesce(lambda_ratio < 0, false) THEN 'penalty_negative'
    WHEN rho IS NULL OR rho <= 0 THEN 'rho_not_positive'
    WHEN alpha <= 0 OR alpha > 2 THEN 'alpha_range'
    WHEN max_iters < 1 THEN 'max_iters_not_positive'
    WHEN abs_tol < 0 OR rel_tol < 0 THEN 'tolerance_negative'
    WHEN num_groups IS NULL OR num_groups < 1 THEN 'groups_not_positive'
  END AS reason FROM p
)
SELECT run_id, reason IS NULL AS valid, reason, "lambda", lambda_ratio, rho, alpha, max_iters, abs_tol, rel_tol, num_groups
FROM r"""

SUFFICIENT_STATISTICS_SQL = SPARSE_BASE_SQL + """, lab AS (
  SELECT obs_id, response FROM cur WHERE labelled
), terms AS (
  SELECT a.group_id, a.j, b.j AS k, a.value * b.value AS v
  FROM s a JOIN s b ON a.group_id = b.group_id AND a.i = b.i AND a.j <= b.j
  UNION ALL
  SELECT s.group_id, s.j, -1 AS k, s.value * l.response FROM s JOIN lab l ON l.obs_id = s.i
  UNION ALL
  SELECT -1, -1, -1, response * response FROM lab
)
SELECT CAST(group_id AS BIGINT) AS group_id, CAST(j AS INTEGER) AS j, CAST(k AS INTEGER) AS k, sum(v) AS gram
FROM terms GROUP BY group_id, j, k HAVING sum(v) <> 0"""
