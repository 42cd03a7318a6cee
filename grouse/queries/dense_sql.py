"""Equivalent SQL (DuckDB dialect) for the dense text jobs.

Each constant is a template over the views ``matrix_lines``, ``response_lines``
and ``vector_lines``; ``{groups}`` and other fields are filled with ``format``.
Tests run them against the same tables and compare with the Spark jobs.
"""

# Parse matrix text into kept columns, rank them and lay them out as D(N).
DENSE_BLOCKS_SQL = r"""
WITH body AS (
  SELECT line_id, trim(regexp_replace(line, '\r$', ''), ' ' || chr(9)) AS body FROM matrix_lines
), fields AS (
  SELECT line_id, regexp_split_to_array(body, '[ \t]+') AS f FROM body WHERE body <> ''
), parsed AS (
  SELECT line_id, len(f) AS nf,
    CASE WHEN regexp_full_match(f[1], '\+?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS col_id,
    list_transform(f[2:], lambda t: CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                          AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END) AS vals
  FROM fields
), good AS (
  SELECT line_id, col_id, vals FROM parsed
  WHERE nf = 65 AND col_id IS NOT NULL AND list_bool_and(list_transform(vals, lambda v: v IS NOT NULL))
), distinct_cols AS (
  SELECT DISTINCT col_id, vals FROM good
), kept AS (
  SELECT col_id, vals FROM distinct_cols
  WHERE col_id IN (SELECT col_id FROM distinct_cols GROUP BY col_id HAVING count(*) = 1)
), ranked AS (
  SELECT col_id, vals, row_number() OVER (ORDER BY col_id) - 1 AS r, count(*) OVER () AS n FROM kept
), grouped AS (
  SELECT col_id, vals, r, n, CAST(floor(r * {groups} / n) AS BIGINT) AS group_id FROM ranked
), blocks AS (
  SELECT col_id, vals, group_id, CAST(r - min(r) OVER (PARTITION BY group_id) AS BIGINT) AS j FROM grouped
), cells AS (
  SELECT group_id, CAST(t.i - 1 AS BIGINT) AS i, j, col_id, vals[t.i] AS value FROM blocks, range(1, 65) AS t(i)
), resp AS (
  SELECT CAST(line_no - 1 AS BIGINT) AS i, CAST(trim(line, ' ' || chr(9) || chr(13)) AS DOUBLE) AS value
  FROM response_lines WHERE trim(line, ' ' || chr(9) || chr(13)) <> ''
), vfields AS (
  SELECT line_id, regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13)), '[ \t]+') AS f FROM vector_lines
), vparsed AS (
  SELECT line_id, len(f) AS nf,
    CASE WHEN regexp_full_match(f[1], '\+?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS idx,
    CASE WHEN len(f) = 2 AND regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS val
  FROM vfields
), vgood AS (
  SELECT DISTINCT idx, val FROM vparsed WHERE nf = 2 AND idx IS NOT NULL AND val IS NOT NULL
), entries AS (
  SELECT idx AS "index", val AS value FROM vgood WHERE idx IN (SELECT idx FROM vgood GROUP BY idx HAVING count(*) = 1)
), xvec AS (
  SELECT b.group_id, b.j AS i, coalesce(e.value, 0.0) AS value FROM blocks b LEFT JOIN entries e ON e."index" = b.col_id
)
"""

GROUP_FEATURES_SQL = DENSE_BLOCKS_SQL + "SELECT group_id, i, j, col_id, value FROM cells"

BLOCK_TRANSPOSE_SQL = DENSE_BLOCKS_SQL + "SELECT group_id, j AS i, i AS j, value FROM cells"

BLOCK_SHAPE_SQL = DENSE_BLOCKS_SQL + """
SELECT group_id, count(DISTINCT i) AS rows, count(DISTINCT j) AS cols, count(*) AS cells,
       count(*) = count(DISTINCT i) * count(DISTINCT j) AS complete
FROM cells GROUP BY group_id"""

BLOCK_GRAM_SQL = DENSE_BLOCKS_SQL + """
SELECT a.group_id, a.j AS i, b.j AS j, sum(a.value * b.value) AS value
FROM cells a JOIN cells b ON a.group_id = b.group_id AND a.i = b.i
GROUP BY a.group_id, a.j, b.j"""

MATRIX_ADD_SHARED_SQL = DENSE_BLOCKS_SQL + """
SELECT a.group_id, a.j AS i, b.j AS j, sum(a.value * b.value) + CASE WHEN a.j = b.j THEN {nu} ELSE 0 END AS value
FROM cells a JOIN cells b ON a.group_id = b.group_id AND a.i = b.i
GROUP BY a.group_id, a.j, b.j"""

BLOCK_MATVEC_SQL = DENSE_BLOCKS_SQL + """
SELECT c.group_id, c.i, sum(c.value * x.value) AS value
FROM cells c JOIN xvec x ON x.group_id = c.group_id AND x.i = c.j
GROUP BY c.group_id, c.i"""

BLOCK_MATVEC_SHARED_SQL = DENSE_BLOCKS_SQL + """
SELECT c.group_id, c.j, sum(c.value * r.value) AS value
FROM cells c JOIN resp r ON r.i = c.i GROUP BY c.group_id, c.j"""

MATVEC_SQL = DENSE_BLOCKS_SQL + """
SELECT c.i, sum(c.value * x.value) AS value
FROM cells c JOIN xvec x ON x.group_id = c.group_id AND x.i = c.j GROUP BY c.i"""

ALIGN_VECTOR_SQL = DENSE_BLOCKS_SQL + "SELECT group_id, i, value FROM xvec"

VECTOR_SCALE_SQL = DENSE_BLOCKS_SQL + "SELECT group_id, i, {c} * value AS value FROM xvec"

_CONTRIBUTIONS = """, contrib AS (
  SELECT c.group_id, c.i, sum(c.value * x.value) AS value
  FROM cells c JOIN xvec x ON x.group_id = c.group_id AND x.i = c.j GROUP BY c.group_id, c.i
)"""

VECTOR_ADD_SHARED_SQL = DENSE_BLOCKS_SQL + _CONTRIBUTIONS + """
SELECT c.group_id, c.i, c.value + r.value AS value FROM contrib c JOIN resp r ON r.i = c.i"""

VECTOR_SUBTRACT_SHARED_SQL = DENSE_BLOCKS_SQL + _CONTRIBUTIONS + """
SELECT c.group_id, c.i, c.value - r.value AS value FROM contrib c JOIN resp r ON r.i = c.i"""

_PADDED_BLOCKS = """, vlen AS (
  SELECT max("index") + 1 AS l FROM entries
), vsize AS (
  SELECT CAST(ceil(l / {groups}) AS BIGINT) AS size FROM vlen
), padded AS (
  SELECT CAST(s.k // z.size AS BIGINT) AS group_id, CAST(s.k % z.size AS BIGINT) AS i, coalesce(e.value, 0.0) AS value
  FROM vsize z, range(0, (SELECT {groups} * size FROM vsize)) AS s(k) LEFT JOIN entries e ON e."index" = s.k
)"""

READ_INDEXED_VECTOR_SQL = DENSE_BLOCKS_SQL + _PADDED_BLOCKS + "SELECT group_id, i, value FROM padded"

VECTOR_SUBTRACT_SQL = DENSE_BLOCKS_SQL + _PADDED_BLOCKS + """
SELECT v.group_id, v.i, v.value - w.value AS value FROM padded v JOIN xvec w ON w.group_id = v.group_id AND w.i = v.i"""

GROUP_NORM_SUM_SQL = DENSE_BLOCKS_SQL + """, norms AS (
  SELECT group_id, sqrt(sum(value * value)) AS norm FROM xvec GROUP BY group_id
)
SELECT CAST(1 AS INTEGER) AS power, coalesce(sum(norm), 0.0) AS value FROM norms"""

FROBENIUS_NORM_SQL = DENSE_BLOCKS_SQL + "SELECT sqrt(coalesce(sum(value * value), 0.0)) AS value FROM xvec"

GROUP_SCREEN_SQL = DENSE_BLOCKS_SQL + """, corr AS (
  SELECT c.group_id, c.j, sum(c.value * r.value) AS q FROM cells c JOIN resp r ON r.i = c.i GROUP BY c.group_id, c.j
), scores AS (
  SELECT group_id, sqrt(sum(q * q)) AS score FROM corr GROUP BY group_id
)
SELECT group_id, score, score > {mu} AS kept, score = (SELECT max(score) FROM scores) AS is_max FROM scores"""

PREDICT_DENSE_SQL = DENSE_BLOCKS_SQL + """, pred AS (
  SELECT c.i, sum(c.value * x.value) AS prediction
  FROM cells c JOIN xvec x ON x.group_id = c.group_id AND x.i = c.j GROUP BY c.i
)
SELECT r.i, coalesce(p.prediction, 0.0) AS prediction, r.value AS response, r.value - coalesce(p.prediction, 0.0) AS residual
FROM resp r LEFT JOIN pred p ON p.i = r.i"""

GROUP_LASSO_OBJECTIVE_SQL = DENSE_BLOCKS_SQL + """, pred AS (
  SELECT c.i, sum(c.value * x.value) AS prediction
  FROM cells c JOIN xvec x ON x.group_id = c.group_id AND x.i = c.j GROUP BY c.i
), loss AS (
  SELECT 0.5 * sum(pow(coalesce(p.prediction, 0.0) - r.value, 2)) AS loss FROM resp r LEFT JOIN pred p ON p.i = r.i
), pen AS (
  SELECT coalesce(sum(norm), 0.0) AS penalty_sum FROM (SELECT sqrt(sum(value * value)) AS norm FROM xvec GROUP BY group_id)
)
SELECT loss, penalty_sum, loss + {lam} * penalty_sum AS objective FROM loss, pen"""

OPTIMALITY_CERTIFICATE_SQL = DENSE_BLOCKS_SQL + """, pred AS (
  SELECT c.i, sum(c.value * x.value) AS prediction
  FROM cells c JOIN xvec x ON x.group_id = c.group_id AND x.i = c.j GROUP BY c.i
), resid AS (
  SELECT r.i, r.value - coalesce(p.prediction, 0.0) AS value FROM resp r LEFT JOIN pred p ON p.i = r.i
), corr AS (
  SELECT c.group_id, c.j, sum(c.value * r.value) AS c FROM cells c JOIN resid r ON r.i = c.i GROUP BY c.group_id, c.j
), xn AS (
  SELECT group_id, sqrt(sum(value * value)) AS x_norm FROM xvec GROUP BY group_id
), parts AS (
  SELECT k.group_id, n.x_norm, sqrt(sum(k.c * k.c)) AS c_norm,
         sqrt(sum(pow(k.c - CASE WHEN n.x_norm > 0 THEN {lam} * x.value / n.x_norm ELSE 0 END, 2))) AS active_gap
  FROM corr k JOIN xvec x ON x.group_id = k.group_id AND x.i = k.j JOIN xn n ON n.group_id = k.group_id
  GROUP BY k.group_id, n.x_norm
), per_group AS (
  SELECT group_id, x_norm, c_norm, x_norm > 0 AS active,
         CASE WHEN x_norm > 0 THEN active_gap ELSE greatest(0.0, c_norm - {lam}) END AS violation
  FROM parts
)
SELECT group_id, x_norm, c_norm, active, violation, violation <= 1e-6 * greatest(1.0, {lam}) AS optimal FROM per_group
UNION ALL
SELECT NULL, NULL, NULL, NULL, max(violation), bool_and(violation <= 1e-6 * greatest(1.0, {lam})) FROM per_group"""

INGEST_MATRIX_TEXT_SQL = DENSE_BLOCKS_SQL + """
SELECT col_id, CAST(t.i - 1 AS BIGINT) AS i, vals[t.i] AS value FROM kept, range(1, 65) AS t(i)"""

INGEST_RESPONSE_TEXT_SQL = DENSE_BLOCKS_SQL + "SELECT i, value FROM resp"

INGEST_INDEXED_VECTOR_SQL = DENSE_BLOCKS_SQL + 'SELECT "index", value FROM entries'

DENSE_COLUMN_NORMS_SQL = DENSE_BLOCKS_SQL + """
SELECT col_id, sqrt(list_sum(list_transform(vals, lambda v: v * v))) AS norm,
       abs(sqrt(list_sum(list_transform(vals, lambda v: v * v))) - 1) <= 1e-5 AS unit,
       sqrt(list_sum(list_transform(vals, lambda v: v * v))) = 0 AS zero
FROM kept"""
