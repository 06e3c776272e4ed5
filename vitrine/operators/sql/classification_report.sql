WITH t AS ({scoring_inputs}),
e AS (
  SELECT target > 60 AS a, predicted_success > 60 AS q FROM t WHERE predicted_success IS NOT NULL
),
c AS (
  SELECT count(*)::DOUBLE AS n,
    count(*) FILTER (WHERE a AND q)::DOUBLE AS tp, count(*) FILTER (WHERE NOT a AND q)::DOUBLE AS fp,
    count(*) FILTER (WHERE a AND NOT q)::DOUBLE AS fn, count(*) FILTER (WHERE NOT a AND NOT q)::DOUBLE AS tn
  FROM e
),
k AS (
  SELECT n,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    tp + fn AS s1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
    tn + fp AS s0,
    CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS acc
  FROM c
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
    CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
  FROM k
)
SELECT 'Top' AS class, p1 AS precision, r1 AS recall, f1, s1::BIGINT AS support FROM f
UNION ALL SELECT 'Normal', p0, r0, f0, s0::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p1 + p0) / 2, (r1 + r0) / 2, (f1 + f0) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p1 * s1 + p0 * s0) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r1 * s1 + r0 * s0) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f1 * s1 + f0 * s0) / n END, n::BIGINT FROM f
