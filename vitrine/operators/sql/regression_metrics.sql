WITH t AS ({scoring_inputs}),
e AS (
  SELECT target AS y, predicted_success AS p FROM t WHERE predicted_success IS NOT NULL
),
m AS (SELECT avg(y) AS my FROM e)
SELECT count(*)::BIGINT AS n,
  avg((y - p) * (y - p)) AS mse,
  sqrt(avg((y - p) * (y - p))) AS rmse,
  avg(abs(y - p)) AS mae,
  CASE WHEN sum((y - my) * (y - my)) > 0 THEN 1.0::DOUBLE - sum((y - p) * (y - p)) / sum((y - my) * (y - my)) END AS r2
FROM e, m
