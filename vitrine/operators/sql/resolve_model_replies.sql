WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY task, subject ORDER BY (status = 'ok') DESC, called_at DESC, call_id DESC, attempt ASC) AS rn_ok,
    row_number() OVER (PARTITION BY task, subject ORDER BY called_at DESC, call_id DESC, attempt ASC) AS rn_all
  FROM model_replies
)
SELECT task, subject,
  coalesce(any_value(product_ids) FILTER (WHERE rn_ok = 1 AND status = 'ok'), any_value(product_ids) FILTER (WHERE rn_all = 1)) AS product_ids,
  any_value(model) FILTER (WHERE rn_ok = 1 AND status = 'ok') AS model,
  any_value(reply) FILTER (WHERE rn_ok = 1 AND status = 'ok') AS reply,
  any_value(called_at) FILTER (WHERE rn_ok = 1 AND status = 'ok') AS called_at,
  count(DISTINCT call_id)::BIGINT AS calls
FROM r GROUP BY task, subject
