WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY subject ORDER BY called_at DESC, call_id DESC, attempt ASC) AS rn
  FROM model_replies WHERE task = 'footwear_check' AND status = 'ok'
),
s AS (SELECT DISTINCT subject FROM model_replies WHERE task = 'footwear_check')
SELECT s.subject AS url, coalesce(contains(upper(r.reply), 'YES'), false) AS passed, r.reply
FROM s LEFT JOIN r ON r.subject = s.subject AND r.rn = 1
