WITH p AS (
  SELECT *, row_number() OVER (ORDER BY product_id) AS rk FROM products WHERE is_enriched = false
)
SELECT product_id,
  ((rk - 1) // 20)::BIGINT AS batch_no,
  ((rk - 1) % 20 + 1)::INTEGER AS slot,
  '- ID: ' || product_id::VARCHAR || ', Nom: ' || coalesce(product_name, 'None') || ', Description: '
    || CASE WHEN description_raw IS NULL OR description_raw = '' THEN 'N/A' ELSE substring(description_raw, 1, 500) END AS prompt_line
FROM p
