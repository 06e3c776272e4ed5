WITH c AS (
  SELECT product_id, CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price
  FROM products WHERE is_enriched = true
),
m AS (SELECT median(current_price)::DOUBLE AS med FROM c)
SELECT product_id, coalesce(current_price, (SELECT med FROM m), 0.0::DOUBLE) AS current_price,
  current_price IS NULL AS imputed
FROM c
