WITH v AS ({catalog_view}),
t AS (
  SELECT product_id FROM products WHERE is_enriched = true
  ORDER BY ml_score DESC NULLS LAST, product_id LIMIT 1
)
SELECT v.product_id, p.product_name, p.brand, v.ml_score,
  CASE WHEN v.ml_score >= 70 THEN 'High' ELSE 'Mid' END AS tier,
  p.predicted_success, v.rating_avg, v.current_price, p.material, p.sole_type, p.closure, p.gender, p.image_url_main
FROM v JOIN products p ON p.product_id = v.product_id
WHERE v.product_id = (SELECT product_id FROM t)
