SELECT row_number() OVER (ORDER BY ml_score DESC NULLS LAST, product_id)::INTEGER AS rank, product_id, product_name,
  brand, ml_score
FROM products WHERE is_enriched = true
ORDER BY ml_score DESC NULLS LAST, product_id LIMIT 5
