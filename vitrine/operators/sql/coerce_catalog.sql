SELECT product_id,
  CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price,
  CASE WHEN rating_avg IS NULL OR isnan(rating_avg) THEN 0.0::DOUBLE ELSE rating_avg END AS rating_avg,
  coalesce(reviews_count, 0)::BIGINT AS reviews_count,
  coalesce((replace(lower(stock_status), '_', '') LIKE '%instock%')::INTEGER, 0) AS in_stock
FROM products WHERE is_enriched = true
