WITH v AS ({catalog_view})
SELECT row_number() OVER (ORDER BY ml_score DESC, product_id)::INTEGER AS rank, product_id, product_name, brand,
  ml_score, current_price, rating_avg, reviews_count, in_stock
FROM v ORDER BY ml_score DESC, product_id LIMIT 9
