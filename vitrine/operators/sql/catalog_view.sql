SELECT
  product_id,
  product_name,
  brand,
  CASE WHEN current_price IS NULL OR isnan(current_price) THEN 0.0::DOUBLE ELSE current_price END AS current_price,
  CASE WHEN rating_avg IS NULL OR isnan(rating_avg) THEN 0.0::DOUBLE ELSE rating_avg END AS rating_avg,
  CASE WHEN ml_score IS NULL OR isnan(ml_score) THEN 0.0::DOUBLE ELSE ml_score END AS ml_score,
  coalesce(reviews_count, 0)::BIGINT AS reviews_count,
  coalesce(cluster_id, 0)::INTEGER AS cluster_id,
  stock_status,
  coalesce((replace(lower(stock_status), '_', '') LIKE '%instock%')::INTEGER, 0) AS in_stock,
  CASE
    WHEN s > 0 AND s <= 40 THEN 'Standard'
    WHEN s > 40 AND s <= 60 THEN 'Premium'
    WHEN s > 60 AND s <= 75 THEN 'Excellence'
    WHEN s > 75 AND s <= 90 THEN 'Imperial'
    WHEN s > 90 AND s <= 100 THEN 'Masterpiece'
  END AS score_tier,
  CASE
    WHEN p > 0 AND p <= 50 THEN '<$50'
    WHEN p > 50 AND p <= 100 THEN '$50–100'
    WHEN p > 100 AND p <= 200 THEN '$100–200'
    WHEN p > 200 AND p <= 500 THEN '$200–500'
    WHEN p > 500 AND p <= 10000 THEN '$500+'
  END AS price_band,
  s / (p + 1.0::DOUBLE) AS value_index,
  pca_x,
  pca_y,
  predicted_success
FROM (
  SELECT *,
    CASE WHEN ml_score IS NULL OR isnan(ml_score) THEN 0.0::DOUBLE ELSE ml_score END AS s,
    CASE WHEN current_price IS NULL OR isnan(current_price) THEN 0.0::DOUBLE ELSE current_price END AS p
  FROM products
)
