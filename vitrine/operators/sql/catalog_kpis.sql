WITH v AS ({catalog_view})
SELECT
  count(*)::BIGINT AS products,
  avg(ml_score) AS mean_score,
  count(DISTINCT brand)::BIGINT AS brands,
  count(DISTINCT cluster_id)::BIGINT AS clusters,
  count(*) FILTER (WHERE ml_score >= 90)::BIGINT AS masterpiece,
  median(current_price)::DOUBLE AS median_price,
  coalesce(sum(in_stock), 0)::BIGINT AS in_stock,
  coalesce(sum(in_stock), 0)::DOUBLE * 100.0::DOUBLE / count(*)::DOUBLE AS in_stock_pct,
  count(*) FILTER (WHERE ml_score >= 0)::BIGINT AS faceted
FROM v
