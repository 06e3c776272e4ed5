WITH v AS ({catalog_view}),
f AS (
  SELECT *, false AS in_stock_only FROM v WHERE ml_score >= 0
  UNION ALL SELECT *, true FROM v WHERE ml_score >= 0 AND in_stock = 1
)
SELECT brand, cluster_id, in_stock_only, count(*) AS products, avg(ml_score) AS mean_score, avg(current_price) AS mean_price,
  avg(rating_avg) AS mean_rating, sum(reviews_count)::BIGINT AS reviews, count(*) FILTER (WHERE ml_score >= 90) AS masterpieces
FROM f
GROUP BY GROUPING SETS ((in_stock_only, brand, cluster_id), (in_stock_only, brand), (in_stock_only, cluster_id), (in_stock_only))
HAVING grouping(brand) = 1 OR brand IS NOT NULL
