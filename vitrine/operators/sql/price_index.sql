WITH v AS ({catalog_view}),
m AS (SELECT product_id, cluster_id, current_price, avg(current_price) OVER (PARTITION BY cluster_id) AS cluster_mean_price FROM v)
SELECT product_id, cluster_id, cluster_mean_price,
  current_price / (CASE WHEN cluster_mean_price = 0 THEN 1.0::DOUBLE ELSE cluster_mean_price END) * 100.0::DOUBLE AS price_index
FROM m
