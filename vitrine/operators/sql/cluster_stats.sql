WITH v AS ({catalog_view})
SELECT cluster_id, round_even(avg(ml_score), 1) AS mean_score, round_even(avg(current_price), 1) AS mean_price,
  count(*)::BIGINT AS products
FROM v GROUP BY cluster_id
