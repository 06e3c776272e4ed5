WITH v AS ({catalog_view})
SELECT product_id, cluster_id,
  ml_score AS quality,
  least(current_price / 5.0::DOUBLE, 100.0::DOUBLE) AS price_axis,
  rating_avg * 20.0::DOUBLE AS rating_axis,
  avg(ml_score) OVER (PARTITION BY cluster_id) AS cluster_quality,
  least(avg(current_price) OVER (PARTITION BY cluster_id) / 5.0::DOUBLE, 100.0::DOUBLE) AS cluster_price_axis,
  avg(rating_avg) OVER (PARTITION BY cluster_id) * 20.0::DOUBLE AS cluster_rating_axis
FROM v
