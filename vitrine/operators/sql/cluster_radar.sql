WITH v AS ({catalog_view})
SELECT cluster_id, avg(ml_score) AS quality, least(avg(current_price) / 5.0::DOUBLE, 100.0::DOUBLE) AS price_axis,
  avg(rating_avg) * 20.0::DOUBLE AS rating_axis
FROM v GROUP BY cluster_id
