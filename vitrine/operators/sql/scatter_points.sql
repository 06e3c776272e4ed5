WITH v AS ({catalog_view})
SELECT product_id, product_name AS label, current_price::DOUBLE AS x, ml_score::DOUBLE AS y,
  cluster_id::DOUBLE AS colour, reviews_count::DOUBLE AS size
FROM v
