WITH v AS ({catalog_view})
SELECT cluster_id, count(*)::BIGINT AS products,
  count(*)::DOUBLE * 100.0::DOUBLE / (sum(count(*)) OVER ())::DOUBLE AS pct
FROM v GROUP BY cluster_id
