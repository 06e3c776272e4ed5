WITH v AS ({catalog_view}),
r AS (
  SELECT product_id, cluster_id,
    (rank() OVER (PARTITION BY cluster_id ORDER BY ml_score DESC))::DOUBLE
      + ((count(*) OVER (PARTITION BY cluster_id, ml_score))::DOUBLE - 1.0::DOUBLE) / 2.0::DOUBLE AS rank,
    (count(*) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_size
  FROM v
)
SELECT product_id, cluster_id, rank, cluster_size, rank / cluster_size::DOUBLE * 100.0::DOUBLE AS top_pct FROM r
