SELECT avg(ml_score) AS mean_score, count(*)::BIGINT AS products FROM products WHERE cluster_id = 0
