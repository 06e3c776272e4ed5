WITH v AS ({catalog_view}),
s AS (
  SELECT brand, count(*)::BIGINT AS products, round_even(avg(ml_score), 2) AS mean_score
  FROM v WHERE brand IS NOT NULL GROUP BY brand
),
r AS (SELECT *, row_number() OVER (ORDER BY mean_score DESC, brand)::INTEGER AS position FROM s)
SELECT position, brand, mean_score, products FROM r WHERE position <= 15
