WITH v AS ({catalog_view}),
s AS (
  SELECT brand, count(*)::BIGINT AS products, round_even(avg(ml_score), 2) AS mean_score,
    round_even(avg(current_price), 2) AS mean_price, sum(reviews_count)::BIGINT AS total_reviews
  FROM v WHERE brand IS NOT NULL GROUP BY brand
)
SELECT *, row_number() OVER (ORDER BY mean_score DESC, brand)::INTEGER AS position FROM s
