WITH v AS ({catalog_view})
SELECT brand, round_even(avg(ml_score), 1) AS mean_score
FROM v WHERE brand IS NOT NULL GROUP BY brand
ORDER BY mean_score DESC, brand LIMIT 1
