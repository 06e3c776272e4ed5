WITH v AS ({catalog_view})
SELECT
  price_band,
  CASE price_band WHEN '<$50' THEN 1 WHEN '$50–100' THEN 2 WHEN '$100–200' THEN 3 WHEN '$200–500' THEN 4 WHEN '$500+' THEN 5 END::INTEGER AS band_order,
  count(*)::BIGINT AS products,
  avg(ml_score) AS mean_score
FROM v
WHERE price_band IS NOT NULL
GROUP BY price_band
