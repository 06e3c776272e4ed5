WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, external_product_id ORDER BY scraped_at DESC, product_id DESC) AS rn
  FROM products
),
g AS (
  SELECT shop_id, external_product_id, count(*)::BIGINT AS versions, min(scraped_at) AS first_seen,
    count(DISTINCT current_price) + max(CASE WHEN current_price IS NULL THEN 1 ELSE 0 END) AS n_prices
  FROM products GROUP BY shop_id, external_product_id
)
SELECT r.shop_id, r.external_product_id, r.product_id, r.scraped_at, r.current_price, g.versions, g.first_seen,
  g.n_prices > 1 AS price_changed
FROM r JOIN g ON r.shop_id = g.shop_id AND r.external_product_id = g.external_product_id
WHERE r.rn = 1
