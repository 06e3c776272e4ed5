WITH s AS (
  SELECT DISTINCT site_url FROM shop_sheet WHERE site_url IS NOT NULL AND women_collection_url IS NOT NULL
),
r AS (
  SELECT url, arg_min(body, attempt) FILTER (WHERE status = 200 AND attempt <= 3) AS body
  FROM crawl_responses GROUP BY url
),
j AS (
  SELECT s.site_url, r.body FROM s LEFT JOIN r ON r.url = regexp_replace(s.site_url, '/+$', '') || '/'
)
SELECT site_url,
  CASE
    WHEN body IS NULL OR body = '' THEN 'other'
    WHEN contains(lower(body), 'shopify') OR contains(site_url, '/products/') THEN 'shopify'
    WHEN contains(lower(body), 'woocommerce') OR contains(lower(body), 'wp-content') OR contains(lower(body), 'wc-ajax')
      OR contains(lower(body), 'type-product') OR contains(site_url, '/product/') THEN 'woocommerce'
    ELSE 'other'
  END AS platform
FROM j
