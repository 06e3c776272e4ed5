-- Listings first seen in a month that have each attribute item, and their share's change.
WITH r AS (
    SELECT *, row_number() OVER w AS rn, min(scraped_at) OVER (PARTITION BY shop_id, external_product_id) AS first_seen
    FROM products
    WINDOW w AS (PARTITION BY shop_id, external_product_id ORDER BY scraped_at DESC, product_id DESC)
),
parts AS (
    SELECT CAST(date_trunc('month', first_seen) AS DATE) AS month, a.attribute,
           list_distinct(list_filter(list_transform(string_split(coalesce(a.text, ''), ','),
               lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> '')) AS items
    FROM (SELECT first_seen, unnest([{'attribute': 'material', 'text': material}, {'attribute': 'sole_type', 'text': sole_type},
                                     {'attribute': 'closure', 'text': closure}]) AS a
          FROM r WHERE rn = 1 AND is_enriched)
),
totals AS (SELECT month, attribute, count(*) AS n FROM parts WHERE len(items) > 0 GROUP BY ALL),
counts AS (SELECT month, attribute, item, count(*) AS listings
           FROM (SELECT month, attribute, unnest(items) AS item FROM parts) GROUP BY ALL)
SELECT c.month, c.attribute, c.item, c.listings, c.listings / t.n AS share,
       c.listings / t.n - coalesce(p.listings, 0) / b.n AS share_change
FROM counts c
JOIN totals t USING (month, attribute)
LEFT JOIN totals b ON b.attribute = c.attribute AND b.month = c.month - INTERVAL 1 MONTH
LEFT JOIN counts p ON p.attribute = c.attribute AND p.item = c.item AND p.month = c.month - INTERVAL 1 MONTH
