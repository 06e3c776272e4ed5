-- Shoes that several shops offer at a known price.
WITH latest AS (
    SELECT * FROM products
    QUALIFY row_number() OVER (PARTITION BY shop_id, external_product_id ORDER BY scraped_at DESC, product_id DESC) = 1
),
offers AS (
    SELECT trim(regexp_replace(lower(product_name), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS shoe,
           shop_id, current_price AS price
    FROM latest
    WHERE current_price IS NOT NULL AND NOT isnan(current_price) AND current_price <> 0
)
SELECT shoe, count(DISTINCT shop_id) AS shops, count(*) AS offers, min(price) AS min_price,
       quantile_cont(price, 0.5) AS median_price, max(price) AS max_price,
       (list(shop_id ORDER BY price, shop_id))[1] AS cheapest_shop_id
FROM offers
WHERE shoe <> ''
GROUP BY shoe
HAVING count(DISTINCT shop_id) > 1
