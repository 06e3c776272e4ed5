-- The five enriched listings that share most attribute items with each, by comparing all pairs.
WITH latest AS (
    SELECT * FROM products
    QUALIFY row_number() OVER (PARTITION BY shop_id, external_product_id ORDER BY scraped_at DESC, product_id DESC) = 1
),
b AS (
    SELECT product_id, CASE WHEN NOT isnan(current_price) AND current_price <> 0 THEN current_price END AS price,
           list_distinct(list_filter(list_transform(
               flatten([string_split(coalesce(material, ''), ','), string_split(coalesce(sole_type, ''), ','), string_split(coalesce(closure, ''), ',')]),
               lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> '')) AS items
    FROM latest WHERE is_enriched
),
pairs AS (
    SELECT x.product_id, y.product_id AS similar_id, abs(x.price - y.price) AS apart,
           len(list_intersect(x.items, y.items)) / len(list_distinct(list_concat(x.items, y.items))) AS similarity
    FROM b x JOIN b y ON x.product_id <> y.product_id AND list_has_any(x.items, y.items)
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS position, similar_id, similarity
FROM pairs
WINDOW w AS (PARTITION BY product_id ORDER BY similarity DESC, apart ASC NULLS LAST, similar_id)
QUALIFY row_number() OVER w <= 5
