WITH v AS ({catalog_view}),
b AS (SELECT DISTINCT brand FROM v WHERE brand IS NOT NULL),
c AS (SELECT DISTINCT cluster_id FROM v)
SELECT 'brand' AS facet, brand AS value, NULL::DOUBLE AS amount, row_number() OVER (ORDER BY brand)::INTEGER AS ordinal FROM b
UNION ALL
SELECT 'cluster', cluster_id::VARCHAR, cluster_id::DOUBLE, row_number() OVER (ORDER BY cluster_id)::INTEGER FROM c
UNION ALL
SELECT 'price', 'min', min(current_price), 1 FROM v HAVING count(*) > 0
UNION ALL
SELECT 'price', 'max', max(current_price), 2 FROM v HAVING count(*) > 0
