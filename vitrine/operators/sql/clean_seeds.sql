WITH s AS (
  SELECT site_url, women_collection_url, shop_name,
    split_part(replace(regexp_extract(site_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), 'www.', ''), '.', 1) AS first
  FROM shop_sheet WHERE site_url IS NOT NULL AND women_collection_url IS NOT NULL
)
SELECT site_url, women_collection_url,
  CASE WHEN shop_name IS NOT NULL AND shop_name <> '' THEN shop_name
       ELSE upper(substring(first, 1, 1)) || lower(substring(first, 2)) END AS shop_name
FROM s
