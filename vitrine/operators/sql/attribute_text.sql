SELECT product_id,
  regexp_replace(concat_ws(' ', coalesce(material, ''), coalesce(sole_type, ''), coalesce(closure, '')), '^\s+|\s+$', '', 'g') AS text
FROM products WHERE is_enriched = true
