WITH b AS (
  SELECT product_id,
    list_sort(list_distinct(list_filter(
      list_transform(
        flatten([string_split(coalesce(material, ''), ','), string_split(coalesce(sole_type, ''), ','),
                 string_split(coalesce(closure, ''), ',')]),
        lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
      lambda x: x <> ''))) AS basket
  FROM products WHERE is_enriched = true
)
SELECT product_id, basket FROM b WHERE len(basket) > 0
