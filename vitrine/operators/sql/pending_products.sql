SELECT product_id, product_name, description_raw, brand FROM products WHERE is_enriched = false
