SELECT shop_id,
  count(*) FILTER (WHERE is_enriched = false)::BIGINT AS pending,
  count(*) FILTER (WHERE is_enriched = true)::BIGINT AS enriched,
  count(*) FILTER (WHERE is_enriched IS NULL)::BIGINT AS unflagged,
  min(scraped_at) FILTER (WHERE is_enriched = false) AS oldest_pending,
  count(*) FILTER (WHERE is_enriched = true AND ml_score IS NOT NULL)::BIGINT AS scored
FROM products GROUP BY shop_id
