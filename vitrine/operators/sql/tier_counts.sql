WITH v AS ({catalog_view}),
t(score_tier, tier_order) AS (VALUES ('Standard', 1), ('Premium', 2), ('Excellence', 3), ('Imperial', 4), ('Masterpiece', 5)),
c AS (SELECT score_tier, count(*) AS n FROM v WHERE score_tier IS NOT NULL GROUP BY score_tier)
SELECT t.score_tier, coalesce(c.n, 0)::BIGINT AS products,
  row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, t.tier_order)::INTEGER AS position
FROM t LEFT JOIN c ON t.score_tier = c.score_tier
