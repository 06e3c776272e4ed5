WITH v AS ({catalog_view}),
b AS (SELECT range::INTEGER AS bin FROM range(1, 21)),
c AS (
  SELECT least(floor(ml_score * 20.0::DOUBLE / 100.0::DOUBLE)::INTEGER + 1, 20) AS bin, count(*) AS n
  FROM v WHERE ml_score >= 0 AND ml_score <= 100 GROUP BY 1
)
SELECT b.bin, (b.bin - 1) * 100.0::DOUBLE / 20.0::DOUBLE AS lower, b.bin * 100.0::DOUBLE / 20.0::DOUBLE AS upper,
  coalesce(c.n, 0)::BIGINT AS products
FROM b LEFT JOIN c ON b.bin = c.bin
