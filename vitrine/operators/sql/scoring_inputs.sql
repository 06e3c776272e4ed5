WITH c AS (
  SELECT product_id,
    CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS raw_price,
    CASE WHEN rating_avg IS NULL OR isnan(rating_avg) THEN 0.0::DOUBLE ELSE rating_avg END AS rating_avg,
    coalesce(reviews_count, 0)::BIGINT AS reviews_count,
    coalesce((replace(lower(stock_status), '_', '') LIKE '%instock%')::INTEGER, 0) AS in_stock,
    predicted_success
  FROM products WHERE is_enriched = true
),
i AS (
  SELECT *, coalesce(raw_price, (SELECT median(raw_price)::DOUBLE FROM c), 0.0::DOUBLE) AS price FROM c
),
b AS (
  SELECT min(price) AS p_lo, max(price) AS p_hi, min(rating_avg) AS r_lo, max(rating_avg) AS r_hi,
    min(reviews_count)::DOUBLE AS v_lo, max(reviews_count)::DOUBLE AS v_hi,
    median(reviews_count)::DOUBLE AS v_med
  FROM i
),
f AS (
  SELECT i.product_id, i.predicted_success, i.in_stock, i.reviews_count, b.v_med,
    CASE WHEN b.p_hi = b.p_lo THEN 1.0::DOUBLE ELSE 1.0::DOUBLE - (i.price - b.p_lo) / (b.p_hi - b.p_lo) END AS score_price,
    CASE WHEN b.r_hi = b.r_lo THEN 1.0::DOUBLE ELSE (i.rating_avg - b.r_lo) / (b.r_hi - b.r_lo) END AS score_rating,
    CASE WHEN b.v_hi = b.v_lo THEN 1.0::DOUBLE ELSE (i.reviews_count::DOUBLE - b.v_lo) / (b.v_hi - b.v_lo) END AS score_reviews
  FROM i, b
),
s AS (
  SELECT *, (0.4::DOUBLE * score_rating + 0.3::DOUBLE * score_reviews + 0.2::DOUBLE * score_price
    + 0.1::DOUBLE * in_stock) * 100.0::DOUBLE AS ml_score
  FROM f
)
SELECT *, CASE WHEN reviews_count > v_med THEN ml_score * 1.1::DOUBLE ELSE ml_score END AS target FROM s
