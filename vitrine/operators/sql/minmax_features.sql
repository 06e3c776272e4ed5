SELECT product_id, score_price, score_rating, score_reviews, in_stock FROM ({scoring_inputs})
