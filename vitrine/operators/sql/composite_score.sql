SELECT product_id, ml_score FROM ({scoring_inputs})
