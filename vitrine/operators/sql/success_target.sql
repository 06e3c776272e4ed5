SELECT product_id, ml_score, target FROM ({scoring_inputs})
