SELECT * FROM ({catalog_view}) WHERE ml_score >= 0.0
