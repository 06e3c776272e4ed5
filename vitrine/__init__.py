"""vitrine: product-catalog analytics on Apache Spark.

Turns landed crawl responses and language-model replies into a footwear
catalog, enriches and scores it, clusters and projects its attributes,
mines association rules between attributes and answers the reporting
queries of a catalog dashboard. Every operator is a function from
DataFrames to a DataFrame built on Spark SQL, MLlib and Structured
Streaming, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
