"""Declared schemas of the catalog tables; nothing is ever inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Spark SQL type names used in the table definitions below.
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "array<bigint>": ArrayType(LongType()),
    "array<string>": ArrayType(StringType()),
}


def struct(*columns: tuple[str, str]) -> StructType:
    """A schema from (column, type name) pairs; every column is nullable."""
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in columns])


SHOPS = struct(
    ("shop_id", "bigint"), ("shop_name", "string"), ("platform", "string"), ("shop_url", "string"),
    ("created_at", "timestamp"),
)

SHOP_SHEET = struct(
    ("site_url", "string"), ("women_collection_url", "string"), ("shop_name", "string"),
)

CRAWL_RESPONSES = struct(
    ("url", "string"), ("attempt", "int"), ("status", "int"), ("body", "string"),
    ("fetched_at", "timestamp"),
)

PRODUCTS = struct(
    ("product_id", "bigint"), ("external_product_id", "string"), ("shop_id", "bigint"),
    ("product_url", "string"), ("category", "string"), ("subcategory", "string"),
    ("brand", "string"), ("product_name", "string"), ("description_raw", "string"),
    ("current_price", "double"), ("currency", "string"), ("rating_avg", "double"),
    ("reviews_count", "bigint"), ("stock_status", "string"), ("image_url_main", "string"),
    ("scraped_at", "timestamp"), ("is_enriched", "boolean"), ("material", "string"),
    ("sole_type", "string"), ("closure", "string"), ("gender", "string"),
    ("short_description", "string"), ("persona_json", "string"), ("ml_score", "double"),
    ("cluster_id", "int"), ("pca_x", "double"), ("pca_y", "double"),
    ("predicted_success", "double"),
)

MODEL_REPLIES = struct(
    ("call_id", "bigint"), ("task", "string"), ("subject", "string"),
    ("product_ids", "array<bigint>"), ("model", "string"), ("attempt", "int"),
    ("status", "string"), ("reply", "string"), ("called_at", "timestamp"),
)

# What enrichment and analysis write, in the order that audits list it.
SNAPSHOT_COLUMNS = [
    "is_enriched", "material", "sole_type", "closure", "gender", "short_description", "persona_json",
    "ml_score", "cluster_id", "pca_x", "pca_y", "predicted_success",
]
PRODUCTS_BEFORE = StructType([PRODUCTS[name] for name in ["product_id", *SNAPSHOT_COLUMNS]])

TABLES = {
    "shops": SHOPS,
    "shop_sheet": SHOP_SHEET,
    "crawl_responses": CRAWL_RESPONSES,
    "recrawl_responses": CRAWL_RESPONSES,
    "products": PRODUCTS,
    "products_before": PRODUCTS_BEFORE,
    "model_replies": MODEL_REPLIES,
}

RULES = struct(
    ("antecedents", "array<string>"), ("consequents", "array<string>"),
    ("antecedent_support", "double"), ("consequent_support", "double"), ("support", "double"),
    ("confidence", "double"), ("lift", "double"), ("representativity", "double"),
    ("leverage", "double"), ("conviction", "double"), ("zhangs_metric", "double"),
    ("jaccard", "double"), ("certainty", "double"), ("kulczynski", "double"),
)

CATALOG_VIEW = struct(
    ("product_id", "bigint"), ("product_name", "string"), ("brand", "string"),
    ("current_price", "double"), ("rating_avg", "double"), ("ml_score", "double"),
    ("reviews_count", "bigint"), ("cluster_id", "int"), ("stock_status", "string"),
    ("in_stock", "int"), ("score_tier", "string"), ("price_band", "string"),
    ("value_index", "double"), ("pca_x", "double"), ("pca_y", "double"),
    ("predicted_success", "double"),
)
