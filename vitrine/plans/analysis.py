"""Analysis-stage queries: features, clusters, projection, success model and
association rules over the enriched products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import features as feat
from vitrine.operators import models as mdl
from vitrine.operators import rules as rl
from vitrine.sources.tables import read_table


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def attribute_text(spark: SparkSession, root: str) -> DataFrame:
    """Material, sole and closure of each enriched product joined by spaces (NULL as empty), outer
    white space stripped."""
    return feat.attribute_text(_products(spark, root))


def attribute_tfidf(spark: SparkSession, root: str, max_features: int = 100,
                    stop_words: bool = True) -> DataFrame:
    """TF-IDF of the attribute sentences."""
    return feat.attribute_tfidf(_products(spark, root), max_features, stop_words)


def style_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Up to five style clusters of the enriched products by attribute TF-IDF vectors."""
    return mdl.style_clusters(_products(spark, root))


def cluster_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean Euclidean silhouette of the stored cluster assignment."""
    return mdl.cluster_silhouette(_products(spark, root))


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """First two principal coordinates of each enriched product's centred TF-IDF vector (50 terms,
    no stop words)."""
    return mdl.pca_projection(_products(spark, root))


def train_test_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded, repeatable split of the enriched products into train and test rows."""
    return mdl.train_test_split(_products(spark, root), test, seed)


def success_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted regression trees of the success label on the four score inputs, fitted on the train
    rows and applied to every enriched row."""
    return mdl.success_model(_products(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, MAE and R² of the stored predictions against the current success label."""
    return mdl.regression_metrics(_products(spark, root))


def classification_report(spark: SparkSession, root: str, threshold: float = 60.0) -> DataFrame:
    """Precision, recall, F1 and support for 'Top' (label above the threshold) and 'Normal'
    products, with accuracy, macro and weighted averages."""
    return mdl.classification_report(_products(spark, root), threshold)


def attribute_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket per enriched product: its distinct lower-cased attribute items."""
    return rl.attribute_baskets(_products(spark, root))


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.04) -> DataFrame:
    """Itemsets (sorted, any size) held by at least ``min_support`` × N baskets, with their count
    and support."""
    itemsets, _ = rl.frequent_itemsets(rl.attribute_baskets(_products(spark, root)), min_support)
    return itemsets


def association_rules(spark: SparkSession, root: str, min_support: float = 0.04,
                      min_lift: float = 1.1) -> DataFrame:
    """Every split of a frequent itemset into antecedent → consequent with lift ≥ ``min_lift``
    (tested exactly on counts), with twelve metrics."""
    itemsets, n = rl.frequent_itemsets(rl.attribute_baskets(_products(spark, root)), min_support)
    return rl.association_rules(itemsets, n, min_lift)


def top_rules(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` rules of highest lift."""
    return rl.top_rules(association_rules(spark, root), n)


def rule_graph(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Directed graph of the top ``n`` rules."""
    return rl.rule_graph(association_rules(spark, root), n)
