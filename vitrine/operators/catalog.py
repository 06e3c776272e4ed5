"""The reporting view of the catalog, its facets, and the scoring chain.

The reporting view treats every missing number as 0 (so unscored rows fall
into cluster 0 with score 0), while the scoring chain works on the enriched
rows only and fills a missing price with the median instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions import columns as C
from vitrine.functions.stats import exact_quantiles

# ---------------------------------------------------------------------------
# Selections


def pending_products(products: DataFrame, enriched: bool = False) -> DataFrame:
    """Rows whose ``is_enriched`` flag equals ``enriched`` (NULL flags in neither)."""
    return products.where(F.col("is_enriched") == F.lit(enriched)).select(
        "product_id", "product_name", "description_raw", "brand"
    )


def scored_set(products: DataFrame) -> DataFrame:
    """The rows the analysis stage scores: those already enriched."""
    return products.where(F.col("is_enriched") == F.lit(True))


# ---------------------------------------------------------------------------
# Reporting view and facets

def catalog_view(products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The dashboard's view of every product row; ``keep`` names further columns to pass on.

    Missing or NaN prices, ratings and scores read as 0, missing reviews and
    clusters as 0; adds the in-stock flag, the score tier, the price band and
    the value index (score per unit of price).
    """
    price = C.zero_if_missing("current_price")
    score = C.zero_if_missing("ml_score")
    return products.select(
        "product_id",
        "product_name",
        "brand",
        price.alias("current_price"),
        C.zero_if_missing("rating_avg").alias("rating_avg"),
        score.alias("ml_score"),
        F.coalesce("reviews_count", F.lit(0).cast("bigint")).alias("reviews_count"),
        F.coalesce("cluster_id", F.lit(0)).alias("cluster_id"),
        "stock_status",
        C.in_stock_flag("stock_status").alias("in_stock"),
        C.right_closed_bin(score, C.SCORE_EDGES, C.SCORE_TIERS).alias("score_tier"),
        C.right_closed_bin(price, C.PRICE_EDGES, C.PRICE_BANDS).alias("price_band"),
        F.try_divide(score, price + F.lit(1.0)).alias("value_index"),
        "pca_x",
        "pca_y",
        "predicted_success",
        *keep,
    )


def _facets(brands: Sequence[str] = (), price_min: float | None = None,
            price_max: float | None = None, min_score: float = 0.0,
            clusters: Sequence[int] = (), in_stock_only: bool = False) -> Column:
    cond = F.lit(True)
    if brands:
        cond = cond & F.col("brand").isin(list(brands))
    if price_min is not None:
        cond = cond & (F.col("current_price") >= F.lit(float(price_min)))
    if price_max is not None:
        cond = cond & (F.col("current_price") <= F.lit(float(price_max)))
    if min_score is not None:
        cond = cond & (F.col("ml_score") >= F.lit(float(min_score)))
    if clusters:
        cond = cond & F.col("cluster_id").isin([int(c) for c in clusters])
    if in_stock_only:
        cond = cond & (F.col("in_stock") == F.lit(1))
    return cond


def facet_predicate(**facets) -> Column:
    """The AND of the five dashboard facets (those of ``facet_filter``) over catalog-view columns.

    Bounds are inclusive; an empty list or a NULL bound means no restriction.
    """
    return F.coalesce(_facets(**facets), F.lit(False))


def facet_filter(view: DataFrame, brands: Sequence[str] = (), price_min: float | None = None,
                 price_max: float | None = None, min_score: float = 0.0,
                 clusters: Sequence[int] = (), in_stock_only: bool = False) -> DataFrame:
    """Rows of the reporting view that meet all five facets."""
    return view.where(_facets(brands, price_min, price_max, min_score, clusters, in_stock_only))


def text_search(view: DataFrame, pattern: str) -> DataFrame:
    """Rows whose name or brand contains a match of a regular expression,
    ignoring case with Unicode case folding; NULL text never matches."""
    rx = "(?iu)" + pattern
    hit = F.coalesce(F.col("product_name").rlike(rx), F.lit(False)) | F.coalesce(
        F.col("brand").rlike(rx), F.lit(False)
    )
    return view.where(hit)


# ---------------------------------------------------------------------------
# Scoring chain over the enriched rows


def coerce_catalog(products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Numeric clean-up: NaN prices become NULL, missing ratings and reviews 0,
    and the in-stock flag. ``keep`` names further columns to pass on."""
    return scored_set(products).select(
        "product_id",
        C.nan_to_null("current_price").alias("current_price"),
        C.zero_if_missing("rating_avg").alias("rating_avg"),
        F.coalesce("reviews_count", F.lit(0).cast("bigint")).alias("reviews_count"),
        C.in_stock_flag("stock_status").alias("in_stock"),
        *keep,
    )


def price_median(coerced: DataFrame) -> float | None:
    """Exact median of the known prices of the scored set (a driver scalar)."""
    return exact_quantiles(coerced, "current_price", [0.5])[0]


def impute_price(coerced: DataFrame, median: float | None = None) -> DataFrame:
    """Fill a missing price with the exact median of the known prices, or 0
    when no price is known; ``imputed`` flags the replaced rows."""
    if median is None:
        median = price_median(coerced)
    fill = F.lit(float(median) if median is not None else 0.0)
    return coerced.select(
        "product_id",
        F.coalesce("current_price", fill).alias("current_price"),
        F.col("current_price").isNull().alias("imputed"),
    )


def _scaled(c: str, lo, hi, invert: bool = False) -> Column:
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.lit(1.0)
    frac = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return (F.lit(1.0) - frac) if invert else frac


def _imputed_rows(products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Coerced enriched rows with the missing prices filled (no join needed:
    the median is a scalar)."""
    coerced = coerce_catalog(products, keep)
    median = price_median(coerced)
    fill = F.lit(float(median) if median is not None else 0.0)
    return coerced.withColumn("current_price", F.coalesce("current_price", fill))


def minmax_features(products: DataFrame) -> DataFrame:
    """Price, rating and reviews of the scored set scaled to [0, 1] over the
    whole set, price inverted (cheaper is better); a column holding a single
    value scores 1.0 everywhere."""
    return _minmax(_imputed_rows(products)).drop("reviews_count")


def _minmax(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    stats = rows.agg(
        F.min("current_price").alias("p_lo"), F.max("current_price").alias("p_hi"),
        F.min("rating_avg").alias("r_lo"), F.max("rating_avg").alias("r_hi"),
        F.min("reviews_count").alias("v_lo"), F.max("reviews_count").alias("v_hi"),
    ).first()
    return rows.select(
        "product_id",
        _scaled("current_price", stats["p_lo"], stats["p_hi"], invert=True).alias("score_price"),
        _scaled("rating_avg", stats["r_lo"], stats["r_hi"]).alias("score_rating"),
        _scaled("reviews_count", stats["v_lo"], stats["v_hi"]).alias("score_reviews"),
        "in_stock",
        "reviews_count",
        *keep,
    )


DEFAULT_WEIGHTS = {"rating": 0.4, "reviews": 0.3, "price": 0.2, "in_stock": 0.1}


def score_expression(weights: dict | None = None) -> Column:
    """Weighted sum of the scaled inputs times 100, summed in a fixed order."""
    w = dict(DEFAULT_WEIGHTS, **(weights or {}))
    total = (
        F.lit(w["rating"]) * F.col("score_rating")
        + F.lit(w["reviews"]) * F.col("score_reviews")
        + F.lit(w["price"]) * F.col("score_price")
        + F.lit(w["in_stock"]) * F.col("in_stock")
    )
    return total * F.lit(100.0)


def composite_score(products: DataFrame, weights: dict | None = None) -> DataFrame:
    """Score of every enriched product, 0 to 100, unrounded."""
    feats = minmax_features(products)
    return feats.select("product_id", score_expression(weights).alias("ml_score"))


def success_target(products: DataFrame, weights: dict | None = None) -> DataFrame:
    """The success label: the score, raised by 10% when the product's reviews
    are strictly above the median review count of the scored set."""
    return scoring_inputs(products, weights).select("product_id", "ml_score", "target")


def scoring_inputs(products: DataFrame, weights: dict | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Everything the scoring stage derives per enriched row, in one pass over
    the rows: the scaled inputs, the score, and the success label, with the stored
    columns that ``keep`` names. Only three scalar statistics (median price,
    median reviews, one min/max row) are computed first."""
    rows = _imputed_rows(products, keep)
    median = exact_quantiles(rows, "reviews_count", [0.5])[0]
    scored = _minmax(rows, keep).withColumn("ml_score", score_expression(weights))
    boost = (F.col("reviews_count") > F.lit(median)) if median is not None else F.lit(False)
    return scored.withColumn(
        "target", F.when(boost, F.col("ml_score") * F.lit(1.1)).otherwise(F.col("ml_score"))
    ).drop("reviews_count")


def snapshot_diff(before: DataFrame, after: DataFrame, columns: Sequence[str] = tuple(schemas.SNAPSHOT_COLUMNS)) -> DataFrame:
    """Products that differ between two catalog snapshots: added, removed, or
    changed with the names of the columns that differ. Two NULLs are equal, and
    so are two NaNs."""
    old = before.select("product_id", F.struct(*columns).alias("old"))
    new = after.select("product_id", F.struct(*columns).alias("new"))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = old.join(new, "product_id", "full").select("product_id", status.alias("status"), F.array_compact(F.array(*differs)).alias("changed"))
    same_side = F.col("status") != F.lit("changed")
    return rows.where(same_side | (F.size("changed") > 0)).withColumn(
        "changed", F.when(same_side, F.array().cast("array<string>")).otherwise(F.col("changed")))
