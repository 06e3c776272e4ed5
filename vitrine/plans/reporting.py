"""Dashboard and tool queries over the stored product table.

Jobs with ``**facets`` narrow their rows by the dashboard's choices first: ``brands``,
``price_min``, ``price_max``, ``min_score``, ``clusters`` and ``in_stock_only``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import browse
from vitrine.operators import catalog as cat
from vitrine.operators import market
from vitrine.operators import reports as rep
from vitrine.session import scratch_path
from vitrine.sources.tables import read_table


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def _view(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_view(_products(spark, root))


def _faceted(spark: SparkSession, root: str, **facets) -> DataFrame:
    return cat.facet_filter(_view(spark, root), **facets)


def pending_products(spark: SparkSession, root: str, enriched: bool = False) -> DataFrame:
    """Rows whose ``is_enriched`` flag equals ``enriched`` (NULL flags in neither)."""
    return cat.pending_products(_products(spark, root), enriched)


def catalog_view(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's view of every product row."""
    return _view(spark, root)


def facet_filter(spark: SparkSession, root: str, **facets) -> DataFrame:
    """Rows of the reporting view that meet all five facets."""
    return _faceted(spark, root, **facets)


def text_search(spark: SparkSession, root: str, pattern: str = "boot", **facets) -> DataFrame:
    """Rows whose name or brand contains a match of a regular expression, ignoring case with
    Unicode case folding."""
    return cat.text_search(_faceted(spark, root, **facets), pattern)


def stored_shelves(spark: SparkSession, root: str) -> DataFrame:
    """The catalog stored in the layout for browsing."""
    path = scratch_path(spark, "shelves")
    browse.write_shelves(_products(spark, root), path)
    return browse.read_shelves(spark, path)


def stored_text_index(spark: SparkSession, root: str) -> DataFrame:
    """The stored index of the catalog's names and brands."""
    path = scratch_path(spark, "text-index")
    browse.write_text_index(_products(spark, root), path)
    return browse.read_text_index(spark, path)


def browse_catalog(spark: SparkSession, root: str, **facets) -> DataFrame:
    """``facet_filter`` over the catalog stored for browsing."""
    return browse.facet_filter(stored_shelves(spark, root), **facets)


def indexed_text_search(spark: SparkSession, root: str, pattern: str = "boot") -> DataFrame:
    """``text_search`` by the index of names and brands."""
    return browse.text_search(stored_shelves(spark, root), stored_text_index(spark, root), pattern)


def catalog_kpis(spark: SparkSession, root: str, facets: dict | None = None) -> DataFrame:
    """One row of headline figures over the whole view, plus the faceted count."""
    return rep.catalog_kpis(_view(spark, root), facets)


def approx_catalog_kpis(spark: SparkSession, root: str, facets: dict | None = None) -> DataFrame:
    """``catalog_kpis`` in one pass, with an approximate median price (rank error under 1e-4 of the
    rows) and brand count (1% relative standard error) for catalogs too large for exact distinct
    counting."""
    return rep.approx_catalog_kpis(_view(spark, root), facets)


def approx_shop_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: priced rows, approximate price quartiles and approximate distinct listings."""
    return rep.approx_shop_price_quantiles(_products(spark, root))


def facet_domains(spark: SparkSession, root: str) -> DataFrame:
    """The choices the facet controls offer: sorted brands, sorted clusters, exact price range."""
    return rep.facet_domains(_view(spark, root))


def facet_selections(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's figures for every choice of brand, cluster and stock at once."""
    return rep.facet_selections(_view(spark, root))


def price_band_stats(spark: SparkSession, root: str, **facets) -> DataFrame:
    """Count and mean score per non-empty price band, with the band's order."""
    return rep.price_band_stats(_faceted(spark, root, **facets))


def tier_counts(spark: SparkSession, root: str, **facets) -> DataFrame:
    """Count per score tier, all five tiers present, largest first."""
    return rep.tier_counts(_faceted(spark, root, **facets))


def score_histogram(spark: SparkSession, root: str, bins: int = 20, **facets) -> DataFrame:
    """Counts of scores in ``bins`` equal bins over [0, 100], every bin present."""
    return rep.score_histogram(_faceted(spark, root, **facets), bins)


def cluster_sizes(spark: SparkSession, root: str, **facets) -> DataFrame:
    """Rows and percentage of all rows per cluster."""
    return rep.cluster_sizes(_faceted(spark, root, **facets))


def cluster_stats(spark: SparkSession, root: str, **facets) -> DataFrame:
    """Mean score and mean price (one decimal, half to even) and rows per cluster."""
    return rep.cluster_stats(_faceted(spark, root, **facets))


def cluster_radar(spark: SparkSession, root: str, **facets) -> DataFrame:
    """Radar axes per cluster: mean score, capped price index and rating on a 100 scale."""
    return rep.cluster_radar(_faceted(spark, root, **facets))


def brand_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per brand over the whole catalog: rows, mean score and price, total reviews, position."""
    return rep.brand_stats(_view(spark, root))


def top_brands(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The ``n`` best brands of ``brand_stats``."""
    return rep.top_brands(rep.brand_stats(_view(spark, root)), n)


def best_brand(spark: SparkSession, root: str) -> DataFrame:
    """The brand with the highest mean score at one decimal (ties: first in code-point order)."""
    return rep.best_brand(_view(spark, root))


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line digest of the catalog for a written market report."""
    return rep.market_summary(_view(spark, root))


def analyze_cluster(spark: SparkSession, root: str, cluster_id: int = 0) -> DataFrame:
    """Mean stored score and row count of one cluster of the stored table."""
    return rep.analyze_cluster(_products(spark, root), cluster_id)


def top_picks(spark: SparkSession, root: str, by: str = "score", n: int = 9, **facets) -> DataFrame:
    """The first ``n`` rows by a chosen sort (ties by product id), ranked."""
    return rep.top_picks(_faceted(spark, root, **facets), by, n)


def top_products(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """Name, brand and stored score of the best enriched products."""
    return rep.top_products(_products(spark, root), limit)


def cluster_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each product's descending score rank inside its cluster, ties sharing the mean of their
    positions, with the cluster size and top percentage."""
    return rep.cluster_rank(_view(spark, root))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """Each product's price as a percentage of its cluster's mean price (a zero mean is replaced by
    1)."""
    return rep.price_index(_view(spark, root))


def cluster_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each product's three radar axes beside its cluster's."""
    return rep.cluster_benchmark(_view(spark, root))


def product_detail(spark: SparkSession, root: str, product_id: int | None = None) -> DataFrame:
    """Profile of one product; by default the best-scored stored product."""
    products = _products(spark, root)
    if product_id is None:
        top = rep.top_products(products, 1).first()
        product_id = top["product_id"] if top else -1
    return rep.product_detail(cat.catalog_view(products), products, product_id)


def scatter_points(spark: SparkSession, root: str, view: str = "price", **facets) -> DataFrame:
    """Point sets for the dashboard scatter views: price, rating or the style map."""
    return rep.scatter_points(_faceted(spark, root, **facets), view)


def enrichment_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: pending, enriched and unflagged rows, oldest pending insert and scored rows."""
    return rep.enrichment_backlog(_products(spark, root))


def latest_product_versions(spark: SparkSession, root: str) -> DataFrame:
    """Collapse re-inserted listings to their latest version (by scrape time, then product id),
    with version counts, first sighting and whether the price ever changed (NULL and NaN each count
    as a value)."""
    return rep.latest_product_versions(_products(spark, root))


def persona_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each stored buyer persona read as JSON: audience, lifestyle, traits, occasion and status."""
    return rep.persona_fields(_products(spark, root))


def coerce_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Numeric clean-up of the enriched rows: NaN prices as NULL, missing ratings and reviews as 0."""
    return cat.coerce_catalog(_products(spark, root))


def impute_price(spark: SparkSession, root: str) -> DataFrame:
    """Fill a missing price with the exact median of the known prices, or 0 when no price is known."""
    return cat.impute_price(cat.coerce_catalog(_products(spark, root)))


def minmax_features(spark: SparkSession, root: str) -> DataFrame:
    """Price, rating and reviews of the scored set scaled to [0, 1] over the whole set, price
    inverted (cheaper is better)."""
    return cat.minmax_features(_products(spark, root))


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    """Score of every enriched product, 0 to 100, unrounded."""
    return cat.composite_score(_products(spark, root))


def success_target(spark: SparkSession, root: str) -> DataFrame:
    """The success label."""
    return cat.success_target(_products(spark, root))


def attribute_trends(spark: SparkSession, root: str) -> DataFrame:
    """Materials, soles and closures of newly found listings, month by month."""
    return market.attribute_trends(read_table(spark, root, "products"))


def cross_shop_offers(spark: SparkSession, root: str) -> DataFrame:
    """Shoes that several shops offer, with their price range and the cheapest shop."""
    return market.cross_shop_offers(read_table(spark, root, "products"))


def similar_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The listings most like each enriched one, as alternatives to show beside it."""
    return market.similar_products(read_table(spark, root, "products"), k)
