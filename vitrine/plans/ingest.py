"""Crawl-stage queries and the ingest run: landed crawl and model checks to
new product rows, with the shop registry kept up to date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import answers as an
from vitrine.operators import crawl as cr
from vitrine.operators import enrich as en
from vitrine.operators import ingest as ig
from vitrine.operators import market
from vitrine.sources.tables import check_new_ids, read_table, snapshot


def _resolved(spark: SparkSession, root: str, crawl: str = "crawl_responses") -> DataFrame:
    return cr.resolve_responses(read_table(spark, root, crawl))


def _run_ts(run_ts):
    return run_ts if run_ts is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def resolve_responses(spark: SparkSession, root: str, attempts: int = 3) -> DataFrame:
    """Per URL: the first HTTP 200 within the retry limit, its body, and the attempts made."""
    return cr.resolve_responses(read_table(spark, root, "crawl_responses"), attempts)


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """Per crawled host: URLs, attempts, throttling, errors, timeouts, give-ups and success rate."""
    return cr.crawl_health(read_table(spark, root, "crawl_responses"))


def clean_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Seed rows with both URLs present, missing shop names derived from the site URL."""
    return cr.clean_seeds(read_table(spark, root, "shop_sheet"))


def detect_platform(spark: SparkSession, root: str) -> DataFrame:
    """Platform of each distinct seeded site from its home page and URL."""
    return cr.detect_platform(clean_seeds(spark, root), _resolved(spark, root))


def upsert_shops(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """The registry with one new row per seeded shop name it lacks (exact match)."""
    seeds = clean_seeds(spark, root)
    platforms = cr.detect_platform(seeds, _resolved(spark, root))
    return _saved_registry(read_table(spark, root, "shops"), seeds, platforms, run_ts)


def _saved_registry(shops: DataFrame, seeds: DataFrame, platforms: DataFrame, run_ts) -> DataFrame:
    """The grown shop registry as a new snapshot whose new ids are checked."""
    registry = snapshot(cr.upsert_shops(shops, seeds, platforms, _run_ts(run_ts)), "shops")
    check_new_ids(shops, registry.join(shops, "shop_name", "left_anti"), "shop_id")
    return registry


def feed_page_range(spark: SparkSession, root: str, max_pages: int = 100) -> DataFrame:
    """Usable feed pages of each Shopify shop: those before its first missing or empty page."""
    return cr.feed_page_range(read_table(spark, root, "shops"), _resolved(spark, root), max_pages)


def feed_products(spark: SparkSession, root: str, max_pages: int = 100) -> DataFrame:
    """One product record per item of each usable shop feed page."""
    return cr.feed_products(read_table(spark, root, "shops"), _resolved(spark, root), max_pages)


def sitemap_links(spark: SparkSession, root: str) -> DataFrame:
    """Product links of each Shopify shop's product sitemap, in document order, repeats kept."""
    return cr.sitemap_links(read_table(spark, root, "shops"), _resolved(spark, root))


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Every URL that the crawler still has to fetch, from the shop list, the feeds and the links
    found so far."""
    shops, resolved = read_table(spark, root, "shops"), _resolved(spark, root)
    pages = snapshot(cr.feed_page_range(shops, resolved), "feed-pages")
    links = cr.sitemap_links(shops, resolved).select("link").unionByName(cr.collection_links(resolved, shops).select("link"))
    return cr.crawl_frontier(clean_seeds(spark, root), shops, resolved, pages, links)


def collection_links(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Distinct absolute product links in the anchors of each crawled HTML page, query removed."""
    return cr.collection_links(_resolved(spark, root), read_table(spark, root, "shops"), pattern)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible body text of every resolved HTML page."""
    return cr.page_text(_resolved(spark, root))


def jsonld_products(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the first JSON-LD product block of each product page."""
    return cr.jsonld_products(_resolved(spark, root))


def meta_products(spark: SparkSession, root: str) -> DataFrame:
    """Fallback fields of product pages without a JSON-LD product."""
    return cr.meta_products(_resolved(spark, root))


def page_stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Stock status of each product page from its schema.org offer, else from stock phrases in the
    raw page."""
    return cr.page_stock_status(_resolved(spark, root))


def page_product_records(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-ready records of product pages with a title, attached to the shop registered on the
    page's host (the smallest id when several)."""
    return cr.page_product_records(_resolved(spark, root), read_table(spark, root, "shops"))


def footwear_keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Products whose name or description names a footwear term or shoe brand as a whole word (and
    none of ``exclude``)."""
    return ig.footwear_keyword_filter(read_table(spark, root, "products"))


def _candidates(spark: SparkSession, root: str, shops: DataFrame | None = None, crawl: str = "crawl_responses",
                keep: Sequence[str] = ()):
    """Feed items, sitemap links, page records and the footwear candidates. Every
    body of the crawl is read once, where it lies, and is neither shuffled nor kept."""
    responses = read_table(spark, root, crawl)
    shops = read_table(spark, root, "shops") if shops is None else shops
    feed = snapshot(an.feed_items(shops, snapshot(an.read_feeds(responses), "feed-answers")), "feed-items")
    sitemap = snapshot(an.sitemap_links(shops, an.read_sitemaps(responses)), "sitemap-links")
    pages = snapshot(an.first_answers(snapshot(an.read_pages(responses), "page-answers")), "pages")
    records = snapshot(an.page_records(pages, shops), "page-records")
    links = snapshot(cr.product_links(pages, shops), "listing-links")
    return feed, sitemap, records, ig.fallback_candidates(shops, feed, sitemap, links, records, keep=keep)


def _checks(spark: SparkSession, root: str) -> DataFrame:
    return en.footwear_model_check(read_table(spark, root, "model_replies"))


def source_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Per shop, the footwear candidates of its first source that yields any."""
    return ig.source_fallback(_candidates(spark, root)[3], _checks(spark, root))


def footwear_checks_due(spark: SparkSession, root: str) -> DataFrame:
    """Listings of the crawl that a model must still judge before they can enter the catalog."""
    return ig.footwear_checks_due(_candidates(spark, root)[3], _checks(spark, root))


def ingest_caps(spark: SparkSession, root: str, per_shop: int | None = 1000, total: int | None = 500) -> DataFrame:
    """The crawler's caps: the first sitemap links per shop and the first products per run."""
    _, sitemap, _, candidates = _candidates(spark, root)
    return ig.ingest_caps(ig.source_fallback(candidates, _checks(spark, root)), sitemap, per_shop, total)


def append_products(spark: SparkSession, root: str, run_ts=None, per_shop: int | None = 1000,
                    total: int | None = 500) -> DataFrame:
    """New product rows for candidates whose (shop, external id) the table does not hold yet,
    written as an addition to it with ids checked against the stored ones."""
    feed, sitemap, records, candidates = _candidates(spark, root)
    capped = ig.ingest_caps(ig.source_fallback(candidates, _checks(spark, root)), sitemap, per_shop, total)
    products = read_table(spark, root, "products")
    added = _added(products, ig.append_products(products, ig.candidate_records(capped, feed, records), _run_ts(run_ts)))
    return added.select(*ig.APPEND_COLUMNS)


def _added(products: DataFrame, appended: DataFrame) -> DataFrame:
    """New rows in the product table's schema, saved and with their ids checked."""
    added = snapshot(ig.as_product_rows(appended), "new-products")
    check_new_ids(products, added, "product_id")
    return added


class IngestRun(NamedTuple):
    """What one crawl run found: the saved shop registry, its listings and the new product rows."""

    shops: DataFrame
    listings: DataFrame
    added: DataFrame


def ingest_from(spark: SparkSession, root: str, products: DataFrame, run_ts=None, shops: DataFrame | None = None,
                per_shop: int | None = None, total: int | None = None) -> IngestRun:
    """One crawl run over the landed tables under ``root`` against the given
    product table and shop registry (the landed one by default).

    New seeded shops are registered first and saved. Every listing that the table
    lacks becomes a new row; ``per_shop`` sitemap links and ``total`` new rows may be
    set as caps, the latter counted after stored listings are set aside.
    """
    ts = _run_ts(run_ts)
    seeds = cr.clean_seeds(read_table(spark, root, "shop_sheet"))
    shops = read_table(spark, root, "shops") if shops is None else shops
    registry = _saved_registry(shops, seeds, cr.detect_platform(seeds, _resolved(spark, root)), ts)
    feed, sitemap, records, candidates = _candidates(spark, root, registry)
    listings = snapshot(ig.source_fallback(candidates, _checks(spark, root)), "listings")
    fresh = ig.new_listings(ig.ingest_caps(listings, sitemap, per_shop, None), products)
    fresh = ig.ingest_caps(fresh, sitemap, None, total)
    added = _added(products, ig.append_products(products, ig.candidate_records(fresh, feed, records), ts))
    return IngestRun(registry, listings, added)


def ingest_catalog(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """One crawl run over the landed tables: register new seeded shops, then
    extract, filter and append every new listing; returns the new product
    rows in the product table's schema."""
    return ingest_from(spark, root, read_table(spark, root, "products"), run_ts).added


def ingest_report(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Per shop name of the saved registry: whether it is new, and how many
    listings a whole crawl run finds, already has and adds."""
    stored, run = read_table(spark, root, "products"), ingest_from(spark, root, read_table(spark, root, "products"), run_ts)
    pair = ["shop_id", "external_product_id"]
    found = run.listings.where(F.col("external_product_id").isNotNull()).select(*pair).distinct()
    held = stored.select(*pair).distinct().withColumn("held", F.lit(1))
    new = run.added.select(*pair).withColumn("new", F.lit(1))
    per_shop = found.join(held, pair, "left").join(new, pair, "left").groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count("held").alias("stored"), F.count("new").alias("added"))
    known = read_table(spark, root, "shops").select("shop_name").distinct().withColumn("known", F.lit(True))
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("listings", "stored", "added")]
    return run.shops.select("shop_id", "shop_name").distinct().join(per_shop, "shop_id", "left").groupBy("shop_name").agg(*counts).join(
        known, "shop_name", "left").select("shop_name", F.col("known").isNull().alias("new_shop"), "listings", "stored", "added")


def _found(spark: SparkSession, root: str, crawl: str) -> DataFrame:
    """The records that a run over one crawl finds, repeated URLs included."""
    fields = ["brand", "description_raw", "current_price", "stock_status", "image_url_main"]
    candidates = _candidates(spark, root, crawl=crawl, keep=fields)[3]
    return snapshot(ig.fallback_records(candidates, _checks(spark, root)).drop("source", "kw_description"), "found-records")


def shop_price_moves(spark: SparkSession, root: str) -> DataFrame:
    """Per shop, how many listings that the later crawl found again changed price, and by how much."""
    return market.shop_price_moves(
        read_table(spark, root, "shops"), _found(spark, root, "crawl_responses"), _found(spark, root, "recrawl_responses"))


def recrawl_catalog(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """The catalog brought up to date by two crawls, one after the other, and what the later one
    did to each listing. Either run's catalog is a snapshot of its own."""
    products, ts = read_table(spark, root, "products"), _run_ts(run_ts)
    for crawl in ("crawl_responses", "recrawl_responses"):
        before, found = products, snapshot(ig.found_listings(_found(spark, root, crawl)), "found-listings")
        products = snapshot(ig.updated_catalog(before, found, ts), "updated-catalog")
        check_new_ids(before, products.join(before, ["shop_id", "external_product_id"], "left_anti"), "product_id")
    return ig.listing_states(before, products, found)
