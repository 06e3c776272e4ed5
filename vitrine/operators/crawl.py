"""The landed crawl: resolving attempts, crawl health, seeds, shops and the
product records extracted from feeds, sitemaps, listing pages and product
pages.

The crawler itself is not part of this package: it lands one row per HTTP
attempt (url, attempt, status, body, fetched_at). Everything below is a
Spark job over that table, so extraction scales with the crawl, and a URL's
outcome is decided by its attempts, never by arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import html as H
from vitrine.functions.columns import host_key, plain_number, scheme_authority, strip_ws, url_authority
from vitrine.functions.stats import global_row_number

# ---------------------------------------------------------------------------
# Attempts


def resolve_responses(responses: DataFrame, attempts: int = 3) -> DataFrame:
    """Per URL: the first attempt within the retry limit that returned HTTP
    200, its body, and how many distinct attempts were made."""
    ok = (F.col("status") == F.lit(200)) & (F.col("attempt") <= F.lit(int(attempts)))
    agg = responses.groupBy("url").agg(
        F.min(F.when(ok, F.col("attempt"))).alias("ok_attempt"),
        F.min_by(F.when(ok, F.struct("body")), F.when(ok, F.col("attempt"))).alias("b"),
        F.count_distinct("attempt").cast("int").alias("attempts_seen"),
    )
    return agg.select("url", "ok_attempt", F.col("b.body").alias("body"), "attempts_seen")


def crawl_health(responses: DataFrame) -> DataFrame:
    """Per crawled host (lower-cased, without ``www.``): URLs, attempts,
    throttled and failed attempts, timeouts, URLs given up and success rate.

    Landed copies of an attempt are collapsed first; the per-URL step is a
    partial aggregate, so a host with a large share of the crawl is combined
    before its rows are shuffled.
    """
    attempts = responses.groupBy("url", "attempt").agg(
        F.first("status", ignorenulls=False).alias("status"), F.max("fetched_at").alias("fetched_at")
    )
    s = F.col("status")
    per_url = attempts.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(((s == F.lit(200)) & F.col("attempt").between(1, 3)).cast("int")).alias("ok"),
        F.max((s == F.lit(200)).cast("int")).alias("any_ok"),
        F.count_if(s == F.lit(429)).alias("throttled"),
        F.count_if(s.between(500, 599)).alias("server_errors"),
        F.count_if(s.isNull()).alias("timeouts"),
        F.max("fetched_at").alias("last_fetch"),
    )
    per_host = per_url.groupBy(host_key("url").alias("host")).agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum("attempts").alias("attempts"),
        F.sum(F.coalesce("ok", F.lit(0))).cast("bigint").alias("ok_urls"),
        F.sum("throttled").alias("throttled"),
        F.sum("server_errors").alias("server_errors"),
        F.sum("timeouts").alias("timeouts"),
        F.count_if(F.coalesce(F.col("any_ok"), F.lit(0)) == F.lit(0)).alias("given_up"),
        F.max("last_fetch").alias("last_fetch"),
    )
    return per_host.select(
        "host", "urls", "attempts", "ok_urls", "throttled", "server_errors", "timeouts", "given_up",
        (F.col("ok_urls") / F.col("urls")).alias("success_rate"), "last_fetch",
    )


# ---------------------------------------------------------------------------
# Seeds and shops


def derived_shop_name(url) -> Column:
    """Shop name from a site URL: authority without any ``www.``, text before
    the first dot, first letter upper-cased and the rest lower-cased."""
    auth = F.replace(url_authority(url), F.lit("www."), F.lit(""))
    first = F.substring_index(auth, ".", 1)
    name = F.concat(F.upper(F.substring(first, 1, 1)), F.lower(F.substring(first, 2, 1 << 30)))
    return F.coalesce(name, F.lit(""))


def clean_seeds(sheet: DataFrame) -> DataFrame:
    """Seed rows with both URLs present; a missing or empty shop name is
    derived from the site URL."""
    name = F.col("shop_name")
    return sheet.where(F.col("site_url").isNotNull() & F.col("women_collection_url").isNotNull()).select(
        "site_url",
        "women_collection_url",
        F.when(name.isNotNull() & (name != F.lit("")), name).otherwise(derived_shop_name(F.col("site_url"))).alias(
            "shop_name"
        ),
    )


def home_url(site_url) -> Column:
    """The home page URL crawled for a site: trailing slashes replaced by one."""
    return F.concat(F.regexp_replace(site_url, "/+$", ""), F.lit("/"))


def detect_platform(seeds: DataFrame, resolved: DataFrame) -> DataFrame:
    """Platform of each distinct seeded site from its home page and URL."""
    sites = seeds.select("site_url").distinct().withColumn("home", home_url(F.col("site_url")))
    # Only home pages: the filter on the URL reaches the scan, below the shuffle.
    pages = resolved.where(F.col("url").endswith("/")).select(F.col("url").alias("home"), "body")
    joined = sites.join(pages, "home", "left")
    body = F.lower(F.col("body"))
    url = F.col("site_url")
    platform = (
        F.when(F.col("body").isNull() | (F.col("body") == F.lit("")), "other")
        .when(body.contains("shopify") | url.contains("/products/"), "shopify")
        .when(
            body.contains("woocommerce") | body.contains("wp-content") | body.contains("wc-ajax")
            | body.contains("type-product") | url.contains("/product/"),
            "woocommerce",
        )
        .otherwise("other")
    )
    return joined.select("site_url", platform.alias("platform"))


def upsert_shops(shops: DataFrame, seeds: DataFrame, platforms: DataFrame, run_ts) -> DataFrame:
    """The registry with one new row per seeded shop name it lacks (exact
    match); new shops take the smallest seeded site URL, its platform, the
    run time and fresh ids after the largest existing id."""
    fresh = seeds.groupBy("shop_name").agg(F.min("site_url").alias("shop_url")).join(
        shops.select("shop_name"), "shop_name", "left_anti"
    )
    fresh = fresh.join(platforms.withColumnRenamed("site_url", "shop_url"), "shop_url", "left")
    top = shops.agg(F.max("shop_id").alias("m")).first()["m"] or 0
    numbered = global_row_number(fresh, "shop_name", "n")
    new_rows = numbered.select(
        (F.lit(int(top)) + F.col("n")).cast("bigint").alias("shop_id"),
        "shop_name",
        "platform",
        "shop_url",
        F.lit(run_ts).cast("timestamp").alias("created_at"),
    )
    return shops.select("shop_id", "shop_name", "platform", "shop_url", "created_at").unionByName(new_rows)


def shop_hosts(shops: DataFrame) -> DataFrame:
    """One row per shop host: the smallest shop id registered on it, its name and platform."""
    return shops.groupBy(host_key("shop_url").alias("host")).agg(
        F.min("shop_id").alias("shop_id"), F.min_by("shop_name", "shop_id").alias("shop_name"),
        F.min_by("platform", "shop_id").alias("platform"),
    )


# ---------------------------------------------------------------------------
# Shopify feeds and sitemaps

FEED_PAGE_SIZE = 250


def feed_url(base: str, page: str) -> Column:
    """Address of a numbered feed page of the shop at ``base``."""
    return F.concat(F.col(base), F.lit(f"/products.json?limit={FEED_PAGE_SIZE}&page="), F.col(page).cast("string"))


def sitemap_url(base: str) -> Column:
    """Address of the product sitemap of the shop at ``base``."""
    return F.concat(F.col(base), F.lit("/sitemap_products_1.xml"))


def feed_body_items(body: str) -> Column:
    """The product items of a feed page; NULL if it is no such page."""
    v = F.try_parse_json(body)
    return F.when(
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)),
        F.try_variant_get(v, "$.products", "array<variant>"),
    )


def numbered_feed_pages(shops: DataFrame, max_pages: int = 100) -> DataFrame:
    """The feed pages that each Shopify shop may have, with their addresses."""
    base = shops.where(F.col("platform") == F.lit("shopify")).select(
        "shop_id", "shop_name", scheme_authority("shop_url").alias("base")
    )
    return base.select(
        "shop_id", "shop_name", F.explode(F.sequence(F.lit(1), F.lit(int(max_pages)))).alias("page"),
        "base",
    ).withColumn("url", feed_url("base", "page"))


def _feed_pages(shops: DataFrame, resolved: DataFrame, max_pages: int = 100) -> DataFrame:
    pages = numbered_feed_pages(shops, max_pages)
    feeds = resolved.where(F.col("url").contains("/products.json?")).select("url", "body")
    with_body = pages.join(feeds, "url", "left")
    parsed = with_body.select("shop_id", "shop_name", "page", "url", feed_body_items("body").alias("items"))
    return pages_before_gap(parsed, F.coalesce(F.size("items") > F.lit(0), F.lit(False)))


def pages_before_gap(pages: DataFrame, usable: Column) -> DataFrame:
    """The feed pages of each shop before its first one that is not ``usable``."""
    # One row per shop and page number (at most max_pages per shop).
    first_gap = F.min(F.when(~usable, F.col("page"))).over(Window.partitionBy("shop_id"))
    return pages.withColumn("gap", first_gap).where(
        usable & (F.col("gap").isNull() | (F.col("page") < F.col("gap")))
    ).drop("gap")


def feed_page_range(shops: DataFrame, resolved: DataFrame, max_pages: int = 100) -> DataFrame:
    """Usable feed pages of each Shopify shop: those before its first
    missing or empty page, with their item counts."""
    pages = _feed_pages(shops, resolved, max_pages)
    return pages.select("shop_id", F.col("page").cast("int"), "url", F.size("items").cast("int").alias("item_count"))


def _vtext(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return F.when(v.isNull() | (kind == F.lit("VOID")), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(v, "$", "string")
    )


def item_fields() -> list[Column]:
    """The record of the feed ``item`` at ``pos`` of the page at ``url``."""
    item = F.col("item")
    variant = F.variant_get(item, "$.variants[0]", "variant")
    price_v = F.variant_get(variant, "$.price", "variant")
    price_text = _vtext(price_v)
    price = F.when(variant.isNull() | price_text.isNull(), F.lit(0.0)).otherwise(plain_number(price_text))
    available = F.try_variant_get(variant, "$.available", "boolean")
    body_html = _vtext(F.variant_get(item, "$.body_html", "variant"))
    return [
        (F.col("pos") + F.lit(1)).cast("int").alias("position"),
        _vtext(F.variant_get(item, "$.id", "variant")).alias("external_product_id"),
        _vtext(F.variant_get(item, "$.title", "variant")).alias("product_name"),
        F.concat(scheme_authority("url"), F.lit("/products/"),
                 _vtext(F.variant_get(item, "$.handle", "variant"))).alias("product_url"),
        F.coalesce(H.fragment_text(body_html), F.lit("")).alias("description_raw"),
        price.alias("current_price"),
        F.when(available == F.lit(False), "out_of_stock").otherwise("in_stock").alias("stock_status"),
        _vtext(F.variant_get(item, "$.images[0].src", "variant")).alias("image_url_main"),
        body_html.alias("body_html"),
    ]


FEED_COLUMNS = [
    "shop_id", "page", "position", "external_product_id", "product_name", "product_url", "description_raw",
    "current_price", "stock_status", "image_url_main", "brand", "body_html",
]


def feed_items(shops: DataFrame, resolved: DataFrame, max_pages: int = 100) -> DataFrame:
    """One record per item of each usable feed page, keeping the raw
    ``body_html`` next to its text."""
    pages = _feed_pages(shops, resolved, max_pages)
    exploded = pages.select("shop_id", "shop_name", "page", "url", F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        "shop_id", F.col("page").cast("int").alias("page"), F.col("shop_name").alias("brand"), *item_fields()
    ).select(*FEED_COLUMNS)


def feed_products(shops: DataFrame, resolved: DataFrame, max_pages: int = 100) -> DataFrame:
    """One product record per item of each usable shop feed page."""
    return feed_items(shops, resolved, max_pages).drop("body_html")


def is_sitemap(url: Column) -> Column:
    """Whether a URL is that of a product sitemap."""
    return url.endswith("/sitemap_products_1.xml")


def sitemap_locations(body: str) -> Column:
    """The product links that a sitemap lists, in order."""
    locs = F.regexp_extract_all(F.col(body), F.lit(r"<loc>([^<]*)</loc>"), 1)
    return F.filter(locs, lambda x: x.rlike(r"^https?://") & x.contains("/products/"))


def links_of_sitemaps(shops: DataFrame, sitemaps: DataFrame) -> DataFrame:
    """Each Shopify shop's numbered links from (url, links) rows of sitemaps."""
    base = shops.where(F.col("platform") == F.lit("shopify")).select(
        "shop_id", scheme_authority("shop_url").alias("base")
    ).select("shop_id", sitemap_url("base").alias("url"))
    return base.join(sitemaps, "url").select("shop_id", F.posexplode("links").alias("pos", "link")).select(
        "shop_id", (F.col("pos") + F.lit(1)).cast("int").alias("position"), "link"
    )


def sitemap_links(shops: DataFrame, resolved: DataFrame) -> DataFrame:
    """Product links of each Shopify shop's product sitemap, in document
    order, repeats kept."""
    sitemaps = resolved.where(is_sitemap(F.col("url")) & F.col("body").isNotNull())
    return links_of_sitemaps(shops, sitemaps.select("url", sitemap_locations("body").alias("links")))


# Why a URL is wanted, the first reason that applies.
FRONTIER_KINDS = ["home", "feed", "sitemap", "collection", "product"]


def crawl_frontier(seeds: DataFrame, shops: DataFrame, resolved: DataFrame, feed_pages: DataFrame, links: DataFrame,
                   max_pages: int = 100, attempts: int = 3) -> DataFrame:
    """URLs that the crawler still has to fetch, each with the reason and the attempts made.

    Wanted are the seeded home and collection pages, the feed page after the last
    one that each Shopify shop filled (``feed_pages``), its sitemap, and every product
    page among ``links`` (a ``link`` column). A shop whose feed has items needs no
    sitemap, collection or product page. URLs that were answered or tried
    ``attempts`` times are left out.
    """
    last = feed_pages.groupBy("shop_id").agg(F.max("page").alias("last"))
    shopify = shops.where(F.col("platform") == F.lit("shopify")).join(last, "shop_id", "left").select(
        scheme_authority("shop_url").alias("base"), (F.coalesce("last", F.lit(0)) + F.lit(1)).alias("page"))
    feed = shopify.where(F.col("page") <= F.lit(int(max_pages))).select(feed_url("base", "page").alias("url"))

    def wanted(urls: DataFrame, kind: str) -> DataFrame:
        return urls.toDF("url").select("url", F.lit(FRONTIER_KINDS.index(kind)).alias("kind"))

    by_page = (
        wanted(shopify.select(sitemap_url("base")), "sitemap")
        .unionByName(wanted(seeds.select("women_collection_url"), "collection"))
        .unionByName(wanted(links.select("link"), "product"))
    )
    # One row per host of a shop with a feed.
    served = shops.join(last, "shop_id", "left_semi").select(host_key("shop_url").alias("host")).distinct()
    by_page = by_page.withColumn("host", host_key("url")).join(served, "host", "left_anti").drop("host")
    urls = (
        by_page.unionByName(wanted(seeds.select(home_url(F.col("site_url"))), "home")).unionByName(wanted(feed, "feed"))
        .where(F.col("url") != F.lit("")).groupBy("url").agg(F.min("kind").alias("kind"))
    )
    made = F.coalesce("attempts_seen", F.lit(0))
    return urls.join(resolved.select("url", "ok_attempt", "attempts_seen"), "url", "left").where(
        F.col("ok_attempt").isNull() & (made < F.lit(int(attempts)))
    ).select("url", F.get(F.array(*map(F.lit, FRONTIER_KINDS)), F.col("kind")).alias("kind"), made.cast("int").alias("attempts"))


# ---------------------------------------------------------------------------
# Listing and product pages


def is_page(url: Column) -> Column:
    """Whether a URL is that of a page, not of a feed or sitemap."""
    return ~url.contains(".json") & ~url.contains(".xml")


def names_product(url: Column) -> Column:
    """Whether a URL names a product."""
    return url.contains("/product/") | url.contains("/products/")


def _html_pages(resolved: DataFrame) -> DataFrame:
    return resolved.where(is_page(F.col("url")) & F.col("body").isNotNull())


def product_pages(resolved: DataFrame) -> DataFrame:
    """Resolved product pages: URLs naming a product, not a feed or sitemap."""
    return _html_pages(resolved).where(names_product(F.col("url"))).select("url", "body")


def collection_links(resolved: DataFrame, shops: DataFrame, pattern: str | None = None) -> DataFrame:
    """Distinct absolute product links in the anchors of each crawled HTML
    page: hrefs that contain the product pattern of the page's shop
    (``/products/`` on Shopify, else ``/product/``) or the given ``pattern``, cut
    at ``?`` and resolved against the page URL."""
    return product_links(_html_pages(resolved).select("url", H.anchor_hrefs("body").alias("hrefs")), shops, pattern)


def product_links(pages: DataFrame, shops: DataFrame, pattern: str | None = None) -> DataFrame:
    """``collection_links`` from the (url, hrefs) of pages."""
    links = pages.select(F.col("url").alias("page_url"), host_key("url").alias("host"), F.explode("hrefs").alias("href"))
    if pattern is not None:
        links = links.where(F.col("href").contains(pattern))
    else:
        # Few anchors lead to products; only these are joined with the shops.
        shopify_link, other_link = F.col("href").contains("/products/"), F.col("href").contains("/product/")
        on_shopify = F.coalesce(F.col("platform") == F.lit("shopify"), F.lit(False))
        links = links.where(shopify_link | other_link).join(shop_hosts(shops), "host", "left").where(
            F.when(on_shopify, shopify_link).otherwise(other_link))
    links = links.select("page_url", F.substring_index("href", "?", 1).alias("href"))
    return links.select("page_url", H.resolve_url("page_url", "href").alias("link")).distinct()


def page_text(resolved: DataFrame) -> DataFrame:
    """Visible body text of every resolved HTML page."""
    pages = resolved.where(F.col("body").isNotNull() & F.col("body").rlike(r"(?i)<html"))
    return pages.select("url", H.page_text("body").alias("text"))


def _jsonld_value(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _first_if_list(v: Column) -> Column:
    return F.when(F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False)),
                  F.variant_get(v, "$[0]", "variant")).otherwise(v)


def _is_product(v: Column) -> Column:
    t = F.variant_get(v, "$['@type']", "variant")
    text = F.when(F.schema_of_variant(t) == F.lit("STRING"), F.variant_get(t, "$", "string")).otherwise(F.to_json(t))
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)) & F.coalesce(
        text.contains("Product"), F.lit(False)
    )


def jsonld_block(body: Column) -> Column:
    """The first JSON-LD block of a page that parses and describes a
    ``Product`` (a top-level array contributes its first element)."""
    parsed = F.transform(H.jsonld_blocks(body), lambda b: _first_if_list(F.try_parse_json(b)))
    return F.try_element_at(F.filter(parsed, _is_product), F.lit(1))


def page_fields(resolved: DataFrame) -> DataFrame:
    """Everything extracted from each product page in one projection: the
    JSON-LD product fields when the page has a block, else the heading and
    meta-tag fallback, and the stock status. No joins: every field is a
    function of the page alone."""
    return read_fields(product_pages(resolved))


def read_fields(pages: DataFrame, hrefs: bool = False) -> DataFrame:
    """``pages`` (url, body and any others) with the product fields of each. With
    ``hrefs``, also the link targets of ``links_body``, decoded in the same call."""
    kept = [c for c in pages.columns if c not in ("url", "body", "links_body")]
    pages = pages.withColumn("block", jsonld_block(F.col("body")))
    # Headings, meta tags and text count only on pages without a block, so only there are they read.
    plain = F.col("body").isNotNull() & F.col("block").isNull()
    markup = F.col("links_body") if hrefs else F.when(plain, F.col("body"))
    pages = pages.withColumn("_markup", H.strip_invisible(markup)).withColumn("_plain", F.when(plain, F.col("_markup")))

    def one(c):
        return F.when(c.isNotNull(), F.array(c))

    # Every fragment that needs character references decoded, in one call.
    pages = H.with_decoded(pages, {
        "_h1": H.raw_text_nodes(H.first_element_markup("_plain", "h1", stripped=True)),
        "_text": F.when(F.col("_plain").isNotNull(), H.raw_text_nodes(H.body_markup("_plain", stripped=True))),
        "_og_title": one(H.meta_content_raw("_plain", "og:title", stripped=True)),
        "_og_image": one(H.meta_content_raw("_plain", "og:image", stripped=True)),
        "_price": one(H.meta_content_raw("_plain", "product:price:amount", stripped=True)),
        **({"hrefs": H.raw_hrefs("_markup", stripped=True)} if hrefs else {}),
    })
    b = F.col("block")
    has = b.isNotNull()
    offer = _first_if_list(_jsonld_value(b, "$.offers"))
    h1_text = F.array_join(H.clean_nodes(F.col("_h1")), "")
    meta_name = F.when(h1_text != F.lit(""), h1_text).otherwise(
        strip_ws(F.try_element_at(F.col("_og_title"), F.lit(1)))
    )
    page_text = F.array_join(H.clean_nodes(F.col("_text")), " ")
    availability = F.when(has, _vtext(F.variant_get(offer, "$.availability", "variant")))
    fields = pages.select(
        "url",
        "body",
        *kept,
        *(["hrefs"] if hrefs else []),
        has.alias("has_block"),
        F.when(has, _vtext(_jsonld_value(b, "$.name"))).otherwise(meta_name).alias("product_name"),
        F.when(has, F.coalesce(_vtext(_jsonld_value(b, "$.description")), F.lit(""))).otherwise(page_text).alias(
            "description"
        ),
        F.when(has, _vtext(_first_if_list(_jsonld_value(b, "$.image")))).otherwise(
            F.try_element_at(F.col("_og_image"), F.lit(1))
        ).alias("image_url_main"),
        F.when(has, plain_number(_vtext(F.variant_get(offer, "$.price", "variant")))).otherwise(
            plain_number(F.try_element_at(F.col("_price"), F.lit(1)))
        ).alias("current_price"),
        availability.alias("availability"),
    )
    return fields.withColumn("stock_status", stock_status_expr(F.col("availability"), F.col("body")))


def jsonld_products(resolved: DataFrame) -> DataFrame:
    """Fields of the first JSON-LD product block of each product page."""
    return page_fields(resolved).where(F.col("has_block")).select(
        "url", "product_name", "description", "image_url_main", "current_price", "availability"
    )


def meta_products(resolved: DataFrame) -> DataFrame:
    """Fallback fields of product pages without a JSON-LD product: title from
    the first ``<h1>`` (else ``og:title``), price, image and body text."""
    return page_fields(resolved).where(~F.col("has_block")).select(
        "url", "product_name", "current_price", "image_url_main", "description"
    )


_IN_STOCK = ["http://schema.org/InStock", "https://schema.org/InStock"]
_OUT_OF_STOCK = ["http://schema.org/OutOfStock", "https://schema.org/OutOfStock"]


def stock_status_expr(availability: Column, body: Column) -> Column:
    low = F.lower(body)
    return (
        F.when(availability.isin(_IN_STOCK), "in_stock")
        .when(availability.isin(_OUT_OF_STOCK), "out_of_stock")
        .when(low.contains("add to cart") | low.contains("in stock"), "in_stock")
        .when(low.contains("out of stock"), "out_of_stock")
        .otherwise("unknown")
    )


def page_stock_status(resolved: DataFrame) -> DataFrame:
    """Stock status of each product page from its schema.org offer, else
    from stock phrases in the raw page."""
    return page_fields(resolved).select("url", "stock_status")


# Characters of a page's description that the catalog keeps.
DESCRIPTION_CHARS = 1000


def page_product_records(resolved: DataFrame, shops: DataFrame) -> DataFrame:
    """Catalog-ready records of product pages with a title, attached to the
    shop registered on the page's host (the smallest id when several)."""
    return catalog_records(page_fields(resolved), shops)


def catalog_records(fields: DataFrame, shops: DataFrame) -> DataFrame:
    """``page_product_records`` from the fields read on product pages."""
    pages = fields.where(F.col("product_name").isNotNull() & (F.col("product_name") != F.lit("")))
    joined = pages.withColumn("host", host_key("url")).join(shop_hosts(shops), "host", "left")
    return joined.select(
        F.col("url").alias("product_url"),
        F.substring_index(F.regexp_replace("url", "/+$", ""), "/", -1).alias("external_product_id"),
        "shop_id",
        F.col("shop_name").alias("brand"),
        "product_name",
        F.substring("description", 1, DESCRIPTION_CHARS).alias("description_raw"),
        "current_price",
        F.lit(None).cast("double").alias("rating_avg"),
        F.lit(0).cast("bigint").alias("reviews_count"),
        "stock_status",
        "image_url_main",
        F.lit("Shoes").alias("category"),
        F.lit("Sneakers").alias("subcategory"),
        F.lit("AED").alias("currency"),
    )
