"""Dashboard aggregates, rankings and per-product comparisons.

Every report reads the reporting view (``catalog_view``), optionally narrowed
by the facets. Aggregates are partial + final hash aggregates, so a hot brand
or cluster is combined map-side before any shuffle. Per-cluster comparisons
join each row to its cluster's aggregate instead of using a window over the
cluster, which would put every row of a large cluster into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.functions.stats import exact_quantiles, global_row_number
from vitrine.operators.catalog import facet_predicate
from vitrine.sources.tables import snapshot

# ---------------------------------------------------------------------------
# Headline figures


def _kpi_frame(view: DataFrame, facets: dict | None, approx: bool) -> DataFrame:
    sums = {
        "products": F.count(F.lit(1)),
        "score": F.sum("ml_score"),
        "masterpiece": F.count_if(F.col("ml_score") >= F.lit(90.0)),
        "in_stock": F.coalesce(F.sum("in_stock"), F.lit(0)).cast("bigint"),
        "faceted": F.count_if(facet_predicate(**(facets or {}))),
    }
    if approx:
        row = view.agg(
            *[total.alias(name) for name, total in sums.items()],
            F.approx_count_distinct("brand", 0.01).alias("brands"), F.count_distinct("cluster_id").alias("clusters"),
            F.percentile_approx("current_price", 0.5, 10000).alias("median_price"))
    else:
        # Distinct values are counted over one row per brand and cluster, not over the catalog.
        groups = view.groupBy("brand", "cluster_id").agg(*[total.alias(name) for name, total in sums.items()])
        row = groups.agg(
            *[(F.sum(name) if name == "score" else F.coalesce(F.sum(name), F.lit(0))).alias(name) for name in sums],
            F.count_distinct("brand").alias("brands"), F.count_distinct("cluster_id").alias("clusters"))
        median = exact_quantiles(view, "current_price", [0.5])[0]
        row = row.withColumn("median_price", F.lit(median).cast("double"))
    row = row.withColumn("mean_score", F.try_divide("score", "products"))
    return row.select(
        "products",
        "mean_score",
        "brands",
        "clusters",
        "masterpiece",
        F.col("median_price").cast("double").alias("median_price"),
        "in_stock",
        F.try_divide(F.col("in_stock") * F.lit(100.0), F.col("products")).alias("in_stock_pct"),
        "faceted",
    )


def catalog_kpis(view: DataFrame, facets: dict | None = None) -> DataFrame:
    """One row of headline figures over the whole view, plus the faceted count.

    The median price is exact (missing prices count as 0).
    """
    return _kpi_frame(view, facets, approx=False)


def approx_catalog_kpis(view: DataFrame, facets: dict | None = None) -> DataFrame:
    """``catalog_kpis`` in one pass, with an approximate median price
    (rank error under 1e-4 of the rows) and brand count (1% relative
    standard error) for catalogs too large for exact distinct counting."""
    return _kpi_frame(view, facets, approx=True)


def approx_shop_price_quantiles(products: DataFrame) -> DataFrame:
    """Per shop: priced row count, approximate price quartiles and approximate
    distinct listings, in one partial + final aggregate."""
    price = C.nan_to_null("current_price")
    q = F.percentile_approx(price, [0.25, 0.5, 0.75], 10000)
    agg = products.groupBy("shop_id").agg(
        F.count(price).alias("priced"),
        q.alias("q"),
        F.approx_count_distinct("external_product_id", 0.01).alias("listings"),
    )
    return agg.select(
        "shop_id",
        "priced",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "listings",
    )


def facet_domains(view: DataFrame) -> DataFrame:
    """The choices the facet controls offer: sorted distinct brands, sorted
    clusters, and the exact minimum and maximum price."""
    brands = global_row_number(
        view.where(F.col("brand").isNotNull()).select(F.col("brand").alias("value")).distinct(), "value", "ordinal"
    ).select(
        F.lit("brand").alias("facet"), "value", F.lit(None).cast("double").alias("amount"),
        F.col("ordinal").cast("int").alias("ordinal"),
    )
    clusters = view.select(
        F.lit("cluster").alias("facet"), F.col("cluster_id").cast("string").alias("value"),
        F.col("cluster_id").cast("double").alias("amount"),
    ).distinct()
    bounds = view.agg(F.min("current_price").alias("lo"), F.max("current_price").alias("hi"))
    prices = bounds.select(
        F.inline(F.array(
            F.struct(F.lit("price").alias("facet"), F.lit("min").alias("value"), F.col("lo").alias("amount")),
            F.struct(F.lit("price").alias("facet"), F.lit("max").alias("value"), F.col("hi").alias("amount")),
        ))
    ).where(F.col("amount").isNotNull())
    # Cluster ids come from k-means (at most a handful), so their ordinals are
    # a window over one row per cluster; brands are numbered above without a
    # single-task sort.
    clusters = clusters.withColumn("ordinal", F.row_number().over(Window.orderBy("amount")).cast("int"))
    prices = prices.withColumn("ordinal", F.when(F.col("value") == "min", 1).otherwise(2).cast("int"))
    return brands.unionByName(clusters).unionByName(prices)


# ---------------------------------------------------------------------------
# Faceted distributions


def price_band_stats(rows: DataFrame) -> DataFrame:
    """Count and mean score per non-empty price band, with the band's order."""
    return (
        rows.where(F.col("price_band").isNotNull())
        .groupBy("price_band")
        .agg(F.count(F.lit(1)).alias("products"), F.avg("ml_score").alias("mean_score"))
        .select(
            "price_band",
            C.label_ordinal("price_band", C.PRICE_BANDS).alias("band_order"),
            "products",
            "mean_score",
        )
    )


def tier_counts(rows: DataFrame) -> DataFrame:
    """Count per score tier, all five tiers present, largest first."""
    spark = rows.sparkSession
    tiers = spark.createDataFrame(
        [(t, i) for i, t in enumerate(C.SCORE_TIERS, start=1)], "score_tier string, tier_order int"
    )
    counts = rows.where(F.col("score_tier").isNotNull()).groupBy("score_tier").agg(
        F.count(F.lit(1)).alias("products")
    )
    # The five-row tier table has a proven size bound.
    joined = F.broadcast(tiers).join(counts, "score_tier", "left").select(
        "score_tier", "tier_order", F.coalesce("products", F.lit(0).cast("bigint")).alias("products")
    )
    w = Window.orderBy(F.col("products").desc(), F.col("tier_order"))
    return joined.select("score_tier", "products", F.row_number().over(w).cast("int").alias("position"))


def score_histogram(rows: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of scores in ``bins`` equal bins over [0, 100]; every bin present,
    the last bin closed on the right."""
    spark = rows.sparkSession
    score = F.col("ml_score")
    b = F.least(F.floor(score * F.lit(float(bins)) / F.lit(100.0)).cast("int") + F.lit(1), F.lit(bins))
    counts = (
        rows.where((score >= F.lit(0.0)) & (score <= F.lit(100.0)))
        .groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("products"))
    )
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        F.broadcast(edges).join(counts, "bin", "left")
        .select(
            "bin",
            ((F.col("bin") - F.lit(1)) * F.lit(100.0) / F.lit(float(bins))).alias("lower"),
            (F.col("bin") * F.lit(100.0) / F.lit(float(bins))).alias("upper"),
            F.coalesce("products", F.lit(0).cast("bigint")).alias("products"),
        )
    )


def cluster_sizes(rows: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per cluster."""
    counts = rows.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("products"))
    # One row per cluster: the unpartitioned total runs over the aggregate only.
    total = F.sum("products").over(Window.partitionBy(F.lit(1)))
    return counts.select("cluster_id", "products", (F.col("products") * F.lit(100.0) / total).alias("pct"))


def cluster_stats(rows: DataFrame) -> DataFrame:
    """Mean score and mean price (one decimal, half to even) and rows per cluster."""
    return rows.groupBy("cluster_id").agg(
        F.bround(F.avg("ml_score"), 1).alias("mean_score"),
        F.bround(F.avg("current_price"), 1).alias("mean_price"),
        F.count(F.lit(1)).alias("products"),
    )


def _radar(prefix: str = "") -> list:
    return [
        F.avg("ml_score").alias(f"{prefix}quality"),
        F.least(F.avg("current_price") / F.lit(5.0), F.lit(100.0)).alias(f"{prefix}price_axis"),
        (F.avg("rating_avg") * F.lit(20.0)).alias(f"{prefix}rating_axis"),
    ]


def cluster_radar(rows: DataFrame) -> DataFrame:
    """Radar axes per cluster: mean score, mean price / 5 capped at 100, and
    mean rating on a 100 scale."""
    return rows.groupBy("cluster_id").agg(*_radar())


def brand_stats(view: DataFrame) -> DataFrame:
    """Per brand over the whole catalog: rows, mean score and price (two
    decimals, half to even), total reviews, and the brand's position by
    rounded mean score (ties by brand)."""
    stats = view.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.bround(F.avg("ml_score"), 2).alias("mean_score"),
        F.bround(F.avg("current_price"), 2).alias("mean_price"),
        F.sum("reviews_count").alias("total_reviews"),
    )
    # Positions over one row per brand, numbered without a single-task sort.
    ranked = global_row_number(stats, [F.col("mean_score").desc(), F.col("brand")], "position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def top_brands(stats: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` best brands of ``brand_stats``."""
    return stats.where(F.col("position") <= F.lit(n)).select("position", "brand", "mean_score", "products")


def best_brand(view: DataFrame) -> DataFrame:
    """The brand with the highest mean score at one decimal (ties: first brand
    in code-point order); no row when there is no brand."""
    means = view.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.bround(F.avg("ml_score"), 1).alias("mean_score")
    )
    return means.orderBy(F.col("mean_score").desc(), F.col("brand")).limit(1)


def market_summary(view: DataFrame) -> DataFrame:
    """One line digest of the catalog for a written market report."""
    # Two single rows. Python rounds the exact value of a double, ties to even.
    kpis, best = catalog_kpis(view).first(), best_brand(view).first()

    def rounded(value: float | None, digits: int) -> str:
        return "null" if value is None else f"{value:.{digits}f}"

    text = (
        f"Catalog: {kpis['products']} products, {kpis['brands']} brands. "
        f"Avg AI Score: {rounded(kpis['mean_score'], 1)}/100. Median Price: ${rounded(kpis['median_price'], 0)}. "
        f"Top Brand by Score: {best['brand'] if best else 'null'}. "
        f"Masterpiece tier (90+): {kpis['masterpiece']} products. In Stock: {kpis['in_stock']}/{kpis['products']} SKUs."
    )
    return view.sparkSession.createDataFrame([(text,)], "summary string")


def analyze_cluster(products: DataFrame, cluster_id: int) -> DataFrame:
    """Mean stored score and row count of one cluster of the stored table;
    an unknown id gives (NULL, 0)."""
    return products.where(F.col("cluster_id") == F.lit(int(cluster_id))).agg(
        F.avg("ml_score").alias("mean_score"), F.count(F.lit(1)).alias("products")
    )


# ---------------------------------------------------------------------------
# Top-k


# Page sizes the top-picks grid offers.
TOP_PICK_SIZES = (6, 9, 12, 24)

def facet_selections(view: DataFrame) -> DataFrame:
    """The dashboard's figures for every choice of one brand or all, one cluster or
    all, and any stock or in-stock only, so that changing a facet needs no new scan.

    NULL stands for all brands or all clusters; products without a brand count under
    all brands only. The rows are summed per brand, cluster and stock first, and the
    wider selections add up these sums.
    """
    rows = view.where(facet_predicate())
    sums = {"products": F.lit(1), "score": F.col("ml_score"), "price": F.col("current_price"), "rating": F.col("rating_avg"),
            "reviews": F.col("reviews_count"), "masterpieces": (F.col("ml_score") >= F.lit(90.0)).cast("int")}
    single = rows.groupBy("brand", "cluster_id", "in_stock").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    # A product in stock counts under both stock choices.
    choices = F.when(F.col("in_stock") == F.lit(1), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    single = single.withColumn("in_stock_only", F.explode(choices))
    stock, brand, cluster = (F.col(c) for c in ("in_stock_only", "brand", "cluster_id"))
    wider = single.groupingSets(
        [[stock, brand, cluster], [stock, brand], [stock, cluster], [stock]], stock, brand, cluster,
    ).agg(F.grouping("brand").alias("all_brands"), *[F.sum(name).alias(name) for name in sums])
    return wider.where((F.col("all_brands") == F.lit(1)) | brand.isNotNull()).select(
        "brand", "cluster_id", "in_stock_only", "products",
        *[(F.col(name) / F.col("products")).alias(f"mean_{name}") for name in ("score", "price", "rating")],
        "reviews", "masterpieces",
    )


# Sort column and direction of each top-picks ordering.
_SORTS = {
    "score": ("ml_score", False),
    "price_up": ("current_price", True),
    "price_down": ("current_price", False),
    "rating": ("rating_avg", False),
    "reviews": ("reviews_count", False),
}


def top_picks(rows: DataFrame, by: str = "score", n: int = 9) -> DataFrame:
    """The first ``n`` rows by a chosen sort (ties by product id), ranked."""
    if by not in _SORTS:
        raise ValueError(f"unknown sort {by!r}; one of {sorted(_SORTS)}")
    if int(n) not in TOP_PICK_SIZES:
        raise ValueError(f"n must be one of {TOP_PICK_SIZES}")
    column, ascending = _SORTS[by]
    key = F.col(column).asc() if ascending else F.col(column).desc()
    top = rows.orderBy(key, F.col("product_id")).limit(int(n))
    w = Window.orderBy(key, F.col("product_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id", "product_name", "brand", "ml_score", "current_price", "rating_avg",
        "reviews_count", "in_stock",
    )


def top_products(products: DataFrame, limit: int = 5) -> DataFrame:
    """Name, brand and stored score of the best enriched products."""
    order = [F.col("ml_score").desc_nulls_last(), F.col("product_id")]
    top = products.where(F.col("is_enriched") == F.lit(True)).orderBy(*order).limit(int(limit))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "product_name", "brand", "ml_score",
    )


# ---------------------------------------------------------------------------
# Per-product comparisons within a cluster

# Width of the coarse score buckets used to spread a cluster's ranking work.
_RANK_BUCKETS_PER_POINT = 1000
# A (cluster, score) pair with more than one row in so many is joined by broadcast;
# there can be no more such pairs than this number.
_HOT_SHARE = 1000


def cluster_rank(view: DataFrame) -> DataFrame:
    """Each product's descending score rank inside its cluster, ties sharing
    the mean of their positions, with the cluster size and top percentage.

    The rank of a score is (rows of the cluster with a higher score) + (rows
    with the same score + 1) / 2. Those counts come from the distinct
    (cluster, score) pairs: a running sum over coarse score buckets per
    cluster plus a running sum inside each bucket, so no task holds a whole
    cluster, and hot scores (such as every unscored row at 0) are counted
    map-side. The ranks are then joined back to the rows: those of the few pairs
    that hold a large share of the rows by broadcast, the others by their keys.
    """
    pairs = view.groupBy("cluster_id", "ml_score").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.withColumn(
        "bucket", F.floor(F.col("ml_score") * F.lit(float(_RANK_BUCKETS_PER_POINT))).cast("long")
    )
    buckets = pairs.groupBy("cluster_id", "bucket").agg(F.sum("n").alias("bn"))
    w_b = Window.partitionBy("cluster_id").orderBy(F.col("bucket").desc())
    buckets = buckets.select(
        "cluster_id", "bucket",
        F.coalesce(F.sum("bn").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"),
        F.sum("bn").over(Window.partitionBy("cluster_id")).alias("cluster_size"),
    )
    w_s = Window.partitionBy("cluster_id", "bucket").orderBy(F.col("ml_score").desc())
    pairs = pairs.select(
        "cluster_id", "ml_score", "bucket", "n",
        F.coalesce(F.sum("n").over(w_s.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("inner"),
    )
    ranks = snapshot(pairs.join(buckets, ["cluster_id", "bucket"]).select(
        "cluster_id", "ml_score", "cluster_size", "n",
        (F.col("above") + F.col("inner") + (F.col("n") + F.lit(1)) / F.lit(2.0)).alias("rank"),
    ), "score-ranks")
    keys, rows = ["cluster_id", "ml_score"], view.select("product_id", "cluster_id", "ml_score")
    total = ranks.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") * F.lit(_HOT_SHARE) > F.lit(total)
    hot = F.broadcast(ranks.where(is_hot))
    out = rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(ranks.where(~is_hot), keys))
    return out.select(
        "product_id", "cluster_id", "rank", F.col("cluster_size").cast("bigint").alias("cluster_size"),
        (F.col("rank") / F.col("cluster_size") * F.lit(100.0)).alias("top_pct"),
    )


def price_index(view: DataFrame) -> DataFrame:
    """Each product's price as a percentage of its cluster's mean price (a
    zero mean is replaced by 1)."""
    # Saved first: the planner then broadcasts the means if they are small, so that
    # the catalog is not shuffled on a few clusters, and joins by sorting otherwise.
    means = snapshot(view.groupBy("cluster_id").agg(F.avg("current_price").alias("cluster_mean_price")), "cluster-means")
    m = F.when(F.col("cluster_mean_price") == F.lit(0.0), F.lit(1.0)).otherwise(F.col("cluster_mean_price"))
    return view.select("product_id", "cluster_id", "current_price").join(means, "cluster_id").select(
        "product_id", "cluster_id", "cluster_mean_price",
        (F.col("current_price") / m * F.lit(100.0)).alias("price_index"),
    )


def cluster_benchmark(view: DataFrame) -> DataFrame:
    """Each product's three radar axes beside its cluster's."""
    axes = snapshot(view.groupBy("cluster_id").agg(*_radar("cluster_")), "cluster-axes")
    own = view.select(
        "product_id", "cluster_id",
        F.col("ml_score").alias("quality"),
        F.least(F.col("current_price") / F.lit(5.0), F.lit(100.0)).alias("price_axis"),
        (F.col("rating_avg") * F.lit(20.0)).alias("rating_axis"),
    )
    return own.join(axes, "cluster_id").select(
        "product_id", "cluster_id", "quality", "price_axis", "rating_axis",
        "cluster_quality", "cluster_price_axis", "cluster_rating_axis",
    )


# ---------------------------------------------------------------------------
# Single products and point sets


def product_detail(view: DataFrame, products: DataFrame, product_id: int) -> DataFrame:
    """One product's profile; no row when the id is absent."""
    pid = F.lit(int(product_id)).cast("bigint")
    v = view.where(F.col("product_id") == pid).select("product_id", "ml_score", "rating_avg", "current_price")
    p = products.where(F.col("product_id") == pid).select(
        "product_id", "product_name", "brand", "predicted_success", "material", "sole_type",
        "closure", "gender", "image_url_main",
    )
    return product_profile(v.join(p, "product_id"))


def product_profile(rows: DataFrame) -> DataFrame:
    """The profile columns of rows that have both view and stored columns."""
    return rows.select(
        "product_id", "product_name", "brand", "ml_score",
        F.when(F.col("ml_score") >= F.lit(70.0), "High").otherwise("Mid").alias("tier"),
        "predicted_success", "rating_avg", "current_price", "material", "sole_type", "closure",
        "gender", "image_url_main",
    )


def scatter_points(rows: DataFrame, view: str = "price") -> DataFrame:
    """Point sets for the dashboard scatter views: ``price`` (price vs score),
    ``rating`` (rating vs score) or ``pca`` (the style map)."""
    def d(c):
        return F.col(c).cast("double")

    null = F.lit(None).cast("double")
    if view == "price":
        cols = (d("current_price"), d("ml_score"), d("cluster_id"), d("reviews_count"))
    elif view == "rating":
        cols = (d("rating_avg"), d("ml_score"), d("current_price"), null)
    elif view == "pca":
        rows = rows.where(F.col("pca_x").isNotNull() & F.col("pca_y").isNotNull())
        cols = (d("pca_x"), d("pca_y"), d("cluster_id"), null)
    else:
        raise ValueError(f"unknown view {view!r}")
    x, y, colour, size = cols
    return rows.select(
        "product_id", F.col("product_name").alias("label"), x.alias("x"), y.alias("y"),
        colour.alias("colour"), size.alias("size"),
    )


# ---------------------------------------------------------------------------
# Table health


def enrichment_backlog(products: DataFrame) -> DataFrame:
    """Per shop: pending, enriched and unflagged rows, the oldest pending
    insert time, and enriched rows that carry a stored score."""
    flag = F.col("is_enriched")
    return products.groupBy("shop_id").agg(
        F.count_if(flag == F.lit(False)).alias("pending"),
        F.count_if(flag == F.lit(True)).alias("enriched"),
        F.count_if(flag.isNull()).alias("unflagged"),
        F.min(F.when(flag == F.lit(False), F.col("scraped_at"))).alias("oldest_pending"),
        F.count_if((flag == F.lit(True)) & F.col("ml_score").isNotNull()).alias("scored"),
    )


def latest_product_versions(products: DataFrame) -> DataFrame:
    """Collapse re-inserted listings to their latest version (by scrape time,
    then product id), with version counts, first sighting and whether the
    price ever changed (NULL and NaN each count as a value)."""
    latest = F.max_by(
        F.struct("product_id", "scraped_at", "current_price"),
        F.struct("scraped_at", "product_id"),
    )
    agg = products.groupBy("shop_id", "external_product_id").agg(
        latest.alias("cur"),
        F.count(F.lit(1)).alias("versions"),
        F.min("scraped_at").alias("first_seen"),
        F.count_distinct("current_price").alias("_prices"),
        F.max(F.col("current_price").isNull().cast("int")).alias("_has_null"),
    )
    return agg.select(
        "shop_id", "external_product_id",
        F.col("cur.product_id").alias("product_id"),
        F.col("cur.scraped_at").alias("scraped_at"),
        F.col("cur.current_price").alias("current_price"),
        "versions", "first_seen",
        ((F.col("_prices") + F.col("_has_null")) > F.lit(1)).alias("price_changed"),
    )


def persona_fields(products: DataFrame) -> DataFrame:
    """Each stored buyer persona read as JSON: audience, lifestyle, traits and
    occasion with defaults, and a status of ok, malformed or missing."""
    raw = F.col("persona_json")
    # The parsed value and each field are their own columns, so every row is
    # parsed once rather than once per use inside the conditional branches.
    parsed = products.select("product_id", "persona_json", F.try_parse_json(raw).alias("_v"))
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    status = F.when(raw.isNull() | (raw == F.lit("")), "missing").when(is_obj, "ok").otherwise("malformed")
    keys = {"audience": ("nom_persona", "Target User"), "lifestyle": ("style_vie", "N/A"),
            "traits": ("traits_personnalite", "N/A"), "occasion": ("occasion_port", "any occasion")}
    # The last field of each name as it is written: the variant sorts keys and shortens numbers.
    written = F.map_entries(F.from_json(raw, "map<string,string>"))
    staged = parsed.select(
        "product_id", status.alias("status"), F.when(is_obj, written).alias("_written"),
        *[F.variant_get("_v", f"$['{key}']", "variant").alias(f"_{name}") for name, (key, _) in keys.items()],
    )

    def field(name: str, key: str, default: str):
        f = F.col(f"_{name}")
        last = F.try_element_at(F.filter("_written", lambda e: e["key"] == F.lit(key)), F.lit(-1))["value"]
        text = F.when(F.schema_of_variant(f) == F.lit("STRING"), F.variant_get(f, "$", "string")).otherwise(
            F.coalesce(F.get_json_object(last, "$"), F.to_json(f))
        )
        return F.when(F.col("status") == "ok", F.when(f.isNull(), F.lit(default)).otherwise(text))

    return staged.select("product_id", "status", *[field(name, *of).alias(name) for name, of in keys.items()])
