"""Comparisons across shops, crawls and months: offers of the same shoe, attributes that
gain or lose ground, and listings like another."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import strip_ws
from vitrine.operators.rules import ATTRIBUTE_COLUMNS, attribute_baskets, attribute_items
from vitrine.sources.tables import snapshot

LISTING = ["shop_id", "external_product_id"]


def current_versions(products: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every listing once: ``columns`` of its latest version (by scrape time, then product
    id), and when it was first seen."""
    latest = F.max_by(F.struct(*columns), F.struct("scraped_at", "product_id")).alias("current")
    rows = products.groupBy(*LISTING).agg(latest, F.min("scraped_at").alias("first_seen"))
    return rows.select(*LISTING, "first_seen", *(F.col(f"current.{c}").alias(c) for c in columns))


def known_price(c: str = "current_price") -> Column:
    """The price, NULL where it is NaN or 0, which stand for an unknown one."""
    return F.when(~F.isnan(c) & (F.col(c) != 0), F.col(c))


def attribute_trends(products: DataFrame) -> DataFrame:
    """Per month, attribute and item: how many newly found listings have it, their share of
    the month's listings with any item of that attribute, and its change since the month before.

    A listing counts in the month it was first seen, with its current attributes. The change is
    NULL when no listing of the month before has the attribute.
    """
    listings = current_versions(products, ["is_enriched", *ATTRIBUTE_COLUMNS]).where("is_enriched")
    items = F.array(*(F.struct(F.lit(c).alias("attribute"), attribute_items([c]).alias("items")) for c in ATTRIBUTE_COLUMNS))
    found = listings.select(F.trunc("first_seen", "month").alias("month"), F.inline(items)).where(F.size("items") > 0)
    group = ["month", "attribute"]
    # One row per month, attribute and item: small next to the listings.
    totals = snapshot(found.groupBy(*group).agg(F.count(F.lit(1)).alias("all")), "attribute-months")
    counts = snapshot(found.select(*group, F.explode("items").alias("item")).groupBy(*group, "item").agg(F.count(F.lit(1)).alias("listings")), "item-months")
    later = F.add_months("month", 1).alias("month")
    all_before = totals.select(later, "attribute", F.col("all").alias("all_before"))
    before = counts.select(later, "attribute", "item", F.col("listings").alias("before"))
    share = F.col("listings") / F.col("all")
    return counts.join(totals, group).join(all_before, group, "left").join(before, [*group, "item"], "left").select(
        *group, "item", "listings", share.alias("share"),
        (share - F.coalesce("before", F.lit(0)) / F.col("all_before")).alias("share_change"))


def cross_shop_offers(products: DataFrame) -> DataFrame:
    """Shoes that several shops offer: shops, offers, price range, exact median and the cheapest shop.

    Names are one shoe if they are equal in lower case with single blanks. Listings without a
    known price or a name are left out.
    """
    listings = current_versions(products, ["product_name", "current_price"])
    shoe = F.regexp_replace(strip_ws(F.lower("product_name")), r"(?U)[\s\x{1C}-\x{1F}]+", " ")
    offers = listings.select(shoe.alias("shoe"), "shop_id", known_price().alias("price")).where("price IS NOT NULL AND shoe <> ''")
    # Few prices of a shoe differ, so their counts are all that the median keeps.
    return offers.groupBy("shoe").agg(
        F.count_distinct("shop_id").alias("shops"), F.count(F.lit(1)).alias("offers"), F.min("price").alias("min_price"),
        F.median("price").alias("median_price"), F.max("price").alias("max_price"),
        F.min_by("shop_id", F.struct("price", "shop_id")).alias("cheapest_shop_id"),
    ).where("shops > 1")


def _run_prices(listings: DataFrame, name: str) -> DataFrame:
    """Every listing that a crawl run found, with its lowest known price."""
    return listings.where("external_product_id IS NOT NULL").groupBy(*LISTING).agg(F.min(known_price()).alias(name))


def shop_price_moves(shops: DataFrame, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per shop: listings that both crawl runs found, those with a known price in both, and how
    many of these became dearer or cheaper, by how much on average and in percent."""
    both = _run_prices(earlier, "old").join(_run_prices(later, "new"), LISTING)
    move = F.col("new") - F.col("old")

    def mean(sign: int, value: Column) -> Column:
        return F.avg(F.when(sign * move > 0, sign * value))

    moves = both.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("found_again"), F.count(move).alias("compared"), F.count_if(move > 0).alias("raised"), F.count_if(move < 0).alias("lowered"),
        mean(1, move).alias("mean_rise"), mean(-1, move).alias("mean_drop"),
        mean(1, move / F.col("old") * 100).alias("mean_rise_pct"), mean(-1, move / F.col("old") * 100).alias("mean_drop_pct"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("found_again", "compared", "raised", "lowered")]
    return shops.select("shop_id").join(moves, "shop_id", "left").select(
        "shop_id", *counts, "mean_rise", "mean_drop", "mean_rise_pct", "mean_drop_pct")


NEAREST_SCHEMA = "basket_id long, price double, similarity double, similar_id long, apart double"


def similar_products(products: DataFrame, k: int = 5) -> DataFrame:
    """For every enriched listing, the ``k`` others whose attribute items overlap most.

    Similarity is the share of common items in all items of the two. Ties go to the nearest
    price, pairs without two known prices last, then to the smallest product id.

    Products with the same items and price have the same neighbours, so baskets are compared, not
    products, and a basket is compared by price only with those that can hold one of its ``k``.
    """
    current = current_versions(products, ["product_id", "is_enriched", *ATTRIBUTE_COLUMNS, "current_price"])
    prices = current.select("product_id", known_price().alias("price"))
    rows = attribute_baskets(current).join(prices, "product_id")
    rows = snapshot(rows.select("product_id", "price", F.xxhash64("basket").alias("basket_id"), "basket"), "baskets")
    baskets = snapshot(rows.groupBy("basket_id").agg(F.first("basket").alias("basket"), F.count(F.lit(1)).alias("n")), "distinct-baskets")

    # Baskets that share an item, nearest first; only those are kept before which fewer than k others come.
    items = baskets.select("basket_id", F.size("basket").alias("size"), "n", F.explode("basket").alias("item"))
    other = items.select("item", F.col("basket_id").alias("other_id"), F.col("size").alias("other_size"), F.col("n").alias("other_n"))
    common = items.join(other, "item").groupBy("basket_id", "other_id", "size", "other_size", "other_n").agg(F.count(F.lit(1)).alias("common"))
    similarity = F.col("common") / (F.col("size") + F.col("other_size") - F.col("common"))
    common = common.withColumn("similarity", similarity)
    closer = Window.partitionBy("basket_id").orderBy(F.desc("similarity")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_level = Window.partitionBy("basket_id", "similarity")
    # The product itself is among those of its own basket.
    before = F.sum("other_n").over(closer) - F.sum("other_n").over(at_level)
    needed = common.withColumn("before", before).where(F.col("before") <= k).select("basket_id", "other_id", "similarity")

    # The smallest ids at each price are all that can be chosen there.
    by_id = Window.partitionBy("basket_id", "price").orderBy("product_id")
    points = snapshot(rows.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1).select("basket_id", "price", "product_id"), "price-points")
    asked = snapshot(needed.join(rows.select("basket_id", "price").distinct(), "basket_id"), "asked-prices")

    def nearest(key: tuple, asked: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values(["price", "product_id"])
        known = points[points["price"].notna()]
        at, ids, unknown = known["price"].to_numpy(), known["product_id"].to_numpy(), np.sort(points["product_id"][points["price"].isna()].to_numpy())
        smallest, out = np.sort(points["product_id"].to_numpy())[:k + 1], []
        for basket, price, similarity in zip(asked["basket_id"], asked["price"], asked["similarity"]):
            if np.isnan(price):
                found = [(np.inf, x) for x in smallest]
            else:
                # Whole prices on both sides, so that ties are settled by id.
                low = at[max(0, np.searchsorted(at, price) - k - 1)] if len(at) else 0.0
                high = at[min(len(at), np.searchsorted(at, price, "right") + k + 1) - 1] if len(at) else 0.0
                part = slice(np.searchsorted(at, low), np.searchsorted(at, high, "right"))
                found = sorted([*zip(np.abs(at[part] - price), ids[part]), *((np.inf, x) for x in unknown[:k + 1])])[:k + 1]
            out += [(basket, price, similarity, x, apart) for apart, x in found]
        return pd.DataFrame(out, columns=["basket_id", "price", "similarity", "similar_id", "apart"])

    found = asked.groupBy("other_id").cogroup(points.groupBy("basket_id")).applyInPandas(nearest, NEAREST_SCHEMA)
    order = [F.desc("similarity"), F.col("apart"), F.col("similar_id")]
    # NaN stands for an unknown price here, and is equal to itself.
    group = Window.partitionBy("basket_id", "price").orderBy(*order)
    best = snapshot(found.withColumn("place", F.row_number().over(group)).where(F.col("place") <= k + 1).drop("place"), "neighbours")
    pairs = rows.select("product_id", "basket_id", F.coalesce("price", F.lit(float("nan"))).alias("price")).join(
        best.withColumn("price", F.coalesce("price", F.lit(float("nan")))), ["basket_id", "price"]).where("product_id <> similar_id")
    position = F.row_number().over(Window.partitionBy("product_id").orderBy(*order))
    return pairs.withColumn("position", position).where(F.col("position") <= k).select("product_id", "position", "similar_id", "similarity")
