"""A stored catalog laid out for browsing, and an index of its texts.

A dashboard asks for few rows at a time, yet a plain product table is read whole
for each question. ``write_shelves`` stores the reporting view in folders by brand
and price, sorted by cluster and score inside them, so that facets skip folders
and row groups; Bloom filters do the same for single products. ``write_text_index``
stores which products hold which three-letter sequences, so that a search for a
rare text looks up its rows. Answers equal those over the whole table.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.operators import catalog as cat
from vitrine.operators import reports

# Brands share this many folders by hash; prices have four for every doubling.
BRAND_SHELVES = 16
PRICE_SHELVES_PER_DOUBLING = 4
SHELF_ORDER = ["brand_shelf", "price_shelf", "cluster_id", "ml_score", "product_id"]
# Profile fields of a product beside those of the reporting view.
PROFILE_COLUMNS = ["material", "sole_type", "closure", "gender", "image_url_main"]

# A search that may match more rows than this reads the catalog instead of looking rows up.
MAX_LOOKUPS = 1000


def _brand_shelf(brand: Column) -> Column:
    return F.pmod(F.xxhash64(brand), F.lit(BRAND_SHELVES)).cast("int")


def _price_shelf(price: Column) -> Column:
    """A number that never falls as the price rises; negative prices count as 0."""
    bounded = F.least(F.greatest(price, F.lit(0.0)), F.lit(1e12))
    return F.floor(F.log2(bounded + F.lit(1.0)) * F.lit(PRICE_SHELVES_PER_DOUBLING)).cast("int")


def write_shelves(products: DataFrame, path: str) -> None:
    """Store the reporting view of ``products``, with profile fields, at the new ``path``.

    Rows are spread by ranges of the whole order, so a brand with a large share of
    the catalog fills many tasks and files.
    """
    shelved = cat.catalog_view(products, keep=PROFILE_COLUMNS).withColumns({
        "brand_shelf": _brand_shelf(F.col("brand")), "price_shelf": _price_shelf(F.col("current_price"))})
    (
        shelved.repartitionByRange(*SHELF_ORDER).sortWithinPartitions(*SHELF_ORDER)
        .write.mode("errorifexists").partitionBy("brand_shelf", "price_shelf")
        .option("parquet.bloom.filter.enabled#product_id", "true").parquet(path)
    )


def read_shelves(spark: SparkSession, path: str) -> DataFrame:
    """The catalog stored by ``write_shelves``."""
    view = [f"{f.name} {f.dataType.simpleString()}" for f in schemas.CATALOG_VIEW.fields]
    profile = [f"{c} {schemas.PRODUCTS[c].dataType.simpleString()}" for c in PROFILE_COLUMNS]
    return spark.read.schema(", ".join([*view, *profile, "brand_shelf int", "price_shelf int"])).parquet(path)


def on_shelves(shelves: DataFrame, brands: Sequence[str] = (), price_min: float | None = None,
               price_max: float | None = None) -> DataFrame:
    """The folders that may hold products of the given brands and prices."""
    if brands:
        shelves = shelves.where(F.col("brand_shelf").isin([_brand_shelf(F.lit(b)) for b in brands]))
    if price_min is not None:
        shelves = shelves.where(F.col("price_shelf") >= _price_shelf(F.lit(float(price_min))))
    if price_max is not None:
        shelves = shelves.where(F.col("price_shelf") <= _price_shelf(F.lit(float(price_max))))
    return shelves


def facet_filter(shelves: DataFrame, **facets) -> DataFrame:
    """``catalog.facet_filter`` over a stored catalog, reading only the folders that the facets name."""
    near = on_shelves(shelves, **{k: v for k, v in facets.items() if k in ("brands", "price_min", "price_max")})
    return cat.facet_filter(near, **facets).select(*schemas.CATALOG_VIEW.names)


def product_detail(shelves: DataFrame, product_id: int) -> DataFrame:
    """``reports.product_detail`` over a stored catalog; Bloom filters name the row groups to read."""
    return reports.product_profile(shelves.where(F.col("product_id") == F.lit(int(product_id)).cast("bigint")))


# ---------------------------------------------------------------------------
# Texts

# Other characters that a search without regard to case takes for i, k and s.
CASE_VARIANTS = {"\u0130": "i", "\u0131": "i", "\u212a": "k", "\u017f": "s"}

# Patterns of which the letters that a match must hold can be told: no groups or alternatives, and only
# plain escapes and character classes.
_PLAIN_PATTERN = re.compile(r"(?:[^\\()\[\]{}|]|\\[sSdDwWbB]|\\[^\w\s]|\[\^?[\w -]+\]|\{\d+(?:,\d*)?\})*", re.ASCII)
_ATOM = r"(?:\\.|\[[^\]]*\]|[^\\\[])"
_OPTIONAL = re.compile(_ATOM + r"(?:[?*]|\{[^}]*\})[?+]?", re.DOTALL)
_NOT_LETTERS = re.compile(r"\\.|\[[^\]]*\]", re.DOTALL)


def folded(text: Column) -> Column:
    """Text in which letters a to z that a search takes for equal are equal."""
    return F.lower(F.translate(text, "".join(CASE_VARIANTS), "".join(CASE_VARIANTS.values())))


def required_sequences(pattern: str) -> list[str]:
    """Three-letter sequences (a to z, 0 to 9) that every match of a regular expression
    holds; none if the pattern does not tell."""
    if not _PLAIN_PATTERN.fullmatch(pattern):
        return []
    letters = _NOT_LETTERS.sub("\n", _OPTIONAL.sub("\n", pattern))
    runs = re.findall(r"[a-z0-9]{3,}", letters.translate({ord(c): c.lower() for c in string.ascii_uppercase}))
    return sorted({run[k:k + 3] for run in runs for k in range(len(run) - 2)})


def write_text_index(catalog: DataFrame, path: str) -> None:
    """Store which products hold which three-letter sequence in their name or brand, at the new ``path``."""
    texts = folded(F.concat_ws("\n", "product_name", "brand"))
    found = F.array_distinct(F.regexp_extract_all(texts, F.lit("(?=([a-z0-9]{3}))"), 1))
    rows = catalog.select("product_id", F.explode(found).alias("sequence")).withColumn("initial", F.substring("sequence", 1, 1))
    rows.repartitionByRange("sequence", "product_id").sortWithinPartitions("sequence", "product_id").write.mode(
        "errorifexists").partitionBy("initial").parquet(path)


def read_text_index(spark: SparkSession, path: str) -> DataFrame:
    """The index stored by ``write_text_index``."""
    return spark.read.schema("product_id bigint, sequence string, initial string").parquet(path)


def text_search(shelves: DataFrame, index: DataFrame, pattern: str) -> DataFrame:
    """``catalog.text_search`` over a stored catalog.

    Products with all sequences that a match must hold are looked up by id, and the
    whole pattern decides. If the pattern names no sequence, or more than
    ``MAX_LOOKUPS`` products have them all, the catalog is read instead.
    """
    wanted = required_sequences(pattern)
    if wanted:
        held = index.where(F.col("initial").isin(sorted({w[0] for w in wanted})) & F.col("sequence").isin(wanted))
        held = held.groupBy("product_id").agg(F.count_distinct("sequence").alias("n")).where(F.col("n") == len(wanted))
        ids = [r["product_id"] for r in held.select("product_id").limit(MAX_LOOKUPS + 1).collect()]
        if len(ids) <= MAX_LOOKUPS:
            shelves = shelves.where(F.col("product_id").isin(ids))
    return cat.text_search(shelves, pattern).select(*schemas.CATALOG_VIEW.names)
