"""The stored catalog answers as the whole table does, from fewer files."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine.operators import browse, reports
from vitrine.operators import catalog as cat
from vitrine.plans import reporting
from vitrine.sources.tables import read_table


def rows(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module", params=["sf001", "odd"])
def stored(spark, request):
    root = request.getfixturevalue(request.param)
    products = read_table(spark, root, "products").cache()
    return products, cat.catalog_view(products).cache(), reporting.stored_shelves(spark, root), reporting.stored_text_index(spark, root)


def test_facets_and_profiles_equal_those_of_the_table(stored):
    products, view, shelves, _ = stored
    brands = [r["brand"] for r in view.where("brand IS NOT NULL").groupBy("brand").count().orderBy(F.desc("count"), "brand").limit(3).collect()]
    prices = [r["current_price"] for r in view.where("current_price > 0").orderBy("current_price").select("current_price").distinct().limit(40).collect()]
    for facets in ({}, {"brands": brands}, {"brands": brands[:1], "price_min": min(prices), "price_max": max(prices)}, {"price_max": 0},
                   {"price_min": -5.0, "price_max": prices[0]}, {"clusters": [0, 2], "min_score": 50.0, "in_stock_only": True}):
        assert rows(browse.facet_filter(shelves, **facets)) == rows(cat.facet_filter(view, **facets))
    product = products.groupBy("product_id").count().where("count = 1").first()["product_id"]
    assert rows(browse.product_detail(shelves, product)) == rows(reports.product_detail(view, products, product))
    assert not browse.product_detail(shelves, -7).count()


@pytest.mark.parametrize("pattern", ["boot", "BOOT", "zzzqqq", "x", "", "clas+ic", "run.*er", r"ankle\s+boot", "boot|sandal", "(?:sneak|train)er",
                                     "shoes?$", "^[A-M ]+", "sandal{0,1}", "o{2}t", r"\bmen\b", "ſandal", "a.b.c"])
def test_search_equals_the_scan(stored, pattern, monkeypatch):
    _, view, shelves, index = stored
    want = rows(cat.text_search(view, pattern))
    assert rows(browse.text_search(shelves, index, pattern)) == want
    monkeypatch.setattr(browse, "MAX_LOOKUPS", 5)
    assert rows(browse.text_search(shelves, index, pattern)) == want


def test_sequences_that_a_match_must_hold():
    told = {"boot": ["boo", "oot"], "Boots?": ["boo", "oot"], "ab+cde": ["cde"], r"red\s+hat": ["hat", "red"], "abc*": [], "abcd{0,2}": ["abc"],
            r"abc\.def": ["abc", "def"], "[abc]def": ["def"], "a|bcd": [], "(abc)": [], r"\x41bcd": [], r"\Qabc\E": [], "éabc": ["abc"], "[a&&[b]]cde": []}
    assert {p: browse.required_sequences(p) for p in told} == told


def test_folding_knows_every_character_that_a_search_takes_for_a_letter(spark):
    # Every code point but the surrogates, against every letter and digit.
    points = spark.range(1, 0x110000).where("id NOT BETWEEN 55296 AND 57343").select(F.expr("decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')").alias("c"))
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    like = points.where(F.col("c").rlike(f"(?iu)^(?:{'|'.join(letters)})$")).select("c", browse.folded(F.col("c")).alias("letter")).collect()
    assert len(like) >= 26 * 2 + 10 + 2
    assert all(r["letter"] in letters for r in like)


def test_facets_skip_files_and_ids_are_pushed_down(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    shelves = reporting.stored_shelves(spark, root)
    files = F.col("_metadata.file_path")
    brand = shelves.where("brand IS NOT NULL AND current_price > 0").first()["brand"]
    read = browse.on_shelves(shelves, brands=[brand], price_min=50, price_max=100)
    assert 0 < read.select(files).distinct().count() < shelves.select(files).distinct().count() / 10
    plan = browse.facet_filter(shelves, brands=[brand], price_max=100)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*brand_shelf", plan) and re.search(r"PushedFilters: \[[^\]]*brand,", plan)
    plan = browse.product_detail(shelves, 5)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(product_id,5)" in plan
