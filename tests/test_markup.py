"""Markup, price and sitemap cases that ordinary pages bring. All texts are made up."""

from __future__ import annotations

import time

import pytest

from vitrine import schemas
from vitrine.functions import html as H
from vitrine.functions.columns import plain_number
from vitrine.operators import crawl as cr


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "page string").select(column("page")).first()[0]


@pytest.mark.parametrize(("page", "text"), [
    ("a<!-- c -->b", "a b"),
    ('<p title="a > b">hello</p>', "hello"),
    ("x<script>if (a < b) '<!--'</script>y<b>z</b>", "x y z"),
    ("<!-- <script> -->seen<style>p{}</style>", "seen"),
])
def test_text_nodes(spark, page, text):
    assert one(spark, f"<html><body>{page}</body></html>", H.page_text) == text


def test_only_visible_tags_count(spark):
    page = ('<html><!-- <h1>old</h1> <meta property="og:title" content="old"> <a href="/old">x</a> -->'
            '<meta name="x" content="a > b" property="og:title"><h1 class="a">new</h1>'
            '<a data-href="/no" href="/yes">y</a><a title=" href=" class="b">z</a></html>')
    assert one(spark, page, lambda c: H.first_element_text(c, "h1")) == "new"
    assert one(spark, page, lambda c: H.meta_content(c, "og:title")) == "a > b"
    assert one(spark, page, H.anchor_hrefs) == ["/yes"]


def test_json_blocks_in_comments_do_not_count(spark):
    block = '<script type="application/ld+json">{}</script>'
    assert one(spark, f"<!-- {block.format('1')} --><script type='application/ld+json'>2</script>", H.jsonld_blocks) == ["2"]


def test_plain_numbers(spark):
    rows = ["50D", "12.5", " 7 ", "1e3", "NaN", "", None, "1,000"]
    df = spark.createDataFrame([(x,) for x in rows], "x string").select(plain_number("x"))
    assert [r[0] for r in df.collect()] == [None, 12.5, 7.0, 1000.0, None, None, None, None]


def test_sitemap_link_after_an_unclosed_one(spark):
    shops = spark.createDataFrame([(1, "shopify", "https://a.example/")], "shop_id long, platform string, shop_url string")
    body = "<loc>x<loc>https://a.example/products/1</loc><loc>https://a.example/about</loc>"
    pages = spark.createDataFrame([("https://a.example/sitemap_products_1.xml", body)], "url string, body string")
    assert [r["link"] for r in cr.sitemap_links(shops, pages).collect()] == ["https://a.example/products/1"]


# Made-up pages with tags of a million characters, or of nothing but open quotes.
LONG = "x" * 1_000_000
ODD_PAGES = {
    "unquoted": f'<a data-x={LONG} href="/products/1">a</a>',
    "quoted": f"<a title='{LONG}' href='/products/1'>a</a>",
    "many": f"<a {'b ' * 500_000} href='/products/1'>a</a>",
    "open quotes": '<a href="/products/1">a</a>' + '<a href=" <meta \' <script " <h1 ' * 30_000,
    "open tags": '<a href="/products/1">a</a>' + "<a <h1> <meta <script" * 50_000,
}


@pytest.mark.parametrize("kind", ODD_PAGES)
def test_very_long_and_unclosed_tags(spark, kind):
    page = f"<html><body><h1>Shoe</h1>{ODD_PAGES[kind]}"
    for tag in ("meta", "script"):
        page += ODD_PAGES[kind].replace("<a", f"<{tag}")
    url = "https://a.example/products/1"
    resolved = spark.createDataFrame([(url, page)], "url string, body string")
    started = time.monotonic()
    links = cr.collection_links(resolved, spark.createDataFrame([], schemas.SHOPS), "/products/").collect()
    fields = cr.page_fields(resolved).select("has_block", "product_name", "stock_status").collect()
    assert [r["link"] for r in links] == [url] and [tuple(r) for r in fields] == [(False, "Shoe", "unknown")]
    assert time.monotonic() - started < 60
