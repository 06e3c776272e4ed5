"""Crawl extraction compared with a plain-Python reading of the same landed
responses (standard-library HTML parser, json and urljoin)."""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pytest
import regex

from vitrine.functions.columns import host_key
from vitrine.operators import crawl as cr
from vitrine.sources.tables import read_table


def resolve(rows, attempts=3):
    out = {}
    for r in rows:
        out.setdefault(r["url"], None)
    for r in sorted(rows, key=lambda r: r["attempt"]):
        if r["status"] == 200 and r["attempt"] <= attempts and out[r["url"]] is None:
            out[r["url"]] = (r["attempt"], r["body"])
    return out


class _Text(HTMLParser):
    def __init__(self, whole: bool):
        super().__init__(convert_charrefs=True)
        self.inside = whole
        self.skip = 0
        self.nodes = []

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.inside = True
        elif tag in ("script", "style"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag == "body":
            self.inside = False
        elif tag in ("script", "style") and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if self.inside and not self.skip:
            text = data.strip()
            if text:
                self.nodes.append(text)


def text_of(markup: str, whole: bool = False, sep: str = " ") -> str:
    p = _Text(whole)
    p.feed(markup)
    p.close()
    return sep.join(p.nodes)


class _Links(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []
        self.ld = []
        self._in_ld = False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a" and a.get("href") is not None:
            self.hrefs.append(a["href"])
        if tag == "script" and (a.get("type") or "").lower() == "application/ld+json":
            self._in_ld = True
            self.ld.append("")

    def handle_endtag(self, tag):
        if tag == "script":
            self._in_ld = False

    def handle_data(self, data):
        if self._in_ld:
            self.ld[-1] += data


def parse_links(body: str) -> _Links:
    p = _Links()
    p.feed(body)
    p.close()
    return p


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    import os

    from tests.conftest import data_dir

    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data folder")
    return path


@pytest.fixture(scope="module")
def crawl(spark, root):
    responses = read_table(spark, root, "crawl_responses")
    return responses, resolve(responses.collect())


def _html_pages(resolved):
    return {u: b for u, (a, b) in ((u, v) for u, v in resolved.items() if v) if b is not None
            and ".json" not in u and ".xml" not in u}


def test_resolve_responses(crawl):
    responses, resolved = crawl
    got = {r["url"]: (r["ok_attempt"], r["body"]) for r in cr.resolve_responses(responses).collect()}
    assert got == {u: (v if v else (None, None)) for u, v in resolved.items()}


def test_page_text(crawl):
    responses, resolved = crawl
    want = {u: text_of(v[1]) for u, v in resolved.items()
            if v and v[1] is not None and "<html" in v[1].lower()}
    got = {r["url"]: r["text"] for r in cr.page_text(cr.resolve_responses(responses)).collect()}
    assert got == want


def test_collection_links(spark, root, crawl):
    responses, resolved = crawl
    shops = read_table(spark, root, "shops")

    def host(url):
        return re.sub(r"^www\.", "", urlsplit(url or "").netloc.lower())

    platforms = {}
    for s in sorted(shops.collect(), key=lambda s: -s["shop_id"]):
        platforms[host(s["shop_url"])] = s["platform"]
    for pattern in (None, "/product/"):
        want = set()
        for url, body in _html_pages(resolved).items():
            own = "/products/" if platforms.get(host(url)) == "shopify" else "/product/"
            for href in parse_links(body).hrefs:
                if (pattern or own) in href:
                    want.add((url, urljoin(url, href.split("?", 1)[0])))
        links = cr.collection_links(cr.resolve_responses(responses), shops, pattern).collect()
        assert {(r["page_url"], r["link"]) for r in links} == want and len(links) == len(want) > 0


def _json_value(v):
    return None if v is None else (str(v) if not isinstance(v, float) or not v.is_integer() else str(int(v)))


def test_jsonld_products(crawl):
    responses, resolved = crawl
    want = {}
    for url, body in _html_pages(resolved).items():
        if "/product/" not in url and "/products/" not in url:
            continue
        for block in parse_links(body).ld:
            try:
                v = json.loads(block)
            except ValueError:
                continue
            if isinstance(v, list):
                v = v[0] if v else None
            if not isinstance(v, dict):
                continue
            t = v.get("@type")
            if not (t == "Product" or "Product" in (t if isinstance(t, str) else json.dumps(t))):
                continue
            image = v.get("image")
            image = image[0] if isinstance(image, list) and image else image
            offer = v.get("offers")
            offer = offer[0] if isinstance(offer, list) and offer else offer
            offer = offer if isinstance(offer, dict) else {}
            try:
                price = float(offer.get("price")) if offer.get("price") is not None else None
            except (TypeError, ValueError):
                price = None
            want[url] = (_json_value(v.get("name")), _json_value(v.get("description")) or "",
                         _json_value(image), price, _json_value(offer.get("availability")))
            break
    got = {r["url"]: (r["product_name"], r["description"], r["image_url_main"], r["current_price"], r["availability"])
           for r in cr.jsonld_products(cr.resolve_responses(responses)).collect()}
    assert got == want


def test_sitemap_links(spark, root, crawl):
    responses, resolved = crawl
    shops = read_table(spark, root, "shops")
    want = []
    for s in shops.where("platform = 'shopify'").collect():
        base = re.match(r"^(https?://[^/?#]*)", s["shop_url"]).group(1)
        v = resolved.get(base + "/sitemap_products_1.xml")
        if not v or v[1] is None:
            continue
        locs = [x for x in re.findall(r"<loc>(.*?)</loc>", v[1], re.S)
                if "<" not in x and re.match(r"https?://", x) and "/products/" in x]
        want += [(s["shop_id"], i + 1, link) for i, link in enumerate(locs)]
    got = [tuple(r) for r in cr.sitemap_links(shops, cr.resolve_responses(responses)).collect()]
    assert sorted(got) == sorted(want)


def test_feed_products(spark, root, crawl):
    responses, resolved = crawl
    shops = read_table(spark, root, "shops")
    want = set()
    for s in shops.where("platform = 'shopify'").collect():
        base = re.match(r"^(https?://[^/?#]*)", s["shop_url"]).group(1)
        for page in range(1, 101):
            v = resolved.get(f"{base}/products.json?limit=250&page={page}")
            try:
                items = json.loads(v[1]).get("products") if v and v[1] else None
            except (ValueError, AttributeError):
                items = None
            if not isinstance(items, list) or not items:
                break
            for pos, item in enumerate(items, start=1):
                variant = (item.get("variants") or [None])[0]
                if variant is None or variant.get("price") is None:
                    price = 0.0
                else:
                    try:
                        price = float(variant["price"])
                    except ValueError:
                        price = None
                stock = "out_of_stock" if variant is not None and variant.get("available") is False else "in_stock"
                image = (item.get("images") or [{}])[0].get("src")
                desc = text_of(item.get("body_html") or "", whole=True)
                want.add((s["shop_id"], page, pos, _json_value(item.get("id")), item.get("title"),
                          f"{base}/products/{item.get('handle')}", desc, price, stock, image, s["shop_name"]))
    got = {tuple(r) for r in cr.feed_products(shops, cr.resolve_responses(responses)).collect()}
    assert got == want


def test_clean_seed_names(spark):
    # Made-up seed rows.
    rows = spark.createDataFrame(
        [("http://www.KERI-SHOES-4.example/", "c", None), ("https://a.example", "c", " Given "),
         ("nohost", "c", ""), (None, "c", "x"), ("https://b.example", None, "y")],
        "site_url string, women_collection_url string, shop_name string",
    )
    got = [r["shop_name"] for r in cr.clean_seeds(rows).collect()]
    assert got == ["Keri-shoes-4", " Given ", ""]


def test_page_records_attach_smallest_shop(spark, root, crawl):
    responses, _ = crawl
    shops = read_table(spark, root, "shops")
    records = cr.page_product_records(cr.resolve_responses(responses), shops)
    hosts = {}
    for s in shops.collect():
        h = s["shop_url"].split("://", 1)[1].split("/", 1)[0].lower()
        h = h[4:] if h.startswith("www.") else h
        hosts[h] = min(hosts.get(h, s["shop_id"]), s["shop_id"])
    for r in records.select("product_url", "shop_id", host_key("product_url").alias("h")).collect():
        assert r["shop_id"] == hosts.get(r["h"])


class _Meta(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.meta = {}
        self.h1 = None
        self._depth = 0
        self._skip = 0

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "meta" and a.get("property") and a["property"] not in self.meta and a.get("content") is not None:
            self.meta[a["property"]] = a["content"]
        if tag == "h1" and self.h1 is None:
            self.h1, self._depth = [], 1
        elif tag in ("script", "style") and self._depth:
            self._skip += 1

    def handle_endtag(self, tag):
        if tag == "h1" and self._depth:
            self._depth = 0
        elif tag in ("script", "style") and self._skip:
            self._skip -= 1

    def handle_data(self, data):
        if self._depth and not self._skip and data.strip():
            self.h1.append(data.strip())


def _product_pages(resolved):
    return {u: b for u, b in _html_pages(resolved).items() if "/product/" in u or "/products/" in u}


def test_meta_products_and_stock(crawl):
    responses, resolved = crawl
    res = cr.resolve_responses(responses)
    with_block = {r["url"]: r["availability"] for r in cr.jsonld_products(res).collect()}
    want_meta, want_stock = {}, {}
    for url, body in _product_pages(resolved).items():
        low = body.lower()
        avail = with_block.get(url)
        if avail in ("http://schema.org/InStock", "https://schema.org/InStock"):
            want_stock[url] = "in_stock"
        elif avail in ("http://schema.org/OutOfStock", "https://schema.org/OutOfStock"):
            want_stock[url] = "out_of_stock"
        elif "add to cart" in low or "in stock" in low:
            want_stock[url] = "in_stock"
        elif "out of stock" in low:
            want_stock[url] = "out_of_stock"
        else:
            want_stock[url] = "unknown"
        if url in with_block:
            continue
        p = _Meta()
        p.feed(body)
        p.close()
        h1 = "".join(p.h1 or [])
        title = p.meta.get("og:title")
        name = h1 if h1 else (title.strip() if title is not None else None)
        try:
            price = float(p.meta["product:price:amount"]) if "product:price:amount" in p.meta else None
        except ValueError:
            price = None
        want_meta[url] = (name, price, p.meta.get("og:image"), text_of(body))
    got_meta = {r["url"]: (r["product_name"], r["current_price"], r["image_url_main"], r["description"])
                for r in cr.meta_products(res).collect()}
    assert got_meta == want_meta
    assert {r["url"]: r["stock_status"] for r in cr.page_stock_status(res).collect()} == want_stock
