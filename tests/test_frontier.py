"""What is still to fetch, against a plain-Python reading of the crawled tables."""

from __future__ import annotations

from urllib.parse import urlsplit

import pytest

from vitrine.operators import crawl as cr
from vitrine.plans import ingest
from vitrine.sources.tables import read_table


def _host(url):
    host = urlsplit(url).netloc.lower()
    return host[4:] if host.startswith("www.") else host


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frontier_matches_plain_python(spark, folder, request):
    root = request.getfixturevalue(folder)
    shops = [r.asDict() for r in read_table(spark, root, "shops").collect()]
    seeds = ingest.clean_seeds(spark, root).collect()
    tried: dict[str, set] = {}
    answered = set()
    for r in read_table(spark, root, "crawl_responses").select("url", "attempt", "status").collect():
        tried.setdefault(r["url"], set()).add(r["attempt"])
        if r["status"] == 200 and r["attempt"] <= 3:
            answered.add(r["url"])
    pages: dict[int, int] = {}
    for r in ingest.feed_page_range(spark, root).collect():
        pages[r["shop_id"]] = max(r["page"], pages.get(r["shop_id"], 0))
    served = {_host(s["shop_url"]) for s in shops if s["shop_id"] in pages}

    wanted = [("home", s["site_url"].rstrip("/") + "/") for s in seeds]
    later = [("collection", s["women_collection_url"]) for s in seeds]
    for s in shops:
        if s["platform"] == "shopify" and s["shop_url"]:
            parts = urlsplit(s["shop_url"])
            base, page = f"{parts.scheme}://{parts.netloc}", pages.get(s["shop_id"], 0) + 1
            if page <= 100:
                wanted.append(("feed", f"{base}/products.json?limit=250&page={page}"))
            later.append(("sitemap", f"{base}/sitemap_products_1.xml"))
    later += [("product", r["link"]) for links in (ingest.sitemap_links(spark, root), ingest.collection_links(spark, root))
              for r in links.select("link").collect()]
    wanted += [(kind, url) for kind, url in later if url and _host(url) not in served]
    want: dict[str, tuple] = {}
    for kind, url in sorted(wanted, key=lambda x: cr.FRONTIER_KINDS.index(x[0])):
        if url and url not in answered and len(tried.get(url, ())) < 3:
            want.setdefault(url, (kind, len(tried.get(url, ()))))
    got = ingest.crawl_frontier(spark, root).collect()
    assert len(got) == len(want) > 0
    assert {r["url"]: (r["kind"], r["attempts"]) for r in got} == want
