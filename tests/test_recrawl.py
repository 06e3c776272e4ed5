"""Runs over two crawls, and the report on model calls, against plain-Python readings."""

from __future__ import annotations

import json
import math
import re

import pytest
from vitrine.operators import market
from vitrine.plans import ingest
from vitrine.sources.tables import read_table


def known(price):
    return price if price is not None and not math.isnan(price) and price != 0 else None


@pytest.fixture(scope="module")
def runs(spark, sf001):
    return [ingest._found(spark, sf001, crawl).cache() for crawl in ("crawl_responses", "recrawl_responses")]


def test_price_moves(spark, sf001, runs):
    shops = read_table(spark, sf001, "shops")
    prices = []
    for run in runs:
        of = {}
        for r in run.where("external_product_id IS NOT NULL").collect():
            of.setdefault((r["shop_id"], r["external_product_id"]), []).append(known(r["current_price"]))
        prices.append({k: min((p for p in v if p is not None), default=None) for k, v in of.items()})
    old, new = prices
    rows = {r["shop_id"]: r for r in market.shop_price_moves(shops, *runs).collect()}
    assert len(rows) == shops.count() and sum(r["raised"] for r in rows.values()) > 0
    for shop, r in rows.items():
        both = [k for k in old.keys() & new.keys() if k[0] == shop]
        moves = [(old[k], new[k]) for k in both if old[k] is not None and new[k] is not None]
        rises = [b - a for a, b in moves if b > a]
        assert (r["found_again"], r["compared"], r["raised"], r["lowered"]) == (len(both), len(moves), len(rises), sum(b < a for a, b in moves))
        assert r["mean_rise"] == (pytest.approx(sum(rises) / len(rises)) if rises else None)
    for r in market.shop_price_moves(shops, *reversed(runs)).collect():
        other = rows[r["shop_id"]]
        assert (r["raised"], r["lowered"], r["mean_rise"]) == (other["lowered"], other["raised"], other["mean_drop"] and pytest.approx(other["mean_drop"]))


def test_recrawl_job(spark, sf0001):
    rows = ingest.recrawl_catalog(spark, sf0001)
    assert rows.count() == rows.select("shop_id", "external_product_id").distinct().count() > 0
