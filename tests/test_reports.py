"""Reports without a reference statement: checked against plain Python or
by their stated bounds."""

from __future__ import annotations

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from vitrine.operators import catalog as cat
from vitrine.operators import exports
from vitrine.operators import reports as rep
from vitrine.schemas import CATALOG_VIEW
from vitrine.sources.tables import read_table


@pytest.fixture(scope="module")
def products(spark, sf001):
    return read_table(spark, sf001, "products").cache()


def _persona(raw):
    if raw is None or raw == "":
        return ("missing", None, None, None, None)
    try:
        v = json.loads(raw)
    except ValueError:
        return ("malformed", None, None, None, None)
    if not isinstance(v, dict):
        return ("malformed", None, None, None, None)

    def f(key, default):
        if key not in v:
            return default
        x = v[key]
        return x if isinstance(x, str) else json.dumps(x, ensure_ascii=False, separators=(",", ":"))

    return ("ok", f("nom_persona", "Target User"), f("style_vie", "N/A"), f("traits_personnalite", "N/A"),
            f("occasion_port", "any occasion"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_persona_fields(spark, folder):
    import os

    from tests.conftest import data_dir

    root = os.path.join(data_dir(), folder)
    rows = read_table(spark, root, "products")
    want = {r["product_id"]: _persona(r["persona_json"]) for r in rows.collect()}
    got = {r["product_id"]: tuple(r)[1:] for r in rep.persona_fields(rows).collect()}
    assert got == want


def test_text_search(products):
    view = cat.catalog_view(products)
    rows = view.collect()
    for pattern in ["boot", "BOOT", "élan", "sand(al|ale)"]:
        rx = re.compile(pattern, re.IGNORECASE)
        want = {r["product_id"] for r in rows
                if (r["product_name"] and rx.search(r["product_name"])) or (r["brand"] and rx.search(r["brand"]))}
        got = {r["product_id"] for r in cat.text_search(view, pattern).collect()}
        assert got == want, pattern


def test_facets(products):
    view = cat.catalog_view(products)
    rows = view.collect()
    brands = sorted({r["brand"] for r in rows if r["brand"]})[:3]
    got = {r["product_id"] for r in cat.facet_filter(view, brands=brands, price_min=100, price_max=400,
                                                      min_score=20, clusters=[0, 2], in_stock_only=True).collect()}
    want = {r["product_id"] for r in rows if r["brand"] in brands and 100 <= r["current_price"] <= 400
            and r["ml_score"] >= 20 and r["cluster_id"] in (0, 2) and r["in_stock"] == 1}
    assert got == want


def test_approximate_kpis_within_bounds(products):
    view = cat.catalog_view(products)
    exact = rep.catalog_kpis(view).first()
    approx = rep.approx_catalog_kpis(view).first()
    prices = sorted(r["current_price"] for r in view.collect())
    n = len(prices)
    ranks = [i + 1 for i, p in enumerate(prices) if p == approx["median_price"]]
    assert ranks and min(abs(r - math.ceil(n / 2)) for r in ranks) <= 0.01 * n
    assert abs(approx["brands"] - exact["brands"]) <= 0.05 * exact["brands"]
    for c in ("products", "clusters", "masterpiece", "in_stock", "faceted"):
        assert approx[c] == exact[c]


def test_shop_price_quantiles_within_bounds(products):
    rows = products.collect()
    got = {r["shop_id"]: r for r in rep.approx_shop_price_quantiles(products).collect()}
    by_shop = {}
    for r in rows:
        by_shop.setdefault(r["shop_id"], []).append(r)
    for shop, rs in by_shop.items():
        prices = sorted(r["current_price"] for r in rs if r["current_price"] is not None
                        and not math.isnan(r["current_price"]))
        g = got[shop]
        assert g["priced"] == len(prices)
        listings = len({r["external_product_id"] for r in rs})
        assert abs(g["listings"] - listings) <= 0.05 * listings
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = [i + 1 for i, p in enumerate(prices) if p == g[col]]
            assert ranks and min(abs(r - math.ceil(q * len(prices))) for r in ranks) <= max(0.01 * len(prices), 1)


def test_market_summary_text(products):
    view = cat.catalog_view(products)
    k = rep.catalog_kpis(view).first()
    best = rep.best_brand(view).first()["brand"]
    text = rep.market_summary(view).first()["summary"]
    assert text == (
        f"Catalog: {k['products']} products, {k['brands']} brands. Avg AI Score: {k['mean_score']:.1f}/100. "
        f"Median Price: ${k['median_price']:.0f}. Top Brand by Score: {best}. Masterpiece tier (90+): "
        f"{k['masterpiece']} products. In Stock: {k['in_stock']}/{k['products']} SKUs."
    )


def test_export_round_trip(spark, tmp_path):
    # Made-up rows with commas, quotes, line breaks and empty text.
    rows = spark.createDataFrame(
        [(1, 'Boot, "Chelsea"\nline two', "Brand, A", 10.0, 4.5, 80.0, 3, 1, "in_stock", 1, "Imperial", "<$50", 7.2, 0.1,
          -0.2, 81.0),
         (2, "", None, 0.0, 0.0, 0.0, 0, 0, None, 0, None, None, 0.0, None, None, None)],
        "product_id long, product_name string, brand string, current_price double, rating_avg double, "
        "ml_score double, reviews_count long, cluster_id int, stock_status string, in_stock int, score_tier string, "
        "price_band string, value_index double, pca_x double, pca_y double, predicted_success double",
    )
    back = {r["product_id"]: r for r in exports.export_catalog_csv(rows, str(tmp_path / "export")).collect()}
    assert back[1]["product_name"] == 'Boot, "Chelsea"\nline two'
    assert back[1]["brand"] == "Brand, A"
    assert back[2]["product_name"] is None
    assert len(list((tmp_path / "export").glob("*.csv"))) == 1


def test_export_is_written_and_read_by_many_tasks(spark, tmp_path, monkeypatch):
    # Made-up names with every kind of line break, quotes at their ends, and a missing id.
    names = ['a"\n"7', '"\n', '\r\n"x"', "one\rtwo", "\n\n", "é\u2028", "back\\", ' " ', "\t", ","] * 7
    base = {f.name: None for f in CATALOG_VIEW}
    rows = [tuple((base | {"product_id": i or None, "product_name": n, "ml_score": i / 7}).values()) for i, n in enumerate(names)]
    monkeypatch.setattr(exports, "PART_ROWS", 9)
    back = exports.export_catalog_csv(spark.createDataFrame(rows, CATALOG_VIEW).repartition(3), str(tmp_path / "export"))
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
    assert len(list((tmp_path / "export").glob("*.csv"))) == 1
    assert max(r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()) <= 9
    plain = spark.read.schema(CATALOG_VIEW).csv(str(tmp_path / "export"), header=True, multiLine=True, escape='"', lineSep="\n")
    assert sorted(map(repr, map(tuple, plain.collect()))) == sorted(map(repr, rows))


def test_cluster_rank_ties(spark):
    # Made-up view rows: scores 5, 5, 1 in one cluster.
    view = spark.createDataFrame([(1, 0, 5.0), (2, 0, 5.0), (3, 0, 1.0), (4, 1, 7.0)],
                                 "product_id long, cluster_id int, ml_score double")
    got = {r["product_id"]: (r["rank"], r["cluster_size"]) for r in rep.cluster_rank(view).collect()}
    assert got == {1: (1.5, 3), 2: (1.5, 3), 3: (3.0, 3), 4: (1.0, 1)}


def test_unit_scores(spark):
    # Made-up enriched rows with known scores.
    rows = spark.createDataFrame(
        [(1, True, 100.0, 5.0, 100, "in_stock"), (2, True, 200.0, 4.0, 50, "out_of_stock"),
         (3, True, 300.0, None, 0, "unknown"), (4, True, None, 2.5, 25, "in_stock")],
        "product_id long, is_enriched boolean, current_price double, rating_avg double, reviews_count long, "
        "stock_status string",
    )
    got = {r["product_id"]: (r["ml_score"], r["target"]) for r in cat.scoring_inputs(rows).collect()}
    assert got[1] == pytest.approx((100.0, 110.0))
    assert got[2] == pytest.approx((57.0, 62.7))
    assert got[3] == pytest.approx((0.0, 0.0))
    assert got[4] == pytest.approx((47.5, 47.5))


def test_writers_never_replace_existing_output(spark, tmp_path):
    # Made-up single row; a second export to the same folder must fail rather
    # than delete the first one.
    from pyspark.errors import AnalysisException

    from vitrine.schemas import CATALOG_VIEW

    row = spark.createDataFrame([(1, "x", "b", 1.0, 1.0, 1.0, 1, 0, "in_stock", 1, "Standard", "<$50", 0.5, None,
                                  None, None)], CATALOG_VIEW)
    path = str(tmp_path / "export")
    exports.export_catalog_csv(row, path)
    with pytest.raises(AnalysisException):
        exports.export_catalog_csv(row, path)
    assert exports.export_catalog_csv(row, str(tmp_path / "export2")).count() == 1


def test_persona_values_keep_their_order_and_numbers(spark):
    # Made-up personas.
    texts = ['{"traits_personnalite": {"b": 1.0, "a": [1, "x \\u00e9 y"]}, "style_vie": 2.50, "occasion_port": null}',
             '{"style_vie": [1], "style_vie": { "z" : "a  b" }, "nom_persona": "1.0", "traits_personnalite": true}', "[1]"]
    products = spark.createDataFrame(list(enumerate(texts)), "product_id long, persona_json string")
    got = {r["product_id"]: tuple(r)[1:] for r in rep.persona_fields(products).collect()}
    assert got == {
        0: ("ok", "Target User", "2.5", '{"b":1.0,"a":[1,"x é y"]}', "null"),
        1: ("ok", "1.0", '{"z":"a  b"}', "true", "any occasion"),
        2: ("malformed", None, None, None, None),
    }
