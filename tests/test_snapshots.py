"""Saved outputs: exports, audits, the crawl run and the enrichment stream's second pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.operators import catalog as cat
from vitrine.operators import reports
from vitrine.plans import ingest
from vitrine.sources.tables import read_table
from vitrine.streaming import jobs


def test_summary_rounds_the_exact_mean(spark):
    # 80.35 is stored a little below that value, so it rounds down.
    row = {f.name: None for f in schemas.CATALOG_VIEW} | {
        "product_id": 1, "brand": "b", "ml_score": 80.35, "current_price": 2.5, "in_stock": 1, "cluster_id": 0}
    view = spark.createDataFrame([tuple(row.values())], schemas.CATALOG_VIEW)
    text = reports.market_summary(view).first()["summary"]
    assert "Score: 80.3/100" in text and "$2." in text


def test_snapshot_diff(spark):
    def table(rows):
        base = {f.name: None for f in schemas.PRODUCTS_BEFORE}
        return spark.createDataFrame([tuple((base | r).values()) for r in rows], schemas.PRODUCTS_BEFORE)

    before = table([{"product_id": 1, "ml_score": float("nan")}, {"product_id": 2, "material": "Cuir"}, {"product_id": 3}])
    after = table([{"product_id": 1, "ml_score": float("nan")}, {"product_id": 2, "material": "", "pca_x": 0.0}, {"product_id": 4}])
    got = {r["product_id"]: (r["status"], r["changed"]) for r in cat.snapshot_diff(before, after).collect()}
    assert got == {2: ("changed", ["material", "pca_x"]), 3: ("removed", []), 4: ("added", [])}
    assert cat.snapshot_diff(before, before).count() == 0


def test_crawl_run_keeps_every_listing_and_shop(spark, sf0001):
    when = dt.datetime(2026, 7, 1)
    products = read_table(spark, sf0001, "products")
    run = ingest.ingest_from(spark, sf0001, products, when)
    pair = ["shop_id", "external_product_id"]
    found = run.listings.where(F.col("external_product_id").isNotNull()).select(*pair).distinct()
    assert run.added.count() == found.join(products, pair, "left_anti").count() > 0
    assert run.added.join(run.shops, "shop_id", "left_anti").count() == 0
    again = ingest.ingest_from(spark, sf0001, products.unionByName(run.added), when, run.shops)
    assert again.added.count() == 0 and again.shops.count() == run.shops.count()
    capped = ingest.ingest_from(spark, sf0001, products, when, total=2)
    rest = ingest.ingest_from(spark, sf0001, products.unionByName(capped.added), when, total=2)
    assert rest.added.join(capped.added, pair, "left_semi").count() == 0 and rest.added.count() == 2
    report = ingest.ingest_report(spark, sf0001, when).collect()
    assert all(r["listings"] == r["stored"] + r["added"] for r in report)
    assert sum(r["added"] for r in report) == run.added.count()


def test_later_batches_do_not_undo_a_second_pass(spark, sf0001, tmp_path):
    products, replies = read_table(spark, sf0001, "products"), read_table(spark, sf0001, "model_replies")
    source, sink, checkpoint = (str(tmp_path / x) for x in ("source", "sink", "checkpoint"))
    products.where("product_id % 2 = 0").coalesce(1).write.parquet(source)
    jobs.enrich_stream(spark, source, replies.limit(0), sink, checkpoint)
    assert jobs.retry_pending(spark, products, replies, sink) > 0
    done = jobs.read_enriched(spark, sink).where("is_enriched").select("product_id").collect()
    products.where("product_id % 2 = 1").coalesce(1).write.mode("append").parquet(source)
    jobs.enrich_stream(spark, source, replies, sink, checkpoint)
    after = {r[0] for r in jobs.read_enriched(spark, sink).where("is_enriched").select("product_id").collect()}
    assert {r[0] for r in done} <= after
