"""Incremental jobs run to completion over the tables of a data folder.

Each call takes fresh checkpoint and sink folders under the session's shared
checkpoint folder, processes everything available, and returns the sink read
back as one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import scratch_path
from vitrine.sources.tables import read_table, table_path
from vitrine.streaming import jobs


def enrich_catalog_stream(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment over the product table read as a stream of arriving rows,
    then a retry pass over rows still pending; one row per product."""
    folders = jobs.stream_folders(scratch_path(spark, "enrich-stream"))
    replies = read_table(spark, root, "model_replies")
    jobs.enrich_stream(spark, table_path(root, "products"), replies, folders["sink"], folders["checkpoint"])
    jobs.retry_pending(spark, read_table(spark, root, "products"), replies, folders["sink"])
    return jobs.read_enriched(spark, folders["sink"])


def model_replies_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed replies applied to the product snapshot as they arrive; one row
    per product with the newest applied enrichment."""
    folders = jobs.stream_folders(scratch_path(spark, "replies-stream"))
    products = read_table(spark, root, "products")
    jobs.replies_stream(spark, table_path(root, "model_replies"), products, folders["land"], folders["sink"],
                        folders["checkpoint"])
    return jobs.read_replies_applied(spark, products, folders["sink"])


def crawl_records_stream(spark: SparkSession, root: str) -> DataFrame:
    """Product records kept up to date by URL from the crawl table read as a
    stream; late attempts replace or remove an emitted record."""
    folders = jobs.stream_folders(scratch_path(spark, "records-stream"))
    shops = read_table(spark, root, "shops")
    jobs.records_stream(spark, table_path(root, "crawl_responses"), shops, folders["land"], folders["sink"],
                        folders["checkpoint"])
    return jobs.read_records(spark, folders["sink"])
