"""The three incremental jobs: enrichment over arriving products, replies
applied as they land, and product records kept up to date from the crawl.

Each runs until the available input is processed (``availableNow``) and can
be started again with the same checkpoint at any time; the checkpoint and
the delta folders are its only state. All three are stated by their final
result: after all input is processed, reading the sink gives what the batch
job gives over the whole input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from vitrine import schemas
from vitrine.operators import crawl as cr
from vitrine.operators import enrich as en
from vitrine.streaming.upserts import finished_writes, fold_deltas, last_fold, latest_by_key, read_deltas, write_delta

# Write ids per micro-batch of the enrichment stream: its own write takes the
# first, later passes over rows still pending the next ones.
WRITES_PER_BATCH = 1 << 20

ENRICH_SCHEMA = StructType([f for f in schemas.PRODUCTS.fields if f.name in en.ENRICH_COLUMNS])


def _run(stream_df: DataFrame, handler, checkpoint: str, max_files: int | None = None) -> None:
    query = (
        stream_df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_stream(spark: SparkSession, path: str, schema, max_files: int | None):
    """A Parquet table as a stream of the files landing in it. A table that is
    a single file is read from its folder with a file-name filter."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


# ---------------------------------------------------------------------------
# Enrichment over arriving products


def enrich_stream(spark: SparkSession, products_path: str, replies: DataFrame, sink: str,
                  checkpoint: str, max_files: int | None = None) -> None:
    """Enrich each micro-batch of arriving product rows against the landed
    replies and write it as a delta (one row per product of the batch)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        enriched = en.enrich_products(batch, replies).select(*en.ENRICH_COLUMNS)
        write_delta(enriched, sink, batch_id * WRITES_PER_BATCH)

    _run(_read_stream(spark, products_path, schemas.PRODUCTS, max_files), handle, checkpoint)


def retry_pending(spark: SparkSession, products: DataFrame, replies: DataFrame, sink: str) -> int:
    """A batch pass over products still pending in the sink: replies that
    arrived since are applied and written as one more delta, newer than the
    last micro-batch and older than the next one. Returns the write id used, or
    -1 when nothing is pending."""
    current = read_enriched(spark, sink)
    pending = current.where(F.col("is_enriched") == F.lit(False)).select("product_id")
    rows = products.join(pending, "product_id", "left_semi")
    if rows.limit(1).count() == 0:
        return -1
    folded = last_fold(spark, sink) or (0, "")
    batch_id = max(finished_writes(spark, sink, after=folded[0]), default=folded[0]) + 1
    write_delta(en.enrich_products(rows, replies).select(*en.ENRICH_COLUMNS), sink, batch_id)
    return batch_id


def read_enriched(spark: SparkSession, sink: str) -> DataFrame:
    """The enrichment sink as one row per product (its newest delta)."""
    return latest_by_key(read_deltas(spark, sink, ENRICH_SCHEMA), ["product_id"]).select(*en.ENRICH_COLUMNS)


# ---------------------------------------------------------------------------
# Replies applied as they land


# Buckets of landed replies (a subject hash) and of the product index (a
# product hash); one batch touches a few of them.
REPLY_BUCKETS = 64
_LANDED_REPLIES = StructType(list(schemas.MODEL_REPLIES.fields) + [StructField("subject_bucket", IntegerType(), True)])
_PRODUCT_INDEX = StructType([
    StructField("product_id", LongType(), True), StructField("task", StringType(), True),
    StructField("subject", StringType(), True), StructField("product_bucket", IntegerType(), True),
])


def _bucket(*cols):
    return F.pmod(F.xxhash64(*cols), F.lit(REPLY_BUCKETS)).cast("int")


def _buckets_of(df: DataFrame, *cols) -> list[int]:
    """Bucket ids a (small) key set falls into: at most REPLY_BUCKETS values."""
    return [r["b"] for r in df.select(_bucket(*cols).alias("b")).distinct().collect()]


def replies_stream(spark: SparkSession, replies_path: str, products: DataFrame, land: str, sink: str,
                   checkpoint: str, max_files: int | None = None) -> None:
    """Land each micro-batch of replies, then recompute the enrichment of
    every product a touched subject is about, over all replies landed so far,
    and write those rows as a delta.

    Landed replies are bucketed by subject and a product-to-subject index by
    product, so a batch reads only the buckets of the subjects and products
    it touches, not the whole landed history.
    """
    index_path = os.path.join(land, "index")
    replies_path_landed = os.path.join(land, "replies")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_delta(batch.withColumn("subject_bucket", _bucket("task", "subject")), replies_path_landed, batch_id,
                    partition_by=["subject_bucket"])
        about = batch.select(F.explode("product_ids").alias("product_id"), "task", "subject").unionByName(
            batch.where(F.col("task") == F.lit("persona")).select(
                F.col("subject").try_cast("bigint").alias("product_id"), "task", "subject")
        ).where(F.col("product_id").isNotNull()).distinct()
        write_delta(about.withColumn("product_bucket", _bucket("product_id")), index_path, batch_id,
                    partition_by=["product_bucket"])

        landed = read_deltas(spark, replies_path_landed, _LANDED_REPLIES, upto=batch_id)
        touched = batch.select("task", "subject").distinct()
        rows_of_touched = landed.where(F.col("subject_bucket").isin(_buckets_of(touched, "task", "subject"))).join(
            touched, ["task", "subject"], "left_semi"
        )
        by_ids = rows_of_touched.select(F.explode("product_ids").alias("product_id"))
        by_subject = rows_of_touched.where(F.col("task") == F.lit("persona")).select(
            F.col("subject").try_cast("bigint").alias("product_id")
        )
        affected = by_ids.unionByName(by_subject).where(F.col("product_id").isNotNull()).distinct().cache()
        # Only the subjects that can decide an affected product's values: the
        # attribute calls about it and its persona call.
        index = read_deltas(spark, index_path, _PRODUCT_INDEX, upto=batch_id)
        relevant = index.where(F.col("product_bucket").isin(_buckets_of(affected, "product_id"))).join(
            affected, "product_id", "left_semi"
        ).select("task", "subject").distinct().cache()
        replies_in = landed.where(F.col("subject_bucket").isin(_buckets_of(relevant, "task", "subject"))).join(
            relevant, ["task", "subject"], "left_semi"
        ).drop("batch_id", "subject_bucket")
        rows = products.join(affected, "product_id", "left_semi")
        write_delta(en.enrich_products(rows, replies_in).select(*en.ENRICH_COLUMNS), sink, batch_id)
        affected.unpersist()
        relevant.unpersist()

    _run(_read_stream(spark, replies_path, schemas.MODEL_REPLIES, max_files), handle, checkpoint)


def read_replies_applied(spark: SparkSession, products: DataFrame, sink: str) -> DataFrame:
    """Every product row with the newest applied enrichment, or its stored
    values when no landed reply concerns it."""
    latest = latest_by_key(read_deltas(spark, sink, ENRICH_SCHEMA), ["product_id"])
    base = products.select(*en.ENRICH_COLUMNS)
    untouched = base.join(latest.select("product_id"), "product_id", "left_anti")
    return untouched.unionByName(latest.select(*en.ENRICH_COLUMNS))


def fold_enrichment(spark: SparkSession, sink: str) -> int | None:
    """Fold the changes that ``enrich_stream`` or ``replies_stream`` left in their sink into
    one table; both the stream and its readers can go on meanwhile."""
    return fold_deltas(spark, sink, ENRICH_SCHEMA, ["product_id"])


# ---------------------------------------------------------------------------
# Product records from the crawl

RECORD_STREAM_COLUMNS = [
    "product_url", "external_product_id", "shop_id", "brand", "product_name", "description_raw",
    "current_price", "stock_status", "image_url_main",
]
_RECORD_SCHEMA = StructType(
    [f for f in schemas.PRODUCTS.fields if f.name in RECORD_STREAM_COLUMNS]
    + [StructField("present", BooleanType(), True)]
)


# Buckets of the landed crawl (a URL hash); one batch touches a few of them.
URL_BUCKETS = 64
_LANDED_CRAWL = StructType(list(schemas.CRAWL_RESPONSES.fields) + [StructField("url_bucket", IntegerType(), True)])


def _url_bucket():
    return F.pmod(F.xxhash64("url"), F.lit(URL_BUCKETS)).cast("int")


def records_stream(spark: SparkSession, responses_path: str, shops: DataFrame, land: str, sink: str,
                   checkpoint: str, max_files: int | None = None) -> None:
    """Land each micro-batch of crawl attempts, then rebuild the records of
    the URLs it touched from all attempts landed so far. A URL that no longer
    yields a record (a late earlier attempt changed its response) gets a
    deletion marker."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Landed attempts are bucketed by a hash of their URL, so rebuilding
        # the touched URLs reads only the buckets this batch touched.
        write_delta(batch.withColumn("url_bucket", _url_bucket()), land, batch_id, partition_by=["url_bucket"])
        touched = batch.select("url").distinct()
        buckets = [r["b"] for r in touched.select(_url_bucket().alias("b")).distinct().collect()]
        landed = read_deltas(spark, land, _LANDED_CRAWL, upto=batch_id)
        landed = landed.where(F.col("url_bucket").isin(buckets)).drop("batch_id", "url_bucket")
        resolved = cr.resolve_responses(landed.join(touched, "url", "left_semi"))
        records = cr.page_product_records(resolved, shops).select(*RECORD_STREAM_COLUMNS)
        kept = records.withColumn("present", F.lit(True))
        gone = touched.join(records.select(F.col("product_url").alias("url")), "url", "left_anti").select(
            F.col("url").alias("product_url"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in _RECORD_SCHEMA.fields
              if f.name not in ("product_url", "present")],
            F.lit(False).alias("present"),
        )
        write_delta(kept.unionByName(gone), sink, batch_id)

    _run(_read_stream(spark, responses_path, schemas.CRAWL_RESPONSES, max_files), handle, checkpoint)


def read_records(spark: SparkSession, sink: str) -> DataFrame:
    """The record sink: one row per product URL that currently has a record."""
    deltas = read_deltas(spark, sink, _RECORD_SCHEMA)
    return latest_by_key(deltas, ["product_url"], present_col="present").select(*RECORD_STREAM_COLUMNS)


def fold_records(spark: SparkSession, sink: str) -> int | None:
    """Fold the changes that ``records_stream`` left in its sink into one table."""
    return fold_deltas(spark, sink, _RECORD_SCHEMA, ["product_url"])


def stream_folders(base: str) -> dict[str, str]:
    """Checkpoint, landing and sink folders of one job under ``base``."""
    return {name: os.path.join(base, name) for name in ("checkpoint", "land", "sink")}
