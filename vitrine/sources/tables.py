"""Parquet tables with declared schemas, and snapshot writes.

Each stage of the catalog reads one snapshot and writes a new one; nothing is
ever rewritten in place, so a failed stage leaves the previous snapshot valid
and a rerun starts from the same input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.session import ensure_result_settings, scratch_path


def table_path(root: str, name: str) -> str:
    """Location of a table below a data folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the catalog tables with its declared schema.

    Declaring the schema skips inference and keeps column types stable even
    when a file was written with wider or narrower types; Parquet still
    prunes columns and pushes filters down to the scan.
    """
    ensure_result_settings(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_products_jdbc(spark: SparkSession, url: str, table: str, lower: int, upper: int,
                       partitions: int, properties: dict | None = None) -> DataFrame:
    """Read the product table from a database in ``partitions`` parallel
    range queries on ``product_id`` (between ``lower`` and ``upper``), cast
    to the declared schema. Filters and column selections on the result are
    pushed into the queries."""
    raw = spark.read.jdbc(url, table, column="product_id", lowerBound=lower, upperBound=upper,
                          numPartitions=partitions, properties=properties or {})
    return raw.select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) if f.name in raw.columns
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.PRODUCTS.fields
    ])


def read_seeds(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the shop list (site URL, collection URL, shop name) as typed.

    CSV files must have a header row; every field is read as text.
    """
    reader = spark.read.schema(schemas.SHOP_SHEET)
    if fmt == "csv":
        return reader.option("header", True).option("multiLine", True).csv(path)
    return reader.format(fmt).load(path)


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a new Parquet snapshot and return its path.

    The default mode refuses to overwrite: a snapshot is never written over
    the one being read.
    """
    df.write.mode(mode).parquet(path)
    return path


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back."""
    path = write_snapshot(df, scratch_path(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_new_ids(stored: DataFrame, added: DataFrame, key: str) -> None:
    """Fail when an id of ``added`` is taken by a stored row or occurs twice."""
    assert_unique(added, key)
    if stored.join(added.select(key), key, "left_semi").limit(1).count():
        raise ValueError(f"new values of {key} are already in use")


def assert_unique(df: DataFrame, key: str | list[str]) -> None:
    """Fail when a key value occurs twice (one aggregate job, nothing collected)."""
    keys = [key] if isinstance(key, str) else list(key)
    dupes = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"duplicate values of {keys} in written table")


def append_rows(rows: DataFrame, target: str, key: str = "product_id") -> str:
    """Append new rows to a Parquet table without rewriting existing files,
    then check that ``key`` is still unique across the whole table."""
    rows.write.mode("append").parquet(target)
    assert_unique(rows.sparkSession.read.parquet(target), key)
    return target
