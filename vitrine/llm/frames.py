"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import scratch_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor never repeats the work before it, and
    gives the planner the table's true size when it chooses a join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that starts with ``base`` and that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name
