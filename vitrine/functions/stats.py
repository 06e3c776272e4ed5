"""Exact order statistics and global row numbers without a single-task step.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window without ``partitionBy`` moves all rows to one
task. These helpers give the same answers with bounded driver and task memory:
only one total per partition and the values asked for reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Exact linearly interpolated quantiles of the non-NULL values of a column.

    The same definition as pandas' ``quantile`` and Spark's ``percentile``:
    position ``p * (n - 1)`` between the two neighbouring order statistics, so
    the median of an even count is the mean of the middle two.

    Values are counted, and the counts sorted over range partitions. The driver
    sees one total per partition and the order statistics asked for; each of them
    is found by running totals inside its own partition.
    """
    checkpoint_dir(df.sparkSession)
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = (
        values.groupBy("v").agg(F.count(F.lit(1)).alias("c")).repartitionByRange("v")
        .withColumn("part", F.spark_partition_id()).checkpoint()
    )
    parts = counts.groupBy("part").agg(F.sum("c").alias("n")).orderBy("part").collect()
    total = sum(r["n"] for r in parts)
    if not total:
        return [None for _ in probs]
    ranks = sorted({k for p in probs for k in (math.floor(p * (total - 1)), math.ceil(p * (total - 1)))})
    before, wanted = 0, []
    for r in parts:
        wanted += [(r["part"], k - before, k) for k in ranks if before <= k < before + r["n"]]
        before += r["n"]
    upto = F.sum("c").over(Window.partitionBy("part").orderBy("v"))
    running = counts.where(F.col("part").isin([part for part, _, _ in wanted])).withColumn("upto", upto)
    hits = [F.when((F.col("part") == part) & (F.col("upto") > k) & (F.col("upto") - F.col("c") <= k), F.lit(rank))
            for part, k, rank in wanted]
    found = running.select("v", F.explode(F.array_compact(F.array(*hits))).alias("rank")).collect()
    at = {r["rank"]: r["v"] for r in found}

    def quantile(p: float) -> float:
        low, high = at[math.floor(p * (total - 1))], at[math.ceil(p * (total - 1))]
        return low if low == high else low + (high - low) * (p * (total - 1) % 1)

    return [quantile(p) for p in probs]


def global_row_number(df: DataFrame, order, name: str = "row_no") -> DataFrame:
    """1-based position of each row in the total order given by ``order``
    (a column name, or a list of names or sort columns such as
    ``F.col("x").desc()``).

    Rows are range-partitioned on the order and sorted inside each
    partition; a partition's offset is the row count of the partitions before
    it (one row per partition, a table with a proven size bound), so no step
    holds more than one partition. The ranked rows are checkpointed before the
    offsets are taken, so a recomputed task cannot renumber them.
    """
    keys = [order] if isinstance(order, str) else list(order)
    keys = [F.col(k) if isinstance(k, str) else k for k in keys]
    checkpoint_dir(df.sparkSession)
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .persist()
    )
    # Kept in memory first so that writing the checkpoint does not compute
    # the ranked rows a second time; released once they are on storage.
    ordered = numbered.checkpoint(eager=True)
    numbered.unpersist()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )
