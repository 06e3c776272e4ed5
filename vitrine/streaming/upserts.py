"""Keyed upserts for micro-batch sinks: delta folders per batch id, read back
as the latest row per key, and folded into one base table from time to time."""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


WRITES = StructType([StructField("batch_id", LongType(), True), StructField("write_id", StringType(), True)])
# The log of writes lies in a folder for every so many batches, so that a reader opens the latest ones only.
BATCHES_PER_LOG = 64
_LOG = StructType([*WRITES.fields, StructField("log", LongType(), True)])


def delta_path(sink: str, batch_id: int, write_id: str) -> str:
    """The folder of one attempt at writing a micro-batch."""
    return os.path.join(sink, f"batch_id={int(batch_id)}", f"write_id={write_id}")


def write_delta(df: DataFrame, sink: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows into a folder of its own. A replayed
    batch writes the same rows again into a newer folder; readers use only the
    newest finished write of each batch, so a replay never
    duplicates or changes rows and nothing is ever deleted. A write is finished
    once the sink's log of writes has it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    write_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer.parquet(delta_path(sink, batch_id, write_id))
    entry = df.sparkSession.createDataFrame([(int(batch_id), write_id)], WRITES)
    entry.coalesce(1).write.mode("append").parquet(os.path.join(sink, "writes", f"log={int(batch_id) // BATCHES_PER_LOG}"))


def finished_writes(spark: SparkSession, sink: str, upto: int | None = None, after: int | None = None) -> dict[int, str]:
    """The newest finished write of each batch (optionally after one batch and up to
    another): one entry per micro-batch, read from the log without opening any delta."""
    try:
        log = spark.read.schema(_LOG).parquet(os.path.join(sink, "writes"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if upto is not None:
        log = log.where(F.col("batch_id") <= F.lit(int(upto)))
    if after is not None:
        log = log.where((F.col("log") >= F.lit(after // BATCHES_PER_LOG)) & (F.col("batch_id") > F.lit(after)))
    return dict(log.groupBy("batch_id").agg(F.max("write_id")).collect())


def last_fold(spark: SparkSession, sink: str, upto: int | None = None) -> tuple[int, str] | None:
    """The last batch that a finished fold holds (at most ``upto``), and that fold's folder.

    Known from the names of the folds' marks, which are listed but never opened."""
    try:
        marks = spark.read.schema("upto long, write_id string, done boolean").parquet(os.path.join(sink, "folds")).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    folds = [re.search(r"upto=(-?\d+)/write_id=([^/]+)/", mark) for mark in marks]
    known = [(int(x[1]), x[2]) for x in folds if upto is None or int(x[1]) <= upto]
    return max(known, default=None)


def fold_deltas(spark: SparkSession, sink: str, schema: StructType, keys: list[str]) -> int | None:
    """Fold all finished writes into one base table; returns the last batch it holds.

    The base is a new folder that counts once its mark is written, and nothing is deleted.
    So readers that started before go on undisturbed, a fold that stops half-way changes
    nothing and the next one does its work, and writes that arrive meanwhile stay
    deltas of their own. Without new writes there is nothing to do.
    """
    last = last_fold(spark, sink)
    new = finished_writes(spark, sink, after=last[0] if last else None)
    if not new:
        return last[0] if last else None
    upto, write_id = max(new), f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows = latest_by_key(read_deltas(spark, sink, schema, upto), keys, keep_batch=True)
    rows.write.mode("errorifexists").parquet(os.path.join(sink, "base", write_id))
    mark = spark.createDataFrame([(True,)], "done boolean").coalesce(1)
    mark.write.mode("errorifexists").parquet(os.path.join(sink, "folds", f"upto={upto}", f"write_id={write_id}"))
    return upto


def read_deltas(spark: SparkSession, sink: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """All delta rows with their ``batch_id`` (optionally up to a batch); of folded ones, those that the fold kept."""
    full = StructType([*schema.fields, *WRITES.fields])
    fold = last_fold(spark, sink, upto)
    paths = [delta_path(sink, *write) for write in finished_writes(spark, sink, upto, fold[0] if fold else None).items()]
    rows = spark.read.schema(full).option("basePath", sink).parquet(*paths) if paths else spark.createDataFrame([], full)
    rows = rows.drop("write_id")
    if fold:
        base = spark.read.schema(StructType([*schema.fields, WRITES["batch_id"]])).parquet(os.path.join(sink, "base", fold[1]))
        return base.unionByName(rows) if paths else base
    return rows


def latest_by_key(deltas: DataFrame, keys: list[str], present_col: str | None = None, keep_batch: bool = False) -> DataFrame:
    """The newest delta row per key (largest batch id), with that id if ``keep_batch``; with
    ``present_col``, keys whose newest row is a deletion marker are dropped."""
    values = [c for c in deltas.columns if c not in keys and c != "batch_id"]
    latest = deltas.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"), F.max("batch_id").alias("batch_id"))
    out = latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], *(["batch_id"] if keep_batch else []))
    if present_col:
        out = out.where(F.col(present_col)).drop(present_col)
    return out
