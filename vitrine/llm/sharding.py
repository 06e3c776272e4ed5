"""Shards of near-equal size through a fixed set of virtual slots.

A record's id is hashed to one of 4,096 slots, for good. A small map, kept as a
versioned table, says which shard holds each slot. Rebalancing measures the
bytes per slot and edits the map, so records move only with their slot.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import scratch_path

SLOTS = 4096
SHARDS = 24
# Bytes that every record takes besides its text.
RECORD_BYTES = 8
# Rebalancing stops when the fullest and the emptiest shard are this close, as a share of the mean.
SPREAD = 0.0005

MAP_SCHEMA = "virtual_slot int, shard int"


def virtual_slot(doc_id: str = "doc_id", text: str = "text"):
    """The slot of a record, by its id or, where it has none, by its text."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.col(text))), F.lit(SLOTS)).cast("int")


def even_map(shards: int = SHARDS) -> np.ndarray:
    """The first map: slots dealt to shards in turn."""
    return np.arange(SLOTS) % shards


def rebalanced(slot_map: np.ndarray, slot_bytes: np.ndarray, shards: int = SHARDS, spread: float = SPREAD) -> np.ndarray:
    """``slot_map`` edited so that all shards hold about the same bytes.

    Again and again the fullest shard gives the emptiest a slot, or trades one for a
    smaller one, whichever comes closest to halving their difference. It ends when
    they are close enough or no such edit helps.
    """
    slot_map = slot_map.copy()
    load = np.bincount(slot_map, weights=slot_bytes, minlength=shards)
    while (gap := load.max() - load.min()) > spread * load.mean():
        full, empty = int(load.argmax()), int(load.argmin())
        give = np.flatnonzero((slot_map == full) & (slot_bytes > 0))
        take = np.flatnonzero((slot_map == empty) & (slot_bytes > 0))
        moved = slot_bytes[give][:, None] - np.r_[0, slot_bytes[take]][None, :]
        helps = (moved > 0) & (moved < gap)
        if not helps.any():
            break
        a, b = np.unravel_index(np.where(helps, np.abs(moved - gap / 2), np.inf).argmin(), moved.shape)
        slot_map[give[a]] = empty
        if b:
            slot_map[take[b - 1]] = full
        load[full] -= moved[a, b]
        load[empty] += moved[a, b]
    return slot_map


def store_map(spark: SparkSession, slot_map: np.ndarray, path: str, version: int) -> None:
    """Add a version of the map to the table at ``path``; no version is overwritten."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(slot_map)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """(virtual_slot, shard) of one version."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def latest_version(spark: SparkSession, path: str) -> int:
    """The newest version of the map stored at ``path``, 0 if there is none."""
    try:
        versions = spark.read.schema(f"{MAP_SCHEMA}, version int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return versions.agg(F.max("version")).first()[0] or 0


def sharded(docs: DataFrame, shards: int = SHARDS, map_path: str | None = None) -> DataFrame:
    """Where every record goes, by the law ``bytes``: shards of near-equal size.

    Returns doc_id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``law``,
    ``shard``, ``slot`` (the record's place in its shard, gapless from 0),
    ``grown_shard`` (null under this law) and ``virtual_slot``. A null text has no
    bytes and checksum 0. Repeated rows are records of their own; an empty table
    gives no rows; other columns are ignored. The newest map under ``map_path`` is edited
    and stored as the next version, so that records move only to even out the shards; where there is
    none, an even one is stored first. By default the maps lie in the checkpoint folder.
    """
    spark = docs.sparkSession
    map_path = map_path or scratch_path(spark, "slot-map")
    records = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), virtual_slot().alias("virtual_slot"))
    # At most one row for each of the 4,096 slots reaches the driver.
    use = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records")).collect()
    slot_bytes, slot_records = np.zeros(SLOTS), np.zeros(SLOTS, dtype=np.int64)
    for row in use:
        slot_bytes[row["virtual_slot"]], slot_records[row["virtual_slot"]] = row["bytes"], row["records"]
    version = latest_version(spark, map_path)
    if version:
        stored = dict(read_map(spark, map_path, version).collect())
        # Slots of shards that are no more are dealt anew.
        first = np.array([stored[slot] if stored[slot] < shards else slot % shards for slot in range(SLOTS)])
    else:
        first, version = even_map(shards), 1
        store_map(spark, first, map_path, version)
    slot_map, version = rebalanced(first, slot_bytes, shards), version + 1
    store_map(spark, slot_map, map_path, version)
    # The records of a shard's slots follow one another.
    before = np.zeros(SLOTS, dtype=np.int64)
    for shard in range(shards):
        own = np.flatnonzero(slot_map == shard)
        before[own] = np.cumsum(slot_records[own]) - slot_records[own]
    starts = spark.createDataFrame([(k, int(n)) for k, n in enumerate(before)], "virtual_slot int, before long")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        records.withColumn("place", place)
        .join(F.broadcast(read_map(spark, map_path, version).join(starts, "virtual_slot")), "virtual_slot")
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                (F.col("before") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
    )
