"""Fixity audit of two copies of a web archive by hash trees.

Every record is hashed. The hashes of the records that start in one range of
offsets are hashed together, in order, then those of sixteen neighbouring
ranges, and so on up to one root per archive file. Copies with equal roots are
equal; elsewhere only the branches that differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitrine.llm.frames import saved

# Bytes of an archive file under the lowest range, and ranges under the next one.
RANGE_BYTES = 1 << 16
FAN_OUT = 16


def record_index(records: DataFrame) -> DataFrame:
    """(archive, record_id, offset, length, digest) of (archive, record_id, content).

    The records of an archive file follow one another by record_id. Contents are
    hashed where they are read and take no part in the shuffle. Null content is
    empty; rows without an archive or record_id are no records and are left out.
    Offsets add up over ranges of records, so that an archive of any size spreads
    over many tasks.
    """
    content = F.coalesce(F.col("content").cast("binary"), F.lit("").cast("binary"))
    sized = records.where("archive IS NOT NULL AND record_id IS NOT NULL").select(
        "archive", "record_id", F.octet_length(content).cast("long").alias("length"), F.sha2(content, 256).alias("digest"))
    ordered = saved(
        sized.repartitionByRange("archive", "record_id", "digest").withColumn("part", F.spark_partition_id()), "record-sizes")

    def before(total: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = ordered.groupBy("archive", "part").agg(F.sum("length").alias("bytes"))
    parts = parts.select("archive", "part", before("bytes", Window.partitionBy("archive").orderBy("part")).alias("start"))
    inside = before("length", Window.partitionBy("archive", "part").orderBy("record_id", "digest"))
    return ordered.withColumn("inside", inside).join(parts, ["archive", "part"]).select(
        "archive", "record_id", "length", "digest", (F.col("start") + F.col("inside")).alias("offset"))


def _joined(*parts: str) -> Column:
    """Hash of the ordered children of a node, each with its place and number."""
    child = F.struct(*parts)
    return F.sha2(F.to_json(F.array_sort(F.collect_list(child))), 256)


def hash_tree(index: DataFrame) -> list[DataFrame]:
    """Levels of the tree of (archive, offset, record_id, length, digest) rows.

    The first level has the records; level k above it has (archive, range, digest)
    with ranges of ``RANGE_BYTES * FAN_OUT ** (k - 1)`` bytes; the last has one
    range per archive file. A row that repeats counts in its node's hash.
    """
    leaves = saved(index.groupBy("archive", "offset", "record_id", "length", "digest").agg(F.count(F.lit(1)).alias("copies")), "records")
    levels = [leaves]
    nodes = leaves.groupBy("archive", F.expr(f"offset div {RANGE_BYTES}").alias("range")).agg(
        _joined("offset", "record_id", "length", "digest", "copies").alias("digest"))
    while True:
        levels.append(saved(nodes, "ranges"))
        if not (levels[-1].agg(F.max("range")).first()[0] or 0):
            return levels
        nodes = levels[-1].groupBy("archive", F.expr(f"range div {FAN_OUT}").alias("up")).agg(
            _joined("range", "digest").alias("digest")).withColumnRenamed("up", "range")


def _as_high(levels: list[DataFrame], height: int) -> list[DataFrame]:
    """The tree with its roots repeated up to ``height`` levels, as a larger copy has them."""
    while len(levels) < height:
        levels = [*levels, levels[-1].groupBy("archive", F.expr(f"range div {FAN_OUT}").alias("up")).agg(
            _joined("range", "digest").alias("digest")).withColumnRenamed("up", "range")]
    return levels


def _placed(index: DataFrame, places: DataFrame) -> DataFrame:
    """``index`` with every record at its place, or where it lies if it has none."""
    return index.select("archive", "record_id", "offset", "length", "digest").join(places, ["archive", "record_id"], "left").withColumn(
        "offset", F.coalesce("place", "offset")).drop("place")


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two copies of an archive differ.

    Both take (archive, offset, record_id, length, digest) rows, as from
    ``record_index`` or a stored index. Returns archive, offset, record_id, ``finding``
    (``changed``, ``missing`` from the replica, or ``extra`` in it) and both digests.
    Equal copies, two empty ones included, give no rows. Other columns are ignored.

    A lost or shortened record moves all that follow it in its file, so the records of
    both copies are compared at the offset where the primary first has their
    record_id, and ``offset`` is that one; only an extra record has its own.
    """
    places = saved(primary.groupBy("archive", "record_id").agg(F.min("offset").alias("place")), "record-places")
    left, right = hash_tree(_placed(primary, places)), hash_tree(_placed(replica, places))
    height = max(len(left), len(right))
    left, right = _as_high(left, height), _as_high(right, height)
    suspects = None
    for level in range(height - 1, 0, -1):
        ours, theirs = left[level], right[level]
        if suspects is not None:
            up = F.expr(f"range div {FAN_OUT}")
            ours, theirs = (x.withColumn("up", up).join(suspects, ["archive", "up"], "left_semi").drop("up") for x in (ours, theirs))
        differ = ours.withColumnRenamed("digest", "ours").join(theirs.withColumnRenamed("digest", "theirs"), ["archive", "range"], "full")
        suspects = saved(differ.where("NOT ours <=> theirs").select("archive", F.col("range").alias("up")), "suspects")
    keys = ["archive", "offset", "record_id"]
    ours, theirs = (
        tree[0].withColumn("up", F.expr(f"offset div {RANGE_BYTES}")).join(suspects, ["archive", "up"], "left_semi")
        .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("digest", "length", "copies"))).alias(name))
        for tree, name in ((left, "ours"), (right, "theirs")))
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return ours.join(theirs, keys, "full").where("NOT ours <=> theirs").select(
        *keys, finding.alias("finding"), F.get("ours", F.lit(0))["digest"].alias("digest"), F.get("theirs", F.lit(0))["digest"].alias("replica_digest"))
