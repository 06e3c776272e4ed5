"""Links between rows that share a bucket, and the groups these links form.

``link_within_buckets`` compares the rows of each bucket without ever emitting
all their pairs: a large bucket is cut into chunks, each pair of chunks is a
cell of bounded size, and a cell returns one row per linked member.
``connected_components`` joins the links into groups by star contraction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import saved

# Members per chunk of a large bucket; a cell compares two chunks at most.
CHUNK_ROWS = 512
# Cells up to this size are compared all at once, shift by shift.
SMALL_CELL = 24

LINKS_SCHEMA = "id long, other long, links long"

# prepare(rows) turns the rows' own columns into whatever the next two compare.
Prepare = Callable[[pd.DataFrame], Any]
# match(prepared, left, right) says which of the row pairs (left[i], right[i]) link.
Match = Callable[[Any, np.ndarray, np.ndarray], np.ndarray]
# cross(prepared, left, right) is the matrix of links of all left with all right rows.
Cross = Callable[[Any, np.ndarray, np.ndarray], np.ndarray]


def link_within_buckets(members: DataFrame, prepare: Prepare, match: Match, cross: Cross,
                        payload: DataFrame | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Links among the rows that share a bucket: (id, other, links).

    ``members`` has ``bucket``, ``id``, ``weight`` (rows that the member stands
    for) and whatever columns ``prepare`` reads; wide ones come from ``payload``, by
    id, and travel only with members that share their bucket. Each returned row says
    that ``id`` is in one group with ``other``; the ``links`` of an id add up
    to the weights of the members that it links with. A bucket of m members is
    compared in cells of at most two chunks, each a unit of its own for Spark.
    """
    sizes = saved(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "bucket-sizes")
    chunks = F.ceil(F.col("_n") / F.lit(chunk_rows)).cast("int")
    cells = (
        members.join(sizes, "bucket")
        .withColumn("_chunks", chunks)
        .withColumn("_chunk", F.pmod(F.xxhash64("id", F.lit("chunk")), F.col("_chunks")).cast("int"))
        .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        .withColumn("_lo", F.least("_chunk", "_with"))
        .withColumn("_hi", F.greatest("_chunk", "_with"))
        .drop("_n", "_chunks", "_with")
    )
    if payload is not None:
        cells = cells.join(payload, "id")
    cells = cells.repartition("bucket", "_lo", "_hi").sortWithinPartitions("bucket", "_lo", "_hi")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cell = rows[["bucket", "_lo", "_hi"]].to_numpy()
            last = int(np.flatnonzero((cell != cell[-1]).any(axis=1)).max(initial=-1)) + 1
            if last:
                yield _linked(rows.iloc[:last].reset_index(drop=True), prepare, match, cross)
            rest = rows.iloc[last:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield _linked(rest, prepare, match, cross)

    return cells.mapInPandas(link, LINKS_SCHEMA)


def _linked(rows: pd.DataFrame, prepare: Prepare, match: Match, cross: Cross) -> pd.DataFrame:
    """The links in some whole cells, whose rows lie next to each other."""
    ids, weight = rows["id"].to_numpy(), rows["weight"].to_numpy()
    chunk = rows["_chunk"].to_numpy()
    within = rows["_lo"].to_numpy() == rows["_hi"].to_numpy()
    cell = rows[["bucket", "_lo", "_hi"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]).any(axis=1)])
    sizes = np.diff(np.r_[starts, len(rows)])
    number = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    prepared, out = prepare(rows), []
    for shift in range(1, int(sizes[sizes <= SMALL_CELL].max(initial=0))):
        a = np.flatnonzero((number[:-shift] == number[shift:]) & small[:-shift])
        b = a + shift
        keep = within[a] | (chunk[a] != chunk[b])
        a, b = a[keep], b[keep]
        if len(a):
            hit = match(prepared, a, b)
            a, b = a[hit], b[hit]
            out += [(ids[a], ids[b], weight[b]), (ids[b], ids[a], weight[a])]
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        span = np.arange(start, start + size)
        if within[start]:
            left = right = span
        else:
            left, right = span[chunk[span] == chunk[start]], span[chunk[span] != chunk[start]]
        if not len(left) or not len(right):
            continue
        linked = cross(prepared, left, right)
        if within[start]:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(rows), dtype=np.int64)
        links[left] += linked @ weight[right]
        if not within[start]:
            links[right] += weight[left] @ linked
        group = _local_groups(ids, left, right, linked)
        found = span[links[span] > 0]
        out.append((ids[found], group[found - start], links[found]))
    if not out:
        return pd.DataFrame({"id": [], "other": [], "links": []}, dtype="int64")
    return pd.DataFrame({name: np.concatenate([x[k] for x in out]).astype("int64")
                         for k, name in enumerate(("id", "other", "links"))})


def _local_groups(ids: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Smallest id that each row of a cell reaches inside the cell."""
    base = min(left[0], right[0])
    size = max(left[-1], right[-1]) - base + 1
    group, most = ids[base:base + size].copy(), np.iinfo(np.int64).max
    left, right = left - base, right - base
    while True:
        before = group.copy()
        group[left] = np.minimum(group[left], np.where(linked, group[right][None, :], most).min(axis=1))
        group[right] = np.minimum(group[right], np.where(linked, group[left][:, None], most).min(axis=0))
        if (group == before).all():
            return group


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest id reachable from every id that has a link: (id, component_id).

    Alternates two star steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest id it sees. Minima are
    aggregated before the shuffle and written down before they are joined, so
    that Spark may split the join at a node with very many neighbours.
    """
    edges = saved(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u <> v").distinct(),
        "links",
    )
    state = _digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = saved(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "lowest")
        large = saved(
            both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
            "large-star",
        )
        lowest = saved(large.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        small = (
            large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v")))
        )
        edges = saved(small.distinct(), "small-star")
        before, state = state, _digest(edges)
        if before == state:
            break
    pairs = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return pairs.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())


def _digest(edges: DataFrame) -> tuple:
    """A fingerprint of a set of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
