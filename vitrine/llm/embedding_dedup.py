"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors are projected on random Gaussian directions, and each projection is
quantised to steps of ``STEP``. Some quantised projections together make a
bucket; close vectors share one in at least one of several tables. Only vectors
that share a bucket are compared, by their exact cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import saved
from vitrine.llm.linking import connected_components, link_within_buckets

MIN_COSINE = 0.98
# At cosine 0.98 two vectors share a bucket of one table with chance 0.26, and one
# of some table with chance 0.9999; at cosine 0.2 one of some table with chance 0.001.
TABLES = 32
PROJECTIONS = 16
STEP = 2.0


class Vectors(NamedTuple):
    """Rows of a cell as arrays: unit vectors, their bucket in every table, the table
    at hand, and a code of label and length that linked vectors share."""

    unit: np.ndarray
    keys: np.ndarray
    table: np.ndarray
    kind: np.ndarray


@lru_cache(maxsize=8)
def _projections(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions, offsets and mixing factors for vectors of ``size`` numbers."""
    random = np.random.default_rng(size)
    width = TABLES * PROJECTIONS
    factors = random.integers(1, 1 << 62, size=(TABLES, PROJECTIONS), dtype=np.int64) * 2 + 1
    return random.standard_normal((size, width)), random.uniform(0, STEP, width), factors


def bucket_keys(unit: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in every table."""
    directions, offsets, factors = _projections(unit.shape[1])
    steps = np.floor((unit @ directions + offsets) / STEP).astype(np.int64)
    keys = (steps.reshape(len(unit), TABLES, PROJECTIONS) * factors).sum(axis=2)
    return (keys ^ (keys >> 32)).astype(np.int32)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, by their largest number first so
    that the squares of very large or small ones stay finite."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label at ``min_cosine`` or closer: (vec_id, n_links, component_id, kept).

    ``n_links`` counts the rows linked directly, ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` marks that row. Vectors link with nothing
    if they or their label are null, if they are zero, or if they hold a null or a
    number that is not finite; nor do vectors of different length link. Equal
    vectors are compared once, however many rows have them. Repeated rows count as
    rows of their own; other columns are ignored; an empty table gives no rows.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    usable = F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    distinct = (
        rows.where(usable & F.col("vec_id").isNotNull())
        .groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"))
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["embedding"].map(len)):
                keys = bucket_keys(unit_vectors(np.stack(part["embedding"].to_numpy())))
                yield pd.DataFrame({"id": part["id"], "weight": part["weight"], "label": part["label"],
                                    "vector": part["embedding"], "keys": list(keys)})

    kind = embeddings.schema["embedding"].dataType.simpleString()
    nodes = saved(distinct.mapInPandas(hashed, f"id long, weight long, label long, vector {kind}, keys array<int>"), "vectors")
    members = nodes.select("id", "weight", F.posexplode("keys").alias("table", "key"), "label", F.size("vector").alias("size")).select(
        "id", "weight", "table", F.xxhash64("label", "size", "table", "key").alias("bucket"))

    def prepare(part: pd.DataFrame) -> Vectors:
        sizes = part["vector"].map(len).to_numpy()
        vectors = np.zeros((len(part), sizes.max()))
        for row, vector in enumerate(part["vector"]):
            vectors[row, :len(vector)] = vector
        return Vectors(unit_vectors(vectors), np.stack(part["keys"].to_numpy()), part["table"].to_numpy(),
                       np.stack([part["label"].to_numpy(), sizes], axis=1))

    def match(v: Vectors, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # A pair counts in the first table that has it in one bucket.
        met = ((v.keys[left] == v.keys[right]) & (np.arange(TABLES) < v.table[left][:, None])).any(axis=1)
        close = np.einsum("ij,ij->i", v.unit[left], v.unit[right]) >= min_cosine
        return close & ~met & (v.kind[left] == v.kind[right]).all(axis=1)

    def cross(v: Vectors, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        linked = v.unit[left] @ v.unit[right].T >= min_cosine
        for table in range(v.table[left[0]]):
            linked &= v.keys[left, table][:, None] != v.keys[right, table][None, :]
        return linked & (v.kind[left][:, None] == v.kind[right][None, :]).all(axis=2)

    links = saved(link_within_buckets(members, prepare, match, cross, nodes.drop("weight")), "vector-links")
    groups = connected_components(links, "id", "other")
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = saved(
        distinct.join(linked, "id", "left").join(groups, "id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id")),
        "vector-groups",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
