"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set when over half of its word shingles
have that bit set in their hash, so documents that share most shingles differ
in few bits. Close pairs are found by the pigeonhole rule: cut the 64 bits into
blocks; fingerprints at most ``max_bits`` apart agree in at least
``blocks - max_bits`` whole blocks, so joining on every choice of that many
blocks misses none. The Hamming distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import saved
from vitrine.llm.linking import connected_components, link_within_buckets

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 6
HASH_SEED = 42
# Shingles hashed before their bits are counted; bounds the memory of a long text.
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 without any word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Repeated shingles count each time; a text shorter than a shingle is one.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    total, ones = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    while len(part := np.fromiter(islice(hashes, SLICE), dtype="<u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document that has an id, ``fp`` as a signed long."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), dtype=np.uint64, count=len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps.view(np.int64)})

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInPandas(hashed, "doc_id long, fp long")


def _block_masks(blocks: int, max_bits: int) -> list[int]:
    """A mask for every choice of ``blocks - max_bits`` of the blocks of 64 bits."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    single = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(single, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    blocks: int = BLOCKS) -> DataFrame:
    """Group documents whose fingerprints are linked: (doc_id, fingerprint, component_id).

    ``fingerprint`` is 16 lower-case hex digits and ``component_id`` the
    smallest doc_id that links reach. Equal fingerprints are one node, so copies
    cost nothing beyond their own row. Texts that are null or have no word share
    fingerprint 0 and link like any other. Rows without a doc_id are left out; a
    repeated doc_id gives a row each time; an empty table gives no rows. Other
    columns of ``docs`` are ignored. More blocks make smaller buckets and more
    of them: choose 7 for billions of distinct fingerprints.
    """
    if not max_bits < blocks:
        raise ValueError("blocks must exceed max_bits")
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    keys = [F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(mask))) for k, mask in enumerate(_block_masks(blocks, max_bits))]
    members = nodes.select("id", "fp", F.lit(1).cast("long").alias("weight"), F.explode(F.array(*keys)).alias("bucket"))

    def match(fp: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(fp[left] ^ fp[right]) <= max_bits

    def cross(fp: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(fp[left][:, None] ^ fp[right][None, :]) <= max_bits

    links = link_within_buckets(members, lambda rows: rows["fp"].to_numpy().view(np.uint64), match, cross)
    groups = connected_components(links, "id", "other")
    component = saved(
        nodes.join(groups, "id", "left").select("fp", F.coalesce("component_id", "id").alias("component_id")),
        "fingerprint-groups",
    )
    return prints.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
