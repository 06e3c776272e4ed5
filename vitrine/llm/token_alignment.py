"""Tokens of two tokenizers aligned by the bytes that they cover.

Both tokenizers cut the same bytes, so every token start lies in one token of the other
side, which an as-of merge over the starts finds. The union of both directions has
every overlapping pair once, and where both sides have a token start a new group
begins. Counting in how many documents two ids overlap tells which id of one vocabulary
stands best for which of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitrine.llm.bpe import TOKENIZER_FILE, tokenizer
from vitrine.llm.curve_packing import text_ids
from vitrine.llm.frames import saved

PIECE_FILE = "piece_bpe_32k.model"
# Characters aligned at once; bounds the memory of a batch of long texts.
BATCH_CHARS = 1 << 20

ALIGNED_SCHEMA = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                  "pairs array<long>, times array<int>")


class Side(NamedTuple):
    """One tokenizer's tokens of some texts: ids, where each starts, and how many each text has."""

    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ids: list[np.ndarray], lengths: np.ndarray) -> Side:
        joined = np.concatenate([np.zeros(0, dtype=np.int64), *ids]).astype(np.int64)
        sizes = lengths[joined]
        return cls(joined, np.cumsum(sizes) - sizes, np.array([len(x) for x in ids], dtype=np.int64))


class Alignment(NamedTuple):
    """Overlapping tokens as places in ``left`` and ``right``, and which tokens begin a group."""

    left: np.ndarray
    right: np.ndarray
    left_begins: np.ndarray
    right_begins: np.ndarray


def align(left: Side, right: Side) -> Alignment:
    """Tokens that overlap, in texts whose bytes follow one another on both sides.

    A start counts from the first text on, so it names the document as well as the place in it.
    """
    a = pd.DataFrame({"start": left.starts, "left": np.arange(len(left.ids))})
    b = pd.DataFrame({"start": right.starts, "right": np.arange(len(right.ids))})
    under, over = pd.merge_asof(a, b, on="start")["right"].to_numpy(), pd.merge_asof(b, a, on="start")["left"].to_numpy()
    left_begins, right_begins = right.starts[under] == left.starts, left.starts[over] == right.starts
    # Tokens that start together are found in both directions and kept from the first.
    more = np.flatnonzero(~right_begins)
    return Alignment(np.r_[a["left"].to_numpy(), over[more]], np.r_[under, more], left_begins, right_begins)


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[SentencePieceProcessor, list[bytes], np.ndarray]:
    """The piece model with the bytes that every piece stands for."""
    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    pieces = [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
    return model, pieces, np.array([len(x) for x in pieces])


@lru_cache(maxsize=4)
def _decimals(size: int) -> np.ndarray:
    """Every id up to ``size`` in decimal digits, with zero bytes up to a fixed width and one more."""
    width = len(str(size - 1)) + 1
    return np.frombuffer(b"".join(str(k).encode().ljust(width, b"\0") for k in range(size)), dtype=np.uint8).reshape(size, width)


def group_texts(left: Side, right: Side, found: Alignment) -> list[bytes]:
    """Each text's groups in order, as in ``a1,a2|b1;a3|b2,b3``."""
    firsts = [np.flatnonzero(x) for x in (found.left_begins, found.right_begins)]
    group_a, group_b = (np.cumsum(x) - 1 for x in (found.left_begins, found.right_begins))
    # A group's left tokens come after the right ones of all groups before it.
    at_a = np.arange(len(left.ids)) + firsts[1][group_a]
    at_b = np.arange(len(right.ids)) + np.r_[firsts[0], len(left.ids)][group_b + 1]
    ids = np.empty(len(at_a) + len(at_b), dtype=np.int64)
    ids[at_a], ids[at_b] = left.ids, right.ids
    marks = np.full(len(ids), ord(","), dtype=np.uint8)
    marks[at_a[np.r_[firsts[0], len(at_a)][1:] - 1]] = ord("|")
    marks[at_b[np.r_[firsts[1], len(at_b)][1:] - 1]] = ord(";")
    shown = _decimals(max(int(ids.max()) + 1, 1 << 16))[ids]
    ends = np.cumsum((shown != 0).sum(axis=1) + 1)
    shown[:, -1] = marks
    text = shown[shown != 0].tobytes()
    stops = np.r_[0, ends][np.cumsum(left.counts + right.counts)]
    return [text[start:max(start, stop - 1)] for start, stop in zip(np.r_[0, stops[:-1]], stops)]


def _aligned_texts(texts: list[str | None], a_path: str, b_path: str) -> dict[str, list]:
    """The columns of some texts' rows, but for their ids."""
    lengths = tokenizer(a_path).lengths
    model, pieces, piece_lengths = _pieces(b_path)
    a_ids, b_ids, none = [], [], np.zeros(0, dtype=np.int64)
    for text, b in zip(texts, model.encode([x or "" for x in texts], num_threads=1)):
        # The piece model may change a text; such texts have no common bytes to align by.
        same = bool(text) and b"".join(map(pieces.__getitem__, b)) == b" " + text.encode()
        a_ids.append(text_ids(f" {text}", a_path, special=False) if same else none)
        b_ids.append(np.array(b, dtype=np.int64) if same else none)
    left, right = Side.of(a_ids, lengths), Side.of(b_ids, piece_lengths)
    rows = {"n_a": left.counts, "n_b": right.counts}
    if not len(left.ids):
        empty = [[] for _ in texts]
        return rows | {"n_groups": left.counts, "n_links": left.counts, "groups_sha256": [""] * len(texts), "pairs": empty, "times": empty}
    found = align(left, right)
    doc = np.repeat(np.arange(len(texts)), left.counts)
    rows["n_groups"] = np.bincount(doc[found.left_begins], minlength=len(texts))
    rows["n_links"] = np.bincount(doc[found.left], minlength=len(texts))
    rows["groups_sha256"] = [hashlib.sha256(x).hexdigest() if x else "" for x in group_texts(left, right, found)]
    # The linked id pairs of each text, each once with the times that it occurs.
    b_size = len(pieces)
    code = (doc[found.left] * len(lengths) + left.ids[found.left]) * b_size + right.ids[found.right]
    code, times = np.unique(code, return_counts=True)
    doc, pair = np.divmod(code, len(lengths) * b_size)
    cuts = np.searchsorted(doc, np.arange(1, len(texts)))
    pair = (pair // b_size << 32) | pair % b_size
    return rows | {"pairs": np.split(pair, cuts), "times": np.split(times, cuts)}


def aligned(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Every document's tokens aligned: one row per row of ``docs`` (doc_id, text).

    ``a_path`` is the byte-level BPE vocabulary, which reads a space and the text, ``b_path`` the piece model, which
    adds that space itself; special tokens spelt out in a text are plain text. ``pairs`` has the ids that
    overlap somewhere in the document (the first vocabulary's in the high 32 bits), ``times`` how often each does. A
    text that is null, empty or changed by a tokenizer has no tokens. ``row`` tells repeated rows apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        paths = a_path or os.path.join(folder, TOKENIZER_FILE), b_path or os.path.join(folder, PIECE_FILE)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts, start, size = batch["doc_id"], [], 0, 0
            for k, text in enumerate(batch["text"], 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BATCH_CHARS or k == len(batch):
                    columns = _aligned_texts(texts, *paths)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.arange(row, row + len(texts))), ids[start:k],
                        *(pa.array(columns[c], type=pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                        pa.array(columns["groups_sha256"], type=pa.string()), pa.array(columns["pairs"], type=pa.list_(pa.int64())),
                        pa.array(columns["times"], type=pa.list_(pa.int32())),
                    ], names=[x.split()[0] for x in ALIGNED_SCHEMA.split(", ")])
                    row, start, size, texts = row + len(texts), k, 0, []

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED_SCHEMA)


def pair_counts(rows: DataFrame) -> DataFrame:
    """How many documents of ``aligned`` hold each pair: (pair, docs, best), ``best`` for the most frequent of its first id."""
    counts = saved(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")), "pair-counts")
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("first")).agg(F.max("docs").alias("highest"))
    return counts.join(highest, first == F.col("first")).select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))


def alignment_digests(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Per document: tokens on both sides, groups and links, and how usual the links are.

    ``n_best`` counts the links to the piece that the first side's token overlaps in most documents, ties
    included; ``count_sum`` adds up in how many documents each link's ids overlap. ``groups_sha256`` digests the
    groups as ``a1,a2|b1;a3|b2,b3``, empty without tokens. Repeated rows and rows without an id are documents of
    their own; an empty table gives no rows; other columns are ignored.
    """
    rows = saved(aligned(docs, a_path, b_path), "aligned-tokens")
    counts = saved(pair_counts(rows), "pair-ranks")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    # The counts have no proven bound, so they are joined by sorting, never broadcast.
    sums = links.join(counts.hint("merge"), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
