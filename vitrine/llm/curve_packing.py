"""Training sequences packed along a space-filling curve.

Each document's hashed trigram vector is projected to three dimensions and its
place on a Hilbert curve through them is its sort key. Sorting by that key puts
similar documents side by side; their tokens then fill sequence after sequence.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.bpe import BREAK, TOKENIZER_FILE, WORDS, split_words, tokenizer
from vitrine.llm.frames import saved
from vitrine.llm.ngrams import WIDTH, ngram_vector

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS = 3
BITS = 16
# The projected coordinates of unit vectors that get cells of their own.
SPREAD = 3.0
SPLIT_CHARS = 1 << 16
# The encoder's word pattern overflows its stack on far longer runs of blanks than this.
LONG_BLANKS = 20_000
LONG_BLANK_RUN = re.compile(rf"\s{{{LONG_BLANKS}}}")

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of whole coordinates (0 to 2^bits - 1) on a Hilbert curve.

    Works from the highest bit down: each step turns and mirrors the lower bits so
    that the sub-cubes join end to end, then a Gray code of all bits is undone.
    """
    axes = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for k in range(len(axes)):
            mirrored = (axes[k] & level) != 0
            swap = np.where(mirrored, 0, (axes[0] ^ axes[k]) & low)
            axes[0] = np.where(mirrored, axes[0] ^ low, axes[0] ^ swap)
            if k:
                axes[k] = axes[k] ^ swap
        level >>= 1
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn, level = np.zeros_like(axes[0]), 1 << (bits - 1)
    while level > 1:
        turn = np.where((axes[-1] & level) != 0, turn ^ (level - 1), turn)
        level >>= 1
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | (((axis ^ turn) >> bit) & 1)
    return place


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """Random directions, the same in every process."""
    return np.random.default_rng(42).standard_normal((WIDTH, DIMENSIONS))


def curve_places(texts: pd.Series) -> pd.Series:
    """Hilbert place of each text's projected vector."""
    spots = np.array([ngram_vector(t) @ _directions() for t in texts]).reshape(-1, DIMENSIONS)
    cells = np.clip((spots + SPREAD) / (2 * SPREAD), 0, 1) * ((1 << BITS) - 1)
    return pd.Series(hilbert_index(cells.astype(np.int64)))


@lru_cache(maxsize=4)
def _encoding(path: str, words: str = WORDS.pattern) -> tiktoken.Encoding:
    """The vocabulary file's merges in the faster of the two installed encoders,
    which gives the same ids because they follow the order of the merges."""
    model = tokenizer(path)
    own = set(model.special.values())
    ranks = {model.bytes[s:s + n].tobytes(): k for k, (s, n) in enumerate(zip(model.starts, model.lengths)) if k not in own}
    return tiktoken.Encoding(f"{path} {words}", pat_str=words, mergeable_ranks=ranks, special_tokens=model.special)


def text_ids(text: str, path: str, special: bool = True) -> np.ndarray:
    """Ids of a whole text; with ``special``, special tokens spelt out in it are those tokens."""
    parts, start = [np.zeros(0, dtype=np.uint32)], 0
    while start < len(text):
        cut = BREAK.search(text, start + SPLIT_CHARS) if len(text) - start > SPLIT_CHARS else None
        end = cut.start() if cut else len(text)
        piece, start = text[start:end], end
        if len(piece) >= LONG_BLANKS and LONG_BLANK_RUN.search(piece):
            parts += _word_by_word(piece, path, special)
        else:
            parts.append(_encoding(path).encode_to_numpy(piece, allowed_special="all" if special else set(), disallowed_special=()))
    return np.concatenate(parts)


def _word_by_word(text: str, path: str, special: bool) -> Iterator[np.ndarray]:
    """Ids of a text with a run of blanks too long for the encoder's own word pattern."""
    one_word = _encoding(path, "(?s).+")
    for piece, number in tokenizer(path).pieces(text) if special else [(text, None)]:
        if number is not None:
            yield np.array([number], dtype=np.uint32)
            continue
        for words in split_words(piece):
            yield from (one_word.encode_to_numpy(word, disallowed_special=()) for word in words)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """Ids of a whole text as 32-bit numbers, with the end-of-document id."""
    return np.concatenate([text_ids(text or "", path), [END_OF_DOCUMENT]]).astype("<u4")


def packed(docs: DataFrame, tokenizer_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut all documents into sequences of at most ``sequence_tokens`` tokens.

    One row per piece of a document: doc_id, ``start`` (its document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. A document's tokens are those of
    its whole text and one end-of-document id, so a null or empty text is one
    token. Documents run on from sequence to sequence; only what is left at the end
    of a partition makes shorter sequences, each a power of two long, so nothing is
    padded. Repeated rows are packed each time, rows without an id too; an empty
    table gives no rows; other columns are ignored. The sort is by curve place and
    then id, so a large group of equal texts spreads over many partitions.
    """
    # Written down first, because a range partitioning reads its rows twice.
    placed = saved(docs.select("doc_id", "text", F.pandas_udf(curve_places, "long")("text").alias("place")), "curve-places")
    ordered = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        sequence, filled, open_pieces = TaskContext.get().partitionId() << 33, 0, []
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids, start = token_ids(text.as_py(), path), 0
                while start < len(ids):
                    part = ids[start:start + sequence_tokens - filled]
                    open_pieces.append((doc_id, start, part, len(ids), sequence, filled))
                    start, filled = start + len(part), filled + len(part)
                    if filled == sequence_tokens:
                        pieces += open_pieces
                        sequence, filled, open_pieces = sequence + 1, 0, []
                if len(pieces) >= 4096:
                    yield _rows(pieces)
                    pieces = []
            yield _rows(pieces)
        yield _rows(list(_in_powers_of_two(open_pieces, sequence, filled)))

    return ordered.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)


def _in_powers_of_two(pieces: list[tuple], sequence: int, filled: int) -> Iterator[tuple]:
    """The pieces of a sequence that stayed short, dealt to full ones of 2^k tokens."""
    room, offset = 0, 0
    for doc_id, start, ids, total, _, _ in pieces:
        while len(ids):
            if offset == room:
                sequence, offset, room = sequence + bool(room), 0, 1 << (filled.bit_length() - 1)
                filled -= room
            part, ids = ids[:room - offset], ids[room - offset:]
            yield doc_id, start, part, total, sequence, offset
            start, offset = start + len(part), offset + len(part)


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*pieces) if pieces else ((),) * 6
    columns = {"doc_id": doc, "start": start, "length": [len(x) for x in ids], "ids": [x.tobytes() for x in ids],
               "doc_tokens": total, "sequence_id": sequence, "offset": offset}
    return pa.RecordBatch.from_arrays(
        [pa.array(v, type=pa.binary() if k == "ids" else pa.int64()) for k, v in columns.items()], names=list(columns))


def piece_checksums(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The packing plan of ``docs``: every piece with a CRC-32 in place of its ids."""
    return packed(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
