"""Byte-level BPE encoding and decoding of whole texts.

The merges of a word run on a segment tree over the ranks of its adjacent
pairs. The root holds the lowest rank and, among equals, the leftmost pair;
merging it changes three leaves, whose paths to the root are updated. Words are
merged side by side as NumPy rows, and each worker remembers the words that it
has met, since most words of a corpus repeat.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
# Words remembered by a worker before it starts anew, and characters split at once.
REMEMBERED_WORDS = 400_000
SPLIT_CHARS = 1 << 20
# Bytes of words merged side by side.
MERGE_BYTES = 1 << 19

# The split pattern of byte-level BPE, and an equal, faster one for texts of the
# characters in ``PLAIN_TEXT``.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
PLAIN_WORDS = re.compile(rf" ?[{LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")
PLAIN_TEXT = re.compile(r"[\t\n\r -~¡-±´-¸º»¿-ɏ‐-‧]*")
# A place where no word goes on: text, one space, text.
BREAK = re.compile(r"(?<=\S)(?= \S)")

NONE = np.iinfo(np.int64).max


class WordNumbers(dict):
    """Numbers words by their first sight and lists those not yet merged."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Tokenizer:
    """A byte-level BPE vocabulary with its merge ranks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        letters = _byte_letters()
        values = {letter: byte for byte, letter in letters.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_split = re.compile("|".join(f"({re.escape(x)})" for x in sorted(self.special, key=len, reverse=True))) if self.special else None
        self.byte_ids = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.r_[keys[order], NONE], np.r_[order, 0]
        texts = [b""] * self.size
        for token, number in vocab.items():
            texts[number] = bytes(values[x] for x in token)
        for token, number in self.special.items():
            texts[number] = token.encode()
        self.bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.lengths = np.array([len(x) for x in texts], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._forget()

    def _forget(self) -> None:
        self.known = WordNumbers()
        self.word_ids = np.empty(1 << 16, dtype=np.int32)
        self.word_starts, self.word_sizes = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, NONE if they never merge."""
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NONE)

    def merge_words(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of at most ``width`` bytes, a power of two: all ids
        one after another, and how many each word has."""
        n, rows = len(words), np.arange(len(words))
        # Short words' ranks and places fit 32 bits, which halves the memory moved.
        kind = np.int32 if width * len(self.pair_keys) < 1 << 31 else np.int64
        none = np.iinfo(kind).max
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(n, width)
        size = np.array([len(w) for w in words])
        place = np.arange(width)
        # One more column, where the neighbours of the first and last symbol point.
        symbol = np.full((n, width + 1), -1, dtype=np.int32)
        symbol[:, :width] = np.where(place < size[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.r_[place + 1, width].astype(np.int32), (n, 1))
        before = np.tile(np.r_[width, place[:-1], width].astype(np.int32), (n, 1))
        tree = np.full((n, 2 * width), none, dtype=kind)

        def leaves(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == NONE, none, rank * width + at).astype(kind)

        tree[:, width:] = leaves(self._ranks(symbol[:, :width], symbol[:, 1:]), place)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        while len(rows := rows[tree[rows, 1] != none]):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            beyond = after[rows, gone]
            symbol[rows, at], symbol[rows, gone] = self.merged[rank], -1
            after[rows, at], before[rows, beyond] = beyond, at
            ahead = before[rows, at]
            node = np.stack([at, gone, np.where(ahead == width, at, ahead)])
            pair = self._ranks(np.stack([symbol[rows, at], symbol[rows, ahead]]), np.stack([symbol[rows, beyond], symbol[rows, at]]))
            first = leaves(pair[0], at)
            value = np.stack([first, np.full(len(rows), none, dtype=kind), np.where(ahead == width, first, leaves(pair[1], ahead))])
            node += width
            tree[rows, node] = value
            while node[0, 0] > 1:
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        alive = symbol[:, :width] >= 0
        return symbol[:, :width][alive].astype(np.int32), alive.sum(axis=1)

    def _learn(self, words: list[str]) -> None:
        """Merge words not met before and remember their ids, in this order."""
        raw = [w.encode() for w in words]
        width = np.array([max(2, 1 << (len(w) - 1).bit_length()) for w in raw])
        sizes, parts = np.zeros(len(raw), dtype=np.int64), []
        for w in np.unique(width):
            group = np.flatnonzero(width == w)
            for some in np.array_split(group, -(-len(group) * int(w) // MERGE_BYTES)):
                ids, counts = self.merge_words([raw[k] for k in some], int(w))
                sizes[some] = counts
                parts.append((some, ids, counts))
        starts = self.word_starts[-1] + np.cumsum(sizes) - sizes
        end = int(self.word_starts[-1] + sizes.sum())
        while end > len(self.word_ids):
            self.word_ids = np.concatenate([self.word_ids, np.empty_like(self.word_ids)])
        for some, ids, counts in parts:
            self.word_ids[_spans(starts[some], counts)] = ids
        self.word_starts = np.concatenate([self.word_starts[:-1], starts, [end]])
        self.word_sizes = np.concatenate([self.word_sizes, sizes])

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts one after another, and how many each text has."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        number, codes, counts = self.known.__getitem__, [], []
        for text in texts:
            total = 0
            for piece, special in self.pieces(text):
                if special is not None:
                    codes.append(np.array([-1 - special]))
                    total += 1
                    continue
                for words in split_words(piece):
                    found = list(map(number, words))
                    codes.append(np.array(found, dtype=np.int64))
                    total += len(found)
            counts.append(total)
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        codes = np.concatenate(codes) if codes else np.zeros(0, dtype=np.int64)
        plain = codes >= 0
        sizes = np.ones(len(codes), dtype=np.int64)
        sizes[plain] = self.word_sizes[codes[plain]]
        ends = np.cumsum(sizes)
        if plain.all():
            ids = self.word_ids[_spans(self.word_starts[codes], sizes)]
        else:
            ids = np.empty(int(ends[-1]), dtype=np.int32)
            ids[_spans((ends - sizes)[plain], sizes[plain])] = self.word_ids[_spans(self.word_starts[codes[plain]], sizes[plain])]
            ids[(ends - 1)[~plain]] = -1 - codes[~plain]
        upto = np.r_[0, ends][np.cumsum(counts, dtype=np.int64)] if len(counts) else np.zeros(0, dtype=np.int64)
        return ids, np.diff(np.r_[0, upto])

    def pieces(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text between special tokens, and those tokens' ids."""
        if self.special_split is None or not any(x in text for x in self.special):
            yield text, None
            return
        for piece in self.special_split.split(text):
            if piece:
                yield piece, self.special.get(piece)

    def decode(self, ids: np.ndarray) -> str:
        """The text that some token ids stand for."""
        return self.bytes[_spans(self.starts[ids], self.lengths[ids])].tobytes().decode("utf-8", "replace")


def split_words(text: str) -> Iterator[list[str]]:
    """The words of a text, a bounded stretch of it at a time."""
    pattern = PLAIN_WORDS if PLAIN_TEXT.fullmatch(text) else WORDS
    start = 0
    while len(text) - start > SPLIT_CHARS and (cut := BREAK.search(text, start + SPLIT_CHARS)):
        yield pattern.findall(text[start:cut.start()])
        start = cut.start()
    yield pattern.findall(text[start:] if start else text)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


@lru_cache(maxsize=2)
def _load(path: str) -> Tokenizer:
    return Tokenizer(path)


def tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer of a vocabulary file, read once per process. Without a path
    it is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return _load(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


# Characters tokenised together; bounds the memory of a batch of long texts.
BATCH_CHARS = 1 << 21


def encoded_slices(texts: pa.Array, path: str | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, ids per row) for runs of rows of bounded length."""
    model, start, size, batch = tokenizer(path), 0, 0, []
    for text in texts:
        batch.append(text.as_py() or "")
        size += len(batch[-1])
        if size >= BATCH_CHARS:
            yield start, *model.encode_batch(batch)
            start, size, batch = start + len(batch), 0, []
    if batch:
        yield start, *model.encode_batch(batch)


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of every document's whole text: (doc_id, ids).

    The ids are those of the file's own tokenizer without added special tokens,
    truncation or padding; a special token spelt out in a text is that token.
    A null or empty text has no ids. Rows keep their order and number, repeated
    or without an id; other columns are ignored.
    """

    def ids_of(texts: pa.Array) -> pa.Array:
        parts = [(ids, sizes) for _, ids, sizes in encoded_slices(texts, tokenizer_path)]
        sizes = np.concatenate([x[1] for x in parts]) if parts else np.zeros(0, dtype=np.int64)
        ids = np.concatenate([x[0] for x in parts]) if parts else np.zeros(0, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(ids, type=pa.int32()))

    return docs.select("doc_id", F.arrow_udf(ids_of, "array<int>")("text").alias("ids"))


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ids' ``text``, special tokens included."""

    def text_of(ids: pa.Array) -> pa.Array:
        model, values = tokenizer(tokenizer_path), ids.flatten().to_numpy(zero_copy_only=False)
        sizes = np.array([x or 0 for x in ids.value_lengths().to_pylist()], dtype=np.int64)
        ends = np.cumsum(sizes)
        return pa.array([model.decode(values[e - n:e]) for e, n in zip(ends, sizes)], type=pa.string())

    return encoded.select("doc_id", "ids", F.arrow_udf(text_of, "string")("ids").alias("text"))


def round_trip_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per document the number of tokens, and SHA-256 digests of its ids (decimal,
    joined by commas) and of the text decoded from them: an audit that two
    tokenizer builds agree, without keeping the ids."""
    return decode(encode(docs, tokenizer_path), tokenizer_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
