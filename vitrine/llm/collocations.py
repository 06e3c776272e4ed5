"""Phrases whose words keep company, counted in quotient filters.

Frequent words get whole numbers, and the numbers of a phrase are packed side by side.
An invertible shuffle of those bits spreads phrases evenly: the top bits (the quotient)
say in which shard and slot a phrase lies, the rest (the remainder) is stored in full, so
that a filter holds exact counts in a few bytes each. Every stretch of text fills
filters of its own; those of a shard are sorted alike and merge by adding up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.stats import global_row_number
from vitrine.llm.bit_filter import PLACE_BITS, bit_filter, passes
from vitrine.llm.frames import saved

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes if a longer one has this percentage of its occurrences.
COVERED_PERCENT = 80
PER_LANGUAGE = 2000
SCORE_SCALE = 2_000_000
UNKNOWN = "und"

# Characters that end a piece of text read as one of them, and tabs as blanks.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(BREAKS + b"\t", b"." * len(BREAKS) + b" ")
# Bytes of text whose words are numbered together, and words of text to a shard.
BLOCK_BYTES = 1 << 23
SHARD_WORDS = 1 << 20
SLOT_BITS = 16

BLOCK_SCHEMA = "block long, lang string, tokens long, words array<string>, counts array<int>, codes binary"
FILTER_SCHEMA = "size int, shard long, occupied binary, continued binary, remainders binary, tails binary, counters binary, large binary"
PHRASE_SCHEMA = "ids array<long>, n long, place long"


class WordNumbers(dict):
    """Numbers words by their first sight; a break is -1."""

    def __init__(self):
        super().__init__({b".": -1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def numbered_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of one language's text: their distinct words, how often each occurs, and the text as word numbers."""

    def block(number: int, lang: str, texts: list[bytes]) -> pd.DataFrame:
        known = WordNumbers()
        codes = np.array([-1, *map(known.__getitem__, b".".join(texts).replace(b".", b" . ").split()), -1], dtype=np.int32)
        counts = np.bincount(codes[codes >= 0], minlength=len(known) - 1)
        words = [word.decode() for word in list(known)[1:]]
        return pd.DataFrame({"block": [number], "lang": lang, "tokens": counts.sum(), "words": [words], "counts": [counts], "codes": codes.tobytes()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, size = TaskContext.get().partitionId() << 33, {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held.setdefault(lang, []).append(text.encode().lower().translate(PLAIN))
                size += len(text)
                if size >= BLOCK_BYTES:
                    for name, texts in held.items():
                        yield block(number, name, texts)
                        number += 1
                    held, size = {}, 0
        for name, texts in held.items():
            yield block(number, name, texts)
            number += 1

    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text <> ''").mapInPandas(run, BLOCK_SCHEMA)


class Packing(NamedTuple):
    """How phrases become keys: ``bits`` for each word's number, 2^shard_bits shards.

    A key has a head with a phrase's first two words, shuffled together with the tail,
    and that tail with the others. Given the tail, the head's shuffle can be undone.
    """

    bits: int
    shard_bits: int

    @property
    def slot_bits(self) -> int:
        return min(SLOT_BITS, 2 * self.bits - self.shard_bits)

    @property
    def rest_bits(self) -> int:
        return 2 * self.bits - self.shard_bits - self.slot_bits

    def _factor(self) -> int:
        return 0x9E3779B97F4A7C15 & self._mask() | 1

    def _mask(self) -> int:
        return (1 << 2 * self.bits) - 1

    def pack(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(heads, tails) of phrases given as rows of word numbers."""
        ids, bits, mask = ids.astype(np.uint64), np.uint64(self.bits), np.uint64(self._mask())
        head, tail = ids[:, 0] << bits | ids[:, 1], np.zeros(len(ids), dtype=np.uint64)
        for k in range(2, ids.shape[1]):
            tail = tail << bits | ids[:, k]
        factor = np.uint64(self._factor())
        head = (head ^ tail * factor & mask) * factor & mask
        head ^= head >> bits
        return head * factor & mask, tail

    def unpack(self, head: np.ndarray, tail: np.ndarray, size: int) -> np.ndarray:
        """The word numbers of phrases of ``size`` words."""
        bits, mask = np.uint64(self.bits), np.uint64(self._mask())
        factor, inverse = np.uint64(self._factor()), np.uint64(pow(self._factor(), -1, 1 << 2 * self.bits))
        head = head * inverse & mask
        head = (head ^ head >> bits) * inverse & mask ^ tail * factor & mask
        one = np.uint64((1 << self.bits) - 1)
        words = [head >> bits, head & one] + [tail >> bits * np.uint64(size - 3 - k) & one for k in range(size - 2)]
        return np.stack(words, axis=1).astype(np.int64)

    def places(self, head: np.ndarray) -> np.ndarray:
        """Where heads of two-word phrases stand in a filter of fixed size."""
        return head >> np.uint64(max(0, 2 * self.bits - PLACE_BITS))


def _narrow(values: np.ndarray, bits: int) -> bytes:
    """Whole numbers of so many bits in as few bytes each as hold them."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _wide(data: bytes, bits: int, count: int) -> np.ndarray:
    out = np.zeros((count, 8), dtype=np.uint8)
    out[:, :-(-bits // 8)] = np.frombuffer(data, dtype=np.uint8).reshape(count, -(-bits // 8))
    return out.view("<u8").ravel()


def _summed(head: np.ndarray, tail: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in order, each once, with their counts added up."""
    order = np.lexsort((tail, head)) if tail.any() else np.argsort(head, kind="stable")
    head, tail = head[order], tail[order]
    first = np.flatnonzero(np.r_[True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])][:len(head)])
    return head[first], tail[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def to_filters(packing: Packing, size: int, head: np.ndarray, tail: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """The counting quotient filters of sorted keys, one for each shard they fall in.

    ``occupied`` has a bit for every slot, ``continued`` one for every entry that shares the slot of the
    one before. A counter takes one byte; 255 in it stands for the next number in ``large``.
    """
    quotient = head >> np.uint64(packing.rest_bits)
    shard = (quotient >> np.uint64(packing.slot_bits)).astype(np.int64)
    slot = (quotient & np.uint64((1 << packing.slot_bits) - 1)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True]) if len(shard) else np.zeros(1, dtype=np.int64)
    rows = []
    for start, stop in zip(cuts[:-1], cuts[1:]):
        part, own = slice(start, stop), slot[start:stop]
        occupied = np.zeros(1 << packing.slot_bits, dtype=bool)
        occupied[own] = True
        rows.append((
            size, shard[start], np.packbits(occupied).tobytes(), np.packbits(np.r_[False, own[1:] == own[:-1]]).tobytes(),
            _narrow(head[part] & np.uint64((1 << packing.rest_bits) - 1), packing.rest_bits), _narrow(tail[part], (size - 2) * packing.bits),
            np.minimum(counts[part], 255).astype(np.uint8).tobytes(), counts[part][counts[part] >= 255].astype("<i8").tobytes()))
    return pd.DataFrame(rows, columns=[x.split()[0] for x in FILTER_SCHEMA.split(", ")])


def from_filter(packing: Packing, row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(heads, tails, counts) of one filter, in the order of its keys."""
    counts = np.frombuffer(row.counters, dtype=np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(row.large, dtype="<i8")
    continued = np.unpackbits(np.frombuffer(row.continued, dtype=np.uint8), count=len(counts))
    slot = np.flatnonzero(np.unpackbits(np.frombuffer(row.occupied, dtype=np.uint8)))[np.cumsum(continued == 0) - 1]
    quotient = np.uint64(row.shard) << np.uint64(packing.slot_bits) | slot.astype(np.uint64)
    head = quotient << np.uint64(packing.rest_bits) | _wide(row.remainders, packing.rest_bits, len(counts))
    return head, _wide(row.tails, (row.size - 2) * packing.bits, len(counts)), counts


def frequent_phrases(blocks: DataFrame, packing: Packing, sizes: range, min_count: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``sizes`` words with at least ``min_count`` occurrences: (ids, n, place).

    ``blocks`` have texts as the numbers of frequent words, other words and breaks being -1. With ``pairs``, a filter
    of frequent word pairs, only phrases made of such pairs are counted; no other can be frequent.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(pairs) if pairs is not None else None

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["ids"]:
                ids = np.frombuffer(data, dtype=np.int32).astype(np.int64)
                fits = (ids[:-1] >= 0) & (ids[1:] >= 0)
                if shared is not None:
                    at = np.flatnonzero(fits)
                    fits[at] = passes(shared.value, packing.places(packing.pack(np.stack([ids[at], ids[at + 1]], axis=1))[0]))
                for size in sizes:
                    # A phrase starts where all of its pairs fit.
                    whole = np.logical_and.reduce([fits[k:len(fits) - size + 2 + k] for k in range(size - 1)])
                    at = np.flatnonzero(whole)
                    head, tail = packing.pack(np.stack([ids[at + k] for k in range(size)], axis=1))
                    yield to_filters(packing, size, *_summed(head, tail, np.ones(len(at), dtype=np.int64)))

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        size = int(filters["size"].iloc[0])
        head, tail, n = _summed(*(np.concatenate(x) for x in zip(*(from_filter(packing, row) for row in filters.itertuples()))))
        keep = n >= min_count
        head, tail, n = head[keep], tail[keep], n[keep]
        return pd.DataFrame({"ids": list(packing.unpack(head, tail, size)), "n": n, "place": packing.places(head).astype(np.int64)})

    return blocks.select("ids").mapInPandas(count, FILTER_SCHEMA).groupBy("size", "shard").applyInPandas(merge, PHRASE_SCHEMA)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What occurs at least ``min_count`` times in the texts of a language.

    Returns words (lang, word, n, id), phrases of 1 to 4 words (ids, n), and the words of
    each language in all (lang, total). A phrase can be frequent only if its words and
    pairs are, so longer phrases are counted only where those stand.
    """
    blocks = saved(numbered_blocks(docs), "phrase-blocks")
    totals = blocks.groupBy("lang").agg(F.sum("tokens").alias("total"))
    seen = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "entry")).select(
        "block", "lang", "code", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    words = seen.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    words = saved(global_row_number(words, ["lang", "word"], "id"), "frequent-words")
    known = saved(
        seen.drop("n").join(words.drop("n"), ["lang", "word"])
        .groupBy("block").agg(F.collect_list(F.shiftleft(F.col("code").cast("long"), 32).bitwiseOR(F.col("id"))).alias("known")),
        "block-words")

    def renumber(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = []
            for data, distinct, pairs in zip(batch["codes"], batch["distinct"], batch["known"]):
                # The last place stands for breaks, whose code is -1.
                table = np.full(distinct + 1, -1, dtype=np.int32)
                table[pairs >> 32] = pairs & 0xFFFFFFFF
                ids.append(table[np.frombuffer(data, dtype=np.int32)].tobytes())
            yield pd.DataFrame({"ids": ids})

    texts = saved(
        blocks.select("block", "codes", F.size("words").alias("distinct")).join(known, "block").drop("block").mapInPandas(renumber, "ids binary"),
        "numbered-texts")
    size, tokens = words.count(), totals.agg(F.sum("total")).first()[0] or 0
    bits = max(1, size.bit_length())
    packing = Packing(bits, min(2 * bits, (tokens // SHARD_WORDS).bit_length()))
    pairs = saved(frequent_phrases(texts, packing, range(2, 3), min_count), "frequent-pairs")
    longer = saved(frequent_phrases(texts, packing, range(3, MAX_WORDS + 1), min_count, bit_filter(pairs.select("place"))), "longer-phrases")
    single = words.select(F.array("id").alias("ids"), "n")
    return words, single.unionByName(pairs.drop("place")).unionByName(longer.drop("place")), totals


def _inside(longer: DataFrame) -> DataFrame:
    """The phrases inside each phrase of three or more words, with the count of the most frequent that holds them."""
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("ids") - size + 1), lambda start: F.slice("ids", start, size))))
    return longer.select("n", F.explode(parts).alias("ids")).groupBy("ids").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_language: int | None = PER_LANGUAGE) -> DataFrame:
    """Each language's phrases of 2 to 4 words that occur together most, best first.

    Returns lang, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts at
    its weakest cut, ``n`` (the language's words in all) and ``score``, ``2000000 * a / (l + r)`` there. Words are
    what stands between blanks, with A-Z lower-cased; phrases never cross punctuation or line ends. A phrase that mostly occurs inside a
    longer frequent one is left out. Rows without a language are ``und``; null and empty texts have no words, and an
    empty table gives no rows. Repeated rows count each time; other columns are ignored.
    """
    words, counts, totals = phrase_counts(docs, min_count)
    phrases = counts.where(F.size("ids") > 1).withColumnRenamed("n", "a")
    cut = F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")
    halves = phrases.select("ids", "a", cut).select(
        "ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("first"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("second"))
    halves = halves.join(counts.toDF("first", "l"), "first").join(counts.toDF("second", "r"), "second")
    score = F.expr(f"CAST(a AS DECIMAL(38, 0)) * {SCORE_SCALE} DIV (l + r)")
    weakest = halves.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = _inside(counts.where(F.size("ids") > 2))
    covered = F.coalesce(100 * F.col("longer").cast("decimal(38,0)") >= COVERED_PERCENT * F.col("a").cast("decimal(38,0)"), F.lit(False))
    kept = weakest.join(longer, "ids", "left").where(~covered)
    for k in range(MAX_WORDS):
        kept = kept.withColumn("id", F.get("ids", F.lit(k))).join(
            words.select("id", F.col("word").alias(f"word{k}"), *(["lang"] if k == 0 else [])), "id", "left").drop("id")
    kept = kept.select("lang", F.concat_ws(" ", *(f"word{k}" for k in range(MAX_WORDS))).alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best))
    if per_language is not None:
        ranked = ranked.where(F.col("rank") <= per_language)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
