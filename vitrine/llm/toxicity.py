"""Toxic documents by two Kneser-Ney language models, one per class.

Word pairs of labelled texts are counted for toxic and for ordinary ones. A
word's probability in a class rests on the number of different words that it
follows there, and backs off to counts that both classes share. An expression that
is rare, or about as common in both, has no counts of its own: it gets its share of the
probability that the others leave over, after the same word and in the same class. So the
chances of all words that may follow a word add up to one in both models.
A text's score comes from the difference of its two log-likelihoods per word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.bit_filter import PLACE_BITS, bit_filter, passes
from vitrine.llm.frames import saved
from vitrine.llm.language_id import held_out

WORD = re.compile(r"[^\W_]+")
# Taken off every count of a class and given to the shared counts.
DISCOUNT = 0.75
# An expression has counts of its own in the classes only if it was seen so often, if chance
# would hardly part it so between them (likelihood ratio test, p < 0.00001), and if it is
# e times as likely in one as in the other.
MIN_COUNT = 3
MIN_EVIDENCE = 20.0
MIN_RATIO = 1.0
# A text with this score is called toxic.
THRESHOLD = 0.3

# Stands before the first word of a text.
START = 1
# Stands for any word after another. Not 0, or the filter would take every such word for a term of its own.
ANY = 2
LOW_HALF = 0xFFFFFFFF
# Words whose numbers a worker remembers, and characters of text that it reads at once.
REMEMBERED_WORDS = 400_000
BATCH_CHARS = 1 << 22
# Terms whose weights every task holds (1 MB); they make up most of what texts have.
COMMON_TERMS = 1 << 16
TEXT_KEY = ["text_hash", "text_size"]


class WordHashes(dict):
    """The 32-bit hash of every word met so far."""

    def __missing__(self, word: str) -> int:
        self[word] = number = xxhash.xxh32_intdigest(word.encode())
        return number


@lru_cache(maxsize=1)
def _hashes() -> WordHashes:
    return WordHashes()


def text_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text's words, and of each word with the one before it.

    A word's key is its hash; a pair has the earlier word's in the high half."""
    known = _hashes()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    words = np.array([START, *map(known.__getitem__, WORD.findall((text or "").lower()))], dtype=np.int64)
    return words[1:], (words[:-1] << 32) | words[1:]


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in parts of bounded text length."""
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // BATCH_CHARS
        yield from (rows for _, rows in batch.groupby(part))


def _text_key() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_size")]


def _evidence(toxic: str, ordinary: str, toxic_share: float) -> Column:
    """How surely counts depart from the classes' shares (twice the log-likelihood ratio)."""
    total = F.col(toxic) + F.col(ordinary)

    def part(c: str, share: float) -> Column:
        return F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (total * share))).otherwise(0.0)

    return 2 * (part(toxic, toxic_share) + part(ordinary, 1 - toxic_share))


def expression_weights(texts: DataFrame) -> DataFrame | None:
    """What each telling expression adds to a text's log ratio: (term, weight, uses).

    ``texts`` has (text, toxic). A term is a word's hash, the key of a word pair, or the
    key of a word and ``ANY``, which stands for any word after that one. The weights of all terms of
    a word and its context add up to its log ratio, less what every word has; ``uses`` tells how
    often the term occurs in the texts. None if a class has no words.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(batches):
            for toxic, name in ((True, "toxic"), (False, "ordinary")):
                keys = [np.unique(text_terms(text)[1], return_counts=True) for text in rows["text"][rows["toxic"] == toxic]]
                if keys:
                    term, place, texts = np.unique(np.concatenate([k for k, _ in keys]), return_inverse=True, return_counts=True)
                    times = np.bincount(place, np.concatenate([n for _, n in keys]), len(term)).astype(np.int64)
                    none = np.zeros(len(term), dtype=np.int64)
                    found = {"toxic": none, "ordinary": none, "toxic_texts": none, "ordinary_texts": none}
                    yield pd.DataFrame({"term": term, **found, name: times, f"{name}_texts": texts})

    classes = ("toxic", "ordinary")
    counts = [*classes, *(f"{c}_texts" for c in classes)]
    # How often a pair occurs in each class, and in how many texts.
    pairs = saved(
        texts.select("text", "toxic").mapInPandas(counted, ", ".join(["term long", *(f"{c} long" for c in counts)]))
        .groupBy("term").agg(*(F.sum(c).alias(c) for c in counts)), "word-pairs")
    word, context = F.col("term").bitwiseAND(F.lit(LOW_HALF)).alias("word"), F.shiftrightunsigned("term", 32).alias("context")
    uses = F.col("toxic") + F.col("ordinary")
    # Different words before a word, in each class and in both together.
    words = saved(
        pairs.groupBy(word).agg(*(F.count_if(F.col(c) > 0).alias(c) for c in classes), F.count(F.lit(1)).alias("shared"),
                                 F.sum(uses).alias("uses")), "words")
    sums = words.agg(
        *(F.sum(c).alias(c) for c in (*classes, "shared")), *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_backoff") for c in classes),
    ).first()
    if not (sums["toxic"] and sums["ordinary"]):
        return None
    share = sums["toxic"] / (sums["toxic"] + sums["ordinary"])

    def telling(toxic: str, ordinary: str) -> Column:
        return (F.col(toxic) + F.col(ordinary) >= MIN_COUNT) & (_evidence(toxic, ordinary, share) >= MIN_EVIDENCE)

    def word_chance(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
        return (own + sums[f"{c}_backoff"] * F.col("shared") / sums["shared"]) / sums[c]

    def left_over(own: Column, shared: Column) -> Column:
        """What the others' chances are multiplied by, once some have ``own`` ones instead of ``shared`` ones."""
        return F.when((own < 1) & (shared < 1), (1 - own) / (1 - shared)).otherwise(1.0)

    chances = words.select("word", "uses", telling(*classes).alias("telling"), (F.col("shared") / sums["shared"]).alias("shared_chance"),
                           *(word_chance(c).alias(f"{c}_chance") for c in classes))
    ratio = F.log(F.col("toxic_chance") / F.col("ordinary_chance"))
    chances = chances.withColumn("telling", F.col("telling") & (F.abs(ratio) >= MIN_RATIO))
    of_telling = [F.coalesce(F.sum(f"{c}_chance"), F.lit(0.0)) for c in (*classes, "shared")]
    rest = chances.where("telling").agg(*(left_over(own, of_telling[2]).alias(c) for c, own in zip(classes, of_telling))).first()
    chances = chances.select("word", "uses", "telling", *(
        F.when(F.col("telling"), F.col(f"{c}_chance")).otherwise(rest[c] * F.col("shared_chance")).alias(f"{c}_chance") for c in classes))
    # Words without counts of their own all have this ratio, which says nothing about a text.
    usual = math.log(rest["toxic"] / rest["ordinary"])
    chances = chances.withColumn("weight", F.when(F.col("telling"), ratio - usual).otherwise(0.0))

    # Few pairs pass the test on their own counts.
    own_pairs = saved(pairs.where(telling("toxic_texts", "ordinary_texts")).select("term", word, context, *classes), "telling-pairs")
    contexts = pairs.groupBy(context).agg(
        *(F.sum(c).alias(f"{c}_after") for c in classes), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes))

    def pair_chance(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * F.col(f"{c}_chance")
        return F.when(F.col(f"{c}_after") > 0, own / F.col(f"{c}_after")).otherwise(F.col(f"{c}_chance"))

    pair_ratio = F.log(F.col("toxic_pair") / F.col("ordinary_pair"))
    of_pairs = saved(
        own_pairs.join(contexts, "context").join(chances.drop("uses"), "word")
        .select("term", "context", "weight", uses.alias("uses"), (F.col("toxic_after") + F.col("ordinary_after")).alias("context_uses"), *(f"{c}_chance" for c in classes), *(pair_chance(c).alias(f"{c}_pair") for c in classes))
        .where(F.abs(pair_ratio) >= MIN_RATIO), "pair-chances")
    # How much less, or more, likely all other words are after a word with such pairs.
    others = of_pairs.groupBy("context").agg(*(left_over(F.sum(f"{c}_pair"), F.sum(f"{c}_chance")).alias(c) for c in classes),
                                              F.first("context_uses").alias("context_uses")).select(
        "context", "context_uses", F.log(F.col("toxic") / F.col("ordinary")).alias("others"))
    weights = (
        chances.where("telling").select(F.col("word").alias("term"), "weight", "uses")
        .unionByName(others.select(F.shiftleft("context", 32).bitwiseOR(F.lit(ANY)).alias("term"), F.col("others").alias("weight"), F.col("context_uses").alias("uses")))
        .unionByName(of_pairs.join(others.drop("context_uses"), "context").select(
            "term", (pair_ratio - usual - F.col("weight") - F.col("others")).alias("weight"), "uses")))
    return saved(weights, "expression-weights")


def log_ratios(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean log ratio per word of every distinct text with a telling expression: text key and ``ratio``.

    ``weights`` has (term, weight, uses) and may be of any size. Tasks get the weights of the most used terms,
    and a filter of fixed size that lets all other terms through and few others; what passes is joined with them.
    """
    place = F.col("term").bitwiseXOR(F.shiftrightunsigned("term", 32)).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    often = weights.orderBy(F.desc("uses"), "term").limit(COMMON_TERMS).select("term", "weight").toPandas().sort_values("term")
    shared = docs.sparkSession.sparkContext.broadcast(
        (bit_filter(weights.select(place.alias("place"))), often["term"].to_numpy(dtype=np.int64), often["weight"].to_numpy(dtype=float)))

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, common, weight = shared.value
        for rows in _slices(batches):
            rows = rows.drop_duplicates(TEXT_KEY)
            sums, found, sizes = np.zeros(len(rows)), [], []
            for k, text in enumerate(rows["text"]):
                words, pairs = text_terms(text)
                terms = np.concatenate([words, pairs, (pairs & ~LOW_HALF) | ANY])
                terms = terms[passes(bits, (terms ^ (terms >> 32)) & ((1 << PLACE_BITS) - 1))]
                if len(terms) and len(common):
                    at = np.minimum(np.searchsorted(common, terms), len(common) - 1)
                    known = common[at] == terms
                    sums[k] = weight[at[known]].sum() / len(words)
                    terms = terms[~known]
                term, times = np.unique(terms, return_counts=True)
                found.append((term, times / max(len(words), 1)))
                sizes.append(len(term))
            keys = rows[TEXT_KEY]
            yield keys.assign(term=None, share=sums)[sums != 0]
            if sum(sizes):
                yield keys.iloc[np.repeat(np.arange(len(rows)), sizes)].assign(
                    term=np.concatenate([t for t, _ in found]), share=np.concatenate([n for _, n in found]))

    # Copies of a text have the same rows, which count once. Rows without a term hold the sum over the common ones.
    found = saved(docs.select(*_text_key(), "text").mapInPandas(hits, "text_hash long, text_size int, term long, share double").distinct(), "telling-terms")
    parts = found.where("term IS NULL").select(*TEXT_KEY, F.col("share").alias("ratio")).unionByName(
        found.join(weights, "term").select(*TEXT_KEY, (F.col("weight") * F.col("share")).alias("ratio")))
    return parts.groupBy(*TEXT_KEY).agg(F.sum("ratio").alias("ratio"))


def _labelled(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """(text, toxic) of the documents listed in ``learned``. A filter of their ids keeps most
    other texts out of the join, which sorts, because neither side has a proven bound."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << PLACE_BITS))
    shared = docs.sparkSession.sparkContext.broadcast(bit_filter(learned.select(place.alias("place"))))

    @F.pandas_udf("boolean")
    def listed(places: pd.Series) -> pd.Series:
        return pd.Series(passes(shared.value, places.to_numpy()))

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL").where(listed(place))
    return texts.join(learned.select("doc_id", "toxic").hint("merge"), "doc_id").select("text", "toxic")


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    Both models learn from the texts that ``labels`` (doc_id, toxic) marks, except held-out
    ones; equal texts count once, as toxic if most of their labels say so. A logistic
    curve fitted on the same texts turns the log ratio per word into ``score``, the chance
    of label 1. Only the text counts in a score: one that is null, empty or without any
    telling expression gets the score of no evidence. If only one class is labelled, every
    score is that class's share, and 0 without labels. Repeated rows and rows without an id are scored
    like any other; an empty table gives no rows; other columns are ignored.
    """
    keyed = saved(docs.select("doc_id", *_text_key()), "text-keys")
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Written down, so that the planner knows its size before it is joined with the texts.
    learned = saved(
        keyed.where(~held_out()).join(known, "doc_id").groupBy(*TEXT_KEY)
        .agg(F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).alias("toxic")), "labelled-texts")
    weights = expression_weights(_labelled(docs, learned))
    if weights is None:
        share = learned.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
        return keyed.select("doc_id", held_out().alias("held_out"), F.lit(share).alias("score"), F.lit(int(share >= threshold)).alias("predicted"))
    ratios = saved(log_ratios(docs, weights), "log-ratios")
    ratio = F.coalesce("ratio", F.lit(0.0))
    # Counts per thousandth are all that the curve needs.
    steps = learned.join(ratios, TEXT_KEY, "left").groupBy(F.round(ratio, 3).alias("ratio"), F.col("toxic").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("texts"))
    curve = LogisticRegression(weightCol="texts", regParam=0.0001).fit(
        saved(steps, "ratio-counts").coalesce(1).select("label", "texts", array_to_vector(F.array("ratio")).alias("features")))
    score = 1 / (1 + F.exp(-(F.lit(float(curve.intercept)) + F.lit(float(curve.coefficients[0])) * ratio)))
    return keyed.join(ratios, TEXT_KEY, "left").select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
