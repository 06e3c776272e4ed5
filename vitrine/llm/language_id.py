"""Language identification in two steps: family first, language second.

Linear support vector machines on hashed character trigrams vote one against
one. A first set separates language families; inside the chosen family a second
set separates its languages, which look alike and need weights of their own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import free_name, saved
from vitrine.llm.ngrams import WIDTH, ngram_vector

# Language code: family. A code that is not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "pt": "romance", "it": "romance", "ca": "romance", "ro": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
}
# Expected number of labelled texts of each language that the machines are fitted on.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"
# Under this score a text reads as none of the learned languages.
MIN_SCORE = 0.3
# So does a text less like each of them than this share of what their own texts are on average.
MIN_LIKENESS = 1 / 3
# Part of even chance in a language's trigram odds, for trigrams that its sample lacks.
SMOOTHING = 0.5
# Margins are steep: this many margins of 1 make a vote all but certain.
STEEPNESS = 4.0

LATIN_LETTER = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ]")


@dataclass
class Votes:
    """One-against-one machines over some labels: a positive margin is for the first."""

    labels: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    def choose(self, vector: np.ndarray) -> tuple[str, float]:
        """The label with the most support, and its mean support from 0 to 1."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        support = np.zeros(len(self.labels))
        for (a, b), margin in zip(self.pairs, self.weights @ vector + self.offsets):
            share = 1 / (1 + np.exp(-np.clip(STEEPNESS * margin, -50, 50)))
            support[a] += share
            support[b] += 1 - share
        best = int(np.argmax(support))
        return self.labels[best], float(support[best] / (len(self.labels) - 1))


@dataclass
class LanguageModel:
    """Machines between families, those inside each family, and a row of trigram
    weights for each language.

    The machines only tell the learned languages apart: a text in another one falls
    on some side of each. The weights tell how much a text is like a language at all.
    """

    families: Votes | None
    languages: dict[str, Votes]
    profiles: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """(language, score from 0 to 1, likeness); ``und`` without a letter.

        Likeness is that to the nearest language: 1 for its average text, 0 for
        trigrams that are no likelier in it than by even chance.
        """
        if self.families is None or not has_letter(text):
            return UNKNOWN, 0.0, 0.0
        vector = ngram_vector(text)
        family, first = self.families.choose(vector)
        language, second = self.languages[family].choose(vector)
        return language, first * second, float((self.profiles @ vector).max(initial=-np.inf) / max(vector.sum(), 1e-9))


def has_letter(text: str | None) -> bool:
    return bool(text) and (LATIN_LETTER.search(text) is not None or any(map(str.isalpha, text)))


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, families: dict[str, str] = FAMILIES) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without either are passed over.

    Every language gives about ``sample_per_language`` texts, or all it has if
    fewer, drawn by a hash of the text with the share that the language's row count
    asks for. That bound keeps the fit equally cheap at any corpus size.
    """
    rows = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel(None, {}, np.zeros((0, WIDTH)))
    buckets = 1 << 30
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, int(buckets * min(1.0, sample_per_language / n)))))

    @F.pandas_udf("array<double>")
    def vector(texts: pd.Series) -> pd.Series:
        return texts.map(ngram_vector)

    family = F.create_map(*(F.lit(x) for lang in counts for x in (lang, families.get(lang, lang))))
    sample = saved(
        rows.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(buckets)) < share[F.col("lang")])
        .select("lang", family[F.col("lang")].alias("family"), vector("text").alias("vector")),
        "language-sample",
    ).select("lang", "family", array_to_vector("vector").alias("features")).persist()
    try:
        inside: dict[str, list[str]] = {}
        for row in sample.select("family", "lang").distinct().collect():
            inside.setdefault(row["family"], []).append(row["lang"])
        return LanguageModel(_fit_votes(sample, "family", sorted(inside)),
                             {name: _fit_votes(sample, "lang", sorted(langs)) for name, langs in inside.items()}, _profiles(sample))
    finally:
        sample.unpersist()


def _profiles(sample: DataFrame) -> np.ndarray:
    """Log odds of every trigram bucket in each language against even chance, scaled
    so that the language's average text has 1."""
    profiles = []
    for row in sample.groupBy("lang").agg(Summarizer.mean(F.col("features")).alias("mean")).collect():
        mean = row["mean"].toArray()
        share = mean / max(mean.sum(), 1e-9)
        odds = np.log((share * WIDTH + SMOOTHING) / (1 + SMOOTHING))
        if share @ odds > 0:
            profiles.append(odds / (share @ odds))
    return np.array(profiles).reshape(-1, WIDTH)


def _fit_votes(sample: DataFrame, column: str, labels: list[str]) -> Votes:
    """A linear support vector machine for every pair of labels."""
    pairs = list(combinations(range(len(labels)), 2))
    models = []
    for a, b in pairs:
        rows = sample.where(F.col(column).isin(labels[a], labels[b]))
        rows = rows.select("features", (F.col(column) == labels[a]).cast("double").alias("label"))
        models.append(LinearSVC(maxIter=25, regParam=0.001, standardization=False).fit(rows))
    return Votes(labels, pairs, np.array([m.coefficients.toArray() for m in models]), np.array([m.intercept for m in models]))


def with_language(docs: DataFrame, model: LanguageModel) -> tuple[DataFrame, str]:
    """``docs`` with one more column, whose name is returned: a struct of ``lang``,
    ``score`` and ``likeness``. The name clashes with none of ``docs``."""
    name = free_name(docs, "predicted")

    @F.pandas_udf("lang string, score double, likeness double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "likeness"])

    return docs.withColumn(name, predict("text")), name


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of ids, by CRC-32."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    Without a ``model``, one is fitted on the labelled rows that are not held out;
    only the text counts in a prediction. ``lang_pred`` is a learned language, or
    ``und`` with score 0 for a text that is null or has no letter, and for all
    when no row is labelled. Repeated rows and rows without an id are predicted
    like any other; an empty table gives no rows.
    """
    model = model or fit(docs.where(~held_out()))
    rows, name = with_language(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", held_out().alias("held_out"), F.col(f"{name}.lang").alias("lang_pred"), F.col(f"{name}.score").alias("score"))


def keep_recognised(docs: DataFrame, min_score: float = MIN_SCORE, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """The rows of ``docs`` whose text reads as one of its languages, unchanged.

    Texts without a letter, those scored under ``min_score`` and those less like every
    learned language than ``min_likeness`` go. If no row is
    labelled there is nothing to judge by, and all rows stay.
    """
    model = fit(docs.where(~held_out()))
    if model.families is None:
        return docs
    rows, name = with_language(docs, model)
    return rows.where(
        (F.col(f"{name}.lang") != UNKNOWN) & (F.col(f"{name}.score") >= min_score) & (F.col(f"{name}.likeness") >= min_likeness)
    ).drop(name)
