"""Document quality rules as one Spark projection.

``RULES`` is a table of thresholds: each row names a ratio of the text's
statistics and the range that a good document keeps. The table is compiled into
plain column expressions, so a scan with built-in functions decides on every
document and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import free_name

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "are", "by", "this", "from",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "für", "auf", "dem", "sich",
    "de", "la", "le", "les", "et", "des", "un", "une", "du", "est", "que", "dans", "pour", "pas", "qui", "sur",
    "el", "los", "las", "en", "y", "se", "del", "por", "con", "una", "su", "para", "no", "al", "como", "más",
)

# Words in a window that must not repeat.
WINDOW = 5

# rule: (numerator, denominator, least, most, words from which on it holds).
# Short texts say too little about their share of stop words and lines.
RULES = {
    "mean_word_length": ("word_chars", "n_words", 3.0, 12.0, 50),
    "symbols_per_word": ("n_symbols", "n_words", 0.0, 0.1, 10),
    "stop_word_ratio": ("n_stop_words", "n_words", 0.02, 1.0, 50),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines", 0.0, 0.5, 50),
}
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the words' hashes."""
    windows = F.slice(
        F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW)))),
        1, F.greatest(F.size(hashes) - F.lit(WINDOW - 1), F.lit(0)),
    )

    def covered(starts: Column) -> Column:
        # A window adds the words up to the next repeated window, five at most.
        steps = F.transform(starts, lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(order: Column) -> Column:
        def start(x: Column, k: Column) -> Column:
            same = F.coalesce(F.get(order, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(order, k + 1)["h"] == x["h"], F.lit(False))
            return F.when(same, x["i"])

        return _let(F.array_sort(F.array_compact(F.transform(order, start))), covered)

    def count(ws: Column) -> Column:
        order = F.array_sort(F.transform(ws, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(ws)) == F.size(ws), F.lit(0).cast("long")).otherwise(_let(order, repeated))

    return _let(windows, count)


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules use, for one text column.

    Words are runs of anything but ASCII white space; null counts as empty.
    ``n_dup_lines`` are lines with a word that equal an earlier line;
    ``n_repeat_words`` are the words inside five-word windows that occur twice or
    more in the text, the first time included.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
            _let(F.transform(words, lambda w: F.xxhash64(w)), _repeated_words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return _let(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), counts)


def _verdict(stat, rules: dict) -> tuple[Column, Column]:
    """(base_failed, kept) from a function that gives a statistic by name."""
    words = stat("n_words")
    failed = (words < MIN_WORDS) | (100 * stat("n_repeat_words") > MAX_REPEATED_PERCENT * words)
    kept = ~failed
    for top, bottom, least, most, from_words in rules.values():
        ratio = stat(top) / F.greatest(stat(bottom), F.lit(1))
        kept = kept & ((words < from_words) | ratio.between(least, most))
    return failed, kept


def judged(docs: DataFrame, rules: dict = RULES) -> tuple[DataFrame, str]:
    """``docs`` with one more column, whose name is returned: a struct of the
    statistics, ``base_failed`` and ``kept``. The name clashes with none of ``docs``."""
    name = free_name(docs, "quality")
    stats = docs.withColumn(name, text_statistics(F.col("text")))

    def stat(x: str) -> Column:
        inner = {"n_lines": "lines.all", "n_dup_lines": "lines.dup"}.get(x, x)
        return F.col(f"{name}.{inner}")

    failed, kept = _verdict(stat, rules)
    return stats.withColumn(
        name, F.struct(*(stat(x).alias(x) for x in STATISTICS), failed.alias("base_failed"), kept.alias("kept"))), name


def quality_report(docs: DataFrame, rules: dict = RULES) -> DataFrame:
    """Statistics and verdict per document.

    Returns doc_id, the five statistics, ``base_failed`` (under ten words, or over
    a fifth of the words in repeated windows) and ``kept``. A null or empty text
    has zero words and fails. Every row is judged by itself, so repeated rows and
    rows without an id are returned as they come; other columns are ignored.
    """
    rows, name = judged(docs.select("doc_id", "text"), rules)
    return rows.select("doc_id", f"{name}.*")


def keep_good(docs: DataFrame, rules: dict = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    rows, name = judged(docs, rules)
    return rows.where(F.col(f"{name}.kept")).drop(name)
