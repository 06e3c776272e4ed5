"""Passages that many documents share, found by content-defined line chunks.

A rolling hash over neighbouring line hashes decides where a chunk of lines
ends, so an inserted or deleted line moves only the boundaries next to it and
the same passage gives the same chunks wherever it stands. A chunk that occurs
again anywhere, byte for byte, is removed there if it and the repeated chunks next
to it are long enough together; its first occurrence stays.
All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.frames import free_name, saved

# One boundary in so many lines, on average.
LINES_PER_CHUNK = 2
# A line of so many words is a chunk of its own, whatever surrounds it.
LONG_LINE_WORDS = 50
# Shorter repeated passages are left alone: greetings, licence lines and the like.
MIN_PASSAGE_WORDS = 25


def line_chunks(text: Column, lines_per_chunk: int = LINES_PER_CHUNK) -> Column:
    """The chunks of a text in order: array of strings that join by newlines to it."""

    def cut(lines: Column) -> Column:
        facts = F.transform(lines, lambda x: F.struct(
            F.xxhash64(x).alias("hash"), (F.size(F.split(F.trim(x), " +")) >= LONG_LINE_WORDS).alias("long")))

        def ends(known: Column) -> Column:
            # Line i ends a chunk if the hash of lines i and i + 1 says so, or one of them is long.
            def end(x: Column, i: Column) -> Column:
                following = F.get(known, i + 1)
                rolled = F.pmod(F.xxhash64(x["hash"], following["hash"]), F.lit(lines_per_chunk)) == 0
                return F.when(x["long"] | F.coalesce(following["long"], F.lit(True)) | rolled, i + 1)

            return F.array_compact(F.transform(known, end))

        def parts(stops: Column) -> Column:
            def part(stop: Column, k: Column) -> Column:
                start = F.coalesce(F.get(stops, k - 1), F.lit(0))
                return F.array_join(F.slice(lines, start + 1, stop - start), "\n")

            return F.transform(stops, part)

        return _let(_let(facts, ends), parts)

    return _let(F.split(text, "\n"), cut)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_chunks(docs: DataFrame, min_passage_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Every chunk of a passage that repeats earlier text byte for byte: (doc_id, text_hash, chunk).

    ``chunk`` counts from 0 in its document, which is told by its id and text together. The
    first occurrence of a chunk, by doc_id and then by place, is no repeat. Repeats that follow one another are a passage,
    which is listed if it has ``min_passage_words`` in all, however short its chunks.
    """
    document = ["doc_id", "text_hash"]
    # Chunks travel as SHA-256 digests, which are equal only for equal bytes, never as text.
    found = saved(
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(line_chunks(F.col("text"))).alias("chunk", "body"))
        .select(*document, "chunk", F.size(F.array_remove(F.split("body", r"\s+"), "")).alias("words"),
                F.unhex(F.sha2("body", 256)).alias("digest")),
        "line-chunks",
    )
    first = saved(
        found.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*document, "chunk")).alias("first"))
        .where("n > 1").select("digest", "first"),
        "repeated-digests",
    )
    # The list has no bound, so it is joined by sorting, never broadcast.
    again = (
        found.join(first.hint("merge"), "digest").where(F.struct(*document, "chunk") != F.col("first"))
        .groupBy(*document, "chunk").agg(F.max("words").alias("words"))
    )
    # Chunk number less rank is the same all along a passage.
    passage = F.col("chunk") - F.row_number().over(Window.partitionBy(*document).orderBy("chunk"))
    words = F.sum("words").over(Window.partitionBy(*document, "passage"))
    return again.withColumn("passage", passage).withColumn("words", words).where(F.col("words") >= min_passage_words).select(*document, "chunk")


def without_repeats(docs: DataFrame, min_passage_words: int = MIN_PASSAGE_WORDS) -> tuple[DataFrame, str]:
    """``docs`` with the repeated chunks cut from ``text``, and one more column,
    whose name is returned: how many chunks went."""
    removed, key, text_key = (free_name(docs, name) for name in ("removed", "chunks_of", "chunks_text"))
    cuts = repeated_chunks(docs, min_passage_words).groupBy(F.col("doc_id").alias(key), F.col("text_hash").alias(text_key)).agg(
        F.collect_set("chunk").alias(removed))
    same = (F.col("doc_id") == F.col(key)) & (F.xxhash64("text") == F.col(text_key))
    rows = docs.join(saved(cuts, "chunk-cuts").hint("merge"), same, "left").drop(key, text_key)
    kept = F.array_join(F.filter(line_chunks(F.col("text")), lambda x, k: ~F.array_contains(F.col(removed), k)), "\n")
    return rows.withColumns({
        "text": F.when(F.col(removed).isNull(), F.col("text")).otherwise(kept),
        removed: F.coalesce(F.size(removed), F.lit(0)),
    }), removed


def deduplicated_lines(docs: DataFrame, min_passage_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """(doc_id, text, removed_chunks) of every row of ``docs``.

    A null text stays null and an empty one empty; a text that only repeats
    others becomes empty. Rows without an id keep their text. Repeated rows are
    one document with the same cuts, so they stay equal; different texts under one id are documents of their own. Other
    columns are ignored; an empty table gives no rows.
    """
    rows, removed = without_repeats(docs.select("doc_id", "text"), min_passage_words)
    return rows.select("doc_id", "text", F.col(removed).cast("long").alias("removed_chunks"))


def drop_repeats(docs: DataFrame, min_passage_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut and ``n_chars``, where there is one, counted
    anew; a document of which nothing but white space is left goes."""
    rows, removed = without_repeats(docs, min_passage_words)
    rows = rows.where((F.col(removed) == 0) | F.col("text").rlike(r"\S")).drop(removed)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)
