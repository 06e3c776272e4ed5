"""Toxicity scores and tokenizer alignment against plain-Python versions and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.test_llm import EXTRA, ODD_TEXTS, prose
from vitrine.llm import curve_packing, token_alignment, toxicity

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def table(spark, texts):
    return spark.createDataFrame([(k, t, "s", "r", "f", "p", "q", "x") for k, t in texts], EXTRA)


def test_toxicity_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("documents", "labels"))
    rows = toxicity.toxicity(docs, labels).cache()
    assert rows.count() == docs.count() and rows.where("score < 0 OR score > 1 OR predicted <> int(score >= 0.3)").count() == 0
    # Insults stand in English documents only.
    english = rows.where("held_out").join(labels, "doc_id").join(docs.where("lang = 'en'").select("doc_id"), "doc_id").collect()
    toxic, ordinary = ([r["predicted"] for r in english if r["toxic"] == x] for x in (1, 0))
    assert sum(toxic) >= 0.9 * len(toxic) and sum(ordinary) <= 0.02 * len(ordinary)


def test_toxicity_of_odd_rows(spark):
    # Made-up insults in half of the texts; the labels of one class of copies disagree.
    rng = random.Random(4)
    texts = [(k, " ".join(rng.choices(["the", "boat", "sails", "home", "late"], k=30) + ["you", "grumblefoot"] * (k % 2))) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k, _ in texts] + [(7, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    odd = [(1000 + k, t) for k, t in enumerate(ODD_TEXTS)] + [(None, "you grumblefoot"), (None, "you grumblefoot"), (1, texts[1][1])]
    got = toxicity.toxicity(table(spark, texts + odd), labels).collect()
    assert len(got) == len(texts) + len(odd)
    assert all(r["predicted"] == r["doc_id"] % 2 for r in got if r["doc_id"] is not None and r["doc_id"] < 1000)
    assert [r["predicted"] for r in got if r["doc_id"] is None] == [1, 1]
    assert {r["predicted"] for r in got if (r["doc_id"] or 0) >= 1000} == {0}
    assert toxicity.toxicity(table(spark, []), labels).count() == 0
    assert {r["score"] for r in toxicity.toxicity(table(spark, odd), labels.limit(0)).collect()} == {0.0}
    assert {r["score"] for r in toxicity.toxicity(table(spark, texts), labels.where("toxic = 1")).collect()} == {1.0}


def test_word_chances_add_up(spark):
    texts = [(prose(k, 40) + (" foul word" if k % 3 == 0 else " fair word"), k % 3 == 0) for k in range(60)]
    weights = {r["term"]: r["weight"] for r in toxicity.expression_weights(spark.createDataFrame(texts, "text string, toxic boolean")).collect()}
    words, pairs = toxicity.text_terms("foul fair word")
    assert weights.get(words[0], 0) + weights.get(pairs[0], 0) + weights.get(toxicity.text_terms("foul word")[1][1], 0) > 1
    assert weights.get(words[2], 0) == 0


def test_chances_after_a_word_add_up(spark):
    # Made-up insults: "you" comes before one in toxic texts and before ordinary words elsewhere.
    texts = [(f"you grumblefoot {prose(k, 20)}" if k % 2 else f"you {prose(k, 20)} grumblefoot", k % 2 == 1) for k in range(120)]
    weights = {r["term"]: r["weight"] for r in toxicity.expression_weights(spark.createDataFrame(texts, "text string, toxic boolean")).collect()}
    words, pairs = toxicity.text_terms("you grumblefoot")
    after_you = int(words[0]) << 32 | toxicity.ANY
    after_you -= (after_you >> 63) << 64
    assert weights[pairs[1]] + weights.get(words[1], 0) + weights[after_you] > 1
    # What toxic texts give to the insult, they take from all other words after "you".
    assert weights[after_you] < -1


@pytest.mark.parametrize("common", [0, 1, 10])
def test_common_and_rare_terms_count_alike(spark, monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON_TERMS", common)
    docs = table(spark, [(k, f"foul text {k}") for k in range(300)] + [(k, "foul foul copy") for k in range(300, 400)]).repartition(3)
    terms = [int(toxicity.text_terms(word)[0][0]) for word in ("foul", "copy")]
    weights = spark.createDataFrame([(terms[0], 3.0, 500), (terms[1], 1.5, 100)], "term long, weight double, uses long")
    got = toxicity.log_ratios(docs, weights).collect()
    assert len(got) == 301 and sorted({round(r["ratio"], 9) for r in got}) == [1.0, 2.5]


def brute_alignment(texts):
    """Links and groups of every text by comparing all of its tokens' byte ranges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_model, b_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_model.encode_special_tokens = True
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}

    def spans(ids, name_of):
        place, out = 0, []
        for i in ids:
            out.append((i, place, place := place + len(name_of(i))))
        return out

    def piece(i):
        name = b_model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_model.is_byte(i) else name.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if b"".join(map(piece, b)) != (f" {text}".encode() if text else b""):
            a, b = [], []
        a, b = spans(a, lambda i: bytes(byte_of[c] for c in a_model.id_to_token(i))), spans(b, piece)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups, ends = [], sorted({x[2] for x in a} & {y[2] for y in b})
        for low, high in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(x[0]) for x in side if low < x[2] <= high) for side in (a, b)))
        rows.append((len(a), len(b), groups, links))
    return rows


@needs_tokenizers
def test_alignment_equals_brute_force(spark):
    short = [t if t is None or len(t) < 2000 else t[:300] for t in ODD_TEXTS]
    texts = short + ["▁ the mark ▁", "<s> </s> <unk> <0x41>", "naïve café’s 12,345.67\n\n\tend  ", " leading", "<|endoftext|>", "日本語のテキスト", "a", " "]
    rows = list(enumerate(texts)) + [(None, "no id"), (None, None), (3, texts[3])]
    want = brute_alignment([t for _, t in rows])
    docs_with = Counter(pair for x in want for pair in set(x[3]))
    best = defaultdict(int)
    for (a, _), n in docs_with.items():
        best[a] = max(best[a], n)
    got = token_alignment.alignment_digests(table(spark, rows)).collect()
    digests = Counter()
    for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, want):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        digests[(doc_id, n_a, n_b, len(groups), len(links), sum(docs_with[x] == best[x[0]] for x in links), sum(docs_with[x] for x in links), digest)] += 1
    assert Counter(tuple(r) for r in got) == digests
    assert token_alignment.alignment_digests(table(spark, [])).count() == 0
    whole = token_alignment.alignment_digests(table(spark, list(enumerate(ODD_TEXTS)))).collect()
    assert len(whole) == len(ODD_TEXTS) and all(r["n_links"] >= max(r["n_a"], r["n_b"]) for r in whole)


@needs_tokenizers
@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_blank_runs_pack(spark, blank):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    text = f"start <|endoftext|>{blank * 2_000_000}end"
    want = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert curve_packing.text_ids(text, f"{folder}/byte_bpe_50k.json").tolist() == want
    pieces = curve_packing.packed(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert pieces.agg(F.sum("length")).first()[0] == len(want) + 1
