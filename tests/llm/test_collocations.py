"""Collocations against a plain count of every phrase, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.test_llm import EXTRA, ODD_TEXTS
from vitrine.llm import collocations
from vitrine.llm.collocations import Packing

DOCS = EXTRA.replace("predicted", "lang")


def brute(rows, min_count, per_language):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * found[p[i:j]]}
        best = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(best)[:per_language], 1)]
    return sorted(out)


@pytest.mark.parametrize("min_count, per_language", [(3, 50), (30, 2000)])
def test_collocations_equal_a_plain_count(spark, min_count, per_language):
    rng = random.Random(6)
    words = ["La", "la", "New", "york", "City", "of", "été", "日本", "x", "y-z", "𝄞", "ﬁ"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", ", ", "\n", " ", "\x0b"]) for _ in range(60)) for _ in range(90)]
    texts += ["new york city hall stands here"] * 40
    rows = [(rng.choice(["en", "fr", None]), t) for t in texts] + [("en", t) for t in ODD_TEXTS] + [("de", " "), ("und", "la la la")]
    table = spark.createDataFrame([(k, t, "s", "r", "f", "p", "q", lang) for k, (lang, t) in enumerate(rows)], DOCS)
    got = collocations.collocations(table, min_count, per_language)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute(rows, min_count, per_language)
    assert want and sorted(map(tuple, got.collect())) == want


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("bits, shard_bits", [(1, 1), (3, 0), (17, 5), (27, 20), (32, 9)])
def test_filters_give_back_every_count(bits, shard_bits):
    packing, rng = Packing(bits, shard_bits), np.random.default_rng(bits)
    for size in (2, 3, 4):
        ids = np.unique(rng.integers(0, 1 << bits, (3000, size)), axis=0)
        head, tail = packing.pack(ids)
        n = rng.choice([1, 2, 254, 255, 256, 10**12], len(ids))
        order = np.lexsort((tail, head))
        filters = collocations.to_filters(packing, size, head[order], tail[order], n[order])
        assert filters["shard"].is_unique and filters["shard"].max() < 1 << shard_bits
        back = [np.concatenate(x) for x in zip(*(collocations.from_filter(packing, row) for row in filters.itertuples()))]
        assert (packing.unpack(back[0], back[1], size) == ids[order]).all() and (back[2] == n[order]).all()
