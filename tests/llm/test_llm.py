"""The training-data operators against plain-Python versions, round trips and
held-out accuracy, on small rows made up here: nulls, empty and long texts, ties,
repeated rows, empty tables and extra columns included."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import (
    bpe,
    curve_packing,
    embedding_dedup,
    language_id,
    line_dedup,
    page_text,
    quality_rules,
    sharding,
    simhash_dedup,
    warc_fixity,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = "doc_id long, text string, score string, removed string, fp string, place string, quality string, predicted string"
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


ODD_TEXTS = [None, "", "  \n\t ", "word", "a b c", "Été ŒUF 日本 😀", "x" * 30_000, " ".join(["same"] * 5000),
             "<|endoftext|> it's\x0b\x1c 12²", prose(1, 9000), "line\n" * 300, prose(2, 60), prose(2, 60)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, t) for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "no id here"), (None, None)]
    return spark.createDataFrame([(i, t, "s", "r", "f", "p", "q", "x") for i, t in rows], EXTRA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], EXTRA)


def components(nodes, linked):
    """Smallest node reachable from each, by repeated minima."""
    group = {n: n for n in nodes}
    while True:
        before = dict(group)
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_simhash_groups(spark, odd_docs, no_docs):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = prose(3, 400).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 400, 10)]
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + k, t) for k, t in enumerate([*near, near[0]])], "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}
    prints = {i: brute(t) for i, t in texts.items()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = components(prints, linked)
    rows = simhash_dedup.near_duplicates(docs).collect()
    assert len(rows) == docs.where("doc_id IS NOT NULL").count()
    for r in rows:
        assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", want[r["doc_id"]])
    assert simhash_dedup.near_duplicates(no_docs).count() == 0


def test_archive_audit_finds_the_damage(spark):
    rows = [(f"file-{k // 40}", k, bytes([k % 251]) * (1000 + 97 * k)) for k in range(120)] + [("file-0", 500, None)]
    records = spark.createDataFrame(rows, "archive string, record_id long, content binary")
    index = warc_fixity.record_index(records).cache()
    place: dict[str, int] = {}
    starts = {}
    for archive, record, content in sorted(rows, key=lambda r: r[:2]):
        starts[record] = place.get(archive, 0)
        place[archive] = starts[record] + len(content or b"")
    assert {r["record_id"]: r["offset"] for r in index.collect()} == starts
    assert warc_fixity.audit(index, index).count() == 0
    other = index.where("record_id <> 7").withColumn("digest", F.when(F.col("record_id") == 60, "bad").otherwise(F.col("digest")))
    extra = index.limit(1).withColumns({"record_id": F.lit(900).cast("long"), "archive": F.lit("file-9")})
    found = {r["record_id"]: r["finding"] for r in warc_fixity.audit(index, other.unionByName(extra)).collect()}
    assert found == {7: "missing", 60: "changed", 900: "extra"}
    assert warc_fixity.audit(index, index.limit(0)).count() == index.count()
    assert warc_fixity.audit(index.limit(0), index.limit(0)).count() == 0
    assert warc_fixity.audit(index, index.unionByName(index.where("record_id = 3"))).first()["finding"] == "changed"


def test_archive_audit_of_a_copy_with_lost_and_shortened_records(spark):
    # Made-up records; the copy is damaged on purpose and indexed by itself.
    rows = [(f"file-{k // 60}", k, bytes([k]) * (3000 + 97 * k)) for k in range(120)] + [("file-0", 5, b"again")]
    copy = [(a, k, c[:10] if k == 70 else c) for a, k, c in rows if k != 7]
    indexes = [warc_fixity.record_index(spark.createDataFrame(x, "archive string, record_id long, content binary")) for x in (rows, copy)]
    assert {(r["record_id"], r["finding"]) for r in warc_fixity.audit(*indexes).collect()} == {(7, "missing"), (70, "changed")}
    assert warc_fixity.audit(indexes[0], indexes[0]).count() == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(16)
    vectors = [(centre + 0.05 * rng.standard_normal(16)).tolist() for _ in range(60)] + rng.standard_normal((80, 16)).tolist()
    rows = [(k, v, k % 2, "x") for k, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0, "x"), (201, [2 * x for x in vectors[0]], 0, "x"), (202, vectors[0], None, "x"), (203, None, 0, "x"),
             (204, [0.0] * 16, 0, "x"), (205, [float("nan")] * 16, 0, "x"), (206, [None, *vectors[0][1:]], 0, "x"), (207, [1.0], 0, "x"), (208, [], 0, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links string")
    usable = {i: (l, np.array(v) / np.linalg.norm(v)) for i, v, l, _ in rows if i < 202}
    linked = [(a, b) for a in usable for b in usable if a < b and usable[a][0] == usable[b][0] and usable[a][1] @ usable[b][1] >= 0.98]
    links, group = Counter(x for pair in linked for x in pair), components([r[0] for r in rows], linked)
    got = embedding_dedup.near_duplicates(table).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        (i, links[i], group[i], group[i] == i) for i in group} and len(got) == len(rows)
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    place = curve_packing.hilbert_index(grid, 3)
    assert sorted(place) == list(range(512))
    assert set(np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1)) == {1}


def test_packing_keeps_every_token(odd_docs, no_docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    pieces = curve_packing.packed(odd_docs.dropDuplicates(["doc_id"]), sequence_tokens=64).collect()
    for row in odd_docs.where("doc_id IS NOT NULL").collect():
        own = sorted((p for p in pieces if p["doc_id"] == row["doc_id"]), key=lambda p: p["start"])
        want = [*model.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p["ids"] for p in own), dtype="<u4").tolist() == want
        assert {p["doc_tokens"] for p in own} == {len(want)}
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        sequences.setdefault(p["sequence_id"], []).append(p)
    for parts in sequences.values():
        ends = np.cumsum([p["length"] for p in parts])
        assert [p["offset"] for p in parts] == [0, *ends[:-1]] and ends[-1] <= 64 and int(ends[-1]).bit_count() == 1
    assert curve_packing.packed(no_docs).count() == 0


def test_bpe_equals_the_tokenizers_library(odd_docs, no_docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    for row, back in zip(bpe.encode(odd_docs).collect(), bpe.decode(bpe.encode(odd_docs)).collect()):
        text = dict(enumerate(ODD_TEXTS)).get(row["doc_id"]) if row["doc_id"] is not None else None
        if row["doc_id"] is not None:
            ids = model.encode(text or "", add_special_tokens=False).ids
            assert row["ids"] == ids and back["text"] == model.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip_digests(no_docs).count() == 0


def test_repeated_passages_go_once(spark, odd_docs, no_docs):
    passage = prose(7, 70)
    several = "\n".join(prose(s, 55) for s in (8, 9))
    texts = [f"{prose(20, 5)}\n{passage}", f"{passage}\n{prose(21, 30)}", f"x\n{several}\ny\nshort line", f"short line\n{several}", prose(22, 40), passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.deduplicated_lines(docs).collect()}
    assert got == {0: texts[0], 1: prose(21, 30), 2: texts[2], 3: "short line", 4: texts[4], 5: ""}
    odd = line_dedup.deduplicated_lines(odd_docs)
    assert odd.count() == odd_docs.count()
    kept = {r["doc_id"]: r["text"] for r in odd.collect()}
    assert all(kept[k] == ODD_TEXTS[k] for k in range(10)) and kept[12] == ""
    assert line_dedup.deduplicated_lines(no_docs).count() == 0
    chunks = odd_docs.select("text", F.array_join(line_dedup.line_chunks(F.col("text")), "\n").alias("again"))
    assert chunks.where("NOT text <=> again").count() == 0


def test_repeated_passages_of_short_lines_go(spark):
    passage = "\n".join(prose(100 + k, 8) for k in range(50))
    greeting = prose(90, 6)
    texts = [f"{prose(80, 60)}\n{passage}\n{prose(81, 60)}\n{greeting}", f"{prose(82, 60)}\n{passage}\n{prose(83, 60)}\n{greeting}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.deduplicated_lines(docs).collect()}
    assert got == {0: texts[0], 1: f"{prose(82, 60)}\n{prose(83, 60)}\n{greeting}"}


def test_texts_under_one_id_are_cut_apart(spark):
    repeated, other = prose(70, 60), prose(71, 60)
    docs = spark.createDataFrame([(1, repeated), (2, repeated), (2, other), (2, other)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["text"]) for r in line_dedup.deduplicated_lines(docs).collect())
    assert got == sorted([(1, repeated), (2, ""), (2, other), (2, other)])


def test_near_duplicate_stage_keeps_different_texts(spark, sf0001):
    texts = [prose(k, 60) for k in range(40, 46)]
    near = f"{prose(47, 900)} {{}} {prose(48, 900)}"
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (7, near.format("a")), (6, near.format("b")), (None, near.format("c"))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept_id string")
    got = corpus_pipeline.near_duplicates(spark, docs, sf0001)
    assert got.columns == docs.columns
    want = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, near.format("b"))]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(want, key=str)


PAGE = """<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="promo">Buy it</div>
<p>Same words on every page of the site</p><article><header><h1>Story {0}</h1></header><p>First &amp; <b>bold</b>&nbsp; {0}
<p title="a > b">Second {0}<script>var x = "</p>"</script></p><div id="comments"><p>I like it</p></div></article><footer>end</footer></body></html>"""


def test_page_text(spark):
    assert page_text.main_text(PAGE.format(1)) == "Story 1\nFirst & bold 1\nSecond 1"
    bare = PAGE.replace("<article>", "<div>").replace("</article>", "</div>").replace("<header>", "").replace("</header>", "")
    pages = [(k, f"https://a.example/{k}", bare.format(prose(k, 30)), "x") for k in range(8)]
    pages += [(90, None, None, "x"), (91, "not a url", "", "x"), (92, "https://b.example/", "plain &lt;text", "x"), (92, "https://b.example/", "plain &lt;text", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in page_text.extracted(table).collect()}
    assert "Same words" not in got[3]["text"] and got[3]["text"].startswith("Story") and got[3]["text"].count("\n") == 2
    assert (got[90]["text"], got[91]["text"], got[92]["text"], got[92]["n_chars"]) == ("", "", "plain <text", 11)
    assert page_text.extracted(table).count() == len(pages) and page_text.extracted(table.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">{}</div>', '<div id="page" class="no-comments"><div>{}</div></div>', "{}"])
@pytest.mark.parametrize("article", [
    '<article class="post related-posts-on">{}</article>', '<article><div class="share-enabled">{}</div></article>', "<main>{}</main>", "<div>{}</div>"])
def test_names_of_wrappers_hide_no_article(wrapper, article):
    story = "<p>The first part of a story.</p><p>And its second part, with an end.</p>"
    side = '<div class="sidebar"><article>A teaser</article></div><div id="comments"><p>I like it</p></div>'
    page = f"<body><nav>Home</nav>{wrapper.format(article.format(story) + side)}<footer>end</footer></body>"
    assert page_text.main_text(page) == "The first part of a story.\nAnd its second part, with an end."


@pytest.mark.parametrize("story", ["<div>{}</div>", "<main>{}</main>", "<main><div>{}</div></main>"])
def test_a_teaser_hides_no_story(story):
    text = prose(60, 200)
    page = f"<body><nav>Home</nav>{story.format(f'<p>{text}</p>')}<article><p>Read on: a short teaser</p></article><footer>end</footer></body>"
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("part", ['<a title="', "<p class='x", "<a <b ", "<div \"' ", "<!-", "</", "<script '"])
def test_open_tags_take_no_time(part):
    started = time.monotonic()
    assert page_text.main_text("<body><p>Seen</p>" + part * (1_000_000 // len(part))).startswith("Seen")
    assert time.monotonic() - started < 5


def test_languages_held_out(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = language_id.languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
    model = language_id.fit(docs.where(~language_id.held_out()))
    odd = language_id.languages(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {0, 1, 2, None}
    assert language_id.languages(no_docs.withColumn("lang", F.lit("en"))).count() == 0
    unlabelled = language_id.languages(odd_docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r["lang_pred"] for r in unlabelled} == {"und"}


# Made up for the test: the same small story in languages that the documents do not have, and letters at random.
OTHER_LANGUAGES = [
    "Kaupungin vanha satama oli hiljainen, kun ensimmäiset kalastajat palasivat aamulla mereltä. He purkivat saaliinsa laiturille ja puhuivat säästä.",
    "Sabah erkenden balıkçılar limana döndüler ve tuttukları balıkları iskeleye boşalttılar. Gece boyunca hava soğumuştu, herkes bundan söz ediyordu.",
    "Wczesnym rankiem rybacy wrócili do portu i wyładowali swój połów na nabrzeże. W nocy zrobiło się zimniej i wszyscy o tym rozmawiali.",
    "Рано утром рыбаки вернулись в гавань и выгрузили свой улов на причал. Ночью похолодало, и все говорили только об этом.",
    "清晨，渔民们回到港口，把捕到的鱼卸在码头上。夜里天气变冷了，大家都在谈论这件事。",
    "xqzv kjwq pfgh zzxk vbnm qwrt plkj hgfd zxcv mnbq wrtp lkjh gfds qzxw cvbn mplk jhgf dsqw rtzx",
]


def test_other_languages_go(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang").where("size(split(text, ' ')) >= 20")
    others = spark.createDataFrame([(-k, t, None) for k, t in enumerate(OTHER_LANGUAGES, 1)], docs.schema)
    for known in (docs, docs.where("lang = 'en'")):
        kept = language_id.keep_recognised(known.unionByName(others)).cache()
        assert kept.where("doc_id < 0").count() == 0 and kept.count() >= 0.995 * known.count()


def test_quality_statistics(spark, odd_docs, no_docs):
    def brute(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if often[w] > 1:
                covered.update(range(i, i + 5))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    more = ["a b c d e f a b c d e", "## ** a|b <c>\nx\nx\ny", "q w e r t " * 3 + "z"]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(50 + k, t) for k, t in enumerate(more)], "doc_id long, text string"))
    texts = dict(enumerate(ODD_TEXTS)) | {50 + k: t for k, t in enumerate(more)}
    rows = quality_rules.quality_report(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r["doc_id"] is not None:
            stats = brute(texts[r["doc_id"]])
            assert tuple(r[c] for c in quality_rules.STATISTICS) == stats
            assert r["base_failed"] == (stats[0] < 10 or 100 * stats[4] > 20 * stats[0]) and not (r["kept"] and r["base_failed"])
    assert quality_rules.quality_report(no_docs).count() == 0


def test_shards_are_near_equal(spark, odd_docs, no_docs, tmp_path):
    docs = spark.createDataFrame([(k, prose(k, 5 + k % 40)) for k in range(3000)], "doc_id long, text string")
    rows = sharding.sharded(docs, map_path=str(tmp_path / "map")).collect()
    texts, load, places = {r["doc_id"]: r["text"] for r in docs.collect()}, Counter(), {}
    for r in rows:
        raw = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(raw) + 8, zlib.crc32(raw), "bytes", None)
        load[r["shard"]] += r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert set(load) == set(range(24)) and max(load.values()) - min(load.values()) < 0.01 * max(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    first, second = (dict(sharding.read_map(spark, str(tmp_path / "map"), v).collect()) for v in (1, 2))
    assert len(first) == len(second) == sharding.SLOTS and first != second
    assert sharding.sharded(odd_docs).count() == odd_docs.count() and sharding.sharded(no_docs).count() == 0


def test_a_stored_map_is_edited(spark, tmp_path):
    path = str(tmp_path / "map")
    docs = spark.createDataFrame([(k, prose(k, 5 + k % 40)) for k in range(2000)], "doc_id long, text string")
    before = {r["doc_id"]: r["shard"] for r in sharding.sharded(docs, map_path=path).collect()}
    grown = docs.unionByName(spark.createDataFrame([(k, prose(k, 30)) for k in range(5000, 5100)], "doc_id long, text string"))
    rows = sharding.sharded(grown, map_path=path).collect()
    load = Counter()
    for r in rows:
        load[r["shard"]] += r["size"]
    moved = sum(before[r["doc_id"]] != r["shard"] for r in rows if r["doc_id"] in before)
    assert sharding.latest_version(spark, path) == 3 and 0 < moved < 0.2 * len(before)
    assert max(load.values()) - min(load.values()) < 0.02 * max(load.values())
    assert {r["shard"] for r in sharding.sharded(docs, shards=7, map_path=path).collect()} == set(range(7))


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    odd = spark.createDataFrame([(10**6 + k, t, None, None, None) for k, t in enumerate(ODD_TEXTS)] + [(None,) * 5], docs.schema)
    rows = docs.unionByName(odd).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, rows, sf0001)
        assert out.columns == docs.columns and 0 < out.count() <= rows.count()
        assert stage(spark, rows.limit(0), sf0001).count() == 0
        rows = out.cache()
    assert rows.select("doc_id").distinct().count() == rows.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() > 100
