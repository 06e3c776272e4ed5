"""Enrichment: replies parsed and merged as a plain-Python reading of the
replies table gives, plus idempotence and edge cases."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from vitrine.operators import enrich as en
from vitrine.sources.tables import read_table


def _payload(reply: str) -> str:
    if "```json" in reply:
        text = reply.split("```json", 1)[1].split("```", 1)[0]
    elif "```" in reply:
        text = reply.split("```")[1]
    else:
        text = reply
    return text.strip()


def _text(v):
    if v is None:
        return None
    if isinstance(v, list):
        return ", ".join(str(x) for x in v)
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _order(r):
    return (r["called_at"], r["call_id"], -r["attempt"])


def _resolve(rows):
    """Deciding reply per (task, subject), as the job defines it."""
    by = defaultdict(list)
    for r in rows:
        by[(r["task"], r["subject"])].append(r)
    out = {}
    for key, rs in by.items():
        ok = [r for r in rs if r["status"] == "ok"]
        out[key] = max(ok, key=_order) if ok else None
    return out


def _items(reply):
    try:
        data = json.loads(_payload(reply))
    except ValueError:
        return []
    if isinstance(data, dict):
        data = data.get("products")
    if not isinstance(data, list):
        return []
    return [(i + 1, item) for i, item in enumerate(data) if isinstance(item, dict)]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "products"), read_table(spark, sf001, "model_replies")


def test_parse_matches_python(tables):
    _, replies = tables
    resolved = _resolve(replies.collect())
    want = set()
    for (task, subject), r in resolved.items():
        if task != "attributes" or r is None or r["reply"] is None:
            continue
        for pos, item in _items(r["reply"]):
            want.add((subject, pos, _text(item.get("id")), *[_text(item.get(a)) for a in en.ATTRIBUTES]))
    got = {tuple(r) for r in en.parse_attribute_replies(replies).collect()}
    assert got == want


def test_merge_matches_python(tables):
    products, replies = tables
    prows = {r["product_id"]: r for r in products.collect()}
    resolved = _resolve(replies.collect())
    best = {}
    for (task, subject), r in resolved.items():
        if task != "attributes" or r is None:
            continue
        for pos, item in _items(r["reply"]):
            raw = _text(item.get("id"))
            if raw is None or not raw.strip().lstrip("+-").isdigit():
                continue
            pid = int(raw.strip())
            if pid not in r["product_ids"] or pid not in prows or prows[pid]["is_enriched"] is not False:
                continue
            rank = (r["called_at"], pos)
            if pid not in best or rank > best[pid][0]:
                g = _text(item.get("gender"))
                g = g.lower() if g is not None else None
                attrs = (
                    _text(item.get("material")) if item.get("material") is not None else "Inconnu",
                    _text(item.get("sole_type")) if item.get("sole_type") is not None else "Standard",
                    _text(item.get("closure")) if item.get("closure") is not None else "Inconnu",
                    g if g in en.GENDERS else "inconnu",
                    _text(item.get("short_description")) if item.get("short_description") is not None else "",
                )
                best[pid] = (rank, attrs)
    merged = {r["product_id"]: r for r in en.merge_enrichment(products, replies).collect()}
    assert merged.keys() == prows.keys()
    for pid, row in merged.items():
        if pid in best:
            assert row["is_enriched"] is True
            assert (row["material"], row["sole_type"], row["closure"], row["gender"],
                    row["short_description"]) == best[pid][1]
        else:
            old = prows[pid]
            assert row["is_enriched"] == old["is_enriched"]
            assert row["material"] == old["material"]


def test_rerun_changes_nothing(spark, tables):
    products, replies = tables
    once = en.enrich_products(products, replies).cache()
    twice = en.enrich_products(once, replies)
    cols = en.ENRICH_COLUMNS
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0


def test_normalize_gender_and_defaults(spark):
    # Made-up parsed items covering the gender rules.
    items = spark.createDataFrame(
        [("s", 1, "1", None, None, None, "FEMME", None), ("s", 2, "2", "Cuir", "Gomme", "Lacets", " femme", "x"),
         ("s", 3, "3", "Cuir", None, None, "men", None), ("s", 4, "4", None, None, None, None, None)],
        "subject string, position int, item_id string, material string, sole_type string, closure string, "
        "gender string, short_description string",
    )
    got = {r["position"]: r for r in en.normalize_attributes(items).collect()}
    assert got[1]["gender"] == "femme" and got[1]["material"] == "Inconnu" and got[1]["sole_type"] == "Standard"
    assert got[2]["gender"] == "inconnu" and got[2]["short_description"] == "x"
    assert got[3]["gender"] == "inconnu"
    assert got[4]["gender"] == "inconnu" and got[4]["short_description"] == "" and got[4]["closure"] == "Inconnu"


def test_batches_cover_pending_in_order(spark, tables):
    products, _ = tables
    rows = sorted(en.enrichment_batches(products, 20).collect(), key=lambda r: r["product_id"])
    pending = sorted(r["product_id"] for r in products.where("is_enriched = false").collect())
    assert [r["product_id"] for r in rows] == pending
    assert [(r["batch_no"], r["slot"]) for r in rows] == [(i // 20, i % 20 + 1) for i in range(len(rows))]


def test_batch_infer_falls_back_between_models(spark):
    # Made-up prompts and stand-in model functions.
    prompts = spark.createDataFrame([(0, "ok please"), (1, "fail first"), (2, "fail all")], "batch_no long, prompt string")

    def first(system, prompt):
        if "fail" in prompt:
            raise RuntimeError("down")
        return "A:" + prompt

    def second(system, prompt):
        if "all" in prompt:
            raise RuntimeError("down too")
        return "B:" + prompt

    got = {r["batch_no"]: r for r in en.batch_infer(prompts, [first, second], partitions=2).collect()}
    assert got[0]["reply"] == "A:ok please" and got[0]["model_index"] == 0
    assert got[1]["reply"] == "B:fail first" and got[1]["model_index"] == 1
    assert got[2]["reply"] is None and "down too" in got[2]["error"]


def test_live_footwear_check_and_personas(spark):
    # Made-up listings and stand-in model functions.
    listings = spark.createDataFrame(
        [(1, "Chelsea boot", "leather"), (2, "shoe bag", None), (3, "sandal", "summer")],
        "product_id long, product_name string, description_raw string",
    )

    def yes_no(system, prompt):
        if "sandal" in prompt:
            raise RuntimeError("down")
        return "no" if "bag" in prompt else "Yes, this is footwear."

    kept = {r["product_id"] for r in en.model_filter(listings, [yes_no]).collect()}
    assert kept == {1}

    def persona(system, prompt):
        return '```json\n{"nom_persona": "Léa"}\n```'

    got = en.generate_personas(listings.withColumn("brand", listings.product_name), [persona]).collect()
    assert {r["persona_reply"] for r in got} == {'{"nom_persona": "Léa"}'}


def test_literal_stock_flag(spark):
    from vitrine.functions.columns import in_stock_flag

    rows = spark.createDataFrame([("in_stock",), ("InStock",), (None,)], "s string")
    got = [tuple(r) for r in rows.select(in_stock_flag("s"), in_stock_flag("s", literal=True)).collect()]
    assert got == [(1, 0), (1, 1), (0, 0)]


def test_no_answered_prompt_is_asked_again(spark, tmp_path):
    """A worker that dies half-way loses no answer; failed prompts are asked again."""
    asked, journal = tmp_path / "asked", str(tmp_path / "journal")
    asked.mkdir()

    def model(system, prompt):
        import os
        import uuid

        if len(os.listdir(asked)) == 12:
            (asked / "died").touch()
            os._exit(1)
        if prompt == "no 3" and not (asked / "died").exists():
            raise ValueError("busy")
        (asked / f"{prompt}-{uuid.uuid4().hex}").touch()
        return prompt.upper()

    prompts = spark.createDataFrame([(k, f"no {k}") for k in range(30)], "k int, prompt string").coalesce(1)
    with pytest.raises(Exception, match="exited unexpectedly|crashed"):
        en.batch_infer(prompts, [model], journal=journal).collect()
    for _ in range(2):
        got = {r["k"]: (r["reply"], r["error"]) for r in en.batch_infer(prompts, [model], journal=journal).collect()}
        assert got == {k: (f"NO {k}", None) for k in range(30)}
    calls = [p.name.rpartition("-")[0] for p in asked.iterdir() if p.name != "died"]
    assert sorted(calls) == sorted(f"no {k}" for k in range(30))
