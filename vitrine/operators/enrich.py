"""Language-model enrichment: prompts, landed replies, parsing and merges.

Model calls are made once, kept in a journal as they are answered, and landed in a replies
table (one row per call attempt) before anything uses them; every step here reads that
table, so a bad reply only costs its own batch.
Replies are parsed with Spark's variant type (``try_parse_json``), so prose,
cut-off JSON or an unexpected shape simply yields no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import fence_payload, strip_ws
from vitrine.functions.journal import CallJournal
from vitrine.functions.stats import global_row_number
from vitrine.operators.catalog import pending_products

GENDERS = ["homme", "femme", "enfant", "unisexe", "inconnu"]
ATTRIBUTES = ["material", "sole_type", "closure", "gender", "short_description"]

# ---------------------------------------------------------------------------
# Prompts


def enrichment_batches(products: DataFrame, size: int = 20) -> DataFrame:
    """Pending products in id order cut into numbered batches of ``size``,
    with the prompt line each contributes (first 500 characters of the
    description, or ``N/A``)."""
    pending = pending_products(products, False)
    ranked = global_row_number(pending, "product_id", "rank")
    desc = F.col("description_raw")
    text = F.when(desc.isNull() | (desc == F.lit("")), F.lit("N/A")).otherwise(F.substring(desc, 1, 500))
    line = F.concat(
        F.lit("- ID: "), F.col("product_id").cast("string"),
        F.lit(", Nom: "), F.coalesce("product_name", F.lit("None")),
        F.lit(", Description: "), text,
    )
    return ranked.select(
        "product_id",
        ((F.col("rank") - F.lit(1)).cast("bigint") / F.lit(size)).cast("bigint").alias("batch_no"),
        (((F.col("rank") - F.lit(1)) % F.lit(size)) + F.lit(1)).cast("int").alias("slot"),
        line.alias("prompt_line"),
    )


ATTRIBUTE_INSTRUCTIONS = (
    "For each footwear product below, return JSON {\"products\": [{\"id\", \"material\", "
    "\"sole_type\", \"closure\", \"gender\" (homme, femme, enfant, unisexe or inconnu), "
    "\"short_description\" (about 120 characters, in French)}]}.\n"
)


def batch_prompts(batches: DataFrame, instructions: str = ATTRIBUTE_INSTRUCTIONS) -> DataFrame:
    """One prompt per batch: the instructions followed by its lines in slot
    order, with the batch's product ids."""
    grouped = batches.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.struct("slot", "product_id", "prompt_line"))).alias("lines")
    )
    return grouped.select(
        "batch_no",
        F.transform("lines", lambda x: x["product_id"]).alias("product_ids"),
        F.concat(F.lit(instructions), F.array_join(F.transform("lines", lambda x: x["prompt_line"]), "\n")).alias(
            "prompt"
        ),
    )


# ---------------------------------------------------------------------------
# Calling models (live use)


def batch_infer(prompts: DataFrame, models: Sequence[Callable[[str, str], str]],
                system: str = "", partitions: int | None = None, journal: str | None = None) -> DataFrame:
    """One reply per prompt row: each model is tried once in order and the
    first answer wins; ``reply`` is NULL and ``error`` set when all fail.

    The prompts are spread over ``partitions`` tasks, which bounds how many
    calls run at once. With ``journal``, a shared folder, every answer is kept there as
    soon as it comes, and a prompt that has one is not asked again: not by a retried
    task, not when Spark computes the plan twice, and not by a new run with the same
    folder. Prompts on which every model failed are asked again.
    """
    import pandas as pd

    fns = list(models)

    def ask(prompt):
        error = None
        for i, fn in enumerate(fns):
            try:
                return {"reply": fn(system, prompt), "error": None, "model_index": i}
            except Exception as exc:  # a failing model falls through to the next
                error = f"{type(exc).__name__}: {exc}"
        return {"reply": None, "error": error, "model_index": None}

    def call(batches):
        kept = CallJournal(journal) if journal else None
        for pdf in batches:
            answers = []
            for prompt in pdf["prompt"]:
                answer = kept.answer((system, prompt)) if kept else None
                if answer is None:
                    answer = ask(prompt)
                    if kept and answer["error"] is None:
                        kept.keep((system, prompt), answer)
                answers.append(answer)
            out = pdf.copy()
            for name, kind in (("reply", object), ("error", object), ("model_index", "Int32")):
                out[name] = pd.Series([x[name] for x in answers], dtype=kind)
            yield out

    source = prompts.repartition(partitions) if partitions else prompts
    schema = source.schema.simpleString()[len("struct<"):-1]
    return source.mapInPandas(call, f"{schema}, reply string, error string, model_index int")


FOOTWEAR_QUESTION = (
    "Is this product a shoe or other footwear? Answer YES or NO.\nProduct: %s\nDescription: %s"
)


def model_filter(listings: DataFrame, models: Sequence[Callable[[str, str], str]],
                 partitions: int | None = None, journal: str | None = None) -> DataFrame:
    """Listings a model confirms as footwear: one yes/no question per row
    from its name and whole description; kept when the
    upper-cased reply contains ``YES``; a failed call rejects the row. Run
    it after the cheap keyword filter."""
    prompts = listings.withColumn(
        "prompt",
        F.format_string(FOOTWEAR_QUESTION, F.coalesce("product_name", F.lit("")),
                        F.coalesce("description_raw", F.lit(""))),
    )
    answered = batch_infer(prompts, models, partitions=partitions, journal=journal)
    keep = F.coalesce(F.upper("reply").contains("YES"), F.lit(False))
    return answered.where(keep).drop("prompt", "reply", "error", "model_index")


PERSONA_QUESTION = (
    "Describe the typical buyer of this footwear as JSON with keys nom_persona, age_cible, style_vie, "
    "traits_personnalite, occasion_port.\nID: %s\nProduct: %s\nBrand: %s"
)


def generate_personas(enriched: DataFrame, models: Sequence[Callable[[str, str], str]],
                      partitions: int | None = None, journal: str | None = None) -> DataFrame:
    """One persona call per product (id, name and brand); the reply with any code
    fence removed, unvalidated, as ``persona_reply``."""
    prompts = enriched.select(
        "product_id",
        F.format_string(PERSONA_QUESTION, F.col("product_id").cast("string"), F.coalesce("product_name", F.lit("")),
                        F.coalesce("brand", F.lit(""))).alias("prompt"),
    )
    answered = batch_infer(prompts, models, partitions=partitions, journal=journal)
    return answered.select("product_id", fence_payload("reply").alias("persona_reply"), "error")


# ---------------------------------------------------------------------------
# Landed replies


def _deciding_order() -> Column:
    """Latest call time, then largest call id, then smallest attempt."""
    return F.struct("called_at", "call_id", (-F.col("attempt")).alias("neg_attempt"))


def resolve_model_replies(replies: DataFrame) -> DataFrame:
    """Per (task, subject): the latest successful reply across fallback
    models (NULL when every model failed), the product ids it is about, and
    how many distinct calls were made."""
    ok = F.col("status") == F.lit("ok")
    decided = F.struct("model", "reply", "called_at", "product_ids")
    agg = replies.groupBy("task", "subject").agg(
        F.max_by(F.when(ok, decided), F.when(ok, _deciding_order())).alias("d"),
        F.max_by(F.col("product_ids"), _deciding_order()).alias("latest_ids"),
        F.count_distinct("call_id").alias("calls"),
    )
    return agg.select(
        "task", "subject",
        F.coalesce(F.col("d.product_ids"), F.col("latest_ids")).alias("product_ids"),
        F.col("d.model").alias("model"),
        F.col("d.reply").alias("reply"),
        F.col("d.called_at").alias("called_at"),
        "calls",
    )


def footwear_model_check(replies: DataFrame) -> DataFrame:
    """Verdict of the yes/no footwear question per listing URL: passed when
    the upper-cased deciding reply contains ``YES``."""
    resolved = resolve_model_replies(replies.where(F.col("task") == F.lit("footwear_check")))
    return resolved.select(
        F.col("subject").alias("url"),
        F.coalesce(F.upper("reply").contains("YES"), F.lit(False)).alias("passed"),
        "reply",
    )


def _variant_text(v: Column) -> Column:
    """Text of a JSON value: strings as given, numbers as text, lists joined
    by ', ', JSON null or a missing key as NULL."""
    kind = F.schema_of_variant(v)
    as_list = F.array_join(F.try_variant_get(v, "$", "array<string>"), ", ")
    return (
        F.when(v.isNull() | (kind == F.lit("VOID")), F.lit(None).cast("string"))
        .when(kind.startswith("ARRAY"), as_list)
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def parse_attribute_replies(replies: DataFrame) -> DataFrame:
    """One row per product item of each deciding attribute reply: the fenced
    payload is parsed as JSON; a top-level array or an object's ``products``
    array gives the items; anything else gives no rows."""
    resolved = resolve_model_replies(replies.where(F.col("task") == F.lit("attributes")))
    return parse_items(resolved.where(F.col("reply").isNotNull()))


def parse_items(resolved: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Items of resolved attribute replies (``subject``, ``reply`` columns);
    ``carry`` names reply columns copied onto every item."""
    carry = list(carry)
    parsed = resolved.select("subject", *carry, F.try_parse_json(fence_payload("reply")).alias("_v"))
    v = F.col("_v")
    kind = F.schema_of_variant(v)
    items = (
        F.when(kind.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
        .when(kind.startswith("OBJECT"), F.try_variant_get(v, "$.products", "array<variant>"))
    )
    exploded = parsed.select("subject", *carry, F.posexplode(items).alias("pos", "item"))
    objects = exploded.where(F.coalesce(F.schema_of_variant("item").startswith("OBJECT"), F.lit(False)))
    return objects.select(
        "subject",
        *carry,
        (F.col("pos") + F.lit(1)).cast("int").alias("position"),
        _variant_text(F.variant_get("item", "$.id", "variant")).alias("item_id"),
        *[_variant_text(F.variant_get("item", f"$.{a}", "variant")).alias(a) for a in ATTRIBUTES],
    )


def normalize_attributes(items: DataFrame) -> DataFrame:
    """Defaults for missing attributes (``Inconnu``, ``Standard``, empty
    blurb) and gender lower-cased (not trimmed) and restricted to the five
    allowed values, anything else becoming ``inconnu``."""
    g = F.lower("gender")
    extra = [c for c in items.columns if c not in ("subject", "position", "item_id", *ATTRIBUTES)]
    return items.select(
        "subject", "position", "item_id", *extra,
        F.coalesce("material", F.lit("Inconnu")).alias("material"),
        F.coalesce("sole_type", F.lit("Standard")).alias("sole_type"),
        F.coalesce("closure", F.lit("Inconnu")).alias("closure"),
        F.when(g.isin(GENDERS), g).otherwise(F.lit("inconnu")).alias("gender"),
        F.coalesce("short_description", F.lit("")).alias("short_description"),
    )


def _whole_number(c: Column) -> Column:
    text = strip_ws(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def attribute_winners(products: DataFrame, replies: DataFrame) -> DataFrame:
    """The item that applies to each pending product: its id must be one of
    its reply's product ids; the latest reply, then the highest position,
    wins."""
    attr = replies.where(F.col("task") == F.lit("attributes"))
    resolved = resolve_model_replies(attr).where(F.col("reply").isNotNull())
    items = normalize_attributes(parse_items(resolved, carry=["product_ids", "called_at"]))
    items = items.withColumn("pid", _whole_number(F.col("item_id"))).where(
        F.col("pid").isNotNull() & F.array_contains("product_ids", F.col("pid"))
    )
    pending = products.where(F.col("is_enriched") == F.lit(False)).select(F.col("product_id").alias("pid"))
    items = items.join(pending, "pid", "left_semi")
    return items.groupBy("pid").agg(
        F.max_by(F.struct(*ATTRIBUTES), F.struct("called_at", "position")).alias("win")
    ).select(F.col("pid").alias("product_id"), *[F.col(f"win.{a}").alias(a) for a in ATTRIBUTES])


def enrichment_updates(products: DataFrame, replies: DataFrame) -> DataFrame:
    """The products this run enriches (pending rows with an applying item),
    their new attributes, and their cleaned persona reply (NULL when none).

    Its size is bounded by the replies, not by the catalog, so applying it is
    one left join of the catalog against a small table.
    """
    winners = attribute_winners(products, replies)
    persona = resolve_model_replies(replies.where(F.col("task") == F.lit("persona"))).select(
        F.col("subject"), fence_payload("reply").alias("persona_reply")
    )
    return winners.withColumn("subject", F.col("product_id").cast("string")).join(
        persona, "subject", "left"
    ).drop("subject")


def apply_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Every product row with the updates merged: enriched rows take the new
    attributes and flag, and a non-empty persona reply replaces the old
    persona; all other rows and columns are unchanged."""
    upd = updates.select(
        "product_id", F.lit(True).alias("_hit"),
        *[F.col(a).alias(f"_{a}") for a in ATTRIBUTES], F.col("persona_reply").alias("_persona"),
    )
    joined = products.join(upd, "product_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    use_persona = hit & F.col("_persona").isNotNull() & (F.col("_persona") != F.lit(""))
    out = []
    for c in products.columns:
        if c == "is_enriched":
            out.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c in ATTRIBUTES:
            out.append(F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "persona_json":
            out.append(F.when(use_persona, F.col("_persona")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def merge_enrichment(products: DataFrame, replies: DataFrame) -> DataFrame:
    """Every product row, with the applying item's attributes merged into
    pending rows (which become enriched); other rows keep their values."""
    merged = apply_updates(products.select("product_id", "is_enriched", *ATTRIBUTES, "persona_json"),
                           enrichment_updates(products, replies))
    return merged.select("product_id", "is_enriched", *ATTRIBUTES)


def merge_personas(products: DataFrame, replies: DataFrame) -> DataFrame:
    """Every product row's persona: the cleaned persona reply for products
    newly enriched in this run when it is non-empty, else the old value."""
    merged = apply_updates(products.select("product_id", "is_enriched", *ATTRIBUTES, "persona_json"),
                           enrichment_updates(products, replies))
    return merged.select("product_id", "persona_json")


def enrich_products(products: DataFrame, replies: DataFrame) -> DataFrame:
    """The full product table after one enrichment run: attributes and flag
    from the attribute replies, personas for the newly enriched rows, every
    other column unchanged."""
    return apply_updates(products, enrichment_updates(products, replies))


def model_call_report(replies: DataFrame) -> DataFrame:
    """Per task and model: calls, failed ones, useless answers, and how many of the products
    asked about were answered, each call judged by its own reply.

    An attributes call answers the products whose ids its items name, a persona call its product
    if the cleaned reply is a JSON object. A reply is useless if it is blank or answers none.
    """
    calls = replies.dropDuplicates(["call_id"]).withColumns({
        "ok": F.coalesce(F.col("status") == F.lit("ok"), F.lit(False)), "asked": F.array_distinct(F.coalesce("product_ids", F.array().cast("array<bigint>")))})
    attributes = calls.where(F.col("ok") & (F.col("task") == F.lit("attributes")) & F.col("reply").isNotNull())
    named = parse_items(attributes, carry=["call_id", "asked"]).withColumn("id", _whole_number(F.col("item_id")))
    answered = named.where(F.array_contains("asked", F.col("id"))).groupBy("call_id").agg(F.count_distinct("id").alias("named"))
    persona = F.coalesce(F.schema_of_variant(F.try_parse_json(fence_payload("reply"))).startswith("OBJECT"), F.lit(False))
    calls = calls.join(answered, "call_id", "left").withColumn(
        "answered", F.when(F.col("task") == F.lit("attributes"), F.coalesce("named", F.lit(0)))
        .when((F.col("task") == F.lit("persona")) & F.col("ok") & persona, F.size("asked")).otherwise(0))
    blank = F.coalesce(strip_ws("reply"), F.lit("")) == F.lit("")
    useless = F.col("ok") & (blank | (F.col("task").isin("attributes", "persona") & (F.col("answered") == F.lit(0))))
    return calls.groupBy("task", "model").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("ok")).alias("failed"), F.count_if(useless).alias("useless"),
        F.sum(F.size("asked")).alias("asked"), F.sum("answered").cast("bigint").alias("answered"))


ENRICH_COLUMNS = ["product_id", "is_enriched", *ATTRIBUTES, "persona_json"]
