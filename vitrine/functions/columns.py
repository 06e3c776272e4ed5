"""Built-in column expressions used across the catalog operators.

All of these stay inside the JVM (whole-stage code generation); none calls
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: Unicode White_Space plus
# the ASCII separators 0x1C-0x1F.
_WS = r"[\s\x{1C}-\x{1F}]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove outer Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col_(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def nan_to_null(c) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def zero_if_missing(c) -> Column:
    """0 for NULL or NaN doubles."""
    c = col_(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def url_authority(c) -> Column:
    """Host with port of a URL, NULL when the text has none."""
    return F.try_parse_url(col_(c), F.lit("AUTHORITY"))


def host_key(c) -> Column:
    """Authority lower-cased without a leading ``www.``: the key that ties
    pages, shops and crawled URLs to one another."""
    return F.regexp_replace(F.lower(url_authority(c)), r"^www\.", "")


def scheme_authority(c) -> Column:
    """``scheme://authority`` of a URL."""
    c = col_(c)
    return F.concat(F.try_parse_url(c, F.lit("PROTOCOL")), F.lit("://"), url_authority(c))


def in_stock_flag(c, literal: bool = False) -> Column:
    """1 when the status, lower-cased with every ``_`` removed, contains
    ``instock``; else 0 (NULL too). ``literal=True`` keeps the underscores,
    so the crawler's own ``in_stock`` value never counts."""
    text = F.lower(col_(c))
    if not literal:
        text = F.replace(text, F.lit("_"), F.lit(""))
    return F.coalesce(text.contains("instock").cast("int"), F.lit(0))


# Score tiers, right-closed on (0, 40, 60, 75, 90, 100], lowest first.
SCORE_TIERS = ["Standard", "Premium", "Excellence", "Imperial", "Masterpiece"]
SCORE_EDGES = [0.0, 40.0, 60.0, 75.0, 90.0, 100.0]

# Price bands, right-closed on (0, 50, 100, 200, 500, 10000], lowest first.
PRICE_BANDS = ["<$50", "$50–100", "$100–200", "$200–500", "$500+"]
PRICE_EDGES = [0.0, 50.0, 100.0, 200.0, 500.0, 10000.0]


def right_closed_bin(c, edges, labels) -> Column:
    """Label of the right-closed interval holding the value; NULL outside
    ``(edges[0], edges[-1]]``."""
    c = col_(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def label_ordinal(c, labels) -> Column:
    """1-based position of a label in ``labels``; NULL when absent."""
    c = col_(c)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def fence_payload(c) -> Column:
    """The payload of a model reply: the text after the first ```json up to the
    next fence; else the text between the first two fences; else the whole
    reply; then stripped."""
    c = col_(c)
    has_json = F.locate("```json", c) > 0
    has_fence = F.locate("```", c) > 0
    # split with limit 3 returns [before, between, rest] when a fence exists;
    # a single fence leaves ``between`` as the tail of the text.
    between = F.try_element_at(F.split(c, "```", 3), F.lit(2))
    picked = F.when(has_json, _after_first(c, "```json")).when(has_fence, between).otherwise(c)
    return strip_ws(picked)


def _after_first(c: Column, marker: str) -> Column:
    """Text after the first ``marker`` up to the next fence (or the end)."""
    tail = F.substring(c, F.locate(marker, c) + F.lit(len(marker)), F.lit(1 << 30))
    return F.try_element_at(F.split(tail, "```", 2), F.lit(1))


def plain_number(text) -> Column:
    """A number written in digits as a double; NULL for any other text, such as
    the suffixed literals (``50D``) that a cast alone accepts."""
    text = col_(text)
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))
