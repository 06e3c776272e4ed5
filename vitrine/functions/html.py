"""Markup helpers for crawled pages: visible text, tag attributes, links.

Structure (bodies, scripts, tags, attributes) is found with JVM regular
expressions. Two small Arrow-batched helpers run in Python only where the
JVM has no equivalent: decoding character references (HTML5 has over two
thousand named ones) and resolving relative links by RFC 3986; both are
applied only to values that need them.
"""

from __future__ import annotations

import html
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions.columns import col_, strip_ws

# Separator that cannot occur in decoded text nodes (a NUL character).
_SEP = "\u0000"

# The rest of a tag, whose quoted values may hold ">". A tag or quote left open ends with the
# page, so that a pattern that has found the start of a tag always matches: no character is
# read twice, and possessive repeats keep no stack, however long the tag.
_REST = r"""(?:[^>"']++|"[^"]*+(?:"|\z)|'[^']*+(?:'|\z))*+"""
_END = r"(?:>|\z)"
_TAG = rf"</?[A-Za-z!?/]{_REST}{_END}"
# Comments, scripts and styles in one pattern: what opens first hides the others.
_INVISIBLE = rf"(?is)<!--.*?(?:-->|\z)|<(script|style)\b{_REST}{_END}.*?(?:</\1\s*>|\z)"
_SCRIPT = rf"<script\b{_REST}{_END}.*?(?:</script\s*>|\z)"
_SCRIPT_OR_COMMENT = rf"(?is)({_SCRIPT})|<!--.*?(?:-->|\z)"


def _make_unescape():
    def unescape(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else html.unescape(t))

    # Declared non-deterministic only so that the optimizer neither duplicates
    # the call nor pushes filters on its output below it: each row is decoded
    # once. Built in a closure so executors receive the function itself.
    return F.pandas_udf(unescape, StringType()).asNondeterministic()


_unescape = _make_unescape()


def decode_entities(c) -> Column:
    """Decode character references (``&amp;``, ``&#8211;``, ``&eacute;``...)
    as an HTML parser does; text without ``&`` is passed through untouched."""
    c = col_(c)
    return F.when(c.contains("&"), _unescape(c)).otherwise(c)


def _make_urljoin():
    def join(bases: pd.Series, refs: pd.Series) -> pd.Series:
        return pd.Series(
            [None if r is None else (r if b is None else urljoin(b, r)) for b, r in zip(bases, refs)],
            dtype=object,
        )

    return F.pandas_udf(join, StringType()).asNondeterministic()


_urljoin = _make_urljoin()


def resolve_url(base, ref) -> Column:
    """Resolve a link against its page URL by RFC 3986; absolute http(s)
    links without dot segments are kept as they are without leaving the JVM."""
    base, ref = col_(base), col_(ref)
    simple = ref.rlike(r"^https?://[^/]*(/([^.][^/]*)?)*$") & ~ref.rlike(r"/\.\.?(/|$)")
    return F.when(simple, ref).otherwise(_urljoin(base, ref))


def strip_invisible(c) -> Column:
    """Markup with an empty tag in place of each script, style and comment, so
    that the text on either side stays apart."""
    return F.regexp_replace(col_(c), _INVISIBLE, "<!>")


def raw_text_nodes(markup) -> Column:
    """Text between tags (scripts, styles and comments removed), not decoded."""
    return F.split(strip_invisible(markup), _TAG)


def clean_nodes(nodes) -> Column:
    """Decoded nodes stripped of outer white space, empty ones dropped."""
    return F.filter(F.transform(nodes, lambda x: strip_ws(x)), lambda x: x != F.lit(""))


def text_nodes(markup) -> Column:
    """Decoded, stripped, non-empty text nodes of markup, in document order."""
    decoded = decode_entities(F.array_join(raw_text_nodes(markup), _SEP))
    return clean_nodes(F.split(decoded, _SEP))


# Field separator and NULL marker for decoding several fragments at once.
_FIELD = "\u0001"
_NULL = "\u0002"


def with_decoded(df, parts: dict[str, Column]):
    """Add one decoded array<string> column per entry of ``parts`` (a NULL
    array stays NULL), decoding all of a row's fragments in a single Python
    call: they are packed into one string, decoded and split back. Each step
    is its own projection, so the packed text is computed once per row.
    Character references never decode to the separators."""
    names = list(parts)
    packed = F.concat_ws(_FIELD, *[F.coalesce(F.array_join(parts[n], _SEP), F.lit(_NULL)) for n in names])
    staged = df.withColumn("_packed", packed).withColumn("_decoded", decode_entities(F.col("_packed")))
    staged = staged.withColumn("_pieces", F.split(F.col("_decoded"), _FIELD))
    for i, n in enumerate(names):
        piece = F.try_element_at(F.col("_pieces"), F.lit(i + 1))
        staged = staged.withColumn(
            n, F.when(piece == F.lit(_NULL), F.lit(None).cast("array<string>")).otherwise(F.split(piece, _SEP))
        )
    return staged.drop("_packed", "_decoded", "_pieces")


def fragment_text(markup, sep: str = " ") -> Column:
    """Visible text of an HTML fragment: text nodes joined with ``sep``."""
    return F.array_join(text_nodes(markup), sep)


def body_markup(page, stripped: bool = False) -> Column:
    """Inner markup of the ``<body>`` element ('' without one; an unclosed
    body runs to the end of the page). Here and below, ``stripped`` says that the page
    has been through ``strip_invisible``, so that several readings can share that."""
    page = col_(page) if stripped else strip_invisible(page)
    inner = F.regexp_extract(page, rf"(?is)<body\b{_REST}{_END}(.*?)(?:</body\s*>|\z)", 1)
    has_body = page.rlike(r"(?i)<body\b")
    return F.when(has_body, inner).otherwise(F.lit(""))


def page_text(page) -> Column:
    """Visible text of a page's body, nodes joined with one space."""
    return fragment_text(body_markup(page), " ")


def first_element_markup(page, tag: str, stripped: bool = False) -> Column:
    """Inner markup of the first ``<tag>`` element ('' without one)."""
    return F.regexp_extract(col_(page) if stripped else strip_invisible(page), rf"(?is)<{tag}\b{_REST}{_END}(?:(.*?)</{tag}\s*>|.*\z)", 1)


def first_element_text(page, tag: str) -> Column:
    """Text of the first ``<tag>`` element, nodes joined with no separator."""
    return fragment_text(first_element_markup(page, tag), "")


def _tags(page: Column, name: str) -> Column:
    """What every ``<name>`` tag holds after its name, in order."""
    return F.regexp_extract_all(page, F.lit(rf"(?is)<{name}\b({_REST}){_END}"), 1)


def _attribute(tag: Column, name: str) -> Column:
    """The first quoted value of an attribute, not decoded; NULL when absent."""
    # Other quoted values match too, with an empty group, so that nothing inside them counts.
    wanted = rf"""(?is)(?<=[\s"'/]){name}\s*+=\s*+("[^"]*+"|'[^']*+')|"[^"]*+"|'[^']*+'"""
    quoted = F.get(F.filter(F.regexp_extract_all(tag, F.lit(wanted), 1), lambda x: x != F.lit("")), F.lit(0))
    return F.substring(quoted, F.lit(2), F.length(quoted) - F.lit(2))


def meta_content_raw(page, prop: str, stripped: bool = False) -> Column:
    """``content`` of the first ``<meta property="prop">`` that has one (either
    attribute order and quote style), not decoded; NULL when absent."""
    tags = _tags(col_(page) if stripped else strip_invisible(page), "meta")
    named = F.filter(tags, lambda t: F.lower(_attribute(t, "property")) == F.lit(prop))
    return F.get(F.filter(F.transform(named, lambda t: _attribute(t, "content")), lambda x: x.isNotNull()), F.lit(0))


def meta_content(page, prop: str) -> Column:
    """``content`` of the first ``<meta property="prop">``, entity-decoded."""
    return decode_entities(meta_content_raw(page, prop))


def raw_hrefs(page, stripped: bool = False) -> Column:
    """``href`` values of every ``<a>`` element, not decoded."""
    hrefs = F.transform(_tags(col_(page) if stripped else strip_invisible(page), "a"), lambda t: _attribute(t, "href"))
    return F.filter(hrefs, lambda x: x.isNotNull())


def anchor_hrefs(page) -> Column:
    """``href`` values of every ``<a>`` element (any attribute order, either
    quote style), entity-decoded."""
    values = raw_hrefs(page)
    decoded = decode_entities(F.array_join(values, _SEP))
    return F.when(F.size(values) > F.lit(0), F.split(decoded, _SEP)).otherwise(values)


def jsonld_blocks(page) -> Column:
    """Contents of the ``<script type="application/ld+json">`` elements outside comments."""
    scripts = F.regexp_extract_all(F.regexp_replace(col_(page), _SCRIPT_OR_COMMENT, "$1"), F.lit(f"(?is){_SCRIPT}"), 0)
    found = F.filter(scripts, lambda x: F.lower(_attribute(F.get(_tags(x, "script"), F.lit(0)), "type")) == F.lit("application/ld+json"))
    return F.transform(found, lambda x: F.regexp_extract(x, rf"(?is)^<script\b{_REST}>(.*?)</script\s*>\z", 1))
