"""Main text of web pages with the help of a style tree per site.

The pages of one host share a template, so their DOMs are merged into one tree
whose nodes are paths of block elements. A node whose blocks of text say the same
on page after page, laid out the same way, carries no information: its
importance, measured by entropy, is near 0, and its branch is cut from every page
of the host. What a template changes from page to page, such as adverts, has high
entropy; such parts are known by their element, role or class name instead.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import saved

# The rest of a tag, whose quoted values may hold ">". What is left open ends with the page, so no character is read twice.
REST = r"""(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b{REST}(?:>|\Z).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({REST})(?:>|\Z)|<[/!?]{REST}(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")

# Elements that start and end a block of text.
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead tr ul").split())
EMPTY = frozenset("hr br img input meta link".split())
# An element that its own next start tag ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())

NOISE_ELEMENTS = frozenset("head nav footer aside form menu dialog select button label".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
NOISE_NAMES = frozenset((
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer comment comments disqus replies reply cookie cookies consent gdpr notice notices alert popup modal "
    "newsletter subscribe subscription signup login share sharing social related recommended widget toolbar pagination pager").split())
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Distinct pages of a host from which on its style tree is used, and the importance below which a node goes.
MIN_PAGES = 5
MIN_IMPORTANCE = 0.2
# An article with less than one part in so many of the text outside is a teaser.
TEASER_RATIO = 4
# Share of a node's importance that its text gives; its layout gives the rest.
TEXT_SHARE = 0.9


@dataclass
class Node:
    """One path of a page's tree: where it lies, and its blocks of text in order."""

    zone: int
    blocks: list[tuple[int, str]] = field(default_factory=list)


@dataclass
class Element:
    """A block element, and how much text it holds with all that is inside it."""

    name: str
    path: str
    zone: int
    parent: int
    noise: bool
    named: bool
    size: int = 0


def _is_noise(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is noise by its kind or role, and whether by its class or id."""
    if name in NOISE_ELEMENTS or (name == "header" and not in_article):
        return True, False
    if "=" not in attributes or name in ("html", "body", "main"):
        return False, False
    named = False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "role" and value.lower() in NOISE_ROLES:
            return True, False
        if key in ("class", "id") and NOISE_NAMES.intersection(x.lower() for x in NAME_PARTS.findall(value)):
            named = True
    return bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes)), named


def _noise_by_name(elements: list[Element]) -> list[bool]:
    """For every element, whether its class or id, or that of one around it, makes it noise.

    Such names also stand on wrappers (``has-sidebar``, ``no-comments``), so they never
    count on an element that is or holds the article, or most of the text of the
    page or of the article. The article is the longest one, if it is no mere teaser
    or comment beside longer text that no name marks.
    """

    def marks(spared: set[int]) -> list[bool]:
        out: list[bool] = []
        for k, x in enumerate(elements):
            out.append(k > 0 and (out[x.parent] or (x.named and k not in spared)))
        return out

    if not any(x.named for x in elements):
        return [False] * len(elements)
    spared = {k for k, x in enumerate(elements) if 2 * x.size > elements[0].size}
    # What an element holds itself is its size less that of its children.
    own = [x.size for x in elements]
    for x in elements[1:]:
        own[x.parent] -= x.size
    for zone in (1, 2):
        marked = marks(spared)
        plain = sum(size for size, noise in zip(own, marked) if not noise)
        tops = [k for k, x in enumerate(elements) if k and x.zone == zone > elements[x.parent].zone and x.size]
        best = max(tops, key=lambda k: elements[k].size, default=0)
        if not best or (marked[best] and 2 * elements[best].size < plain):
            continue
        spared.update(k for k in tops if elements[k].path == elements[best].path)
        inside = {best}
        for k in range(best + 1, len(elements)):
            if elements[k].parent in inside:
                inside.add(k)
                if 2 * elements[k].size > elements[best].size:
                    spared.add(k)
        while best:
            spared.add(best)
            best = elements[best].parent
    return marks(spared)


def page_nodes(page: str | None) -> dict[str, Node]:
    """The nodes of a page that have text and are no noise, by path.

    Zone 2 is inside an article, 1 inside the main part, 0 elsewhere. Unclosed
    elements end where an enclosing one does; character references are decoded,
    and white space inside a block becomes one space.
    """
    nodes: dict[str, Node] = {}
    elements = [Element("", "", 0, 0, False, False)]
    # Numbers of the open elements, and the blocks with theirs.
    stack = [0]
    blocks: list[tuple[int, str]] = []
    text: list[str] = []

    def close_block() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block and not elements[stack[-1]].noise:
            blocks.append((stack[-1], block))
            elements[stack[-1]].size += len(block)

    last = 0
    page = page or ""
    for tag in MARKUP.finditer(page):
        if tag.start() > last:
            text.append(page[last:tag.start()])
        last = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        close_block()
        if tag[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].name == name:
                    del stack[depth:]
                    break
            continue
        if name in SELF_ENDING and elements[stack[-1]].name == name:
            stack.pop()
        elif elements[stack[-1]].name == "p":
            stack.pop()
        if name in EMPTY:
            continue
        outer = elements[stack[-1]]
        zone = max(outer.zone, 2 if name == "article" or "articleBody" in tag[4] else 1 if name == "main" else 0)
        label = name if not (css := re.search(r"\bclass\s*=\s*[\"']?([^\"'>]*)", tag[4])) else f"{name}.{css[1].strip()}"
        noise, named = _is_noise(name, tag[4], outer.zone == 2)
        elements.append(Element(name, f"{outer.path}/{label}", zone, stack[-1], outer.noise or noise, named))
        stack.append(len(elements) - 1)
    if last < len(page):
        text.append(page[last:])
    close_block()
    for x in reversed(elements[1:]):
        elements[x.parent].size += x.size
    marked = _noise_by_name(elements)
    for number, (k, block) in enumerate(blocks):
        if not marked[k]:
            nodes.setdefault(elements[k].path, Node(elements[k].zone)).blocks.append((number, block))
    return nodes


def main_text(page: str | None, cut: frozenset[str] = frozenset()) -> str:
    """The page's article: its blocks in order, one to a line.

    Text inside an article wins over that of the main part, and this over the rest, unless it
    is a mere teaser beside ``TEASER_RATIO`` times as much text.
    ``cut`` has the paths of low importance on the page's site. They are template, not
    the article itself, so they are cut only while most of the text stays.
    """
    nodes = page_nodes(page)
    sizes = [_size({path: node for path, node in nodes.items() if node.zone == zone}) for zone in range(3)]
    zone = 0
    for inner in (1, 2):
        if sizes[inner] and TEASER_RATIO * sizes[inner] >= sizes[zone]:
            zone = inner
    nodes = {path: node for path, node in nodes.items() if node.zone == zone}
    if cut:
        rest = {path: node for path, node in nodes.items() if path not in cut}
        if 2 * _size(rest) > _size(nodes):
            nodes = rest
    return "\n".join(text for _, text in sorted(block for node in nodes.values() for block in node.blocks))


def _size(nodes: dict[str, Node]) -> int:
    return sum(len(text) for node in nodes.values() for _, text in node.blocks)


def host_of(url: str = "url"):
    """The host of a page's address in lower case, empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """Paths that carry no information on their site: (host, cut), one row per host that has any.

    A block of text that n of the m pages with its node have in common has entropy
    log n / log m, so the text of a node is as important as one minus the mean over its
    distinct blocks; its layout is as important as the entropy of the ways in which
    pages fill it. Equal pages count once.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                number = xxhash.xxh3_64_intdigest(page.encode()) >> 1
                for path, node in page_nodes(page).items():
                    blocks = {xxhash.xxh3_64_intdigest(text.encode()) >> 1 for _, text in node.blocks}
                    rows.append((host, path, number, len(node.blocks), list(blocks)))
            yield pd.DataFrame(rows, columns=["host", "path", "page", "layout", "blocks"])

    seen = saved(
        pages.where("html IS NOT NULL").select(host_of().alias("host"), "html")
        .mapInPandas(features, "host string, path string, page long, layout int, blocks array<long>"),
        "page-nodes",
    ).dropDuplicates(["host", "path", "page"])
    node = ["host", "path"]
    blocks = seen.select(*node, F.explode("blocks").alias("block")).groupBy(*node, "block").agg(F.count(F.lit(1)).alias("n"))
    common = blocks.groupBy(*node).agg(F.avg(F.log("n")).alias("common"))
    layouts = seen.groupBy(*node, "layout").agg(F.count(F.lit(1)).alias("n"))
    # Entropy of the layouts from sums: log m - sum(n log n) / m.
    layout = layouts.groupBy(*node).agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("weighted")).where(F.col("pages") >= MIN_PAGES)
    log_pages = F.log("pages")
    importance = (
        TEXT_SHARE * (1 - F.col("common") / log_pages)
        + (1 - TEXT_SHARE) * (log_pages - F.col("weighted") / F.col("pages")) / log_pages
    )
    return layout.join(common, node).where(importance < MIN_IMPORTANCE).groupBy("host").agg(F.collect_set("path").alias("cut"))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of (page_id, url, html).

    ``text`` is empty where a page is null, empty or has no article; ``n_chars``
    counts its code points. Pages without a url share one site. Repeated rows are
    extracted each time; other columns are ignored; an empty table gives no rows.
    """
    # One row per host with cut paths; the planner broadcasts it only if its files are small.
    cuts = saved(unimportant_nodes(pages), "site-cuts").withColumnRenamed("host", "_host")

    def text_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(page, frozenset(() if cut is None else cut)) for page, cut in zip(batch["html"], batch["cut"])]
            yield batch[["page_id", "url", "text"]]

    rows = pages.select("page_id", "url", "html", host_of().alias("_host")).join(cuts, "_host", "left").drop("_host")
    return rows.mapInPandas(text_of, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
