"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's DOM tree is aligned with the
tree of one reference page of its host by simple tree matching, which finds the
largest order-keeping match of equal tags.  Text that stays the same at an
aligned node on most pages of the host belongs to the template; nodes whose
text varies are slots for content.  Slots inside menus, headers, footers,
sidebars, notices, adverts, forms and reader comments are left out by the
element's tag, role and class names.  A marked article or main part is one slot,
whose text is never taken for template; text around it counts when its slot shows
that it belongs to this page alone, as a headline above the article does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from .joins import small_side
from .url_rules import url_host

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_CUT = re.compile(r"<[a-zA-Z/!][^<>]*$")  # a tag that the end of the page cuts
_DEPTH = 200  # deeper elements hang on the one at this depth, so that trees can be walked recursively
_RAW = re.compile(r"script|style|noscript|template|textarea|iframe|svg|title")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# An open paragraph or item ends where one of these starts.
_BLOCKS = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ASIDE_TAGS = set("nav header footer aside form button select dialog menu".split())
_WRAPPERS = {"form"}  # some sites put the whole page in one
# Whole names: "has-sidebar" tells of a layout, not of a sidebar.
_ASIDE_NAMES = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|nav(?:bar|igation)?|menu|breadcrumbs?|header|footer|sidebar|widget|share|social|"
    r"notices?|cookies?|consent|alert|newsletter|subscribe|popup|modal|(?:site|main|top)[_-](?:nav(?:bar|igation)?|menu|header|footer)|"
    r"cookie[_-](?:notice|banner|bar|consent)", re.I)
_OTHERS_NAMES = re.compile(r"related(?:[_-]\w+)?|comments?(?:[_-](?:area|list|section|thread|form))?|respond|replies|disqus(?:[_-]thread)?", re.I)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MARKED = ("article", "main")
_COPIED = 0.5  # a page with a larger share of text in common with its host is a near copy


class Node:
    __slots__ = ("tag", "children", "aside", "main", "part")

    def __init__(self, tag: str):
        self.tag, self.aside, self.main, self.part = tag, False, False, None
        self.children: list[Node] = []


def _leave_out(elements: list[tuple[Node, Node, list[str]]]) -> None:
    """Set ``aside``, ``main`` and, within a marked part, ``part`` of all elements, given as (element, parent, names) with parents first.

    Marked parts and what is left out stay in the tree as one element each.

    Names never leave out the whole page, a marked part or what holds one, nor
    does a form around a marked part.  Only
    reader comments and related pages, which may be articles themselves, stay
    out while the page has an article besides them.
    """
    holders, others = set(), set()
    for node, parent, names in elements:
        if id(parent) in others or node.tag not in ("html", "body", *_MARKED) and any(map(_OTHERS_NAMES.fullmatch, names)):
            others.add(id(node))
    for node, parent, _ in reversed(elements):
        if node.tag in _MARKED or id(node) in holders:
            holders.update((id(node), id(parent)))
    has_own = any(node.tag == "article" and id(node) not in others for node, _, _ in elements)
    for node, parent, names in elements:
        by_name = node.tag not in ("html", "body") and id(node) not in holders and (id(node) in others or any(map(_ASIDE_NAMES.fullmatch, names)))
        by_tag = node.tag in _ASIDE_TAGS and not (node.tag in _WRAPPERS and id(node) in holders)
        node.aside = parent.aside or by_tag or by_name or has_own and id(node) in others
        node.main = parent.main or node.tag in _MARKED
        if parent.main:
            node.part = parent.part or parent
        if node.main or node.aside:
            node.children.clear()


def parse(html: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The block elements of a page as a tree, and its text blocks in page order with the node that holds each.

    Inline elements belong to the text around them.  Scripts, styles and other
    raw elements are skipped up to their own end tag; elements left open end
    with their parent, and an end tag without a start is ignored.
    """
    root = Node("")
    stack, elements, blocks, pieces, at = [root], [], [], [], 0
    # No tag ends after the last of these; without this limit, every open one would be searched to the end of the page.
    tags_end = html.rfind(">") + 1

    def close_text() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1], text))

    while found := _TAG.search(html, at, tags_end):
        pieces.append(html[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(html)
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag in _INLINE:
            continue
        elif found[1]:
            open_tags = [n.tag for n in stack]
            if tag in open_tags[1:]:
                close_text()
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            elif tag == "p":
                close_text()
        elif _RAW.fullmatch(tag):
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in _VOID or tag == "hr":
            close_text()
            if tag in _BLOCKS and stack[-1].tag == "p" or stack[-1].tag in _ENDS.get(tag, ()):
                stack.pop()
            if tag != "hr":
                node = Node(tag)
                elements.append((node, stack[-1], " ".join(x for m in _NAMES.findall(found[3]) for x in m).split()))
                stack[min(len(stack), _DEPTH) - 1].children.append(node)
                stack.append(node)
    pieces.append(_CUT.sub("", html[at:]))
    close_text()
    _leave_out(elements)
    return root, blocks


def tree_match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: size of the largest top-down, order-keeping match of two trees, and its pairs of nodes."""
    if a.tag != b.tag:
        return 0, []
    xs, ys, pairs = a.children, b.children, [(a, b)]
    # Equal childless elements at either end always match, which settles long runs of paragraphs at once.
    low = 0
    while low < min(len(xs), len(ys)) and _alike(xs[low], ys[low]):
        low += 1
    high = 0
    while high < min(len(xs), len(ys)) - low and _alike(xs[-1 - high], ys[-1 - high]):
        high += 1
    pairs += zip(xs[:low], ys[:low])
    pairs += zip(xs[len(xs) - high :], ys[len(ys) - high :])
    xs, ys, total = xs[low : len(xs) - high], ys[low : len(ys) - high], 1 + low + high
    size = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    inner = {}
    for i, x in enumerate(xs, 1):
        for j, y in enumerate(ys, 1):
            if x.tag == y.tag:
                inner[i, j] = tree_match(x, y)
            size[i][j] = max(size[i - 1][j], size[i][j - 1], size[i - 1][j - 1] + inner.get((i, j), (0,))[0])
    i, j = len(xs), len(ys)
    total += size[i][j]
    while i and j:
        if size[i][j] == size[i - 1][j]:
            i -= 1
        elif size[i][j] == size[i][j - 1]:
            j -= 1
        else:
            pairs += inner[i, j][1]
            i, j = i - 1, j - 1
    return total, pairs


def _alike(a: Node, b: Node) -> bool:
    return a.tag == b.tag and not a.children and not b.children


def outline(node: Node) -> str:
    """A tree's tags as nested lists, such as ``body(nav() article(p() p()))``."""
    return f"{node.tag}({' '.join(map(outline, node.children))})"


@lru_cache(maxsize=1024)
def _reference(tree: str) -> tuple[Node, dict[int, int]]:
    """The tree of an outline and the number of each of its nodes in page order."""
    root = Node("")
    stack, numbers = [root], {}
    for tag, end in re.findall(r"([^\s()]*)\(|(\))", tree):
        if end:
            stack.pop()
        else:
            node = Node(tag)
            numbers[id(node)] = len(numbers)
            stack[-1].children.append(node)
            stack.append(node)
    return root.children[0], numbers


def content_slots(html: str | None, reference: str | None) -> tuple[list[int], list[str], list[bool]]:
    """Text blocks outside menus and the like, the number of each one's aligned node in the reference page (or -1), and whether it is in a marked part.

    The order is numbers, texts, marked.  Blocks of a marked part have the number of that part.
    """
    root, blocks = parse(html or "")
    blocks = [b for b in blocks if not b[0].aside]
    at = {}
    if reference and blocks:
        tree, numbers = _reference(reference)
        at = {id(own): numbers[id(other)] for own, other in tree_match(root, tree)[1]}
    return [at.get(id(node.part or node), -1) for node, _ in blocks], [text for _, text in blocks], [node.main for node, _ in blocks]


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"host": batch["host"], "reference": [outline(parse(html)[0]) for html in batch["html"]]})


def _align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        slots = [content_slots(*x) for x in zip(batch["html"], batch["reference"])]
        yield batch[["page_id", "url", "host"]].assign(**{name: [s[k] for s in slots] for k, name in enumerate(("nodes", "texts", "marked"))})


def main_text(pages: DataFrame, pages_needed: int = 10, share: float = 0.8) -> DataFrame:
    """Extract the main text of every page from its whole HTML.

    White space inside a block becomes one blank and blocks are joined by an
    empty line.  A text outside marked articles is template when at least
    ``pages_needed`` different pages of the host, and ``share`` of them all, have
    it at the same node.  Near copies, which differ in a date or a paragraph,
    count as one page.  On a page with a marked article, text around it is
    kept only if the host has ``pages_needed`` different pages and hardly any
    other has that text at the same node.

    Returns ``page_id``, ``url`` and ``text``, one row per row of ``pages``; the
    text is empty for null, empty or textless pages.  Pages without a host share
    one template.  Other columns are ignored.
    """
    spark, path = pages.sparkSession, work_path(pages.sparkSession, "page_slots")
    keyed = pages.select("page_id", "url", "html", url_host(F.coalesce("url", F.lit(""))).alias("host"))
    first = keyed.filter("html is not null").groupBy("host").agg(F.min("page_id").alias("page_id")).filter("page_id is not null")
    references = (keyed.join(small_side(first), ["host", "page_id"], "left_semi").filter("html is not null").select("host", "html")
                  .mapInPandas(_outlines, "host string, reference string").groupBy("host").agg(F.min("reference").alias("reference")))
    kinds = {f.name: f.dataType.simpleString() for f in keyed.schema}
    (keyed.join(small_side(references), "host", "left").select("page_id", "url", "host", "html", "reference")
     .mapInPandas(_align, f"page_id {kinds['page_id']}, url string, host string, nodes array<int>, texts array<string>, marked array<boolean>")
     .write.parquet(path))
    marks = F.transform(F.arrays_zip("nodes", "texts"), lambda x: F.when(x["nodes"] >= 0, F.xxhash64(x["nodes"], x["texts"])))
    slots = spark.read.parquet(path).withColumn("marks", marks)
    different = slots.select("host", F.xxhash64("texts").alias("page"), "marks", F.transform("texts", F.length).alias("sizes"))
    # A text on ``share`` of the pages that fewer than ``pages_needed`` groups of copies hold has a group of at least this share.
    common = _frequent(different, 2, share / pages_needed, "common")
    common = small_side(common)
    shared = F.filter(F.arrays_zip("sizes", "marks"), lambda x: F.coalesce(F.array_contains("common", x["marks"]), F.lit(False)))
    length = lambda sizes: F.aggregate(sizes, F.lit(0).cast("long"), lambda total, n: total + n)
    # Near copies have their longest common text in common.
    group = F.when(length(F.transform(shared, lambda x: x["sizes"])) > _COPIED * length(F.col("sizes")), F.array_max(shared)["marks"])
    grouped = different.join(common, "host", "left").select("host", F.coalesce(group, "page").alias("page"), "marks")
    template = _frequent(grouped, pages_needed, share, "template")
    within = lambda name, x: F.coalesce(F.array_contains(name, x["marks"]), F.lit(False))
    own = F.col("template").isNotNull() & F.col("common").isNotNull()
    around = lambda x: own & x["marks"].isNotNull() & ~within("common", x)
    has_marked = F.array_contains("marked", True)
    kept = F.filter(F.arrays_zip("marks", "texts", "marked"), lambda x: x["marked"] | ~within("template", x) & (~has_marked | around(x)))
    return (slots.join(small_side(template), "host", "left").join(common, "host", "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda x: x["texts"]), "\n\n").alias("text")))


def _frequent(pages: DataFrame, least: int, share: float, name: str) -> DataFrame:
    """For each host with ``least`` different pages, the array ``name`` of marks that so many of them and ``share`` of them all have."""
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("total")).filter(F.col("total") >= least)
    totals = small_side(totals)
    found = (pages.select("host", "page", F.explode("marks").alias("mark")).filter("mark is not null").distinct()
             .groupBy("host", "mark").count().filter(F.col("count") >= least)
             .join(totals, "host").filter(F.col("count") >= share * F.col("total")))
    # Hosts without such marks get an empty array.
    return (found.select("host", "mark").unionByName(totals.select("host", F.lit(None).cast("long").alias("mark")))
            .groupBy("host").agg(F.collect_set("mark").alias(name)))
