"""Main text of web pages by tag-path ratios.

A page is a list of blocks, each with the path of tags from the root to it.  All
blocks with the same path share two ratios: text length and punctuation marks for
each block.  Both are smoothed over the page's block order, fused into one
score, and compared with a threshold: running text scores high, menus and link
lists low.  The element that holds most of the text found this way is the
article; its other blocks, such as headings and short paragraphs, belong to it
too unless they are made of links.

Elements that say what they are (``nav``, ``footer``, ``form``, a class named
``sidebar`` or ``comments`` and so on) never count as content.  A compound name such as
``sidebar-right`` or ``elementor-widget`` may also say what stands beside the text, or how
a page was built.  So it is believed only if enough running text is left without all
elements that have it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.words import in_chunks

_ATTRS = r"(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+"
#: Elements whose content is not text.
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object", "canvas", "audio", "video")
# Groups: text, closing slash, tag, attributes, text of a CDATA section.
_TOKEN = re.compile(
    rf"([^<]+)|<(?:({'|'.join(RAW)})(?=[\s/>]){_ATTRS}(?:(?<=/)>|>.*?(?:</\2\s*>|\Z)|\Z)|(/?)([a-z][^\s/>]*)({_ATTRS})(?:>|\Z)"
    r"|!--.*?(?:-->|\Z)|!\[CDATA\[(.*?)(?:\]\]>|\Z)|[!?][^>]*(?:>|\Z)|)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|([^\s=/\"'>]+)")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKS = re.compile(r"[.,;:!?…。，！？]")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "datalist"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "toolbar", "form"}
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "promo", "promotion", "banner", "nav", "navbar",
    "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead", "cookie", "cookies", "consent", "gdpr", "notice", "notices",
    "notification", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup", "login", "comment", "comments", "disqus",
    "reply", "replies", "respond", "related", "recommended", "recommendations", "share", "sharing", "social", "widget", "toolbar", "pagination", "pager", "search",
}
#: A compound name is not believed if less than this part of the running text is outside its elements.
LEFT_OVER = 0.2
_PARAGRAPH = {"p"}
_CLOSED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Block(NamedTuple):
    """Text between two block-level tags, its tag path, the innermost element around it, and its characters inside links."""

    text: str
    path: int
    element: int
    linked: int


class Element(NamedTuple):
    """A block-level element: its tag, the element around it, and compound names that may put it beside the article."""

    tag: str
    parent: int
    doubts: tuple[str, ...]


class Open(NamedTuple):
    """A tag that is not closed yet; ``element`` and ``path`` are those of the innermost block-level tag."""

    tag: str
    element: int
    path: int
    beside: bool


def _beside(tag: str, attrs: str, in_article: bool) -> tuple[bool, tuple[str, ...]]:
    """Whether an element says that it is not part of the article, and compound names that may say so."""
    inline = tag in INLINE
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True, ()
    if not attrs.strip(" /") or tag in ("html", "body", "main"):
        return False, ()
    doubts = []
    for name, *values, alone in _ATTRIBUTE.findall(attrs):
        name, value = (name or alone).lower(), "".join(values)
        if name == "hidden" or not inline and (name == "aria-hidden" and value.lower() == "true" or name == "role" and value.lower() in ASIDE_ROLES):
            return True, ()
        if name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True, ()
        if name in ("class", "id"):
            for word in value.split():
                parts = [p.lower() for p in _NAME.findall(word)]
                if not {"has", "with", "no", "without"} & set(parts) and (ASIDE_NAMES & set(parts) or not in_article and parts[-1:] == ["header"]):
                    if len(parts) == 1:
                        return True, ()
                    doubts.append("-".join(parts))
    return False, () if inline else tuple(doubts)


def page_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The blocks of text of a page that may be content, in page order, and the elements they are in."""
    blocks: list[Block] = []
    elements = [Element("", 0, ())]
    paths: dict[tuple[int, str], int] = {}
    stack = [Open("", 0, 0, False)]
    opened: dict[str, int] = defaultdict(int)
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            blocks.append(Block(text, stack[-1].path, stack[-1].element, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close_from(at: int) -> None:
        for tag in stack[at:]:
            opened[tag.tag] -= 1
        del stack[at:]

    for token in _TOKEN.finditer(page):
        text, raw, close, tag, attrs, cdata = token.groups()
        if tag is None:
            text = text or cdata or ("<" if token[0] == "<" else "")
            if text and not stack[-1].beside:
                parts.append(text)
                if opened["a"]:
                    linked += len(text)
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            continue
        inline = tag in INLINE
        if not inline and parts:
            flush()
        if tag in VOID:
            continue
        if close:
            for at in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[at].tag == tag:
                    close_from(at)
                    break
                if inline and stack[at].tag not in INLINE:
                    break
            continue
        if not inline:
            ends = _CLOSED_BY.get(tag, _PARAGRAPH)
            for at in range(len(stack) - 1, 0, -1):
                if stack[at].tag in ends:
                    close_from(at)
                    break
                if stack[at].tag not in INLINE:
                    break
        _, element, path, beside = stack[-1]
        doubts: tuple[str, ...] = ()
        if not beside:
            beside, doubts = _beside(tag, attrs, opened["article"] + opened["main"] > 0)
        if not inline:
            elements.append(Element(tag, element, doubts))
            element, path = len(elements) - 1, paths.setdefault((path, tag), len(paths) + 1)
        stack.append(Open(tag, element, path, beside))
        opened[tag] += 1
    flush()
    return blocks, elements


def _within(elements: list[Element], chosen: set[int]) -> list[bool]:
    """Which elements are among the chosen ones or inside them; an element comes after the one around it."""
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = i in chosen or i > 0 and inside[element.parent]
    return inside


def _without_asides(blocks: list[Block], elements: list[Element]) -> list[Block]:
    """Drop what compound names put beside the article, unless too little running text were left."""
    doubted = defaultdict(set)
    for i, element in enumerate(elements):
        for name in element.doubts:
            doubted[name].add(i)
    running = np.array([len(b.text) - b.linked if _MARKS.search(b.text) else 0 for b in blocks])
    at = [b.element for b in blocks]
    inside = {name: np.array(_within(elements, found))[at].astype(int) for name, found in doubted.items()}
    # By how many names each block is put aside; the one that takes most text is doubted first.
    aside = sum(inside.values())
    for name in sorted(inside, key=lambda name: -(running * inside[name]).sum()):
        if running[aside == 0].sum() >= LEFT_OVER * running.sum():
            break
        aside = aside - inside[name]
    return [b for b, names in zip(blocks, aside) if not names]


def main_text(page: str | None, threshold: float = 0.5) -> str:
    """The article of a page: its blocks in page order with an empty line between them; empty if there is none."""
    blocks, elements = page_blocks(page or "")
    if blocks and any(e.doubts for e in elements):
        blocks = _without_asides(blocks, elements)
    if not blocks:
        return ""
    sizes = np.array([len(b.text) - b.linked for b in blocks], dtype=float)
    marks = np.array([len(_MARKS.findall(b.text)) for b in blocks], dtype=float)
    _, path, same = np.unique([b.path for b in blocks], return_inverse=True, return_counts=True)
    ratios = np.stack([np.bincount(path, weights=x) / same for x in (sizes, marks)])[:, path]
    padded = np.pad(ratios, ((0, 0), (1, 1)), mode="edge")
    smooth = (padded[:, :-2] + 2 * padded[:, 1:-1] + padded[:, 2:]) / 4
    score = np.sqrt(smooth[0] * (1 + smooth[1]))
    found = (score >= threshold * score.std()) & (sizes > 0)

    weight = np.zeros(len(elements))
    np.add.at(weight, [b.element for b in blocks], sizes * found)
    for i in range(len(elements) - 1, 0, -1):
        weight[elements[i].parent] += weight[i]
    # Inner elements have higher numbers, so the last one that holds nearly all is the innermost.
    article = int(np.flatnonzero(weight > 0.9 * sizes[found].sum())[-1]) if found.any() else 0
    # A paragraph or list is not the article; an element around it is.
    around = [article]
    while around[-1]:
        around.append(elements[around[-1]].parent)
    named = [i for i in around if elements[i].tag in ("article", "main")]
    outer = [i for i in around if elements[i].tag in ("section", "div", "body", "html")]
    inside = _within(elements, {(named or outer or around[-1:])[0]})
    return "\n\n".join(b.text for b, ok in zip(blocks, found) if inside[b.element] and (ok or b.linked < 0.5 * len(b.text)))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "html"):
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, type=pa.string()), pa.array([len(t) for t in texts], type=pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html; more columns are ignored).

    White space inside a block becomes one space.  A null or empty page has an empty text.
    """
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
