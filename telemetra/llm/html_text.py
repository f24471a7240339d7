"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text.  Evidence on each block (what it stands in, how much of it is links,
how long it is) says what either label would cost; neighbours in the page and in the element tree pay
for being labelled differently.  The labelling with the least total cost is a minimum cut.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""",
                     re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose contents are never text of the page.
_SILENT = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "select",
           "textarea", "button", "title", "annotation", "annotation-xml", "audio", "video"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run within a line of text and do not end a block.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "math", "menclose", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mphantom", "mroot",
           "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder",
           "munderover", "semantics"}
_BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "header", "dialog"}
_CONTENT_TAGS = {"article", "main"}
_BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead",
    "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "reply",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Costs in thousandths.  What an element is for outweighs the place it stands in, and both outweigh length.
_PURPOSE, _PLACE, _LINKS, _LONG, _SHORT, _NEIGHBOUR = 9000, 4000, 3000, 1500, -100, 1000


@dataclass
class Block:
    text: str
    element: int  # the element it is in
    depth: int  # how many elements it is in
    shared: int  # how many of them the block before is in too
    evidence: int  # above 0: content
    edges: dict[int, int] = field(default_factory=dict)


def _purpose_of(tag: str, attributes: str, in_content: bool = False) -> tuple[int, bool]:
    """What the element's tag says of its text, and whether its names speak of boilerplate.

    The header of an article, or of what stands in one, has its title.
    """
    expected = {"header"} if in_content else set()
    named = bool(attributes) and tag not in {"html", "body"} and any(
        w.lower() in _BOILERPLATE_NAMES - expected for value in _NAMES.findall(attributes) for w in _WORD.findall(value))
    return _PLACE * (tag in _CONTENT_TAGS) - _PURPOSE * (tag in _BOILERPLATE_TAGS - expected), named


def _weigh_names(blocks: list[Block], above: list[int], named: dict[int, bool]) -> None:
    """Hold the names of elements against the text in them, the less the more of the page's text they hold.

    An element with half of the text is no surroundings, whatever it is called.  ``named`` has the elements with such
    names (true), and articles without one (false), which outweigh the names around them.  ``above`` has the
    parent of each element, which has a lower number.
    """
    held, against = [0] * len(above), [0] * len(above)
    for block in blocks:
        held[block.element] += len(block.text)
    for element in range(len(above) - 1, 0, -1):
        held[above[element]] += held[element]
    for element in range(1, len(above)):
        if named.get(element, True):
            against[element] = against[above[element]]
        if named.get(element) and held[element]:
            against[element] += max(0, _PURPOSE - 2 * _PURPOSE * held[element] // held[0])
    for block in blocks:
        block.evidence -= against[block.element]


def blocks_of(page: str) -> tuple[list[Block], list[int]]:
    """The page's blocks of text in order, with white space inside them as single spaces, and each element's parent."""
    blocks: list[Block] = []
    named: dict[int, bool] = {}
    open_: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # tag, number, evidence of it all, in an article
    above, counts = [0], Counter()
    parts: list[str] = []
    linked = in_link = at = shared = 0
    silent = re.compile("")

    def end_block() -> None:
        nonlocal linked, shared
        text = " ".join("".join(parts).split())
        if text:
            evidence = open_[-1][2] + (_LONG if len(text) >= 60 else _SHORT)
            if 2 * linked > len(text):
                evidence -= _LINKS
            blocks.append(Block(text, open_[-1][1], len(open_), shared, evidence))
            shared = len(open_)
        parts.clear()
        linked = 0

    def enter(tag: str, purpose: int = 0) -> int:
        above.append(open_[-1][1])
        counts[tag] += 1
        open_.append((tag, len(above) - 1, open_[-1][2] + purpose, open_[-1][3] or tag in _CONTENT_TAGS))
        return len(above) - 1

    def leave() -> str:
        nonlocal shared
        tag = open_.pop()[0]
        counts[tag] -= 1
        shared = min(shared, len(open_))
        return tag

    while at < len(page):
        found = _MARKUP.search(page, at)
        raw = page[at:found.start() if found else len(page)]
        if raw:
            parts.append(html.unescape(raw))
            linked += len(raw) if in_link else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in _SILENT and not closing:
            if not found[3].endswith("/"):
                silent = re.compile(rf"</{re.escape(tag)}\b[^>]*+>" + r"|<body\b" * (tag == "head"), re.IGNORECASE)
                end = silent.search(page, at)
                at = len(page) if not end else end.start() if end[0][1] != "/" else end.end()
            parts.append(" ")
        elif tag in _INLINE:
            if tag == "a":
                in_link = not closing
            if not closing and _purpose_of(tag, found[3])[1]:
                # An inline element with a purpose of its own, such as a marked advert, is a block.
                end_block()
                named[enter(tag)] = True
            elif closing and open_[-1][0] == tag:
                end_block()
                leave()
        elif tag in _VOID:
            parts.append(" ")
            if tag == "hr":
                end_block()
        elif closing:
            end_block()
            while counts[tag] and leave() != tag:
                pass
        else:
            end_block()
            while open_[-1][0] == "p" or open_[-1][0] == tag and tag in {"li", "tr", "td", "th", "dt", "dd", "option"}:
                leave()
            purpose, by_name = _purpose_of(tag, found[3], open_[-1][3])
            element = enter(tag, purpose)
            if purpose >= 0 and (by_name or purpose):
                named[element] = by_name
    end_block()
    _weigh_names(blocks, above, named)
    return blocks, above


def _join_neighbours(blocks: list[Block], above: list[int]) -> None:
    """Link blocks that follow each other, the more the deeper the element both are in, and siblings.

    Clear boilerplate is linked weakly, and the blocks around it are linked too: an advert says little about the
    paragraphs beside it and does not part them.
    """
    last_in: dict[int, int] = {}
    before, shared_before = -1, 0
    for i, block in enumerate(blocks):
        shared_before = min(shared_before, block.shared)
        near = {i - 1: block.shared, before: shared_before}
        family = above[block.element] if block.depth > 1 else -1
        if family in last_in:
            sibling = last_in[family]
            near[sibling] = block.depth - (blocks[sibling].element != block.element)
        for j, shared in near.items():
            if j >= 0:
                apart = block.depth + blocks[j].depth - 2 * shared
                clear = min(block.evidence, blocks[j].evidence) < -_LINKS
                block.edges[j] = blocks[j].edges[i] = _NEIGHBOUR * 2 // (1 + apart) // (8 if clear else 1)
        if block.evidence < -_LINKS:
            continue
        if family >= 0:
            last_in[family] = i
        before, shared_before = i, block.depth


def minimum_cut(evidence: list[int], edges: list[dict[int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A node is tied to the source by its evidence if that is above 0, else to the sink by its opposite;
    ``edges[i][j]`` is what it costs to part i and j.  Flow goes along shortest paths; nodes from which no path
    is left can never take part again, so each is given up once.
    """
    left, room, kept = list(evidence), [dict(e) for e in edges], [False] * len(evidence)
    for start in range(len(left)):
        while left[start] > 0 and not kept[start]:
            came, queue, end = {start: start}, [start], -1
            for node in queue:
                if left[node] < 0:
                    end = node
                    break
                for other, free in room[node].items():
                    if free > 0 and other not in came and not kept[other]:
                        came[other] = node
                        queue.append(other)
            if end < 0:
                for node in queue:
                    kept[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(room[a][b] for b, a in zip(path, path[1:])))
            left[start] -= flow
            left[end] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def main_text(page: str | None) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    blocks, above = blocks_of(page or "")
    _join_neighbours(blocks, above)
    kept = minimum_cut([b.evidence for b in blocks], [b.edges for b in blocks])
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                               pa.array([len(t) for t in texts], pa.int64())],
                              names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``: ``page_id, url, text, n_chars``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments, with character references decoded.  A null or empty page gives an empty text; page_id and url are passed
    on as they are, repeated rows each give a row, and other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
