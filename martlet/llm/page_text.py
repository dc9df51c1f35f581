"""Extract the main text of a web page by scoring its element tree.

Each paragraph earns points for its length and its commas and passes them to
its ancestors: all to the parent, half to the grandparent, a third to the next.
A container's score is discounted by the share of its text that stands in
links.  An article is kept with those siblings that score well or are plain prose
themselves.  On a page that marks no article, all text around the best container
is kept but for runs of links.  Menus, headers, footers, asides, forms, scripts and
elements named as notices, adverts or comments are cut beforehand, unless they
hold the article or most of the page.

Blocks are joined by one line feed, white space inside a block is one space.  A
null or empty page, or one without text, gives an empty string.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is raw text, never markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
#: Elements that never belong to the main text.
CUT = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "math", "canvas", "object", "audio", "video", "menu", "dialog"}
#: Elements that stand inside a line of text; all others begin a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that end an open paragraph.
_ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
                   "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Elements that end an open one of the same kind.
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that name something beside the article.
_BESIDE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|"
                     r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|respond|"
                     r"share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|complementary|contentinfo|search|alert|dialog)(?:$|[\s_-])", re.I)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_SPACES = re.compile(r"[\s​﻿]+")


class Element:
    __slots__ = ("name", "parent", "children", "beside", "named", "score", "length", "linked")

    def __init__(self, name: str, parent: Element | None, beside: bool = False, named: bool = False):
        self.name, self.parent, self.beside, self.named = name, parent, beside or named, named
        self.children: list[Element | str] = []
        self.score = 0.0
        self.length = self.linked = 0


def _is_beside(name: str, parent: Element) -> bool:
    return name in CUT or (name == "header" and parent.name not in ("article", "main", "section"))


def _is_named_beside(name: str, attributes: str) -> bool:
    """Whether its attributes name the element as something beside the article, or hide it."""
    if not attributes or name in ("html", "body", "article", "main", "header", "h1"):
        return False
    return bool(_HIDDEN.search(attributes)) or any(_BESIDE.search("".join(m)) for m in _NAMED.findall(attributes))


def _keep_misnamed(root: Element) -> None:
    """Take back elements that are named as if beside the article, yet hold it or most of the page's text.

    Pages name their layout so, as in ``has-sidebar``.
    """
    sizes: dict[int, tuple[int, bool]] = {}
    named, stack = [], [(root, True)]
    while stack:
        element, opens = stack.pop()
        below = [c for c in element.children if isinstance(c, Element) and (not c.beside or c.named)]
        if opens:
            stack += [(element, False), *((c, True) for c in below)]
            continue
        length = sum(len(c.strip()) for c in element.children if isinstance(c, str)) + sum(sizes[id(c)][0] for c in below)
        sizes[id(element)] = length, element.name in ("article", "main") or any(sizes[id(c)][1] for c in below)
        if element.named:
            named.append(element)
    for element in named:
        length, holds_article = sizes[id(element)]
        element.beside = not (holds_article or 2 * length > sizes[id(root)][0])


def parse(page: str) -> Element:
    """The page's tree; unclosed and stray tags are mended as browsers do."""
    root = here = Element("html", None)
    at, end = 0, len(page)
    last = max(page.rfind(">"), page.rfind("<!"))  # no markup ends after it
    while at < end:
        tag = _MARKUP.search(page, at) if at <= last else None
        if tag is None:
            here.children.append(page[at:])
            break
        if tag.start() > at:
            here.children.append(page[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            found = here
            while found is not None and found.name != name:
                found = found.parent
            if found is not None and found.parent is not None:
                here = found.parent
            continue
        closes = {"p"} if name in _ENDS_PARAGRAPH else _ENDS_ITSELF.get(name)
        if closes:
            found = here
            while found.name not in closes and (found.name in INLINE or found.name in closes):
                found = found.parent
            if found.name in closes and found.parent is not None:
                here = found.parent
        if name in VOID:
            here.children.append(" " if name == "br" else Element(name, here))
            continue
        element = Element(name, here, _is_beside(name, here), _is_named_beside(name, tag[3]))
        here.children.append(element)
        if name in RAW:
            close = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            at = close.end() if close else end
        elif not tag[3].rstrip().endswith("/"):
            here = element
    _keep_misnamed(root)
    return root


def _in_order(top: Element) -> Iterator[tuple[Element, bool]]:
    """Elements kept below ``top``, each when it opens and when it closes."""
    stack = [(top, True)]
    while stack:
        element, opens = stack.pop()
        yield element, opens
        if opens:
            stack.append((element, False))
            stack.extend((c, True) for c in reversed(element.children) if isinstance(c, Element) and not c.beside)


def _score(root: Element) -> list[Element]:
    """Score all containers; those with points are returned."""
    scored: list[Element] = []
    for element, opens in _in_order(root):
        if opens:
            continue
        text = [c for c in element.children if isinstance(c, str)]
        below = [c for c in element.children if isinstance(c, Element) and not c.beside]
        own = sum(len(t.strip()) for t in text)
        element.length = own + sum(c.length for c in below)
        element.linked = element.length if element.name == "a" else sum(c.linked for c in below)
        if element.name not in INLINE and own + sum(c.length for c in below if c.name in INLINE) >= 1:
            prose = own + sum(c.length for c in below if c.name in INLINE)
            points = 1 + sum(t.count(",") + t.count("，") for t in text) + min(prose / 100, 3)
            above, share = element.parent, 1
            while above is not None and share <= 3:
                if not above.score:
                    scored.append(above)
                above.score += points / share
                above, share = above.parent, share + 1
    for element in scored:
        element.score *= 1 - element.linked / max(1, element.length)
    return scored


def _blocks(top: Element) -> list[str]:
    blocks, line = [], []

    def end_block() -> None:
        text = _SPACES.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            blocks.append(text)

    stack: list[Element | str | None] = [top]
    while stack:
        node = stack.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            line.append(node)
        elif not node.beside:
            if node.name not in INLINE:
                end_block()
                stack.append(None)
            stack.extend(reversed(node.children))
    end_block()
    return blocks


def _cut_links_around(best: Element) -> None:
    """Cut what consists of links, beside ``best`` and beside each element that holds it."""
    here = best
    while here.parent is not None:
        left: list[Element | str] = []
        for in_line, run in groupby(here.parent.children, lambda c: isinstance(c, str) or c.name in INLINE and c is not here):
            pieces = [c for c in run if isinstance(c, str) or not c.beside]
            for some in [pieces] if in_line else [[c] for c in pieces]:
                length = sum(len(c.strip()) if isinstance(c, str) else c.length for c in some)
                linked = sum(c.linked for c in some if isinstance(c, Element))
                stays = not in_line and (some[0] is here or some[0].name == "h1" or some[0].score >= max(10.0, 0.2 * best.score))
                if stays or 3 * linked < max(1, length):
                    left += some
        here.parent.children = left
        here = here.parent


def extract(page: str | None) -> str:
    """Main text of one page."""
    root = parse(page or "")
    scored = _score(root)
    if not scored:
        return "\n".join(_blocks(root))
    articles = [e for e in scored if e.name in ("article", "main")]
    best = max(articles or scored, key=lambda e: e.score)
    if best.parent is None:
        return "\n".join(_blocks(best))
    if not articles:
        _cut_links_around(best)
        return "\n".join(_blocks(root))
    blocks: list[str] = []
    for sibling in best.parent.children:
        if not isinstance(sibling, Element) or sibling.beside:
            continue
        density = sibling.linked / max(1, sibling.length)
        prose = density < 0.25 and (sibling.length > 80 or sibling.name in ("h1", "article"))
        if sibling is best or sibling.score >= max(10.0, 0.2 * best.score) or prose:
            blocks += _blocks(sibling)
    return "\n".join(blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([extract(page.as_py()) for page in batch.column("_html")], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*batch.schema.names[1:], "_text"])


def page_texts(pages: DataFrame, html_col: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the page's source.

    Another column that has the result's name is replaced.
    """
    rest = pages.drop(html_col, result)
    safe = pages.select(F.col(html_col).alias("_html"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(rest.columns)))
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in safe.schema[1:]), "_text string"])
    return safe.mapInArrow(_extract, schema).toDF(*rest.columns, result)


def main_text(spark, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return page_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
