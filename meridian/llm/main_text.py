"""The main text of web pages, by tag-path ratios.

Every text node belongs to a path of tags from the root to its block. Menus,
adverts and lists of links repeat their paths with little text and punctuation;
an article's paths carry much of both. For each path the text length and the
punctuation per node are computed, smoothed with those of its sibling paths, fused
into one score and compared with a share of the page's best score. The selected
paths tell which elements hold the article. All text in these stays, in page order,
however short, unless it is marked as something else (navigation, forms, adverts,
comments ...) or its path is mostly links, as in a menu. Where ``article`` or
``main`` elements hold text, only they take part.

Each page is parsed on its own in the task that reads it, in time that grows in
proportion to its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
# Inline markup: it neither parts words nor makes a path of its own.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
SKIPPED_TAGS = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "header", "iframe",
                "menu", "nav", "noscript", "object", "script", "select", "style", "svg", "template",
                "textarea", "title"}
# Marks that also count as a part of a name (ad-slot, site-footer), and others that are
# ordinary words in longer names (related-work, article-header).
SKIPPED_PARTS = {"ad", "ads", "advert", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments",
                 "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
                 "popup", "sidebar", "sponsor", "sponsored"}
SKIPPED_NAMES = {"banner", "header", "notice", "promo", "related", "related-articles", "related-links",
                 "related-posts", "related-stories", "share", "social", "subscribe", "toolbar"}
# Marks of what stands beside an article; the element around them is the page's frame.
FRAME_PARTS = {"footer", "menu", "nav", "navbar", "navigation", "sidebar"}
FRAME_TAGS = {"aside", "footer", "nav"}
SKIPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form"}
CONTAINERS = {"article", "main"}
ROOTS = {"", "html", "body"}
# Directly in the page's body, only these belong to an article without an element of its own.
_TEXT_TAGS = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"}
# An opening tag ends open elements of these kinds, as far up as a container of theirs.
_BLOCKS = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer",
           "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p",
           "pre", "section", "table", "ul"}
_ENDED = {**{tag: ({"p"}, {"td", "th", "li", "button"}) for tag in _BLOCKS},
          "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
          "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
_PUNCTUATION = re.compile(r"[.,;:!?…、。，]")


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    path: int  # number of its tag path
    skipped: bool = False
    contained: bool = False
    frame: bool = False
    holds_article: bool = False


class _Blocks(HTMLParser):
    """Collects the elements of a page and (element, text, length of link text) of its blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple[int, str], int] = {}
        self.elements = [_Element("", None, -1)]
        self.open = self.elements[:]
        self.tags_open: Counter[str] = Counter()
        self.blocks: list[tuple[_Element, str, int]] = []
        self.parts: list[str] = []
        self.linked = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.open[-1].skipped:
            self.blocks.append((self.open[-1], text, self.linked))
        self.parts, self.linked = [], 0

    def close_from(self, k: int) -> None:
        self.tags_open.subtract(x.tag for x in self.open[k:])
        del self.open[k:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            return
        self.end_block()
        if tag in VOID:
            return
        ended, within = _ENDED.get(tag, (set(), set()))
        if any(self.tags_open[x] for x in ended):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in ended:
                    self.close_from(k)
                    break
                if self.open[k].tag in within:
                    break
        given, parent = dict(attrs), self.open[-1]
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower().split()
        parts = set(re.split(r"[^a-z0-9]+", " ".join(names)))
        marked = tag not in {"html", "body", *CONTAINERS} and (
            bool(parts & SKIPPED_PARTS or set(names) & SKIPPED_NAMES) and not parts & {"has", "with", "no"}
            or (given.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in given)
        if marked and parts & FRAME_PARTS or tag in FRAME_TAGS:
            self.mark_frame(parent)
        label = f"{tag}.{'.'.join(sorted((given.get('class') or '').lower().split()))}"
        path = self.paths.setdefault((parent.path, label), len(self.paths))
        self.links = 0
        self.open.append(_Element(tag, parent, path, parent.skipped or marked or tag in SKIPPED_TAGS,
                                  parent.contained or tag in CONTAINERS))
        self.elements.append(self.open[-1])
        self.tags_open[tag] += 1

    def mark_frame(self, element: _Element | None) -> None:
        """An element with a menu or the like is no article, nor are those around it."""
        while element is not None and not element.frame:
            element.frame = True
            element = element.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        if self.tags_open[tag]:
            self.close_from(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag))

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        self.linked += len(data) * bool(self.links)


def _path_scores(blocks: list[tuple[_Element, str, int]]) -> tuple[dict[int, float], set[int]]:
    """The fused score of each path, and the paths that are mostly links."""
    own: dict[int, list[int]] = {}
    beside: dict[int, list[int]] = {}
    parent_of = {}
    for element, text, linked in blocks:
        parent_of[element.path] = parent = element.parent.path if element.parent else -1
        values = 1, max(0, len(text) - linked), len(_PUNCTUATION.findall(text)), len(text)
        for totals in own.setdefault(element.path, [0] * 4), beside.setdefault(parent, [0] * 4):
            for k, value in enumerate(values):
                totals[k] += value
    scores = {}
    for path, mine in own.items():
        siblings = beside[parent_of[path]]
        length, marks = ((mine[k] / mine[0] + siblings[k] / siblings[0]) / 2 for k in (1, 2))
        scores[path] = length * (1 + marks)
    return scores, {path for path, (_, unlinked, _, size) in own.items() if 2 * unlinked < size}


def main_text(html: str | None, share: float = 0.2) -> str:
    """The article of a page. Character references are decoded, white space in
    a block becomes one space, and blocks are joined by one space. A page that
    is NULL, empty or without article text gives an empty string."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    if any(element.contained for element, _, _ in blocks):
        blocks = [x for x in blocks if x[0].contained]
    scores, menus = _path_scores(blocks)
    for element, _, _ in blocks:
        if element.path in menus:
            parser.mark_frame(element.parent)
    least = share * max((score for path, score in scores.items() if path not in menus), default=0)
    in_body, passed = set(), set()
    for element, _, _ in blocks:
        if scores[element.path] < least or element.path in menus:
            continue
        # The article is the element around the text, or the largest one around that
        # which is neither the page's frame nor its body.
        article = element if element.tag in CONTAINERS or element.parent is None else element.parent
        if article.tag in ROOTS:
            in_body.add(article)
            element.holds_article = True
            continue
        while article not in passed and article.tag not in CONTAINERS and article.parent.tag not in ROOTS \
                and (article.parent.contained or not article.parent.frame):
            passed.add(article)
            article = article.parent
        article.holds_article |= article not in passed
    for element in parser.elements[1:]:
        element.holds_article |= element.parent.holds_article or element.parent in in_body and element.tag in _TEXT_TAGS
    return " ".join(text for element, text, _ in blocks if element.holds_article and element.path not in menus)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """A row per page: id, the columns of ``keep``, text, n_chars (code points)."""
    source = pages.select(F.col(id_col), *keep, F.col(html_col).cast("string").alias("_html"))
    names = [id_col, *keep, "text", "n_chars"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())], names)

    return source.mapInArrow(extracted, f"{fields}, text string, n_chars long")
