"""Main text of web pages by scoring the element tree.

Every block of text gives points for its length and its commas, less the share
of it that is link text.  Its parent gets all of them and each farther ancestor
half as much.  The element with the most points is the article.  Headings,
further articles, long paragraphs and neighbours that did well belong to it; on
pages without an article or main element all neighbours do that are not mostly
links.  Menus, headers, footers, sidebars, notices, adverts, forms, comments and
code never count.
"""

from __future__ import annotations

import collections
import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Comments, elements whose content is not markup, declarations and tags.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|textarea|title|noscript|iframe|xmp)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)"""
    r"""|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</?[a-z][^>]*(?:>|\Z)""", re.I | re.S)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[^a-z0-9]+")

PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption summary".split())
CONTAINERS = frozenset("html body main article section div center table tbody thead tfoot tr ul ol dl "
                       "figure details address fieldset hgroup header".split())
UNWANTED = frozenset("head nav footer aside form button select dialog menu svg canvas object audio "
                     "video template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup header article".split())
# A name in class, id or role marks an element as something other than the
# article if it consists of these words, and maybe of numbers and words for
# places and parts.  "comments-list" does, "has-sidebar" does not.
UNWANTED_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer masthead menu nav navbar navigation "
    "newsletter notice popup promo promoted related replies respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
PLACE_WORDS = frozenset(
    "area block bottom box container group header inner item items left links list main page panel posts "
    "primary right secondary section site top wrap wrapper".split())
# Elements that end an open element of the first kind.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}}

SIBLING_SHARE = 0.2
LONG_PARAGRAPH = 80
# Share of link text from which a neighbour is a list of links.
LINK_LIST = 0.5


def names_other_parts(attributes: str) -> bool:
    """Whether a class, id or role says that an element is not the article."""
    for label in _LABELS.findall(attributes):
        for name in "".join(label).lower().split():
            words = {word for word in _WORDS.split(name) if not word.isdigit()} - PLACE_WORDS - {""}
            if words and words <= UNWANTED_WORDS or name in UNWANTED_WORDS:
                return True
    return False


class Block(NamedTuple):
    text: str
    element: int
    linked: float


class Page:
    """Elements in page order with their text blocks.  Inline elements are not
    part of the tree; they neither break a block nor hold points."""

    def __init__(self, source: str, by_name: bool = True):
        self.by_name = by_name
        # Depths of the open elements of each tag, outermost first
        self.depths: dict[str, list[int]] = collections.defaultdict(list)
        self.tags, self.parents = ["html"], [0]
        self.unwanted = [False]
        self.blocks: list[Block] = []
        self._open, self._text, self._linked, self._in_link = [0], [], 0, False
        at = 0
        for found in _MARKUP.finditer(source):
            if found.start() > at:
                self._add(source[at:found.start()])
            at = found.end()
            if found["tag"]:
                self._tag(found["tag"].lower(), bool(found["end"]), found["attributes"])
        self._add(source[at:])
        self._end_block()

    def _add(self, text: str) -> None:
        if not self.unwanted[self._open[-1]]:
            text = html.unescape(text)
            self._text.append(text)
            self._linked += len(text) * self._in_link

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(Block(text, self._open[-1], min(1.0, self._linked / len(text))))
        self._text, self._linked = [], 0

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        self._end_block()
        for element in self._open[depth:]:
            self.depths[self.tags[element]].pop()
        del self._open[depth:]
        self._in_link = False

    def _innermost(self, tags: set[str], scope: set[str] = frozenset()) -> int:
        """Depth of the innermost open element of ``tags`` inside any of ``scope``; 0 if none."""
        found, limit = (max((self.depths[tag][-1] for tag in kind if self.depths[tag]), default=0)
                        for kind in (tags, scope))
        return found if found > limit else 0

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not ends
        elif tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in PARAGRAPHS or tag in CONTAINERS or tag in UNWANTED:
            if ends:
                if depth := self._innermost({tag}):
                    self._close(depth)
                return
            if depth := self._innermost(_ENDS.get(tag, {"p"}), _SCOPES.get(tag, {"table"})):
                self._close(depth)
            self._end_block()
            parent = self._open[-1]
            header = tag == "header" and not self.depths["article"] and not self.depths["main"]
            self.depths[tag].append(len(self._open))
            self._open.append(len(self.tags))
            self.tags.append(tag)
            self.parents.append(parent)
            self.unwanted.append(self.unwanted[parent] or tag in UNWANTED or header or (
                self.by_name and tag not in ("html", "body", "main", "article") and names_other_parts(attributes)))

    def article(self) -> list[str]:
        """Text blocks of the article in page order."""
        points = [0.0] * len(self.tags)
        for text, element, linked in self.blocks:
            holder = self.parents[element] if self.tags[element] in PARAGRAPHS else element
            points[holder] += (1 + len(text) / 100 + text.count(",")) * (1 - linked)
        # Each element passes half of its points on; children come after their parents.
        for element in range(len(points) - 1, 0, -1):
            points[self.parents[element]] += points[element] / 2
        best = max(range(len(points)), key=points.__getitem__)
        above = best
        while above and self.tags[above] not in ("article", "main"):
            above = self.parents[above]
        return self._with_neighbours(above or best, points, marked=bool(above))

    def _with_neighbours(self, best: int, points: list[float], marked: bool) -> list[str]:
        """Text blocks of an element and of what belongs to it beside it: never
        lists of links and, beside an article or main element (``marked``),
        only headings, further articles, long paragraphs and what did well."""
        around = self.parents[best]
        beside = [0] * len(self.tags)
        for e in range(1, len(self.tags)):
            beside[e] = e if self.parents[e] == around else beside[self.parents[e]]
        size, linked = [0.0] * len(self.tags), [0.0] * len(self.tags)
        for text, element, share in self.blocks:
            size[beside[element]] += len(text)
            linked[beside[element]] += len(text) * share

        def belongs(element: int) -> bool:
            if element == best or not best:
                return True
            return linked[element] < LINK_LIST * size[element] and (
                not marked or self.tags[element] in HEADINGS or points[element] >= SIBLING_SHARE * points[best]
                or (self.tags[element] == "p" and size[element] > LONG_PARAGRAPH))

        return [text for text, element, share in self.blocks
                if (belongs(beside[element]) if beside[element] else not marked and share < LINK_LIST)]


def main_text(source: str | None) -> str:
    """The article's blocks, one per line; empty for NULL or textless pages.
    Where the names of elements leave no text at all, only their tags count."""
    if not source:
        return ""
    return "\n".join(Page(source).article() or Page(source, by_name=False).article())


def extract_article(page: Column) -> Column:
    """String column with the main text of an HTML column."""
    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())
    return extract(page)
