"""The main text of web pages: the article without what surrounds it.

A page is read into a tree of boxes. Every paragraph gives the boxes around it
points for its length and its commas, less the further out they are, and links take
points away again. The box with the most points holds the article; boxes beside it
that belong to it are kept as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote or comment that is never closed runs to the end of the page, so that every
# "<" is looked at once.
_TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
                      |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)
                        (?P<attributes>(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)
                      |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']++)\s*+(?:=\s*+("[^"]*"|'[^']*'|[^\s>]++))?""")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_COMMA = re.compile("[,،、，]")

# Elements whose content is no markup and never part of an article.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
# Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that can hold an article, and all others that begin and end a block of text.
CONTAINERS = frozenset("body main article section div center td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
TEXT_BLOCKS = frozenset("p pre blockquote address ul ol dl figure table details".split()) | HEADINGS
BLOCKS = CONTAINERS | TEXT_BLOCKS | frozenset(
    """html head li dt dd figcaption caption summary thead tbody tfoot tr th header footer nav aside form fieldset
    legend dialog menu search template""".split())
# Elements that are never part of an article.
OUTSIDE = frozenset("""head nav footer aside form menu dialog search template noscript button select option datalist svg
    canvas audio video object map""".split())
# A class or id with one of these words, or such a role, marks what surrounds an article.
NAMES = frozenset("""ad adbox ads adsbygoogle adsense advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs captcha comment commentlist comments consent cookie cookies copyright disqus dropdown footer gdpr login
    menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion
    recommendations recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored
    subnav subscribe subscription toolbar topnav widget widgets""".split())
HEADERS = frozenset("header masthead".split())
# With one of these words, a header is that of an article.
OF_ARTICLE = frozenset("article content entry post story".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# "has-sidebar" and the like say something about the box's surroundings, not about the box.
ABOUT_OTHERS = frozenset("has with without no open closed enabled disabled".split())
# A start tag ends elements of these kinds that are still open inside the nearest list or table.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "thead": ("tr", "td", "th"), "tbody": ("thead", "tr", "td", "th"),
            "tfoot": ("tbody", "tr", "td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table select".split())

LEVELS = 5
CHARS_A_POINT = 100
SIBLING_SHARE = 0.2
MOST_LINKS = 0.5


class _Box:
    __slots__ = ("tag", "name", "parent", "holder", "article", "dropped", "headings_only", "points", "chars", "linked",
                 "title", "kept")

    def __init__(self, tag: str, parent: _Box | None, name: str = ""):
        self.tag, self.name, self.parent = tag, name, parent
        # The nearest container and the nearest element marked as an article, the box itself included.
        self.holder = self if tag in CONTAINERS else parent.holder
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.dropped = parent is not None and parent.dropped
        self.headings_only = parent is not None and parent.headings_only
        self.points, self.chars, self.linked, self.title, self.kept = 0.0, 0, 0, False, False

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def _names(attributes: dict[str, str]) -> Iterator[set[str]]:
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        yield {word.lower() for word in _WORD.findall(name)}


def _surrounds(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element's attributes say that it isn't part of an article."""
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role", "").lower() in ROLES:
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    # The ids of headings and sections are often made from the article's own words.
    return tag not in HEADINGS and any(words & NAMES and not words & ABOUT_OTHERS and (tag != "section" or len(words) == 1)
                                       for words in _names(attributes))


class _Page:
    """The boxes of a page in page order, and its blocks of text with the box of each."""

    def __init__(self, page: str):
        self.open = [_Box("body", None)]
        self.boxes = self.open[:]
        self.blocks: list[tuple[_Box, str]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.counts = Counter()  # open boxes of each kind
        self.link: int | None = None  # how many boxes were open when the present link began
        at = 0
        while tag := _TAG.search(page, at):
            self.text(page[at:tag.start()])
            at = tag.end()
            if not (name := (tag["name"] or "").lower()):
                continue
            if tag["end"]:
                self.end(name)
            elif name in RAW:
                closed = re.compile(rf"</{name}[\s/>]", re.I).search(page, at)
                at = closed.start() if closed else len(page)
            else:
                self.start(name, tag["attributes"])
        self.text(page[at:])
        self.close(0)
        for box in reversed(self.boxes[1:]):
            box.parent.chars += box.chars
            box.parent.linked += box.linked
            box.parent.title |= box.title

    def text(self, text: str) -> None:
        if text and not self.open[-1].dropped:
            text = html.unescape(text) if "&" in text else text
            self.parts.append(text)
            if self.link is not None:
                self.linked += len(text)

    def flush(self) -> None:
        """End the present block of text and share out its points."""
        text = " ".join("".join(self.parts).split())
        linked, self.parts, self.linked = min(self.linked, len(text)), [], 0
        box = self.open[-1]
        if not text or box.headings_only and box.tag not in HEADINGS:
            return
        self.blocks.append((box, text))
        box.chars += len(text)
        box.linked += linked
        box.title |= box.tag == "h1"
        points = 1 + len(_COMMA.findall(text)) + len(text) / CHARS_A_POINT
        around = box.parent.holder if box.tag == "td" else box.holder
        for level in range(1, LEVELS + 1):
            around.points += points / level
            if around.parent is None:
                break
            around = around.parent.holder

    def close(self, n: int) -> None:
        """Close boxes until ``n`` are open."""
        while len(self.open) > n:
            if self.open[-1].tag in BLOCKS:
                self.flush()
            self.counts[self.open.pop().tag] -= 1
        if self.link is not None and n < self.link:
            self.link = None

    def inner(self, tags: tuple[str, ...], scopes: frozenset[str]) -> int | None:
        """How far out the outermost open box of ``tags`` is that no scope separates from here."""
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                found = i
            elif self.open[i].tag in scopes:
                break
        return found

    def start(self, tag: str, text: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag == "a":
            self.link = len(self.open)
        if tag in BLOCKS or tag == "hr":
            if tag != "head" and self.open[-1].tag == "head":
                self.close(len(self.open) - 1)
            inner = self.inner(("p",), BLOCKS - {"p"})
            if inner is None and tag in SIBLINGS:
                inner = self.inner(SIBLINGS[tag], SCOPES)
            if inner is not None:
                self.close(inner)
            self.flush()
        attributes = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)} if text.strip() else {}
        out = tag in OUTSIDE or tag not in ("html", "body", "main") and bool(attributes) and _surrounds(tag, attributes)
        if tag in EMPTY or tag in ("html", "body") or not (tag in BLOCKS or out):
            return
        box = _Box(tag, self.open[-1], attributes.get("class", ""))
        box.dropped |= out
        header = [words for words in _names(attributes) if words & HEADERS and not words & ABOUT_OTHERS]
        if tag not in HEADINGS and (header or tag == "header"):
            # An article's own header gives its headline; any other one is the page's.
            if box.article or any(words & OF_ARTICLE for words in header):
                box.headings_only = True
            else:
                box.dropped = True
        self.counts[tag] += 1
        self.open.append(box)
        self.boxes.append(box)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if tag in ("html", "body"):
            return
        if self.counts[tag]:
            self.close(max(i for i, box in enumerate(self.open) if box.tag == tag))
        elif tag in BLOCKS:
            self.flush()


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one a line.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and readers' comments, told by their elements, names and roles. White
    space inside a block becomes one space, and character references are decoded.
    Null, an empty page and a page without an article give the empty text. A page
    without markup is its own article. Markup that is never closed ends with the
    page.
    """
    tree = _Page(page or "")
    best = max(tree.boxes, key=_Box.score)
    if not best.score():
        return ""
    for box in _article(tree, best):
        box.kept = True
    for box in tree.boxes[1:]:
        box.kept |= box.parent.kept
    return "\n".join(text for box, text in tree.blocks if box.kept)


def _article(tree: _Page, best: _Box) -> list[_Box]:
    """The box of the article around or at ``best``, and those beside it that belong to it."""
    marked = best.article
    root = marked or best
    found = [root]
    for box in tree.boxes:
        if box.parent is not root.parent or box is root or not box.chars or box.linked > MOST_LINKS * box.chars:
            continue
        alike = box.tag == root.tag and box.name == root.name and (box.name or box.tag == "section")
        if (box.score() >= SIBLING_SHARE * root.score() or box.title and not root.title
                or not marked and (alike or box.tag in TEXT_BLOCKS)):
            found.append(box)
    return found


def extract(page: Column) -> Column:
    """The main text of an HTML column, never null (see ``main_text``)."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)
    return texts(page)
