"""Main text of web pages, chosen by the ratio of text to tag paths."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that break a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split())

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose text is never shown as text.
UNSEEN = frozenset(
    "button iframe noscript object script select style svg template textarea title".split())

#: Elements that stand beside an article, unless they hold it.
BESIDE = frozenset("aside footer form head header menu nav".split())

#: Those of them that are left out even if a page has no other text.
NEVER_ALONE = frozenset("aside footer menu nav".split())

#: Words in a class, id or role that mark the same as ``BESIDE``.
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header "
    "menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsored "
    "subscribe".split())

#: Elements that hold the text itself; a name does not mark these.
TEXT = frozenset("b blockquote dd dt em figcaption h1 h2 h3 h4 h5 h6 i li p pre span strong td th".split())

#: Elements that an article sets between its paragraphs, or at its end.
INSERTED = frozenset("blockquote dl figure pre table".split())

#: Elements that set their text apart from the text around them.
DIVISIONS = frozenset("address article details div fieldset form main".split())

#: A marked element with this share of the article's text is taken to hold the article.
MOST = 0.8

#: A path is content if it reaches this share of the score that half of the text has.
THRESHOLD = 0.4

_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،।]")
_NAME = re.compile(r"[^a-z0-9]+")
_HEADING = re.compile("h[1-6]")


@dataclass(eq=False, slots=True)
class Element:
    """An element of a page; ``path``, ``article`` and ``mark`` are 0 where there is none."""
    tag: str
    around: Element | None  # the innermost block element that holds it
    path: int  # the same for all elements with equal tags and names from the root on
    article: int  # the path of the innermost article or main element
    mark: int  # the innermost element that may stand beside the article
    division: Element | None  # the innermost element that sets its text apart
    inserted: bool = False
    unseen: bool = False
    in_link: bool = False
    first: int = 0  # elements are numbered as they open; those inside this one end with ``last``
    last: float = float("inf")

    def holds(self, other: Element) -> bool:
        return self.first <= other.first <= self.last


class Block(NamedTuple):
    element: Element
    text: str
    unlinked: int  # characters outside links
    before_beside: bool  # whether what stands beside the article follows


class _Blocks(HTMLParser):
    """Collects a page's blocks of text with the elements around them.  The work is in
    proportion to the page, however deep its elements are nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None, 0, 0, 0, None)]
        self.open[0].division = self.open[0]
        self.open_tags, self.paths = Counter(), {}
        self.articles = {}  # path of an article or main element -> its tag, the one around it
        self.marks = [("", 0)]  # tag and outer mark
        self.count, self.parts, self.found = 0, [], []

    def innermost_block(self) -> Element:
        top = self.open[-1]
        return top if top.tag in BLOCKS or top.around is None else top.around

    def end_block(self) -> None:
        if self.parts:
            self.found.append((self.innermost_block(), self.parts))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.leave("p")
            if tag == "body":
                self.leave("head")
            if tag == "li" and self.open[-1].tag == "li":
                self.leave("li")
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        named = dict(attrs)
        names = set(_NAME.split(" ".join(named.get(k) or "" for k in ("class", "id", "role")).lower()))
        top, around = self.open[-1], self.innermost_block()
        self.count += 1
        step = around.path, tag, *sorted(n for n in names if n)
        path = self.paths.setdefault(step, len(self.paths) + 1)
        marking = {tag} & BESIDE if tag in TEXT else names & BESIDE_NAMES | {tag} & BESIDE
        if top.article:
            marking -= {"header"}  # an article's own header has its title
        article, mark = top.article, top.mark
        if tag in ("article", "main"):
            if not marking:  # a comment may be an article element, too
                self.articles[path] = tag, article
                article = path
        elif marking and tag not in ("html", "body"):
            self.marks.append((tag, mark))
            mark = len(self.marks) - 1
        self.open.append(Element(
            tag, around, path, article, mark, top.division,
            top.inserted or tag in INSERTED, top.unseen or tag in UNSEEN,
            tag == "a" and "href" in named or tag not in BLOCKS and top.in_link, self.count))
        if tag in DIVISIONS:
            self.open[-1].division = self.open[-1]
        self.open_tags[tag] += 1

    def leave(self, tag: str) -> None:
        """Ends the innermost open element with this tag, if there is one, and all inside it."""
        while self.open_tags[tag]:
            ended = self.open.pop()
            self.open_tags[ended.tag] -= 1
            ended.last = self.count
            if ended.tag == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if not top.unseen:
            self.parts.append((data, top))

    def kept_marks(self) -> list[bool]:
        """For each mark, whether its text stays: it and all marks around it hold the article.

        The article is the text in article elements, else in main elements, else all text."""
        held = np.zeros((len(self.marks), 3))
        for _, parts in self.found:
            for data, e in parts:
                if not e.in_link:
                    kind = self.articles[e.article][0] if e.article else ""
                    held[e.mark] += len("".join(data.split())) * np.array([kind == "article", kind != "", True])
        for i in range(len(held) - 1, 0, -1):
            held[self.marks[i][1]] += held[i]
        use = next((k for k in range(3) if held[0, k]), 2)
        kept = [True]
        for (tag, outer), share in zip(self.marks[1:], held[1:, use]):
            kept.append(kept[outer] and share > MOST * held[0, use] and (use < 2 or tag not in NEVER_ALONE))
        return kept


def _blocks(page: _Blocks) -> list[Block]:
    """The blocks of a page in order, without what stands beside the article; white space in
    a block is one space."""
    kept, out, beside = page.kept_marks(), [], False
    for element, parts in reversed(page.found):
        shown = [(data, e.in_link) for data, e in parts if kept[e.mark]]
        text = " ".join("".join(data for data, _ in shown).split())
        if text:
            unlinked = " ".join("".join(d for d, link in shown if not link).split())
            out.append(Block(element, text, len(unlinked), beside))
            beside = False
        else:
            beside = beside or any(not data.isspace() for data, _ in parts)
    return out[::-1]


def _content(found: list[Block]) -> list[bool]:
    """Whether each block is content, by the ratios of its path."""
    sums = defaultdict(lambda: np.zeros(3))
    heading = [_HEADING.fullmatch(b.element.tag) is not None for b in found]
    for (element, text, unlinked, _), head in zip(found, heading):
        if not head:
            sums[element.path] += unlinked, len(_PUNCTUATION.findall(text)), 1
    if not any(s[0] for s in sums.values()):
        return [True] * len(found)
    scores = {path: np.sqrt(n / rows * (marks / rows + 1)) for path, (n, marks, rows) in sums.items()}
    half, usual = sum(s[0] for s in sums.values()) / 2, 0.0
    for path in sorted(scores, key=scores.get, reverse=True):
        usual, half = scores[path], half - sums[path][0]
        if half <= 0:
            break
    own = [not head and scores[b.element.path] >= THRESHOLD * usual for b, head in zip(found, heading)]
    divisions = {b.element.division for b, o in zip(found, own) if o}
    content = [o or not head and b.element.division in divisions and 2 * b.unlinked > len(b.text)
               for b, o, head in zip(found, own, heading)]
    content = [c or s for c, s in zip(content, _surrounded(found, content, heading))]
    below = [False] * 7  # for each rank of heading, whether content follows before the next such heading
    for i in range(len(found) - 1, -1, -1):
        if heading[i]:
            rank = int(found[i].element.tag[1])
            ends = found[i].element.division in divisions and not found[i].before_beside and not any(content[i + 1:])
            content[i] = below[rank] or ends
            below[rank:] = [False] * (7 - rank)
        elif content[i]:
            below = [True] * 7
    return content


def _surrounded(found: list[Block], content: list[bool], heading: list[bool]) -> list[bool]:
    """Blocks that get enough from their neighbours, however short or full of links they are.

    The nearest content before and after a block counts if its division holds the block, too,
    so that their paths differ only at the end.  A heading counts like content before.
    A quote, table or the like in an article needs it on one side only, other blocks on both.
    """
    sides = []
    for step in (1, -1):
        near, side = None, [False] * len(found)
        for i in range(len(found))[::step]:
            side[i] = near is not None and near.division.holds(found[i].element)
            if content[i] or heading[i] and step == 1:
                near = found[i].element
        sides.append(side)
    return [not head and (before and after or (before or after) and b.element.inserted and b.element.article > 0)
            for b, head, before, after in zip(found, heading, *sides)]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block.

    For each path of tags from the root, the characters outside links and the punctuation
    marks of its blocks are divided by the number of blocks and multiplied.  Paths that reach
    the threshold are content by themselves.  Others get it from their neighbours: short lines,
    such as list items, from content in the same division, and anything, such as a quote or a
    list of links, from content before and after it in the same element.  Headings count with
    the content below them, and at the end of the article.  If one article or main element has most of the content,
    only its blocks and its title are returned.

    Elements marked as menus, comments and the like are left out first, unless they hold the
    article.  Unmarked comments that read like the article and stand beside it are told apart
    only by an article or main element.
    """
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    found = _blocks(page)
    content = [b for b, c in zip(found, _content(found)) if c]
    sizes = Counter()
    for element, text, *_ in content:
        sizes[element.article] += len(text)
    total = sum(sizes.values())
    for path in sorted(page.articles, reverse=True):  # from the inside out
        if 2 * sizes[path] > total:
            inside = {path}
            for p in sorted(page.articles):
                if page.articles[p][1] in inside:
                    inside.add(p)
            first = next(i for i, b in enumerate(content) if b.element.article in inside)
            titled = any(_HEADING.fullmatch(b.element.tag) for b in content[first: first + 1])
            title = [b for b in content[max(first - 1, 0): first] if not titled and _HEADING.fullmatch(b.element.tag)]
            content = title + [b for b in content if b.element.article in inside]
            break
        sizes[page.articles[path][1]] += sizes[path]
    return "\n".join(b.text for b in content)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page: its main text and the text's code points.

    ``pages`` needs ``page_id, url, html``; other columns are left out.  A null page, and one
    without text, give an empty text.  Each page is read whole and by itself.
    """
    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    return (pages.select("page_id", "url", extracted("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
