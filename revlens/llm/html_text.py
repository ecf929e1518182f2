"""Main text of web pages by scoring the containers of their paragraphs.

Every paragraph earns points for its length and commas. Its parent receives them in full, the
grandparent by half, and a container loses the share of its text that is links. The best container
is kept with the siblings that score well or hold text of their own with few links. Menus, adverts,
notices, forms, comments, lists of links and other parts that are never the article are left out
wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revlens.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset(
    "nav footer aside form script style noscript template button select textarea iframe svg canvas dialog menu head title".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
PARAGRAPHS = frozenset("p pre td blockquote li dd h1 h2 h3 h4 h5 h6 div section article main body".split())
#: An element on the left ends when one on the right opens inside it.
ENDED_BY = {
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "tr": frozenset(["tr"]),
    "option": frozenset(["option"]),
}
SCOPES = frozenset("ul ol dl table article section main div body html".split())
#: All that can stand in a head; anything else ends it, with or without an end tag.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: A class or id made of such words only, with at least one of the first kind, marks a part outside the article.
OUTSIDE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?",
    re.I,
)
PLACE = re.compile(
    r"|\d+|area|articles?|bar|blocks?|bottom|box|buttons?|container|form|header|icons?|inner|items?|left|links?|list|main|outer"
    r"|page|posts?|readers?|right|section|signup|site|slot|stories|top|unit|users?|wrap|wrapper",
    re.I,
)
SIBLING_SHARE = 0.2
TEXT_BLOCKS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6".split())
LINK_SHARE = 0.25  # of the text of a long sibling; one under LONG characters may have no links
LONG = 80
LINK_LISTS = frozenset("div section ul ol table".split())
LIST_SHARE = 0.75  # of the text of a block with several links: more is a list of links, not text


def marks_outside(names: str) -> bool:
    """Whether one of the class names or ids says that a part does not belong to the article.

    ``comment-list`` does, but ``social-policy`` may well be about its text.
    """
    for name in names.split():
        words = re.split("[_-]", name)
        if any(OUTSIDE.fullmatch(w) for w in words) and all(OUTSIDE.fullmatch(w) or PLACE.fullmatch(w) for w in words):
            return True
    return False


class PageTree(HTMLParser):
    """Elements in page order with their parent, score and text; forgiving about missing end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.last = ["html"], [-1], [0]  # last: highest element inside
        self.skipped, self.points = [False], [0.0]
        self.chars, self.linked, self.links = [0], [0], [0]
        self.open = [0]
        self.is_open = Counter(["html"])  # so that no end tag searches for an element that isn't there
        self.pieces: list[tuple[int, str]] = []
        self.run: list[str] = []  # text of the paragraph being read

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._leave_head(tag)
        if tag == "br" or tag not in INLINE:
            self._end_paragraph()
            self._close_implied(tag)
        if tag in VOID:
            return
        top = self.open[-1]
        if tag in ("html", "body") and self.is_open[tag]:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        outside = (
            tag in SKIPPED
            or (tag == "header" and not self.is_open["article"] and not self.is_open["main"])
            or (tag not in INLINE and tag not in ("html", "body", "article", "main") and marks_outside(names))
        )
        self.open.append(len(self.tags))
        self.is_open[tag] += 1
        self.tags.append(tag)
        self.parents.append(top)
        self.last.append(0)
        self.skipped.append(self.skipped[top] or outside)
        self.points.append(0.0)
        self.chars.append(0)
        self.linked.append(0)
        self.links.append(int(tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_paragraph()
        if not self.is_open[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name == tag:
                self._close(depth)
                return
            if tag in INLINE and name not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head("")
        top = self.open[-1]
        if not self.skipped[top]:
            self.pieces.append((top, data))
            self.run.append(data)
            self.chars[top] += len(data)
            if any(self.tags[i] == "a" for i in self.open[-4:]):
                self.linked[top] += len(data)

    def _close(self, depth: int) -> None:
        for i in self.open[depth:]:
            self.last[i] = len(self.tags) - 1
            self.is_open[self.tags[i]] -= 1
        del self.open[depth:]

    def _leave_head(self, tag: str) -> None:
        """Close an open head before ``tag`` (or text) that cannot stand in it."""
        if self.tags[self.open[-1]] == "head" and tag not in HEAD_PARTS:
            self._close(len(self.open) - 1)
        elif tag == "body" and self.is_open["head"]:
            for depth in range(1, len(self.open)):
                if self.tags[self.open[depth]] == "head":
                    self._close(depth)
                    return

    def _close_implied(self, tag: str) -> None:
        if not any(self.is_open[name] for name in ("p", *ENDED_BY)):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if (name == "p" and tag != "br") or tag in ENDED_BY.get(name, ()):
                self._close(depth)
                return
            if name in SCOPES:
                return

    def _end_paragraph(self) -> None:
        """Score the text read since the last block boundary."""
        if not self.run:
            return
        text = "".join(self.run)
        self.run = []
        node = self.open[-1]
        self.pieces.append((node, " "))
        size = len(text.strip())
        if not size:
            return
        while node and self.tags[node] not in PARAGRAPHS:
            node = self.parents[node]
        points = 1 + text.count(",") + min(size / 100, 3)
        own = self.tags[node] in ("div", "section", "article", "main", "body")  # bare text in a container
        parent = node if own else max(self.parents[node], 0)
        self.points[parent] += points
        if parent:
            self.points[self.parents[parent]] += points / 2

    def main_text(self) -> str:
        self.close()
        self._end_paragraph()
        self._close(0)
        chars, linked, links = self.chars[:], self.linked[:], self.links[:]
        for i in range(len(self.tags) - 1, 0, -1):  # children come after their parents
            chars[self.parents[i]] += chars[i]
            linked[self.parents[i]] += linked[i]
            links[self.parents[i]] += links[i]
        scores = [p * (1 - l / c) if c else 0.0 for p, l, c in zip(self.points, linked, chars)]
        best = max(range(len(scores)), key=lambda i: (scores[i], -i))
        up = best
        while up > 0:  # an article is kept as a whole
            if self.tags[up] in ("article", "main"):
                best = up
            up = self.parents[up]
        marked = self.tags[best] in ("article", "main")  # the page itself says where the text ends
        least = max(10.0 if marked else 0.0, SIBLING_SHARE * scores[best])
        block = self.tags[self.parents[best]] not in ("html", "body")

        def belongs(i: int) -> bool:
            if scores[i] >= least:
                return True
            if marked or not chars[i] or not (block or self.tags[i] in TEXT_BLOCKS):
                return False
            return linked[i] <= (LINK_SHARE * chars[i] if chars[i] >= LONG else 0)

        kept = [
            (i, self.last[i])
            for i in range(len(scores))
            if i == best or (best and self.parents[i] == self.parents[best] and belongs(i))
        ]
        tops = {i for i, _ in kept}
        lists = [
            i for i in range(len(scores))
            if i not in tops and self.tags[i] in LINK_LISTS and links[i] > 1 and linked[i] >= LIST_SHARE * chars[i]
        ]
        dropped = bytearray(len(scores))
        for i in lists:
            if not dropped[i]:
                dropped[i : self.last[i] + 1] = b"\1" * (self.last[i] + 1 - i)
        inside = (text for node, text in self.pieces if not dropped[node] and any(a <= node <= b for a, b in kept))
        return " ".join("".join(inside).split())


def main_text(html: str) -> str:
    """The article of one page as plain text, blocks joined by one blank; empty if there is none."""
    tree = PageTree()
    tree.feed(html)
    return tree.main_text()


@F.arrow_udf(StringType())
def extract_main_text(html: pa.Array) -> pa.Array:
    """Column function: main text of each page. A null page gives the empty string."""
    return pa.array([main_text(page or "") for page in html.to_pylist()], pa.string())


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    return pages.withColumn("text", extract_main_text("html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
