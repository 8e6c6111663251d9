"""Main text of web pages from flat text blocks and a decision tree.

A page becomes a flat list of text blocks. Each block is described by its word
count and link density, those of its neighbours, and the kind of element it
stands in; a small decision tree, trained on the labelled blocks below, tells
article text from menus, notices, adverts, forms and comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import row_blocks

FEATURES = ("place", "words", "links", "words_before", "links_before", "words_after", "links_after", "named")

# Places of a block: inside the article, on a page that marks none, outside
# the marked article, inside an element whose tag is for page furniture.
ARTICLE, UNMARKED, OUTSIDE, FURNITURE = 3, 2, 1, 0

# Made-up blocks with the values of FEATURES, then 1 for main text.
LABELLED = """
3 9 0.0 0 0.0 60 0.0 0.0 1
3 60 0.0 9 0.0 45 0.1 0.0 1
3 1 0.0 40 0.0 1 0.0 0.0 1
3 1 0.0 1 0.0 2 0.0 0.0 1
3 4 1.0 50 0.0 30 0.0 0.0 1
3 25 0.4 30 0.0 2 0.0 0.0 1
3 2 0.0 3 1.0 4 1.0 0.0 1
3 150 0.0 0 0.0 0 0.0 0.0 1
3 12 1.0 11 1.0 3 0.0 0.0 1
2 80 0.0 8 0.0 70 0.0 0.0 1
2 7 0.0 3 1.0 80 0.0 0.0 1
2 35 0.1 80 0.0 20 0.0 0.0 1
2 18 0.0 60 0.0 40 0.0 0.0 1
2 14 0.1 25 0.0 3 1.0 0.0 1
2 5 0.0 45 0.0 50 0.0 0.0 1
2 40 0.2 2 1.0 4 1.0 0.0 1
2 1 1.0 0 0.0 1 1.0 0.0 0
2 3 1.0 2 1.0 2 1.0 0.0 0
2 2 0.0 3 1.0 4 1.0 0.0 0
2 6 0.8 40 0.0 5 0.9 0.0 0
2 4 0.0 3 0.0 2 0.0 0.0 0
2 30 0.9 12 0.8 20 0.9 0.0 0
2 8 0.5 3 1.0 0 0.0 0.0 0
2 4 0.0 60 0.0 50 0.0 0.0 1
2 2 0.0 35 0.0 90 0.1 0.0 1
2 3 0.0 0 0.0 70 0.0 0.0 1
2 8 0.0 3 1.0 2 1.0 0.0 0
2 12 0.0 4 1.0 3 1.0 0.0 0
2 20 0.0 2 0.9 5 1.0 0.0 0
2 9 0.0 2 1.0 0 0.0 0.0 0
1 2 1.0 0 0.0 3 1.0 0.0 0
1 8 0.0 2 1.0 9 0.0 0.0 0
1 45 0.0 70 0.0 5 0.3 0.0 0
1 12 0.1 30 0.0 0 0.0 0.0 0
1 100 0.0 5 0.0 60 0.0 0.0 0
0 1 1.0 0 0.0 1 1.0 0.0 0
0 8 0.0 2 1.0 9 0.0 0.0 0
0 60 0.0 50 0.0 40 0.0 0.0 0
0 25 0.0 80 0.0 0 0.0 0.0 0
0 5 0.2 60 0.0 7 0.0 0.0 0
0 90 0.0 9 0.0 70 0.0 0.0 0
3 9 0.0 0 0.0 60 0.0 1.0 0
3 60 0.0 9 0.0 45 0.1 0.9 0
3 1 0.0 40 0.0 1 0.0 1.0 0
3 1 0.0 1 0.0 2 0.0 0.7 0
3 4 1.0 50 0.0 30 0.0 1.0 0
3 25 0.4 30 0.0 2 0.0 0.8 0
3 2 0.0 3 1.0 4 1.0 1.0 0
3 150 0.0 0 0.0 0 0.0 0.6 0
3 12 1.0 11 1.0 3 0.0 1.0 0
2 80 0.0 8 0.0 70 0.0 1.0 0
2 7 0.0 3 1.0 80 0.0 0.9 0
2 35 0.1 80 0.0 20 0.0 1.0 0
2 18 0.0 60 0.0 40 0.0 0.7 0
2 14 0.1 25 0.0 3 1.0 1.0 0
2 5 0.0 45 0.0 50 0.0 0.8 0
2 40 0.2 2 1.0 4 1.0 1.0 0
3 60 0.0 9 0.0 45 0.1 0.1 1
3 1 0.0 40 0.0 1 0.0 0.3 1
3 1 0.0 1 0.0 2 0.0 0.4 1
3 4 1.0 50 0.0 30 0.0 0.2 1
3 2 0.0 3 1.0 4 1.0 0.1 1
3 150 0.0 0 0.0 0 0.0 0.3 1
3 12 1.0 11 1.0 3 0.0 0.4 1
2 7 0.0 3 1.0 80 0.0 0.1 1
2 35 0.1 80 0.0 20 0.0 0.3 1
2 18 0.0 60 0.0 40 0.0 0.4 1
2 14 0.1 25 0.0 3 1.0 0.2 1
2 40 0.2 2 1.0 4 1.0 0.1 1
"""

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr br img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset(
    "script style template noscript head title textarea select button svg iframe object canvas math audio video".split()
)
FURNITURE_TAGS = frozenset("nav footer aside form dialog menu".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer form header login menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related search share sharing sidebar social sponsor sponsored subscribe widget"
    " complementary contentinfo".split()
)
# Before or after these, a word tells about the layout or topic of an element.
LAYOUT_WORDS = frozenset("has with without no category tag type format layout page".split())
# Their own names tell about the text, not about the page.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre dd dt td th".split())
IMPLIED_ENDS = frozenset("p li dt dd tr td th option".split())
_WORD = re.compile(r"[a-z]+")


class Named:
    """An open element whose class, id or role has a furniture word: the words
    in it, those of them in an article, and whether it wraps an article."""

    def __init__(self, layout: bool) -> None:
        self.layout, self.words, self.article_words, self.wraps = layout, 0, 0, False


class PageBlocks(HTMLParser):
    """Collects ``blocks``: text, words, words in links, whether the block is
    in an article, whether in page furniture, and the named elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool, tuple[Named, ...]]] = []
        self.open: list[tuple[str, str]] = []  # tag and what it marks
        self.named: list[Named] = []
        self.depth: dict[str, int] = {}
        self.text: list[str] = []
        self.linked: list[str] = []

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in UNREAD:
            return "unread"
        if tag in FURNITURE_TAGS or (tag == "header" and not self.depth.get("article", 0)):
            return "furniture"
        if tag in ("article", "main"):
            for element in self.named:
                element.wraps = True
            return "article"
        if tag not in ("html", "body"):
            named = {k: (v or "").lower() for k, v in attrs}
            if "hidden" in named:
                return "furniture"
            names = [_WORD.findall(n) for k in ("class", "id", "role") for n in named.get(k, "").split()]
            # "comment-on-law" is a topic; "reader-comments" has comments for half its words.
            names = [n for n in names if 2 * sum(w in FURNITURE_WORDS for w in n) >= max(1, len(n))]
            if names and tag not in TEXT_TAGS:
                self.named.append(Named(all(LAYOUT_WORDS.intersection(n) for n in names)))
                return "named link" if tag == "a" else "named"
        return "link" if tag == "a" else ""

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and all that is open inside it."""
        while self.open:
            name, mark = self.open.pop()
            self.depth[name + "/"] -= 1
            for part in mark.split():
                self.depth[part] -= 1
                if part == "named":
                    self.named.pop()
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.text.append(" " if tag == "br" else "")
        else:
            self.flush()
            if self.depth.get("p/", 0):
                self._close("p")
            if tag in IMPLIED_ENDS and self.open and self.open[-1][0] == tag:
                self._close(tag)
            if tag == "body" and self.depth.get("head/", 0):
                self._close("head")
        if tag not in VOID:
            mark = self._mark(tag, attrs)
            self.open.append((tag, mark))
            for name in (tag + "/", *mark.split()):
                self.depth[name] = self.depth.get(name, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """``<svg/>`` and ``<math/>`` hold nothing; in other tags the slash means nothing."""
        if tag not in ("svg", "math"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if self.depth.get(tag + "/", 0):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.depth.get("unread", 0):
            self.text.append(data)
            if self.depth.get("link", 0):
                self.linked.append(data)

    def flush(self) -> None:
        words = "".join(self.text).split()
        if words:
            for element in self.named:
                element.words += len(words)
                element.article_words += len(words) * (self.depth.get("article", 0) > 0)
            self.blocks.append((
                " ".join(words), len(words), len(" ".join(self.linked).split()),
                self.depth.get("article", 0) > 0, self.depth.get("furniture", 0) > 0,
                tuple(self.named),
            ))
        self.text, self.linked = [], []


def _named(blocks: list) -> list[float]:
    """How far the names around each block make it furniture: 1 for a plain
    name; for elements that wrap an article or are named after their layout,
    the share of the article's or page's words that lie outside them."""
    page = sum(b[1] for b in blocks if not b[4])
    article = sum(b[1] for b in blocks if b[3])

    def degree(element: Named) -> float:
        if element.wraps:
            return 1 - element.article_words / max(article, 1)
        return max(0.0, 1 - element.words / max(page, 1)) if element.layout else 1.0

    return [max(map(degree, b[5]), default=0.0) for b in blocks]


def block_features(blocks: list[tuple[str, int, int, bool, bool, tuple[Named, ...]]]) -> np.ndarray:
    """A row of FEATURES for each block of a page."""
    words, linked = (np.array([0, *(b[i] for b in blocks), 0], float) for i in (1, 2))
    links = np.minimum(linked / np.maximum(words, 1), 1)
    marked = any(b[3] for b in blocks)
    place = [
        FURNITURE if b[4] else ARTICLE if b[3] else OUTSIDE if marked else UNMARKED for b in blocks
    ]
    return np.column_stack(
        [place, words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:], _named(blocks)]
    )


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: a share of ones at a leaf, else
    (feature, threshold, tree up to it, tree above it)."""
    if depth == 0 or labels.min() == labels.max():
        return float(labels.mean())
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(s.size * s.mean() * (1 - s.mean()) for s in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, threshold, low)
    if best is None:
        return float(labels.mean())
    _, feature, threshold, low = best
    return (
        feature, float(threshold),
        grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1),
    )


def is_main(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(rows), tree >= 0.5)
    feature, threshold, low, high = tree
    return np.where(rows[:, feature] <= threshold, is_main(low, rows), is_main(high, rows))


def labelled_tree(table: str = LABELLED):
    """The tree for a table like LABELLED."""
    rows = np.array([line.split() for line in table.split("\n") if line.strip()], float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def page_text(html: str | None, tree) -> str:
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    if not parser.blocks:
        return ""
    main = is_main(tree, block_features(parser.blocks))
    return "\n".join(b[0] for b, kept in zip(parser.blocks, main, strict=True) if kept)


def extract_main_text(pages: DataFrame, html: str = "html", table: str = LABELLED) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text`` and its length in
    ``n_chars`` (replaced where they exist).

    Character references are decoded, white space inside a block is one
    space, and blocks are joined by a line break. Null and empty pages, and
    pages without main text, give an empty text.
    """
    tree = labelled_tree(table)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in row_blocks(batch):
                yield pa.array([page_text(page, tree) for page in block.to_pylist()], pa.string())

    return pages.withColumn("text", extract(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
