"""Main text of raw web pages.

The standard library's HTML parser streams events; they are folded into blocks (the lines of text that
a reader would see), each with its characters, its tags and the container it stands in.  Blocks in menus, headers,
footers, sidebars, notices, adverts, forms, comments, scripts and styles are never part of the article.
Of the others, the text-to-tag ratio per block is smoothed with a Gaussian, and the blocks above a
threshold (the mean ratio less one deviation) cluster into content regions.  The
region with the most text selects the container: the article is all blocks of that container in
page order, so short paragraphs between long ones stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.words import chunks

#: Elements whose text is never shown or never part of an article.
SKIPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button",
           "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
#: Elements without an end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand on lines of their own.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
          "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
#: Elements that hold regions of a page.
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
#: A paragraph or item ends where the next one begins, as browsers read it.
CLOSED_BY = {"p": BLOCKS - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Words in class, id or role that mark parts around the article.  After "has", "with" or "no" they describe a layout.
AROUND = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|"
    r"sponsor(?:ed)?|subscribe|widget|complementary|contentinfo|search|alert)(?:$|[\s_-])", re.I)
#: Words that mark what readers wrote.
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that are the article, or hold it.
NAMED = {"article", "main"}


@dataclass
class Block:
    """One line of page text, and the innermost container around it."""

    text: str
    tags: int
    holder: int


class PageReader(HTMLParser):
    """Folds parser events into blocks.

    Scripts, menus, footers and readers' comments stay hidden whatever they contain.  Forms and parts marked by their class,
    id or role are veiled: an article or main element inside them is shown, as some pages wrap everything in one.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []
        self.names: Counter[str] = Counter()
        self.hidden = self.veiled = 0
        self.holder = 0
        self.parents, self.kinds = [0], ["page"]
        self.text: list[str] = []
        self.tags = 0
        self.blocks: list[Block] = []

    def flush(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.blocks.append(Block(line, self.tags, self.holder))
        self.text, self.tags = [], 0

    def _leave(self) -> None:
        name, hides, veils = self.open.pop()
        self.names[name] -= 1
        if name in BLOCKS:
            self.flush()
        self.hidden -= hides
        self.veiled -= veils
        if name in CONTAINERS:
            self.holder = self.parents[self.holder]

    def _cover(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, int]:
        """Whether an element hides what it contains, and by how much it changes the veil."""
        marks = {name: value or "" for name, value in attrs if name in ("class", "id", "role")}
        gone = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        if tag in NAMED:
            return int(gone), -self.veiled
        if tag in ("html", "body", *HEADINGS):
            return int(gone), 0
        hides = gone or tag in SKIPPED and tag != "form" or REPLIES.search(" ".join(marks.values())) is not None
        if tag == "section" and self.names["article"]:
            marks.pop("id", None)  # names a chapter
        veils = (tag == "form" or tag == "header" and not self.names["article"]
                 or AROUND.search(" ".join(marks.values())) is not None)
        return int(hides), int(veils)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if tag in CLOSED_BY.get(name, ()):
                while len(self.open) > depth:
                    self._leave()
                break
            if name in BLOCKS:
                break
        self.tags += 1
        if tag in EMPTY:
            if tag == "br":
                self.text.append(" ")
            elif tag == "hr":
                self.flush()
            return
        if tag in BLOCKS:
            self.flush()
        hides, veils = self._cover(tag, attrs)
        self.open.append((tag, hides, veils))
        self.names[tag] += 1
        self.hidden += hides
        self.veiled += veils
        if tag in CONTAINERS:
            self.parents.append(self.holder)
            self.holder = len(self.kinds)
            self.kinds.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.names[tag]:
            while self.open[-1][0] != tag:
                self._leave()
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self.hidden and not self.veiled:
            self.text.append(data)


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian mean of each value and its neighbours; at the ends over those that exist."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    spread = np.convolve(np.pad(values, reach), kernel, "valid")
    return spread / np.convolve(np.pad(np.ones(len(values)), reach), kernel, "valid")


def select_blocks(blocks: list[Block], kinds: list[str], parents: list[int]) -> list[Block]:
    """The blocks of the container that the heaviest content region points to."""
    if not blocks:
        return []
    sizes = np.array([len(b.text) for b in blocks], float)
    ratio = smooth(sizes / np.array([max(1, b.tags) for b in blocks]))
    dense = ratio >= ratio.mean() - ratio.std()
    starts = np.flatnonzero(dense & ~np.append(False, dense[:-1]))
    stops = np.flatnonzero(dense & ~np.append(dense[1:], False)) + 1
    low, high = max(zip(starts, stops, strict=True), key=lambda run: sizes[run[0]:run[1]].sum())
    # An article or main element around most of the region is the container; else the smallest around all of it.
    weight = np.zeros(len(kinds))
    for i in range(low, high):
        weight[blocks[i].holder] += sizes[i]
    for holder in range(len(kinds) - 1, 0, -1):  # inner ones come later
        weight[parents[holder]] += weight[holder]
    named = [h for h, kind in enumerate(kinds) if kind in NAMED and 2 * weight[h] > weight[0]]
    chosen = max(named) if named else int(np.flatnonzero(weight == weight[0])[-1])
    inside = [chosen == 0] * len(kinds)
    for holder in range(1, len(kinds)):
        inside[holder] = holder == chosen or inside[parents[holder]]
    return [b for b in blocks if inside[b.holder]]


def main_text(html: str | None) -> str:
    """Article text of a page, one block per line; empty if there is none."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return "\n".join(b.text for b in select_blocks(reader.blocks, reader.kinds, reader.parents))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "html"):
        texts = [main_text(html) for html in part.column("html").to_pylist()]
        yield pa.record_batch([part.column("id"), part.column("url"), pa.array(texts, pa.string()),
                               pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """The id, url, main ``text`` and its ``n_chars`` (code points) of every page.

    Null, empty and wordless pages have an empty text.  Rows may repeat or lack an id.  Other columns
    are not read.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    return rows.mapInArrow(_extract, T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("url", rows.schema["url"].dataType),
        T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    ).withColumnsRenamed({"id": id_column, "url": url_column})
