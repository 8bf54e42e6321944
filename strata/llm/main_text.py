"""The main text of web pages, found by how much text stands between tags.

Parser events are turned into lines, one per block of text.  Each line has a
ratio of characters to tags; articles are runs of lines with high ratios.  The
ratios are smoothed with a Gaussian, so a short line inside an article keeps its
neighbours' standing, and lines above a threshold mark the content.  The smallest
element that holds all marked text is the region whose text is returned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import whole_text

# Elements without end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr img br".split()
)
# Elements whose content is no readable text of the page.
NEVER = frozenset(
    "applet audio button canvas datalist embed iframe input map math noscript object option script select style svg template textarea title video".split()
)
# Elements that hold page furniture, unless the page puts its article into them.
ASIDE = frozenset("aside dialog footer form header menu nav search".split())
# Elements that can hold a page's content.
REGIONS = frozenset("article body center div html main section table tbody td tr".split())
# Words at the start or end of a class, id or role that name page furniture.
FURNITURE = frozenset(
    """ad ads advert advertisement adverts advertising alert alertdialog banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies dialog footer form gdpr header login masthead menu
    modal nav navbar navigation newsletter notice notices notification overlay pagination popup promo promotion
    search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split()
)
# Those that name what readers wrote and other articles: such text is never the page's own, however long.
OTHERS = frozenset("comment comments discussion disqus related replies respond".split())
# Parts of names that describe the page's own text, such as the header of an article, or a state of the page.
OWN = frozenset("article content entry post story".split())
STATES = frozenset("closed disabled enabled free has no off on open with without".split())
# Elements that end when one of the named elements starts, searched for up to the last elements.
ENDS = {
    **dict.fromkeys(
        """address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3
        h4 h5 h6 header hr main menu nav ol p pre search section table ul""".split(),
        (("p",), ("table", "td", "th")),
    ),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
}
# Characters from which a line reads as prose, not as a label or link.
PROSE = 80


def names_any(name: str, words: frozenset[str]) -> bool:
    """Whether a class, id or role starts or ends with one of the words and names no state or text of the page."""
    parts = re.split(r"[-_]+", name)
    ends = {parts[0], parts[-1]} & words
    return bool(ends) and STATES.isdisjoint(parts) and not (ends == {"header"} and not OWN.isdisjoint(parts))


class PageLines(HTMLParser):
    """Collects lines as (text, tags, path of open regions and possible furniture) from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int | None]] = []  # element, and its number if lines are to name it
        self.count = 0
        self.regions: set[int] = set()
        self.furniture: dict[int, str] = {}  # possible furniture, and why
        self.articles: dict[int, tuple[int, ...]] = {}  # article and main elements, and the path to each
        self.dropped = 0  # length of ``open`` at which the outermost dropped element stands
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.parts: list[str] = []
        self.tags = 0

    def path(self) -> tuple[int, ...]:
        return tuple(n for _, n in self.open if n is not None)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.path()))
            self.tags = 0
        self.parts.clear()

    def furniture_kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
        """``others`` for comments and other articles, ``tag`` or ``name`` for other furniture, else None."""
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split() if attrs else []
        if tag not in ("html", "body", "main") and any(names_any(n, OTHERS) for n in names):
            return "others"
        if tag in ASIDE and not (tag == "header" and any(name in ("article", "main") for name, _ in self.open)):
            return "name" if tag == "form" else "tag"
        if tag not in ("html", "body", "main", "article") and any(names_any(n, FURNITURE) for n in names):
            return "name"
        return None

    def close_to(self, i: int) -> None:
        del self.open[i:]
        if len(self.open) < self.dropped:
            self.dropped = 0

    def end_open(self, tag: str) -> None:
        """Close an element whose end tag was left out, as ``tag`` starts."""
        ended, last = ENDS.get(tag, ((), ()))
        for i in range(len(self.open) - 1, self.dropped - 1, -1) if ended else ():
            if self.open[i][0] in ended:
                self.close_to(i)
                return
            if self.open[i][0] in last:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.dropped:
            if tag not in VOID:
                self.open.append((tag, None))
            return
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
            self.end_open(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        kind = self.furniture_kind(tag, attrs)
        number = None
        if kind or tag in REGIONS:
            number = self.count = self.count + 1
        if tag in REGIONS:
            self.regions.add(number)
        if kind:
            self.furniture[number] = kind
        elif tag in ("article", "main"):
            self.articles[number] = self.path()
        self.open.append((tag, number))
        if tag in NEVER:
            self.dropped = len(self.open)

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.dropped
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE and not self.dropped:
                    self.end_line()
                self.close_to(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return  # It belongs to an element that a block has ended.

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.parts.append(data)

    def own_lines(self) -> list[tuple[str, int, tuple[int, ...]]]:
        """The lines outside furniture.

        An element that looks like furniture is none if it holds the page's longest
        article, or more than half of the text with at least two lines of prose.
        """
        if not self.furniture:
            return self.lines
        others = {n for n, kind in self.furniture.items() if kind == "others"}
        lines = [line for line in self.lines if others.isdisjoint(line[2])]
        size, prose, total, free = Counter(), Counter(), 0, 0
        for text, _, path in lines:
            total += len(text)
            free += len(text) * self.furniture.keys().isdisjoint(path)
            for n in path:
                size[n] += len(text)
                prose[n] += len(text) >= PROSE
        longest = max(self.articles, key=lambda n: size[n], default=None)
        around = self.articles[longest] if longest is not None and 0 < size[longest] >= free / 2 else ()
        dropped = {
            n
            for n, kind in self.furniture.items()
            if n not in around and not (kind == "name" and 2 * size[n] > total and prose[n] >= 2)
        }
        return [line for line in lines if dropped.isdisjoint(line[2])]


def smooth(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    """Average each ratio with its neighbours, weighted by a Gaussian."""
    weights = np.exp(-0.5 * np.square(np.arange(-radius, radius + 1) / max(1, radius / 2)))
    inside = np.convolve(np.ones(len(ratios)), weights)[radius:-radius]
    return np.convolve(ratios, weights)[radius:-radius] / inside


def extract(html: str) -> str:
    """The main text of one page: its blocks in page order, joined by spaces."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.own_lines()
    if not lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in lines], float)
    scores = smooth(sizes / np.array([max(1, tags) for _, tags, _ in lines]))
    marked = scores >= min(scores.std(), scores.max())
    held: dict[int, float] = {}
    for size, (_, _, path) in zip((sizes * marked).tolist(), lines, strict=True):
        for region in page.regions.intersection(path):
            held[region] = held.get(region, 0) + size
    total = float((sizes * marked).sum())
    # Regions are numbered from the outside in, so the last that holds all is the innermost.
    region = max((r for r, size in held.items() if size == total), default=None)
    return " ".join(text for text, _, path in lines if region is None or region in path)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, without menus, adverts, forms and other furniture.

    Returns ``page_id, url, text, n_chars``, one row per input row.  Null and
    empty pages and pages without content have an empty text.  Ids and urls may
    be null or repeated; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), whole_text(html_col).alias("html"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
