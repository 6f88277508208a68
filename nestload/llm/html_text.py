"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser streams a page's events into lines: the text between
two block tags.  Each line has a ratio of its characters to its tags, counting
link text as tags.  Ratios are smoothed with a Gaussian over neighbouring lines, and
a threshold splits them into content and the rest.  The content lines choose the
region of the page, an article or the smallest element around them, and the region
gives all its lines, so a short paragraph between long ones stays.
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

# Elements that hold no running text of the page.
SKIPPED = frozenset(
    "script style noscript template head nav footer aside form button select textarea iframe object svg canvas".split()
)
# Elements that may enclose a region of the page.
ENCLOSING = frozenset("html body main article section div header table td center".split())
# Elements that end a line of text; the rest are inline.
BLOCKS = ENCLOSING | SKIPPED | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption tr th thead tbody tfoot caption hr address"
    " details summary fieldset legend".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in a class, id or role that mark menus, adverts, notices, sidebars and reader comments.
MARKED = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs"
    " footer masthead cookie cookies consent notice popup modal newsletter subscribe signup share sharing social related"
    " recommended comment comments disqus replies widget toolbar pagination complementary contentinfo search".split()
)
# Those that may also name what a paragraph or heading of an article is about or made with.
AMBIGUOUS = frozenset("banner menu notice related search widget".split())
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# Elements that leave an open head open; all others start the body.
IN_HEAD = frozenset("base link meta title script style noscript template".split())
# Elements that end where the next one of their kind starts.
REPEATED = frozenset("li dt dd tr td th".split())
SMOOTHING = 1.0
# How firmly text is skipped: not at all, for the class or id of an element around it, or for its kind.
READ, NAMED, FIRM = 0, 1, 2


class _Lines(HTMLParser):
    """Collects lines as (text, tags, link characters, number of the element around it).

    Elements are numbered from 1 as they open, and ``parents`` holds the number of
    the one around each.

    With ``by_name``, elements whose class or id marks them as no running text are
    skipped.  Such a word may also name a wrapper of the whole page, so a main element
    or an article inside is read all the same.
    """

    def __init__(self, by_name: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.lines: list[tuple[str, int, int, int]] = []
        # Open enclosing or skipped elements, with their number and how text before them was skipped.
        self.path: list[tuple[str, int, int]] = []
        self.kinds, self.parents, self.skipping, self.links = [""], [0], READ, 0
        self.open: Counter[str] = Counter()
        self.words: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.path[-1][1] if self.path else 0))
            self.tags = self.linked = 0
        self.words = []

    def close_from(self, at: int) -> None:
        self.skipping = self.path[at][2]
        self.open.subtract(x[0] for x in self.path[at:])
        del self.path[at:]

    def parse_html_declaration(self, i: int) -> int:
        """Marked sections have no meaning in HTML and count as comments."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def end_open(self, tag: str) -> None:
        """Close a paragraph, item, cell or head without an end tag where the next element starts."""
        last = self.path[-1][0] if self.path else ""
        if (last == "p" and tag in BLOCKS - SKIPPED) or (last == tag and tag in REPEATED):
            self.close_from(len(self.path) - 1)
        at = next((i for i, x in enumerate(self.path[:3]) if x[0] == "head"), None)
        if at is not None and (tag == "body" or (at == len(self.path) - 1 and tag not in IN_HEAD)):
            self.close_from(at)

    def skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """How firmly the text of an element that starts here is skipped."""
        inside = self.open["article"] > 0
        marked = MARKED - AMBIGUOUS if inside and tag in RUNNING else MARKED
        named = lambda names: any(k in names and marked & set(re.split(r"[^a-z]+", (v or "").lower())) for k, v in attrs)
        if tag in ("main", "article"):
            # Reader comments may be articles too, and so may the links to others within an article.
            comment = any(k in ("class", "id") and "comment" in re.split(r"[^a-z]+", (v or "").lower()) for k, v in attrs)
            return READ if self.skipping == NAMED and not inside and not comment else self.skipping
        if tag in SKIPPED or (tag == "header" and not inside):
            return FIRM
        if tag in ("html", "body"):
            return self.skipping
        hidden = any(k == "hidden" or (k == "style" and "display:none" in (v or "").replace(" ", "").lower()) for k, v in attrs)
        if hidden or named(("role",)):
            return FIRM
        return max(self.skipping, NAMED if self.by_name and named(("class", "id")) else READ)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.words.append(" ")
        self.tags += 1
        self.links += tag == "a"
        self.end_open(tag)
        if tag in VOID:
            return
        skipping = self.skipped(tag, attrs)
        if tag in ENCLOSING or skipping:
            self.parents.append(self.path[-1][1] if self.path else 0)
            self.path.append((tag, len(self.kinds), self.skipping))
            self.open[tag] += 1
            self.kinds.append(tag)
            self.skipping = skipping

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.links -= tag == "a" and self.links > 0
        if self.open[tag]:
            self.close_from(next(i for i in range(len(self.path) - 1, -1, -1) if self.path[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if self.skipping and data.strip():
            self.end_open("")
        if not self.skipping:
            self.words.append(data)
            self.linked += len(data) if self.links else 0


def content_lines(lines: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Which lines lie above the threshold of smoothed text-to-tag ratios."""
    ratio = np.array([max(len(text) - linked, 0) / max(tags, 1) for text, tags, linked, _ in lines])
    reach = np.arange(-3, 4)
    weight = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    padded = np.pad(ratio, 3, mode="edge")
    smooth = sum(w * padded[3 + i:3 + i + len(ratio)] for i, w in zip(reach, weight / weight.sum(), strict=True))
    return (smooth >= min(smooth.std(), smooth.max())) & (ratio > 0)


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty for a null or empty page and for one of links alone outside articles."""
    # Where names leave nothing to read, they marked a wrapper of the whole page.
    return _text_of(html or "", _Lines()) or _text_of(html or "", _Lines(by_name=False))


def _within(page: _Lines, chosen: set[int]) -> list[bool]:
    """For each element whether it is, or lies inside, a chosen one."""
    inside = [0 in chosen]
    for n in range(1, len(page.kinds)):
        inside.append(n in chosen or inside[page.parents[n]])
    return inside


def _content_held(page: _Lines, content: np.ndarray) -> list[int]:
    """For each element how many content lines it holds, at any depth."""
    held = [0] * len(page.kinds)
    for i in np.flatnonzero(content):
        held[page.lines[i][3]] += 1
    for n in range(len(held) - 1, 0, -1):
        held[page.parents[n]] += held[n]
    return held


def _text_of(html: str, page: _Lines) -> str:
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.lines
    content = content_lines(lines) if lines else np.zeros(0, dtype=bool)
    if not content.any():
        # An article may be linked as a whole.
        around = _within(page, {n for n, kind in enumerate(page.kinds) if kind == "article"})
        return "\n".join(x[0] for x in lines if around[x[3]])
    weight = np.array([len(x[0]) for x in lines]) * content
    holds = _content_held(page, content)
    articles = _within(page, {n for n, kind in enumerate(page.kinds) if holds[n] and kind in ("article", "main")})
    inside = np.array([articles[x[3]] for x in lines])
    if 2 * weight[inside].sum() >= weight.sum() and inside.any():
        return "\n".join(x[0] for x, kept in zip(lines, inside, strict=True) if kept)
    # The innermost element around all content; 0 stands for the whole page.
    region = _within(page, {max(n for n, held in enumerate(holds) if held == content.sum())})
    first, last = np.flatnonzero(content)[[0, -1]]
    kept = [i for i, x in enumerate(lines) if region[x[3]]]
    # Menus at the edges of the region go; all else belongs to the text, short lines too.
    own = [i for i in kept if first <= i <= last or 2 * lines[i][2] <= len(lines[i][0])]
    return "\n".join(lines[i][0] for i in kept if own[0] <= i <= own[-1])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page row; nulls in page_id and url are kept."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string"
    )
