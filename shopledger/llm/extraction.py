"""The main text of web pages by the density of text among tags.

A streaming parser turns a page into lines, one per block element, and counts
the tags of each. The ratio of text to tags, smoothed over neighbouring lines,
is high where people read and low in menus and lists of links. The lines above
the threshold show which part of the page holds its content. This part is
returned whole, short paragraphs included, except for what is marked as
something else.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.common import read_table

PARTS = frozenset("article aside body div footer form header html main nav section table td template".split())
BLOCKS = PARTS | frozenset("address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr li ol p pre summary "
                           "th thead tbody tfoot title tr ul".split())
SKIPPED = frozenset("aside button dialog footer form head header iframe nav noscript object script select style svg template textarea".split())
#: Never text to read, whatever they hold.
UNSEEN = frozenset("button head iframe noscript object script select style svg template textarea".split())
CONTENT = frozenset(("article", "main"))
#: Words in an element's class, id or role that mark it as no part of the article; "has-sidebar" describes a page.
OTHER = re.compile(r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|menu|modal|"
                   r"nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPEN_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*$")

#: Elements that a start tag ends if they are open, and the elements around which it does not look.
CELLS, ROWS = frozenset(("td", "th")), frozenset("caption colgroup td th tr".split())
SCOPE = frozenset("caption table td template th".split())
ENDS = {tag: (frozenset("p"), SCOPE | {"button"}) for tag in
        "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
        "section table ul".split()}
ENDS |= {"li": (frozenset(("li", "p")), SCOPE | {"ul", "ol", "menu"})} | dict.fromkeys(("dd", "dt"), (frozenset(("dd", "dt", "p")), SCOPE | {"dl"}))
ENDS |= dict.fromkeys(CELLS, (CELLS, frozenset(("table", "template")))) | {"tr": (ROWS, frozenset(("table", "template")))}
ENDS |= dict.fromkeys(("tbody", "tfoot", "thead"), (ROWS | {"tbody", "tfoot", "thead"}, frozenset(("table", "template"))))
IN_HEAD = frozenset("base head link meta noscript script style template title".split())

#: Weights of a line and its neighbours, a Gaussian with deviation 1.
SMOOTH = np.exp(-np.arange(-2, 3) ** 2 / 2)
#: Characters per tag from which a line is text to read anywhere, and from which it is beside dense text.
PROSE, BESIDE = 60, 15
TAG, BREAK = 0, 1


class Page(HTMLParser):
    """Collects the elements of a page and its text, tags and line breaks, each with the element it is in.

    Elements that HTML lets end without an end tag end where a browser ends them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.names, self.parents, self.marked = [""], [0], [False]
        self.events: list[tuple[int, str | int]] = []
        self.open = [0]
        self.count: Counter[str] = Counter()

    def end(self, tags: frozenset[str], around: frozenset[str], nearest: bool = False) -> None:
        """End the open elements ``tags``, or only the ``nearest``, and all within them, as far as an element of ``around``."""
        if not any(self.count[t] for t in tags):
            return
        last = len(self.open)
        for i in range(len(self.open) - 1, 0, -1):
            name = self.names[self.open[i]]
            if name in tags:
                last = i
                if nearest:
                    break
            elif name in around:
                break
        self.count.subtract(self.names[x] for x in self.open[last:])
        del self.open[last:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.count["head"] and tag not in IN_HEAD:
            self.end(frozenset(("head",)), frozenset())
        if tag in ENDS:
            self.end(*ENDS[tag])
        at = self.open[-1]
        self.events.append((at, TAG))
        if tag in BLOCKS:
            self.events.append((at, BREAK))
        elif tag == "br":
            self.events.append((at, " "))
        if tag in VOID:
            return
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        marked = tag not in ("html", "body", "article", "main") and (tag in SKIPPED or bool(marks and OTHER.search(marks)))
        if marked or tag in BLOCKS or self.count[tag]:
            self.open.append(len(self.names))
            self.names.append(tag)
            self.parents.append(at)
            self.marked.append(marked)
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.events.append((self.open[-1], TAG))
        if tag in BLOCKS:
            self.events.append((self.open[-1], BREAK))
        if tag not in ("html", "body"):
            within_table = tag in ROWS or tag in ("table", "tbody", "tfoot", "thead")
            around = frozenset(("table", "template")) if within_table else SCOPE if tag in BLOCKS or tag in SKIPPED else BLOCKS
            self.end(frozenset((tag,)), around, nearest=True)

    def handle_data(self, data: str) -> None:
        self.events.append((self.open[-1], data))

    def left_out(self) -> list[bool]:
        """Whether each element is marked as no part of the article, or within one that is.

        What holds the article, the longest one if there are several, is never left out.
        """
        unseen, size = [False] * len(self.names), [0] * len(self.names)
        for x in range(1, len(self.names)):
            unseen[x] = unseen[self.parents[x]] or self.names[x] in UNSEEN
        for x, data in self.events:
            if isinstance(data, str) and not unseen[x]:
                size[x] += len(data)
        for x in range(len(self.names) - 1, 0, -1):
            size[self.parents[x]] += size[x]
        x = max((x for x, name in enumerate(self.names) if name in CONTENT and size[x]), key=size.__getitem__, default=0)
        marked = self.marked.copy()
        while x:
            marked[x], x = False, self.parents[x]
        for x in range(1, len(marked)):
            marked[x] |= marked[self.parents[x]]
        return marked

    def lines(self) -> list[tuple[str, int, int]]:
        """(text, tags, element) of each line that is not left out."""
        out, found, text, tags, first = self.left_out(), [], [], 0, 0
        for x, data in [*self.events, (0, BREAK)]:
            if out[x]:
                continue
            if data == TAG:
                tags += 1
            elif data != BREAK:
                first = first if text else x
                text.append(data)
            else:
                if line := " ".join("".join(text).split()):
                    found.append((line, tags, first))
                    tags = 0
                text = []
        return found


def main_text(html: str) -> str:
    """The page's content, one line per block.

    This is what the article and main elements hold if most of the text to read is there,
    else what the smallest part of the page holds that has all text to read.
    """
    page = Page()
    page.feed(OPEN_TAG.sub("", html[-4096:]) if len(html) <= 4096 else html[:-4096] + OPEN_TAG.sub("", html[-4096:]))
    page.close()
    lines = page.lines()
    if not lines:
        return ""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    smooth = np.convolve(np.pad(ratio, 2), SMOOTH, "valid") / np.convolve(np.pad(np.ones(len(ratio)), 2), SMOOTH, "valid")
    dense = (ratio >= PROSE) | (ratio >= BESIDE) & (smooth >= min(smooth.mean(), smooth.max()))
    if not dense.any():
        dense[:] = True
    weight = np.zeros(len(page.names), np.int64)
    for (text, _, x), counts in zip(lines, dense, strict=True):
        weight[x] += counts * len(text)
    inside = [name in CONTENT for name in page.names]
    for x in range(1, len(inside)):
        inside[x] |= inside[page.parents[x]]
    if 2 * weight[inside].sum() < weight.sum():
        for x in range(len(weight) - 1, 0, -1):
            weight[page.parents[x]] += weight[x]
        whole = max(x for x, name in enumerate(page.names) if weight[x] == weight[0] and (name in PARTS or not x))
        inside = [x == whole for x in range(len(weight))]
        for x in range(1, len(inside)):
            inside[x] |= inside[page.parents[x]]
    return "\n".join(text for text, _, x in lines if inside[x])


def extract(html: str) -> Column:
    """A string column with the main text of the pages in column ``html``; empty for null."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(x.as_py() or "") for x in pages), pa.string())

    return texts(F.col(html))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page. Pages without one, null and empty ones included, give an empty text."""
    return read_table(spark, sf_dir, "pages").select("page_id", "url", extract("html").alias("text")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
