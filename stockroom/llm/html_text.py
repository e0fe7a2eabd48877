"""Main text of web pages by text-to-tag ratio.

The standard library's streaming parser turns a page into lines, one for each
block element, and counts the characters and tags of each.  The ratio of text
to tags, smoothed with a Gaussian over neighbouring lines, is high in an
article and low in menus and lists of links.  Lines are divided into two
clusters at the threshold that separates the smoothed ratios best.  The content
region is the article or main element with most of the high cluster's text, or
else the innermost element with nearly all of it: all its lines are kept, short
ones too.  If only the page as a whole holds that much, parts before the first
and after the last one with dense text are dropped, except for the title.

Parts that are never content, whatever their ratio, are left out while
parsing: head, scripts, styles, navigation, headers, footers, sidebars, forms.
Elements whose class or id calls them adverts, notices, menus or comments are
left out after the ratios are known, unless they are wrappers: around an
article, or around most of the dense text.  One that has no other name, such as
a long list of comments, is left out all the same if dense text is around it or
an article beside it, unless it encloses an article itself.

Inside an article a single word proves little: sections are often named after
their heading ("related-work", "search-algorithm").  There, headings stay, every
word of the name must speak of boilerplate or layout, and an element that only
its id calls so is left out only if it has no dense text or holds comments.

Malformed marks never end the job; what a browser would skip is skipped.

Null and empty pages, and pages without text, give an empty text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import load, text_or_empty
from stockroom.session import ship_by_value

ship_by_value(__name__)

#: Elements whose content is not part of an article.
LEFT_OUT = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe svg canvas object menu dialog".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start a new line of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html"
    " li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can be a content region.
REGIONS = frozenset("article main section div td body html".split())
#: Words in a class or id that mark boilerplate.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent notice notices"
    " gdpr popup modal newsletter subscribe signup login search nav navbar navigation menu breadcrumb breadcrumbs pagination"
    " sidebar side widget related recommended share sharing social comment comments reply replies disqus footer header masthead".split()
)
#: Words that say nothing about the content of an element beside one of the above.
LAYOUT = frozenset(
    "area articles bar block body bottom box button buttons col column container content first form global group image img inline inner item"
    " items js last left links list main outer page post posts reader readers right row section site slot small stories text thread title top"
    " unit user users widget widgets wrap wrapper".split()
)
COMMENTS = frozenset("comment comments reply replies disqus".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Share of the dense text from which an element holds the whole content.
NEARLY_ALL = 0.9
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CLOSED_BY_BLOCK = BLOCKS - {"li", "dd", "dt", "td", "th", "tr"}


@dataclass
class Named:
    """An element whose class, id or role has a boilerplate word."""

    parent: int
    wholly: bool  # it has no other name
    inside: bool = False  # an article is around it
    article: bool = False  # it is around an article
    unsure: bool = False  # it may be named after its heading


class Lines(HTMLParser):
    """Collects the lines of a page, and the elements whose name calls them boilerplate."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.raw: list[tuple[list[list], int]] = []  # parts (named element, pieces of text, tags) and region of each line
        self.parts: list[list] = []
        self.titles: set[int] = set()  # numbers of the lines that end with a first-level heading
        self.open: list[tuple[str, int, bool, int]] = []  # element, its region, whether it is left out, innermost named element
        self.named = [Named(0, False)]  # elements that are called boilerplate; 0 stands for none
        self.parents = [-1]
        self.kinds = ["page"]

    def now(self) -> tuple[int, bool, int]:
        return self.open[-1][1:] if self.open else (0, False, 0)

    def part(self, name: int) -> list:
        """The line's last part, which is for what a named element holds."""
        if not self.parts or self.parts[-1][0] != name:
            self.parts.append([name, [], 0])
        return self.parts[-1]

    def end_line(self) -> None:
        if self.parts:
            self.raw.append((self.parts, self.now()[0]))
            self.parts = []

    def lines(self, without: set[int] = frozenset()) -> list[tuple[str, int, int, int]]:
        """(text, tags, region, number) of each line with text, without some named elements."""
        out, tags = [], 0
        for number, (parts, region) in enumerate(self.raw):
            kept = [p for p in parts if p[0] not in without]
            tags += sum(n for *_, n in kept)
            if text := " ".join("".join(piece for _, pieces, _ in kept for piece in pieces).split()):
                out.append((text, tags, region, number))
                tags = 0
        return out

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        region, out, name = self.now()
        if not out:
            self.part(name)[2] += 1
        if tag in BLOCKS and not out:
            self.end_line()
        if tag == "br" and not out:
            self.part(name)[1].append(" ")
        if tag in VOID:
            return
        if tag in CLOSED_BY_BLOCK and any(name == "p" for name, *_ in self.open[-8:]):
            self.handle_endtag("p")
            region, out, name = self.now()
        if not out:
            out = tag in LEFT_OUT or tag == "header" and not self.inside("article")
            if tag in ("article", "main"):
                self.mark_article(name)
            elif not out and tag not in ("html", "body"):
                inside = self.inside("article") or self.inside("main")
                called = "" if inside and tag in HEADINGS else boilerplate(attrs, inside)
                if called:
                    self.named.append(Named(name, called == "wholly", inside, unsure=inside and by_id_alone(attrs)))
                    name = len(self.named) - 1
            if tag in REGIONS and not out:
                self.parents.append(region)
                self.kinds.append(tag)
                region = len(self.parents) - 1
        self.open.append((tag, region, out, name))

    def mark_article(self, name: int) -> None:
        while name and not self.named[name].article:
            self.named[name].article = True
            name = self.named[name].parent

    def inside(self, tag: str) -> bool:
        return any(name == tag for name, *_ in self.open)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), -1)
        if at < 0 or tag == "p" and any(name in REGIONS for name, *_ in self.open[at:]):
            return
        if not self.open[at][2] or not (self.open[at - 1][2] if at else False):
            self.end_line() if tag in BLOCKS or any(name in BLOCKS for name, *_ in self.open[at:]) else None
            if tag == "h1":
                self.titles.add(len(self.raw) - 1)
        del self.open[at:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a mark such as <![if IE]>, whatever it says, up to its end."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data: str) -> None:
        _, out, name = self.now()
        if not out:
            self.part(name)[1].append(data)


def boilerplate(attrs: list[tuple[str, str | None]], strictly: bool = False) -> str:
    """Whether class, id and role call the element something other than content: "wholly", "partly" (among other names) or not ("").

    ``strictly``: a name with any other word than those of layout doesn't count.
    """
    names = [[w.lower() for w in NAME_WORDS.findall(n)] for k, v in attrs if v and k in ("class", "id", "role") for n in v.split()]
    called = [any(w in BOILERPLATE for w in n) and (not strictly or all(w in BOILERPLATE or w in LAYOUT for w in n)) for n in names]
    return "wholly" if called and all(called) else "partly" if any(called) else ""


def by_id_alone(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether only the id calls the element boilerplate, and not because of comments."""
    ids = {w.lower() for k, v in attrs if v and k == "id" for w in NAME_WORDS.findall(v)}
    return not ids & COMMENTS and not boilerplate([(k, v) for k, v in attrs if k != "id"], True)


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian-weighted mean over the neighbouring lines."""
    reach = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    if len(ratios) == 1:
        return ratios
    mass = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    return np.convolve(ratios, kernel)[reach:-reach] / mass


def threshold(values: np.ndarray) -> float:
    """The value that splits the rest into two clusters with the least spread within them."""
    v = np.sort(values)
    if v[0] == v[-1]:
        return v[0]
    n, total = np.arange(1, len(v)), np.cumsum(v)
    low, high = total[:-1] / n, (total[-1] - total[:-1]) / n[::-1]
    return v[1:][np.argmax(n * n[::-1] * (high - low) ** 2)]


def dense(lines: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Whether each line is in the cluster of high smoothed ratios."""
    density = smoothed(np.array([len(text) / max(1, tags) for text, tags, *_ in lines]))
    return density >= threshold(density)


def left_out(page: Lines, lines: list[tuple[str, int, int, int]]) -> set[int]:
    """The named elements that are boilerplate, judged by their share of the dense text."""
    own = [0] * len(page.named)
    for (*_, number), core in zip(lines, dense(lines)):
        for name, pieces, _ in page.raw[number][0] if core else ():
            own[name] += len(" ".join("".join(pieces).split()))
    held = own.copy()
    for name in range(len(held) - 1, 0, -1):
        held[page.named[name].parent] += held[name]
    out: set[int] = set()
    around = own[:1]  # for each element, the text around it that is in no other named element
    for name, element in enumerate(page.named[1:], 1):
        others = around[element.parent]
        around.append(others + own[name])
        most = held[name] > 0.5 * held[0]
        if element.wholly:
            beside = not element.inside and ("article" in page.kinds or "main" in page.kinds)
            keep = most and (element.article or not beside and others <= (1 - NEARLY_ALL) * held[0])
        else:
            keep = most or element.article
        keep = keep or element.unsure and held[name] > 0
        if element.parent in out or not keep:
            out.add(name)
    return out


def main_text(html: str) -> str:
    """The article's blocks, white space normalised, one on each line."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.lines()
    if lines and len(page.named) > 1:
        lines = page.lines(left_out(page, lines))
    if not lines:
        return ""
    core = dense(lines)
    weight = np.zeros(len(page.parents))
    np.add.at(weight, [region for _, _, region, _ in lines], np.array([len(text) for text, *_ in lines]) * core)
    for r in range(len(weight) - 1, 0, -1):
        weight[page.parents[r]] += weight[r]
    # An article with most of the dense text, or else the innermost region with nearly all of it.
    articles = [r for r, kind in enumerate(page.kinds) if kind in ("article", "main") and weight[r] > 0.5 * weight[0]]
    best = articles[0] if articles else int(np.flatnonzero(weight > NEARLY_ALL * weight[0])[-1])
    # The part of the region that each line is in: itself for lines of its own, -1 outside.
    part = [-1] * len(weight)
    part[best] = best
    for r in range(best + 1, len(weight)):
        up = page.parents[r]
        part[r] = r if up == best else part[up]
    within = [i for i, (_, _, region, _) in enumerate(lines) if part[region] >= 0]
    if page.kinds[best] in ("page", "html", "body"):
        # The whole page: menus before the first part with dense text and notes after the last one are no content.
        full = {part[lines[i][2]] for i in within if core[i]}
        ends = [i for i in within if part[lines[i][2]] in full]
        titles = [i for i in within if i < ends[0] and lines[i][3] in page.titles]
        within = titles[-1:] + [i for i in within if ends[0] <= i <= ends[-1]]
    return "\n".join(lines[i][0] for i in within)


def extract(html: str = "html") -> Column:
    """Main text of a page as a column expression."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) if p else "" for p in pages], dtype=object)

    return run(text_or_empty(html))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    pages = load(spark, root, "pages").select("page_id", "url", extract().alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
