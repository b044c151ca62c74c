"""The main text of web pages, located by how text is distributed over a page's lines."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import read

#: Lines whose text lengths are summed; a stretch of so many lines without own text ends a text region.
WINDOW_LINES = 3
#: Text in an element marked as the article counts this many times when the page's main region is chosen.
MARKED_WEIGHT = 10

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|math)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that begin and end a line of text.
LINE_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
SIDE_TAGS = frozenset("aside button dialog footer head menu nav select".split())
#: Words that name such elements in a class, id or role.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "recommended related search share sharing sidebar signup social sponsor sponsored subscribe teaser teasers "
    "toolbar widget widgets".split())
COMMENT_WORDS = frozenset("comment comments disqus respond".split())
#: Words that say where or what kind of box an element is. Any other word gives a name another sense, as in "has-sidebar".
PLAIN_WORDS = frozenset(
    "area bar block bottom box btn button buttons card container form global group inner item items left links list "
    "main page post posts primary right row secondary section site thread top wrap wrapper".split())
LABEL = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
MAIN_TAGS = frozenset(("article", "main"))
#: Elements whose id names a part of the page. That of a paragraph or heading repeats its topic.
BOX_TAGS = frozenset("article div ol section table ul".split())
CELL_TAGS = frozenset("td th tr tbody tfoot thead".split())
#: Elements whose end tag may be missing, and the tags that then begin after them.
IMPLIED_ENDS = {
    "p": LINE_TAGS - {"body", "caption", "html", "tr"}, "li": frozenset(("li",)),
    "dd": frozenset(("dd", "dt")), "dt": frozenset(("dd", "dt")),
    "td": CELL_TAGS, "th": CELL_TAGS, "tr": CELL_TAGS - {"td", "th"},
}
#: Open elements that the end tag of an element around them leaves open; it counts as stray.
BOUNDS = {
    **dict.fromkeys(("p", "li", "dd", "dt"), MAIN_TAGS | frozenset("div dl menu ol section table ul".split())),
    **dict.fromkeys(CELL_TAGS, frozenset(("table",))),
    "div": MAIN_TAGS,
}


class Element(NamedTuple):
    """A part of the page that matters for what is kept, from its first piece of text to the one after its last."""

    kind: str  # "side", "comments", "article", "main", or "named" if only its names say that it is a side element
    begin: int
    end: int
    titled: bool  # holds a main heading or a marked article


def element_kind(tag: str, attributes: str, in_main: bool) -> str:
    """What an element is by its tag and by the whole names in its class, id and role; empty for plain ones.

    A name counts if all its words do: "cookie-notice" and "site-footer", but not "has-sidebar" or "login-steps".
    """
    if tag in SIDE_TAGS or tag == "form" and in_main:
        return "side"
    kind = "named" if tag == "form" or tag == "header" and not in_main else ""
    for label, value in LABEL.findall(attributes) if tag not in ("html", "body", "main") else ():
        if label.lower() == "id" and tag not in BOX_TAGS:
            continue
        for name in value.strip("\"'").split():
            words = {w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if len(w) > 1}
            telling = words - PLAIN_WORDS
            if telling and telling <= COMMENT_WORDS | SIDE_WORDS:
                if telling & COMMENT_WORDS:
                    return "comments"
                kind = "named"
    return kind or (tag if tag in MAIN_TAGS else "")


class Page:
    """A page's pieces of text with their line numbers, and the elements that decide which of them stay."""

    def __init__(self, html: str) -> None:
        self.pieces: list[str] = []
        self.lines: list[int] = []
        self.own: list[int] = []  # characters outside links
        self.elements: list[Element] = []
        self._open: list[tuple[str, str, int, int]] = []
        self._counts: Counter[str] = Counter()
        self._titles = 0
        line = at = 0
        linked = False
        for found in MARKUP.finditer(html):
            self._add(html[at:found.start()], line, linked)
            at = found.end()
            tag = (found["tag"] or "").lower()
            if tag in LINE_TAGS:
                line += 1
            elif tag in ("br", "td", "th"):
                self._add(" ", line, linked)
            elif tag == "a":
                linked = not found["end"]
            if found["end"]:
                self._end(tag)
            elif tag and tag not in VOID_TAGS:
                self._begin(tag, found["attributes"])
        self._add(html[at:], line, linked)
        self._close(0)

    def _add(self, text: str, line: int, linked: bool) -> None:
        if text:
            self.pieces.append(text)
            self.lines.append(line)
            self.own.append(0 if linked else len(text.strip()))

    def _begin(self, tag: str, attributes: str) -> None:
        line = tag in LINE_TAGS or tag in CELL_TAGS
        if line:
            first = len(self._open)
            for i in range(len(self._open) - 1, -1, -1):
                name = self._open[i][0]
                if tag in IMPLIED_ENDS.get(name, ()):
                    first = i
                elif name in LINE_TAGS:
                    break
            self._close(first)
        kind = element_kind(tag, attributes, self._counts["main"] + self._counts["article"] > 0)
        if kind or line or self._counts[tag]:
            self._open.append((tag, kind, len(self.pieces), self._titles))
            self._counts[tag] += 1
        self._titles += tag == "h1" or tag in MAIN_TAGS

    def _end(self, tag: str) -> None:
        bounds = BOUNDS.get(tag, ())
        for i in range(len(self._open) - 1, -1, -1) if self._counts[tag] else ():
            if self._open[i][0] == tag:
                self._close(i)
                break
            if self._open[i][0] in bounds:
                break

    def _close(self, first: int) -> None:
        for tag, kind, begin, titles in self._open[first:]:
            self._counts[tag] -= 1
            if kind and begin < len(self.pieces):
                self.elements.append(Element(kind, begin, len(self.pieces), self._titles > titles))
        del self._open[first:]


def _outermost(elements: list[Element]) -> list[Element]:
    """The elements that lie in no other one, in page order."""
    found: list[Element] = []
    for e in sorted(elements, key=lambda e: (e.begin, -e.end)):
        if not found or e.begin >= found[-1].end:
            found.append(e)
    return found


def _other_articles(marked: list[Element], sums: list[int]) -> list[Element]:
    """All marked articles but the one with the most text of its own and those around it: teasers and comments."""
    own = {e: sums[e.end] - sums[e.begin] for e in marked}
    around: list[Element] = []
    for e in sorted(marked, key=lambda e: (e.begin, -e.end)):
        while around and around[-1].end <= e.begin:
            around.pop()
        if around:
            own[around[-1]] -= sums[e.end] - sums[e.begin]
        around.append(e)
    best = max(marked, key=lambda e: (own[e] * (MARKED_WEIGHT if e.kind == "article" else 1), -e.begin))
    return [e for e in marked if e.kind == "article" and not (e.begin <= best.begin and best.end <= e.end)]


def page_lines(html: str) -> list[tuple[str, int, int]]:
    """The lines of text outside menus, notices and the like: text, characters outside links, number of the marked article.

    Lines outside ``<article>`` and ``<main>`` have the number 0. An element
    that only its names or a form's tag make a side element stays if it holds
    the page's title or article and most of its text.
    """
    page = Page(html)
    sums = [0, *accumulate(page.own)]
    out = [e for e in page.elements if e.kind in ("side", "comments")
           or e.kind == "named" and not (e.titled and 2 * (sums[e.end] - sums[e.begin]) > sums[-1])]
    own, mark = list(page.own), [0] * len(page.own)

    def leave_out(elements: list[Element]) -> None:
        for e in _outermost(elements):
            own[e.begin:e.end] = [-1] * (e.end - e.begin)

    leave_out(out)
    marked = [e for e in page.elements if e.kind in MAIN_TAGS and max(own[e.begin:e.end]) >= 0]
    if marked:
        leave_out(_other_articles(marked, [0, *accumulate(max(0, n) for n in own)]))
    for number, e in enumerate(_outermost(marked), 1):
        mark[e.begin:e.end] = [number] * (e.end - e.begin)

    lines = []
    kept = (i for i, n in enumerate(own) if n >= 0)
    for _, group in groupby(kept, key=page.lines.__getitem__):
        places = list(group)
        text = " ".join(unescape("".join(page.pieces[i] for i in places)).split())
        if text:
            lines.append((text, sum(own[i] for i in places), mark[places[0]]))
    return lines


def text_regions(lengths: list[int], window: int = WINDOW_LINES) -> list[tuple[int, int]]:
    """Where text surges and dives: the stretches in which every window of lines holds some text."""
    sums = [0, *accumulate(lengths)]
    filled = [sums[min(i + window, len(lengths))] > sums[i] for i in range(len(lengths))] + [False]
    starts = [i for i, on in enumerate(filled) if on and not (i and filled[i - 1])]
    return [(i, filled.index(False, i)) for i in starts]


def article_bounds(own: list[int], whole: list[int], window: int = WINDOW_LINES) -> tuple[int, int]:
    """The first line of the article and the one after its last, from text lengths without and with links."""
    regions = text_regions(own, window)
    if not regions:
        return 0, 0
    best = max(range(len(regions)), key=lambda i: sum(own[slice(*regions[i])]))
    balance = [0, *accumulate(2 * text - all_text for text, all_text in zip(own, whole))]
    begin = min((first for first, _ in reversed(regions[:best + 1])), key=balance.__getitem__)
    return begin, max((last for _, last in regions[best:]), key=balance.__getitem__)


def main_text(html: str | None, window: int = WINDOW_LINES) -> str:
    """The page's main text, its blocks separated by an empty line.

    Text surges where the article begins and dives where it ends: the region
    with the most text shows where the article is. If the page marks an article
    there, all its lines are kept. Otherwise further regions belong to it if
    they hold more text than the lines up to them hold links, and every line
    from the first to the last stays, lists of links included. Null, empty and
    text-free pages give an empty text.
    """
    best, most = [], 0
    for number, group in groupby(page_lines(html or ""), key=lambda line: line[2]):
        lines = list(group)
        own, whole = [n for _, n, _ in lines], [len(text) for text, _, _ in lines]
        size = max((sum(own[slice(*region)]) for region in text_regions(own, window)), default=0)
        # A marked article made of links alone still counts for more than nothing.
        size = size * MARKED_WEIGHT + 1 if number else size
        if size > most:
            begin, end = (0, len(lines)) if number else article_bounds(own, whole, window)
            best, most = lines[begin:end], size
    return "\n\n".join(text for text, _, _ in best)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The input rows with ``text`` and ``n_chars`` in place of the page's markup.

    Every row gives one row; repeated rows are treated alike and an empty table
    gives none. Input columns named ``text`` or ``n_chars`` are replaced.
    """
    keep = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "text": [main_text(h) for h in batch["html"]]})

    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{html_col}`").alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInPandas(run, f"row {kind}, text string").select(
        "row.*", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(read(spark, base, "pages").select("page_id", "url", "html"))
