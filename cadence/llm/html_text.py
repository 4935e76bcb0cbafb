"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line per block element. Menus, headers, footers,
sidebars, notices, adverts, forms and reader comments hold no main text and are
left out. Every line then weighs as much as it looks like prose, and the weights
are summed over a sliding window of lines. Where the sums surge there is text:
all lines around, from one dive of the sums to the next, are kept. A page may
hold several such stretches. An article element only adds weight to its lines.
Pages are independent of each other, so the work is one narrow pass over the
table.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadence.sources.tables import read_table

#: Lines that are summed for one point of the distribution.
WINDOW_LINES = 3

#: A line of this many characters has full weight, as has any line of an article element.
FULL_CHARS = 80

#: Least weight of a line in a paragraph, heading or list item: such text is rarely decoration, however short.
TEXT_CHARS = 20

#: Shares of the page's largest sum: a surge reaches the first, a dive falls to the second.
SURGE_SHARE, DIVE_SHARE = 1 / 3, 1 / 24

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split())
_ARTICLES = frozenset(["article", "main"])
_TEXT_BLOCKS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
_LEFT_OUT = frozenset(
    "aside button dialog datalist footer form head header iframe menu nav noscript object select svg template".split())

#: Left-out parts that stand around an article rather than in its midst: short text beyond them isn't the article's.
_AROUND = frozenset(
    "breadcrumb breadcrumbs comment comments contentinfo disqus footer head header masthead menu nav navbar navigation "
    "pagination replies sidebar".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Words in class, id or role that mark an element as something other than the article,
#: if the name holds nothing else but words for places and boxes: "site-footer", but not "footer-design".
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split())
_PLACE_WORDS = frozenset(
    "area article bar block body bottom box center column container content entry global inner item left link links list main "
    "outer page panel post primary reader right secondary section site slot top unit user wrap wrapper".split())

#: Elements whose end tag may be missing, with the start tags that end them, and the end tags of what holds them.
_ROWS = frozenset("tbody tfoot thead tr".split())
_ENDED_BY_START = {
    "p": _BLOCKS - {"body", "html", "legend", "option"}, "head": _BLOCKS - {"html"}, "li": {"li"}, "dt": {"dd", "dt"}, "dd": {"dd", "dt"},
    "td": _ROWS | {"td", "th"}, "th": _ROWS | {"td", "th"}, "tr": _ROWS, **dict.fromkeys(("tbody", "tfoot", "thead"), _ROWS - {"tr"}),
    "option": {"option"}}
_ENDED_BY_END = {
    "p": _BLOCKS - {"p"}, "li": {"menu", "ol", "ul"}, "dt": {"dl"}, "dd": {"dl"}, "td": _ROWS | {"table"}, "th": _ROWS | {"table"},
    "tr": _ROWS - {"tr"} | {"table"}, **dict.fromkeys(("tbody", "tfoot", "thead"), {"table"})}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+[^>]*+>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*+(?:>|\Z)", re.S | re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = tuple(".!?:;…。！？")


class Line(NamedTuple):
    """A line of text, how many of its characters are links, whether a text block holds it, and whether an article element does."""

    text: str
    linked: int
    in_text_block: bool
    in_article: bool


_GAP = [Line("", 0, False, False)] * WINDOW_LINES


def _side_words(name: str, rest: str) -> set[str]:
    """What marks an element as something other than the article: its name, or words in its attributes."""
    if name in _LEFT_OUT:
        return {name}
    found: set[str] = set()
    if name in _BLOCKS and name not in ("body", "html") and "=" in rest:
        for marks in _MARKS.finditer(rest):
            for mark in marks[1].strip("\"'").split():
                words = {word.lower() for word in _WORDS.findall(mark)}
                if words <= _SIDE_WORDS | _PLACE_WORDS:
                    found |= words & _SIDE_WORDS
    return found


def _still_open(elements: list[str], name: str, is_end: bool) -> list[str]:
    """Those of the nested ``elements`` that a tag leaves open, the outermost first."""
    if is_end:
        if name in elements:
            return elements[:len(elements) - 1 - elements[::-1].index(name)]
        return [] if name in _ENDED_BY_END.get(elements[0], ()) else elements
    while elements and name in _ENDED_BY_START.get(elements[-1], ()):
        elements = elements[:-1]
    return elements


def text_lines(page: str) -> list[Line]:
    """The lines of a page. Empty ones stand for the bounds of article elements and for menus, footers and the like outside of them."""
    lines: list[Line] = []
    parts: list[str] = []
    linked: list[str] = []
    at = 0
    block, in_link = "", False
    side: list[str] = []  # the left-out element that is open, and the blocks that are open in it
    open_articles: list[str] = []

    def take(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    def close_line() -> None:
        if text := _plain("".join(parts)):
            lines.append(Line(text, len(_plain("".join(linked))), block in _TEXT_BLOCKS, bool(open_articles)))
        parts.clear()
        linked.clear()

    for tag in _TAG.finditer(page):
        if not side:
            take(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if side:
            if name not in _BLOCKS and name not in _LEFT_OUT:
                continue
            outer, ends_article = side[0], tag["end"] and name in open_articles and name not in side
            side = [] if ends_article else _still_open(side, name, bool(tag["end"]))
            if side:
                if not tag["end"] and name not in _VOID and not tag["rest"].endswith("/"):
                    side.append(name)
                continue
            if tag["end"] and name == outer:
                continue
        if name in _BLOCKS or name in _LEFT_OUT:
            close_line()
            block, in_link = "" if tag["end"] else name, False
        elif name == "br":
            take(" ")
        elif name == "a":
            in_link = not tag["end"]
        if tag["end"]:
            if name in _ARTICLES and name in open_articles:
                del open_articles[len(open_articles) - 1 - open_articles[::-1].index(name):]
                if not open_articles:
                    lines += _GAP
        elif name not in _VOID and (words := _side_words(name, tag["rest"])):
            side = [name]
            if not open_articles and not words.isdisjoint(_AROUND):
                lines += _GAP
        elif name in _ARTICLES:
            if not open_articles:
                lines += _GAP
            open_articles.append(name)
    if not side:
        take(page[at:])
    close_line()
    return lines


def _plain(text: str) -> str:
    return " ".join(html.unescape(text).split())


def line_weight(line: Line) -> float:
    """How much a line looks like prose, in characters: links don't count, and loose fragments without a sentence's end hardly do."""
    if line.in_article and line.text:
        return FULL_CHARS
    chars = len(line.text) - line.linked
    if chars <= line.linked:
        return 0
    if line.in_text_block:
        return min(max(chars, TEXT_CHARS), FULL_CHARS)
    return min(chars, FULL_CHARS) if chars >= FULL_CHARS or line.text.endswith(_SENTENCE_END) else chars / 8


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by a line feed; empty for a page without text."""
    lines = text_lines(page or "")
    weights = [line_weight(line) for line in lines]
    if any(line.in_article for line in lines):  # then text elsewhere has to be longer to count
        weights = [weight if line.in_article else weight / 2 for line, weight in zip(lines, weights)]
    sums = [sum(weights[i:i + WINDOW_LINES]) for i in range(len(weights))]
    surge, dive = (share * max(sums, default=0) for share in (SURGE_SHARE, DIVE_SHARE))
    kept: list[str] = []
    stretch: list[str] = []  # lines since the last dive
    surged = False
    for line, weight, total in zip(lines, weights, sums):
        if total <= dive:
            kept += stretch if surged else []
            stretch, surged = [], False
        elif stretch or weight > dive:
            surged |= total >= surge
            if line.text:
                stretch.append(line.text)
    return "\n".join(kept + stretch if surged else kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Null or empty html gives an empty text; null ids and URLs and repeated rows
    are kept as they are; other columns are left out. Nothing is cut, however
    long the page. An empty table gives an empty one.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
