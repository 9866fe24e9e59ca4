"""The main text of web pages, from how much text and how many tags each line of a page has.

The page is read as a stream of parser events and cut into lines at block elements. A line's
ratio is its characters of text per tag. The ratios are smoothed with a Gaussian, and lines above
a threshold, set between the page's two clusters of ratios, mark where the content lies. The
content region is then whole: an article that holds marked lines keeps every line, so a one-word
paragraph stays, while menus, adverts and other page furniture never do. On a page without an
article element, the region is the lowest element with most of the marked text. A short section
beside it may belong to the article as well, so before and after it only menus are left out:
elements that hold several links and no other text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text never belongs to the article.
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select", "option"}
# Elements whose content is not text of the page at all.
UNSEEN = {"script", "style", "head", "title", "noscript", "template", "textarea", "svg", "iframe", "object"}
# What a head can hold; anything else ends one whose end tag is left out.
HEAD_CONTENT = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "title", "script", "style", "noscript", "template"}
# Words in a class, id or role that name page furniture; see also ``TEXT_ELEMENTS``.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?:$|[\s_-])", re.I)
# Parts of a class that say how an element is laid out, not what it is: has-sidebar.
LAYOUT_NAMES = re.compile(r"(?:has|no|not|with|without|hide|show|is)[_-]", re.I)
# Ids of sections are often made from their headings; those of page furniture are one of its names and little else.
SECTION_IDS = re.compile(r"(?:comments?|related|share|newsletter|sidebar|promo|ads?)"
                         r"(?:[_-]?(?:posts?|articles?|stories|links|list|section|box|area|wrapper|container|\d+))*", re.I)
# Elements of text, not containers: their ids are often made from the text itself and say nothing about its use.
TEXT_ELEMENTS = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "pre", "dt", "figcaption", "caption"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that hold lines of their own kind; the others' lines count for what they stand in.
HOLDERS = {"body", "main", "article", "section", "div", "td", "blockquote", "center", "header"}
# Start tags that end open elements whose end tag may be left out: these elements, and where the search for them stops.
_BLOCKS = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
           "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li",
           "main", "menu", "nav", "ol", "p", "pre", "search", "section", "table", "ul"}
_CELLS = {"table", "td", "th", "caption", "button"}
_ROWS = {"caption", "colgroup", "tr"}
_ROW_GROUPS = {"thead", "tbody", "tfoot"}
ENDED_BY = {tag: ({"p"}, (_BLOCKS | _CELLS) - {"p"}) for tag in _BLOCKS} | {
    "li": ({"li"}, {"ul", "ol", "menu"} | _CELLS),
    "dt": ({"dt", "dd"}, {"dl"} | _CELLS), "dd": ({"dt", "dd"}, {"dl"} | _CELLS),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": (_ROWS, {"table"}),
    "option": ({"option"}, {"optgroup", "select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
} | {tag: (_ROWS | _ROW_GROUPS, {"table"}) for tag in _ROW_GROUPS}
# Elements that start a line; others that HTML does not know, such as those of formulas, stay within theirs. Names with a
# hyphen are a page's own elements, which hold whatever a div does.
STARTS_LINE = _BLOCKS | _CELLS | _ROWS | _ROW_GROUPS | {"html", "body", "li", "dd", "option", "optgroup", "legend", "summary",
                                                        "datalist", "frameset", "noframes", "select", "tr"}
SMOOTHING = 1.0  # standard deviation, in lines


@dataclass
class Line:
    holder: int
    furniture: bool
    named: bool  # stands in an element whose name says that it is page furniture
    tags: int
    parts: list[str] = field(default_factory=list)
    links: int = 0
    plain: bool = False  # has text outside links


def _named_furniture(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's class, id or role names page furniture."""
    for name, value in attrs:
        if not value or name not in ("class", "id", "role"):
            continue
        if name == "id" and (tag in TEXT_ELEMENTS or tag == "section"):
            if tag == "section" and SECTION_IDS.fullmatch(value):
                return True
        elif any(FURNITURE_NAMES.search(part) and not LAYOUT_NAMES.match(part) for part in value.split()):
            return True
    return False


class _Lines(HTMLParser):
    """Collects the lines of a page; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # open block elements: name, page furniture, named so
        self.n_open: Counter[str] = Counter()
        self.holders: list[int] = [0]
        # Of every holder: what it stands in, the last holder inside it, and the outermost article around it or 0.
        self.parents, self.lasts, self.articles = [0], [0], [0]
        self.unseen: list[str] = []
        self.lines: list[Line] = []
        self.tags = 0
        self.fresh = True
        self.link = 0  # 0 outside links, 1 at the start of one, 2 behind its first text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.unseen == ["head"] and tag not in HEAD_CONTENT:
            self.unseen.clear()
        if tag in UNSEEN:
            self.unseen.append(tag)
            return
        if tag == "br":  # white space within a line
            if not self.fresh:
                self.lines[-1].parts.append(" ")
            return
        if tag in INLINE or not (tag in STARTS_LINE or tag in VOID or "-" in tag):
            if tag == "a":
                self.link = int(any(name == "href" for name, _ in attrs))
            return
        self.fresh = True
        if tag in ENDED_BY and not self.unseen:
            self._end_before(tag)
        if tag in VOID:
            return
        outer = self.open[-1] if self.open else (tag, False, False)
        furniture = tag in FURNITURE or (tag == "header" and not (self.n_open["article"] or self.n_open["main"]))
        named = tag not in ("body", "html", "main", "article") and _named_furniture(tag, attrs)
        self.open.append((tag, furniture or outer[1], named or outer[2]))
        self.n_open[tag] += 1
        if tag in HOLDERS:
            number, around = len(self.parents), self.articles[self.holders[-1]]
            self.parents.append(self.holders[-1])
            self.lasts.append(number)
            self.articles.append(around or (number if tag in ("article", "main") else 0))
            self.holders.append(number)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in UNSEEN:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag):]
            return
        if tag in INLINE or not (tag in STARTS_LINE or "-" in tag):
            if tag == "a":
                self.link = 0
            return
        self.fresh = True
        if not self.n_open[tag]:
            return
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self._end_from(place)  # whatever was left open inside ends with it
                break

    def _end_before(self, tag: str) -> None:
        """End the open elements that cannot go on when ``tag`` starts."""
        ended, scope = ENDED_BY[tag]
        if not any(self.n_open[name] for name in ended):
            return
        outermost = None
        for place in range(len(self.open) - 1, -1, -1):
            name = self.open[place][0]
            if name in scope:
                break
            if name in ended:
                outermost = place
        if outermost is not None:
            self._end_from(outermost)

    def _end_from(self, place: int) -> None:
        for name, _, _ in self.open[place:]:
            self.n_open[name] -= 1
            if name in HOLDERS:
                self.lasts[self.holders.pop()] = len(self.parents) - 1
        del self.open[place:]

    def handle_data(self, data: str) -> None:
        if self.unseen == ["head"] and data.strip():
            self.unseen.clear()
        if self.unseen:
            return
        if self.fresh:
            if not data.strip():
                return
            _, furniture, named = self.open[-1] if self.open else ("", False, False)
            self.lines.append(Line(self.holders[-1], furniture, named, self.tags))
            self.tags, self.fresh = 0, False
        line = self.lines[-1]
        line.parts.append(data)
        if self.link:
            line.links += self.link == 1
            self.link = 2
        elif not line.plain:
            line.plain = any(map(str.isalnum, data))  # signs between links are no text


def _marked(ratios: np.ndarray) -> np.ndarray:
    """Lines whose smoothed text-to-tag ratio lies in the upper of two clusters."""
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    smooth = np.convolve(padded, weights / weights.sum(), "valid")
    threshold = smooth.mean()
    for _ in range(20):  # two means: the threshold settles halfway between the clusters
        low, high = smooth[smooth < threshold], smooth[smooth >= threshold]
        if not len(low) or not len(high) or abs((low.mean() + high.mean()) / 2 - threshold) < 1e-9:
            break
        threshold = (low.mean() + high.mean()) / 2
    return smooth >= threshold


def extract_main_text(html: str | None) -> str:
    """The article's blocks in page order, each on a line of its own; empty if the page has none.

    Character references are decoded and white space inside a block becomes one space. Text in
    page furniture is left out: see ``FURNITURE`` and ``FURNITURE_NAMES``. Elements may be left open and nested to
    any depth; the time grows with the page's length. An unclosed script
    hides the rest of the page, as it does in a browser.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    for holder in parser.holders:  # those that the page leaves open
        parser.lasts[holder] = len(parser.parents) - 1
    unnamed = [line for line in parser.lines if not line.furniture and not line.named]
    # A name alone does not empty a page: if there is no text elsewhere, the named elements hold the article.
    lines = unnamed if any(_text(line) for line in unnamed) else [line for line in parser.lines if not line.furniture]
    texts = [_text(line) for line in lines]
    if not any(texts):
        return ""
    marked = _marked(np.array([len(text) / (1 + line.tags) for text, line in zip(texts, lines)]))
    # The outermost articles around marked lines, if there are any.
    articles = {parser.articles[line.holder] for line, is_marked in zip(lines, marked) if is_marked} - {0}
    if articles:
        kept = [parser.articles[line.holder] in articles for line in lines]
    else:
        menus = _menus(lines)
        region = _region(lines, texts, marked, parser.parents)
        inside = [region <= line.holder <= parser.lasts[region] for line in lines]
        if all(inside):  # it is the whole page, menus included
            inside = [False] * len(lines)
        ends = [place for place, line in enumerate(lines) if marked[place] and line.plain] or [0]
        kept = [line.holder not in menus or inside[place] or ends[0] < place < ends[-1] for place, line in enumerate(lines)]
    return "\n".join(text for text, is_kept in zip(texts, kept) if text and is_kept)


def _text(line: Line) -> str:
    return " ".join("".join(line.parts).split())


def _menus(lines: list[Line]) -> set[int]:
    """The elements that hold several links and no other text."""
    links: Counter[int] = Counter()
    for line in lines:
        links[line.holder] += line.links
    return {holder for holder, count in links.items() if count > 1} - {line.holder for line in lines if line.plain}


def _region(lines: list[Line], texts: list[str], marked: np.ndarray, parents: list[int]) -> int:
    """The lowest element that holds at least half of the marked text."""
    weight = [0] * len(parents)
    for line, text, is_marked in zip(lines, texts, marked):
        if is_marked:
            weight[line.holder] += len(text)
    for holder in range(len(parents) - 1, 0, -1):  # numbers grow inwards
        weight[parents[holder]] += weight[holder]
    return max(holder for holder, size in enumerate(weight) if 2 * size >= weight[0])


def add_main_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """Add the main text of each whole page; null pages have an empty one.

    A column that is already called ``column`` is replaced.
    """
    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([extract_main_text(page) for page in batch], dtype=object)

    return pages.withColumn(column, main_text(F.col(html)))


def page_text(spark, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return add_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
