"""Main text of web pages by a tree-structured graphical model over the page's elements.

Every element is a binary variable: its own text belongs to the article or not. Its tag, the words of its class,
id and role, and how much text and how many links it holds give evidence; a potential between
parent and child says how rarely the answer changes on the way down. Sum-product messages, first from
the leaves up and then from the root down, give each element's exact marginal. Both kinds of potentials
are counted on labelled pages, by default the layouts that training_pages builds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.llm import tables

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements whose content a reader never sees as text.
SILENT = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "title", "select", "textarea", "button"}
# What may begin inside a head; anything else ends a head whose closing tag was left out.
IN_HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# An opening tag ends an open element of its kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
WORD = re.compile(r"[a-z]+")
LABEL = "data-main"


@dataclass
class Element:
    """An element, its own text with marks where blocks begin and end, and what its subtree holds."""

    tag: str
    parent: int
    words: list[str]
    main: bool
    letters: int = 0
    linked: int = 0
    evidence: list[str] = field(default_factory=list)


class Tree(HTMLParser):
    """Elements of a page in document order, and its text as (element, text) with None between blocks.

    Open elements are counted by tag, so that no tag or text has to look through all of them.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("root", -1, [], False)]
        self.open = [0]
        self.blocks: list[int] = []
        self.tags: Counter[str] = Counter()
        self.silent = 0
        self.texts: list[tuple[int, str | None]] = []
        self.feed(html)
        self.close()
        for at in range(len(self.elements) - 1, 0, -1):
            own, parent = self.elements[at], self.elements[self.elements[at].parent]
            parent.letters += own.letters
            parent.linked += own.letters if own.tag == "a" else own.linked
        for own in self.elements:
            own.evidence = [own.tag, *own.words, f"letters {min(4, int(math.log(own.letters + 1, 5)))}",
                            f"linked {min(2, 3 * own.linked // (own.letters + 1))}"]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = dict(attrs)
        if tag not in IN_HEAD:
            self.leave_head(tag == "body")
        if tag not in INLINE:
            self.texts.append((self.open[-1], " " if tag == "br" else None))
        if tag in VOID:
            return
        ends = CLOSES.get(tag, set() if tag in INLINE else {"p"})
        if self.blocks and self.elements[self.open[self.blocks[-1]]].tag in ends:
            self.end(self.blocks[-1])
        named = " ".join(values.get(name) or "" for name in ("class", "id", "role")).lower()
        main = values[LABEL] == "1" if LABEL in values else self.elements[self.open[-1]].main
        self.elements.append(Element(tag, self.open[-1], [f".{word}" for word in WORD.findall(named)], main))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append(len(self.elements) - 1)
        self.tags[tag] += 1
        self.silent += tag in SILENT

    def end(self, place: int) -> None:
        """Close the open elements from a place on."""
        for own in self.open[place:]:
            tag = self.elements[own].tag
            self.tags[tag] -= 1
            self.silent -= tag in SILENT
        del self.open[place:]
        while self.blocks and self.blocks[-1] >= place:
            self.blocks.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append((self.open[-1], None))
        if self.tags[tag]:
            self.end(next(k for k in range(len(self.open) - 1, 0, -1) if self.elements[self.open[k]].tag == tag))

    def leave_head(self, at_any_depth: bool = False) -> None:
        """Close an open head; unless at_any_depth, only if nothing inside it is open."""
        if self.tags["head"] and (at_any_depth or self.elements[self.open[-1]].tag == "head"):
            self.end(next(k for k, own in enumerate(self.open) if self.elements[own].tag == "head"))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.silent:
            self.elements[self.open[-1]].letters += len(data.strip())
            self.texts.append((self.open[-1], data))


@dataclass(frozen=True)
class TreeModel:
    """Log evidence of each feature for the article, and log potentials by parent's and child's answer."""

    evidence: dict[str, float]
    change: tuple[tuple[float, float], tuple[float, float]]

    @staticmethod
    def of(pages: Iterable[str]) -> TreeModel:
        """Count on pages whose elements say by data-main="1" or "0" whether they, and what they hold, are the article."""
        seen = (Counter(), Counter())
        pairs = [[1.0, 1.0], [1.0, 1.0]]
        for page in pages:
            elements = Tree(page).elements
            for own in elements[1:]:
                seen[own.main].update(own.evidence)
                seen[own.main][""] += 1
                pairs[elements[own.parent].main][own.main] += 1
        weigh = {name: math.log((seen[1][name] + 0.5) / (seen[1][""] + 1)) - math.log((seen[0][name] + 0.5) / (seen[0][""] + 1))
                 for name in {*seen[0], *seen[1]}}
        (a, b), (c, d) = pairs
        return TreeModel(weigh, ((math.log(a / (a + b)), math.log(b / (a + b))), (math.log(c / (c + d)), math.log(d / (c + d)))))

    def marginals(self, elements: list[Element]) -> list[float]:
        """Log odds that each element's own text belongs to the article."""
        (no_no, no_yes), (yes_no, yes_yes) = self.change
        up = [sum(self.evidence.get(name, 0.0) for name in own.evidence) for own in elements]
        sent = [0.0] * len(elements)
        up[0] = -20.0
        for at in range(len(elements) - 1, 0, -1):
            sent[at] = add(yes_no, yes_yes + up[at]) - add(no_no, no_yes + up[at])
            if elements[at].parent:
                up[elements[at].parent] += sent[at]
        down = list(up)
        for at in range(1, len(elements)):
            above = down[elements[at].parent] - (sent[at] if elements[at].parent else 0.0)
            down[at] = up[at] + add(no_yes, yes_yes + above) - add(no_no, yes_no + above)
        return down


def add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))."""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def training_pages() -> Iterator[str]:
    """Labelled pages of common layouts: one article each, between and around parts that are none."""
    long = "<p>" + "A sentence of the article that says something at length. " * 4 + "</p>"
    article = f"<h1>Heading of it</h1>{long}<h2>Part</h2><p>Short.</p><p>See <a href='x'>this</a> and <b>that</b>. {long}</p>" \
              f"<blockquote>Quoted words of someone.</blockquote><ul><li>One point</li><li>Another point</li></ul>{long}"
    links = "<ul>" + "<li><a href='x'>Link name</a></li>" * 5 + "</ul>"
    note = "<p>Some words for visitors. <a href='x'>More</a></p>"
    said = "<div class='{0}'><b>Name</b><p>I read this and think that it is quite right, thank you all.</p></div>" * 3
    mains = ["article", "main", "div class='content'", "div id='article body'", "div class='post entry'", "section class='story text'",
             "div role='main'", "div"]
    around = [f"<nav>{links}</nav>", f"<header><h1>Site</h1>{links}</header>", "<header><h1><a href='x'>Site</a></h1><p>Its motto</p></header>",
              "<header><h1>Site</h1></header>", "<header><h1>Site of all</h1><p>Welcome</p></header>", "<div class='masthead'><h1>Site</h1></div>", f"<footer>{note}{links}</footer>",
              f"<aside>{note}</aside>", "<form><label>Mail</label><input> Send</form>",
              *(f"<div class='{name}'>{links}</div>" for name in ("menu", "nav navigation", "sidebar", "breadcrumb breadcrumbs", "related", "share social",
                                                                  "tags", "footer", "header", "toc", "pagination", "links", "widget")),
              *(f"<div class='{name}'>{note}</div>" for name in ("ad", "ads", "advert advertisement", "cookie cookies", "notice", "banner", "promo",
                                                                 "newsletter subscribe", "consent", "popup modal", "sponsored sponsor", "copyright",
                                                                 "alert", "login", "search", "disclaimer", "author bio", "sidebar")),
              *(f"<{tag} class='{name}'>" + said.format(name) + f"</{tag.split()[0]}>"
                for tag, name in (("section", "comments"), ("div", "comment"), ("div", "comments"), ("div", "replies reply"),
                                  ("div", "responses discussion disqus")))]
    around = [re.sub(r"^<\w+", rf"\g<0> {LABEL}='0'", part) for part in around]
    for main in mains:
        for k, part in enumerate(around):
            one, two, three = (around[(k * step + step) % len(around)] for step in (3, 5, 7))
            before, inside, after = ((part, "", two), ("", part, one), (one, two, part))[k % 3]
            yield (f"<html><body>{before}{three}<{main} {LABEL}='1'>{article}{inside}</{main.split()[0]}>{after}</body></html>")


def extract(html: str | None, model: TreeModel) -> str:
    """The article of a page: blocks in page order, joined by single spaces; empty for null, empty or text-free pages."""
    if not html:
        return ""
    tree = Tree(html)
    odds = model.marginals(tree.elements)
    kept = [(" \n" if text is None else text) for at, text in tree.texts if text is None or odds[at] > 0]
    return " ".join("".join(kept).split())


def main_text(html: Column, model: TreeModel | None = None) -> Column:
    """Main text of an html column."""
    own = model or TreeModel.of(training_pages())

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: extract(page, own))

    return texts(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return (tables.pages(spark, data_dir).select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
