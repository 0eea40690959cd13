"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of styles: a node is the path of
tags and classes that leads to an element. On each page a node has a layout, the
styles of the blocks below it, and the texts below it. Its importance is the mean
information of meeting these on a page that has the node: 1 if every page has
others, 0 if all have the same. Branches of low importance, such as a notice that
takes turns with others, are cut from each page. Text inside an article is not
judged by its branch.

A single text goes if it stands on more than half of the host's pages, inside
articles too. Pages with the same content count once. What is cut in either way
never exceeds half of a page's content: beyond that, the page is a near copy of
others and keeps it, so copies survive.

Elements that HTML itself marks as page furniture go in any case. So do elements
whose class, id or role names adverts, notices, share buttons or reader comments,
and no content beside them. Elements named as other furniture, and forms, go unless they enclose
the page's main element or largest article, hold most of an article's text or, on
a page without articles, most of the page's.

Defined results for odd rows: a null, empty or text-free page gives an empty
text; hosts with fewer than ``MIN_PAGES`` pages are judged by elements alone;
pages without a host form one group, which is too; repeated rows are treated
alike, each in its own row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeam.llm.common import staged
from shopbeam.llm.url_rules import with_address

MIN_PAGES = 8
LEAST_IMPORTANCE = 0.4
# Code of the node that stands for the content of all of a host's pages.
ROOT = 0

FURNITURE = frozenset(
    "nav header footer aside script style noscript template head title button select textarea iframe "
    "object svg canvas dialog menu".split()
)
# What may stand in a head element; anything else ends it.
HEAD = frozenset("title base link meta style script noscript template".split())
# Words of class, id and role that name page furniture or reader comments, but not as in no-sidebar or has-header.
NAMED = re.compile(
    r"[\s_-](?<![\s_-]no[_-])(?<![\s_-]has[_-])(?<![\s_-]with[_-])(?<![\s_-]without[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|"
    r"footer|header|masthead|cookies?|consent|notices?|newsletter|subscribe|popup|modal|comments?|comment-list|"
    r"replies|disqus|share|sharing|social|related|pagination|search|login|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Those of them that never name a part of the layout in which the content may lie.
FOREIGN = re.compile(
    r"[\s_-](?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notices?|newsletter|popup|modal|comments?|"
    r"comment-list|replies|disqus|share|sharing|social)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names of the content itself, as in "entry-content comments-open".
CONTENT = re.compile(r"\s(?:(?:entry|post|page|article|main)[_-])?(?:content|article|body|text|story)(?:$|[\s_-])", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr img".split()
)
# Elements that end when the named ones begin.
ENDED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                   "ol p pre section table ul".split()),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
ARTICLE = frozenset(["article", "main"])


class Element(NamedTuple):
    """An open element: whether its text is cut or foreign, and its number if it may be furniture or is an article."""

    tag: str
    style: str
    cut: bool
    foreign: bool
    doubt: int | None
    article: int | None


class Block(NamedTuple):
    """A block of text, with the styles of the elements around it from the outside in."""

    path: tuple[str, ...]
    article: bool
    text: str


class Blocks(HTMLParser):
    """Collects a page's blocks of text outside page furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.cut = 0
        self.blocks: list[Block] = []
        self.doubts: list[list[int]] = []
        self.parts: list[str] = []
        self.number = 0
        # Characters of each doubtful element and article without foreign ones, the article around each
        # doubtful element, and the doubtful elements around articles and main.
        self.sizes: Counter[int] = Counter()
        self.total = 0
        self.inside: dict[int, int] = {}
        self.around: dict[int, list[int]] = {}
        self.around_main: set[int] = set()

    def _doubts(self) -> list[int]:
        return [e.doubt for e in self.open if e.doubt is not None]

    def _articles(self) -> list[int]:
        return [e.article for e in self.open if e.article is not None]

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            path = tuple(e.style for e in self.open if e.tag not in INLINE)
            self.blocks.append(Block(path, any(e.tag in ARTICLE for e in self.open), text))
            self.doubts.append(self._doubts())
            if not any(e.foreign for e in self.open):
                self.total += len(text)
                for number in (*self.doubts[-1], *self._articles()):
                    self.sizes[number] += len(text)

    def _close(self, at: int) -> None:
        if any(e.tag not in INLINE or e.doubt is not None for e in self.open[at:]):
            self._flush()
        self.cut -= sum(e.cut for e in self.open[at:])
        del self.open[at:]

    def _end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag not in INLINE:
            self._flush()
            for at in range(len(self.open) - 1, -1, -1):
                if tag in ENDED_BY.get(self.open[at].tag, ()):
                    self._close(at)
                elif self.open[at].tag not in INLINE and self.open[at].tag not in ENDED_BY:
                    break
        if tag in VOID:
            return
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        names = " ".join(["", *(given.get(k, "") for k in ("class", "id", "role"))])
        named = bool(NAMED.search(names))
        foreign = named and bool(FOREIGN.search(names)) and not CONTENT.search(names)
        # An article may have a header of its own, with the headline.
        inside = tag == "header" and any(e.tag in ARTICLE for e in self.open)
        cut = (tag in FURNITURE and not inside) or "hidden" in given
        doubt = article = None
        self.number += 1
        if tag == "main" and not cut:
            self.around_main.update(self._doubts())
        elif tag == "article" and not named:
            article = self.number
            self.around[article] = self._doubts()
        elif tag == "form" or (named and tag not in ("article", "main", "html", "body")):
            self._flush()
            doubt = self.number
            if articles := self._articles():
                self.inside[doubt] = articles[-1]
        foreign = foreign and doubt is not None
        self.open.append(Element(tag, f"{tag}.{given.get('class', '')}", cut, foreign, doubt, article))
        self.cut += cut

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.cut:
            self.parts.append(data)

    def kept(self) -> list[Block]:
        """The blocks without those of doubtful elements that do not hold the page's content."""
        articles = [a for a in self.around if self.sizes[a]]
        spared = set(self.around_main)
        if articles:
            spared.update(self.around[max(articles, key=self.sizes.__getitem__)])
            spared.update(d for d, article in self.inside.items() if 2 * self.sizes[d] > self.sizes[article])
        else:
            spared.update(number for number, size in self.sizes.items() if 2 * size > self.total)
        return [block for block, doubts in zip(self.blocks, self.doubts) if spared.issuperset(doubts)]


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of one page in page order."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser._flush()
    return parser.kept()


def _code(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) >> 1


def _nodes(block: Block) -> list[int]:
    """Codes of the nodes above a block; none in an article, whose text is not judged by its branch."""
    return [] if block.article else [_code("node", *block.path[:n]) for n in range(1, len(block.path) + 1)]


def _content(blocks: list[Block]) -> list[Block]:
    """What articles hold or, on a page without them, everything."""
    return [b for b in blocks if b.article] or blocks


def tree_entries(page: str, blocks: list[Block]) -> set[tuple[int, int, int]]:
    """What a page adds to its host's tree: (node, layout or text, page), as codes.

    Each node also has an entry of its own code, which counts its pages. Node
    ``ROOT`` has the texts of the content. Pages with the same content have one code.
    """
    content = _content(blocks)
    copy = _code("content", *(b.text for b in content))
    found = {(ROOT, entry, copy) for entry in (ROOT, *(_code("text", b.text) for b in content))} if content else set()
    page_code = copy if content is blocks else _code("page", page)
    layouts: dict[int, list[str]] = {}
    for block in blocks:
        for depth, node in enumerate(_nodes(block), 1):
            found |= {(node, node, page_code), (node, _code("text", block.text), page_code)}
            layouts.setdefault(node, []).extend(block.path[depth : depth + 1])
    return found | {(node, _code("layout", *styles), page_code) for node, styles in layouts.items()}


def _entries(pages: DataFrame) -> DataFrame:
    """host, node, entry and page of everything that pages add to their hosts' trees."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = {
                (host, *entry)
                for number, host, url, html in zip(b["page_id"], b["host"], b["url"], b["html"])
                for entry in tree_entries(f"{number} {url}", page_blocks(html))
            }
            yield pd.DataFrame(list(rows), columns=["host", "node", "entry", "page"])

    return pages.select("page_id", "host", "url", "html").mapInPandas(run, "host string, node long, entry long, page long")


def weak_parts(pages: DataFrame) -> DataFrame:
    """Per host, the codes of the branches that tell little and of the texts on most pages, as ``weak``.

    There are at most twice as many such texts as a page has, however many pages there are.
    """
    seen = _entries(pages.where("host <> ''")).distinct()
    seen = staged(seen.groupBy("host", "node", "entry").agg(F.count("*").alias("n")), "page-tree")
    itself = F.col("entry") == F.col("node")
    told = F.when(~itself, F.col("n"))
    nodes = seen.where(F.col("node") != ROOT).groupBy("host", "node").agg(
        F.max(F.when(itself, F.col("n"))).alias("pages"), F.sum(told).alias("all"), F.sum(told * F.log("n")).alias("known")
    )
    importance = 1 - F.col("known") / F.col("all") / F.log("pages")
    branches = nodes.where(F.col("pages") >= MIN_PAGES).where(importance < LEAST_IMPORTANCE).select("host", F.col("node").alias("weak"))
    content = seen.where(F.col("node") == ROOT).where(2 * F.col("n") > MIN_PAGES)
    hosts = content.where(itself & (F.col("n") >= MIN_PAGES)).select("host", F.col("n").alias("pages"))
    texts = content.where(~itself).join(hosts, "host").where("2 * n > pages").select("host", F.col("entry").alias("weak"))
    return branches.union(texts).groupBy("host").agg(F.collect_set("weak").alias("weak"))


def main_text(html: str | None, weak: frozenset[int]) -> str:
    """The page's text without ``weak`` branches and texts, unless either are most of its content."""
    blocks = page_blocks(html)
    for codes in (_nodes, lambda block: [_code("text", block.text)]) if weak else ():
        content = _content(blocks)
        cut = {id(b) for b in blocks if not weak.isdisjoint(codes(b))}
        if 2 * sum(len(b.text) for b in content if id(b) in cut) > sum(len(b.text) for b in content):
            cut -= {id(b) for b in content}
        blocks = [b for b in blocks if id(b) not in cut]
    return " ".join(b.text for b in blocks)


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (its main text) and n_chars (code points)."""
    rows = with_address(pages.select("page_id", "url", "html")).drop("path")
    weak = staged(weak_parts(rows), "weak-parts")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [main_text(html, frozenset(() if weak is None else weak)) for html, weak in zip(b["html"], b["weak"])]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return rows.join(weak, "host", "left").select("page_id", "url", "html", "weak").mapInPandas(
        run, "page_id long, url string, text string, n_chars long"
    )
