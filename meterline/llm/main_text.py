"""The article text of web pages.

Boosted trees judge every block element of a page by the density of text and
links under it, its tag and attribute words, its depth and its siblings. The
judgements are then decoded down the tree: an article may leave out parts,
but nothing inside a part left out can be article again.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.boosted_trees import BoostedTrees, train

#: Generated layouts that the trees learn from.
TRAINING_PAGES = 600
#: Log odds that an article must gain to begin, and that leaving out a part of it must gain.
START_COST, CHANGE_COST = 0.5, 2.0

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without text of their own to show.
_SKIPPED = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"
#: What follows a tag's name. As in browsers, a quote holds a value together only
#: right after "=". Nothing is matched in two ways, so no letter is read twice.
_VALUE = r"=\s*+(?:\"[^\"]*+\"|'[^']*+')"
_ATTRIBUTES = rf"(?:{_VALUE}|[^>])*+"
#: An svg closed in its own tag is empty; in HTML the others cannot be closed so.
#: What is not closed at all goes on to the end of the page.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:{_VALUE}|/(?!>)|[^>/])*+/>|<({_SKIPPED})(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words in attributes and tags that speak for an article, and against it.
ARTICLE_WORDS = frozenset("article articlebody body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement aside author banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "dialog disqus footer form header login menu modal nav navigation newsletter notice pagination popup promo related "
    "replies reply search share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}


@lru_cache(maxsize=20_000)
def _words(tag: str, attributes: str) -> tuple[int, int]:
    """How many words of a tag and its names speak for and against an article."""
    names = " ".join(found[1] for found in _NAMES.finditer(attributes)) if "=" in attributes else ""
    words = {word.lower() for word in _PART.findall(names)} | ({tag} - {"body"})
    return len(words & ARTICLE_WORDS), len(words & OTHER_WORDS)


@dataclass
class Nodes:
    """The block elements of some pages; a parent stands before its
    children. ``texts`` has the texts in page order, with their element."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    article_words: list[int] = field(default_factory=list)
    other_words: list[int] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)

    def _open(self, parent: int, tag: str, attributes: str) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.tag.append(tag)
        for_article, against = _words(tag, attributes)
        self.article_words.append(for_article)
        self.other_words.append(against)
        self.link_chars.append(0)
        self.attributes.append(attributes)
        return len(self.parent) - 1

    def add_page(self, html: str) -> None:
        """Parse a page. Unclosed and stray tags are read as browsers do in
        the usual cases; an unfinished tag at the end is dropped."""
        at = self._open(-1, "page", "")
        opened: dict[str, list[int]] = {}  # elements around the current place, by tag
        text: list[str] = []
        end, links = 0, 0

        def flush() -> None:
            if text:
                joined = "".join(text)
                joined = " ".join((unescape(joined) if "&" in joined else joined).split())
                if joined:
                    self.texts.append((at, joined))
                text.clear()

        def close(node: int) -> int:
            """Leave ``node`` and all that is open in it."""
            inner = at
            while True:
                opened[self.tag[inner]].pop()
                if inner == node:
                    return self.parent[node]
                inner = self.parent[inner]

        for token in _TOKEN.finditer(html):
            if token.start() > end:
                text.append(html[end : token.start()])
                if links:
                    self.link_chars[at] += token.start() - end
            end = token.end()
            if not token[3] or not token[5]:
                continue
            tag = token[3].lower()
            if tag not in BLOCKS:
                if tag == "a":
                    links = int(not token[2])
                elif tag == "br":
                    text.append(" ")
                continue
            flush()
            if token[2]:
                if opened.get(tag):
                    at = close(opened[tag][-1])
                continue
            if self.tag[at] == "p":
                at = close(at)
            if tag in _CLOSED_BY_SAME and opened.get(tag):
                last = opened[tag][-1]  # later elements are deeper ones
                if all(last > opened[other][-1] for other in _CLOSED_BY_SAME[tag] if opened.get(other)):
                    at = close(last)
            node = self._open(at, tag, token[4])
            if tag != "hr":
                at = node
                opened.setdefault(tag, []).append(node)
        text.append(html[end:])
        flush()


def _levels(nodes: Nodes) -> tuple[np.ndarray, list[np.ndarray]]:
    """Parents, and the nodes of each depth from the second on."""
    depth = np.array(nodes.depth)
    order = np.argsort(depth, kind="stable")
    cuts = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
    return np.array(nodes.parent), [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def features(nodes: Nodes) -> np.ndarray:
    """A row of numbers for every node."""
    size = len(nodes.parent)
    parent, levels = _levels(nodes)
    owners = np.array([node for node, _ in nodes.texts], np.int64)
    chars = np.bincount(owners, [len(text) for _, text in nodes.texts], size)
    stops = np.bincount(owners, [text.count(".") + text.count(",") for _, text in nodes.texts], size)
    own = np.stack([chars, np.array(nodes.link_chars, float), stops, np.ones(size)], axis=1)
    under = own.copy()
    for level in reversed(levels):
        np.add.at(under, parent[level], under[level])
    words = np.stack([np.array(nodes.article_words), np.array(nodes.other_words)], axis=1)
    above = np.zeros((size, 2))
    page = np.arange(size)
    for level in levels:
        above[level] = above[parent[level]] + words[parent[level]]
        page[level] = page[parent[level]]
    up = np.maximum(parent, 0)
    siblings = np.bincount(up, minlength=size)[up]
    beside = (under[up, 0] - own[up, 0] - under[:, 0]) / np.maximum(1, siblings - 1)
    tag = np.array([2 if t in ("p", "blockquote", "pre") else 1 if t[0] == "h" and t[1:].isdigit() else 0 for t in nodes.tag])
    return np.column_stack([
        words, above, tag, np.array(nodes.depth), np.log1p(under[:, 0]), under[:, 0] / np.maximum(1, under[page, 0]),
        under[:, 0] / under[:, 3], under[:, 1] / np.maximum(1, under[:, 0]), under[:, 2] / np.maximum(1, under[:, 0]),
        np.log1p(np.maximum(0, beside)), np.log1p(siblings), np.log1p(under[up, 0]), under[up, 1] / np.maximum(1, under[up, 0]),
    ])


def choose(nodes: Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Whether each node's own text is article text.

    A node is page, article or left out. Page may hold page and article,
    article may hold article and left-out parts, and these hold nothing else.
    Of all such choices, the likeliest is taken.
    """
    parent, levels = _levels(nodes)
    log_odds = np.clip(log_odds, -8, 8)
    yes, no = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    page, article, left_out = no.copy(), yes.copy(), no.copy()
    for level in reversed(levels):
        np.add.at(page, parent[level], np.maximum(page[level], article[level] - START_COST))
        np.add.at(article, parent[level], np.maximum(article[level], left_out[level] - CHANGE_COST))
        np.add.at(left_out, parent[level], left_out[level])
    state = np.zeros(len(parent), np.int8)  # 0 page, 1 article, 2 left out
    for level in levels:
        above = state[parent[level]]
        starts, stays = article[level] - START_COST > page[level], article[level] >= left_out[level] - CHANGE_COST
        state[level] = np.where(above == 0, starts, np.where((above == 1) & stays, 1, 2))
    return state == 1


def training_page(chance: random.Random) -> str:
    """A random page layout. ``data-part`` tells what belongs to the article."""
    def words(low: int, high: int) -> str:
        made = ["".join(chance.choices("aeinorstl", k=chance.randint(1, 9))) for _ in range(chance.randint(low, high))]
        return " ".join(word + ("." if chance.random() < 0.1 else "," if chance.random() < 0.05 else "") for word in made) + "."

    def named(tags: str, names: str) -> tuple[str, str]:
        tag = chance.choice(tags.split())
        name = f' {chance.choice(["class", "id"])}="{chance.choice(names.split())}"' if tag == "div" or chance.random() < 0.4 else ""
        return tag, name

    def other(tags: str, names: str, inner: str) -> str:
        tag, name = named(tags, names)
        return f'<{tag}{name} data-part="other">{inner}</{tag}>'

    def links(count: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(count)) + "</ul>"

    def aside() -> str:
        return chance.choice([
            lambda: other("div", "ad ads advert banner sponsored promo", words(3, 40)),
            lambda: other("aside div", "sidebar widget related", f"<h3>{words(1, 4)}</h3>" + links(chance.randint(2, 8))),
            lambda: other("aside div", "sidebar related-posts", "".join(f"<p>{words(5, 40)}</p>" for _ in range(chance.randint(1, 4)))),
            lambda: other("div section", "cookie-notice consent notice", f"<p>{words(8, 40)}</p>"),
            lambda: other("form", "search newsletter subscribe", f"<p>{words(2, 15)}</p><label>{words(1, 3)}</label><input>"),
            lambda: other("div ul", "share social", links(3)),
        ])()

    def paragraph() -> str:
        kind = chance.random()
        if kind < 0.08:
            return f"<h2>{words(1, 10)}</h2>"
        if kind < 0.12:
            return "<ul>" + "".join(f"<li>{words(2, 25)}</li>" for _ in range(chance.randint(2, 6))) + "</ul>"
        if kind < 0.16:
            return f"<blockquote><p>{words(5, 40)}</p></blockquote>"
        if kind < 0.22:
            return f"<div>{words(4, 60)}</div>"
        return f"<p>{words(1, chance.choice([3, 30, 150, 400]))}</p>"

    if chance.random() < 0.15:  # a bare page: some text and nothing else
        tag = chance.choice(["p", "div"])
        bare = "".join(f'<{tag} data-part="article">{words(2, 40)}</{tag}>' for _ in range(chance.choice([1, 1, 2, 6])))
        return bare if chance.random() < 0.5 else f"<html><body>{bare}</body></html>"

    heading = f"<h1>{words(1, 14)}</h1>" if chance.random() < 0.9 else paragraph()
    body = heading + "".join(
        paragraph() if chance.random() > 0.05 else aside() for _ in range(chance.choice([0, 1, 3, 8, 25]))
    )
    tag, name = named("article article main div div section", "content post-content article-body entry-content story main-text")
    plain = chance.random()  # some sites have names that say nothing, and some no element round the article
    if plain < 0.2:
        tag, name = "div", chance.choice(["", f' class="{words(1, 1)[:-1]}"'])
    whole_page = plain < 0.08
    parts = [body if whole_page else f'<{tag}{name} data-part="article">{body}</{tag}>']
    for make, likely in ((aside, 0.6), (aside, 0.3)):
        if chance.random() < likely:
            parts.insert(chance.randint(0, len(parts)), make())
    if chance.random() < 0.4:
        comments = "".join(f"<div><p>{words(1, 3)}</p><p>{words(3, 60)}</p></div>" for _ in range(chance.randint(1, 6)))
        parts.append(other("section div", "comments comment-list replies", comments))
    if chance.random() < 0.3:
        parts = [f'<div class="{chance.choice(["wrapper", "container", "page", "row"])}">', *parts, "</div>"]
    if chance.random() < 0.9:
        parts.insert(0, other("nav div", "menu nav navigation", links(chance.randint(2, 12))))
    if chance.random() < 0.5:
        parts.insert(0, other("header div", "header site-header", f"<p>{words(1, 8)}</p>"))
    if chance.random() < 0.9:
        parts.append(other("footer div", "footer site-footer", words(3, 50)))
    return f"<html><body{' data-part="article"' if whole_page else ""}>" + "".join(parts) + "</body></html>"


@lru_cache(maxsize=1)
def trained_trees() -> BoostedTrees:
    """Trees that have learned from generated layouts, whose parts are known."""
    chance, nodes = random.Random(7), Nodes()
    for _ in range(TRAINING_PAGES):
        nodes.add_page(training_page(chance))
    labels = np.zeros(len(nodes.parent))
    for at, (parent, attributes) in enumerate(zip(nodes.parent, nodes.attributes, strict=True)):
        labels[at] = "article" in attributes.partition("data-part=")[2] if "data-part" in attributes else parent >= 0 and labels[parent]
    return train(features(nodes), labels)


def extract(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """The article text of each page, a line for each block of text."""
    nodes, starts = Nodes(), []
    for html in pages:
        starts.append(len(nodes.parent))
        nodes.add_page(html or "")
    if not pages:
        return []
    chosen = choose(nodes, trees.log_odds(features(nodes)))
    lines: list[list[str]] = [[] for _ in pages]
    page_of = np.searchsorted(starts, [node for node, _ in nodes.texts], "right") - 1
    for page, (node, text) in zip(page_of.tolist(), nodes.texts, strict=True):
        if chosen[node]:
            lines[page].append(text)
    return ["\n".join(own) for own in lines]


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    The text has the article without menus, headers, footers, sidebars,
    notices, adverts, forms and comments: its blocks in page order, one per
    line, with character references decoded and white space collapsed. Null
    and empty pages and those without an article have an empty text;
    repeated rows are returned as often as they occur.
    """
    trees = trained_trees()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = pa.array(extract(batch.column(2).to_pylist(), trees), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    chosen = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    return chosen.mapInArrow(read, "page_id long, url string, text string")


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of all pages, with its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
