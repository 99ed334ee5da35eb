"""Main text of web pages by a tree-structured graphical model.

The elements of a page form a tree.  Each is content or not; its tag, names and
whether it has text speak for one or the other, and a potential couples it with its parent.
Sum-product messages passed up and then down the tree give the probability that
an element is content, and blocks of text in such elements are the main text.
Pages that mark their article in the HTML train the model.  For every second one
the mark counts as a name such as "content", and a menu or advert of the page is
also put into the article, so that the model learns from names and drops parts
within an article as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, text_slices

SAMPLE_PAGES = 300  # most pages that train the model
STEPS = 250
RATE = 2.0
PENALTY = 1e-6

# Comments, svg tags that close themselves, elements whose content is no text, tags, and
# anything else in angle brackets.  A slash that ends an unquoted value closes nothing.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<svg(?=[\s/])(?:\s++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)|[^\s/>=]++)*+/>"""
    r"""|<(script|style|noscript|template|svg|textarea|select|title)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<[/!?a-z][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

EMPTY_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
               "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
ARTICLE_TAGS = {"article", "main"}
SIDE_TAGS = {"nav", "footer", "header", "aside", "form", "button", "dialog", "menu", "head", "iframe"}
SIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
              "consent", "cookie", "cookies", "disclaimer", "footer", "form", "header", "login", "menu", "modal",
              "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
              "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
MAIN_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}

FEATURES = 6
TAGGED, NAMED = range(2)  # how an article is marked


class Page:
    """The elements of a page, parents before children, and its blocks of text."""

    def __init__(self, source: str):
        self.parents, self.tags, self.names = [-1], ["page"], [set()]
        self.blocks: list[tuple[int, str]] = []
        open_, text, block, end = [0], [], 0, 0

        def close_block() -> None:
            words = " ".join("".join(text).split())
            if words:
                self.blocks.append((block, words))
            text.clear()

        for found in MARKUP.finditer(source):
            if end < found.start():
                text.append(html.unescape(source[end:found.start()]))
            end = found.end()
            tag = (found[3] or "").lower()
            if not tag:
                continue
            inline = tag in INLINE_TAGS
            if tag == "br":
                text.append(" ")
            if not inline:
                close_block()
            if found[2]:
                if tag in (self.tags[i] for i in open_[1:]):
                    while self.tags[open_.pop()] != tag:
                        pass
            else:
                if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                    self.end_same(open_, tag)
                self.parents.append(open_[-1])
                self.tags.append(tag)
                names = " ".join(a or b or c for a, b, c in NAMES.findall(found[4])) if found[4] else ""
                self.names.append(set(WORD.findall(names.lower())))
                if tag not in EMPTY_TAGS:
                    open_.append(len(self.tags) - 1)
            if not inline:
                block = next(i for i in reversed(open_) if self.tags[i] not in INLINE_TAGS)
        text.append(html.unescape(source[end:]))
        close_block()

    def end_same(self, open_: list[int], tag: str) -> None:
        """Ends an open element of the same kind, which the page left open."""
        for depth in range(len(open_) - 1, 0, -1):
            other = self.tags[open_[depth]]
            if other == tag:
                del open_[depth:]
                return
            if other not in INLINE_TAGS:
                return

    def features(self, mark: int = TAGGED) -> np.ndarray:
        out = np.zeros((len(self.tags), FEATURES))
        for i, (tag, names) in enumerate(zip(self.tags, self.names)):
            article = tag in ARTICLE_TAGS
            out[i, :4] = (article and mark == TAGGED, tag in SIDE_TAGS, bool(names & SIDE_WORDS),
                          bool(names & MAIN_WORDS) or (article and mark == NAMED))
        out[[place for place, _ in self.blocks], 4] = 1
        out[:, 5] = 1
        return out

    def labels(self) -> np.ndarray:
        """Whether each element is in the article that the page marks."""
        out = np.zeros(len(self.tags), bool)
        for i, (parent, tag, names) in enumerate(zip(self.parents, self.tags, self.names)):
            side = tag in SIDE_TAGS or names & SIDE_WORDS
            out[i] = not side and (tag in ARTICLE_TAGS or (parent >= 0 and out[parent]))
        return out


def levels(parents: np.ndarray) -> list[np.ndarray]:
    """Elements below the roots by depth."""
    depth = np.zeros(len(parents), np.int32)
    for i, parent in enumerate(parents.tolist()):
        if parent >= 0:
            depth[i] = depth[parent] + 1
    order = np.argsort(depth, kind="stable")
    edges = np.searchsorted(depth[order], np.arange(1, depth.max() + 2))
    return [order[a:b] for a, b in zip(edges, edges[1:])]


def marked(features: np.ndarray) -> np.ndarray:
    """1 for elements whose tag or names say what they are; these have couplings of their own."""
    return features[:, :4].any(1).astype(int)


def content(scores: np.ndarray, couplings: np.ndarray, parents: np.ndarray,
            kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content for every element, and expected pairs of parent and child.

    ``couplings[kind, parent, child]`` belongs to the label of the parent and of a
    child of that kind.
    """
    own = np.stack([np.zeros(len(scores)), scores], 1)
    up, sent, steps, coupled = own.copy(), np.zeros_like(own), levels(parents), couplings[kinds]
    for nodes in reversed(steps):
        sent[nodes] = np.logaddexp.reduce(coupled[nodes] + up[nodes][:, None, :], 2)
        np.add.at(up, parents[nodes], sent[nodes])
    whole, pairs = up.copy(), np.zeros_like(couplings)
    for nodes in steps:
        rest = whole[parents[nodes]] - sent[nodes]
        joint = rest[:, :, None] + coupled[nodes] + up[nodes][:, None, :]
        whole[nodes] = np.logaddexp.reduce(joint, 1)
        total = np.logaddexp.reduce(whole[nodes], 1)
        np.add.at(pairs, kinds[nodes], np.exp(joint - total[:, None, None]))
    return np.exp(whole[:, 1] - np.logaddexp.reduce(whole, 1)), pairs


def linked(pages: list[Page]) -> np.ndarray:
    """Parents of the elements of all pages, numbered through."""
    starts = np.cumsum([0, *(len(p.tags) for p in pages)])
    return np.concatenate([np.where((own := np.array(p.parents)) < 0, -1, own + s)
                           for p, s in zip(pages, starts)])


def with_inner_part(source: str, tag: str) -> str:
    """The page with a copy of its first element ``tag`` inside the article."""
    part = re.search(rf"<{tag}\b.*?</{tag}>", source, re.DOTALL)
    return source.replace("</h1>", f"</h1>{part[0]}", 1) if part else source


def fit(sources: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and couplings of parent and child, by gradient ascent."""
    varied = [with_inner_part(x, ("nav", "div")[i // 2 % 2]) if i % 2 else x for i, x in enumerate(sources)]
    pages = [p for p in map(Page, varied) if set(p.tags) & ARTICLE_TAGS] or [
        Page("<nav>x</nav><article><p>some text</p></article><div class=ad>x</div>")]
    parents = linked(pages)
    features = np.concatenate([p.features(i % 2) for i, p in enumerate(pages)])
    truth = np.concatenate([p.labels() for p in pages])
    child = parents >= 0
    kinds, seen = marked(features), np.zeros((2, 2, 2))
    np.add.at(seen, (kinds[child], truth[parents[child]].astype(int), truth[child].astype(int)), 1)
    weights, couplings = np.zeros(FEATURES), np.zeros_like(seen)
    steep, steep_pairs = np.full(FEATURES, 1e-9), np.full_like(seen, 1e-9)
    for _ in range(STEPS):  # each weight's steps shrink with the slopes it has seen
        likely, pairs = content(features @ weights, couplings, parents, kinds)
        slope = features.T @ (truth - likely) / len(truth) - PENALTY * weights
        slope_pairs = (seen - pairs) / len(truth) - PENALTY * couplings
        steep += slope ** 2
        steep_pairs += slope_pairs ** 2
        weights += RATE * slope / np.sqrt(steep)
        couplings += RATE * slope_pairs / np.sqrt(steep_pairs)
    return weights, couplings


def main_texts(sources: list[str], weights: np.ndarray, couplings: np.ndarray) -> list[str]:
    """The blocks of each page that are content, one a line."""
    pages = list(map(Page, sources))
    features = np.concatenate([p.features() for p in pages])
    likely, _ = content(features @ weights, couplings, linked(pages), marked(features))
    out, start = [], 0
    for page in pages:
        out.append("\n".join(words for place, words in page.blocks if likely[start + place] >= 0.5))
        start += len(page.tags)
    return out


def train(pages: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fits on at most ``SAMPLE_PAGES`` pages, chosen by a hash of their address and id.

    The hashes are ranked alone, so that no other page's HTML leaves its task.
    """
    known = pages.where(F.col("html").isNotNull()).withColumn("_rank", F.xxhash64("url", "page_id"))
    ranks = [row[0] for row in known.select("_rank").orderBy("_rank").limit(SAMPLE_PAGES).collect()]
    rows = (known.where(F.col("_rank") <= ranks[-1]).select("_rank", "html").orderBy("_rank").limit(SAMPLE_PAGES)
            .select("html").collect()) if ranks else []
    return fit([row.html for row in rows])


def extract(pages: DataFrame, weights: np.ndarray, couplings: np.ndarray) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; null or empty HTML gives an empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = main_texts(part.column("html").to_pylist(), weights, couplings)
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInArrow(
        run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, sf_dir, "pages")
    return extract(pages, *train(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
