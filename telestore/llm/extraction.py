"""Main text of web pages by flat text blocks and a decision tree.

A page is read as a flat row of text blocks.  Each block is described by its
words, its link density, those of its neighbours, and what its surroundings
are marked as.  A decision tree trained on a small labelled table tells
article blocks from the rest of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from telestore.sources.tables import table_path

_ATTRIBUTES = r"[^>\"']*+(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*+)*+"
#: Comments, declarations, raw elements with their content, tags, and text up to the next tag.
_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe|object|select|title)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<(?!\Z))|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?until)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Inline elements that only set a word or two apart; their names never cut a sentence.
FORMATTING = frozenset("b bdi bdo cite code del dfn em i ins kbd mark q s strong sub sup u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out when another of the same kind begins.
OPTIONAL_END = frozenset("p li dt dd tr td th option".split())
PAGE_FURNITURE = frozenset("nav footer aside form button header menu dialog fieldset".split())
ARTICLE = frozenset("article main".split())
#: Elements around the whole page, whose marks tell nothing about a block.
PAGE = frozenset("html body".split())
#: Share of a page's words outside links from which a marked element is the page's layout.
LAYOUT_SHARE = 0.8
#: Words in class, id and role names that mark what is not the article.
MARKED = frozenset(
    "ad ads advert advertisement adverts banner banners breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form header login masthead menu menus modal nav navbar navigation newsletter notice notices outbrain pagination popup promo promoted "
    "related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split())


@dataclass
class Block:
    """One run of text between block-level tags, and what is known about it."""

    text: str
    words: int
    linked: int
    marked: bool
    in_article: bool
    heading: bool


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space joined.

    The marks of the main article element and of those around it, such as a
    layout "with-sidebar", do not count for blocks in an article.  On a page
    without one, those around nearly the whole page do not count.
    """
    found: list[Block] = []
    # Tag, number of the element if it is marked, and number of the article if it is one, both from 1.
    open_tags: list[tuple[str, int, int]] = []
    marks: list[list[int]] = []
    # Whether it is an article or else a main element, its words outside links, and the marks on and around it.
    articles: list[tuple[bool, int, list[int]]] = []
    n_marked = 0
    named: set[int] = set()
    parts: list[str] = []
    linked = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            marks.append([m for _, m, _ in open_tags if m])
            inside = [a for _, _, a in open_tags if a]
            found.append(Block(text, text.count(" ") + 1, linked, bool(marks[-1]), bool(inside),
                               any(re.fullmatch("h[1-6]", t) for t, _, _ in open_tags)))
            for a in inside:
                kind, words, around = articles[a - 1]
                articles[a - 1] = kind, words + found[-1].words - linked, around
        linked = 0

    for piece in _PIECE.finditer(page):
        text = piece["text"]
        if text is not None:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked += len(text.split())
            continue
        tag = (piece["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if piece["end"] else 1
        if tag == "br":
            parts.append(" ")
            continue
        plain = tag in FORMATTING and not _HIDDEN.search(piece["attributes"])
        if tag in INLINE and (plain or piece["end"] or not _marks(piece["attributes"])):
            if piece["end"]:
                _pop(open_tags, tag, close)
            continue
        close()
        if piece["end"]:
            _pop(open_tags, tag, None)
        elif tag not in VOID and not piece["attributes"].endswith("/"):
            if tag in OPTIONAL_END and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            inside = any(a for _, _, a in open_tags)
            furniture = tag in PAGE_FURNITURE and not (tag == "header" and inside)
            marked = tag not in PAGE and (furniture or _marks(piece["attributes"]))
            n_marked += marked
            if marked and not furniture and not _HIDDEN.search(piece["attributes"]):
                named.add(n_marked)
            if tag in ARTICLE:
                articles.append((tag == "article", 0, [m for _, m, _ in open_tags if m] + [n_marked] * marked))
            open_tags.append((tag, n_marked * marked, len(articles) * (tag in ARTICLE)))
    close()
    around = set(max(articles, key=lambda a: a[:2])[2]) if articles else _layout(found, marks, named)
    for block, own in zip(found, marks, strict=True):
        if block.in_article or not articles:
            block.marked = not around.issuperset(own)
    return found


def _layout(found: list[Block], marks: list[list[int]], named: set[int]) -> set[int]:
    """Marks of ``named`` elements that hold nearly all words of a page, and its first heading if it has one."""
    held: Counter[int] = Counter()
    for block, own in zip(found, marks, strict=True):
        for m in own:
            held[m] += block.words - block.linked
    first = next((set(own) for block, own in zip(found, marks, strict=True) if block.heading), named)
    least = LAYOUT_SHARE * sum(b.words - b.linked for b in found)
    return {m for m in named & first if held[m] >= least}


def _marks(attributes: str) -> bool:
    if not attributes:
        return False
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    return bool(names and MARKED.intersection(re.split(r"[^a-z]+", names))) or bool(_HIDDEN.search(attributes))


def _pop(open_tags: list, tag: str, before) -> None:
    """Closes the innermost open ``tag`` with all that is open inside it; ignores an end tag without a start."""
    for i in range(len(open_tags) - 1, -1, -1):
        if open_tags[i][0] == tag:
            if before:
                before()
            del open_tags[i:]
            return


#: ``place``: 1 inside the article element, -1 outside it, 0 on a page that has none.
FEATURES = ("marked", "place", "words", "density", "heading", "words_before", "density_before", "words_after", "density_after")

#: Blocks labelled by hand: the features in order, then 1 for article text and 0 for the rest of a page.
#: Several values in a field stand for one block with each of them.
LABELLED = np.array([row for line in """
    0  1 1/8/90    0   0/1 1/60  0   1/60 0   1
    0  1 2/12      0   0   2     1   50   0   1
    0  1 2/12      0   0   50    0   2    1   1
    0  1 3/15      0   0   2     1   2    1   1
    0  1 30        0.4 0   20    0.1 25   0   1
    0  1 2/9       1   0   5/60  0   5/60 0   1
    0  1 2/4/9     1   0   3     1   2    1   0
    0  1 3         1   0   3     0.9 40   0   0
    0  1 3         1   0   40    0   3    0.9 0
    1  1 3/35/90   0   0   8/80  0   9/70 0   0
    1  1 8         0.5 1   30    0   45   0   0
    0 -1 5/25/70   0   0   5/80  0   6/80 0   0
    0 -1 2/9       1   0   2     1   1    1   0
    0 -1 6         0   1   0     0   60   0   0
    1 -1 1/12/60   0   0   3/60  0   0/80 0   0
    0  0 16/50/90  0   0   5/70  0   5/85 0   1
    0  0 18/60     0.1 0   3     1   3/50 0   1
    0  0 18/60     0   0   3/50  0   3    1   1
    0  0 24/80     0   0   2     1   2    1   1
    0  0 3/8       0   0   30/60 0   30/60 0  1
    0  0 3/8       0   1   3     1   40/66 0  1
    0  0 3/8       0   1   45    0   40/66 0  1
    0  0 2/7       0   0   0/5   0   0/5  0   0
    0  0 4/8       0   0/1 3     1   2    1   0
    0  0 7         0   0   40    0   0/4  0   0
    0  0 7         0   0   40    0   3    1   0
    0  0 2/5       1   0   4     1   6    1   0
    0  0 2/5       1   0   22/50 0   3    1   0
    0  0 2/5       1   0   3/50  1   0    0   0
    0  0 16/28     0.8 0   9/30  0.5 5    1   0
    1  0 4/20/55   0   0/1 2/70  0   3/90 0   0
""".strip().splitlines() for row in product(*(field.split("/") for field in line.split()))], float)


@dataclass
class Split:
    """A question of the tree: rows whose feature is at most ``limit`` go ``low``."""

    feature: int
    limit: float
    low: Split | float
    high: Split | float


def grow(rows: np.ndarray, depth: int = 8) -> Split | float:
    """A decision tree by Gini impurity over rows that end in a 0/1 label; a leaf is the share of ones."""
    labels = rows[:, -1]
    if depth == 0 or labels.min() == labels.max():
        return float(labels.mean())
    best = (np.inf, 0, 0.0)
    for f in range(rows.shape[1] - 1):
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= limit
            mixed = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (mixed, f, float(limit)))
    if not np.isfinite(best[0]):
        return float(labels.mean())
    _, f, limit = best
    low = rows[:, f] <= limit
    return Split(f, limit, grow(rows[low], depth - 1), grow(rows[~low], depth - 1))


@cache
def article_tree() -> Split | float:
    return grow(LABELLED)


def described(found: list[Block]) -> np.ndarray:
    """The features of each block of a page, in order."""
    inside = np.array([b.in_article for b in found], bool)
    place = np.where(inside, 1, -1) if inside.any() else np.zeros(len(found))
    own = np.array([(b.marked, 0, b.words, min(1.0, b.linked / b.words), b.heading) for b in found], float).reshape(-1, 5)
    own[:, 1] = place
    around = np.vstack([np.zeros((1, 2)), own[:, 2:4], np.zeros((1, 2))])
    return np.hstack([own, around[:-2], around[2:]])


def chosen(tree: Split | float, features: np.ndarray) -> np.ndarray:
    """Whether the tree takes each row for article text."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree >= 0.5)
    low = features[:, tree.feature] <= tree.limit
    out = np.empty(len(features), bool)
    out[low], out[~low] = chosen(tree.low, features[low]), chosen(tree.high, features[~low])
    return out


def main_text(page: str | None) -> str:
    """The article of a page, one block a line; empty for a null, empty or articleless page."""
    found = blocks(page or "")
    keep = chosen(article_tree(), described(found))
    return "\n".join(b.text for b, k in zip(found, keep, strict=True) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """``text`` and its length ``n_chars`` for each page (page_id, url, html), whatever else ``pages`` holds.

    Every row gives one row, repeated and null pages too.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(table_path(data_dir, "pages")))
