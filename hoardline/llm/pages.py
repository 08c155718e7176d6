"""Main text of web pages from flat text blocks.

A page becomes a list of blocks, each the text between two block-level tags.  A small
decision tree keeps or drops a block by its number of words and the share of them inside
links, the same two figures of its neighbours, and where it stands: inside a part that
its tag or class marks as page furniture, and inside the page's article element.  A form or
layout element around the main article, or around most of a page, is no furniture itself.

The tree is trained on the labelled blocks below each time a job starts; it takes
milliseconds.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled blocks: words, link share, words and link share of the block before, of the block
#: after, furniture (0/1), place (1 in the article, 0 outside it, 0.5 on a page without one), keep (0/1).
LABELLED_BLOCKS = """
8 0.0 0 0.0 60 0.0 0 1 1
60 0.0 8 0.0 45 0.0 0 1 1
1 0.0 50 0.0 30 0.0 0 1 1
2 0.0 4 0.0 1 0.0 0 1 1
4 1.0 30 0.0 25 0.0 0 1 1
30 0.2 12 0.1 0 0.0 0 1 1
120 0.0 1 1.0 12 0.0 0 1 1
3 0.0 1 1.0 9 0.0 0 1 1
14 0.5 20 0.0 16 0.3 0 1 1
1 0.0 0 0.0 0 0.0 0 1 1
12 0.0 40 0.0 80 0.0 1 1 0
45 0.1 30 0.0 2 0.0 1 1 0
3 0.7 60 0.0 1 1.0 1 1 0
25 0.0 50 0.0 25 0.0 1 1 0
1 1.0 0 0.0 1 1.0 1 0 0
1 1.0 1 1.0 1 1.0 1 0 0
2 1.0 1 1.0 9 0.0 1 0 0
9 0.0 1 1.0 7 0.0 1 0 0
60 0.0 1 1.0 7 0.0 1 0 0
15 0.0 60 0.0 0 0.0 1 0 0
90 0.1 40 0.0 3 0.0 1 0 0
12 0.0 5 1.0 8 0.0 0 0 0
40 0.0 8 0.0 30 0.0 0 0 0
3 1.0 9 0.0 60 0.0 0 0 0
80 0.0 3 0.0 0 0.0 0 0 0
1 1.0 1 1.0 1 1.0 1 0.5 0
30 0.0 1 1.0 6 0.0 1 0.5 0
60 0.1 50 0.0 2 0.5 1 0.5 0
10 0.0 80 0.0 0 0.0 1 0.5 0
60 0.0 7 0.0 45 0.0 0 0.5 1
45 0.1 60 0.0 30 0.0 0 0.5 1
25 0.0 40 0.0 3 1.0 0 0.5 1
14 0.0 1 1.0 50 0.0 0 0.5 1
7 0.0 2 1.0 60 0.0 0 0.5 1
5 0.0 40 0.0 55 0.0 0 0.5 1
2 0.0 35 0.0 70 0.0 0 0.5 1
12 0.0 0 0.0 0 0.0 0 0.5 1
20 0.9 1 1.0 5 1.0 0 0.5 0
2 1.0 2 1.0 3 1.0 0 0.5 0
3 1.0 40 0.0 2 1.0 0 0.5 0
4 0.8 3 1.0 60 0.0 0 0.5 0
12 0.7 60 0.0 9 0.8 0 0.5 0
"""

# Elements whose content is never text of the page.  A head is not among them: its end tag may
# be missing, and all that it can hold is silent or void.
# Raw ones reach to the end of the page when they are left open; the others then hold ordinary content.
_RAW = "script style noscript iframe title textarea".split()
_SILENT = "template svg object canvas select math".split()
# Elements that hold page furniture, apart from a header inside the article.
_FURNITURE = set("nav header footer aside form button dialog menu fieldset".split())
# Words in a class, id or role that mark page furniture.
_MARKS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice notices popup promo
promoted related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar
widget complementary contentinfo alert discussion reactions""".split())
# With these, the marks name a part of the page even where an id usually names a chapter of the text.
_PARTS = set("""area bar block box button buttons container content count field group icon icons inner item items link
links list outer panel post posts section slot stories story thread top bottom unit wrap wrapper articles""".split())
# Furniture that can hold articles or long texts other than the page's own.
_APART = set("nav header footer aside button dialog menu".split())
_APART_MARKS = set("""ad ads advert adverts advertisement advertising comment comments consent cookie cookies discussion
disqus modal popup promo promoted reactions related replies reply respond sponsor sponsored""".split())
# Elements that do not end a text block.
_INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark output q ruby
rt rp s samp small span strike strong sub sup time tt u var wbr input picture source audio video""".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of the same name.
_ITEMS = set("p li dt dd tr td th option".split())

_TAG = re.compile(
    r"<!--(?:.*?-->|.*\Z)|<(?P<raw>" + "|".join(_RAW) + r")(?=[\s/>])(?:.*?</(?P=raw)\s*>|.*\Z)"
    r"|<(?:svg|math)(?:\s(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)?(?<=/)>|<(?P<silent>" + "|".join(_SILENT) + r")(?=[\s/>]).*?</(?P=silent)\s*>"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S)
_MARKED = re.compile(r"""(?:\A|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_ID = re.compile(r"""(?:\A|(?<=\s))id\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_HIDDEN = re.compile(r"(?:\A|\s)hidden(?:\s|=|/|\Z)|display\s*:\s*none", re.I)


def _marks(attrs: str) -> set[str]:
    return {w for value in _MARKED.findall(attrs) for w in re.split(r"[^a-z]+", value.lower())}


def _names_text(name: str, attrs: str, in_article: bool) -> bool:
    """Whether an id only names a piece of the text, such as a chapter on related work or search methods."""
    found = _ID.search(attrs)
    words = set(re.split(r"[^a-z]+", found[1].lower())) - {""} if found else set()
    return bool(words) and (name in _HEADINGS or in_article and not words <= _MARKS | _PARTS)


def _is_furniture(name: str, attrs: str, in_article: bool) -> bool:
    if name in _FURNITURE and not (name == "header" and in_article):
        return True
    if not attrs or "=" not in attrs and "hidden" not in attrs.lower():
        return False
    if name in ("head", "body", "html", "main", "article"):
        return False
    named = _ID.sub(" ", attrs) if _names_text(name, attrs, in_article) else attrs
    return not _marks(named).isdisjoint(_MARKS) or bool(_HIDDEN.search(attrs))


def _wrappers(blocks: list[tuple[str, int, int, tuple[int, ...], int]], articles: list[tuple[tuple[int, ...], bool]],
              furniture: list[tuple[str, bool]]) -> set[int]:
    """Furniture elements that wrap the page's main article, or most of a page without one.

    The main article has the most words that no furniture inside it holds, and more than
    the text outside articles and furniture.
    """
    words, direct, holders = Counter(), Counter(), set()
    for _, n, _, around, article in blocks:
        direct[around] += n
        holders.update(a for a, b in zip(around, around[1:]) if furniture[b][0] != "button")
        if around == articles[article][0] and articles[article][1]:
            words[article] += n
    main = max(words, key=words.get, default=0)
    if main:
        return set(articles[main][0])
    around, most = max(direct.items(), key=lambda d: d[1])
    wide = around and around[-1] in holders and all(furniture[f][1] for f in around) and 2 * most > direct.total()
    return set(around) if wide else set()


def text_blocks(page: str) -> list[tuple[str, int, int, int, int]]:
    """Blocks of a page in order: text, words, words in links, furniture (0/1), inside the article (0/1)."""
    blocks, parts, linked = [], [], []
    stack: list[tuple[str, tuple[int, ...], int]] = []  # name, numbers of the furniture around, number of the article
    furniture: list[tuple[str, bool]] = []  # name, whether it can wrap the page's own text
    articles: list[tuple[tuple[int, ...], bool]] = [((), True)]  # furniture around, whether it can be the main one
    around, article, link = (), 0, False

    def close_block() -> None:
        if parts:
            words = html.unescape("".join(parts)).split()
            if words:
                inside = min(len(words), len(html.unescape(" ".join(linked)).split()))
                blocks.append((" ".join(words), len(words), inside, around, article))
            parts.clear()
            linked.clear()

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            if link:
                linked.append(parts[-1])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "a":
                link = not tag["close"]
            elif name == "br":
                parts.append(" ")
            if name in _VOID or not tag["close"] and not tag["attrs"]:
                continue
            if not tag["close"] and not _is_furniture(name, tag["attrs"], article > 0):
                continue
            if tag["close"] and not any(name == s[0] for s in stack):
                continue
        close_block()
        if name in _VOID:
            continue
        if tag["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        else:
            if stack and name in _ITEMS and stack[-1][0] == name or stack and stack[-1][0] == "p" and name not in _INLINE:
                stack.pop()
            around, article = stack[-1][1:] if stack else ((), 0)
            if _is_furniture(name, tag["attrs"], article > 0):
                around += (len(furniture),)
                furniture.append((name, name not in _APART and _marks(tag["attrs"]).isdisjoint(_APART_MARKS)))
            elif name in ("article", "main"):
                article = len(articles)
                articles.append((around, name == "main" or all(furniture[f][1] for f in around)))
            stack.append((name, around, article))
        around, article = stack[-1][1:] if stack else ((), 0)
        link = link and name in _INLINE
    if at < len(page):
        parts.append(page[at:])
    close_block()
    wrappers = _wrappers(blocks, articles, furniture) if furniture and blocks else set()
    return [(text, n, inside, int(not wrappers.issuperset(around)), int(article > 0)) for text, n, inside, around, article in blocks]


def block_features(blocks: list[tuple[str, int, int, int, int]]) -> np.ndarray:
    """The tree's eight figures for every block."""
    own = np.array([(b[1], b[2] / b[1]) for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    has_article = any(b[4] and not b[3] for b in blocks)
    return np.column_stack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), [b[3] for b in blocks],
                            [b[4] if has_article else 0.5 for b in blocks]])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree by Gini impurity: (feature, bound, at most, above), or the share of 1s at a leaf."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for bound in (values[:-1] + values[1:]) / 2:
            left = x[:, f] <= bound
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[left], y[~left]))
            if impurity < best[0] - 1e-9:
                best = (impurity, f, bound)
    if best[1] is None:
        return float(y.mean())
    left = x[:, best[1]] <= best[2]
    return best[1], float(best[2]), grow_tree(x[left], y[left], depth - 1), grow_tree(x[~left], y[~left], depth - 1)


def judge(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """The tree's answer for every row."""
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, bound, low, high = tree
    return np.where(x[:, feature] <= bound, judge(low, x), judge(high, x))


def trained_tree(labelled: str = LABELLED_BLOCKS) -> tuple | float:
    rows = np.array([line.split() for line in labelled.strip().splitlines()], dtype=float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def main_text(page: str | None, tree: tuple | float) -> str:
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return "\n".join(b[0] for b, keep in zip(blocks, judge(tree, block_features(blocks)) >= 0.5) if keep)


def extract_main_text(pages: DataFrame, page: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``name``, in place of ``page``.

    A null or empty page, or one of furniture alone, gives an empty text.
    """
    tree = trained_tree()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p, tree) for p in batch], dtype=object)

    return pages.withColumn("_main", extract(F.col(page))).drop(*{page, name}).withColumnRenamed("_main", name)
