"""Main text of web pages: the page is cut into flat text blocks, and a small decision tree
tells the article's blocks from menus, notices, adverts, comments and other surroundings."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.bpe import text_slices

#: Comments and declarations, and tags with their attributes.  A quote opens a value only right
#: after ``=``.  A tag ends at ``>``, before the next ``<`` or with the page, so that no place is
#: read twice, however broken the page is.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>]*+))*+)>?""", re.S | re.I | re.X)
#: A slash that closes an element at once, and doesn't belong to the value of an attribute.
CLOSED = re.compile(r"""(?:^|[\s"'])/$""")
#: Elements whose content is no text, up to their own end tag or that of the page.
RAW = {x: re.compile(rf"</{x}[\s/>]|\Z", re.I) for x in "script style title textarea noscript iframe".split()}
#: Elements inside a line of text; every other one starts a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold one block and end where the next begins.
LINES = set("p li h1 h2 h3 h4 h5 h6 dt dd td th".split())
VOID = set("area base col embed hr input link meta param source track".split())
#: Elements that surround an article rather than belong to it.
OUTSIDE = set("nav aside footer form button select dialog menu".split())
#: Words that name such surroundings in a class or id, also several joined (``cookie-banner``) or
#: with a word for their form or place (``footer-links``).  Any other word makes it another name:
#: ``related-work`` may be a section of the article.
COMMENTS = set("comment comments disqus reply replies respond".split())
OUTSIDE_WORDS = COMMENTS | set("""ad ads advert adverts advertisement advertisements advertising banner sponsor sponsored promo promotion
    cookie cookies consent gdpr notice notices alert popup modal overlay sidebar sidebars rail widget widgets menu menus nav navbar
    navigation breadcrumb breadcrumbs toc pagination pager share sharing social related recommended newsletter subscribe subscription
    signup login search footer masthead skip""".split())
FORM_WORDS = set("""area bar bottom box button buttons column container content form global header inner item items js left link links list
    main outer page panel posts primary right secondary section site slot sticky thread top unit wrap wrapper""".split())
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: The labelled table, a page per row.  +n stands for n words of the article, -n for others.
LABELLED = """
<nav><a>-1</a><p><a>-2</a></nav><div class=ad>-9</div><article><h1>+8</h1><p>+60<p>+1<p>+3 <a>+2</a><p>+25</article><footer>-12</footer>
<header><h2>-3</h2></header><main><h1>+5</h1><p>+2<p>+90<p>+12<div class=share><a>-2</a></div></main><aside><p>-40<p>-6</aside>
<div class=cookie-notice><p>-35</div><article><p>+15<form><p>-8</form><p>+1<p>+45</article><div class=comments><p>-50<p>-7</div>
<article><h1>+4</h1><p><a>+5</a><p>+33<p>+9<p>+140</article><section class=related><p><a>-9</a><p><a>-6</a></section><footer><p>-30</footer>
<div><p><a>-1</a><p><a>-2</a><p><a>-1</a></div><div><h1>+7</h1><p>+50<p>+6<p>+80<p>+14</div><div><p><a>-3</a> -1<p>-4</div>
<p><a>-2</a><p><a>-4</a><p>+30<p>+75<p>+20 <a>+3</a><p>+48<p><a>-5</a><p>-3 <a>-3</a><p>-2
<div class=sidebar><p>-60<p>-20</div><div><p>+42<p>+22<p>+11<p>+66</div><div id=footer><p>-25 <a>-2</a></div>
+60
<p>+3
<p>+45<p>+5
<div>+80</div><div><a>-3</a></div>
<div><a>-2</a> <a>-1</a></div><p>+38
<td><a>-3</a><td><a>-1</a><td>+55<td>+35<td><a>-2</a><td>-2
<article><h1>+6</h1><p>+50<p>+20<p>+2</article>
<main><p>+40<p>+30<p>+1</main><footer><a>-2</a></footer>
<h1>+5</h1><p>+60<p>+2
<p>+70<p>+4<p>+3
<div><p>+50<p>+30<p>+2</div>
<div><h2>+4</h2><p>+35<p>+4</div><div><a>-2</a></div>
<h1>+3</h1><p>+1<p>+2
<p>+2<p>+33<p>+2<p>+1
"""
#: And marked articles of any three blocks, as short, long and linked ones all belong to them.
LABELLED += "\n".join(f"<article>{''.join(blocks)}</article>" for blocks in product(["<p>+2", "<p>+40", "<p><a>+3</a>"], repeat=3))
#: Labelled blocks that a leaf of the tree needs at least, so that no single page makes a rule.
LEAF_ROWS = 4


def surrounds(name: str) -> set[str]:
    """The words of a class or id if it names surroundings of an article as a whole."""
    words = {x for x in re.split(r"[-_\d]+", name) if x}
    return words if words & OUTSIDE_WORDS and words <= OUTSIDE_WORDS | FORM_WORDS else set()


def place(tag: str, attributes: str, outer: tuple[int, bool]) -> tuple[int, bool]:
    """Where an element's text stands: 1 in an article, -1 in its surroundings, 0 if nothing
    tells; and whether an article inside of it would still belong to the surroundings."""
    names = {x for found in NAMES.findall(attributes) for x in "".join(found).lower().split()} if tag not in ("html", "body") else set()
    words = set().union(*map(surrounds, names))
    if tag in OUTSIDE or words & COMMENTS or tag == "header" and outer[0] < 1:
        return -1, True
    if words:
        return -1, outer[1]
    if tag in ("article", "main") or names & {"article", "main"}:
        return (-1, True) if outer[1] else (1, False)
    return outer


def text_blocks(page: str) -> tuple[list[str], list[tuple[int, float, int]]]:
    """The page's texts in order, each with its words, the share of them in links, and place."""
    blocks: list[str] = []
    facts: list[tuple[int, float, int]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    open_elements: list[tuple[str, tuple[int, bool]]] = [("", (0, False))]
    open_count: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal parts, linked
        if words := html.unescape("".join(parts)).split():
            blocks.append(" ".join(words))
            facts.append((len(words), min(1.0, linked / len(words)), open_elements[-1][1][0]))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.split())

    while found := MARKUP.search(page, at):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in RAW and not found["close"]:
            at = RAW[tag].search(page, at).start()
            continue
        if not tag or tag in RAW:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not found["close"]
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        in_link = False
        if open_elements[-1][0] in LINES:
            open_count[open_elements.pop()[0]] -= 1
        if found["close"]:
            while open_count[tag]:
                last, _ = open_elements.pop()
                open_count[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID and not CLOSED.search(found["attributes"]):
            open_elements.append((tag, place(tag, found["attributes"], open_elements[-1][1])))
            open_count[tag] += 1
    add(page[at:])
    end_block()
    return blocks, facts


def features(facts: list[tuple[int, float, int]]) -> np.ndarray:
    """A row per block: place, then words and link density of itself, the one before and the one after."""
    rows = np.array([(0, 0.0, 0), *facts, (0, 0.0, 0)])
    return np.column_stack([rows[1:-1, 2], rows[1:-1, :2], rows[:-2, :2], rows[2:, :2]])


def grow(rows: np.ndarray, labels: np.ndarray, depth: int) -> tuple | bool:
    """A decision tree of (column, threshold, below, above), split where the two sides' labels
    are purest; a leaf is the label of most of its ``LEAF_ROWS`` or more rows."""
    majority = bool(2 * labels.sum() >= len(labels))
    if not depth or labels.all() or not labels.any():
        return majority
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, column] < threshold
            if min(below.sum(), len(rows) - below.sum()) < LEAF_ROWS:
                continue
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (below, ~below))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, threshold, below
    if best is None:
        return majority
    _, column, threshold, below = best
    return column, threshold, grow(rows[below], labels[below], depth - 1), grow(rows[~below], labels[~below], depth - 1)


def decide(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, threshold, below, above = tree
    return np.where(rows[:, column] < threshold, decide(below, rows), decide(above, rows))


@cache
def block_tree(labelled: str = LABELLED, depth: int = 5) -> tuple | bool:
    """The tree trained on a labelled table in the form of ``LABELLED``."""
    pages = [text_blocks(re.sub(r"([+-])(\d+)", lambda x: f"{x[1]} " * int(x[2]), row)) for row in labelled.strip().splitlines()]
    return grow(np.vstack([features(facts) for _, facts in pages]), np.array([x[0] == "+" for blocks, _ in pages for x in blocks]), depth)


def main_text(page: str, tree: tuple | bool) -> str:
    blocks, facts = text_blocks(page)
    return "\n".join(x for x, kept in zip(blocks, decide(tree, features(facts)), strict=True) if kept) if blocks else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """(id, the columns ``keep``, text): each page's main text.  Character references are decoded, white space inside
    a block becomes one blank, and blocks follow each other in page order, a line each.

    Pages are read whole.  A null or empty page, and one without main text, gives an empty
    text; broken markup is read as far as it goes.  Repeated rows give repeated results, and
    other columns are ignored."""

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = block_tree()
        for rows, texts in text_slices(batches):
            found = pa.array([main_text(x, tree) for x in texts], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), *rows.columns[2:], found], [x.name for x in schema])

    rows = pages.select(id_col, F.col(html_col).alias("html"), *keep)
    schema = T.StructType([rows.schema[0], *rows.schema[2:], T.StructField("text", T.StringType())])
    return rows.mapInArrow(extracted, schema)
