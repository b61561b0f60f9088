"""Main text of web pages: flat text blocks, judged by length, links and neighbours.

A page is cut into blocks at its block-level tags. Each block is described by
its number of words and share of link text, the same of its neighbours, and
what the tags around it are named. A decision tree trained on a small labelled
table (``labelled_pages``) says which blocks are main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adreach.llm.labelled_pages import PAGES
from adreach.llm.texts import with_text_columns

# Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|textarea|select|button|iframe|object|svg|math|canvas"
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
# Drawings may close themselves; an option ends where the next one, its list or any block starts or ends.
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^>\"'/]|\"[^\"]*\"|'[^']*'|/(?!>))*+/>"
    rf"|<option\b{ATTRIBUTES}>.*?(?=</?(?:option|optgroup|select|datalist|{'|'.join(sorted(BLOCKS))})\b|\Z)"
    rf"|<({HIDDEN})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})>|</?[a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
HOLDERS = frozenset("article aside body details dialog div dl fieldset figure footer form header html main menu nav ol "
                    "section table td ul".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BESIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Names that only a part beside the main text has, never a wrapper around it.
APART_WORDS = frozenset("comment comments disqus newsletter related replies respond".split())
MAIN_WORDS = frozenset("article body content entry main post story text".split())


@dataclass
class Block:
    """One block: its text, and its words, linked share, and whether beside or within the main part."""

    text: str
    words: int
    linked: float
    beside: bool
    within: bool
    tag: str


@dataclass
class Holder:
    """An element that holds blocks: whether its tag or names put it beside the main part, or make it the main part.

    ``layout`` marks those beside it only by a form tag or a layout name, which may also stand on a wrapper of the whole page.
    """

    tag: str
    parent: int
    beside: bool = False
    layout: bool = False
    main: bool = False
    within: bool = False
    words: int = 0


def holder(tag: str, attributes: str, parent: int, within: bool) -> Holder:
    """The holder that an opening tag starts, given whether its parent is within the main part."""
    named = {w for found in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower())} if attributes else set()
    if tag in ("html", "body"):
        return Holder(tag, parent, within=within)
    apart = bool(named & APART_WORDS)
    part = tag in ("article", "main")
    main = part or bool(named & MAIN_WORDS)
    by_name = bool(named & BESIDE_WORDS) and not named & MAIN_WORDS and (apart or not part)
    by_tag = tag in BESIDE_TAGS and not (tag == "header" and within)
    return Holder(tag, parent, by_name or by_tag, not apart and (tag == "form" or not by_tag),
                  main and not named & BESIDE_WORDS or part and not apart, within or main)


def sides(holders: list[Holder]) -> list[bool]:
    """Whether each holder lies beside the main part.

    A form or a layout name around the main part itself, or around most of a
    page that has no other main part, is a wrapper and puts nothing aside.
    """
    words = [h.words for h in holders]
    for i in range(len(holders) - 1, 0, -1):
        words[holders[i].parent] += words[i]
    # Per holder: 0 free, 1 beside by layout only, 2 beside for certain.
    state = [0] * len(holders)
    for i, h in enumerate(holders[1:], 1):
        state[i] = max(state[h.parent], (1 if h.layout else 2) if h.beside else 0)
    mains = [i for i, h in enumerate(holders) if h.main and state[i] < 2 and words[i]]
    around: set[int] = set()
    if not any(state[i] == 0 for i in mains):
        at = max(mains, key=lambda i: (holders[i].tag in ("article", "main"), words[i]), default=0)
        if holders[at].tag in ("article", "main"):
            while at:
                around.add(at)
                at = holders[at].parent
        around |= {i for i, n in enumerate(words) if 2 * n > words[0]}
    out = [False] * len(holders)
    for i, h in enumerate(holders[1:], 1):
        out[i] = out[h.parent] or h.beside and not (h.layout and i in around)
    return out


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order; empty ones are left out."""
    out: list[Block] = []
    holders, places = [Holder("", 0)], []
    stack = [0]
    open_at: dict[str, list[int]] = defaultdict(list)  # per tag, the depths at which it is open
    pieces: list[str] = []
    linked, in_link, opened = 0, 0, ""

    def close() -> None:
        nonlocal linked
        words = unescape("".join(pieces)).split() if pieces else []
        if words:
            inside = holders[stack[-1]]
            inside.words += max(0, len(words) - linked)
            places.append(stack[-1])
            out.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), False, inside.within, opened))
        pieces.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if in_link:
            linked += len(text.split())

    at = 0
    for found in TAG.finditer(html):
        if found.start() > at:
            take(html[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if name == "a":
            in_link = 0 if found[2] else 1
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            close()
            opened = "" if found[2] else found[0]
            if name in HOLDERS:
                in_link = 0
                if not found[2]:
                    holders.append(holder(name, found[4], stack[-1], holders[stack[-1]].within))
                    open_at[name].append(len(stack))
                    stack.append(len(holders) - 1)
                elif open_at[name]:
                    depth = open_at[name][-1]
                    for ended in stack[depth:]:
                        open_at[holders[ended].tag].pop()
                    del stack[depth:]
    take(html[at:])
    close()
    beside = sides(holders)
    for block, place in zip(out, places):
        block.beside = beside[place]
    return out


def features(found: list[Block]) -> list[tuple[float, ...]]:
    """What the tree sees of each block: its surroundings, its own numbers, and its neighbours'."""
    around = [(0, 0.0), *((b.words, b.linked) for b in found), (0, 0.0)]
    return [(float(b.beside), float(b.within), *around[i + 1], *around[i], *around[i + 2]) for i, b in enumerate(found)]


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree by least Gini impurity: a share of main text, or (feature, threshold, low, high)."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < threshold
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(threshold), low)
    if best is None:
        return share
    _, feature, threshold, low = best
    return feature, threshold, fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1)


@cache
def main_text_tree():
    """The tree trained on the labelled pages, whose main blocks carry the attribute ``data-main``."""
    rows, labels = [], []
    for page in PAGES:
        found = blocks(page)
        rows += features(found)
        labels += ["data-main" in b.tag for b in found]
    return fit_tree(np.array(rows), np.array(labels, float))


def is_main(tree, row: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] < tree[1] else tree[3]
    return tree >= 0.5


def main_text(html: str) -> str:
    """The main text of a page: its main blocks joined by line breaks, empty if it has none."""
    found = blocks(html)
    tree = main_text_tree()
    return "\n".join(b.text for b, row in zip(found, features(found)) if is_main(tree, row))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``main_text`` of the whole page; null, empty or unreadable html gives the empty string."""

    def make():
        return lambda texts: [pa.array([main_text(page) for page in texts.to_pylist()], pa.string())]

    return with_text_columns(pages, html, make, "main_text string")
