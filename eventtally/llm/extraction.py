"""Main text of web pages, from flat text blocks that a small decision tree keeps or drops.

A page is cut into blocks at block-level tags, ignoring nesting. The tree sees a block's word count
and link density, those of the blocks before and after it, and whether it lies in an element that
marks articles or one that marks page furniture. It is trained on the labelled blocks below.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import unpacked

#: Comments, elements whose content is no text, and tags. A missing end takes the rest of the page, except
#: that a title ends with its head. The end tag of head may be left out, so only what it holds is skipped.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|select|iframe)\b"
                   r".*?(?:</\1\s*>|\Z)|<title\b(?:(?:(?!<title\b).)*?</title\s*>|.*?(?=</head\b|<body\b|\Z))|<(/?)([a-z][a-z0-9]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*>",
                   re.I | re.S)
#: Starts of tags that need a ``>``; comments and elements without text can do without.
OPENING = re.compile(r"<(?!!--|(?:script|style|template|noscript|svg|textarea|select|iframe|title)\b)", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br".split())
CONTAINERS = set("article aside body div dialog footer form header main nav ol section table td ul".split())
ARTICLE = {"article", "main"}
FURNITURE = {"aside", "dialog", "footer", "form", "header", "nav"}
#: Words in the class, id or role of elements that hold no part of an article.
FURNITURE_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
                      "cookie cookies consent disclaimer footer header menu modal nav navbar navigation newsletter "
                      "notice notices popup promo promoted related share sidebar social sponsor sponsored subscribe "
                      "toolbar widget".split())
#: Names such as ``has-sidebar`` or ``no-ads`` tell what lies elsewhere on the page.
ELSEWHERE = {"has", "is", "no", "with", "without"}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "furniture")
#: Labelled blocks: the features in order, then 1 for main text. Link density runs from 0 to 1.
LABELLED = """
1 1.0  0 0.0  1 1.0  0 1  0
1 1.0  1 1.0  1 1.0  0 1  0
2 1.0  1 1.0  9 0.0  0 1  0
1 1.0  1 1.0  1 1.0  0 0  0
3 1.0  2 1.0  2 1.0  0 0  0
9 0.0  1 1.0  12 0.0  0 1  0
40 0.0  1 1.0  12 0.0  0 1  0
70 0.0  60 0.0  0 0.0  0 1  0
25 0.1  80 0.0  30 0.0  1 1  0
9 0.0  1 1.0  60 0.0  0 1  0
14 0.0  1 1.0  95 0.0  0 1  0
1 1.0  1 1.0  75 0.0  0 1  0
50 0.0  30 0.0  90 0.0  0 1  0
6 0.0  110 0.0  80 0.0  1 1  0
35 0.0  45 0.0  50 0.0  1 1  0
20 0.0  140 0.0  0 0.0  0 1  0
65 0.0  120 0.0  40 0.0  0 1  0
12 0.0  9 0.0  60 0.0  1 0  1
60 0.0  12 0.0  70 0.0  1 0  1
1 0.0  60 0.0  45 0.0  1 0  1
3 0.0  1 0.0  2 0.0  1 0  1
2 0.0  9 0.0  8 0.0  1 0  1
30 0.3  50 0.0  40 0.1  1 0  1
5 1.0  50 0.0  40 0.0  1 0  1
8 0.0  80 0.0  0 0.0  1 0  1
55 0.0  70 0.0  9 0.0  1 0  1
14 0.0  40 0.0  3 0.0  1 0  1
2 0.0  4 0.0  11 0.0  1 0  1
1 0.0  1 0.0  4 0.0  1 0  1
28 0.0  5 0.0  1 0.0  1 0  1
110 0.0  130 0.0  15 0.0  1 0  1
16 0.9  22 0.0  18 0.0  1 0  1
12 0.0  30 0.9  40 0.8  1 0  1
45 0.2  6 1.0  9 1.0  1 0  1
3 0.0  5 1.0  7 1.0  1 0  1
1 0.0  2 1.0  2 1.0  1 0  1
80 0.0  3 1.0  5 1.0  0 0  1
60 0.1  8 1.0  2 0.9  0 0  1
90 0.0  8 0.0  120 0.0  0 0  1
120 0.1  90 0.0  35 0.0  0 0  1
35 0.0  120 0.1  6 0.0  0 0  1
22 0.0  70 0.0  55 0.1  0 0  1
7 0.0  4 1.0  80 0.0  0 0  1
6 0.0  65 0.0  90 0.0  0 0  1
4 0.0  90 0.0  65 0.0  0 0  1
50 0.0  0 0.0  55 0.0  0 0  1
70 0.0  0 0.0  40 0.0  0 0  1
60 0.1  55 0.0  0 0.0  0 0  1
35 0.0  45 0.0  0 0.0  0 0  1
90 0.0  0 0.0  0 0.0  0 0  1
4 0.0  7 0.0  5 0.0  0 0  0
3 0.0  2 0.0  9 0.0  0 0  0
9 0.0  6 0.0  4 0.0  0 0  0
2 0.0  0 0.0  5 0.0  0 0  0
11 0.0  3 0.0  8 0.2  0 0  0
6 0.0  2 1.0  3 1.0  0 0  0
5 0.0  6 0.0  2 0.5  0 0  0
8 0.1  35 0.0  3 1.0  0 0  0
4 0.0  3 1.0  0 0.0  0 0  0
30 0.8  5 1.0  7 0.9  0 0  0
45 0.7  30 0.8  60 0.0  0 0  0
18 0.6  90 0.0  20 0.7  0 0  0
"""


@dataclass(frozen=True)
class Node:
    """Blocks with ``feature`` up to ``limit`` go to ``low``; a leaf only has a ``verdict``."""

    verdict: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def keeps(self, block: list[float]) -> bool:
        node = self
        while node.low is not None:
            node = node.low if block[node.feature] <= node.limit else node.high
        return node.verdict


def train(rows: list[list[float]], depth: int = 5, least: int = 3) -> Node:
    """A binary decision tree over rows that end with their label, split by Gini impurity.

    No leaf has fewer than ``least`` rows.
    """
    good = sum(r[-1] for r in rows)
    leaf = Node(2 * good >= len(rows))
    if depth == 0 or good in (0, len(rows)):
        return leaf

    def impurity(part: list[list[float]]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = (impurity(rows) - 1e-9, -1, 0.0)
    for f in range(len(rows[0]) - 1):
        values = sorted({r[f] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            parts = [r for r in rows if r[f] <= limit], [r for r in rows if r[f] > limit]
            if min(map(len, parts)) < least:
                continue
            best = min(best, (impurity(parts[0]) + impurity(parts[1]), f, limit))
    if best[1] < 0:
        return leaf
    _, f, limit = best
    return Node(leaf.verdict, f, limit, train([r for r in rows if r[f] <= limit], depth - 1, least),
                train([r for r in rows if r[f] > limit], depth - 1, least))


def labelled_blocks() -> list[list[float]]:
    return [list(map(float, line.split())) for line in LABELLED.strip().splitlines()]


def _role(tag: str, attributes: str) -> str:
    """``article``, ``furniture`` or neither."""
    if tag in FURNITURE:
        return "furniture"
    if tag in ARTICLE:
        return "article"
    for match in NAMED.finditer(attributes) if tag != "body" else ():
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = re.split(r"[^a-z]+", name)
            if words[0] not in ELSEWHERE and FURNITURE_WORDS.intersection(words):
                return "furniture"
    return ""


def blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """Text, words, link density, in an article, in furniture: of each block with text, in page order."""
    found, parts, linked, in_link, at = [], [], 0, False, 0
    inside: list[tuple[str, str]] = []

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split() if parts else []
        if words:
            roles = {role for _, role in inside}
            found.append((" ".join(words), len(words), min(1.0, linked / len(words)), "article" in roles,
                          "furniture" in roles))
        parts.clear()
        linked = 0

    # Behind the last ">" no tag ends. Looking for its end again from every "<" would take too long.
    last = page.rfind(">") + 1
    for token in TOKEN.finditer(page[:last] + OPENING.sub(" ", page[last:])):
        if token.start() > at:
            parts.append(page[at:token.start()])
            linked += len(parts[-1].split()) if in_link else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            close()
            if tag in CONTAINERS and not token[2]:
                inside.append((tag, _role(tag, token[4])))
            elif tag in CONTAINERS and any(t == tag for t, _ in inside):
                while inside.pop()[0] != tag:
                    pass
    parts.append(page[at:])
    close()
    return found


def main_text(page: str | None, tree: Node) -> str:
    """The kept blocks, one a line; empty if the page is null or has none."""
    found = blocks(page or "")
    size = [(0, 0.0), *((b[1], b[2]) for b in found), (0, 0.0)]
    return "\n".join(b[0] for k, b in enumerate(found)
                     if tree.keeps([*size[k + 1], *size[k], *size[k + 2], float(b[3]), float(b[4])]))


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replaces the page's markup by its main ``text``.

    Character references are decoded once, white space in a block becomes one blank, and blocks are
    joined by line feeds. A null or empty page, or one of nothing but furniture, gives an empty text.
    Equal pages give equal texts. An input column ``text`` is replaced.
    """
    tree = train(labelled_blocks())

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, tree) for page in column], dtype=object)

    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != html_col)).alias("row"),
                        texts(F.col(html_col)).alias("text"))
    return unpacked(rows, "text")
