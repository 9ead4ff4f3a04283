"""Extract the main text of web pages with a graphical model over the element tree.

Every block element is a node that is main text or not.  A node's own evidence
is its tag, its class and id words, how long its text is and how much of it is
links.  Parent and child influence each other through a potential, which is
stronger for a child whose tag and names say nothing.  Messages passed up the
tree and down again (sum-product) give each node's probability.
Both kinds of potentials are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebell.functions.tags import RAW_ELEMENTS, tokens
from wirebell.functions.arrow import map_rows
from wirebell.llm.common import text_or_empty
from wirebell.llm.markup_pages import labelled_pages

ATTRIBUTE = re.compile(r"""(class|id|role|data-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME = re.compile(r"[a-z]+|[0-9]+")

#: Elements whose contents are never text of the page.
SILENT = {"script", "style", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "title", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand inside a line of text; every other element begins a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: An opening tag ends open elements of these kinds, up to the enclosing element of the second set.
ENDS = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"}),
}
#: Elements as common in main text as around it; they say nothing by themselves.
ANYWHERE = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot",
            "tr", "td", "th", "caption"}
#: Odds that a page holds nothing but main text.
ROOT = 0.02
CLOSES_P = ({"p"}, {"td", "th", "li", "dd", "table", "button", "object"})


@dataclass
class Node:
    """A block element: its evidence, and its parent's place in the list of nodes."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    label: int | None = None
    letters: int = 0
    linked: int = 0


@dataclass
class Page:
    """Block elements in page order, and runs of text with the node that holds each."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def read_page(html: str) -> Page:
    """Build the tree of block elements; unclosed and stray tags are handled as browsers do."""
    page, at, run, links = Page(), 0, [], 0
    nodes, silent = page.nodes, None
    opened: dict[str, list[int]] = defaultdict(list)  # places of the open elements, by tag

    def end_block():
        text = " ".join("".join(run).split())
        if text:
            page.blocks.append((at, text))
            nodes[at].letters += len(text)
        run.clear()

    def leave(place: int):
        """Close the open element at ``place`` and all in it."""
        nonlocal at
        while at >= place:
            opened[nodes[at].tag].pop()
            at = nodes[at].parent

    for kind, tag, written in tokens(html):
        if silent:
            if kind == "end" and tag == silent:
                silent = None
        elif kind == "text" or kind == "raw" and tag not in SILENT:
            text = unescape(written) if kind == "text" else written
            run.append(text)
            nodes[at].linked += len(text.strip()) * links
        elif kind == "end":
            if tag == "a":
                links = 0
            elif tag not in INLINE and opened[tag]:
                end_block()
                leave(opened[tag][-1])
                links = 0
        elif kind != "start" or tag in RAW_ELEMENTS:
            continue
        elif tag == "br":
            run.append(" ")
        elif tag in SILENT:
            silent = None if tag == "svg" and written.endswith("/") else tag
        elif tag == "a":
            links = 1
        elif tag == "hr":
            end_block()
        elif tag not in INLINE and tag not in VOID:
            end_block()
            ended, within = ENDS.get(tag, CLOSES_P)
            around = max(opened[name][-1] if opened[name] else 0 for name in within)
            for name in ended:
                while opened[name] and opened[name][-1] > around:
                    leave(opened[name][-1])
            found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(written)} if written else {}
            label = found.pop("data-label", None)
            names = tuple(NAME.findall(" ".join(found.values()).lower()))
            nodes.append(Node(tag, at, names, label and int(label)))
            at, links = len(nodes) - 1, 0
            opened[tag].append(at)
    end_block()
    return page


def marks(node: Node) -> list[str]:
    """What a node is called."""
    found = [f"name {name}" for name in node.names]
    return found if node.tag in ANYWHERE else [*found, f"tag {node.tag}"]


def sizes(node: Node) -> list[str]:
    """How long a node's own text is, and how much of it is links."""
    if not node.letters:
        return []
    return [f"letters {min(4, int(math.log2(node.letters)) // 2)}", f"links {round(3 * min(1, node.linked / node.letters))}"]


@dataclass(frozen=True)
class PageModel:
    """Log odds of each piece of evidence; parent-child potentials, by whether the child has known marks."""

    odds: dict[str, float]
    potential: tuple[tuple[tuple[float, ...], ...], ...]

    def probabilities(self, nodes: list[Node]) -> list[float]:
        """Probability of every node to be main text, by one pass up the tree and one down."""
        size, odds = len(nodes), self.odds
        known = [[odds[mark] for mark in marks(node) if mark in odds] for node in nodes]
        tables = [self.potential[bool(found)] for found in known]
        own = [math.exp(max(-30.0, min(30.0, sum(found) + sum(odds.get(e, 0.0) for e in sizes(node)))))
               for found, node in zip(known, nodes)]
        own[0] = ROOT
        # ratios main : other; children always follow their parents in the list
        below, upward = own[:], [1.0] * size
        for k in range(size - 1, 0, -1):
            r, table = below[k], tables[k]
            upward[k] = (table[1][0] + table[1][1] * r) / (table[0][0] + table[0][1] * r)
            below[nodes[k].parent] = min(1e30, max(1e-30, below[nodes[k].parent] * upward[k]))
        belief = below[:]
        for k in range(1, size):
            r, table = belief[nodes[k].parent] / upward[k], tables[k]
            down = (table[0][1] + table[1][1] * r) / (table[0][0] + table[1][0] * r)
            belief[k] = min(1e30, max(1e-30, below[k] * down))
        return [b / (1 + b) for b in belief]


def fit_pages(pages: Iterable[str]) -> PageModel:
    """Count potentials on pages whose elements carry ``data-label``; inner elements inherit it.

    Tags and names are counted where a label is given, since inner elements
    look alike everywhere; length and links are counted on all.
    """
    marked, sized = (Counter(), Counter()), (Counter(), Counter())
    pairs, given, totals = [[[1.0, 1.0], [1.0, 1.0]] for _ in range(2)], [1, 1], [1, 1]
    for html in pages:
        nodes = read_page(html).nodes
        for node in nodes[1:]:
            above = nodes[node.parent]
            if node.label is not None or above.label is None:
                given[node.label or 0] += 1
                marked[node.label or 0].update(marks(node))
            else:
                node.label = above.label
            pairs[bool(marks(node))][above.label or 0][node.label or 0] += 1
            totals[node.label or 0] += 1
            sized[node.label or 0].update(sizes(node))
    odds = {}
    for (around, main), of, unseen in ((marked, given, 0.0005), (sized, totals, 0.01)):
        for sign in around | main:
            odds[sign] = math.log(main[sign] / of[1] + unseen) - math.log(around[sign] / of[0] + unseen)
    return PageModel(odds, tuple(tuple(tuple(n / sum(row) for n in row) for row in table) for table in pairs))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return fit_pages(labelled_pages())


def main_blocks(html: str, model: PageModel) -> list[str]:
    page = read_page(html)
    chance = model.probabilities(page.nodes)
    return [text for node, text in page.blocks if chance[node] > 0.5]


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url",
                 model: PageModel | None = None) -> DataFrame:
    """One row per input row: the page's main text, its blocks in page order joined by line breaks.

    White space inside a block becomes one space.  Null or empty pages and
    pages without main text give the empty text.  Repeated rows give repeated
    results.  ``n_chars`` counts code points.
    """
    model = model or default_model()

    def make():
        def apply(batch):
            texts = ["\n".join(main_blocks(html, model)) for html in batch.column("html").to_pylist()]
            return {"id": batch.column("id"), "url": batch.column("url"), "text": texts, "n_chars": list(map(len, texts))}

        return apply

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), text_or_empty(html_col).alias("html"))
    kind = pages.schema[id_col].dataType.simpleString()
    return (map_rows(source, "html", make, f"id {kind}, url string, text string, n_chars long")
            .withColumnRenamed("id", id_col).withColumnRenamed("url", url_col))
