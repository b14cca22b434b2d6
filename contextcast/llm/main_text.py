"""Extract the main text of web pages with boosted trees over DOM nodes.

Each element is described by its kind, depth, attribute words, the density of text
and links in its subtree, and its siblings. Boosted trees give the log odds that it
belongs to, or holds, the article. Decoding is hierarchical: dropping an element
drops all below it, and of all such choices the likeliest for the whole page is
taken, so an article is never kept inside a dropped menu.

The trees are fitted once per job on page layouts generated here, whose main text
is known: menus, headers, footers, sidebars, notices, adverts, forms and comments
around articles. Half of the articles are marked by semantic elements or class names,
the others lie in plain blocks, tables or the bare body.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.llm.boosting import BoostedTrees
from contextcast.llm.common import read, with_columns
from contextcast.llm.dom import INLINE, Node, Page, joined
from contextcast.session import ship_package

#: Words in class, id and role attributes by the part of a page that they mark.
PARTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager tabs".split(),
    "header": "header masthead topbar banner logo".split(),
    "footer": "footer bottom copyright legal colophon contentinfo".split(),
    "sidebar": "sidebar aside widget related recommended trending popular complementary".split(),
    "notice": "notice cookie cookies consent gdpr alert popup modal newsletter subscribe paywall".split(),
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo".split(),
    "form": "form login signup search contact".split(),
    "comments": "comment comments reply replies respond discussion disqus".split(),
    "share": "share social sharing follow".split(),
    "article": "article content main post entry story body text prose".split(),
}
#: Elements that never show text of the page.
HIDDEN = frozenset("head script style noscript template textarea title iframe select button svg object".split())
KINDS = [("p",), ("h1", "h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "li", "dl", "dt", "dd"), ("table", "tr", "td", "th"),
         ("div", "section"), ("article", "main"), ("nav",), ("header",), ("footer",), ("aside",), ("form",), tuple(INLINE)]


#: Bits for the kind of an element and for each part that attribute words can name.
KIND_BITS = {tag: 1 << i for i, kind in enumerate(KINDS) for tag in kind}
WORD_BITS = {word: 0 for words in PARTS.values() for word in words}
for i, words in enumerate(PARTS.values()):
    for word in words:
        WORD_BITS[word] |= 1 << len(KINDS) + i
BITS = np.arange(len(KINDS) + len(PARTS))
#: Pages that say where their article is are read differently from those that don't.
NAMES_ARTICLE = KIND_BITS["article"] | WORD_BITS["article"]


def features(page: Page) -> np.ndarray:
    """A row of numbers for every node of ``page``."""
    nodes, root = page.nodes, page.nodes[0]
    n = len(nodes)
    text, links, tags, depth, marks, above = [0] * n, [0] * n, [1] * n, [0] * n, [0] * n, [0] * n
    for i, node in enumerate(nodes):
        node.order = i
        text[i] = node.own
        mark = KIND_BITS.get(node.tag, 0)
        for word in node.tokens:
            mark |= WORD_BITS.get(word, 0)
        marks[i] = mark
        if node is not root:
            up = node.parent.order
            depth[i], above[i] = depth[up] + 1, above[up] | marks[up]
    for i in range(n - 1, 0, -1):
        up = nodes[i].parent.order
        text[up] += text[i]
        links[up] += text[i] if nodes[i].tag == "a" else links[i]
        tags[up] += tags[i]
    ups = np.array([0] + [node.parent.order for node in nodes[1:]])
    siblings = np.array([1] + [len(node.parent.children) for node in nodes[1:]])
    starts, ends = np.array([(node.start, node.end) for node in nodes]).T
    text, links, marks, above = (np.array(v) for v in (text, links, marks, above))
    largest = np.zeros(n)  # longest text among the children of a node
    np.maximum.at(largest, ups[1:], text[1:])
    measures = np.stack([
        np.log1p(text), links / (text + 1), text / np.maximum(1, ends - starts), np.log(tags), np.array(depth),
        starts / page.length, siblings, text / (text[ups] + 1), np.log1p(text[ups]), text[ups] / (text[0] + 1),
        np.log1p(largest[ups]), np.full(n, (marks & NAMES_ARTICLE).any())], axis=1)
    return np.hstack([measures, marks[:, None] >> BITS & 1, above[:, None] >> BITS & 1])


def decode(page: Page, odds: np.ndarray) -> list[bool]:
    """Which nodes to keep: the likeliest choice in which nothing lies below a dropped node."""
    nodes = page.nodes
    best, drop = np.logaddexp(0, -odds).tolist(), np.logaddexp(0, odds).tolist()  # costs of keeping and of dropping
    hide = [node.tag in HIDDEN for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent.order
        drop[up] += drop[i]
        best[up] += drop[i] if hide[i] else min(best[i], drop[i])
    keep = [True]
    for i, node in enumerate(nodes[1:], 1):
        keep.append(keep[node.parent.order] and not hide[i] and best[i] <= drop[i])
    return keep


def main_texts(sources: list[str | None], model: BoostedTrees, together: int = 64) -> list[str]:
    """The main text of each page; the trees are evaluated for ``together`` pages at once."""
    out = []
    for at in range(0, len(sources), together):
        pages = [Page(s) for s in sources[at:at + together]]
        rows = [features(page) for page in pages]
        odds = np.split(model.predict(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
        for page, value in zip(pages, odds):
            keep = decode(page, value)
            out.append(joined([(block, text) for node, block, text in page.texts if keep[node.order]]))
    return out


def example_page(draw: random.Random) -> str:
    """A made-up page; every element of its main text carries the attribute word ``truth``.

    In half of the pages nothing names the article: it lies in plain or oddly named
    blocks, a table cell or the bare body, and only its text tells it from the rest.
    """
    def prose(low: int, high: int) -> str:
        return " ".join("".join(draw.choices("aeiounrtslm", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high))) + "."

    def linked(count: int) -> str:
        return "".join(f'<li><a href="/x">{prose(1, 3)}</a></li>' for _ in range(count))

    def neutral(tag: str = "div") -> str:
        name = "".join(draw.choices("bcdfghjkqvwxz", k=4))
        return f"<{tag} {draw.choice(['', f'id={name}', f'class={chr(34)}{name}-{draw.randint(1, 12)} {name[::-1]}{chr(34)}'])}>"

    def part(kind: str, tag: str, body: str) -> str:
        if draw.random() < 0.5:
            return f"<{tag}>{body}</{tag}>"
        return f'<{draw.choice(["div", "section", tag])} class="{draw.choice(PARTS[kind])}">{body}</div>'.replace(
            "</div>", "</div></section>" if draw.random() < 0.1 else "</div>")

    def paragraph(words: int) -> str:
        inner = prose(1, words)
        return draw.choice([f"<p>{inner}</p>"] * 5 + [f"<p><b>{inner}<br>", f'<p>{inner} <a href="/y">{prose(1, 2)}</a> {prose(1, 9)}</p>',
                            f"<h2>{prose(1, 6)}</h2>", f"<ul><li>{inner}</li><li>{prose(1, 9)}</li></ul>", f"<blockquote>{inner}</blockquote>"])

    longest = draw.choice([5, 30, 120])
    story = [f"<h1>{prose(2, 12)}</h1>"] * (draw.random() < 0.8) + [
        paragraph(draw.choice([longest, longest, 4, 60])) for _ in range(draw.randint(0, 25))]
    story = [p.replace(">", " role=truth>", 1) for p in story or [f"<p>{prose(3, 40)}</p>"]]
    if draw.random() < 0.2:
        story.append(part("share", "div", linked(3)))
    marked, text = draw.random() < 0.5, "".join(story)
    if marked:
        opening = draw.choice(["<article {}>", "<main {}>", '<div class="%s" {}>' % draw.choice(PARTS["article"])])
        text = opening.format("role=truth") + text + f"</{opening[1:].split()[0]}>"
    menu = lambda: part("menu", "nav", f"<ul>{linked(draw.randint(2, 12))}</ul>")
    before = [menu(), part("header", "header", prose(1, 12)),
              part("notice", "div", f"<p>{prose(5, 30)}</p>") if draw.random() < 0.5 and marked else f'<div class="notice">{prose(5, 30)}</div>',
              f'<div class="{draw.choice(PARTS["advert"])}">{prose(2, 40)}</div>', f"{neutral()}<ul>{linked(draw.randint(3, 12))}</ul></div>"]
    sidebar = part("sidebar", "aside", f"<h3>{prose(1, 3)}</h3><ul>{linked(5)}</ul><p>{prose(5, 30)}</p>")
    after = [part("footer", "footer", prose(2, 30)), sidebar,
             f'<div class="{draw.choice(PARTS["comments"])}">' + "".join(f"<p>{prose(3, 60)}</p>" for _ in range(4)) + "</div>",
             f'<form class="{draw.choice(PARTS["form"])}"><label>{prose(1, 4)}</label><input></form>',
             f'<div class="{draw.choice(PARTS["advert"])}">{prose(2, 40)}</div>']
    pick = lambda parts: "".join(draw.sample(parts, draw.randint(0 if not marked else 1, len(parts))))
    if not marked:
        layout = draw.choice(["bare", "blocks", "blocks", "table", "columns"])
        if layout == "table":
            cells = [f"{neutral('td')}<ul>{linked(4)}</ul></td>", f"{neutral('td')}{text}</td>", f"<td>{menu()}</td>"]
            text = f"<table><tr>{''.join(cells[draw.randint(0, 1):draw.randint(2, 3)])}</tr></table>"
        elif layout != "bare":
            for _ in range(draw.randint(1, 3)):
                text = f"{neutral()}{text}</div>"
            if layout == "columns":
                text = f"{neutral()}{text}{neutral()}{draw.choice([sidebar, f'<ul>{linked(6)}</ul>'])}</div></div>"
    body = text if not marked and draw.random() < 0.25 else pick(before) + text + pick(after)
    for _ in range(draw.choice([0, 0, 1, 2])):
        body = f"{neutral()}{body}</div>"
    return f"<html><head><title>{prose(2, 9)}</title></head><body>{body}</body></html>"


def train(pages: int = 800, seed: int = 11) -> BoostedTrees:
    """Fit the trees to generated pages; the same seed gives the same trees."""
    draw, x, y = random.Random(seed), [], []
    unmarked = frozenset(w for part, words in PARTS.items() if part != "article" for w in words)
    for _ in range(pages):
        page = Page(example_page(draw))
        truth = np.zeros(len(page.nodes))
        for i, node in enumerate(page.nodes):
            node.order = i
            inside = node.parent is not None and truth[node.parent.order] == 1
            truth[i] = "truth" in node.tokens or inside and node.tokens.isdisjoint(unmarked) and node.tag != "nav"
        holds = truth.copy()  # what holds main text has to be kept with it
        for i in range(len(page.nodes) - 1, 0, -1):
            holds[page.nodes[i].parent.order] = max(holds[page.nodes[i].parent.order], holds[i])
        for node in page.nodes:
            node.tokens -= {"truth"}
        seen = np.array([not hidden(node) for node in page.nodes])
        x.append(features(page)[seen])
        y.append(holds[seen])
    return BoostedTrees().fit(np.concatenate(x), np.concatenate(y))


def hidden(node: Node | None) -> bool:
    while node is not None:
        if node.tag in HIDDEN:
            return True
        node = node.parent
    return False


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``: the article, blocks in page order joined by one space.

    Character references are decoded and white space inside a block becomes one
    space. Null, empty and text-free pages give an empty text. Pages of any length
    are read whole, in time that grows with their length. Repeated rows come out as
    often as they go in, an empty table gives an empty result, and a column of
    ``pages`` named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    model = pages.sparkSession.sparkContext.broadcast(train())

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return pd.Series(main_texts(list(sources), model.value), dtype=object)

    return with_columns(pages, {"text": extract(F.col(f"`{html_col}`"))})


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = extract_main_text(read(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
