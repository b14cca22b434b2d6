"""A small tolerant HTML reader: the element tree of a page with its text in order."""

from __future__ import annotations

import html
import re
from collections import Counter

#: The start of a tag, a comment or another declaration.
MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*)|/)")
#: The rest of a tag. A quote opens a value only right after an equals sign; elsewhere it is a plain character.
REST = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>)))*+)>""")
ATTRIBUTE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACES = re.compile(r"[\x20\x09-\x0D]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that run inside a line of text; all others start and end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
#: What an opening tag closes when it is still open, up to the nearest boundary.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
BOUNDARY = frozenset("ul ol dl table tbody thead select body".split())


class Node:
    __slots__ = ("tag", "tokens", "parent", "children", "start", "end", "own", "order")

    def __init__(self, tag: str, tokens: frozenset, parent: "Node | None", start: int) -> None:
        self.tag, self.tokens, self.parent, self.children = tag, tokens, parent, []
        self.start = self.end = start
        self.own = 0  # characters of text directly inside
        if parent is not None:
            parent.children.append(self)


class Page:
    """``nodes`` in document order (the root first) and ``texts``: (node, block number, text)."""

    def __init__(self, source: str | None) -> None:
        source = source or ""
        self.root = Node("#root", frozenset(), None, 0)
        self.nodes, self.texts, self.length = [self.root], [], max(1, len(source))
        self.stack, self.block, self.open = [self.root], 0, Counter()
        at = 0
        while at < len(source):
            found = MARKUP.search(source, at)
            self._text(source[at:found.start() if found else len(source)])
            if not found:
                break
            if not found[2]:
                close = "-->" if found[0] == "<!--" else ">"
                # A comment may end with its own dashes: <!-->
                end = source.find(close, found.end() - 2 if close == "-->" else found.end())
                at = end + len(close) if end >= 0 else len(source)
            else:
                tag, rest = found[2].lower(), REST.match(source, found.end())
                if not rest:
                    break  # an unfinished tag takes the rest of the page
                at = rest.end()
                if found[1]:
                    self._close(tag, at)
                else:
                    self._open(tag, rest[1], found.start())
                    if tag in RAW:
                        end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
                        at = end.end() if end else len(source)
                        self._close(tag, at)
        for node in self.stack:
            node.end = len(source)

    def _text(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            self.stack[-1].own += len(text)
            self.texts.append((self.stack[-1], self.block, text))

    def _pop(self, depth: int, at: int) -> None:
        for node in self.stack[depth:]:
            node.end = at
            self.open[node.tag] -= 1
        del self.stack[depth:]

    def _open(self, tag: str, attributes: str, at: int) -> None:
        if tag not in INLINE:
            self.block += 1
            closes = CLOSES.get(tag, {"p"})  # a block ends an open paragraph
            may_close = tag != "br" and any(self.open[t] for t in closes)
            for depth in range(len(self.stack) - 1, 0, -1) if may_close else ():
                here = self.stack[depth].tag
                if here in closes:
                    self._pop(depth, at)
                    break
                if here in BOUNDARY or here not in INLINE and here != "p" and tag not in CLOSES:
                    break
        words = " ".join(m.strip("\"'") for m in ATTRIBUTE.findall(attributes)) if attributes else ""
        node = Node(tag, frozenset(t.lower() for t in TOKEN.findall(words)), self.stack[-1], at)
        self.nodes.append(node)
        if tag not in VOID:
            self.stack.append(node)
            self.open[tag] += 1

    def _close(self, tag: str, at: int) -> None:
        if tag not in INLINE:
            self.block += 1
        for depth in range(len(self.stack) - 1, 0, -1) if self.open[tag] else ():
            if self.stack[depth].tag == tag:
                self._pop(depth, at)
                return


def joined(texts: list[tuple[int, str]]) -> str:
    """Texts by (block, text): white space inside a block is one space, blocks are joined by one."""
    out, block, part = [], None, []
    for number, text in [*texts, (None, "")]:
        if number != block:
            out.append(SPACES.sub(" ", "".join(part)).strip(" "))
            block, part = number, []
        part.append(text)
    return " ".join(x for x in out if x)
