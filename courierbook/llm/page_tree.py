"""A small tree of a web page's elements with their direct texts, made in one pass over the markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# A quote opens a value only right after the equals sign; elsewhere it is a character like any other.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    # A self-closing svg has no content. A slash at the end of a value without quotes belongs to the value.
    r"|<svg(?=[\s/])(?:\s++|/(?!>)|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+))?+)*+/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b" + ATTRIBUTES +
    r">.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>" + ATTRIBUTES + r")>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: An element of the first kind ends an open one of the second, if only inline elements lie between.
ENDS = {**dict.fromkeys("p div ul ol dl table section article h1 h2 h3 h4 h5 h6 blockquote pre form hr".split(), ("p",)),
        "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass
class PageTree:
    """Elements in page order; element 0 is the page. Texts name their element, or -1 where a block ends."""
    tag: list[str] = field(default_factory=lambda: ["page"])
    names: list[str] = field(default_factory=lambda: [""])
    parent: list[int] = field(default_factory=lambda: [-1])
    texts: list[tuple[int, str]] = field(default_factory=list)


def parse_page(html: str) -> PageTree:
    tree, open_elements, at = PageTree(), [0], 0
    # No tag ends after the last ">", so none is looked for there.
    for found in MARKUP.finditer(html, 0, html.rfind(">") + 1):
        if found.start() > at:
            tree.texts.append((open_elements[-1], unescape(html[at:found.start()])))
        at = len(html) if found["open_comment"] is not None or found["open_raw"] is not None else found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            tree.texts.append((-1, ""))
        elif tag == "br":
            tree.texts.append((open_elements[-1], " "))
        if found["end"]:
            _close(tree, open_elements, tag)
            continue
        for ended in ENDS.get(tag, ()):
            _close(tree, open_elements, ended, through=INLINE)
        if tag not in VOID:
            tree.tag.append(tag)
            tree.names.append(" ".join(NAMES.findall(found["attributes"])).lower())
            tree.parent.append(open_elements[-1])
            open_elements.append(len(tree.tag) - 1)
    if at < len(html):
        tree.texts.append((open_elements[-1], unescape(html[at:])))
    return tree


def _close(tree: PageTree, open_elements: list[int], tag: str, through: frozenset | None = None) -> None:
    """End the innermost open ``tag`` and what it holds; ``through`` limits what may lie between."""
    for depth in range(len(open_elements) - 1, 0, -1):
        name = tree.tag[open_elements[depth]]
        if name == tag:
            del open_elements[depth:]
            return
        if through is not None and name not in through:
            return
