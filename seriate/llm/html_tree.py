"""Parse HTML into a tree of elements whose leaves are text blocks.

The parser handles any input in linear time: it closes unclosed elements and ignores unmatched end
tags. Inline formatting creates no nodes, and links count towards their enclosing block.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TAG = "#text"

_LINK_LINE_PLAIN_CHARS = 40

# Element categories, based on the HTML standard.
_HIDDEN_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = {"br", "hr"}
_DOCUMENT_TAGS = {"html", "head", "body"}
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
        | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _HIDDEN_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """An element or a text block. Counts are aggregated over the node's subtree.

    A *link line* is a block with a link and hardly any other text, like a menu entry or a byline.
    """

    tag: str
    parent: Node | None = field(repr=False)
    attributes: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    blocks: int = 0
    link_lines: int = 0
    has_headline: bool = False


def parse_html(page: str) -> list[Node]:
    """Return all nodes in document order, parents before children, starting with the body."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(page, pos):
        builder.add_text(page[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS or tag in _VOID_TAGS:
            continue
        if tag in _BREAK_TAGS:
            builder.end_block()
        elif match["closes"]:
            builder.close(tag)
        elif match["attributes"].endswith("/") and tag not in _INLINE_TAGS:
            builder.end_block()
        elif tag in _END_TAG_PATTERNS:
            pos = _END_TAG_PATTERNS[tag].search(page, pos).end()
        else:
            builder.open(tag, match["attributes"])
    builder.add_text(page[pos:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self.current = Node("body", None)
        self.nodes = [self.current]
        self.open_tags = Counter()
        self.link_holder: Node | None = None
        self.parts: list[str] = []
        self.link_chars = self.link_tags = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate to 8 digits: already outside Unicode, and int() rejects thousands of digits.
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self.parts.append(text)
        if self.link_holder:
            self.link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a" and "href" in attributes.lower():
            self.link_holder = self.current
            self.link_tags += 1
        if tag in _INLINE_TAGS:
            return
        self.end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self.current.tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in tags_to_close
        ):
            self._leave()
        self.current = Node(
            tag, self.current, attributes, has_headline=tag in ("h1", "main")
        )
        self.nodes.append(self.current)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self.link_holder = None
        if tag not in _INLINE_TAGS:
            self.end_block()
        if self.open_tags[tag]:
            while self._leave() != tag:
                pass

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text or self.link_tags:
            block = Node(TEXT_TAG, self.current, text=text, chars=len(text), blocks=1)
            block.link_chars = self.link_chars
            block.tags = block.link_tags = self.link_tags
            if self.link_tags and len(text) - self.link_chars < _LINK_LINE_PLAIN_CHARS:
                block.link_lines = 1
            self.nodes.append(block)
        self.parts, self.link_chars, self.link_tags = [], 0, 0

    def finish(self) -> list[Node]:
        self.end_block()
        for node in self.nodes[:0:-1]:
            parent = node.parent
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (node.tag != TEXT_TAG)
            parent.link_tags += node.link_tags
            parent.blocks += node.blocks
            parent.link_lines += node.link_lines
            parent.has_headline |= node.has_headline
        return self.nodes

    def _leave(self) -> str:
        closed_node, self.current = self.current, self.current.parent
        self.open_tags[closed_node.tag] -= 1
        if self.link_holder is closed_node:
            self.link_holder = None
        return closed_node.tag
