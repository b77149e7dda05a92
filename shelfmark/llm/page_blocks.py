"""The blocks of text of a web page, in order, with the path of elements that each stands in.

A block is the text between two tags that are not inline, with character references decoded and white space turned into
single spaces. Scripts, styles, comments and the title have no blocks. Any input is read in one pass, broken markup included: as in a
browser, what is never closed runs to the end.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

PATH_LENGTH = 16  # innermost elements that a path lists

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("iframe noembed noframes script style textarea title xmp".split())
CLOSED_BY_NEXT = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>=]++|=)*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class TextBlock:
    path: tuple[str, ...]  # elements from the outside in, each as its tag and the words of its class, id and role
    text: str
    linked: int  # characters inside links


def _element(tag: str, attributes: str) -> str:
    names = " ".join(next(filter(None, found), "") for found in _NAMES.findall(attributes))
    return " ".join([tag, *(w.lower() for w in _WORD.findall(names))]) if names else tag


class _Reader:
    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self.open: list[tuple[str, str]] = []
        self.times_open: dict[str, int] = {}
        self.text: list[str] = []
        self.linked = 0
        self.in_link = False

    def add(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self.text.append(text)
            self.linked += len(text) * self.in_link

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip(" ")
        if text:
            self.blocks.append(TextBlock(tuple(element for _, element in self.open[-PATH_LENGTH:]), text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def pop(self, tag: str) -> None:
        while self.times_open.get(tag):
            last, _ = self.open.pop()
            self.times_open[last] -= 1
            if last == tag:
                break

    def start(self, tag: str, attributes: str) -> None:
        if self.open and self.open[-1][0] == "p":
            self.pop("p")
        around = CLOSED_BY_NEXT.get(tag)
        if around and self.times_open.get(tag):
            inner = next(name for name, _ in reversed(self.open) if name == tag or name in around)
            if inner == tag:
                self.pop(tag)
        if tag not in VOID:
            self.open.append((tag, _element(tag, attributes)))
            self.times_open[tag] = self.times_open.get(tag, 0) + 1


def text_blocks(page: str) -> list[TextBlock]:
    """The blocks of a page that have any text."""
    reader, at = _Reader(), 0
    while tag := _TAG.search(page, at):
        reader.add(page[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                reader.in_link = not closing
            elif name == "br":
                reader.add(" ")
            continue
        reader.end_block()
        if closing:
            reader.in_link = False
            reader.pop(name)
        elif name in RAW:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
        else:
            reader.start(name, attributes)
    reader.add(page[at:])
    reader.end_block()
    return reader.blocks
