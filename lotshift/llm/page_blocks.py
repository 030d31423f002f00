"""Cut an HTML page into the blocks of text that its elements hold."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup html label legend li main menu nav ol option p pre search section select summary table tbody td"
    " textarea tfoot th thead tr ul".split())
# Elements whose text is never shown on the page.
HIDDEN_TAGS = frozenset("head iframe noembed noframes noscript object script style svg template title".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title head html".split())
# An element that begins ends an open one of these kinds, unless that lies outside the nearest of those elements.
_CELLS = ("td", "th", "caption", "table", "button", "template")
ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}


@dataclass(frozen=True)
class Block:
    """Text between two block elements, with white space collapsed.

    ``inside`` names its elements from the page down, and the words of their
    ``class``, ``id`` and ``role``; ``links`` is the share of its text in links;
    ``follows`` tells that the block before lies inside elements of the same names.
    """

    text: str
    inside: frozenset[str]
    links: float
    follows: bool


@lru_cache(maxsize=1 << 14)
def _names(tag: str, marks: str) -> frozenset[str]:
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", marks[:1000]).lower())
    return frozenset([f"<{tag}>", *words])


class _Reader(HTMLParser):
    def __init__(self, known: Container[str] | None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]  # element, names so far, hidden
        self.places: dict[str, list[int]] = defaultdict(list)
        self.text: list[str] = []
        self.linked = 0
        self.in_link = False
        self.last: frozenset[str] | None = None

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            inside = self.open[-1][1]
            self.blocks.append(Block(text, inside, min(1.0, self.linked / len(text)), inside == self.last))
            self.last = inside
        self.text, self.linked = [], 0

    def close_to(self, place: int) -> None:
        """End all open elements from ``place`` on."""
        if any(tag in BLOCK_TAGS for tag, _, _ in self.open[place:]):
            self.end_block()
        for tag, _, _ in self.open[place:]:
            self.places[tag].pop()
        del self.open[place:]

    def nearest(self, tags: tuple[str, ...]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS and self.places["head"]:
            self.close_to(self.places["head"][-1])
        if tag in ("br", "hr", "img", "input", "wbr"):
            self.end_block() if tag == "hr" else self.text.append("" if tag == "wbr" else " ")
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            if tag in BLOCK_TAGS:
                ended, outside = ENDS.get(tag, (("p",), _CELLS))
                for tags, limits in (((("p",), _CELLS), (ended, outside))):
                    if (place := self.nearest(tags)) > self.nearest(limits):
                        self.close_to(place)
                self.end_block()
            names = _names(tag, " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")))
            if self.known is not None:
                names = frozenset(n for n in names if n in self.known)
            self.places[tag].append(len(self.open))
            self.open.append((tag, self.open[-1][1] | names, self.open[-1][2] or tag in HIDDEN_TAGS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("object", "iframe", "svg"):  # the slash ends only elements without text
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.places[tag]:
            self.close_to(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def read_blocks(html: str | None, known: Container[str] | None = None) -> list[Block]:
    """All blocks with text, in page order.  With ``known``, only these names of elements are kept."""
    reader = _Reader(known)
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
