"""Lenient, browser-style parsing of HTML into a tree of block elements and text runs."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML elements grouped by layout and closing behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object select svg template "
    "video".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Every alternative succeeds once its opening matches, consuming the rest of the input if needed.
# Unlike the standard library's parser, this stays linear even with unclosed tags.
_TOKEN_PATTERN = re.compile(
    r"""
      <!-- .*? (?: --> | \Z )
    | <(?P<raw> script | style | textarea | title ) (?=[\s>]) (?![^<>]*/>)
        .*? (?: </(?P=raw)\s*> | \Z )
    | <(?P<closing>/)? (?P<tag>[a-z][^\s/>]*+)
        (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+ ) >?
    | <[!?/] [^>]*+ >?
    | (?P<text> <?[^<]*+ )
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
# References this long can exceed Python's int conversion limit and are not valid code points.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


@dataclass(slots=True, eq=False)
class Node:
    """A block element or, if ``tag`` is None, a text run including its inline elements.

    Counts are aggregated over the node's subtree, ``nodes[start:end]`` in the parsed page.
    """

    tag: str | None
    attributes: dict[str, str]
    parent: "Node | None"
    start: int
    end: int = 0
    parts: list[str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0

    @property
    def text(self) -> str:
        """The text of a run, with whitespace collapsed."""
        return " ".join("".join(self.parts).split())

    def holds(self, other: "Node") -> bool:
        """Return whether ``other`` is this node or one of its descendants."""
        return self.start <= other.start < self.end


def parse_page(html: str) -> list[Node]:
    """Parse HTML into its visible nodes in document order, starting with the body."""
    parser = _PageParser()
    for token in _TOKEN_PATTERN.finditer(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html)):
        if token["text"]:
            parser.text(unescape(token["text"]))
        elif token["closing"]:
            parser.end(token["tag"].lower())
        elif token["tag"]:
            parser.start(token["tag"].lower(), token["attributes"])
    for node in reversed(parser.nodes):
        node.end = max(node.end, node.start + 1)
        if parent := node.parent:
            parent.end = max(parent.end, node.end)
            parent.chars += node.chars
            parent.tags += node.tags + (node.tag is not None)
            parent.link_chars += node.link_chars
            parent.links += node.links
    return parser.nodes


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element has a ``hidden`` attribute or a ``display: none`` style."""
    style = attributes.get("style", "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


class _PageParser:
    def __init__(self) -> None:
        self.nodes = [Node("body", {}, None, 0)]
        self._block = self.nodes[0]
        self._open: Counter[str] = Counter()
        self._run: Node | None = None
        self._in_link = False
        # Tag of the non-text element being skipped, with one entry per nesting level.
        self._skipping: list[str] = []
        # Likewise for a hidden inline element. Cleared when the enclosing block closes.
        self._hiding: list[str] = []

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _NON_TEXT_TAGS and raw_attributes.endswith("/"):
            return
        if self._skipping:
            if tag == self._skipping[0]:
                self._skipping.append(tag)
        elif tag in _VOID_TAGS:
            self.text(" " if tag in ("br", "hr") else "")
        elif tag in _NON_TEXT_TAGS:
            self._skipping.append(tag)
        elif tag in _BLOCK_TAGS:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end_block()
            self._block, self._run = (
                self._add(tag, _parse_attributes(raw_attributes)),
                None,
            )
            self._open[tag] += 1
        elif tag not in ("html", "head", "body"):
            self._start_inline(tag, _parse_attributes(raw_attributes))

    def end(self, tag: str) -> None:
        if self._skipping:
            if tag == self._skipping[0]:
                self._skipping.pop()
        elif tag in HEADINGS and self._block.tag in HEADINGS:
            self._end_block()
        elif self._open[tag]:
            while self._end_block() != tag:
                pass
        elif tag in self._hiding[:1]:
            self._hiding.pop()
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self.text(" ")

    def text(self, data: str) -> None:
        char_count = len(data.strip())
        if not self._skipping and not self._hiding and (char_count or self._run):
            run = self._current_run()
            run.parts.append(data)
            run.chars += char_count
            run.link_chars += char_count * self._in_link

    def _start_inline(self, tag: str, attributes: dict[str, str]) -> None:
        run = self._current_run()
        run.tags += 1
        if tag in self._hiding[:1] or (not self._hiding and is_hidden(attributes)):
            self._hiding.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes
            run.links += self._in_link

    def _add(self, tag: str | None, attributes: dict[str, str]) -> Node:
        self.nodes.append(Node(tag, attributes, self._block, len(self.nodes)))
        return self.nodes[-1]

    def _current_run(self) -> Node:
        self._run = self._run or self._add(None, {})
        return self._run

    def _end_block(self) -> str:
        closed_block = self._block
        self._open[closed_block.tag] -= 1
        self._block, self._run, self._in_link = closed_block.parent, None, False
        self._hiding.clear()
        return closed_block.tag


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
