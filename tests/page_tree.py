"""A simple element tree built with Python's HTML parser, as a reference for Spark expressions."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "meta"}


@dataclass
class Node:
    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)

    def select(self, selector: str) -> list["Node"]:
        matches = []
        for node in self.children:
            if isinstance(node, Node):
                class_selectors = [
                    f".{name}" for name in node.attributes.get("class", "").split()
                ]
                matches += [node] * (
                    selector in [node.tag, *class_selectors]
                ) + node.select(selector)
        return matches

    def texts(self, selector: str) -> list[str]:
        return [" ".join(node.raw_text().split()) for node in self.select(selector)]

    def text(self, selector: str, default: str | None = None) -> str | None:
        return next(iter(self.texts(selector)), default)

    def raw_text(self) -> str:
        parts = [
            node if isinstance(node, str) else node.raw_text() for node in self.children
        ]
        return "" if self.tag in ("script", "style") else "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("root", {})]

    def handle_starttag(self, tag, attributes):
        node = Node(tag, dict(attributes))
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        if tag not in VOID_TAGS:
            self.open.pop()

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]
