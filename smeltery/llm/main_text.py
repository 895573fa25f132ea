"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011)."""

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from smeltery.llm.page_tree import HEADINGS, Node, is_hidden, parse_page
from smeltery.shipping import prepare_python_tasks

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer gdpr menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_HEADER_WORDS = frozenset(("header", "masthead"))
# Class names containing these words describe the surrounding layout, e.g. "has-sidebar".
_LAYOUT_WORDS = frozenset(("category", "has", "no", "tag", "with", "without"))
_PROSE_TAGS = HEADINGS | frozenset(("blockquote", "p", "pre"))
# Structural elements that hold part of an article rather than the whole of it.
_INNER_TAGS = frozenset(
    "blockquote dd dl figure li ol p pre section table tbody td tr ul".split()
)
# Minimum length for text outside headings and links to count as a paragraph without a <p> tag.
_MIN_PARAGRAPH_CHARS = 150
# Boost for density sums near the headline, so long comments do not outscore a short article.
_HEADLINE_WEIGHT = 4


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add a column with the ``main_text`` of each page. Does not shuffle.

    Null, empty or boilerplate-only HTML yields an empty string. There is no limit on page length
    or nesting depth, and malformed markup is parsed on a best-effort basis. Rows are processed
    independently, including duplicates, and empty input yields empty output. Other columns are
    preserved; an existing ``text_column`` is overwritten.
    """
    prepare_python_tasks(pages.sparkSession)

    @arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        raw_pages = batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [main_text(html.decode(errors="replace")) for html in raw_pages],
            pa.string(),
        )

    return pages.withColumn(text_column, main_text_udf(html_column))


def main_text(html: str) -> str:
    """Return the article's text blocks in order, joined by spaces, with HTML entities decoded.

    The core of the article is the node with the highest sum of child text densities. Nodes near
    the headline are boosted, and ties go to the first node. A core that is a list, table, quotation
    or section is expanded to include the surrounding text. The threshold is the minimum density on
    the path from the core to the body. Siblings along that path are included if they meet the
    threshold and continue the article; nested link lists below it are pruned. Elements marked as
    menus, sidebars, notices, ads, forms or comments are excluded from the sums and the output.
    """
    nodes = parse_page(html)
    density = {node: _text_density(node, nodes[0]) for node in nodes}
    content = _remove_boilerplate(nodes)
    density_sums = dict.fromkeys(content, 0.0)
    for node in content[1:]:
        density_sums[node.parent] += density[node]
    headline, story = _find_headline_and_story(content)
    core = max(
        content,
        key=lambda n: density_sums[n] * (_HEADLINE_WEIGHT if story.holds(n) else 1),
    )
    threshold = min(density[node] for node in _ancestors([core]))

    path = list(_ancestors([_expand_core_node(core, story, content)]))
    roots = _select_article_subtrees(
        content, path, {n for n in content if density[n] >= threshold}
    )
    if headline and headline.start < core.start:
        roots.add(headline)
    selected: set[Node] = set()
    for node in content:
        is_link_list = (
            node.tag is not None
            and node.tag not in _PROSE_TAGS
            and _is_mostly_links(node)
        )
        is_pruned = is_link_list and node.links > 1 and density[node] < threshold
        if node in roots or (node.parent in selected and not is_pruned):
            selected.add(node)
    return " ".join(
        text for node in content if node in selected and (text := node.text)
    )


def _text_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted by how rare links are in the node versus the page."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    plain_chars = max(node.chars - node.link_chars, 1)
    expected_links = max(body.link_chars, 1) / body.chars * node.chars
    base = math.log(
        node.chars / plain_chars * node.link_chars + expected_links + math.e
    )
    link_rarity = node.chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return node.chars / tags * math.log(link_rarity) / math.log(base)


def _find_headline_and_story(content: list[Node]) -> tuple[Node | None, Node]:
    """Return the longest ``h1`` and its nearest ancestor with a paragraph (default: the body)."""
    titles = [
        node for node in content if node.tag == "h1" and not _is_mostly_links(node)
    ]
    if not titles:
        return None, content[0]
    headline = max(titles, key=lambda node: node.chars)
    paragraph_ancestors = set(_ancestors(filter(_is_paragraph, content)))
    containers = (
        n
        for n in _ancestors([headline])
        if n in paragraph_ancestors and n.tag != "header"
    )
    return headline, next(containers, content[0])


def _expand_core_node(core: Node, story: Node, content: list[Node]) -> Node:
    """Expand an inner element to its enclosing prose container, without going above ``story``."""
    prose_parents = {
        node.parent
        for node in content
        if node.tag in _PROSE_TAGS or _is_paragraph(node)
    }
    expanded = core
    for node in _ancestors([core]):
        if node.tag not in _INNER_TAGS or node.holds(story):
            break
        if node.parent in prose_parents or (
            node.tag == "section" and node.parent.tag != "body"
        ):
            expanded = node.parent
    return expanded


def _select_article_subtrees(
    content: list[Node], path: list[Node], dense_nodes: set[Node]
) -> set[Node]:
    """Return the roots of the article's subtrees, given the path from its core to the body."""
    core = path[0]
    for node in path:
        if node.tag == "article":
            return {node}
    # On pages with very little text, the density sum peaks at an ancestor of the article.
    articles = [node for node in content if node.tag == "article" and core.holds(node)]
    if len(articles) == 1 and any(
        n.tag == "h1" and articles[0].holds(n) for n in content
    ):
        return set(articles)

    roots, path_nodes = {core}, set(path)
    path_child = {node.parent: node for node in path}
    for node in content:
        if node.parent not in path_child or node in path_nodes:
            continue
        sibling = path_child[node.parent]
        is_headline = node.tag in HEADINGS and node.start < core.start
        if (is_headline and not _is_mostly_links(node)) or (
            node in dense_nodes
            and (
                node.tag in _PROSE_TAGS
                or _node_signature(node) == _node_signature(sibling)
            )
        ):
            roots.add(node)
    return roots


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Return the body and its descendants, excluding boilerplate subtrees."""
    body = nodes[0]
    main_ancestors = set(
        _ancestors(n for n in nodes if "main" in (n.tag, n.attributes.get("role")))
    )
    title_ancestors = set(_ancestors(n for n in nodes if n.tag == "h1"))
    story_ancestors = title_ancestors.intersection(
        _ancestors(n for n in nodes if n.tag == "p")
    )
    in_article = {body: False}
    for node in nodes[1:]:
        if node.parent not in in_article:
            continue
        # Some pages wrap everything in a form, or in an element named after its sidebar.
        has_most_text = (
            2 * (node.chars - node.link_chars) > body.chars - body.link_chars
        )
        is_wrapper = node in main_ancestors or (
            has_most_text and node in story_ancestors
        )
        if is_wrapper or not _is_boilerplate(node, in_article[node.parent]):
            in_article[node] = in_article[node.parent] or node.tag in (
                "article",
                "main",
            )
    return list(in_article)


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    attributes = node.attributes
    words = {node.tag} & _HEADER_WORDS
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = {part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        words |= set() if parts & _LAYOUT_WORDS else parts
    return (
        node.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or is_hidden(attributes)
        or (node.tag not in HEADINGS and bool(words & _BOILERPLATE_WORDS))
        or (not in_article and bool(words & _HEADER_WORDS))
    )


def _ancestors(nodes: Iterable[Node]) -> Iterator[Node]:
    """Yield the given nodes and their ancestors, without duplicates."""
    seen: set[Node] = set()
    for node in nodes:
        while node and node not in seen:
            seen.add(node)
            yield node
            node = node.parent


def _node_signature(node: Node) -> tuple[str | None, ...]:
    return node.tag, node.attributes.get("class"), node.attributes.get("id")


def _is_paragraph(node: Node) -> bool:
    is_prose_text = node.tag is None and node.parent.tag not in HEADINGS
    return node.tag == "p" or (
        is_prose_text and node.chars - node.link_chars >= _MIN_PARAGRAPH_CHARS
    )


def _is_mostly_links(node: Node) -> bool:
    return 2 * node.link_chars > node.chars
