"""Test the HTML selector functions against a reference parser."""

import random

from smeltery.functions import html
from tests import page_tree
from tests.support import create_dataframe, collect_dicts, collect_sorted_tuples

# Synthetic markup fragments that could break regex-based matching.
TAGS = ["div", "div", "span", "p", "pre", "a", "DIV"]
ATTRIBUTES = [
    "",
    ' class="card"',
    ' class="wide card\ttall"',
    ' class="card-title discard"',
    ' data-class="card"',
    ' title="a > b" class="card"',
    ' href="/x?a=1&amp;b=2"\n class="other"',
    ' data-href="no" title=" href=" lang="en"',
]
LEAVES = [
    "plain",
    " \n",
    "1 < 2",
    "&amp;lt; &lt;b&gt;",
    "a&nbsp;&#x27;&#128077;&eacute;&apos;",
    "\xa0",
    "<br>",
    '<img alt="">',
    '<!-- <div class="card"> -->',
    "<script>if (a < b) write('<span class=\"card\">')</script>",
]


def generate_markup(rng: random.Random, depth: int) -> str:
    if depth == 0 or rng.random() < 0.25:
        return rng.choice(LEAVES)
    tag = rng.choice(TAGS)
    inner_html = "".join(
        generate_markup(rng, depth - 1) for _ in range(rng.randrange(4))
    )
    return f"<{tag}{rng.choice(ATTRIBUTES)}>{inner_html}</{tag}>"


def assert_agrees_with_parser(spark, pages: list[str]) -> None:
    page = html.strip_non_content("body")
    extracted_df = create_dataframe(
        spark, "body string", [(body,) for body in pages]
    ).select(
        "body",
        html.texts(page, ".card").alias("cards"),
        html.text(page, "p").alias("paragraph"),
        html.texts(html.extract_element(page, ".card"), "span").alias("spans"),
        html.attributes(page, "a", "href").alias("links"),
    )
    for row in collect_dicts(extracted_df):
        tree = page_tree.parse(row.pop("body"))
        assert row == {
            "cards": tree.texts(".card"),
            "paragraph": tree.text("p"),
            "spans": next((card.texts("span") for card in tree.select(".card")), None),
            "links": [link.attributes.get("href") for link in tree.select("a")],
        }


def test_random_pages(spark):
    rng = random.Random(3)
    assert_agrees_with_parser(spark, [generate_markup(rng, 6) for _ in range(500)])


def test_long_pages_are_not_truncated(spark):
    long_card = (
        '<div class="card">' + "<div><span>word</span> </div>" * 20_000 + "end</div>"
    )
    assert_agrees_with_parser(
        spark, [f'<a href="{"x" * 100_000}"></a>{long_card}<p>last</p>']
    )


def test_deeply_nested_elements_match_correct_closing_tag(spark):
    def build_nested_page(depth: int) -> str:
        return f'<div class="card">{"<div>" * depth}core{"</div>" * depth} rim</div><div>out</div>'

    assert_agrees_with_parser(
        spark, [build_nested_page(depth) for depth in (7, 8, 9, 10, 150)]
    )


def test_void_and_unclosed_elements(spark):
    assert_agrees_with_parser(
        spark,
        ['<img class="card" alt=""><p>after</p>', '<div class="card"><p>cut off here'],
    )


def test_markup_in_attribute_values_and_entity_edge_cases(spark):
    expected_headings = {
        '<p title="<!--">q</p><h1>Real</h1><p title="-->">z</p>': "Real",
        '<p lang="en" title="<script>">q</p><h1>Real</h1><script>z</script>': "Real",
        "<h1>a &#1114112; &amp; b</h1>": "a \ufffd & b",
        "<h1>&check; &NotEqualTilde; &Tab;&amp;amp; R&D; &; & x;y</h1>": "✓ ≂̸ &amp; R&D; &; & x;y",
    }
    pages_df = create_dataframe(
        spark, "body string", [(body,) for body in expected_headings]
    )
    assert (
        dict(
            collect_sorted_tuples(
                pages_df.select("body", html.text(html.strip_non_content("body"), "h1"))
            )
        )
        == expected_headings
    )
