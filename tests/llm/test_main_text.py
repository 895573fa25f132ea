"""Test main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import queries
from smeltery.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import LONG_TEXT, generate_text, table, add_clashing_columns
from tests.llm.layouts import MARKUP_STYLES, SyntheticPage
from tests.support import create_dataframe, collect_sorted_tuples

ONE, TWO, THREE, OTHER = (generate_text(60, seed) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title {ONE} Short. {TWO}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS = f"<article><p>{OTHER}</p><p>{OTHER}</p><p>{OTHER}</p></article>" * 5

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}"
    f"<footer>Filed under x</footer></article><aside>{OTHER}</aside></main><footer>c</footer>",
    "class names": f'<div id="siteHeader">Site</div><div class="cookie-notice">{OTHER}</div>'
    f'<div class="post has-sidebar">{ARTICLE_HTML}<div class="ad">Buy!</div></div>'
    f'<div class="sidebar"><p>{OTHER}</div>',
    "no hints": f'<div class="x1">{LINKS}</div><div class="x2">{generate_text(20, 7)}</div>'
    f'<div class="x3">{ARTICLE_HTML}<div>{LINKS}</div></div><div class="x4">{generate_text(15, 8)}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>{LINKS}</table>",
    "long comments": f'<div>{ARTICLE_HTML}</div><section id="comments">{COMMENTS}</section>',
    "unmarked comments": f'{LINKS}<div class="a">{ARTICLE_HTML}</div><div class="b">{COMMENTS}</div>',
    "unmarked notices": f'<div id="a">{OTHER}</div><div id="b">{THREE}</div><div>{ARTICLE_HTML}</div>',
    "title in a box": f"{LINKS}<div><div><h1>Title</h1></div><section><p>{ONE}<p>Short.<p>{TWO}",
    "form around all": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}<form>Your name</form></div></form>",
    "title apart": f"{LINKS}<div><h1>Title</h1><div><p>{ONE}<p>Short.<p>{TWO}</div></div>",
    "article header": f"<article><header><h1>Title</h1></header><div>{ONE}<br>Short.<p>{TWO}",
    "unseen": f'<title>x</title><style>p{{}}</style><div>{ARTICLE_HTML}<script>s="</p><p>x"</script>'
    '<!-- <p>y --><p hidden>z<p style="display: none">z</p><svg><text>z</text></svg></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("marking", MARKUP_STYLES)
def test_extracts_full_mixed_block_articles_from_random_layouts(marking):
    pages = {seed: SyntheticPage(seed, marking) for seed in range(300)}
    assert [
        seed for seed, page in pages.items() if main_text(page.html) != page.article
    ] == []


def test_excludes_hidden_inline_text_up_to_end_of_block():
    page = '<p>a <span hidden>x<span>y</span>z</span> b <i style="display: none">open</p><p>c</p>'
    assert main_text(page) == "a b c"


def test_threshold_merges_only_text_dense_sections():
    wrap_section = '<div class="part">{}</div>'.format
    page = (
        LINKS
        + wrap_section(ARTICLE_HTML)
        + wrap_section(LINKS)
        + wrap_section(f"<p>{THREE}</p>")
    )
    assert main_text(page) == f"{ARTICLE_TEXT} {THREE}"


def test_handles_html_entities_inline_tags_and_whitespace():
    page = '<p title="a>b">\n a&amp;lt;b &check;&#65;\t<b>bo</b>ld<br>x &lt; <a href="/">y</a> '
    assert main_text(page) == "a&lt;b ✓A bold x < y"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + LONG_TEXT) == " ".join(LONG_TEXT.split())


@pytest.mark.parametrize("unclosed", ["<a ", '<a b="', "<!--", "<script ", "<![", "</"])
def test_parses_trailing_unclosed_markup_in_linear_time(unclosed):
    assert main_text(f"<p>x &#{'9' * 5000};</p>{unclosed * 200_000}") == "x \ufffd"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*'< > </ <! <![ <!-- &#x ; " = x <p> <li>'.split(), "<a href>"]
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_extracts_article_from_every_generated_page(spark, medium_data):
    expected = {}
    for page in table(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub("<.*?>", " ", article)).split()
        )
    assert (
        dict(
            collect_sorted_tuples(
                queries.page_texts(spark, medium_data), "page_id", "text"
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, 1), ("", 1), ("<nav>x</nav>", 1), ("plain", 1), ("plain", 1)]
    pages_df = add_clashing_columns(
        create_dataframe(spark, "html string, text int", rows)
    )
    assert (
        collect_sorted_tuples(extract_main_text(pages_df), "text")
        == [("",)] * 3 + [("plain",)] * 2
    )
    assert collect_sorted_tuples(extract_main_text(pages_df.limit(0)), "text") == []
