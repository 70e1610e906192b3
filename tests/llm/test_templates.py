"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftwork.llm import queries
from siftwork.llm.outline import parse_outline
from siftwork.llm.tables import PAGES
from siftwork.llm.templates import extract_main_text
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import generate_text, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def alone(page: str) -> str:
    outline = parse_outline(page)
    return "|".join(outline.main_blocks(outline.in_template((), ())))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("plain &amp; simple &#233;&lt;b&gt;", "plain & simple é<b>"),
        (
            "<P>un<b>clo</B>sed\n  tags<br>here<p>next</div></p>last",
            "unclosed tags here|next|last",
        ),
        (
            "<title>T</title><style>p{}</style><script>'</p>'</script><!-- <p>x --><p>a<button>b</button>",
            "a",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header>a<footer>f</footer></article>",
            "T|a",
        ),
        (
            "<article><p>a<aside>s</aside><div class='topAd'>x</div><form>f</form><ul><li>b<li>c</ul></article>",
            "a|b|c",
        ),
        (
            "<article><p>a <i hidden>h</i><span style='display: none'>i</span><a href=x>link</a></article>",
            "a link",
        ),
        (
            "<article><h1>T</h1><p>a</article><section id=comments><article><p>long reader comment</section>",
            "T|a",
        ),
        (
            "<div><a>Home</a> | <a>About</a></div><div><h1>T</h1><p>the story</div><div>by the way</div>",
            "T|the story",
        ),
        (
            "<div><div><p>a story<p>without any title</div><div>remark</div></div>",
            "a story|without any title",
        ),
        (
            "<form><div class='with-sidebar ad-free'><h1>T</h1><p>the story</p><div id=sidebar>s</div>",
            "T|the story",
        ),
        (
            "<main><h1>T</h1><article><h2 id=related-work>R</h2><table><tr><td>a<td>b</table></article>",
            "T|R|a|b",
        ),
        ("<div>" * 5000 + "deep" + "&#" + "0" * 5000 + "33;<![oops", "deep!"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(page, expected):
    assert alone(page) == expected


@pytest.mark.parametrize(
    "cut", ['<a href="/ne', "</di", "<!-- old <b>menu</b>", "<a ", "<!--", "<!-- >"]
)
def test_ignores_truncated_trailing_markup(cut):
    assert (
        alone(f"<p>1 < 2 <!-->holds{cut}")
        == alone(f"<p>1 < 2 holds{cut * 50_000}")
        == "1 < 2 holds"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <h1> <article> </article> <main> <nav> <svg> <td> <tr> <a> < & x".split()
        )
    )
)
def test_parses_malformed_html_without_duplicating_text(tokens):
    assert alone("".join(tokens)).count("x") <= tokens.count("x")


@pytest.mark.parametrize("sizing", ["usual", "tiny"])
def test_detects_unmarked_boilerplate_by_frequency(spark, request, sizing):
    if sizing == "tiny":
        request.getfixturevalue("tiny_tasks")
    rng = random.Random(1)
    articles = [
        [
            generate_text(rng, 9),
            "Free to share." if i % 3 == 0 else generate_text(rng, 9),
        ]
        for i in range(30)
    ]
    articles += [articles[1]] * 200

    def render_page(page_idx: int, article: list[str]) -> str:
        offer = f"<div data-n={page_idx}><p>Offer number {page_idx % 4}</p></div>"
        return f"<div>Our site</div><p>{article[0]}</p>{offer}<p>{article[1]}</p><p>Thanks for reading.</p>"

    rows = [
        (i, f"http://site/{i}", render_page(i if i < 30 else 1, article))
        for i, article in enumerate(articles)
    ]
    result_df = extract_main_text(
        spark.createDataFrame(
            [*rows, (-1, "http://other/", render_page(0, ["a", "b"]))], PAGE_SCHEMA
        )
    )
    expected = [(i, "\n".join(article), 3) for i, article in enumerate(articles)]
    other_host_row = -1, "Our site\na\nOffer number 0\nb\nThanks for reading.", 0
    assert_same_rows(result_df.drop("url"), [*expected, other_host_row])


def test_handles_edge_case_inputs(spark):
    long_text = generate_text(random.Random(2), 200_000)
    rows = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (3, "http://b/", f"<p>{long_text}"),
    ]
    rows += [(4, "http://c/", "<div>same</div>")] * 5 + [
        (None, None, f"<div>no site</div>{i}") for i in range(4)
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "text", "host", "outline"
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, long_text),
        *[(4, "same")] * 5,
        *((None, f"no site\n{i}") for i in range(4)),
    ]
    assert_same_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_report_matches_article_text(spark, sample_folder):
    expected = []
    for page in read_table_rows(PAGES, sample_folder):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = queries.main_text(spark, sample_folder).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert any(row.template_blocks for row in actual)
