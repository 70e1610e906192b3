"""Tests for extraction from stored HTML pages. All markup is synthetic, and much of it is deliberately malformed."""

import time
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwork.functions.html import Field, Selector, html_records, extract_page_records
from siftwork.operators.extraction import explode_records, explode_roster
from siftwork.queries import pages
from siftwork.sources.tables import SITE_PAGES, WEB_PAGES
from tests import brute_force
from tests.helpers import assert_same_records, assert_same_rows, read_table_rows


@pytest.fixture
def crawl(folder) -> brute_force.ParsedCrawl:
    return brute_force.ParsedCrawl(read_table_rows(SITE_PAGES, folder))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<div><p>a<p>b</div>c", ["ab", "b"]),
        ("<P>a</i>b<br>c</br>d</P>e", ["abcd"]),
        ("<p>a<!-- </p> --><script>'</p>'</script><style>p{}</style>b</p>", ["ab"]),
        ("<p> a\r\n&amp;&nbsp;&#246;&am </p>", [" a\r\n&\xa0ö&am "]),
        ("<p/>a<p></p>", ["", ""]),
        ("<p>a<![broken]>b</p><p>c", ["ab", "c"]),
        ("<p>&#" + "9" * 5000 + ";</p><p>b</p>", ["\N{REPLACEMENT CHARACTER}", "b"]),
        ("<i>" * 5000 + "<p>deep", ["deep"]),
        ("", []),
        (None, []),
    ],
    ids=range(10),
)
def test_extracts_paragraph_text_from_malformed_pages(page, texts):
    assert [
        row["text"]
        for row in extract_page_records(page, Selector("p"), {"text": Field()})
    ] == texts


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", "<!-- >"])
def test_unterminated_markup_is_parsed_in_linear_time(unfinished):
    start = time.process_time()
    (row,) = extract_page_records(
        f"<p>kept{unfinished * 50_000}", Selector("p"), {"text": Field()}
    )
    assert row["text"].startswith("kept") and time.process_time() - start < 5


def test_field_uses_only_first_matching_descendant():
    page = '<li class="a item"><a>none</a><a href="/2">two</a></li>'
    page += '<li class="items"></li><li class=item></li><a href=x>'
    fields = {"name": Field(Selector("a")), "link": Field(Selector("a"), "href")}
    assert extract_page_records(page, Selector("li", "item"), fields) == [
        {"name": "none", "link": None},
        {"name": None, "link": None},
    ]


def test_selector_matches_entity_encoded_class(spark):
    markup = [
        "<li class=item>a",
        "<LI CLASS='x it&#101;m'>b",
        "<li class=&#105;tem>c",
        "<li>&amp;",
        None,
    ]
    records_col = html_records(F.col("html"), Selector("li", "item"), {"text": Field()})
    df = spark.createDataFrame([(page,) for page in markup], "html string")
    assert_same_rows(
        explode_records(df, [], records_col, "at"), [(0, "a"), (0, "b"), (0, "c")]
    )


def test_nested_paragraph_extraction_does_not_buffer_entire_batch(spark, monkeypatch):
    extractors, original_arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda fn: extractors.append(fn)
        or original_arrow_udf(return_type)(fn),
    )
    records_col = html_records(F.col("html"), Selector("p"), {"text": Field()})
    markup = [
        None if page_id % 7 == 0 else f"<p>{page_id:0500}" * 40
        for page_id in range(200)
    ]
    df = explode_records(
        spark.createDataFrame(list(enumerate(markup)), "id long, html string"),
        ["id"],
        records_col,
        "at",
    )
    expected = [
        (page_id, i, 500 * (40 - i), page_id)
        for page_id in range(200)
        if page_id % 7
        for i in range(40)
    ]
    assert_same_rows(
        df.selectExpr("id", "at", "length(text)", "int(right(text, 3))"), expected
    )

    batch = pa.array(markup)
    tracemalloc.start()
    try:
        assert sum(map(len, extractors[0](iter([batch])))) == len(markup)
        assert (
            tracemalloc.get_traced_memory()[1]
            < sum(length for _, _, length, _ in expected) / 5
        )
    finally:
        tracemalloc.stop()


def test_explode_roster_splits_text_into_members(spark):
    body = "Ada Quill (Chair), Bo Reed\r\nCy Dunn, x, Co-chair Di Moss,\xa0Ed Fay (Chair, ex officio), Gil\nHo (guest)"
    section_df = spark.createDataFrame([(body,)], "body string")
    names = ["Ada Quill", "Bo Reed", "Cy Dunn", "Ed Fay", "Gil\nHo (guest)"]
    assert_same_rows(explode_roster(section_df), enumerate(names))
    assert (
        explode_roster(section_df, retrim=False).first().committee_member
        == "Ada Quill "
    )


def test_research_areas(spark, folder, crawl):
    assert_same_records(pages.research_area_extract(spark, folder), crawl.areas)


@pytest.mark.parametrize("query", [pages.directory_extract, pages.directory_stream])
def test_listings(spark, folder, crawl, query):
    assert crawl.listings
    assert_same_records(query(spark, folder), crawl.listings)


def test_roster_sections_and_seats(spark, folder, crawl):
    assert crawl.seats
    assert_same_rows(pages.roster_sections(spark, folder), crawl.sections)
    assert_same_records(pages.committee_roster_extract(spark, folder), crawl.seats)


def test_crawl_gaps(spark, folder, crawl):
    fetch_counts = Counter(
        (fetch["site"], fetch["url"]) for fetch in read_table_rows(SITE_PAGES, folder)
    )
    areas_with_listings = {
        (listing["site"], listing["area_index"]) for listing in crawl.listings
    }
    gaps = []
    for area in crawl.areas:
        page_key = area["site"], area["research_url"]
        reasons = {
            "no_link": page_key[1] is None,
            "not_fetched": not fetch_counts[page_key],
            "fetch_failed": page_key not in crawl.pages,
        }
        if (area["site"], area["area_index"]) not in areas_with_listings:
            gaps.append(
                {
                    **area,
                    "reason": next(filter(reasons.get, reasons), "no_people"),
                    "fetches": fetch_counts[page_key],
                }
            )
    assert len({gap["reason"] for gap in gaps}) >= 3
    assert_same_records(pages.crawl_gaps(spark, folder), gaps)


def test_web_page_sections(spark, folder):
    expected = [
        (page["page_id"], *section)
        for page in read_table_rows(WEB_PAGES, folder)
        for section in brute_force.Node.parse(page["html"]).sections(
            "article", None, "b"
        )
    ]
    assert_same_rows(pages.web_page_sections(spark, folder), expected)


def test_linked_people(spark, folder, crawl):
    assert_same_records(
        pages.directory_people_export(spark, folder),
        brute_force.link(crawl.listings, crawl.seats),
    )


def test_person_network(spark, folder, crawl):
    members = defaultdict(set)
    for row in brute_force.link(crawl.listings, crawl.seats):
        for affiliation in (row.get("research_area"), row.get("committee_title")):
            if affiliation is not None and row["name"] is not None:
                members[row["site"], affiliation].add(row["name"])
    weights = Counter(
        (site, *pair)
        for (site, _), names in members.items()
        for pair in combinations(sorted(names), 2)
    )
    assert_same_rows(
        pages.directory_network(spark, folder),
        [(*pair, weight) for pair, weight in weights.items()],
    )
