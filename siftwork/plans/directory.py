"""Build a linked people table and its networks from crawled institute pages.

A site has an index of research areas, one page of people per area, and one page with all committee rosters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.html import Field, Selector, html_records
from siftwork.functions.similarity import MATCH_THRESHOLD
from siftwork.functions.text import absolute_url, trim_space
from siftwork.operators.extraction import (
    explode_records,
    explode_roster,
    join_linked_pages,
    paragraphs,
    parse_current_pages,
    split_sections,
)
from siftwork.operators.graphs import Graph, affiliation_graph
from siftwork.operators.linkage import link_records, fill_empty_titles
from siftwork.plans.networks import (
    build_person_edges,
    write_affiliation_graph,
    write_person_network,
)
from siftwork.runtime import materialize
from siftwork.sources.csv import write_csv
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.tables import SITE_PAGES

# URL paths and HTML selectors for each page type.
INDEX_PATH = "/research/areas"
ROSTER_PATH = "/people/committees"
AREA_SELECTOR = Selector("li", "taxonomy-term")
AREA_FIELDS = {
    "research_area": Field(Selector("a", "taxonomy-term__link")),
    "research_description": Field(Selector("div", "taxonomy-term__description")),
    "research_url": Field(Selector("a", "taxonomy-term__link"), "href"),
}
PERSON_SELECTOR = Selector("li", "personnel-list__person-item")
PERSON_FIELDS = {
    "name": Field(Selector("div", "personnel-list__person-name")),
    "description": Field(Selector("div", "personnel-list__person-role")),
    "url": Field(Selector("a", "personnel-list__person-link"), "href"),
}
ROSTER_SELECTOR = Selector("div", "text-plus-image text-plus-image__noimage")
ROSTER_TITLE_SELECTOR = Selector("strong")

LISTING_COLUMNS = (
    "name",
    "description",
    "url",
    "research_area",
    "research_url",
    "research_description",
)
PEOPLE_COLUMNS = (
    "site",
    *LISTING_COLUMNS,
    "committee_member",
    "score",
    "committee_title",
)
ROW_ORDER = (
    "site",
    "area_index",
    "person_index",
    "section_index",
    "seat_index",
    "name",
)


def parse_pages(pages: DataFrame, *output_cols: str) -> DataFrame:
    """Parse each page's latest fetch into ``output_cols``, by default ``areas``, ``people`` and ``paragraphs``."""
    html = F.col("html")
    parse_exprs = {
        "areas": html_records(
            F.when(matches_path(INDEX_PATH), html), AREA_SELECTOR, AREA_FIELDS
        ),
        "people": html_records(html, PERSON_SELECTOR, PERSON_FIELDS),
        "paragraphs": paragraphs(
            F.when(matches_path(ROSTER_PATH), html),
            ROSTER_SELECTOR,
            ROSTER_TITLE_SELECTOR,
        ),
    }
    return parse_current_pages(
        pages, {name: parse_exprs[name] for name in output_cols or parse_exprs}
    )


def matches_path(path: str) -> Column:
    """Return a predicate for pages at ``path`` on their site. The ``endswith`` check allows predicate pushdown."""
    return F.col("url").endswith(path) & (
        F.col("url") == absolute_url(F.col("site"), F.lit(path))
    )


def extract_research_areas(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per research area on each site's index page."""
    areas = explode_records(parsed_pages, ["site"], "areas", "area_index")
    return areas.withColumn(
        "research_url", absolute_url(F.col("site"), F.col("research_url"))
    )


def listings(parsed_pages: DataFrame) -> DataFrame:
    """Extract the people on each research area's page. ``parsed_pages`` is read twice, so materialize it first."""
    areas = extract_research_areas(parsed_pages)
    area_pages = join_linked_pages(areas, "research_url", parsed_pages, "people")
    people = explode_records(area_pages, areas.columns, "people", "person_index")
    with_absolute_urls = people.withColumn(
        "url", absolute_url(F.col("site"), F.col("url"))
    )
    return with_absolute_urls.select(
        "site", "area_index", "person_index", *LISTING_COLUMNS
    )


def find_crawl_gaps(pages: DataFrame) -> DataFrame:
    """Return research areas with no extracted people, with the ``reason`` and the number of page ``fetches``."""
    parsed_pages = materialize(
        parse_pages(pages, "areas", "people")
        .withColumn("listed", F.size("people"))
        .drop("people")
    )
    fetch_counts = pages.groupBy("site", "url").agg(F.count("*").alias("fetches"))
    areas = join_linked_pages(
        extract_research_areas(parsed_pages), "research_url", parsed_pages, "listed"
    )
    reason = (
        F.when(F.isnull("research_url"), "no_link")
        .when(F.isnull("fetches"), "not_fetched")
        .when(F.isnull("listed"), "fetch_failed")
        .otherwise("no_people")
    )
    gaps = join_linked_pages(
        areas.filter("coalesce(listed, 0) = 0"), "research_url", fetch_counts, "fetches"
    )
    classified_gaps = gaps.withColumn("reason", reason).fillna({"fetches": 0})
    return classified_gaps.select(
        "site", "area_index", "research_area", "research_url", "reason", "fetches"
    )


def extract_roster_sections(parsed_pages: DataFrame) -> DataFrame:
    """Extract the titled paragraphs from each site's committee page."""
    return split_sections(parsed_pages, ["site"], "paragraphs")


def extract_roster_seats(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per seat on each site's committee page."""
    seats = explode_roster(
        extract_roster_sections(parsed_pages).withColumn(
            "committee_title", trim_space(F.col("title"))
        )
    )
    return fill_empty_titles(seats).select(
        "site", "section_index", "seat_index", "committee_title", "committee_member"
    )


def export_people(
    spark: SparkSession, pages: str, output: str, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Link directory records to the rosters, write the table to ``people`` as CSV for review, and return it."""
    return _save_people(spark, pages, output, threshold).select(*PEOPLE_COLUMNS)


def build_network(
    spark: SparkSession, pages: str, output: str, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Write ``people`` as CSV, ``affiliation_graph`` and ``person_network`` as GEXF, and return the network's edges."""
    people = _save_people(spark, pages, output, threshold)
    graph = affiliation_graph(
        people.withColumn("place", F.struct("area_index", "person_index")), "place"
    )
    graph = Graph(*map(materialize, graph))
    person_edges = materialize(build_person_edges(graph))
    write_affiliation_graph(graph, f"{output}/affiliation_graph")
    write_person_network(graph.nodes, person_edges, f"{output}/person_network")
    return person_edges


def _save_people(
    spark: SparkSession, pages_path: str, output: str, threshold: int
) -> DataFrame:
    validate_no_path_overlap(spark, output, [pages_path])
    parsed_pages = materialize(parse_pages(SITE_PAGES.read(spark, pages_path)))
    people = materialize(
        link_records(
            materialize(listings(parsed_pages)),
            extract_roster_seats(parsed_pages),
            threshold,
        )
    )
    # Review answers reference rows by their position in this file, so the sort order must be deterministic.
    write_csv(people.orderBy(*ROW_ORDER).select(*PEOPLE_COLUMNS), f"{output}/people")
    return people
