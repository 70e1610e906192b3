"""Queries on stored web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.html import Selector
from siftwork.operators.extraction import paragraphs, split_sections
from siftwork.plans import directory
from siftwork.runtime import materialize, new_scratch_path
from siftwork.sources.tables import SITE_PAGES, WEB_PAGES
from siftwork.streaming.deliveries import follow_directory


def research_area_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each site's research areas in page order, with description and absolute URL."""
    return directory.extract_research_areas(
        _load_parsed_pages(spark, folder, directory.INDEX_PATH, "areas")
    )


def directory_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the people listed on the page that each research area links to."""
    return directory.listings(
        materialize(
            directory.parse_pages(SITE_PAGES.load(spark, folder), "areas", "people")
        )
    )


def roster_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the paragraphs of each site's committee page, split into title and body."""
    return directory.extract_roster_sections(
        _load_parsed_pages(spark, folder, directory.ROSTER_PATH, "paragraphs")
    )


def committee_roster_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one row per committee seat, with role markers removed from the names."""
    return directory.extract_roster_seats(
        _load_parsed_pages(spark, folder, directory.ROSTER_PATH, "paragraphs")
    )


def crawl_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List research areas with no extracted people and the reason for each, as a work queue for the crawler."""
    return directory.find_crawl_gaps(SITE_PAGES.load(spark, folder))


def web_page_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Extract paragraphs from the first article of arbitrary web pages, using their bold text as titles."""
    paragraphs_col = paragraphs(F.col("html"), Selector("article"), Selector("b"))
    return split_sections(
        WEB_PAGES.load(spark, folder, spread=True), ["page_id"], paragraphs_col
    )


def directory_people_export(spark: SparkSession, folder: str) -> DataFrame:
    """Link directory listings to committee seats by fuzzy name match and export them to CSV for review."""
    return directory.export_people(
        spark, SITE_PAGES.location(folder), new_scratch_path(spark, "directory")
    )


def directory_network(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the people table, affiliation graph and person network from pages; return the network's edges."""
    return directory.build_network(
        spark, SITE_PAGES.location(folder), new_scratch_path(spark, "directory")
    )


def directory_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the directory listings maintained by a streaming job as pages are crawled and recrawled."""
    listings = follow_directory(
        spark, SITE_PAGES.location(folder), new_scratch_path(spark, "directory")
    )
    return listings.drop("research_url", "research_description")


def _load_parsed_pages(
    spark: SparkSession, folder: str, path: str, record_type: str
) -> DataFrame:
    return directory.parse_pages(
        SITE_PAGES.load(spark, folder).filter(directory.matches_path(path)), record_type
    )
