"""Queries that match names in the people table against the current term's committee rosters."""

from pyspark.sql import DataFrame, SparkSession

from siftwork.operators import fuzzy, linkage
from siftwork.operators.joins import outer_merge
from siftwork.sources.tables import COMMITTEE_SEATS, PEOPLE_ROWS


def fuzzy_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of directory and roster names, across all sites, with a similarity score above 90."""
    people, seats = _load_people_and_seats(spark, folder)
    return fuzzy.fuzzy_join(people, "name", seats, "committee_member")


def fuzzy_name_join_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fuzzy name join for callers that accept approximate results.

    Delegates to ``fuzzy_name_join`` and misses no pairs, since signature-based matching is already fast. A lower edit
    distance limit would save little, and could reduce recall arbitrarily, depending on how names are mistyped.
    """
    return fuzzy_name_join(spark, folder)


def candidate_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count within-site name pairs by similarity score, to help choose a threshold."""
    people, seats = _load_people_and_seats(spark, folder)
    return fuzzy.score_histogram(people, "name", seats, "committee_member", ["site"])


def link_records(spark: SparkSession, folder: str) -> DataFrame:
    """Link the current term's seats to the directory by fuzzy name match, keeping unmatched rows from both sides."""
    people, seats = _load_people_and_seats(spark, folder)
    linked = linkage.link_records(
        _filter_directory_listings(people).distinct(), linkage.fill_empty_titles(seats)
    )
    return linked.select(
        "site",
        "name",
        "research_area",
        "seat_id",
        "committee_member",
        "committee_title",
        "score",
    )


def exact_name_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join people and seats on site and exact name, as a baseline for fuzzy linkage."""
    people, seats = _load_people_and_seats(spark, folder)
    people = people.select("row_id", "site", "name", "research_area")
    merged = outer_merge(
        people, seats.withColumnRenamed("committee_member", "name"), ["site", "name"]
    )
    return merged.select(
        "row_id", "seat_id", "site", "name", "research_area", "committee_title"
    )


def unmatched_member_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the three closest directory names for each unmatched roster name, such as a nickname."""
    people, seats = _load_people_and_seats(spark, folder)
    return linkage.suggest_names(_filter_directory_listings(people), seats)


def ambiguous_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find roster names that match multiple people within the same site."""
    people, seats = _load_people_and_seats(spark, folder)
    return linkage.find_ambiguous_matches(_filter_directory_listings(people), seats)


def name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each site's name spellings by transitive matches and map each to its cluster's most common spelling."""
    people, seats = _load_people_and_seats(spark, folder)
    mentions = people.select("site", "name").union(
        seats.select("site", "committee_member")
    )
    return fuzzy.cluster_names(mentions.toDF("site", "spelling"), "spelling", ["site"])


def _load_people_and_seats(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return PEOPLE_ROWS.load(spark, folder), COMMITTEE_SEATS.load(spark, folder)


def _filter_directory_listings(people: DataFrame) -> DataFrame:
    """Keep only directory listings. Rows without a research area come from a roster."""
    return people.select("site", "name", "research_area").dropna()
