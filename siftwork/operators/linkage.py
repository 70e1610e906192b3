"""Link committee roster seats to directory listings by fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.functions.similarity import MATCH_THRESHOLD
from siftwork.operators.columns import conditional_update, fill_missing
from siftwork.operators.fuzzy import find_closest_names, fuzzy_join
from siftwork.operators.skew import lookup_join, tiled_join
from siftwork.runtime import materialize

# Rosters leave the title empty for this committee.
UNTITLED_COMMITTEE = "Executive Committee"

MEMBER = ["site", "committee_member"]


def fill_empty_titles(seats: DataFrame, title: str = UNTITLED_COMMITTEE) -> DataFrame:
    """Replace empty committee titles with ``title``. Null titles stay null."""
    return conditional_update(
        seats, F.col("committee_title") == "", {"committee_title": F.lit(title)}
    )


def match_members(
    listings: DataFrame, seats: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Fuzzy match directory and roster names within each site, returning ``(site, name, committee_member, score)``."""
    return materialize(
        fuzzy_join(listings, "name", seats, "committee_member", ["site"], threshold)
    )


def link_records(
    listings: DataFrame, seats: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Full outer join listings and seats on fuzzy-matched names. Unmatched listings and seats appear once.

    A seat is linked to every directory name it matches. An unmatched seat keeps its roster name with a null ``score``.
    """
    seat_matches = tiled_join(
        seats, match_members(listings, seats, threshold), MEMBER, "left"
    )
    resolved_seats = materialize(
        fill_missing(seat_matches, {"name": F.col("committee_member")})
    )
    return tiled_join(listings, resolved_seats, ["site", "name"], "full")


def find_ambiguous_matches(
    listings: DataFrame, seats: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Return the matches for roster names that match multiple directory names and would fan out when linked."""
    matches = match_members(listings, seats, threshold)
    match_stats = matches.groupBy(*MEMBER).agg(
        F.count("*").alias("candidates"), F.max("score").alias("best")
    )
    ambiguous = match_stats.filter("candidates > 1").join(
        seats.groupBy(*MEMBER).agg(F.count("*").alias("seats")), MEMBER
    )
    return lookup_join(matches, ambiguous, MEMBER, ["name"], "inner").select(
        *MEMBER,
        "name",
        "score",
        "candidates",
        "seats",
        (F.col("score") == F.col("best")).alias("is_best")
    )


def suggest_names(
    listings: DataFrame,
    seats: DataFrame,
    top_n: int = 3,
    threshold: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Suggest the closest directory names for unmatched roster names. Only unmatched names are scored exhaustively."""
    matched = match_members(listings, seats, threshold).select(*MEMBER).distinct()
    unmatched = materialize(
        seats.select(*MEMBER).distinct().join(matched, MEMBER, "left_anti")
    )
    suggestions = find_closest_names(
        unmatched, "committee_member", listings, "name", ["site"], top_n
    )
    return suggestions.select(
        *MEMBER, F.col("rank").alias("suggestion_rank"), "name", "score"
    )
