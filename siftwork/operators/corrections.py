"""Review queues and row-level manual corrections for the linked people table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.functions.text import differs
from siftwork.operators.columns import conditional_update, filter_mismatches
from siftwork.operators.ordering import with_queue_position
from siftwork.operators.skew import lookup_join

AREA_SEPARATOR = ", "


def mismatch_queue(people: DataFrame) -> DataFrame:
    """Return rows whose directory and roster names differ, with queue position (by ``row_id``) and queue length."""
    display_cols = ["site", "name", "committee_member", "url"]
    queue = with_queue_position(
        filter_mismatches(people, "name", "committee_member").select(
            "row_id", *display_cols
        ),
        ["row_id"],
    )
    return queue.select("row_id", "queue_position", "queue_length", *display_cols)


def area_queue(people: DataFrame, log: DataFrame) -> DataFrame:
    """Return rows pending review for additional areas, with queue position (by ``row_id``) and progress counts.

    Any non-null ``additional_areas``, even an empty string, marks a row as reviewed. Name corrections are applied.
    """
    display_cols = ["site", "name", "research_area", "research_url"]
    reviewed_ids = log.dropna(subset=["additional_areas"]).select("row_id").distinct()
    pending = (
        correct_names(people, log)
        .join(reviewed_ids, "row_id", "left_anti")
        .select("row_id", *display_cols)
    )
    reviewed_count = (people.agg(F.count("*")).scalar() - F.col("queue_length")).alias(
        "answered_rows"
    )
    return with_queue_position(pending, ["row_id"]).select(
        "row_id", "queue_position", "queue_length", reviewed_count, *display_cols
    )


def correct_names(people: DataFrame, log: DataFrame) -> DataFrame:
    """Set both name columns of each mismatched row to its latest ``corrected_name``."""
    name_decisions = log.dropna(subset=["corrected_name"])
    corrections = name_decisions.groupBy("row_id").agg(
        F.max_by("corrected_name", "seq").alias("_corrected")
    )
    corrected = F.col("_corrected")
    should_update = (
        differs(F.col("name"), F.col("committee_member")) & corrected.isNotNull()
    )
    joined = people.join(corrections, "row_id", "left")
    return conditional_update(
        joined, should_update, {"name": corrected, "committee_member": corrected}
    ).drop("_corrected")


def append_areas(people: DataFrame, log: DataFrame) -> DataFrame:
    """Append each row's ``additional_areas`` to ``research_area`` in ``seq`` order, ignoring duplicate log entries."""
    area_decisions = log.select("row_id", "seq", "additional_areas").dropna().distinct()
    ordered_areas = F.sort_array(F.collect_list(F.struct("seq", "additional_areas")))[
        "additional_areas"
    ]
    joined = people.join(
        area_decisions.groupBy("row_id").agg(ordered_areas.alias("_added")),
        "row_id",
        "left",
    )
    combined_areas = F.concat_ws(AREA_SEPARATOR, "research_area", "_added")
    return conditional_update(
        joined, F.isnotnull("_added"), {"research_area": combined_areas}
    ).drop("_added")


def apply_row_decisions(people: DataFrame, log: DataFrame) -> DataFrame:
    """Apply all review decisions. Always pass the original people table, as appending areas is not idempotent."""
    return append_areas(correct_names(people, log), log)


def audit_row_decisions(people: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per decision, with its ``deliveries`` count and the status of its name and area changes."""
    decisions = log.groupBy(
        "seq",
        "row_id",
        F.isnotnull("corrected_name").alias("renames"),
        F.isnotnull("additional_areas").alias("adds"),
    ).agg(F.count("*").alias("deliveries"))
    latest_seqs = log.groupBy("row_id").agg(
        F.max(F.when(F.isnotnull("corrected_name"), F.col("seq"))).alias("last_seq")
    )
    mismatch_flags = people.select(
        "row_id", differs(F.col("name"), F.col("committee_member")).alias("mismatches")
    )
    row_status = F.when(F.isnull("mismatches"), "unknown_row")
    name_status = row_status.when(~F.col("mismatches"), "names_agree").when(
        F.col("seq") < F.col("last_seq"), "superseded"
    )
    return lookup_join(
        decisions, latest_seqs.join(mismatch_flags, "row_id"), ["row_id"], ["seq"]
    ).select(
        "seq",
        "row_id",
        "deliveries",
        F.when(F.col("renames"), name_status.otherwise("applied")).alias("name_status"),
        F.when(F.col("adds"), row_status.otherwise("applied")).alias("areas_status"),
    )


def added_areas(people: DataFrame, log: DataFrame) -> DataFrame:
    """Return ``(site, name, affiliation)`` for each comma-separated area added to a row."""
    exploded = log.select(
        "row_id", F.explode(F.split("additional_areas", ",")).alias("piece")
    )
    areas = (
        exploded.select("row_id", F.trim("piece").alias("affiliation"))
        .filter("affiliation != ''")
        .distinct()
    )
    joined = lookup_join(
        areas,
        people.select("row_id", "site", "name"),
        ["row_id"],
        ["affiliation"],
        "inner",
    )
    return joined.select("site", "name", "affiliation")
