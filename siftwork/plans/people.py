"""Build review queues for the linked people table and apply the decisions logged so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.operators.corrections import (
    apply_row_decisions,
    area_queue,
    mismatch_queue,
)
from siftwork.operators.ordering import preview_rows
from siftwork.runtime import materialize
from siftwork.sources.csv import write_csv
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.tables import PEOPLE_ROWS, ROW_DECISIONS, write_table
from siftwork.sources.versions import SnapshotStore


def clean_people(
    spark: SparkSession, people: str, decisions: str | None, output: str
) -> DataFrame:
    """Write a ``preview``, two review queues and a new CSV version under ``cleaned``, and return the cleaned table.

    ``mismatches`` queues names for review and ``area_queue`` queues research areas. Each run recomputes its result
    from the original table and the full decision log, so it is safe to interrupt and rerun.
    """
    validate_no_path_overlap(spark, output, [people, decisions])
    people_df = PEOPLE_ROWS.read(spark, people)
    decision_log = ROW_DECISIONS.read_if_given(spark, decisions)
    validate_row_ids_unchanged(people_df, decision_log, output)
    cleaned = materialize(apply_row_decisions(people_df, decision_log))
    write_csv(preview_rows(people_df, ["row_id"]), f"{output}/preview")
    write_table(mismatch_queue(people_df), f"{output}/mismatches")
    write_table(area_queue(people_df, decision_log), f"{output}/area_queue")
    SnapshotStore(spark, f"{output}/cleaned").write_csv(cleaned)
    return cleaned


def validate_row_ids_unchanged(
    people: DataFrame, decision_log: DataFrame, output: str
) -> None:
    """Raise if a decided ``row_id`` has changed content since the last run in ``output``; else save the row hashes."""
    hash_store = SnapshotStore(people.sparkSession, f"{output}/shown_rows")
    row_hash = F.xxhash64(
        "site", "name", "research_area", "committee_member", "committee_title"
    )
    current = people.select("row_id", row_hash.alias("content"))
    previous = hash_store.latest()
    if previous is not None:
        decided = previous.join(
            decision_log.select("row_id").distinct(), "row_id", "left_semi"
        )
        num_changed = (
            decided.toDF("row_id", "earlier")
            .join(current, "row_id")
            .filter("earlier != content")
            .count()
        )
        if num_changed:
            raise ValueError(
                f"{num_changed} answered rows have changed; the answers belong to another version of the table."
            )
    hash_store.write(current)
