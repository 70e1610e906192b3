"""Reconcile saved, older and fresh search results into one labelled row per entity and search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.operators import hits as hit_steps
from siftwork.operators.columns import union_by_name
from siftwork.operators.hits import (
    ENTITY_KEYS,
    SOURCE_TERMS,
    clean_labels,
    ensure_labels,
    get_latest_per_search,
)
from siftwork.operators.label_reports import (
    find_inconsistent_entities,
    summarize_labels,
)
from siftwork.operators.languages import (
    label_incrementally,
    build_training_texts,
    train_detector,
)
from siftwork.runtime import materialize
from siftwork.sources.csv import write_csv
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.search_results import SnapshotHits, Snapshots, get_input_locations
from siftwork.sources.tables import LABEL_COLUMNS, write_table

# Break ties in this order to preserve the rows that curators have already seen.
SNAPSHOT_ORDER = ("saved", "older", "fresh")

_ROW_ORDER = ("snapshot_rank", "ord")


def reconcile_results(
    spark: SparkSession,
    inputs: Sequence[Snapshots],
    output: str,
    terms: Sequence[str] = SOURCE_TERMS,
    trigger: str | None = None,
    detector: str | None = None,
    keep_stored_labels: bool = True,
) -> DataFrame:
    """Merge, normalize, deduplicate and label the hits, write them as CSV per entity kind, and return them.

    The first run uses the same logic, just without saved state. ``inconsistencies`` reports the labels before
    reconciliation. Queries are repaired only if ``trigger`` is set. If no ``detector`` path is given, a detector is
    trained on the inputs and saved.
    """
    validate_no_path_overlap(spark, output, [detector, *get_input_locations(inputs)])
    reconciled = materialize(
        reconcile(spark, inputs, output, terms, trigger, detector, keep_stored_labels)
    )
    write_per_kind(reconciled, inputs, output)
    return reconciled


def reconcile(
    spark: SparkSession,
    inputs: Sequence[Snapshots],
    output: str,
    terms: Sequence[str],
    trigger: str | None,
    detector: str | None,
    keep_stored_labels: bool = True,
) -> DataFrame:
    """Run the steps of ``reconcile_results`` without the CSV export, as the first stage of a larger pipeline."""
    snapshots = [source.read(spark) for source in inputs]
    merged = materialize(
        union_by_name(*(_merge(hits, terms, keep_stored_labels) for hits in snapshots))
    )
    summary = materialize(summarize_labels(merged, _order()))
    write_table(find_inconsistent_entities(summary), f"{output}/inconsistencies")
    if detector:
        model = spark.read.parquet(detector)
    else:
        training_hits = clean_labels(
            ensure_labels(union_by_name(*(hits.everything for hits in snapshots)))
        )
        model = write_table(
            train_detector(build_training_texts(training_hits)), f"{output}/detector"
        )
    # Labels are derived from all rows but applied after deduplication, to avoid shuffling the dropped rows.
    deduped = hit_steps.replace_labels(
        _repair_and_deduplicate(merged, terms, trigger),
        summary.select(*ENTITY_KEYS, *LABEL_COLUMNS),
    )
    return label_incrementally(materialize(deduped.drop("snapshot_rank")), model)


def write_per_kind(hits: DataFrame, inputs: Sequence[Snapshots], output: str) -> None:
    """Write each entity kind's hits as CSV under the kind's name, using the columns of its own table."""
    for source in inputs:
        write_csv(source.kind.from_hits(hits), f"{output}/{source.kind.name}")


def _order() -> Column:
    return F.struct(*_ROW_ORDER)


def _merge(
    snapshots: SnapshotHits, terms: Sequence[str], keep_stored_labels: bool
) -> DataFrame:
    saved, older, fresh = (
        (
            None
            if hits is None
            else hit_steps.normalize_searches(hit_steps.filter_hits_with_entity(hits))
        )
        for hits in (snapshots.saved, snapshots.older, snapshots.fresh)
    )
    merged = hit_steps.merge_history(saved, older, fresh, terms)
    merged = clean_labels(
        ensure_labels(merged if keep_stored_labels else merged.drop(*LABEL_COLUMNS))
    )
    return merged.withColumn(
        "snapshot_rank",
        F.array_position(F.lit(list(SNAPSHOT_ORDER)), F.col("snapshot")),
    )


def _repair_and_deduplicate(
    merged: DataFrame, terms: Sequence[str], trigger: str | None
) -> DataFrame:
    latest_hits = get_latest_per_search(merged, ties=_ROW_ORDER)
    if trigger is None:
        return latest_hits
    # Repairing assigns the same query to all rows of an entity, which introduces new duplicates.
    repaired = hit_steps.repair_queries(
        materialize(latest_hits), trigger, terms, _order()
    )
    return get_latest_per_search(repaired.drop("repaired"), ties=_ROW_ORDER)
