"""Queries that normalize, deduplicate, label and store search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.operators import hits, label_reports, languages
from siftwork.operators.dedupe import keep_first
from siftwork.operators.hits import SEARCH_KEYS, clean_labels, normalize_searches
from siftwork.plans import results_store
from siftwork.plans.reconcile import SNAPSHOT_ORDER, reconcile_results
from siftwork.runtime import materialize, new_scratch_path
from siftwork.sources.search_results import (
    ACCOUNT,
    KINDS,
    REPOSITORY,
    EntityKind,
    Snapshots,
    load_hits,
)
from siftwork.sources.tables import LABEL_COLUMNS, REPO_RESULTS, USER_RESULTS
from siftwork.streaming.deliveries import follow_results

# Query fragment that identifies a search term missing its first word.
TRUNCATED_QUERY = "q=Humanities"


def normalize_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each hit's request URL and timestamp for comparison."""
    return _load_normalized_searches(spark, folder).select(
        "kind", "ord", "cleaned_search_query", "query_time"
    )


def merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the saved hits with the fresh crawl and any older hits missing from the saved state."""
    searches = _load_normalized_searches(spark, folder)
    merged = hits.merge_history(
        *(searches.filter(F.col("snapshot") == name) for name in SNAPSHOT_ORDER)
    )
    return merged.select("kind", "ord", "snapshot", "entity", "cleaned_search_query")


def harmonize_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate each entity's first non-null labels and highest confidence to all of its hits."""
    return hits.propagate_entity_labels(_load_cleaned_hits(spark, folder)).select(
        "kind", "ord", "entity", *LABEL_COLUMNS
    )


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first hit per entity and search query, which shows when the entity was discovered."""
    value_columns = [
        "ord",
        "search_query",
        "search_query_time",
        "natural_language",
        "finalized_language",
    ]
    return keep_first(
        _load_normalized_searches(spark, folder).select(*SEARCH_KEYS, *value_columns),
        SEARCH_KEYS,
        "ord",
        F.count("*").alias("hits"),
    )


def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest hit per entity and search query."""
    value_columns = [
        "ord",
        "query_time",
        "snapshot",
        "entity_text",
        "finalized_language",
        "keep_resource",
    ]
    return hits.get_latest_per_search(
        _load_normalized_searches(spark, folder).select(*SEARCH_KEYS, *value_columns)
    )


def repair_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return every hit's query, repairing those of entities found through a truncated search term."""
    repaired = hits.repair_queries(
        _load_normalized_searches(spark, folder), TRUNCATED_QUERY
    )
    return repaired.select("kind", "ord", "entity", "cleaned_search_query", "repaired")


def finalize_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return every hit's final language and keep flag after applying the automatic labelling rules."""
    finalized = languages.reject_empty_repositories(
        languages.finalize_language(_load_cleaned_hits(spark, folder))
    )
    return finalized.select("kind", "ord", "finalized_language", "keep_resource")


def label_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first hit per entity and search query, detect languages for unlabelled hits and apply the labelling rules."""
    normalized = normalize_searches(_load_cleaned_hits(spark, folder))
    detector = materialize(
        languages.train_detector(languages.build_training_texts(normalized))
    )
    projected = normalized.select(
        *SEARCH_KEYS, "ord", "entity_text", "size", "natural_language", *LABEL_COLUMNS
    )
    finalized = languages.label_incrementally(
        materialize(keep_first(projected, SEARCH_KEYS, "ord")), detector
    )
    return finalized.select(*SEARCH_KEYS, "ord", "newly_detected", *LABEL_COLUMNS)


def consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find entities with no final language or with conflicting labels across rows."""
    return label_reports.find_inconsistent_entities(
        label_reports.summarize_labels(_load_cleaned_hits(spark, folder))
    )


def language_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, labelled and rejected entities per search term and language."""
    return label_reports.compute_language_coverage(_load_cleaned_hits(spark, folder))


def detection_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of stored detections against final labels, to show which detected codes are reliable."""
    return label_reports.compute_confusion_matrix(_load_cleaned_hits(spark, folder))


def reconcile_repo_results(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the saved, older and fresh results into one labelled row per repository and search query."""
    return _reconcile(spark, folder, REPOSITORY)


def reconcile_user_results(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the saved, older and fresh results into one labelled row per account and search query."""
    return _reconcile(spark, folder, ACCOUNT)


def reconcile_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile both entity kinds without saved state, using stored labels only to train the detector."""
    locations = {kind: kind.table.location(folder) for kind in KINDS}
    inputs = [
        Snapshots(kind, fresh=location, older=location, tagged=True)
        for kind, location in locations.items()
    ]
    reconciled = reconcile_results(
        spark, inputs, new_scratch_path(spark, "reconcile"), keep_stored_labels=False
    )
    return reconciled.select(*SEARCH_KEYS, "ord", "query_time", *LABEL_COLUMNS)


def results_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the account results to CSV and read them back."""
    return results_store.export_csv(
        spark, ACCOUNT, USER_RESULTS.location(folder), new_scratch_path(spark, "export")
    )


def results_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fresh crawl into the stored repository results and return the merged table."""
    source = Snapshots.in_one_table(REPOSITORY, REPO_RESULTS.location(folder))
    upserted = results_store.upsert_results(
        spark, [source], new_scratch_path(spark, "upsert")
    )
    column_names = "full_name cleaned_search_query action ord query_time description finalized_language keep_resource"
    return REPOSITORY.from_hits(upserted).select(*column_names.split())


def results_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repository hits globally sorted by descending query time and return each hit's position."""
    sorted_hits = results_store.write_newest_first(
        spark,
        REPOSITORY,
        REPO_RESULTS.location(folder),
        new_scratch_path(spark, "sort"),
    )
    return sorted_hits.select("ord", "sort_position", "query_time", "full_name")


def latest_results_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest hit per repository and search query, maintained by a streaming job as results arrive."""
    latest = follow_results(
        spark,
        REPOSITORY,
        REPO_RESULTS.location(folder),
        new_scratch_path(spark, "latest"),
    )
    column_names = "full_name cleaned_search_query ord query_time description size hits"
    return REPOSITORY.from_hits(latest).select(*column_names.split())


def _load_normalized_searches(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_searches(load_hits(spark, folder))


def _load_cleaned_hits(spark: SparkSession, folder: str) -> DataFrame:
    return clean_labels(load_hits(spark, folder))


def _reconcile(spark: SparkSession, folder: str, kind: EntityKind) -> DataFrame:
    inputs = [Snapshots.in_one_table(kind, kind.table.location(folder))]
    reconciled = kind.from_hits(
        reconcile_results(spark, inputs, new_scratch_path(spark, "reconcile"))
    )
    column_names = (
        "cleaned_search_query ord snapshot query_time natural_language newly_detected"
    )
    return reconciled.select(kind.key, *column_names.split(), *LABEL_COLUMNS)
