"""Queries for the curators' review of repositories and accounts."""

from pyspark.sql import DataFrame, SparkSession

from siftwork.operators import review
from siftwork.operators.hits import ENTITY_KEYS, clean_labels
from siftwork.plans.review import (
    clean_search_results,
    publish_kept_entities,
    resume_state,
    review_results,
)
from siftwork.runtime import materialize, new_scratch_path
from siftwork.sources.search_results import (
    ACCOUNT,
    KINDS,
    REPOSITORY,
    EntityKind,
    Snapshots,
    load_hits,
)
from siftwork.sources.tables import (
    ENTITY_DECISIONS,
    LABEL_COLUMNS,
    REPO_RESULTS,
    USER_RESULTS,
    write_table,
)
from siftwork.streaming.decisions import follow_entity_decisions, follow_review_pace

HIT_COLUMNS = ("kind", "ord", "entity")
VERDICT_COLUMNS = ("finalized_language", "keep_resource")


def suggest_language(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest one language per entity from its detected languages, falling back to its search terms."""
    return review.summarize_entities(_load_cleaned_hits(spark, folder)).select(
        *ENTITY_KEYS, "candidates", "suggestion"
    )


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the queue of entities that need manual review, with a suggestion and a progress count."""
    return write_table(
        review.build_review_queue(
            review.summarize_entities(_load_cleaned_hits(spark, folder))
        ),
        new_scratch_path(spark, "queue"),
    )


def entity_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct values of every evidence column for each entity pending review."""
    hits = _load_cleaned_hits(spark, folder)
    return review.get_entity_evidence(
        hits,
        review.get_pending_entities(hits),
        {kind.name: kind.evidence for kind in KINDS},
    )


def resume_review(spark: SparkSession, folder: str) -> DataFrame:
    """Add the fresh crawl's new entities to the saved state and write the result as the new state."""
    state = resume_state(
        spark, _build_snapshot_inputs(folder, *KINDS), new_scratch_path(spark, "resume")
    )
    return state.select(*HIT_COLUMNS, "snapshot", *VERDICT_COLUMNS, "pending")


def apply_entity_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each entity's latest keep and language decisions to all of its hits."""
    hits = _load_cleaned_hits(spark, folder)
    updated_hits = review.apply_decisions(
        hits, review.summarize_entities(hits), ENTITY_DECISIONS.load(spark, folder)
    )
    return updated_hits.select(*HIT_COLUMNS, *VERDICT_COLUMNS, "decision_seq")


def entity_decisions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming equivalent of ``apply_entity_decisions``, saving results as decisions arrive."""
    paths = [
        table.location(folder)
        for table in (ENTITY_DECISIONS, REPO_RESULTS, USER_RESULTS)
    ]
    return follow_entity_decisions(
        spark, *paths, new_scratch_path(spark, "decisions")
    ).select(*HIT_COLUMNS, *VERDICT_COLUMNS, "decision_seq")


def conflicting_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return entities with conflicting final languages, most severe conflicts first."""
    return review.build_conflict_queue(
        review.summarize_entities(_load_cleaned_hits(spark, folder))
    ).drop("queue_length")


def conflict_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row-level labels of each entity whose conflict requires manual resolution."""
    hits = _load_cleaned_hits(spark, folder)
    return review.conflict_evidence(hits, review.summarize_entities(hits))


def resolve_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve language conflicts and return all hits. Unresolved conflicts are written to a review queue."""
    hits = _load_cleaned_hits(spark, folder)
    decisions = ENTITY_DECISIONS.load(spark, folder)
    verdicts = materialize(
        review.derive_conflict_verdicts(review.summarize_entities(hits), decisions)
    )
    write_table(
        review.build_conflict_queue(verdicts.filter("resolution = 'open'")),
        new_scratch_path(spark, "conflicts"),
    )
    return review.resolve_conflicts(hits, verdicts).select(
        *HIT_COLUMNS, "finalized_language", "resolution"
    )


def review_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report completed and remaining reviews for each entity kind."""
    decisions = ENTITY_DECISIONS.load(spark, folder)
    return review.compute_review_progress(
        _load_cleaned_hits(spark, folder), decisions, [kind.name for kind in KINDS]
    )


def review_pace_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count decisions per day in a streaming job and return the counts with a running total."""
    return follow_review_pace(
        spark, ENTITY_DECISIONS.location(folder), new_scratch_path(spark, "pace")
    )


def decision_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag decisions that are duplicated, superseded or probably mistyped, or that reference unknown entities."""
    return review.audit_decision_log(
        ENTITY_DECISIONS.load(spark, folder), load_hits(spark, folder)
    )


def review_repo_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repository hits after resuming the review, applying decisions and resolving conflicts."""
    return _run_review(spark, folder, REPOSITORY)


def review_user_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account hits after resuming the review, applying decisions and resolving conflicts."""
    return _run_review(spark, folder, ACCOUNT)


def search_results_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw snapshots into two final CSV folders in one restartable job; return one row per entity and search query."""
    decisions_path = ENTITY_DECISIONS.location(folder)
    cleaned = clean_search_results(
        spark,
        _build_snapshot_inputs(folder, *KINDS),
        decisions_path,
        new_scratch_path(spark, "cleaning"),
    )
    return cleaned.select(
        *ENTITY_KEYS,
        "cleaned_search_query",
        "ord",
        "snapshot",
        "query_time",
        *LABEL_COLUMNS,
    )


def conflict_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the language conflicts still unresolved after review, most severe first, with their evidence."""
    output_path = new_scratch_path(spark, "review")
    review_results(
        spark,
        _build_snapshot_inputs(folder, *KINDS),
        ENTITY_DECISIONS.location(folder),
        output_path,
    )
    return spark.read.parquet(f"{output_path}/conflict_evidence")


def kept_entity_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a dataset with one row per repository or account retained after cleaning."""
    cleaned_path = new_scratch_path(spark, "cleaning")
    clean_search_results(
        spark,
        _build_snapshot_inputs(folder, *KINDS),
        ENTITY_DECISIONS.location(folder),
        cleaned_path,
    )
    return publish_kept_entities(
        spark, cleaned_path, new_scratch_path(spark, "dataset")
    )


def _load_cleaned_hits(spark: SparkSession, folder: str) -> DataFrame:
    return clean_labels(load_hits(spark, folder))


def _build_snapshot_inputs(folder: str, *kinds: EntityKind) -> list[Snapshots]:
    return [Snapshots.in_one_table(kind, kind.table.location(folder)) for kind in kinds]


def _run_review(spark: SparkSession, folder: str, kind: EntityKind) -> DataFrame:
    hits = review_results(
        spark,
        _build_snapshot_inputs(folder, kind),
        ENTITY_DECISIONS.location(folder),
        new_scratch_path(spark, "review"),
    )
    return kind.from_hits(hits).select("ord", kind.key, *VERDICT_COLUMNS)
