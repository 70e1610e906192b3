"""Review search results: apply curator decisions, check for conflicts and queue unresolved entities."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siftwork.operators import review
from siftwork.operators.columns import filter_values, union_by_name
from siftwork.operators.hits import (
    SOURCE_TERMS,
    clean_labels,
    ensure_labels,
    normalize_searches,
)
from siftwork.plans.reconcile import reconcile, write_per_kind
from siftwork.runtime import materialize
from siftwork.sources.files import exists, fingerprint_files, validate_no_path_overlap
from siftwork.sources.search_results import KINDS, Snapshots, get_input_locations
from siftwork.sources.tables import ENTITY_DECISIONS, write_table
from siftwork.sources.versions import SnapshotStore, load_or_build


def resume_state(
    spark: SparkSession, inputs: Sequence[Snapshots], output: str
) -> DataFrame:
    """Add newly crawled entities to the review state, write it as the next version of ``state`` and return it.

    The first version builds on the saved input snapshot, if any; each later one builds on the previous version.
    """
    validate_no_path_overlap(spark, output, get_input_locations(inputs))
    state_store = SnapshotStore(spark, f"{output}/state")
    return state_store.write(
        review.mark_pending(_load_resumed_hits(spark, inputs, state_store.latest()))
    )


def review_results(
    spark: SparkSession, inputs: Sequence[Snapshots], decisions: str | None, output: str
) -> DataFrame:
    """Resume from the saved state, apply the decisions, and write a new CSV version per entity kind.

    Entities that still need review are written to ``queue`` and ``conflicts``, with supporting data in ``evidence`` and
    ``conflict_evidence``. Only decisions on queued entities apply; the rest are written to ``unapplied``. Each run
    recomputes its result from the original inputs and the full decision log, so it is safe to interrupt and rerun.
    """
    validate_no_path_overlap(spark, output, [decisions, *get_input_locations(inputs)])
    decision_log = ENTITY_DECISIONS.read_if_given(spark, decisions)
    reviewed = _run_review(
        _load_resumed_hits(spark, inputs),
        decision_log,
        inputs,
        output,
        queued_only=True,
    )
    for source in inputs:
        SnapshotStore(spark, f"{output}/{source.kind.name}").write_csv(
            source.kind.from_hits(reviewed)
        )
    return reviewed


def clean_search_results(
    spark: SparkSession,
    inputs: Sequence[Snapshots],
    decisions: str | None,
    output: str,
    terms: Sequence[str] = SOURCE_TERMS,
    trigger: str | None = None,
    detector: str | None = None,
) -> DataFrame:
    """Run reconciliation, review and conflict checks end to end, and write the final rows as CSV per entity kind.

    All current decisions apply, even if a rule has since resolved the entity. The reconciled rows are reused while the
    inputs and options are unchanged, so a restart or a run with new decisions only repeats the review.
    """
    validate_no_path_overlap(
        spark, output, [decisions, detector, *get_input_locations(inputs)]
    )
    decision_log = ENTITY_DECISIONS.read_if_given(spark, decisions)
    options = list(terms), trigger, detector
    staging_path = f"{output}/reconciled/{_fingerprint(spark, inputs, *options)}"
    reconciled = load_or_build(
        spark,
        f"{staging_path}/hits",
        lambda: reconcile(spark, inputs, staging_path, *options),
    )
    reviewed = _run_review(reconciled, decision_log, inputs, output, queued_only=False)
    write_per_kind(reviewed, inputs, output)
    return reviewed


def publish_kept_entities(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Write the entities retained by a cleaning job to one table per kind, and return the union of both tables."""
    validate_no_path_overlap(spark, output, [cleaned])
    if not exists(spark, f"{cleaned}/reviewed"):
        raise FileNotFoundError(f"There are no cleaned search results in {cleaned}.")
    entities = materialize(
        review.get_kept_entities(
            normalize_searches(spark.read.parquet(f"{cleaned}/reviewed"))
        )
    )
    return union_by_name(
        *(
            write_table(
                entities.filter(entities.kind == kind.name), f"{output}/{kind.name}"
            )
            for kind in KINDS
        )
    )


def _fingerprint(
    spark: SparkSession, inputs: Sequence[Snapshots], *options: object
) -> str:
    file_fingerprints = [
        fingerprint_files(spark, path) for path in get_input_locations(inputs)
    ]
    return hashlib.sha256(
        repr((list(inputs), file_fingerprints, options)).encode()
    ).hexdigest()[:16]


def _load_resumed_hits(
    spark: SparkSession, inputs: Sequence[Snapshots], state: DataFrame | None = None
) -> DataFrame:
    snapshots = [source.read(spark, state) for source in inputs]
    if state is None:
        dfs = [
            review.resume_review(hits.saved, hits.fresh, source.tagged)
            for hits, source in zip(snapshots, inputs)
        ]
    else:
        fresh = union_by_name(*(hits.fresh for hits in snapshots))
        dfs = [
            review.resume_review(state, fresh, all(source.tagged for source in inputs))
        ]
    return materialize(clean_labels(union_by_name(*map(ensure_labels, dfs))))


def _run_review(
    hits: DataFrame,
    decision_log: DataFrame,
    inputs: Sequence[Snapshots],
    output: str,
    queued_only: bool,
) -> DataFrame:
    kinds = [source.kind for source in inputs]
    decision_log = filter_values(
        decision_log, {"entity_kind": [kind.name for kind in kinds]}
    )
    summary = materialize(review.summarize_entities(hits))
    eligible_entities = summary.filter("open_rows > 0") if queued_only else summary
    reviewed, conflicts = review.apply_two_pass_review(
        hits, summary, eligible_entities, decision_log
    )
    reviewed = write_table(reviewed, f"{output}/reviewed")
    write_table(
        review.find_unapplied_answers(eligible_entities, summary, decision_log),
        f"{output}/unapplied",
    )
    queue = write_table(
        review.build_review_queue(review.summarize_entities(reviewed)),
        f"{output}/queue",
    )
    evidence = review.get_entity_evidence(
        reviewed, queue, {kind.name: kind.evidence for kind in kinds}
    )
    write_table(evidence, f"{output}/evidence")
    conflicts = write_table(
        review.build_conflict_queue(conflicts), f"{output}/conflicts"
    )
    conflict_evidence = review.build_conflict_sheets(
        reviewed, conflicts, {kind.name: kind.text for kind in kinds}
    )
    write_table(conflict_evidence, f"{output}/conflict_evidence")
    return reviewed
