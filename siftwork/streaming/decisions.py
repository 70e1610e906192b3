"""Apply curator decisions as they arrive, persisting each batch so an interruption loses no data.

Each snapshot is recomputed from the source table and the full decision log, never from the previous snapshot. Late,
duplicate and replayed decisions therefore give the same result as one batch job over the whole log.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.operators import review, triage
from siftwork.operators.columns import union_by_name
from siftwork.operators.corrections import apply_row_decisions
from siftwork.operators.hits import clean_labels, ensure_labels
from siftwork.operators.joins import semi_join
from siftwork.plans.features import Profiles, load_or_build_combined_profile
from siftwork.plans.people import validate_row_ids_unchanged
from siftwork.runtime import materialize
from siftwork.sources.files import find_first_data_file, validate_no_path_overlap
from siftwork.sources.search_results import ACCOUNT, REPOSITORY
from siftwork.sources.tables import (
    ENTITY_DECISIONS,
    FEATURE_DECISIONS,
    PEOPLE_ROWS,
    ROW_DECISIONS,
)
from siftwork.sources.versions import SnapshotStore
from siftwork.streaming.runner import (
    KeyedState,
    MergeOnReadTable,
    TriggerConfig,
    Step,
    run_stream,
)

# Decisions arrive roughly in order, so bucketing by ``seq`` ranges of this size limits the buckets a batch touches.
ANSWERS_PER_RANGE = 1 << 16


def follow_entity_decisions(
    spark: SparkSession,
    decisions: str,
    repos: str,
    users: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply all decisions to the search results, writing to ``snapshots`` after each batch; return the latest."""
    validate_no_path_overlap(spark, output, [decisions, repos, users])
    hit_dfs = REPOSITORY.read_hits(spark, repos), ACCOUNT.read_hits(spark, users)
    hits_df = clean_labels(union_by_name(*map(ensure_labels, hit_dfs)))
    summary_df = materialize(review.summarize_entities(hits_df))
    stream_df = ENTITY_DECISIONS.read_stream(spark, decisions, pace.files_per_batch)
    return _run_decision_stream(
        stream_df,
        output,
        review.current_decisions,
        partial(review.apply_decisions, hits_df, summary_df),
        pace,
    )


def follow_row_decisions(
    spark: SparkSession,
    decisions: str,
    people: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply all corrections to the people table, writing to ``snapshots`` after each batch; return the latest.

    A restart fails if a ``row_id`` with a decision refers to a different row than it did in the previous run.
    """
    validate_no_path_overlap(spark, output, [decisions, people])
    people_df = PEOPLE_ROWS.read(spark, people)
    stream_df = ROW_DECISIONS.read_stream(spark, decisions, pace.files_per_batch)
    existing_decisions_df = ROW_DECISIONS.read_if_given(
        spark, decisions if find_first_data_file(spark, decisions) else None
    )
    validate_row_ids_unchanged(people_df, existing_decisions_df, output)
    return _run_decision_stream(
        stream_df,
        output,
        lambda df: df.distinct(),
        partial(apply_row_decisions, people_df),
        pace,
    )


def follow_feature_decisions(
    spark: SparkSession,
    decisions: str,
    profiles: Profiles,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write the classified column profile to ``snapshots`` after each batch; return the latest."""
    validate_no_path_overlap(spark, output, [decisions])
    profile_df = load_or_build_combined_profile(spark, profiles, output)
    stream_df = FEATURE_DECISIONS.read_stream(spark, decisions, pace.files_per_batch)
    return _run_decision_stream(
        stream_df,
        output,
        triage.current_answers,
        partial(triage.classify_features, profile_df),
        pace,
    )


def follow_review_pace(
    spark: SparkSession,
    decisions: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain decision counts per entity kind, stage and day under ``daily``; return them with a running total.

    Decisions count however late they arrive, so a watermark could never expire state. Deduplication state is therefore
    kept in the ``seen`` table rather than in the executors' state stores.
    """
    validate_no_path_overlap(spark, output, [decisions])
    dedup_state = KeyedState(
        spark, f"{output}/seen", F.expr(f"seq div {ANSWERS_PER_RANGE}")
    )
    daily_table = _daily_table(spark, output)
    stream_df = ENTITY_DECISIONS.read_stream(
        spark, decisions, pace.files_per_batch
    ).select(
        "seq",
        "entity_kind",
        "stage",
        F.col("decided_at").cast("date").alias("decided_on"),
        F.lit(1).alias("decisions"),
        F.col("keep_answer").eqNullSafe(review.NO).cast("int").alias("rejections"),
    )

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        new_df = materialize(batch_df.distinct())
        seen_df = dedup_state.around(new_df, version - 1)
        if seen_df is not None:
            new_df = materialize(
                new_df.join(
                    semi_join(seen_df, new_df, ["seq"], "seq"), "seq", "left_anti"
                )
            )
        dedup_state.add(new_df, version)
        daily_table.add(new_df, version)

    run_stream(stream_df, output, apply_batch, daily_table.changes, pace)
    return read_review_pace(spark, output)


def read_review_pace(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily counts from ``follow_review_pace`` as of its last committed batch, even while it is running."""
    running_total = F.sum("decisions").over(
        Window.partitionBy("entity_kind", "stage").orderBy("decided_on")
    )
    return (
        _daily_table(spark, output)
        .current()
        .withColumn("decisions_so_far", running_total)
    )


def _daily_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    group_keys = ["entity_kind", "stage", "decided_on"]
    totals = [F.sum(name).alias(name) for name in ("decisions", "rejections")]
    return MergeOnReadTable(
        spark, f"{output}/daily", lambda df: df.groupBy(*group_keys).agg(*totals)
    )


def _run_decision_stream(
    stream_df: DataFrame,
    output: str,
    reduce_log: Step,
    apply_log: Step,
    pace: TriggerConfig,
) -> DataFrame:
    decision_log = MergeOnReadTable(stream_df.sparkSession, f"{output}/log", reduce_log)
    snapshots = SnapshotStore(stream_df.sparkSession, f"{output}/snapshots")

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        decision_log.add(batch_df, version)
        snapshots.write(apply_log(decision_log.read(version)), version)

    run_stream(stream_df, output, apply_batch, snapshots, pace)
    return snapshots.latest()
