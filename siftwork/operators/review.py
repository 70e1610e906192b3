"""Table-based manual review of search hits: build queues for curators and apply their decision log.

Decisions are computed on a summary with one row per entity and applied to the hits in a single salted join. The log is
deduplicated by highest ``seq``, so late and duplicate rows are safe. Rejected entities are flagged, never deleted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.text import sentinels_to_null
from siftwork.operators.columns import union_by_name
from siftwork.operators.dedupe import keep_last, recency_order
from siftwork.operators.hits import (
    ENTITY_KEYS,
    LANGUAGE_COLUMNS,
    filter_hits_with_entity,
)
from siftwork.operators.joins import anti_join, semi_join, update_by_key
from siftwork.operators.ordering import with_queue_position, with_position_in_groups
from siftwork.operators.skew import lookup_join

REVIEW_STAGE = "review"
CONFLICT_STAGE = "conflict"
YES, NO = "y", "n"

# (code, suggestion) pairs in priority order. With multiple candidate languages, the first matching code is used.
PREFERRED_LANGUAGES = (("fr", "fr"), ("en", "en"), ("xh", "en"))


def needs_review() -> Column:
    """Return a predicate for hits pending review: those with no final language that have not been rejected."""
    return F.isnull("finalized_language") & F.coalesce("keep_resource", F.lit(True))


def get_pending_entities(hits: DataFrame) -> DataFrame:
    """Return ``(kind, entity, first_ord, open_rows)`` for each entity with a pending hit."""
    pending_by_entity = (
        filter_hits_with_entity(hits).filter(needs_review()).groupBy(*ENTITY_KEYS)
    )
    return pending_by_entity.agg(
        F.min("ord").alias("first_ord"), F.count("*").alias("open_rows")
    )


def summarize_entities(hits: DataFrame) -> DataFrame:
    """Aggregate hits to one row per entity with the columns needed for review.

    ``first_seen`` is the entity's lowest ``ord``; ``open_rows`` and ``first_ord`` describe its pending hits.
    ``final_labels`` and ``detected_labels`` count distinct values, including null. ``candidates`` lists its detected
    languages in first-seen order, falling back to its search terms' languages, and ``suggestion`` is derived from
    them. Hits are pre-aggregated by language combination, so the collected list does not grow with the row count.
    """
    combinations = (
        filter_hits_with_entity(hits)
        .groupBy(*ENTITY_KEYS, *LANGUAGE_COLUMNS)
        .agg(
            F.min("ord").alias("ord"),
            F.min(F.when(needs_review(), F.col("ord"))).alias("first_ord"),
            F.count_if(needs_review()).alias("open_rows"),
        )
    )
    entities = combinations.groupBy(*ENTITY_KEYS).agg(
        F.min("ord").alias("first_seen"),
        F.min("first_ord").alias("first_ord"),
        F.sum("open_rows").alias("open_rows"),
        F.sort_array(F.collect_list(F.struct("ord", *LANGUAGE_COLUMNS))).alias("seen"),
    )
    natural, detected, final = (
        F.array_distinct(f"seen.{name}") for name in LANGUAGE_COLUMNS
    )
    candidate_strings = [
        F.nullif(F.array_join(labels, ", "), F.lit(""))
        for labels in (detected, natural)
    ]
    summary = entities.withColumns(
        {
            "final_labels": F.size(final).cast("long"),
            "detected_labels": F.size(detected).cast("long"),
            "first_detected": detected[0],
            "candidates": F.coalesce(*candidate_strings),
        }
    )
    return summary.withColumn(
        "suggestion", _suggest_language(F.col("candidates"))
    ).drop("seen")


def build_review_queue(summary: DataFrame) -> DataFrame:
    """Queue each kind's pending entities in first-seen order, with a suggestion, queue position and queue length."""
    pending = summary.filter("open_rows > 0").select(
        *ENTITY_KEYS, "first_ord", "open_rows", "suggestion"
    )
    numbered = with_queue_position(pending, ["first_ord", "entity"], ["kind"])
    return numbered.select(
        *ENTITY_KEYS,
        "queue_position",
        "queue_length",
        "first_ord",
        "open_rows",
        "suggestion",
    )


def build_conflict_queue(summary: DataFrame) -> DataFrame:
    """Queue each kind's entities with conflicting final languages, by descending number of distinct labels."""
    conflicts = summary.filter("final_labels > 1").select(
        *ENTITY_KEYS, "final_labels", "detected_labels", "first_seen"
    )
    flagged = conflicts.withColumn("needs_reviewer", F.col("detected_labels") > 1)
    return with_queue_position(
        flagged, [F.desc("final_labels"), "first_seen", "entity"], ["kind"]
    ).drop("first_seen")


def get_entity_evidence(
    hits: DataFrame, entities: DataFrame, fields: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return the distinct values of each field for the given entities, numbered in first-seen order.

    ``fields`` holds a ``{field: column}`` mapping for each kind.
    """
    entity_hits = semi_join(hits, entities, ENTITY_KEYS, "ord")
    field_maps = [
        F.when(
            F.col("kind") == kind,
            F.map_from_arrays(F.lit(list(columns)), F.array(*columns.values())),
        )
        for kind, columns in fields.items()
    ]
    exploded = entity_hits.select(
        *ENTITY_KEYS, "ord", F.explode(F.coalesce(*field_maps)).alias("field", "value")
    )
    counts = exploded.groupBy(*ENTITY_KEYS, "field", "value").agg(
        F.count("*").alias("hits"), F.min("ord").alias("ord")
    )
    numbered = with_position_in_groups(
        counts, "ord", [*ENTITY_KEYS, "field"], "value_index"
    )
    return numbered.select(*ENTITY_KEYS, "field", "value_index", "value", "hits")


def conflict_evidence(hits: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the per-hit labels of entities with conflicts in both their final and detected languages."""
    conflicts = summary.filter("final_labels > 1 and detected_labels > 1")
    conflict_hits = semi_join(
        hits.select(*ENTITY_KEYS, "ord", *LANGUAGE_COLUMNS),
        conflicts,
        ENTITY_KEYS,
        "ord",
    )
    numbered = with_position_in_groups(
        conflict_hits, "ord", ENTITY_KEYS, "row_index", "hits"
    )
    return numbered.select(
        "kind", "ord", "entity", "row_index", "hits", *LANGUAGE_COLUMNS
    )


def build_conflict_sheets(
    hits: DataFrame, queue: DataFrame, text_fields: Mapping[str, str]
) -> DataFrame:
    """Build the second-pass review sheets in long format, with one ``(field, ord, value)`` per row.

    ``queue`` is a stored result of ``build_conflict_queue``. Links, searches and texts appear once per distinct value,
    and languages once per hit. ``text_fields`` maps each kind to the name of its text field.
    """
    queue_cols = [*ENTITY_KEYS, "queue_position", "queue_length"]
    field_cols = [
        "html_url",
        "search_query",
        "search_term",
        "search_term_source",
        *LANGUAGE_COLUMNS,
    ]
    text_field = F.coalesce(
        *(F.when(F.col("kind") == kind, name) for kind, name in text_fields.items())
    )
    field_map = F.map_from_arrays(
        F.array(text_field, *map(F.lit, field_cols)),
        F.array("entity_text", *field_cols),
    )
    queued_hits = lookup_join(
        hits, queue.select(*queue_cols), ENTITY_KEYS, ["ord"], "inner"
    )
    exploded = queued_hits.select(
        *queue_cols, "ord", F.explode(field_map).alias("field", "value")
    )
    per_hit_key = F.when(F.col("field").isin(*LANGUAGE_COLUMNS), F.col("ord"))
    deduplicated = exploded.groupBy(*queue_cols, "field", "value", per_hit_key).agg(
        F.min("ord").alias("ord")
    )
    return deduplicated.select(*queue_cols, "field", "ord", "value")


def get_kept_entities(hits: DataFrame) -> DataFrame:
    """Return each entity's latest non-rejected hit, with the count of such hits and their label if they all agree."""
    label = F.col("finalized_language")
    labels_agree = (F.count(label) == F.count("*")) & (F.min(label) == F.max(label))
    retained_hits = filter_hits_with_entity(hits).filter(
        F.coalesce("keep_resource", F.lit(True))
    )
    return keep_last(
        retained_hits.select(
            *ENTITY_KEYS, "ord", "query_time", "html_url", "entity_text", label
        ),
        ENTITY_KEYS,
        recency_order("query_time", "ord"),
        F.count("*").alias("searches"),
        F.when(labels_agree, F.min(label)).alias("finalized_language"),
    )


def resume_review(
    saved_hits: DataFrame | None, new_hits: DataFrame, match_on_ord: bool = True
) -> DataFrame:
    """Append the hits of previously unseen entities to the saved hits, so completed reviews are not repeated.

    Hits with a null entity are matched individually, which keeps resuming idempotent. They are identified by their URL
    and search, and also by ``ord`` if ``match_on_ord`` is set, which requires both inputs to share the same numbering.
    """
    if saved_hits is None:
        return new_hits
    key_cols = [
        "html_url",
        "search_query",
        "search_query_time",
        *(["ord"] if match_on_ord else []),
    ]
    fallback_key = F.when(F.isnull("entity"), F.struct(*key_cols))
    sides = new_hits.withColumn("_alone", fallback_key), saved_hits.withColumn(
        "_alone", fallback_key
    )
    return union_by_name(
        saved_hits,
        anti_join(*sides, [*ENTITY_KEYS, "_alone"], "ord", nulls_match=True).drop(
            "_alone"
        ),
    )


def mark_pending(hits: DataFrame) -> DataFrame:
    """Add a ``pending`` flag that is true on all rows of an entity with at least one pending hit."""
    flags = get_pending_entities(hits).select(
        *ENTITY_KEYS, F.lit(True).alias("pending")
    )
    return lookup_join(hits.drop("pending"), flags, ENTITY_KEYS, ["ord"]).fillna(
        {"pending": False}
    )


def current_decisions(log: DataFrame) -> DataFrame:
    """Deduplicate the log, keeping the latest answer for each entity and stage."""
    return keep_last(
        log.dropna(subset=["entity_key"]), ["entity_kind", "entity_key", "stage"], "seq"
    )


def answers(log: DataFrame, stage: str) -> DataFrame:
    """Return each entity's latest answer in a stage as ``(kind, entity, seq, rejected, overruled, typed_language)``."""
    return current_decisions(log.filter(F.col("stage") == stage)).select(
        F.col("entity_kind").alias("kind"),
        F.col("entity_key").alias("entity"),
        "seq",
        F.col("keep_answer").eqNullSafe(NO).alias("rejected"),
        F.col("language_answer").eqNullSafe(NO).alias("overruled"),
        sentinels_to_null(F.col("corrected_language")).alias("typed_language"),
    )


def derive_review_verdicts(summary: DataFrame, log: DataFrame) -> DataFrame:
    """Derive labels for reviewed entities. Answers other than ``NO`` keep the entity and accept the suggestion."""
    language = F.when(F.col("overruled"), F.col("typed_language")).otherwise(
        F.col("suggestion")
    )
    return summary.join(answers(log, REVIEW_STAGE), ENTITY_KEYS).select(
        *ENTITY_KEYS,
        language.alias("finalized_language"),
        (~F.col("rejected")).alias("keep_resource"),
        F.col("seq").alias("decision_seq"),
    )


def derive_conflict_verdicts(summary: DataFrame, log: DataFrame) -> DataFrame:
    """Return each conflicting entity's summary with its ``resolution`` and ``language`` (null while ``open``)."""
    detections_agree = F.col("detected_labels") == 1
    conflicts = summary.filter("final_labels > 1").join(
        answers(log, CONFLICT_STAGE), ENTITY_KEYS, "left"
    )
    return conflicts.select(
        *summary.columns,
        F.when(detections_agree, "detected")
        .when(F.isnotnull("seq"), "decision")
        .otherwise("open")
        .alias("resolution"),
        F.when(detections_agree, F.col("first_detected"))
        .otherwise(F.col("typed_language"))
        .alias("language"),
    )


def apply_decisions(hits: DataFrame, summary: DataFrame, log: DataFrame) -> DataFrame:
    """Update all hits of each reviewed entity from ``derive_review_verdicts``, and add ``decision_seq``."""
    return update_by_key(hits, derive_review_verdicts(summary, log), ENTITY_KEYS, "ord")


def resolve_conflicts(hits: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Apply the result of ``derive_conflict_verdicts`` to all hits of the matching entities, and add ``resolution``."""
    joined = lookup_join(
        hits,
        verdicts.select(*ENTITY_KEYS, "resolution", "language"),
        ENTITY_KEYS,
        ["ord"],
    )
    language = F.when(F.col("resolution") != "open", F.col("language")).otherwise(
        F.col("finalized_language")
    )
    return joined.withColumn("finalized_language", language).drop("language")


def find_unapplied_answers(
    queued_entities: DataFrame, summary: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the latest first-pass answers for entities not in ``queued_entities``, each with a ``reason``."""
    unapplied = answers(log, REVIEW_STAGE).join(
        queued_entities, ENTITY_KEYS, "left_anti"
    )
    known_entities = summary.select(*ENTITY_KEYS, F.lit("not_queued").alias("reason"))
    return unapplied.join(known_entities, ENTITY_KEYS, "left").fillna(
        {"reason": "unknown_entity"}
    )


def apply_two_pass_review(
    hits: DataFrame, summary: DataFrame, queued_entities: DataFrame, log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply both review passes and return the updated hits and the summary of unresolved conflicts.

    The first pass applies the answers for ``queued_entities``, a subset of the summary. Each reviewed entity ends up
    with one label, so the two passes affect disjoint entities and can be applied in a single update.
    """
    reviewed = derive_review_verdicts(queued_entities, log)
    conflicts = derive_conflict_verdicts(
        summary.join(reviewed, ENTITY_KEYS, "left_anti"), log
    )
    updates = union_by_name(
        reviewed.select(
            *ENTITY_KEYS, "finalized_language", F.col("keep_resource").alias("_keep")
        ),
        conflicts.filter("resolution != 'open'").select(
            *ENTITY_KEYS, F.col("language").alias("finalized_language")
        ),
    )
    updated = update_by_key(hits, updates, ENTITY_KEYS, "ord")
    flagged = updated.withColumn(
        "keep_resource", F.coalesce("_keep", "keep_resource")
    ).drop("_keep")
    return flagged, conflicts.filter("resolution = 'open'")


def compute_review_progress(
    hits: DataFrame, log: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Count the queued, decided, remaining, rejected and overruled entities, with one row for each of ``kinds``."""
    entities = (
        filter_hits_with_entity(hits)
        .groupBy(*ENTITY_KEYS)
        .agg(F.bool_or(needs_review()).alias("queued"))
    )
    all_kinds = hits.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(kinds))).alias("kind")
    )
    is_queued = F.col("queued")
    is_answered = F.isnotnull("seq")
    return (
        union_by_name(
            entities.join(answers(log, REVIEW_STAGE), ENTITY_KEYS, "left"), all_kinds
        )
        .groupBy("kind")
        .agg(
            F.count("entity").alias("entities"),
            F.count_if(is_queued).alias("queued"),
            F.count_if(is_queued & is_answered).alias("decided"),
            F.count_if(is_queued & ~is_answered).alias("remaining"),
            F.count_if(is_queued & F.col("rejected")).alias("rejected"),
            F.count_if(is_queued & F.col("overruled")).alias("overruled"),
        )
    )


def audit_decision_log(log: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one row per answer with its ``deliveries`` count, its ``status`` and a flag for likely typos."""
    key_cols = ["entity_kind", "entity_key", "stage"]
    is_valid = F.col("keep_answer").isin(YES, NO) & F.col("language_answer").isin(
        YES, NO
    )
    is_malformed = (F.col("stage") == REVIEW_STAGE) & ~F.coalesce(
        is_valid, F.lit(False)
    )
    deduplicated = log.groupBy("seq", *key_cols, is_malformed.alias("odd_answer")).agg(
        F.count("*").alias("deliveries")
    )
    known_entities = (
        filter_hits_with_entity(hits)
        .select(*ENTITY_KEYS)
        .distinct()
        .toDF(*key_cols[:2])
    )
    latest = (
        log.groupBy(*key_cols)
        .agg(F.max("seq").alias("last_seq"))
        .join(known_entities, key_cols[:2], "left_semi")
    )
    status = (
        F.when(F.isnull("last_seq"), "unknown_entity")
        .when(F.col("seq") < F.col("last_seq"), "superseded")
        .otherwise("current")
    )
    joined = lookup_join(deduplicated, latest, key_cols, ["seq"])
    return joined.select(
        "seq", *key_cols, "deliveries", status.alias("status"), "odd_answer"
    )


def _suggest_language(candidates: Column) -> Column:
    suggestions = [
        F.when(candidates.contains(code), language)
        for code, language in PREFERRED_LANGUAGES
    ]
    return F.when(
        candidates.contains(","), F.coalesce(*suggestions, candidates)
    ).otherwise(candidates)
