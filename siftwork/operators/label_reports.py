"""Completeness and consistency reports for search hit labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwork.operators.hits import (
    CONFIDENCE_COLUMN,
    ENTITY_KEYS,
    aggregate_entity_labels,
    filter_hits_with_entity,
)

_DISTINCT_COUNT_COLUMNS = {
    "detected_labels": "detected_language",
    "final_labels": "finalized_language",
    "keep_flags": "keep_resource",
}


def summarize_labels(hits: DataFrame, order: Column | str = "ord") -> DataFrame:
    """Return ``aggregate_entity_labels`` with each entity's hit count and distinct value count per label column."""
    label_combinations = (
        filter_hits_with_entity(hits)
        .groupBy(*ENTITY_KEYS, *_DISTINCT_COUNT_COLUMNS.values())
        .agg(
            F.count("*").alias("hits"),
            F.max(CONFIDENCE_COLUMN).alias(CONFIDENCE_COLUMN),
            F.min(order).alias("first"),
        )
    )
    distinct_counts = [
        F.size(F.collect_set(source)).cast("long").alias(name)
        for name, source in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return aggregate_entity_labels(
        label_combinations, "first", F.sum("hits").alias("hits"), *distinct_counts
    )


def find_inconsistent_entities(summary: DataFrame) -> DataFrame:
    """Filter ``summarize_labels`` output to entities with no final language or with conflicting labels or flags."""
    inconsistent = summary.filter(
        (F.col("final_labels") == 0) | (F.greatest(*_DISTINCT_COUNT_COLUMNS) > 1)
    )
    return inconsistent.select(
        *ENTITY_KEYS,
        "hits",
        *_DISTINCT_COUNT_COLUMNS,
        F.col(CONFIDENCE_COLUMN).alias("max_confidence")
    )


def compute_language_coverage(hits: DataFrame) -> DataFrame:
    """Count hits and total, labelled and rejected entities per kind, source term and term language."""
    group_cols = ["kind", "search_term_source", "natural_language"]
    entity_stats = (
        filter_hits_with_entity(hits)
        .groupBy(*group_cols, "entity")
        .agg(
            F.count("*").alias("hits"),
            F.bool_or(F.isnotnull("finalized_language")).alias("labelled"),
            F.bool_or(~F.col("keep_resource")).alias("rejected"),
        )
    )
    return entity_stats.groupBy(*group_cols).agg(
        F.sum("hits").alias("hits"),
        F.count("*").alias("entities"),
        F.count_if("labelled").alias("labelled"),
        F.count_if("rejected").alias("rejected"),
    )


def compute_confusion_matrix(hits: DataFrame) -> DataFrame:
    """Compute the entity count and mean confidence per kind, detected language and final language.

    ``share`` is the entity count normalized within each kind and detected language.
    """
    label_cols = ["detected_language", "finalized_language"]
    pair_stats = (
        aggregate_entity_labels(hits)
        .dropna(subset=label_cols)
        .groupBy("kind", *label_cols)
        .agg(
            F.count("*").alias("entities"),
            F.avg(CONFIDENCE_COLUMN).alias("mean_confidence"),
        )
    )
    share = F.col("entities") / F.sum("entities").over(
        Window.partitionBy("kind", "detected_language")
    )
    return pair_stats.select(
        "kind", *label_cols, "entities", share.alias("share"), "mean_confidence"
    )
