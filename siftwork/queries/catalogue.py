"""Queries on the serials catalogue and the triage of its columns."""

from pyspark.sql import DataFrame, SparkSession

from siftwork.operators import profiling, triage
from siftwork.plans import features
from siftwork.runtime import materialize, new_scratch_path
from siftwork.sources.tables import (
    COLUMN_MAPPING,
    COLUMN_PROFILES,
    FEATURE_DECISIONS,
    SERIAL_RECORDS,
    write_table,
)
from siftwork.streaming.decisions import follow_feature_decisions


def decode_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Return every populated cell, decoding Python literals and leaving other text unchanged."""
    cells = profiling.decode_cells(SERIAL_RECORDS.load(spark, folder, spread=True))
    return cells.select("record_id", "feature", "value_kind", "value")


def typed_serial_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the records with list, dict and tuple literals parsed into typed columns."""
    return features.type_records(
        spark, SERIAL_RECORDS.location(folder), new_scratch_path(spark, "typed")
    )


def feature_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts per feature and corpus, ranked by descending count."""
    return profiling.rank_values(
        materialize(profiling.value_counts(SERIAL_RECORDS.load(spark, folder)))
    )


def corpus_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a profile of each feature's completeness and cardinality per corpus."""
    return features.profile_corpora(
        spark, SERIAL_RECORDS.location(folder), new_scratch_path(spark, "profiles")
    )


def feature_distribution_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance, from 0 to 1, between each feature's value distributions in the two corpora."""
    return profiling.compute_distribution_distance(SERIAL_RECORDS.load(spark, folder))


def column_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    """A quick estimate of each feature's distinct values per corpus, to see which could be categorical."""
    return profiling.estimate_cardinality(SERIAL_RECORDS.load(spark, folder))


def frequent_values_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find values with a frequency above 1% per feature and corpus, without counting rare values."""
    return profiling.estimate_frequent_values(SERIAL_RECORDS.load(spark, folder))


def compare_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a side-by-side comparison of both corpora's column profiles."""
    return features.load_or_build_combined_profile(
        spark, COLUMN_PROFILES.location(folder), new_scratch_path(spark, "profiles")
    )


def disputed_feature_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the queue of undecided disputed columns, with their value counts in both corpora."""
    disputed = triage.get_disputed_names(
        triage.compare_profiles(COLUMN_PROFILES.load(spark, folder))
    )
    undecided = triage.filter_undecided(disputed, FEATURE_DECISIONS.load(spark, folder))
    mapped_names = materialize(
        triage.with_corpus_column(undecided, COLUMN_MAPPING.load(spark, folder))
    )
    records = SERIAL_RECORDS.load(spark, folder)
    counts = materialize(
        profiling.value_counts(
            records, triage.get_mapped_features(mapped_names, records)
        )
    )
    return write_table(
        triage.build_feature_queue(mapped_names, counts),
        new_scratch_path(spark, "queue"),
    )


def feature_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined profile with evidence for disputed columns and curator decisions applied."""
    paths = [
        table.location(folder)
        for table in (
            COLUMN_PROFILES,
            COLUMN_MAPPING,
            SERIAL_RECORDS,
            FEATURE_DECISIONS,
        )
    ]
    classified = features.triage_features(
        spark, *paths, new_scratch_path(spark, "triage")
    )
    output_cols = "column_name tw_category serials_category disputed corpus_column tw_filled serials_filled"
    return classified.select(
        *triage.PROFILE_PAIR_KEY, *output_cols.split(), "keep_feature", "feature_type"
    )


def feature_review_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Build a review sheet per disputed column, with both categories, non-null counts and value counts."""
    paths = [
        table.location(folder)
        for table in (
            COLUMN_PROFILES,
            COLUMN_MAPPING,
            SERIAL_RECORDS,
            FEATURE_DECISIONS,
        )
    ]
    return features.lay_out_disputes(spark, *paths, new_scratch_path(spark, "sheets"))


def feature_decisions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classified profile that a streaming job updates as decisions arrive."""
    paths = (
        FEATURE_DECISIONS.location(folder),
        COLUMN_PROFILES.location(folder),
        new_scratch_path(spark, "triage"),
    )
    return follow_feature_decisions(spark, *paths).select(
        *triage.PROFILE_PAIR_KEY, "column_name", "keep_feature", "feature_type"
    )


def kept_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded cells of the features that curators kept, and also write them in wide format."""
    paths = [
        table.location(folder)
        for table in (SERIAL_RECORDS, COLUMN_MAPPING, FEATURE_DECISIONS)
    ]
    return features.keep_features(spark, *paths, new_scratch_path(spark, "features"))
