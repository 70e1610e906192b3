"""Decode and profile the feature columns of a classified catalogue.

All columns are unpivoted to long ``(classification, feature, value)`` format and processed in one pass. Values are
counted before decoding, so the Python UDF runs once per distinct value rather than once per record.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from siftwork.functions.literals import parse_literal
from siftwork.functions.text import BLANKS, column, sentinels_to_null
from siftwork.operators.columns import filter_values, melt
from siftwork.operators.ordering import descending_order, with_position
from siftwork.runtime import repartition_evenly, materialize

# Maps each corpus's short name to its classification in the catalogue.
CORPORA = {"tw": "third_world_serials", "serials": "sampled_serials"}

RECORD_COLUMNS = ("record_id", "classification")
FEATURE = ["classification", "feature"]

# 2^14 registers keep the standard error of a distinct count under 1%.
SKETCH_BITS = 14


def get_feature_names(records: DataFrame) -> list[str]:
    """Return all catalogue column names except the record ID and classification."""
    return [name for name in records.columns if name not in RECORD_COLUMNS]


def decode_values(cells: DataFrame) -> DataFrame:
    """Decode Python literals in ``value``, replace blanks with null, and add ``value_kind``."""
    parsed = F.col("_parsed")
    # Wrapping the UDF in explode blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    parsed_df = cells.withColumn(
        "_parsed", F.explode(F.array(parse_literal(F.col("value"))))
    )
    kind = F.coalesce(parsed["kind"], F.lit("text"))
    return parsed_df.withColumns(
        {"value_kind": kind, "value": _decode_cell(F.col("value"), parsed)}
    ).drop("_parsed")


def decode_columns(records: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Return one row per record, with a decoded column for each ``{output: input}`` entry in ``column_map``."""
    decoded_cols = [
        _decode_cell(_as_string(source), parse_literal(_as_string(source))).alias(name)
        for name, source in column_map.items()
    ]
    return records.select(*RECORD_COLUMNS, *decoded_cols)


def decode_cells(
    records: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot and decode non-null cells into ``(record_id, classification, feature, value, value_kind)``."""
    return decode_values(_unpivot_features(records, RECORD_COLUMNS, features))


def value_counts(
    records: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Count each decoded non-null value in the two corpora, returning ``(classification, feature, value, records)``."""
    raw_counts = (
        _unpivot_features(_filter_known_corpora(records), ["classification"], features)
        .groupBy(*FEATURE, "value")
        .count()
    )
    decoded = decode_values(repartition_evenly(raw_counts, "value")).dropna(
        subset=["value"]
    )
    return decoded.groupBy(*FEATURE, "value").agg(F.sum("count").alias("records"))


def count_non_null_cells(counts: DataFrame) -> DataFrame:
    """Aggregate ``value_counts`` output to ``(classification, feature, filled)``, at most two rows per feature."""
    return counts.groupBy(*FEATURE).agg(F.sum("records").alias("filled"))


def rank_values(counts: DataFrame) -> DataFrame:
    """Add ``filled`` and ``value_rank`` (1 is the most frequent) to materialized ``value_counts`` output."""
    with_totals = counts.join(F.broadcast(count_non_null_cells(counts)), FEATURE)
    ranked = with_position(
        with_totals, descending_order("records", "value"), FEATURE, "value_rank"
    )
    return ranked.withColumn("value_rank", F.col("value_rank") + 1)


def profile_columns(records: DataFrame) -> DataFrame:
    """Count records, non-null cells, distinct values and singletons per corpus and feature, including all-null ones."""
    corpus_sizes = (
        _filter_known_corpora(records)
        .groupBy("classification")
        .agg(F.count("*").alias("records"))
    )
    stats = value_counts(records).groupBy(*FEATURE)
    stats = stats.agg(
        F.sum("records").alias("filled"),
        F.count("*").alias("unique_values"),
        F.count_if(F.col("records") == 1).alias("singletons"),
    )
    all_features = corpus_sizes.withColumn(
        "feature", F.explode(F.lit(get_feature_names(records)))
    )
    return all_features.join(stats, FEATURE, "left").fillna(0)


def describe_columns(df: DataFrame) -> DataFrame:
    """Summarize each column of a flat table: index, type, non-null, null and distinct counts, and mean if numeric."""
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    string_cols = [
        (column(name) + 0.0 if dtype == "double" else column(name)).cast("string")
        for name, dtype in df.dtypes
    ]
    cells = df.select(
        F.posexplode(F.array(*string_cols)).alias("column_index", "value")
    )
    frequencies = cells.groupBy(*cells.columns).count()
    non_null_count = F.sum(F.when(F.isnotnull("value"), F.col("count")))
    stats = frequencies.groupBy("column_index").agg(
        non_null_count.alias("filled"),
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("missing"),
        F.count("value").alias("unique_values"),
        (
            F.sum(F.col("value").try_cast("double") * F.col("count")) / non_null_count
        ).alias("mean"),
    )
    field_structs = [
        F.struct(
            *map(
                F.lit,
                (
                    field.name,
                    index,
                    field.dataType.simpleString(),
                    isinstance(field.dataType, NumericType),
                ),
            )
        )
        for index, field in enumerate(df.schema)
    ]
    metadata_type = "array<struct<column_name: string, column_index: bigint, inferred_type: string, numeric: boolean>>"
    metadata = df.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*field_structs).cast(metadata_type))
    )
    count_cols = ["filled", "missing", "unique_values"]
    summary = metadata.join(stats, "column_index", "left").fillna(0, count_cols)
    return summary.select(
        *metadata.columns[:3],
        *count_cols,
        F.when(F.col("numeric"), F.col("mean")).alias("mean_value"),
    )


def compute_distribution_distance(records: DataFrame) -> DataFrame:
    """Compute the total variation distance between each feature's value distributions in the two corpora."""
    corpus_aggs = [
        F.sum(
            F.when(F.col("classification") == label, F.col("records")).otherwise(0)
        ).alias(corpus)
        for corpus, label in CORPORA.items()
    ]
    counts = materialize(
        value_counts(records).groupBy("feature", "value").agg(*corpus_aggs)
    )
    total_cols = [f"{corpus}_filled" for corpus in CORPORA]
    totals = counts.groupBy("feature").agg(
        *(F.sum(corpus).alias(name) for corpus, name in zip(CORPORA, total_cols))
    )
    first_share, second_share = (
        F.try_divide(corpus, name) for corpus, name in zip(CORPORA, total_cols)
    )
    distances = (
        counts.join(F.broadcast(totals), "feature")
        .groupBy("feature", *total_cols)
        .agg(
            F.count_if(F.least(*CORPORA) > 0).alias("shared_values"),
            (F.sum(F.abs(first_share - second_share)) / 2).alias("gap"),
        )
    )
    features = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(get_feature_names(records)))
    )
    return (
        features.toDF("feature")
        .join(distances, "feature", "left")
        .fillna(0, [*total_cols, "shared_values"])
    )


def estimate_cardinality(records: DataFrame) -> DataFrame:
    """Return ``(classification, feature, filled, unique_estimate)`` for raw values. Only sketches are shuffled."""
    sketches = _sketch_columns(
        records, lambda col: F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_BITS))
    )
    return sketches.select(
        *FEATURE, "filled", F.least("sketch", "filled").alias("unique_estimate")
    )


def estimate_frequent_values(
    records: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find each feature's raw values with relative frequency above ``min_support``, and none below half of that.

    The frequent-items sketch is sized so that its worst-case error is under a tenth of ``min_support``.
    """
    top_k = F.lit(round(2 / min_support))
    max_items_tracked = F.lit(round(40 / min_support))
    sketches = _sketch_columns(
        records,
        lambda col: F.call_function("approx_top_k", col, top_k, max_items_tracked),
    )
    estimates = sketches.select(
        *FEATURE, F.inline("sketch").alias("value", "records_estimate"), "filled"
    )
    return estimates.dropna(subset=["value"]).filter(
        F.col("records_estimate") >= 0.75 * min_support * F.col("filled")
    )


def _as_string(name: str) -> Column:
    return column(name).cast("string")


def _decode_cell(cell: Column, parsed: Column) -> Column:
    return sentinels_to_null(
        F.when(parsed.isNull(), cell).otherwise(parsed["value"]), BLANKS
    )


def _filter_known_corpora(records: DataFrame) -> DataFrame:
    return filter_values(records, {"classification": CORPORA.values()})


def _unpivot_features(
    records: DataFrame, id_cols: Sequence[str], features: Sequence[str] | None
) -> DataFrame:
    features = get_feature_names(records) if features is None else features
    string_df = records.select(
        *id_cols, *(_as_string(name).alias(name) for name in features)
    )
    return melt(string_df, id_cols, features, "feature").dropna(subset=["value"])


def _sketch_columns(
    records: DataFrame, sketch_fn: Callable[[Column], Column]
) -> DataFrame:
    feature_cols = {
        name: sentinels_to_null(_as_string(name)) for name in get_feature_names(records)
    }
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(col).alias("filled"),
            sketch_fn(col).alias("sketch"),
        )
        for name, col in feature_cols.items()
    ]
    corpus_stats = (
        _filter_known_corpora(records)
        .groupBy("classification")
        .agg(F.array(*summaries).alias("summaries"))
    )
    return corpus_stats.select("classification", F.inline_outer("summaries"))
