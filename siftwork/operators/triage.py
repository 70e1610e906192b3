"""Decide which catalogue columns to use as features when the profiles of the two corpora disagree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.functions.text import differs
from siftwork.operators.columns import filter_nulls, filter_values, prefix_columns
from siftwork.operators.dedupe import keep_last
from siftwork.operators.joins import map_through
from siftwork.operators.ordering import with_queue_position, with_position
from siftwork.operators.profiling import (
    CORPORA,
    get_feature_names,
    count_non_null_cells,
)
from siftwork.operators.skew import lookup_join, tiled_join

# Feature types corresponding to the answers 1, 2 and 3.
CATEGORIES = (
    "well suited for categorical",
    "could be categorical",
    "too many for categorical",
)

MAX_COLUMNS = 10_000

NAME_KEY = ["column_name"]
PROFILE_PAIR_KEY = [f"{corpus}_profile_id" for corpus in CORPORA]


def compare_profiles(profiles: DataFrame) -> DataFrame:
    """Join both corpora's profiles by column name, skipping null counts. Flag category mismatches as ``disputed``."""
    valid = filter_nulls(profiles, ["unique_values"])
    sides = [
        prefix_columns(
            filter_values(valid, {"corpus": [c]}).drop("corpus"), f"{c}_", NAME_KEY
        )
        for c in CORPORA
    ]
    metric_cols = [
        f"{corpus}_{name}"
        for corpus in CORPORA
        for name in ("unique_values", "category")
    ]
    is_disputed = differs(*(F.col(f"{corpus}_category") for corpus in CORPORA))
    return tiled_join(*sides, NAME_KEY).select(
        *PROFILE_PAIR_KEY, *NAME_KEY, *metric_cols, is_disputed.alias("disputed")
    )


def get_disputed_names(combined: DataFrame) -> DataFrame:
    """Return the distinct column names with at least one disputed profile pair."""
    return combined.filter("disputed").select(*NAME_KEY).distinct()


def filter_undecided(names: DataFrame, log: DataFrame) -> DataFrame:
    """Return the column names with no answer in the decision log."""
    return names.join(log.select(*NAME_KEY).distinct(), NAME_KEY, "left_anti")


def current_answers(log: DataFrame) -> DataFrame:
    """Deduplicate the log, keeping the latest answer for each column name."""
    return keep_last(log, NAME_KEY, "seq")


def get_kept_names(log: DataFrame) -> DataFrame:
    """Return the column names whose latest ``keep_answer`` is exactly ``y``, whether or not they were disputed."""
    return current_answers(log).filter(F.col("keep_answer") == "y").select(*NAME_KEY)


def with_corpus_column(names: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``corpus_column`` to distinct cleaned names: the first catalogue column each was mapped to, or null."""
    lookup = mapping.select(
        F.col("cleaned_column_name").alias("column_name"),
        F.col("column_name").alias("corpus_column"),
        "mapping_id",
    )
    return map_through(names, lookup, NAME_KEY, "mapping_id", "column_name")


def get_mapped_features(names: DataFrame, records: DataFrame) -> list[str]:
    """List the catalogue's feature columns that appear in ``corpus_column``, for use in column pruning."""
    mapped = filter_values(names, {"corpus_column": get_feature_names(records)})
    return sorted(mapped.agg(F.collect_set("corpus_column")).first()[0])


def get_feature_sources(names: DataFrame, records: DataFrame) -> dict[str, str]:
    """Return the output column mapping, ``{cleaned name: feature column}``, for features present in the catalogue."""
    mapped = filter_values(names, {"corpus_column": get_feature_names(records)}).select(
        *NAME_KEY, "corpus_column"
    )
    sources = mapped.take(MAX_COLUMNS + 1)
    if len(sources) > MAX_COLUMNS:
        raise ValueError(
            f"More than {MAX_COLUMNS} features were kept, which is too wide for one table."
        )
    return dict(sorted(sources))


def with_evidence(
    combined: DataFrame, names: DataFrame, value_counts: DataFrame, features: list[str]
) -> DataFrame:
    """Enrich each disputed pair with its ``corpus_column`` from ``names`` and its non-null count in each corpus."""
    count_cols = [f"{corpus}_filled" for corpus in CORPORA]
    totals = count_non_null_cells(value_counts).groupBy(
        F.col("feature").alias("corpus_column")
    )
    totals = totals.agg(
        *(
            F.max(F.when(F.col("classification") == label, F.col("filled"))).alias(name)
            for name, label in zip(count_cols, CORPORA.values())
        )
    )
    is_feature = F.col("corpus_column").isin(features)
    evidence = names.join(F.broadcast(totals), "corpus_column", "left").select(
        *NAME_KEY,
        F.lit(True).alias("disputed"),
        "corpus_column",
        *(F.coalesce(name, F.when(is_feature, 0)).alias(name) for name in count_cols),
    )
    return lookup_join(combined, evidence, [*NAME_KEY, "disputed"], PROFILE_PAIR_KEY)


def classify_features(combined: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``keep_feature`` and ``feature_type`` to all profile pairs of each disputed column that has an answer."""
    decisions = current_answers(log).join(
        get_disputed_names(combined), NAME_KEY, "left_semi"
    )
    decisions = decisions.select(
        *NAME_KEY,
        F.col("keep_answer").eqNullSafe("y").alias("keep_feature"),
        "source_answer",
        "category_answer",
    )
    source = F.col("source_answer")
    category_code = F.col("category_answer")
    category = F.coalesce(
        *(F.when(source == corpus, F.col(f"{corpus}_category")) for corpus in CORPORA),
        *(
            F.when((source == "") & (category_code == str(i)), name)
            for i, name in enumerate(CATEGORIES, start=1)
        ),
    )
    joined = lookup_join(combined, decisions, NAME_KEY, PROFILE_PAIR_KEY)
    return joined.select(
        *combined.columns,
        "keep_feature",
        F.when(F.col("keep_feature"), category).alias("feature_type"),
    )


def build_feature_queue(names: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Queue mapped columns by name, with a queue position and queue length, and left join their value counts."""
    values = value_counts.withColumnRenamed("feature", "corpus_column")
    queue = tiled_join(
        with_queue_position(names, NAME_KEY), values, ["corpus_column"], "left"
    )
    return queue.select(
        *NAME_KEY,
        "queue_position",
        "queue_length",
        "corpus_column",
        "classification",
        "value",
        "records",
    )


def build_review_sheets(
    combined: DataFrame,
    names: DataFrame,
    ranked_values: DataFrame,
    features: list[str],
    log: DataFrame,
) -> DataFrame:
    """Build one review sheet per disputed pair, with each corpus's category left joined to ``ranked_values``.

    ``filled`` is null only if the name maps to no feature. A sheet is ``pending`` while its name has no answer.
    """
    pending = filter_undecided(names, log).select(
        *NAME_KEY, F.lit(True).alias("pending")
    )
    enriched = lookup_join(
        combined.filter("disputed"),
        names.join(pending, NAME_KEY, "left"),
        NAME_KEY,
        PROFILE_PAIR_KEY,
    )
    sheets = with_position(
        enriched,
        [*NAME_KEY, *PROFILE_PAIR_KEY],
        position="sheet_position",
        total="sheets",
    )
    corpus_structs = [
        F.struct(
            F.lit(label).alias("classification"),
            F.col(f"{corpus}_category").alias("category"),
        )
        for corpus, label in CORPORA.items()
    ]
    header_cols = [
        *PROFILE_PAIR_KEY,
        *NAME_KEY,
        "sheet_position",
        "sheets",
        "pending",
        "corpus_column",
    ]
    unpivoted = sheets.fillna({"pending": False}).select(
        *header_cols, F.inline(F.array(*corpus_structs))
    )
    values = ranked_values.withColumnRenamed("feature", "corpus_column")
    non_null_count = F.coalesce(
        "filled", F.when(F.col("corpus_column").isin(features), 0)
    ).alias("filled")
    joined = tiled_join(unpivoted, values, ["corpus_column", "classification"], "left")
    return joined.select(
        *unpivoted.columns, non_null_count, "value", "records", "value_rank"
    )
