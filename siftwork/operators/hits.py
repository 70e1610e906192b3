"""Operators for search hits, with one row per repository or account returned by a search.

Both kinds share a schema in which ``kind`` and ``entity`` identify the result and ``entity_text`` describes it, so
every operator works on repositories, accounts or both. The data can be heavily skewed by entity, so per-entity values
are always aggregated first and joined back with a salted join instead of a window function.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.search import normalize_query, parse_timestamp
from siftwork.functions.text import column, nan_to_null, sentinels_to_null
from siftwork.operators.columns import ensure_columns, filter_values, union_by_name
from siftwork.operators.dedupe import first_non_null_value, keep_last, recency_order
from siftwork.operators.joins import anti_join, update_by_key
from siftwork.operators.skew import lookup_join

ENTITY_KEYS = ["kind", "entity"]
SEARCH_KEYS = [*ENTITY_KEYS, "cleaned_search_query"]

# The source terms under study.
SOURCE_TERMS = ("Digital Humanities",)

LANGUAGE_COLUMNS = ("natural_language", "detected_language", "finalized_language")
CONFIDENCE_COLUMN = "detected_language_confidence"


def normalize_searches(hits: DataFrame) -> DataFrame:
    """Add ``cleaned_search_query`` and ``query_time``."""
    query = normalize_query(F.col("search_query"))
    query_time = parse_timestamp(F.col("search_query_time"))
    return hits.withColumns({"cleaned_search_query": query, "query_time": query_time})


def ensure_labels(hits: DataFrame) -> DataFrame:
    """Add missing label columns, defaulting languages and confidence to null and ``keep_resource`` to true."""
    null_string = F.lit(None).cast("string")
    return ensure_columns(
        hits,
        {
            "detected_language": null_string,
            CONFIDENCE_COLUMN: null_string.cast("double"),
            "finalized_language": null_string,
            "keep_resource": F.lit(True),
        },
    )


def clean_labels(hits: DataFrame) -> DataFrame:
    """Replace sentinel values from earlier runs with null in the language and confidence columns."""
    languages = {name: sentinels_to_null(F.col(name)) for name in LANGUAGE_COLUMNS}
    return hits.withColumns(
        {**languages, CONFIDENCE_COLUMN: nan_to_null(F.col(CONFIDENCE_COLUMN))}
    )


def filter_hits_with_entity(hits: DataFrame) -> DataFrame:
    """Return the hits with a non-null ``entity``."""
    return hits.filter(F.col("entity").isNotNull())


def merge_history(
    saved: DataFrame | None,
    historical: DataFrame | None,
    incoming: DataFrame,
    terms: Sequence[str] = SOURCE_TERMS,
) -> DataFrame:
    """Union saved hits with incoming and historical hits for ``terms``, skipping historical searches already saved."""
    term_filter = {"search_term_source": terms}
    if historical is not None:
        historical = filter_values(historical, term_filter)
        if saved is not None:
            historical = anti_join(
                historical, saved, SEARCH_KEYS, "ord", nulls_match=True
            )
    return union_by_name(saved, historical, filter_values(incoming, term_filter))


def aggregate_entity_labels(
    hits: DataFrame, order: Column | str = "ord", *extras: Column
) -> DataFrame:
    """Return each entity's first non-null detected language, final language and keep flag, and its max confidence."""
    label_aggs = [
        first_non_null_value(c, order).alias(c)
        for c in ("detected_language", "finalized_language", "keep_resource")
    ]
    return (
        filter_hits_with_entity(hits)
        .groupBy(*ENTITY_KEYS)
        .agg(*label_aggs, F.max(CONFIDENCE_COLUMN).alias(CONFIDENCE_COLUMN), *extras)
    )


def propagate_entity_labels(hits: DataFrame, order: Column | str = "ord") -> DataFrame:
    """Apply the labels from ``aggregate_entity_labels`` to each entity's rows. Rows with a null entity are dropped."""
    return replace_labels(
        filter_hits_with_entity(hits), aggregate_entity_labels(hits, order)
    )


def replace_labels(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Overwrite label columns with the values from ``labels``, which must have one row per entity."""
    label_cols = [name for name in labels.columns if name not in ENTITY_KEYS]
    return lookup_join(hits.drop(*label_cols), labels, ENTITY_KEYS, ["ord"]).select(
        *map(column, hits.columns)
    )


def get_latest_per_search(
    hits: DataFrame, *extras: Column, ties: Sequence[str] = ("ord",)
) -> DataFrame:
    """Return the latest row per entity and search. Null times count as oldest; the lowest ``ties`` breaks a tie."""
    return keep_last(hits, SEARCH_KEYS, recency_order("query_time", *ties), *extras)


def repair_queries(
    hits: DataFrame,
    substring: str,
    terms: Sequence[str] = SOURCE_TERMS,
    order: Column | str = "ord",
) -> DataFrame:
    """Repair the queries of entities found through a truncated search term, and flag their rows as ``repaired``.

    An entity is affected if any of its cleaned queries for ``terms`` contains ``substring``. The cleaned query on all
    its rows is then replaced with the raw query from its last row for those terms.
    """
    affected = (
        filter_values(filter_hits_with_entity(hits), {"search_term_source": terms})
        .groupBy(*ENTITY_KEYS)
        .agg(
            F.bool_or(F.col("cleaned_search_query").contains(substring)).alias(
                "repaired"
            ),
            F.max_by("search_query", order).alias("cleaned_search_query"),
        )
        .filter("repaired")
    )
    return update_by_key(hits, affected, ENTITY_KEYS, "ord").fillna({"repaired": False})


def upsert_hits(existing: DataFrame, crawl: DataFrame) -> DataFrame:
    """Upsert a crawl into a table with one row per search key, preserving curated labels.

    A crawled row replaces an existing one only if it is strictly newer. ``action`` records the last change to a row
    (``inserted``, ``updated``, or ``kept`` since the initial load), so the upsert is idempotent.
    """
    existing = ensure_columns(existing, {"action": F.lit("kept")})
    value_cols = [
        name for name in existing.columns if name not in (*SEARCH_KEYS, "action")
    ]
    incoming = get_latest_per_search(
        union_by_name(existing.filter(F.lit(False)), crawl)
    )
    sides = [
        df.select(
            F.struct(*SEARCH_KEYS).alias("key"),
            F.struct(*map(column, value_cols), "action").alias(name),
        )
        for df, name in ((existing, "old"), (incoming, "new"))
    ]
    old, new = F.col("old"), F.col("new")
    is_newer = F.coalesce(
        new["query_time"] > old["query_time"], new["query_time"].isNotNull()
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(is_newer, "updated")
        .otherwise(old["action"])
    )
    curated_cols = ("finalized_language", "keep_resource")
    merged_cols = [
        F.when(old.isNull() | (is_newer & F.lit(name not in curated_cols)), new[name])
        .otherwise(old[name])
        .alias(name)
        for name in value_cols
    ]
    return (
        sides[0]
        .join(sides[1], "key", "full")
        .select("key.*", action.alias("action"), *merged_cols)
    )
