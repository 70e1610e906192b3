"""Deduplicate to one row, or one value, per key.

All operators use map-side partial aggregation, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.text import column


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Column | str, *extras: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, plus any extra aggregates. Null is a valid key value."""
    return _keep(rows, keys, F.min_by(_payload(rows, keys), order), extras)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Column | str, *extras: Column
) -> DataFrame:
    """Return the row with the highest ``order`` per key. Null values are not filled from earlier rows."""
    return _keep(rows, keys, F.max_by(_payload(rows, keys), order), extras)


def recency_order(time_col: str, *tiebreakers: str) -> Column:
    """Build a ``keep_last`` sort key preferring the latest non-null time, then the lowest integer ``tiebreakers``."""
    return F.struct(
        time_col, *(F.bitwise_not(name).alias(name) for name in tiebreakers)
    )


def first_non_null_value(value: Column | str, order: Column | str) -> Column:
    """Return an aggregate expression for the non-null value with the lowest ``order``."""
    order = F.col(order) if isinstance(order, str) else order
    return F.min_by(value, F.when(F.isnotnull(value), order))


def first_non_null(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Column | str
) -> DataFrame:
    """Return each column's first non-null value per key, skipping null keys. Values may come from different rows."""
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*(first_non_null_value(c, order).alias(c) for c in columns))
    )


def distinct_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating null as a value."""
    return rows.select(*map(column, columns)).distinct()


def _payload(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(column(name) for name in rows.columns if name not in keys))


def _keep(
    rows: DataFrame, keys: Sequence[str], row_agg: Column, extras: Sequence[Column]
) -> DataFrame:
    """Select one row per key using ``row_agg``. An extra aggregate replaces any input column with the same name."""
    # Spark uses a sort-based aggregate here. A leading hash avoids most comparisons of URLs with a common prefix.
    grouped = (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(row_agg.alias("_row"), *extras)
        .drop("_hash")
    )
    extra_cols = grouped.columns[len(keys) + 1 :]
    payload_cols = [
        F.col("_row")[name].alias(name)
        for name in rows.columns
        if name not in (*keys, *extra_cols)
    ]
    return grouped.select(*keys, *payload_cols, *extra_cols)
