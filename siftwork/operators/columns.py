"""Narrow transformations for selecting, renaming, filling, filtering and reshaping. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.text import column, differs


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    present: Iterable[str], required: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing them along with ``table_name``."""
    present = list(present)
    missing = [name for name in dict.fromkeys(required) if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(present)}."
        )


def project_columns(
    df: DataFrame, column_map: Mapping[str, str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_cols``, followed by one column per ``{output: input}`` entry in ``column_map``."""
    require_columns(df.columns, [*keep_cols, *column_map.values()])
    return df.select(
        *map(column, keep_cols),
        *(column(source).alias(name) for name, source in column_map.items()),
    )


def prefix_columns(df: DataFrame, prefix: str, keys: Sequence[str] = ()) -> DataFrame:
    """Prefix every column except ``keys`` to avoid name collisions in a join."""
    return df.toDF(*(name if name in keys else prefix + name for name in df.columns))


def ensure_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns from ``defaults``. Existing columns keep their values, including nulls."""
    return df.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in df.columns
        ),
    )


def filter_values(df: DataFrame, allowed: Mapping[str, Iterable[object]]) -> DataFrame:
    """Keep rows where each given column has one of its allowed values. The filter is pushed down to the scan."""
    for name, values in allowed.items():
        df = df.filter(column(name).isin(list(values)))
    return df


def filter_nulls(df: DataFrame, cols: Sequence[str], present: bool = True) -> DataFrame:
    """Keep rows where ``cols`` are all non-null, or all null if ``present`` is false."""
    for name in cols:
        df = df.filter(column(name).isNotNull() if present else column(name).isNull())
    return df


def filter_mismatches(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Keep rows where the two columns differ or either is null."""
    return df.filter(differs(column(left_col), column(right_col)))


def conditional_update(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true. All expressions are evaluated against the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(column(name))
            for name, value in updates.items()
        }
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    """Fill nulls in each given column with a constant or another column."""
    return df.withColumns(
        {name: F.coalesce(column(name), value) for name, value in fill_values.items()}
    )


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` and keeping duplicates. Missing columns become null."""
    inputs = [df for df in dfs if df is not None]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs)


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    variable: str = "variable",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``value_cols`` into one row per input row and column, keeping null values."""
    if not value_cols:
        return df.select(
            *id_cols, F.lit("").alias(variable), F.lit("").alias(value)
        ).filter(F.lit(False))
    return df.unpivot(
        [column(name) for name in id_cols],
        [column(name) for name in value_cols],
        variable,
        value,
    )
