"""Skew-safe join helpers for data cleaning jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.functions.text import column
from siftwork.operators.columns import conditional_update
from siftwork.operators.dedupe import distinct_rows, keep_first, keep_last
from siftwork.operators.skew import lookup_join, tiled_join


def outer_merge(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join. Duplicate keys produce one row per matching pair."""
    return tiled_join(left, right, on, "full", nulls_match=True)


def semi_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], row_id: str
) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return lookup_join(df, distinct_rows(other, on), on, [row_id], "left_semi")


def anti_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    row_id: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return lookup_join(
        df, distinct_rows(other, on), on, [row_id], "left_anti", nulls_match
    )


def map_through(
    df: DataFrame,
    mapping: DataFrame,
    on: Sequence[str],
    order: str,
    row_id: str,
    use_last: bool = False,
) -> DataFrame:
    """Left join ``mapping`` after deduplicating it to the first (or last) row per key by ``order``."""
    deduped_mapping = (keep_last if use_last else keep_first)(mapping, on, order).drop(
        order
    )
    return lookup_join(df, deduped_mapping, on, [row_id])


def update_by_key(
    df: DataFrame, updates: DataFrame, on: Sequence[str], row_id: str
) -> DataFrame:
    """Overwrite matching rows with the values in ``updates``, including nulls.

    ``updates`` must have one row per key. Unmatched rows keep their values and get null in columns that exist only
    in ``updates``.
    """
    update_cols = [name for name in updates.columns if name not in on]
    joined = lookup_join(
        df,
        updates.select(*on, F.struct(*map(column, update_cols)).alias("_update")),
        on,
        [row_id],
    )
    update = F.col("_update")
    updated = conditional_update(
        joined,
        update.isNotNull(),
        {c: update[c] for c in update_cols if c in df.columns},
    )
    return updated.select(
        *map(column, df.columns),
        *(update[c].alias(c) for c in update_cols if c not in df.columns)
    )
