"""Split groups by row count and apply vectorized Python functions to the small ones."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwork.operators.skew import lookup_join
from siftwork.runtime import max_in_memory_rows, materialize, task_count


def find_large_groups(
    df: DataFrame, group_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the keys of groups with more than ``max_rows`` rows."""
    return (
        df.groupBy(*group_cols)
        .count()
        .filter(F.col("count") > max_rows)
        .select(*group_cols)
    )


def split_by_size(
    df: DataFrame, group_cols: Sequence[str], salt_cols: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized ``df`` into groups of at most ``max_rows`` rows and larger groups (``None`` if absent)."""
    large_keys = find_large_groups(df, group_cols, max_rows)
    if large_keys.isEmpty():
        return df, None
    if not group_cols:
        return df.limit(0), df
    join_large_keys = partial(
        lookup_join,
        df,
        materialize(large_keys),
        group_cols,
        salt_cols,
        nulls_match=True,
    )
    return join_large_keys("left_anti"), join_large_keys("left_semi")


def apply_to_small_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to hash buckets of whole groups, avoiding per-call overhead for millions of tiny groups."""
    spark = df.sparkSession
    num_buckets = max(
        4 * task_count(spark), 4 * df.count() // max_in_memory_rows(spark)
    )
    bucketed = df.withColumn(
        "_bundle", F.pmod(F.xxhash64(F.lit(0), *group_cols), F.lit(num_buckets))
    )
    return bucketed.groupBy("_bundle").applyInArrow(
        lambda table: func(table.combine_chunks()), schema
    )


def dense_ids(*columns: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Assign dense ids to distinct rows in sorted order. Return each row's id and the first row index for each id."""
    ids = np.zeros(len(columns[0]), np.int64)
    for values in columns:
        ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_indices, ids = np.unique(
            ids * (len(ids) + 1) + ranks, return_index=True, return_inverse=True
        )
    return ids, first_indices
