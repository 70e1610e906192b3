"""Order-dependent operators. DataFrames are unordered, so each operator takes explicit sort columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwork.functions.text import column
from siftwork.operators.groups import split_by_size
from siftwork.runtime import checkpoint, is_small, materialize, rows_per_task


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    position: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by ``order``, and optionally the group size.

    Rows are range-partitioned, so a large group spans many tasks. Partition offsets are computed by a window over just
    one summary row per group and partition. The sorted rows are checkpointed because range partition boundaries may
    change on recomputation. Without ``group_cols``, the result preserves that partitioning and sort order.
    """
    if group_cols and is_small(df):
        return _number_by_window(df, order, group_cols, position, total)
    sorted_df = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    key_exprs = {
        "_group": F.struct(F.lit(0), *group_cols),
        "_part": F.spark_partition_id(),
    }
    indexed = checkpoint(
        sorted_df.withColumns({**key_exprs, "_at": F.monotonically_increasing_id()})
    )
    window = Window.partitionBy("_group")
    offsets = (
        indexed.groupBy(*key_exprs)
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
        .select(
            *key_exprs,
            (
                F.sum("_size").over(window.orderBy("_part"))
                - F.col("_size")
                - F.col("_first")
            ).alias("_shift"),
            F.sum("_size").over(window).alias("_total"),
        )
    )
    # Ungrouped offsets have one row per partition, so broadcast them. Materialize grouped ones so Spark knows the size.
    numbered = indexed.join(
        materialize(offsets) if group_cols else F.broadcast(offsets),
        list(key_exprs),
        "left",
    )
    new_cols = [
        (F.col("_at") + F.col("_shift")).alias(position),
        *([F.col("_total").alias(total)] if total else []),
    ]
    return numbered.select(*map(column, df.columns), *new_cols)


def with_position_in_groups(
    df: DataFrame,
    order: str,
    group_cols: Sequence[str],
    position: str,
    total: str | None = None,
) -> DataFrame:
    """Like ``with_position``, but optimized for many mostly small groups. Only large groups are range-partitioned."""
    if is_small(df):
        return _number_by_window(df, [order], group_cols, position, total)
    small, large = split_by_size(
        materialize(df), group_cols, [order], rows_per_task(df.sparkSession)
    )
    numbered = _number_by_window(small, [order], group_cols, position, total)
    return (
        numbered
        if large is None
        else numbered.unionByName(
            with_position(large, [order], group_cols, position, total)
        )
    )


def with_queue_position(
    df: DataFrame, order: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``queue_position`` and ``queue_length``, used to show review progress to curators."""
    return with_position(df, order, group_cols, "queue_position", "queue_length")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Spark applies the per-group limit before the shuffle."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def descending_order(sort_col: str, *tiebreakers: Column | str) -> list[Column | str]:
    """Build a sort order of ``sort_col`` descending with nulls last, followed by ``tiebreakers``."""
    return [F.desc_nulls_last(sort_col), *tiebreakers]


def preview_rows(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with all columns cast to string for display."""
    first_rows = df.orderBy(*order).limit(n)
    return first_rows.select(
        *(column(name).cast("string").alias(name) for name in df.columns)
    )


def _number_by_window(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str],
    position: str,
    total: str | None,
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    numbered = df.withColumn(
        position, F.row_number().over(window.orderBy(*order)).cast("long") - 1
    )
    return numbered.withColumn(total, F.count("*").over(window)) if total else numbered
