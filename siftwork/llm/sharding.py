"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard using a min-heap. A large
corpus has too many groups for a single heap, so the few groups that are large relative to a shard are scheduled first
and the rest are hash-partitioned into buckets (the ``lane`` column). Each bucket runs LPT on its own heap, initialized
with a proportional share of the load from the large groups.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwork.functions.text import column
from siftwork.runtime import (
    materialize,
    rows_per_task,
    shuffle_partitions,
    task_count_for_work,
)

# A group is large if it exceeds 1 / GROUPS_PER_SHARD of the average shard size.
GROUPS_PER_SHARD = 64
# Number of salt values used when numbering a group's rows, so that a skewed group is spread across many tasks.
SLICES = 4096
BYTES_PER_TASK = 64 << 20

_LARGE_GROUP_MARKER = -1


def text_size(text_col: str = "text") -> Column:
    """Return the text's length in UTF-8 bytes (0 if null), plus one byte for the record terminator."""
    return F.zeroifnull(F.octet_length(column(text_col))).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_col: str = "text",
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard. Rows are shuffled once.

    Rows with the same ``group_col`` value share a shard, and nulls form their own group. Shards are balanced by
    ``size`` (default ``text_size()``) without splitting groups; null or negative sizes count as 0. Groups of equal
    size are ordered by hash. Every row gets its own slot, including duplicates and rows with a null ``doc_id``.
    Existing columns with the output names are overwritten and all others are preserved. An empty text is distinct
    from null, and texts are never truncated. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    salted_key = ["key", "slice"]
    keyed_rows = docs.select(
        F.coalesce(
            F.unhex(F.sha2(column(group_col).cast("string"), 256)).substr(1, 16),
            F.lit(b""),
        ).alias("key"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"),
        F.greatest(text_size() if size is None else size.cast("long"), F.lit(0)).alias(
            "size"
        ),
        F.struct(
            *(
                column(name)
                for name in docs.columns
                if name.lower() not in ("shard", "slot")
            )
        ).alias("row"),
    )
    slice_stats = materialize(
        keyed_rows.groupBy(*salted_key).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    total_size, num_slices = slice_stats.agg(
        F.zeroifnull(F.sum("size")), F.count("*")
    ).first()
    assignments = _schedule_groups(
        slice_stats.groupBy("key").agg(F.sum("size").alias("size")),
        num_shards,
        total_size,
        num_slices,
    )

    # Order slots by the task that will process each slice, so each task gets one contiguous slot range per shard.
    num_tasks = max(
        task_count_for_work(spark, total_size, BYTES_PER_TASK),
        num_slices // (4 * rows_per_task(spark)),
        shuffle_partitions(spark),
    )
    offsets = _compute_slot_offsets(
        slice_stats.join(assignments, "key").withColumn(
            "task", F.pmod(F.hash(*salted_key), F.lit(num_tasks))
        )
    )
    joined = (
        keyed_rows.drop("size")
        .repartition(num_tasks, *salted_key)
        .join(offsets.repartition(num_tasks, *salted_key).hint("merge"), salted_key)
    )
    slot = (
        F.col("first")
        + F.row_number().over(Window.partitionBy(*salted_key).orderBy("row.doc_id"))
        - 1
    )
    return joined.select("row", "shard", slot.alias("slot")).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write ``assign_shards`` output to a new directory as slot-sorted Parquet under ``shard=N``, and read it back."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    written = sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )
    return written.select(*map(column, sharded_docs.columns))


def schedule_longest_first(
    sizes: np.ndarray, loads: Sequence[float], start_shard: int = 0
) -> np.ndarray:
    """Assign a shard to each size, given the current ``loads``. Ties are broken cyclically from ``start_shard``."""
    heap = [
        (load, (shard - start_shard) % len(loads), shard)
        for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    assignments = np.empty(len(sizes), np.int32)
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        assignments[i] = shard
    return assignments


def _schedule_groups(
    groups: DataFrame, num_shards: int, total_size: int, max_groups: int
) -> DataFrame:
    """Map ``(key, size)`` to ``(key, shard)``. At most ``GROUPS_PER_SHARD * num_shards`` groups can be large."""
    num_buckets = max(
        -(
            -max_groups
            // max(rows_per_task(groups.sparkSession), GROUPS_PER_SHARD * num_shards)
        ),
        2,
    )
    is_large = F.col("size") > total_size // (GROUPS_PER_SHARD * num_shards)
    bucket = F.when(is_large, _LARGE_GROUP_MARKER).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(num_buckets))
    )
    groups = materialize(groups.withColumn("lane", bucket))
    large_sizes = groups.filter(is_large).select("size").toArrow()["size"].to_numpy()
    initial_loads = np.bincount(
        schedule_longest_first(large_sizes, [0] * num_shards), large_sizes, num_shards
    )
    remaining_size = max(total_size - int(large_sizes.sum()), 1)

    def schedule_bucket(table: pa.Table) -> pa.Table:
        table, bucket_id = table.sort_by("key"), table["lane"][0].as_py()
        sizes = table["size"].to_numpy()
        if bucket_id == _LARGE_GROUP_MARKER:
            assignments = schedule_longest_first(sizes, [0] * num_shards)
        else:
            assignments = schedule_longest_first(
                sizes,
                (initial_loads * sizes.sum() / remaining_size).tolist(),
                bucket_id * num_shards // num_buckets,
            )
        return pa.table({"key": table["key"], "shard": assignments})

    return groups.groupBy("lane").applyInArrow(schedule_bucket, "key binary, shard int")


def _compute_slot_offsets(slices: DataFrame) -> DataFrame:
    """Return ``(key, slice, shard, first)`` using a per-shard prefix sum of ``rows``, within and then across tasks."""
    task_key = ["shard", "task"]
    slices = materialize(slices.select("key", "slice", "rows", *task_key))
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("task")
    ) - F.col("rows")
    task_offsets = (
        slices.groupBy(*task_key)
        .agg(F.sum("rows").alias("rows"))
        .select(*task_key, preceding_rows.alias("offset"))
    )
    local_offset = F.sum("rows").over(
        Window.partitionBy(*task_key).orderBy("key", "slice")
    ) - F.col("rows")
    return slices.join(task_offsets, task_key).select(
        "key", "slice", "shard", (F.col("offset") + local_offset).alias("first")
    )
