"""Count how often one node's events precede another's within a group.

Individual event pairs are never generated. Each node's events in a group are collected into a sorted array (a *run*),
and a rank sum over two runs gives the counts in both directions, so the cost scales with the output size regardless
of how often a node repeats.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.operators.columns import project_columns
from siftwork.operators.projection import pair_members
from siftwork.operators.skew import find_hot_keys, lookup_join
from siftwork.runtime import materialize, tile_side


def cooccurrence_edges(
    events: DataFrame, node_col: str, group_col: str, order: str
) -> DataFrame:
    """Return ``(source, target, group_col, counts)``, counting event pairs where ``source`` precedes ``target``.

    A node with multiple events in a group gets a self-loop. Its events are deduplicated on ``order``.
    """
    directions = F.stack(
        F.lit(2), "source", "target", "forward", "target", "source", "backward"
    )
    pairs = ordered_pair_counts(events, node_col, group_col, order)
    directed = pairs.select(
        directions.alias("source", "target", "counts"), F.col("group").alias(group_col)
    )
    return directed.filter("counts > 0").select("source", "target", group_col, "counts")


def ordered_pair_counts(
    events: DataFrame, node_col: str, group_col: str, order: str
) -> DataFrame:
    """Return counts per direction as ``(group, source, target, forward, backward)``, with ``source <= target``."""
    keys = ["group", "node"]
    deduped = materialize(
        project_columns(events, {"group": group_col, "node": node_col, "at": order})
        .dropna()
        .distinct()
    )
    repeated_nodes = deduped.groupBy(*keys).count().filter("count > 1")
    chunk_size = tile_side(events.sparkSession)
    oversized = repeated_nodes.filter(F.col("count") > chunk_size)
    needs_chunking = not oversized.isEmpty()
    chunked = deduped.withColumn("piece", F.lit(0))
    if needs_chunking:
        with_counts = lookup_join(
            deduped,
            oversized,
            keys,
            ["at"],
            hot=find_hot_keys(oversized, keys, F.col("count")),
        )
        chunked = with_counts.withColumn(
            "piece", F.pmod(F.xxhash64("at"), F.ceil(F.col("count") / chunk_size))
        )
    runs = materialize(
        chunked.groupBy(*keys, "piece")
        .agg(F.sort_array(F.collect_list("at")).alias("run"))
        .drop("piece")
    )
    total_pairs = F.size("source_run").cast("long") * F.size("target_run")
    counts = (
        pair_members(runs)
        .withColumn(
            "forward",
            _count_ordered_pairs(F.col("source_run"), F.col("target_run"), total_pairs),
        )
        .select(
            "group",
            "source",
            "target",
            "forward",
            (total_pairs - F.col("forward")).alias("backward"),
        )
    )
    if needs_chunking:
        sums = F.sum("forward").alias("forward"), F.sum("backward").alias("backward")
        counts = counts.groupBy("group", "source", "target").agg(*sums)
    self_pair_count = F.shiftright(F.col("count") * (F.col("count") - 1), 1)
    return counts.union(
        repeated_nodes.select("group", "node", "node", self_pair_count, F.lit(0))
    )


def _count_ordered_pairs(first: Column, second: Column, total_pairs: Column) -> Column:
    """Count the pairs across two sorted runs in which the event from ``first`` precedes the one from ``second``."""

    def tag_events(run: Column, tag: int) -> Column:
        return F.transform(
            run,
            lambda event: F.struct(event.alias("at"), F.lit(tag).alias("is_second")),
        )

    merged = F.sort_array(F.concat(tag_events(first, 0), tag_events(second, 1)))
    ranks = F.transform(merged, lambda event, rank: event["is_second"] * rank)
    rank_sum = F.aggregate(ranks, F.lit(0).cast("long"), lambda acc, rank: acc + rank)
    pairs_within_second = F.shiftright(
        F.size(second).cast("long") * (F.size(second) - 1), 1
    )
    return (
        F.when(F.element_at(first, -1) < second[0], total_pairs)
        .when(F.element_at(second, -1) < first[0], 0)
        .otherwise(rank_sum - pairs_within_second)
    )
