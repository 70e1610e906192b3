"""Compute degrees and top neighbours in a projected graph without enumerating the node pairs of large groups.

A *hub* is a group with more than ``tile_side`` members. Nodes that belong to exactly the same hubs form an equivalence
*class*, so hub edges are computed between classes. Node pairs are generated only for non-hub groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.operators.ordering import top_n_per_group
from siftwork.operators.projection import pair_members, weighted_projection
from siftwork.operators.skew import find_hot_keys, lookup_join, tiled_join
from siftwork.runtime import materialize, tile_side

# 2^13 registers keep the standard error of a distinct count near 1%.
SKETCH_BITS = 13


def count_neighbours(
    memberships: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(scope_cols..., node, degree)`` for nodes that share a group with at least one other node."""
    classified = _with_hubs(memberships, scope_cols)
    if classified is None:
        edges = _symmetrize_edges(weighted_projection(memberships, scope_cols))
        return edges.groupBy(*scope_cols, "node").agg(F.count("*").alias("degree"))
    class_keys = [*scope_cols, "hubs"]
    hub_members = _get_hub_members(classified, scope_cols)
    classes = hub_members.groupBy(*class_keys).agg(F.count("*").alias("size"))
    class_degrees = (
        _join_classes_on_shared_hub(classes, classes, scope_cols)
        .groupBy(*class_keys)
        .agg((F.sum("size") - 1).alias("degree"))
    )
    hub_degrees = lookup_join(hub_members, class_degrees, class_keys, ["node"]).select(
        *scope_cols, "node", "degree"
    )
    non_hub_counts = (
        _build_non_hub_edges(classified, scope_cols)
        .filter("shared_hubs = 0")
        .select(*scope_cols, "node", F.lit(1))
    )
    return (
        hub_degrees.union(non_hub_counts)
        .groupBy(*scope_cols, "node")
        .agg(F.sum("degree").alias("degree"))
    )


def get_top_neighbours(memberships: DataFrame, count: int) -> DataFrame:
    """Return ``(node, neighbour, weight, rank)`` for each node's top ``count`` edges by weight.

    Ties are broken by lowest neighbour ID. Within a class, neighbours connected only through hubs have equal weight,
    so only its lowest ``count + 1`` IDs (one may be the node itself) are candidates. The result is exact.
    """
    classified = _with_hubs(memberships, ())
    edges = (
        _symmetrize_edges(weighted_projection(memberships))
        if classified is None
        else _build_top_edge_candidates(classified, count)
    )
    return top_n_per_group(edges, ["node"], [F.desc("weight"), "neighbour"], count)


def estimate_neighbours(memberships: DataFrame) -> DataFrame:
    """Estimate node degrees by merging one HyperLogLog sketch per group, without generating node pairs.

    Returns ``(node, groups, estimate)``. Hub sketches are large, so they are merged once per class rather than
    shuffled once per member.
    """
    is_hub = (F.count("*") > tile_side(memberships.sparkSession)).alias("is_hub")
    sketches = materialize(
        memberships.groupBy("group").agg(
            F.hll_sketch_agg("node", SKETCH_BITS).alias("sketch"), is_hub
        )
    )
    member_sketches = lookup_join(
        memberships,
        sketches.withColumn("sketch", _null_if_hub("sketch")),
        ["group"],
        ["node"],
    )
    non_hub_sketch = F.hll_union_agg("sketch").alias("own")
    nodes = materialize(
        member_sketches.groupBy("node").agg(
            F.count("*").alias("groups"), _collect_hubs(), non_hub_sketch
        )
    )
    classes = nodes.select("hubs").distinct().withColumn("group", F.explode("hubs"))
    by_class = lookup_join(
        classes, sketches.filter("is_hub"), ["group"], ["hubs"], "inner"
    ).groupBy("hubs")
    node_sketches = lookup_join(
        nodes,
        by_class.agg(F.hll_union_agg("sketch").alias("shared")),
        ["hubs"],
        ["node"],
    )
    merged_sketch = (
        F.when(F.size("hubs") == 0, F.col("own"))
        .when(F.size("hubs") == F.col("groups"), F.col("shared"))
        .otherwise(F.hll_union("own", "shared"))
    )
    return node_sketches.select(
        "node",
        "groups",
        F.greatest(F.hll_sketch_estimate(merged_sketch) - 1, F.lit(0)).alias(
            "estimate"
        ),
    )


def _null_if_hub(name: str) -> Column:
    return F.when(~F.col("is_hub"), F.col(name))


def _collect_hubs() -> Column:
    return F.sort_array(F.collect_list(F.when(F.col("is_hub"), F.col("group")))).alias(
        "hubs"
    )


def _with_hubs(memberships: DataFrame, scope_cols: Sequence[str]) -> DataFrame | None:
    """Add ``is_hub`` and ``hubs`` (the node's class, null if it is in no hub). Return ``None`` if there are no hubs."""
    group_keys = [*scope_cols, "group"]
    hubs = (
        memberships.groupBy(*group_keys)
        .count()
        .filter(F.col("count") > tile_side(memberships.sparkSession))
    )
    if hubs.isEmpty():
        return None
    hubs = materialize(hubs)
    with_sizes = lookup_join(
        memberships,
        hubs,
        group_keys,
        ["node"],
        hot=find_hot_keys(hubs, group_keys, F.col("count")),
    )
    flagged = materialize(
        with_sizes.withColumn("is_hub", F.isnotnull("count")).drop("count")
    )
    node_classes = (
        flagged.filter("is_hub").groupBy(*scope_cols, "node").agg(_collect_hubs())
    )
    return materialize(
        lookup_join(flagged, node_classes, [*scope_cols, "node"], ["group"])
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "node", "neighbour"
    )
    return links.select(both_directions, "*").drop("source", "target")


def _get_hub_members(classified: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    return classified.filter(F.col("group") == F.col("hubs")[0]).select(
        *scope_cols, "node", "hubs"
    )


def _join_classes_on_shared_hub(
    classes: DataFrame, other: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Join each class to the rows of ``other`` that share a hub with it, deduplicating on the lowest shared hub."""
    left = classes.select(*scope_cols, "hubs", F.explode("hubs").alias("hub"))
    right = other.withColumn("hub", F.explode("hubs")).withColumnRenamed(
        "hubs", "other_hubs"
    )
    shared_hubs = F.array_intersect("hubs", "other_hubs")
    joined = tiled_join(left, right, [*scope_cols, "hub"]).filter(
        F.col("hub") == F.array_min(shared_hubs)
    )
    return joined.withColumn("shared_hubs", F.size(shared_hubs)).drop(
        "hub", "other_hubs"
    )


def _build_non_hub_edges(classified: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Build edges in both directions for nodes sharing a non-hub group, with shared hub and non-hub group counts."""
    shared_hub_count = F.coalesce(
        F.array_size(F.array_intersect("source_hubs", "target_hubs")), F.lit(0)
    )
    edges = (
        pair_members(classified.filter("not is_hub").drop("is_hub"), scope_cols)
        .groupBy(*scope_cols, "source", "target")
        .agg(
            F.count("*").alias("shared_others"),
            F.max(shared_hub_count).alias("shared_hubs"),
        )
    )
    return _symmetrize_edges(edges)


def _build_top_edge_candidates(classified: DataFrame, count: int) -> DataFrame:
    hub_members = _get_hub_members(classified, ())
    lowest_ids = top_n_per_group(hub_members, ["hubs"], ["node"], count + 1).select(
        "hubs", F.col("node").alias("neighbour")
    )
    class_candidates = _join_classes_on_shared_hub(
        hub_members.select("hubs").distinct(), lowest_ids, ()
    )
    top_per_class = top_n_per_group(
        class_candidates, ["hubs"], [F.desc("shared_hubs"), "neighbour"], count + 1
    )
    hub_edges = lookup_join(
        hub_members, top_per_class, ["hubs"], ["node"], "inner"
    ).filter("node != neighbour")
    weight = (F.col("shared_others") + F.col("shared_hubs")).alias("weight")
    candidates = _build_non_hub_edges(classified, ()).select(
        "node", "neighbour", weight
    )
    candidates = candidates.union(hub_edges.select("node", "neighbour", "shared_hubs"))
    return candidates.groupBy("node", "neighbour").agg(F.max("weight").alias("weight"))
