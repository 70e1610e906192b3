"""Bipartite graph projection: two nodes are connected if they share a group.

The edge count is inherently quadratic in group size, so edge lists are built only here, where they are the output,
using distinct memberships and tiling. ``operators.neighbours`` queries a projection without building its edge list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.operators.columns import project_columns, union_by_name
from siftwork.operators.skew import lookup_join, tiled_join
from siftwork.runtime import is_small, materialize, task_count, tile_side


def build_memberships(
    df: DataFrame, node_col: str, group_col: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``(scope_cols..., node, group)`` rows, dropping those with a null node or group."""
    memberships = project_columns(
        df, {"node": node_col, "group": group_col}, scope_cols
    )
    return materialize(memberships.dropna(subset=["node", "group"]).distinct())


def pair_members(memberships: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per node pair in each group, with ``source < target``.

    Additional columns appear once per endpoint, prefixed with ``source_`` or ``target_``. Large groups are hashed into
    buckets and each pair of buckets forms one tile, so no node pair is generated twice.
    """
    spark = memberships.sparkSession
    group_keys = [*scope_cols, "group"]
    member_cols = ["node", *memberships.drop(*group_keys, "node").columns]
    large_groups = (
        memberships.groupBy(*group_keys)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > tile_side(spark))
    )
    with_sizes = lookup_join(
        memberships,
        large_groups if is_small(large_groups) else materialize(large_groups),
        group_keys,
        ["node"],
    )
    num_buckets = F.ceil(F.coalesce("_size", F.lit(1)) / tile_side(spark))
    replicated = with_sizes.select(
        *group_keys,
        F.struct(*member_cols).alias("_member"),
        F.pmod(F.xxhash64(*member_cols), num_buckets).alias("_own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_other"),
    ).withColumns(
        {"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")}
    )
    tile_keys = [*group_keys, "_low", "_high"]
    in_low_bucket = F.col("_own") == F.col("_low")
    low_members = F.collect_list(F.when(in_low_bucket, F.col("_member"))).alias(
        "_lower"
    )
    high_members = F.collect_list(F.when(~in_low_bucket, F.col("_member"))).alias(
        "_higher"
    )
    tiles = (
        replicated.repartition(task_count(spark), *tile_keys)
        .groupBy(*tile_keys)
        .agg(low_members, high_members)
    )
    later_members = F.when(
        F.col("_low") == F.col("_high"),
        F.slice("_lower", F.col("_at") + 2, F.size("_lower")),
    )
    pairs = tiles.select("*", F.posexplode("_lower").alias("_at", "_a"))
    pairs = pairs.select(
        *group_keys, "_a", F.explode(F.coalesce(later_members, "_higher")).alias("_b")
    ).filter("_a.node != _b.node")
    endpoint_cols = [
        F.when(F.col("_a.node") < F.col("_b.node"), F.col(a)[name])
        .otherwise(F.col(b)[name])
        .alias(f"{prefix}_{name}")
        for prefix, a, b in (("source", "_a", "_b"), ("target", "_b", "_a"))
        for name in member_cols
    ]
    return pairs.select(*group_keys, *endpoint_cols).withColumnsRenamed(
        {"source_node": "source", "target_node": "target"}
    )


def weighted_projection(
    memberships: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(scope_cols..., source, target, weight)`` edges, weighted by the number of shared groups."""
    return (
        pair_members(memberships, scope_cols)
        .groupBy(*scope_cols, "source", "target")
        .agg(F.count("*").alias("weight"))
    )


def overlap_projection(
    memberships: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``weighted_projection`` edges with ``overlap``, the Jaccard similarity of the two nodes' group sets."""
    node_keys = [*scope_cols, "node"]
    with_counts = lookup_join(
        memberships,
        memberships.groupBy(*node_keys).agg(F.count("*").alias("groups")),
        node_keys,
        ["group"],
    )
    weight = F.count("*")
    union_size = F.max(F.col("source_groups") + F.col("target_groups")) - weight
    pairs = pair_members(materialize(with_counts), scope_cols).groupBy(
        *scope_cols, "source", "target"
    )
    return pairs.agg(weight.alias("weight"), (weight / union_size).alias("overlap"))


def compare_projections(
    before: DataFrame, after: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``weight_before`` and ``weight_after`` for each edge in either of two ``(node, group)`` snapshots.

    Memberships present in both snapshots, usually nearly all of them, are paired only once.
    """
    snapshots = union_by_name(
        before.withColumn("is_before", F.lit(True)),
        after.withColumn("is_before", F.lit(False)),
    )
    memberships = (
        snapshots.dropna(subset=["node", "group"])
        .groupBy(*scope_cols, "node", "group")
        .agg(
            F.bool_or("is_before").alias("before"),
            F.bool_or(~F.col("is_before")).alias("after"),
        )
    )
    weights = [
        F.count_if(F.col(f"source_{snapshot}") & F.col(f"target_{snapshot}")).alias(
            f"weight_{snapshot}"
        )
        for snapshot in ("before", "after")
    ]
    pairs = pair_members(materialize(memberships), scope_cols).groupBy(
        *scope_cols, "source", "target"
    )
    return pairs.agg(*weights).filter("weight_before + weight_after > 0")


def find_isolated_nodes(
    nodes: DataFrame, memberships: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``(scope_cols..., node)`` rows for the ``nodes`` that share no group with another node."""
    node_keys = [*scope_cols, "node"]
    group_sizes = memberships.groupBy(*scope_cols, "group").agg(
        F.count("*").alias("size"), F.min("node").alias("node")
    )
    shared_groups = union_by_name(
        nodes.dropna(subset=["node"]).select(*node_keys, F.lit(0).alias("shared")),
        memberships.select(*node_keys, F.lit(1).alias("shared")),
        group_sizes.filter("size = 1").select(*node_keys, F.lit(-1).alias("shared")),
    )
    return (
        shared_groups.groupBy(*node_keys)
        .agg(F.sum("shared").alias("shared"))
        .filter("shared = 0")
        .select(*node_keys)
    )


def compute_edge_weight_deltas(new: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Compute the edge weight increments from adding ``new`` memberships to ``existing``. The two must be disjoint."""
    pairs = pair_members(new).select("source", "target")
    if existing is not None:
        cross_pairs = tiled_join(
            new, existing.withColumnRenamed("node", "partner"), ["group"]
        )
        pairs = pairs.union(
            cross_pairs.select(
                F.least("node", "partner"), F.greatest("node", "partner")
            )
        )
    return pairs.groupBy("source", "target").agg(F.count("*").alias("weight"))
