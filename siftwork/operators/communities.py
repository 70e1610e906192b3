"""Find connected components and communities in a projected network, using memberships instead of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.operators.bisection import divide
from siftwork.operators.components import connected_components
from siftwork.operators.skew import find_hot_keys, lookup_join, materialize_hot_keys
from siftwork.runtime import materialize


def membership_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return ``(node, component, nodes, groups)`` for each distinct node; ``component`` is the smallest connected node.

    Linking each member to the smallest member of its group gives the same components as linking all pairs.
    """
    anchors = materialize(
        memberships.groupBy("group").agg(
            F.min("node").alias("anchor"), F.count("*").alias("size")
        )
    )
    star_edges = lookup_join(
        memberships,
        anchors,
        ["group"],
        ["node"],
        hot=find_hot_keys(anchors, ["group"], F.col("size")),
    )
    components = connected_components(
        star_edges.filter("node != anchor"), "node", "anchor"
    ).select("node", "component")
    group_counts = (
        nodes.dropna()
        .select("node", F.lit(0).alias("groups"))
        .union(anchors.select("anchor", F.lit(1)))
    )
    all_nodes = (
        group_counts.groupBy("node")
        .agg(F.sum("groups").alias("groups"))
        .join(components, "node", "left")
    )
    assignments = materialize(
        all_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    sizes = assignments.groupBy("component").agg(
        F.count("*").alias("nodes"), F.sum("groups").alias("groups")
    )
    return lookup_join(
        assignments.drop("groups"), sizes, ["component"], ["node"]
    ).select("node", *sizes.columns)


def find_communities(
    nodes: DataFrame, memberships: DataFrame, max_size: int = 500
) -> DataFrame:
    """Return ``(node, community, community_size)`` for each distinct node; a community's id is its smallest member.

    Bipartite label propagation runs until no node changes label: each group takes the most common label of its
    members, and each node takes the label with the highest total weight from its groups. This always converges,
    because each iteration either increases agreement within groups or resolves ties towards a greater label.
    Communities larger than ``max_size`` are then split along their weakest internal links. The result is deterministic.
    """
    if max_size < 1:
        raise ValueError(
            f"A community needs room for at least one member, not {max_size}."
        )
    hot_nodes = materialize_hot_keys(memberships, ["node"])
    hot_groups = materialize_hot_keys(memberships, ["group"])
    # Labels are ordered by their originating node's group count, so ties favour well-connected nodes.
    labels = memberships.groupBy("node").agg(
        F.struct(F.count("*").alias("groups"), "node").alias("label")
    )
    while "moved" not in labels.columns or not labels.filter("moved").isEmpty():
        labels = materialize(
            _propagate_labels(
                labels.select("node", "label"), memberships, hot_nodes, hot_groups
            )
        )
    parts = divide(
        labels.select("node", F.col("label.node").alias("part")), memberships, max_size
    )
    all_nodes = nodes.dropna().select("node").distinct().join(parts, "node", "left")
    singleton_key = F.when(F.isnull("part"), F.col("node"))
    communities = all_nodes.groupBy("part", singleton_key).agg(
        F.collect_list("node").alias("nodes")
    )
    return communities.select(
        F.explode("nodes").alias("node"),
        F.array_min("nodes").alias("community"),
        F.size("nodes").cast("long").alias("community_size"),
    )


def modularity(communities: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one ``(communities, modularity)`` row: the observed minus expected share of intra-community edge weight."""
    assignments = lookup_join(
        memberships,
        communities.select("node", "community"),
        ["node"],
        ["group"],
        "inner",
    )
    overlaps = materialize(
        assignments.groupBy("group", "community").agg(
            F.count("*").cast("double").alias("inside")
        )
    )
    with_sizes = lookup_join(
        overlaps,
        overlaps.groupBy("group").agg(F.sum("inside").alias("size")),
        ["group"],
        ["community"],
    )
    overlap = F.col("inside")
    weights = with_sizes.groupBy("community").agg(
        F.sum(overlap * (overlap - 1)).alias("internal"),
        F.sum(overlap * (F.col("size") - 1)).alias("strength"),
    )
    total_strength = F.sum("strength")
    score = F.try_divide(F.sum("internal"), total_strength) - F.try_divide(
        F.sum(F.col("strength") ** 2), total_strength**2
    )
    return weights.agg(F.count("*").alias("communities"), score.alias("modularity"))


def _propagate_labels(
    labels: DataFrame,
    memberships: DataFrame,
    hot_nodes: DataFrame | None,
    hot_groups: DataFrame | None,
) -> DataFrame:
    """Run one propagation iteration, returning each node's next ``label`` and whether it changed (``moved``)."""
    label_counts = (
        lookup_join(memberships, labels, ["node"], ["group"], hot=hot_nodes)
        .groupBy("group", "label")
        .count()
    )
    top_labels = label_counts.groupBy("group").agg(
        F.max(F.struct("count", "label")).alias("top"), F.sum("count").alias("size")
    )
    # Scale votes by log group size so that one very large group (e.g. a bestseller) does not outweigh a node's others.
    weight = F.col("top.count") / F.col("size") * F.log1p("size")
    votes = top_labels.select(
        "group", "top.label", weight.cast("decimal(24, 12)").alias("weight")
    )
    vote_totals = (
        lookup_join(memberships, votes, ["group"], ["node"], hot=hot_groups)
        .groupBy("node", "label")
        .sum("weight")
    )
    next_labels = vote_totals.groupBy("node").agg(
        F.max(F.struct("sum(weight)", "label"))["label"].alias("next")
    )
    return labels.join(next_labels, "node").selectExpr(
        "node", "next as label", "next != label as moved"
    )
