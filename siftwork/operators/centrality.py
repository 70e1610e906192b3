"""Degree, strength and weighted PageRank in a projected network, computed from memberships instead of edges.

A node's weighted neighbours are the members of its groups, excluding itself. Each random walk step is therefore one
sum per group and one per node, which is linear in the number of memberships regardless of group size.

PageRank is proportional to the solution y of ``y = 1 + damping * step(y)``, found by Chebyshev iteration in about a
third of the iterations the power method needs. The largest residual bounds the relative error of every node.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.operators.columns import union_by_name
from siftwork.operators.groups import apply_to_small_groups, dense_ids, split_by_size
from siftwork.operators.neighbours import count_neighbours
from siftwork.operators.skew import lookup_join, materialize_hot_keys
from siftwork.runtime import max_in_memory_rows, materialize


def centrality(
    nodes: DataFrame,
    memberships: DataFrame,
    network_keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return ``(network_keys..., node, degree, strength, centrality)`` for each distinct node.

    Centrality sums to 1 per network. Networks with few enough rows are solved in memory within a task, and the rest
    by distributed iteration. Both paths give the same results, because each network stops at the first iteration in
    which its own residuals are within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}.")
    node_keys = [*network_keys, "node"]
    small, large = split_by_size(
        memberships,
        network_keys,
        ["node", "group"],
        max_in_memory_rows(nodes.sparkSession),
    )
    visits = _compute_visits_locally(small, network_keys, damping, tolerance)
    if large is not None:
        visits = visits.unionByName(
            _compute_visits_distributed(large, network_keys, damping, tolerance)
        )
    all_nodes = (
        nodes.select(*node_keys).dropna().distinct().join(visits, node_keys, "left")
    )
    metrics = all_nodes.join(
        count_neighbours(memberships, network_keys), node_keys, "left"
    )
    metrics = materialize(metrics.fillna({"degree": 0, "strength": 0, "visits": 1.0}))
    with_totals = lookup_join(
        metrics,
        metrics.groupBy(*network_keys).agg(F.sum("visits").alias("all")),
        network_keys,
        ["node"],
    )
    return with_totals.select(
        *node_keys,
        "degree",
        "strength",
        (F.col("visits") / F.col("all")).alias("centrality"),
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _compute_visits_locally(
    memberships: DataFrame,
    network_keys: Sequence[str],
    damping: float,
    tolerance: float,
) -> DataFrame:
    def solve_pagerank(table: pa.Table) -> pa.Table:
        key_arrays = [table[name] for name in network_keys]
        node, node_rows = dense_ids(*key_arrays, table["node"])
        group, _ = dense_ids(*key_arrays, table["group"])
        strength = np.bincount(node, np.bincount(group)[group] - 1)
        network = dense_ids(table["_bundle"], *key_arrays)[0][node_rows]
        visits = previous = np.ones(len(node_rows))
        final_visits = np.full(len(node_rows), np.nan)
        for weight in _chebyshev_weights(damping):
            contribution = (visits / np.maximum(strength, 1))[node]
            updated = 1 + damping * np.bincount(
                node, np.bincount(group, contribution)[group] - contribution
            )
            converged = (
                np.bincount(network, np.abs(updated - visits) > tolerance)[network] == 0
            )
            final_visits = np.where(
                converged & np.isnan(final_visits), updated, final_visits
            )
            if not np.isnan(final_visits).any():
                break
            visits, previous = previous + weight * (updated - previous), visits
        result = table.select([*network_keys, "node"]).take(node_rows)
        return result.append_column(
            "strength", [strength.astype(np.int64)]
        ).append_column("visits", [final_visits])

    output_template = memberships.select(
        *network_keys,
        "node",
        F.lit(0).cast("long").alias("strength"),
        F.lit(0.0).alias("visits"),
    )
    return apply_to_small_groups(
        memberships, network_keys, solve_pagerank, output_template.schema.toNullable()
    )


def _compute_visits_distributed(
    memberships: DataFrame,
    network_keys: Sequence[str],
    damping: float,
    tolerance: float,
) -> DataFrame:
    node_keys = [*network_keys, "node"]
    group_keys = [*network_keys, "group"]
    hot_nodes = materialize_hot_keys(memberships, node_keys)
    hot_groups = materialize_hot_keys(memberships, group_keys)

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        """For each node, sum ``sent`` over all memberships of its groups, including its own."""
        group_sums = messages.groupBy(*group_keys).agg(F.sum("sent").alias("pooled"))
        joined = lookup_join(
            memberships, group_sums, group_keys, ["node"], hot=hot_groups
        )
        return joined.groupBy(*node_keys).agg(
            F.sum("pooled").alias("received"), F.count("*").alias("groups")
        )

    strength = (F.col("received") - F.col("groups")).alias("strength")
    strengths = (
        aggregate_messages(memberships.withColumn("sent", F.lit(1)))
        .select(*node_keys, strength)
        .filter("strength > 0")
    )
    state = materialize(
        strengths.withColumns({"visits": F.lit(1.0), "before": F.lit(1.0)})
    )
    contribution = (F.col("visits") / F.col("strength")).alias("sent")
    updated = 1 + damping * (F.col("received") - F.col("groups") * contribution)
    finished = []
    for weight in _chebyshev_weights(damping):
        messages = lookup_join(
            memberships,
            state.select(*node_keys, contribution),
            node_keys,
            ["group"],
            "inner",
            hot=hot_nodes,
        )
        state = materialize(
            state.join(aggregate_messages(messages), node_keys).select(
                *node_keys,
                "strength",
                updated.alias("stepped"),
                (F.col("before") + weight * (updated - F.col("before"))).alias(
                    "visits"
                ),
                F.col("visits").alias("before"),
            )
        )
        residual = F.max(F.abs(F.col("stepped") - F.col("before")))
        convergence = state.groupBy(*network_keys).agg(
            (residual <= tolerance).alias("settled")
        )
        num_converged, num_unconverged = convergence.agg(
            F.count_if("settled"), F.count_if(~F.col("settled"))
        ).first()
        if not num_unconverged:
            break
        if num_converged:
            flagged = lookup_join(
                state, materialize(convergence), network_keys, ["node"]
            )
            finished.append(flagged.filter("settled").drop("settled"))
            state = flagged.filter("not settled").drop("settled")
    return union_by_name(state, *finished).select(
        *node_keys, "strength", F.col("stepped").alias("visits")
    )
