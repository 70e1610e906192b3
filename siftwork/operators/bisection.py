"""Split the oversized parts of a projected network along their weakest links using spectral bisection.

Each node starts with a random value and repeatedly takes the weighted mean of its neighbours within the part. This
smoothing approximates the part's Fiedler vector, whose sign separates two densely connected sides (Shi and Malik,
TPAMI 2000). Each iteration is one sum per group and one per node, so node pairs are never enumerated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.operators.columns import union_by_name
from siftwork.operators.groups import apply_to_small_groups, dense_ids, split_by_size
from siftwork.operators.skew import lookup_join, materialize_hot_keys
from siftwork.runtime import max_in_memory_rows, materialize

SMOOTHING_STEPS = 16
# Small weight on each node's own value, so that even a part of structurally identical nodes splits in two.
TRACE = 1e-6


def divide(parts: DataFrame, memberships: DataFrame, max_size: int) -> DataFrame:
    """Bisect parts until each has at most ``max_size`` nodes, and return the new ``(node, part)`` assignments.

    ``parts`` must be materialized, and every node must have a membership. Parts with few enough rows are bisected in
    memory within a task; the rest use a distributed version of the same algorithm.
    """
    parts = parts.withColumn("part", F.xxhash64("part"))
    finished = []
    while True:
        within_limit, oversized = split_by_size(parts, ["part"], ["node"], max_size)
        finished.append(within_limit)
        if oversized is None:
            return union_by_name(*finished)
        to_split = lookup_join(memberships, oversized, ["node"], ["group"], "inner")
        to_split = materialize(
            to_split.withColumn("value", F.xxhash64("part", "node") / 2.0**63)
        )
        small, large = split_by_size(
            to_split,
            ["part"],
            ["node", "group"],
            max_in_memory_rows(memberships.sparkSession),
        )
        bisected = union_by_name(
            _bisect_locally(small),
            None if large is None else _bisect_distributed(materialize(large)),
        )
        parts = materialize(
            bisected.select("node", F.xxhash64("part", "side").alias("part"))
        )


def _bisect_locally(memberships: DataFrame) -> DataFrame:
    def bisect_parts(table: pa.Table) -> pa.Table:
        node, node_rows = dense_ids(table["node"])
        group = dense_ids(table["part"], table["group"])[0]
        part = dense_ids(table["part"])[0][node_rows]
        strength = np.bincount(node, np.bincount(group)[group])
        value = table["value"].to_numpy()[node_rows]
        for step in range(SMOOTHING_STEPS + 1):
            if step:
                value = (
                    np.bincount(node, np.bincount(group, value[node])[group]) / strength
                    + TRACE * value
                )
            value = (
                value
                - (np.bincount(part, strength * value) / np.bincount(part, strength))[
                    part
                ]
            )
            value /= np.bincount(part, np.abs(value))[part]
        return (
            table.select(["part", "node"])
            .take(node_rows)
            .append_column("side", [value > 0])
        )

    output_template = memberships.selectExpr("part", "node", "true as side")
    return apply_to_small_groups(
        memberships, ["part"], bisect_parts, output_template.schema.toNullable()
    )


def _bisect_distributed(memberships: DataFrame) -> DataFrame:
    node_keys = ["part", "node"]
    group_keys = ["part", "group"]
    edges = memberships.drop("value")
    hot_nodes = materialize_hot_keys(edges, node_keys)
    hot_groups = materialize_hot_keys(edges, group_keys)

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        group_sums = messages.groupBy(*group_keys).agg(F.sum("value").alias("pooled"))
        joined = lookup_join(edges, group_sums, group_keys, ["node"], hot=hot_groups)
        return joined.groupBy(*node_keys).agg(F.sum("pooled").alias("received"))

    def normalize_values(state: DataFrame) -> DataFrame:
        mean = F.sum(F.col("strength") * F.col("value")) / F.sum("strength")
        part_stats = state.groupBy("part").agg(
            mean.alias("mean"), (F.max("value") - F.min("value")).alias("spread")
        )
        joined = lookup_join(state, part_stats, ["part"], ["node"], hot=hot_parts)
        return joined.selectExpr(
            *node_keys, "strength", "(value - mean) / spread as value"
        )

    strengths = aggregate_messages(
        edges.withColumn("value", F.lit(1.0))
    ).withColumnRenamed("received", "strength")
    state = materialize(
        strengths.join(memberships.select(*node_keys, "value").distinct(), node_keys)
    )
    hot_parts = materialize_hot_keys(state, ["part"])
    for _ in range(SMOOTHING_STEPS):
        state = normalize_values(state)
        node_sums = aggregate_messages(
            lookup_join(edges, state, node_keys, ["group"], hot=hot_nodes)
        )
        value = F.col("received") / F.col("strength") + TRACE * F.col("value")
        state = materialize(
            state.join(node_sums, node_keys).select(
                *node_keys, "strength", value.alias("value")
            )
        )
    return normalize_values(state).selectExpr(*node_keys, "value > 0 as side")
