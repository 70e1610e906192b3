"""Connected components and two-colouring of an undirected graph.

Uses iterative graph contraction. Each iteration hash-partitions the edges, computes local components per partition,
and merges each node into its candidate root with the lowest hash (based on Bögeholz, Brand and Todor, ICDE 2020).
The number of iterations is independent of the diameter, and high-degree nodes do not cause skew. A contracted graph,
or the graph of one ``group_cols`` group, is solved in a single task only after a count confirms that it is small.
Each edge tracks the parity of the path it represents, which is used to detect odd cycles.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.operators.groups import (
    apply_to_small_groups,
    dense_ids,
    find_large_groups,
    split_by_size,
)
from siftwork.operators.skew import find_hot_keys, lookup_join
from siftwork.runtime import max_in_memory_rows, materialize, task_count_for_work


def connected_components(
    edges: DataFrame, source: str, target: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(group_cols..., node, component, side, is_bipartite)`` per node, ignoring edges with a null endpoint.

    ``component`` is the smallest connected node and ``side`` is the parity of the distance from it, or null if the
    component has an odd cycle or a self-loop. Each group is a separate graph; ``group_cols`` must not contain nulls.
    """
    endpoints = F.least(source, target).alias("a"), F.greatest(source, target).alias(
        "b"
    )
    valid_edges = edges.dropna(subset=[source, target])
    unique_edges = materialize(
        valid_edges.select(
            *group_cols, *endpoints, F.lit(True).alias("flip")
        ).distinct()
    )
    if group_cols:
        small, large = split_by_size(
            unique_edges, group_cols, ["a", "b"], max_in_memory_rows(edges.sparkSession)
        )
        nodes = _solve_small_graphs(small, group_cols).drop("degree")
        if large is not None:
            nodes = nodes.unionByName(_solve_by_contraction(large, group_cols))
    else:
        nodes = _solve_by_contraction(unique_edges, group_cols)
    return nodes.select(
        *group_cols,
        "node",
        F.col("root").alias("component"),
        F.when(~F.col("odd"), F.col("flip").cast("long")).alias("side"),
        (~F.col("odd")).alias("is_bipartite"),
    )


def _solve_by_contraction(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    merges = []
    while (
        not merges
        or not find_large_groups(
            edges, group_cols, max_in_memory_rows(edges.sparkSession)
        ).isEmpty()
    ):
        merges.append(materialize(_choose_merges(edges, group_cols, seed=len(merges))))
        edges = materialize(_contract(edges, merges[-1], group_cols))
    nodes = _solve_small_graphs(edges, group_cols)
    for merge in reversed(merges):
        nodes = materialize(_expand(merge, nodes, group_cols))
    return _root_at_smallest(nodes, group_cols)


def _choose_merges(edges: DataFrame, group_cols: Sequence[str], seed: int) -> DataFrame:
    """Return each node's merge target (``root``), parity relative to it, odd-cycle flag and degree."""
    spark = edges.sparkSession
    num_partitions = task_count_for_work(
        spark, edges.count(), max_in_memory_rows(spark)
    )
    partitioned = edges.withColumn(
        "_share", F.pmod(F.xxhash64(F.lit(seed), "a", "b"), F.lit(num_partitions))
    )
    min_hash_root = F.min(F.struct(F.xxhash64(F.lit(seed), "root"), "root", "flip"))
    return (
        _solve_small_graphs(partitioned, [*group_cols, "_share"])
        .groupBy(*group_cols, "node")
        .agg(
            min_hash_root.alias("choice"),
            F.bool_or("odd").alias("odd"),
            F.sum("degree").alias("degree"),
        )
        .select(*group_cols, "node", "choice.root", "choice.flip", "odd", "degree")
    )


def _contract(
    edges: DataFrame, merges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Map endpoints to their roots. Drop even self-loops as redundant and keep odd ones for one iteration."""
    join_keys = [*group_cols, "node"]
    hot_keys = find_hot_keys(merges, join_keys, F.col("degree"))
    roots = merges.select(*join_keys, "root", F.col("flip").alias("moved"))
    edges = edges.filter("a != b")
    for _ in range(2):
        joined = lookup_join(
            edges.withColumnRenamed("a", "node"),
            roots,
            join_keys,
            ["b"],
            "inner",
            hot=hot_keys,
        )
        parity = (F.col("flip") != F.col("moved")).alias("flip")
        edges = joined.select(
            *group_cols, F.col("b").alias("a"), F.col("root").alias("b"), parity
        )
    normalized = edges.select(
        *group_cols,
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        "flip",
    )
    return normalized.filter("a != b or flip").distinct()


def _expand(
    merges: DataFrame, components: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Propagate the contracted graph's components back to the nodes of the previous iteration."""
    root_lookup = components.select(
        *group_cols,
        F.col("node").alias("root"),
        F.struct("root", "flip", "odd").alias("later"),
    )
    return lookup_join(merges, root_lookup, [*group_cols, "root"], ["node"]).select(
        *group_cols,
        "node",
        F.coalesce("later.root", "root").alias("root"),
        (F.col("flip") != F.coalesce("later.flip", F.lit(False))).alias("flip"),
        (F.col("odd") | F.coalesce("later.odd", F.lit(False))).alias("odd"),
    )


def _root_at_smallest(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    join_keys = [*group_cols, "root"]
    summary = nodes.groupBy(*join_keys).agg(
        F.min(F.struct("node", "flip")).alias("smallest"), F.bool_or("odd").alias("odd")
    )
    parity = (F.col("flip") != F.col("smallest.flip")).alias("flip")
    joined = lookup_join(nodes.drop("odd"), summary, join_keys, ["node"])
    return joined.select(
        *group_cols, "node", F.col("smallest.node").alias("root"), parity, "odd"
    )


def _solve_small_graphs(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    def find_components(table: pa.Table) -> pa.Table:
        endpoints = pa.concat_tables(
            table.select([*group_cols, end]).rename_columns([*group_cols, "node"])
            for end in "ab"
        )
        ids, first_indices = dense_ids(*endpoints.columns)
        a, b = np.split(ids, 2)
        parity = table["flip"].to_numpy()
        # Bipartite double cover: each node has one copy per side, connected only if its component has an odd cycle.
        labels = _min_connected_nodes(
            2 * len(first_indices),
            np.r_[2 * a, 2 * a + 1],
            np.r_[2 * b + parity, 2 * b + ~parity],
        )
        nodes = endpoints.take(first_indices)
        result_cols = {
            "root": nodes["node"].take(labels[::2] // 2),
            "flip": labels[::2] % 2 == 1,
        }
        result_cols |= {"odd": labels[::2] == labels[1::2], "degree": np.bincount(ids)}
        return pa.table({**dict(zip(nodes.column_names, nodes.columns)), **result_cols})

    schema_df = edges.selectExpr(
        *group_cols, "a as node", "a as root", "flip", "flip as odd", "0L as degree"
    )
    return apply_to_small_groups(
        edges, group_cols, find_components, schema_df.schema.toNullable()
    )


def _min_connected_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parents = np.arange(num_nodes)
    while not np.array_equal(left := parents[a], right := parents[b]):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
