"""Tests for graph metrics that cannot be expressed in SQL, and for graph operators on small hand-built graphs."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from siftwork import runtime
from siftwork.operators import communities, neighbours, projection
from siftwork.operators.bisection import divide
from siftwork.operators.centrality import centrality
from siftwork.operators.columns import MissingColumnsError
from siftwork.operators.components import connected_components
from siftwork.operators.cooccurrence import cooccurrence_edges
from siftwork.operators.graphs import Side, bipartite_from_events, unipartite_graph
from siftwork.operators.neighbours import count_neighbours, estimate_neighbours
from siftwork.plans import networks
from siftwork.queries import loans, loans_sql, people, people_sql
from siftwork.sources.tables import BORROW_EVENTS
from tests.conftest import get_data_folder
from tests.helpers import assert_same_rows, configured, run_sql, read_table_rows


def get_co_borrower_edges(folder: str) -> list[tuple[int, int, int]]:
    return [
        tuple(edge.values())
        for edge in run_sql(loans_sql.CO_BORROWERS, folder).to_pylist()
    ]


def compute_exact_modularity(
    edges: list[tuple[int, int, int]], community_by_node: dict[int, int]
) -> float:
    strength = Counter()
    total_weight = sum(weight for _, _, weight in edges)
    for source, target, weight in edges:
        strength[community_by_node[source]] += weight
        strength[community_by_node[target]] += weight
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if community_by_node[source] == community_by_node[target]
    )
    return internal_weight / total_weight - sum(
        (value / (2 * total_weight)) ** 2 for value in strength.values()
    )


def test_null_groups_produce_no_edges(spark):
    memberships = [*zip("aaabbc", "xxyxyy"), ("c", None), ("d", None)]
    df = spark.createDataFrame(memberships, "node string, group string")
    memberships_df = projection.build_memberships(df, "node", "group")
    assert_same_rows(
        projection.weighted_projection(memberships_df),
        [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)],
    )
    assert_same_rows(projection.find_isolated_nodes(df, memberships_df), [("d",)])


def test_repeated_loan_produces_self_loop(spark):
    events_df = spark.createDataFrame(
        [(1, "m", "a"), (2, "m", "b"), (3, "m", "a"), (4, "n", "c")],
        "at int, who string, book string",
    )
    expected = [("a", "b", "m", 1), ("a", "a", "m", 1), ("b", "a", "m", 1)]
    assert_same_rows(cooccurrence_edges(events_df, "book", "who", "at"), expected)


@pytest.mark.parametrize("length", [400, 401])
def test_long_cycle_is_bipartite_only_if_length_is_even(spark, tiny_tasks, length):
    cycle = random.Random(length).sample(range(length), length)
    edges_df = spark.createDataFrame(
        list(zip(cycle, cycle[1:] + cycle[:1])), "a long, b long"
    )
    is_even = length % 2 == 0
    expected = [
        (node, 0, (i - cycle.index(0)) % 2 if is_even else None, is_even)
        for i, node in enumerate(cycle)
    ]
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


def test_attribute_maps_are_validated_against_schema(spark):
    events_df = spark.createDataFrame(
        [(1, "m", "a")], "at int, who string, book string"
    )
    with pytest.raises(MissingColumnsError, match="nickname"):
        bipartite_from_events(
            events_df,
            Side("members", "who", {"label": "nickname"}),
            Side("books", "book", {}),
            {},
            "at",
        )
    with pytest.raises(MissingColumnsError, match="shelf"):
        unipartite_graph(
            events_df, "who", "book", "at", edge_attributes={"via": "shelf"}
        )


def test_centrality_matches_stationary_distribution(spark, folder):
    edges_by_site = defaultdict(list)
    for row in run_sql(people_sql.PERSON_LINKS, folder).to_pylist():
        edges_by_site[row["site"]].append(row)
    actual = {
        (site, name): metrics
        for site, name, *metrics in people.colleague_centrality(spark, folder).collect()
    }
    for site, edges in edges_by_site.items():
        names = sorted(
            {edge[endpoint] for edge in edges for endpoint in ("source", "target")}
            - {None}
        )
        weights = np.zeros((len(names), len(names)))
        for edge in filter(lambda edge: edge["weight"], edges):
            weights[names.index(edge["source"]), names.index(edge["target"])] = edge[
                "weight"
            ]
        weights += weights.T
        strength = weights.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            strength > 0,
            0.85 * weights / np.maximum(strength, 1) + 0.15 / len(names),
            1 / len(names),
        )
        pagerank = np.linalg.matrix_power(transition_matrix, 512)[0]
        for i, name in enumerate(names):
            expected = [
                np.count_nonzero(weights[i]),
                strength[i, 0],
                pytest.approx(pagerank[i], rel=1e-3),
            ]
            assert actual.pop((site, name)) == expected
    assert not actual


def test_reach_estimates(spark, folder):
    degrees = Counter(
        node
        for source, target, _ in get_co_borrower_edges(folder)
        for node in (source, target)
    )
    member_book_pairs = {
        (row["member_id"], row["item_uri"])
        for row in read_table_rows(BORROW_EVENTS, folder)
    }
    book_counts = Counter(
        member
        for member, book in member_book_pairs
        if member is not None and book is not None
    )
    actual = loans.member_reach_approx(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(book_counts.items())
    assert all(
        abs(estimate - degrees[member]) <= max(2, 0.05 * degrees[member])
        for member, _, estimate in actual
    )


def test_reach_estimates_with_large_group(spark):
    nodes_df = spark.range(30_000)
    large_group_df = nodes_df.filter("id % 3 > 0").selectExpr("id", "-1")
    memberships_df = nodes_df.selectExpr("id as node", "id div 3 as group").union(
        large_group_df
    )
    for node, _, estimate in estimate_neighbours(memberships_df).collect():
        assert estimate == pytest.approx(20_000 if node % 3 else 2, rel=0.05)


def test_each_member_is_assigned_to_exactly_one_community(spark, folder):
    assignments = loans.member_communities(spark, folder).collect()
    assert sorted(row.member_id for row in assignments) == sorted(
        {row["member_id"] for row in read_table_rows(BORROW_EVENTS, folder)} - {None}
    )
    members_by_community = defaultdict(list)
    for row in assignments:
        members_by_community[row.community].append(row.member_id)
    for _, community, size in assignments:
        assert (community, size) == (
            min(members_by_community[community]),
            len(members_by_community[community]),
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_communities_have_high_modularity(spark, scale):
    sample_folder = get_data_folder(scale)
    communities_df = loans.member_communities(spark, sample_folder).withColumnRenamed(
        "member_id", "node"
    )
    exact_modularity = compute_exact_modularity(
        get_co_borrower_edges(sample_folder),
        {row.node: row.community for row in communities_df.collect()},
    )
    memberships_df = projection.build_memberships(
        BORROW_EVENTS.load(spark, sample_folder), "member_id", "item_uri"
    )
    assert (
        exact_modularity > 0.7
        and communities_df.filter("community_size > 500").isEmpty()
    )
    assert communities.modularity(
        communities_df, memberships_df
    ).first().modularity == pytest.approx(exact_modularity)


def test_exported_edges_round_trip_and_are_stored_compactly(spark, tmp_path):
    sites_df = spark.range(20_000).selectExpr("string(id) as site")
    nodes_df = sites_df.selectExpr(
        "site",
        "0L as bipartite",
        "explode(array('a', 'b')) as label",
        "'' description",
        "'' url",
    )
    edges_df = sites_df.selectExpr(
        "site", "'a' as source", "'b' as target", "1 + int(site) % 3 as weight"
    )
    networks.write_person_network(nodes_df, edges_df, str(tmp_path / "graph"))
    loaded_df = networks.read_edges(spark, str(tmp_path / "graph"))
    actual_df = loaded_df.selectExpr(
        "target.site", "source.label as a", "target.label as b", "int(weight)"
    )
    assert_same_rows(actual_df, edges_df.collect())
    files = [Path(file.removeprefix("file:")) for file in loaded_df.inputFiles()]
    assert (
        0
        < sum(
            file.stat().st_size
            for file in files
            if "weight" in pq.read_schema(file).names
        )
        < 50 * 20_000
    )


def test_popular_book_does_not_merge_communities_and_oversized_ones_are_split(spark):
    rng = random.Random(3)
    branch_by_member = {member: min(member // 20, 3) for member in range(130)}
    memberships = [
        (member, f"{branch_by_member[member]}-{book}")
        for member in branch_by_member
        for book in rng.sample(range(8), 4)
    ]
    memberships_df = spark.createDataFrame(
        memberships + [(member, "bestseller") for member in branch_by_member],
        "node long, group string",
    )
    assignments = communities.find_communities(
        memberships_df.select("node"), memberships_df, max_size=50
    ).collect()
    assert all(
        branch_by_member[row.node] == branch_by_member[row.community]
        for row in assignments
    )
    *unsplit_sizes, first, second = (
        size
        for _, size in sorted(Counter(row.community for row in assignments).items())
    )
    assert (
        unsplit_sizes == [20, 20, 20]
        and first + second == 70
        and max(first, second) <= 50
    )


def test_in_memory_and_distributed_bisection_split_oversized_community_by_cluster(
    spark,
):
    rng = random.Random(4)
    cluster_labels = {member: rng.random() < 0.3 for member in range(120)}
    memberships = [
        (member, f"{cluster_labels[member]}-{book}")
        for member in cluster_labels
        for book in rng.sample(range(8), 4)
    ]
    memberships += [(member, "read by both") for member in rng.sample(range(120), 30)]
    memberships_df = runtime.materialize(
        spark.createDataFrame(memberships, "node long, group string")
    )
    community_df = runtime.materialize(
        spark.range(120).selectExpr("id as node", "0L as part")
    )
    in_memory_rows = divide(community_df, memberships_df, 100).collect()
    assert (
        len({row.part for row in in_memory_rows})
        == len({(row.part, cluster_labels[row.node]) for row in in_memory_rows})
        == 2
    )
    with configured(spark, {runtime.IN_MEMORY_ROWS_CONF: 100}):
        assert_same_rows(divide(community_df, memberships_df, 100), in_memory_rows)


def test_communities_respect_max_size_with_identical_memberships(spark):
    memberships_df = runtime.materialize(
        spark.range(30).selectExpr("id as node", "'the one book' as group")
    )
    assignments = communities.find_communities(
        memberships_df.select("node"), memberships_df, max_size=25
    ).collect()
    assert len(assignments) == 30 and all(
        1 < row.community_size <= 25 for row in assignments
    )


def test_centrality_is_independent_of_in_memory_row_limit(spark):
    memberships = [("path", i + step, i) for i in range(6) for step in (0, 1)] + [
        ("clique", i, 0) for i in range(9)
    ]
    memberships += [("clique", 8, 1), ("clique", 9, 1)]
    memberships_df = runtime.materialize(
        spark.createDataFrame(memberships, "site string, node long, group long")
    )
    in_memory_rows = centrality(
        memberships_df, memberships_df, ["site"], tolerance=0.03
    ).collect()
    with configured(spark, {runtime.IN_MEMORY_ROWS_CONF: 5}):
        assert_same_rows(
            centrality(memberships_df, memberships_df, ["site"], tolerance=0.03),
            in_memory_rows,
        )


def test_large_groups_skip_pair_generation_regardless_of_group_count(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        neighbours,
        "pair_members",
        lambda df, within: captured_dfs.append(df)
        or projection.pair_members(df, within),
    )
    memberships_df = runtime.materialize(
        spark.range(1500 * 6).selectExpr("id as node", "id div 6 as group")
    )
    with configured(spark, {runtime.TILE_SIDE_CONF: 4}):
        assert count_neighbours(memberships_df).groupBy("degree").count().collect() == [
            (5, 9000)
        ]
    assert captured_dfs[0].isEmpty()
