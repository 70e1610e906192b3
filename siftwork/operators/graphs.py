"""Build graphs, represented as node and edge tables, from flat tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.operators.columns import (
    melt,
    project_columns,
    require_columns,
    union_by_name,
)
from siftwork.operators.cooccurrence import ordered_pair_counts
from siftwork.operators.dedupe import first_non_null, first_non_null_value, keep_last
from siftwork.operators.neighbours import count_neighbours
from siftwork.operators.projection import build_memberships

AFFILIATION_COLUMNS = ("research_area", "committee_title")
PERSON_ATTRIBUTES = ("description", "url")
AREA_ATTRIBUTES = ("research_description", "research_url")
PEOPLE_SIDE, AFFILIATION_SIDE = 0, 1


class Graph(NamedTuple):
    """An undirected graph, including isolated nodes."""

    nodes: DataFrame
    edges: DataFrame


class Side(NamedTuple):
    """One side of a bipartite event graph: its tag, node key column and ``{output: input}`` attribute mapping."""

    tag: str
    key: str
    attributes: Mapping[str, str]


def unpivot_affiliations(people: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot linked people to ``(site, name, keep_cols..., variable, affiliation)``, dropping null affiliations."""
    unpivoted = melt(
        people, ["site", "name", *keep_cols], AFFILIATION_COLUMNS, value="affiliation"
    )
    return unpivoted.dropna(subset=["affiliation"])


def affiliation_graph(people: DataFrame, order: str = "row_id") -> Graph:
    """Build a per-site bipartite graph of people (side 0) and their research areas and committees (side 1).

    Nodes are ``(site, bipartite, label, attributes...)``, using each attribute's first non-null value by ``order``.
    Committees do not inherit attributes from their members. Edges are the distinct ``(site, person, affiliation)``.
    """
    unpivoted = unpivot_affiliations(people, order, *AREA_ATTRIBUTES)
    is_area = F.col("variable") == "research_area"
    person_nodes = first_non_null(people, ["site", "name"], PERSON_ATTRIBUTES, order)
    affiliation_nodes = unpivoted.groupBy("site", "affiliation").agg(
        F.when(F.bool_or(is_area), "research_area")
        .otherwise("committee_title")
        .alias("variable"),
        *(
            first_non_null_value(F.when(is_area, F.col(name)), order).alias(name)
            for name in AREA_ATTRIBUTES
        ),
    )
    node_dfs = [
        df.selectExpr(
            "site",
            f"bigint({side_id}) as bipartite",
            f"{label_col} as label",
            *df.columns[2:],
        )
        for df, side_id, label_col in (
            (person_nodes, PEOPLE_SIDE, "name"),
            (affiliation_nodes, AFFILIATION_SIDE, "affiliation"),
        )
    ]
    edges = (
        unpivoted.select("site", F.col("name").alias("person"), "affiliation")
        .dropna()
        .distinct()
    )
    return Graph(union_by_name(*node_dfs), edges)


def nodes_with_degree(graph: Graph) -> DataFrame:
    """Return the nodes of an ``affiliation_graph`` with a ``degree`` column."""
    endpoints = F.stack(
        F.lit(2), F.lit(PEOPLE_SIDE), "person", F.lit(AFFILIATION_SIDE), "affiliation"
    )
    join_keys = ["site", "bipartite", "label"]
    degrees = (
        graph.edges.select("site", endpoints.alias(*join_keys[1:]))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("degree"))
    )
    return graph.nodes.join(degrees, join_keys, "left").fillna({"degree": 0})


def count_null_affiliation_links(people: DataFrame) -> DataFrame:
    """Count each site's ``links`` between people and the ``false_links`` that null affiliations would add.

    A tool that treats null as an affiliation node links everyone who has a null affiliation in any row. Sites with
    neither kind of link are omitted.
    """
    unpivoted = melt(people, ["site", "name"], AFFILIATION_COLUMNS)
    memberships = build_memberships(
        unpivoted.withColumn("value", F.concat_ws("=", F.lit(""), "value")),
        "name",
        "value",
        ["site"],
    )
    valid_counts, total_counts = (
        count_neighbours(df, ["site"])
        .groupBy("site")
        .agg(F.expr("sum(degree) div 2").alias(name))
        for df, name in (
            (memberships.filter("group != ''"), "links"),
            (memberships, "all_links"),
        )
    )
    site_counts = total_counts.join(valid_counts, "site", "left").fillna({"links": 0})
    return site_counts.select(
        "site", "links", (F.col("all_links") - F.col("links")).alias("false_links")
    )


def bipartite_from_events(
    events: DataFrame,
    first: Side,
    second: Side,
    edge_attributes: Mapping[str, str],
    order: str,
) -> Graph:
    """Build a graph with a node per distinct key on each side and an edge per observed pair, tagged in ``element``.

    Each node and edge takes all attributes from its latest event, including null values.
    """

    def get_latest_records(
        tag: str, keys: list[str], attributes: Mapping[str, str]
    ) -> DataFrame:
        projected = project_columns(
            events, {**attributes, "_order": order}, keys
        ).dropna(subset=keys)
        return (
            keep_last(projected, keys, "_order")
            .select(F.lit(tag).alias("element"), "*")
            .drop("_order")
        )

    node_dfs = [
        get_latest_records(side.tag, [side.key], side.attributes).withColumn(
            "bipartite", F.lit(side_id).cast("long")
        )
        for side_id, side in enumerate((first, second))
    ]
    return Graph(
        union_by_name(*node_dfs),
        get_latest_records("edge", [first.key, second.key], edge_attributes),
    )


def unipartite_graph(
    events: DataFrame,
    node_col: str,
    group_col: str,
    order: str,
    node_attributes: Mapping[str, str] | None = None,
    edge_attributes: Mapping[str, str] | None = None,
) -> Graph:
    """Build a co-occurrence graph with nodes ``(id, attributes...)`` and edges ``(source <= target, attributes...)``.

    Node attributes come from each node's latest event. Two nodes are linked if they have events in the same group.
    Edge attributes map from ``group_col`` and ``counts`` of the co-occurrence that sorts last by
    ``(earlier node, later node, group)``; counts are not summed across directions or groups.
    """
    edge_attributes = (
        {group_col: group_col, "counts": "counts"}
        if edge_attributes is None
        else edge_attributes
    )
    require_columns(
        ["source", "target", group_col, "counts"],
        edge_attributes.values(),
        "A co-occurrence",
    )
    node_events = project_columns(
        events, {"id": node_col, **(node_attributes or {}), "_order": order}
    )
    nodes = keep_last(node_events.dropna(subset=["id"]), ["id"], "_order").drop(
        "_order"
    )
    has_backward = F.col("backward") > 0
    counts = F.when(has_backward, F.col("backward")).otherwise(F.col("forward"))
    edge = F.struct(
        has_backward.alias("_backward"),
        F.col("group").alias(group_col),
        counts.alias("counts"),
    )
    last_per_pair = (
        ordered_pair_counts(events, node_col, group_col, order)
        .groupBy("source", "target")
        .agg(F.max(edge).alias("link"))
    )
    edges = project_columns(
        last_per_pair.select("source", "target", "link.*"),
        edge_attributes,
        ["source", "target"],
    )
    return Graph(nodes, edges)
