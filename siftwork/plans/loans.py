"""Build member and book networks from a library's loan events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from siftwork.operators.communities import find_communities, modularity
from siftwork.operators.graphs import (
    Graph,
    Side,
    bipartite_from_events,
    unipartite_graph,
)
from siftwork.operators.projection import build_memberships
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.tables import BORROW_EVENTS, write_table

MEMBERS = Side("members", "member_id", {"label": "member_name"})
BOOKS = Side("books", "item_uri", {"label": "item_title", "item_year": "item_year"})
LOAN_ATTRIBUTES = {"borrowed_at": "borrowed_at", "returned_at": "returned_at"}


def build_loan_graph(
    spark: SparkSession,
    events: str,
    output: str,
    members: Side = MEMBERS,
    books: Side = BOOKS,
    edge_attributes: Mapping[str, str] = LOAN_ATTRIBUTES,
) -> Graph:
    """Write the bipartite member-book graph's ``nodes`` and ``edges``, each with the attributes of its latest event."""
    validate_no_path_overlap(spark, output, [events])
    loans = BORROW_EVENTS.read(spark, events)
    return _save_graph(
        bipartite_from_events(loans, members, books, edge_attributes, "event_id"),
        output,
    )


def build_side_network(
    spark: SparkSession,
    events: str,
    output: str,
    nodes: Side,
    through: Side,
    edge_attributes: Mapping[str, str] | None = None,
) -> Graph:
    """Project the bipartite graph onto one side and write its ``nodes``, including isolated ones, and ``edges``."""
    validate_no_path_overlap(spark, output, [events])
    loans = BORROW_EVENTS.read(spark, events)
    return _save_graph(
        unipartite_graph(
            loans, nodes.key, through.key, "event_id", nodes.attributes, edge_attributes
        ),
        output,
    )


def find_reading_communities(
    spark: SparkSession, events: str, output: str, max_size: int = 500
) -> DataFrame:
    """Return each member's community, writing the assignments to ``communities`` and their modularity to ``report``."""
    validate_no_path_overlap(spark, output, [events])
    loans = BORROW_EVENTS.read(spark, events)
    memberships = build_memberships(loans, MEMBERS.key, BOOKS.key)
    communities = find_communities(
        loans.select(MEMBERS.key).toDF("node"), memberships, max_size
    )
    assignments = write_table(
        communities.withColumnRenamed("node", MEMBERS.key), f"{output}/communities"
    )
    write_table(
        modularity(assignments.withColumnRenamed(MEMBERS.key, "node"), memberships),
        f"{output}/report",
    )
    return assignments


def _save_graph(graph: Graph, output: str) -> Graph:
    return Graph(
        write_table(graph.nodes, f"{output}/nodes"),
        write_table(graph.edges, f"{output}/edges"),
    )
