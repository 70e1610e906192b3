"""Queries that build networks from event tables, such as library loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.operators import communities, cooccurrence, neighbours, projection
from siftwork.operators.columns import union_by_name
from siftwork.operators.graphs import Side
from siftwork.plans.loans import (
    BOOKS,
    MEMBERS,
    build_loan_graph,
    build_side_network,
    find_reading_communities,
)
from siftwork.runtime import new_scratch_path
from siftwork.sources.tables import BORROW_EVENTS, ORDER_LINES
from siftwork.streaming.deliveries import follow_co_borrowing


def borrow_bipartite_network(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the nodes and edges of the member-book graph, each with the attributes of its latest event."""
    elements = union_by_name(
        *build_loan_graph(
            spark, BORROW_EVENTS.location(folder), new_scratch_path(spark, "loans")
        )
    )
    output_cols = (
        "element member_id item_uri bipartite label item_year borrowed_at returned_at"
    )
    return elements.select(*output_cols.split())


def borrow_member_network(spark: SparkSession, folder: str) -> DataFrame:
    """Link members who share a book, keeping the last edge's book and count. Isolated members have a null target."""
    return _build_projected_network(spark, folder, MEMBERS, BOOKS)


def borrow_book_network(spark: SparkSession, folder: str) -> DataFrame:
    """Link books that share a member, keeping the last edge's member and count. Isolated books have a null target."""
    return _build_projected_network(spark, folder, BOOKS, MEMBERS)


def cooccurrence_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per member, how often one book was borrowed before another."""
    return cooccurrence.cooccurrence_edges(
        BORROW_EVENTS.load(spark, folder), "item_uri", "member_id", "event_id"
    )


def co_borrowed_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's top ten neighbours by number of shared borrowers."""
    borrowers = projection.build_memberships(
        BORROW_EVENTS.load(spark, folder), "item_uri", "member_id"
    )
    top_neighbours = neighbours.get_top_neighbours(borrowers, 10)
    return top_neighbours.selectExpr(
        "node as item_uri",
        "rank as neighbour_rank",
        "neighbour as neighbour_uri",
        "weight",
    )


def co_borrowing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return member edges weighted by shared book count, updated by a streaming job as loans arrive."""
    return follow_co_borrowing(
        spark, BORROW_EVENTS.location(folder), new_scratch_path(spark, "co-borrowing")
    )


def borrow_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's connected component in the member-book graph, with its member and book counts."""
    components = communities.membership_components(
        *_load_members_and_loans(spark, folder)
    )
    return components.toDF("member_id", "component", "members", "books")


def member_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each member to a reading community of at most 500 members, identified by its lowest member ID."""
    return find_reading_communities(
        spark, BORROW_EVENTS.location(folder), new_scratch_path(spark, "communities")
    )


def member_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Count books and estimate co-borrowers per member, to size the member network without building it."""
    _, loans = _load_members_and_loans(spark, folder)
    return neighbours.estimate_neighbours(loans).toDF(
        "member_id", "books", "reach_estimate"
    )


def supplier_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the two-column supplier-order relation onto suppliers, weighting edges by shared order count."""
    supplier_orders = projection.build_memberships(
        ORDER_LINES.load(spark, folder), "l_suppkey", "l_orderkey"
    )
    return projection.weighted_projection(supplier_orders)


def _load_members_and_loans(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    events = BORROW_EVENTS.load(spark, folder)
    return events.selectExpr("member_id as node"), projection.build_memberships(
        events, "member_id", "item_uri"
    )


def _build_projected_network(
    spark: SparkSession, folder: str, side: Side, shared_side: Side
) -> DataFrame:
    nodes, edges = build_side_network(
        spark,
        BORROW_EVENTS.location(folder),
        new_scratch_path(spark, side.tag),
        side,
        shared_side,
    )
    connected_ids = edges.select(
        F.explode(F.array("source", "target")).alias("id")
    ).distinct()
    return union_by_name(
        edges, nodes.join(connected_ids, "id", "left_anti").selectExpr("id as source")
    )
