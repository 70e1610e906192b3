"""Review and network analysis queries on the linked people table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.operators import corrections, graphs, projection
from siftwork.operators.centrality import centrality
from siftwork.operators.columns import melt, union_by_name
from siftwork.operators.components import connected_components
from siftwork.operators.ordering import preview_rows
from siftwork.plans.networks import export_affiliation_graph, export_person_network
from siftwork.plans.people import clean_people
from siftwork.runtime import new_scratch_path
from siftwork.sources.tables import PEOPLE_ROWS, ROW_DECISIONS, write_table
from siftwork.streaming.decisions import follow_row_decisions

SITE_KEY = ["site"]


def people_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of the people table with all columns cast to string."""
    return preview_rows(PEOPLE_ROWS.load(spark, folder), ["row_id"])


def people_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the people table to one row per input row and affiliation type, including nulls."""
    people = PEOPLE_ROWS.load(spark, folder)
    return melt(
        people,
        people.drop(*graphs.AFFILIATION_COLUMNS).columns,
        graphs.AFFILIATION_COLUMNS,
    )


def name_mismatch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the review queue of rows whose directory name and roster name differ."""
    return write_table(
        corrections.mismatch_queue(PEOPLE_ROWS.load(spark, folder)),
        new_scratch_path(spark, "mismatches"),
    )


def research_area_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the review queue of rows awaiting a decision on their research areas."""
    queue = corrections.area_queue(
        PEOPLE_ROWS.load(spark, folder), ROW_DECISIONS.load(spark, folder)
    )
    return write_table(queue, new_scratch_path(spark, "areas"))


def people_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the curators' name corrections and added research areas to the people table and save a new snapshot."""
    return clean_people(
        spark,
        PEOPLE_ROWS.location(folder),
        ROW_DECISIONS.location(folder),
        new_scratch_path(spark, "people"),
    )


def row_decisions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply decisions to the people table in a streaming job and return the corrected columns."""
    paths = (
        ROW_DECISIONS.location(folder),
        PEOPLE_ROWS.location(folder),
        new_scratch_path(spark, "people"),
    )
    return follow_row_decisions(spark, *paths).select(
        "row_id", "name", "committee_member", "research_area"
    )


def row_decision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which name corrections and added areas were applied, and why the others were not."""
    return corrections.audit_row_decisions(
        PEOPLE_ROWS.load(spark, folder), ROW_DECISIONS.load(spark, folder)
    )


def affiliation_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's people and affiliations as graph nodes, with attributes and degrees."""
    return graphs.nodes_with_degree(
        graphs.affiliation_graph(PEOPLE_ROWS.load(spark, folder))
    )


def affiliation_graph_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the affiliation graph to GEXF and read its edges back."""
    return export_affiliation_graph(
        spark, PEOPLE_ROWS.location(folder), new_scratch_path(spark, "graph")
    )


def person_network_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the person network to GEXF and read its weighted edges back."""
    return export_person_network(
        spark, PEOPLE_ROWS.location(folder), new_scratch_path(spark, "graph")
    )


def missing_affiliation_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count the spurious edges each site's network would gain if null affiliations were treated as equal."""
    return graphs.count_null_affiliation_links(PEOPLE_ROWS.load(spark, folder))


def people_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the graph onto people, weighted by shared affiliation count. Each isolated node gets one row of weight 0."""
    people = PEOPLE_ROWS.load(spark, folder)
    memberships = _get_memberships(people)
    isolated_nodes = projection.find_isolated_nodes(
        _get_person_nodes(people), memberships, SITE_KEY
    )
    edges = projection.weighted_projection(memberships, SITE_KEY)
    return union_by_name(
        edges, isolated_nodes.selectExpr("site", "node as source", "0 as weight")
    )


def affiliation_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the graph onto research areas and committees, with the shared member count and Jaccard overlap per edge."""
    memberships = projection.build_memberships(
        graphs.unpivot_affiliations(PEOPLE_ROWS.load(spark, folder)),
        "affiliation",
        "name",
        SITE_KEY,
    )
    return projection.overlap_projection(memberships, SITE_KEY)


def cleaned_people_network(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the person network's edge weights before and after the curators' corrections."""
    people = PEOPLE_ROWS.load(spark, folder)
    decisions = ROW_DECISIONS.load(spark, folder)
    corrected = corrections.correct_names(people, decisions)
    before = graphs.unpivot_affiliations(people)
    after = union_by_name(
        graphs.unpivot_affiliations(corrected),
        corrections.added_areas(corrected, decisions),
    )
    membership_dfs = [
        edges.selectExpr("site", "name as node", "affiliation as group")
        for edges in (before, after)
    ]
    return projection.compare_projections(*membership_dfs, SITE_KEY)


def bipartite_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the bipartition of each site's graph from its edges alone, for components with no odd cycle."""
    edges = graphs.unpivot_affiliations(PEOPLE_ROWS.load(spark, folder))
    return connected_components(
        edges, "name", "affiliation", SITE_KEY
    ).withColumnRenamed("node", "label")


def colleague_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's centrality in their site's network: degree, strength and weighted PageRank."""
    people = PEOPLE_ROWS.load(spark, folder)
    return centrality(
        _get_person_nodes(people), _get_memberships(people), SITE_KEY
    ).withColumnRenamed("node", "name")


def _get_person_nodes(people: DataFrame) -> DataFrame:
    return people.select("site", F.col("name").alias("node"))


def _get_memberships(people: DataFrame) -> DataFrame:
    return projection.build_memberships(
        graphs.unpivot_affiliations(people), "name", "affiliation", SITE_KEY
    )
