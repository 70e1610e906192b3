"""Export networks built from the linked people table as GEXF documents for graph tools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.text import xml_safe
from siftwork.operators.graphs import (
    AFFILIATION_SIDE,
    PEOPLE_SIDE,
    PERSON_ATTRIBUTES,
    Graph,
    affiliation_graph,
    nodes_with_degree,
)
from siftwork.operators.projection import weighted_projection
from siftwork.operators.skew import find_hot_keys, lookup_join
from siftwork.runtime import materialize
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.gexf import element_id, read_gexf, write_gexf
from siftwork.sources.tables import PEOPLE_ROWS


def build_person_edges(graph: Graph) -> DataFrame:
    """Project a materialized ``affiliation_graph`` onto its people, returning ``(site, source, target, weight)``."""
    return weighted_projection(graph.edges.toDF("site", "node", "group"), ["site"])


def write_affiliation_graph(graph: Graph, path: str) -> None:
    """Write the result of ``affiliation_graph`` as GEXF."""
    endpoints = _node_id(PEOPLE_SIDE, "person").alias("source"), _node_id(
        AFFILIATION_SIDE, "affiliation"
    ).alias("target")
    write_gexf(
        _with_node_id(nodes_with_degree(graph)), graph.edges.select(*endpoints), path
    )


def write_person_network(nodes: DataFrame, person_edges: DataFrame, path: str) -> None:
    """Write all person nodes of an ``affiliation_graph`` and their ``(site, source, target, weight)`` edges as GEXF."""
    people = nodes.filter(F.col("bipartite") == PEOPLE_SIDE).select(
        "site", "bipartite", "label", *PERSON_ATTRIBUTES
    )
    edges = person_edges.select(
        *(_node_id(PEOPLE_SIDE, end).alias(end) for end in ("source", "target")),
        "weight",
    )
    write_gexf(_with_node_id(people), edges, path)


def read_edges(
    spark: SparkSession, path: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Read GEXF edges as ``(source, target, weight)``, with endpoint structs of site, label and string ``attributes``.

    Edges far outnumber nodes, so each edge is stored and shuffled as just two binary node IDs and a weight.
    """
    nodes, edges = read_gexf(
        spark, path, dict.fromkeys(["site", *attributes], "string")
    )
    nodes = materialize(nodes.withColumn("id", _id_to_bytes("id")))
    fields = ["site", "label", *attributes]
    joined = edges = materialize(
        edges.select(_id_to_bytes("source"), _id_to_bytes("target"), "weight")
    )
    for end, salt_col in (("target", "source"), ("source", "target_label")):
        node_lookup = nodes.select(
            F.col("id").alias(end),
            *(F.col(name).alias(f"{end}_{name}") for name in fields),
        )
        joined = lookup_join(
            joined, node_lookup, [end], [salt_col], hot=find_hot_keys(edges, [end])
        )
    endpoints = {
        end: F.struct(*(F.col(f"{end}_{name}").alias(name) for name in fields))
        for end in ("source", "target")
    }
    return joined.withColumns(endpoints).select(*endpoints, "weight")


def export_affiliation_graph(
    spark: SparkSession, people: str, output: str
) -> DataFrame:
    """Write a people table's bipartite graph to ``affiliation_graph`` and return the edges read back from GEXF."""
    validate_no_path_overlap(spark, output, [people])
    path = f"{output}/affiliation_graph"
    write_affiliation_graph(_build_exportable_graph(spark, people), path)
    return read_edges(
        spark, path, [*PERSON_ATTRIBUTES, "variable", "research_url"]
    ).selectExpr(
        "source.site",
        "source.label as person",
        "target.label as affiliation",
        *(f"source.{name}" for name in PERSON_ATTRIBUTES),
        "target.variable",
        "target.research_url",
    )


def export_person_network(spark: SparkSession, people: str, output: str) -> DataFrame:
    """Write a people table's projected network to ``person_network`` and return the edges read back from GEXF."""
    validate_no_path_overlap(spark, output, [people])
    path = f"{output}/person_network"
    graph = _build_exportable_graph(spark, people)
    write_person_network(graph.nodes, build_person_edges(graph), path)
    endpoints = "source.label as source", "target.label as target"
    return read_edges(spark, path).selectExpr(
        "source.site", *endpoints, "bigint(weight) as weight"
    )


def _build_exportable_graph(spark: SparkSession, people: str) -> Graph:
    """Build the graph after stripping invalid XML characters, so names that differ only in those become one node."""
    people_df = PEOPLE_ROWS.read(spark, people)
    string_cols = [name for name, dtype in people_df.dtypes if dtype == "string"]
    graph = affiliation_graph(
        people_df.withColumns({name: xml_safe(F.col(name)) for name in string_cols})
    )
    return Graph(*map(materialize, graph))


def _node_id(side: int | Column, label_col: str) -> Column:
    return element_id("site", F.lit(side).cast("long"), label_col)


def _id_to_bytes(id_col: str) -> Column:
    """Decode a hexadecimal ``element_id`` into 16 bytes."""
    hex_parts = (
        F.lpad(F.substring_index(id_col, "-", index), 16, "0") for index in (1, -1)
    )
    return F.unhex(F.concat(*hex_parts)).alias(id_col)


def _with_node_id(nodes: DataFrame) -> DataFrame:
    return nodes.select(_node_id(F.col("bipartite"), "label").alias("id"), "*")
