"""GEXF 1.2 I/O for undirected graphs. Part files are written in parallel and form one document in file name order."""

from collections.abc import Mapping
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.text import column, xml_attribute
from siftwork.operators.columns import require_columns, union_by_name
from siftwork.sources.files import safe_overwrite_writer

# Maps Spark types to GEXF attribute types; all other types are written as strings.
ATTRIBUTE_TYPES = {
    "bigint": "long",
    "int": "integer",
    "double": "double",
    "float": "float",
    "boolean": "boolean",
}

GEXF_HEADER = """<?xml version="1.0" encoding="UTF-8"?>
<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">
<graph defaultedgetype="undirected" mode="static">"""

NODE_COLUMNS = ("id", "label")
EDGE_COLUMNS = ("id", "source", "target", "weight")

# Part numbers are padded to five digits, so cap the file count to keep the names in sort order.
_MAX_PARTS = 49_000


def element_id(*keys: Column | str) -> Column:
    """Build a deterministic 128-bit id from non-null key columns, such as site, side and label."""
    return F.concat_ws("-", *(F.hex(F.xxhash64(F.lit(seed), *keys)) for seed in (1, 2)))


def write_gexf(nodes: DataFrame, edges: DataFrame, directory: str) -> None:
    """Write ``nodes(id, label, ...)`` and ``edges(source, target, [weight], ...)``, overwriting previous output.

    Extra columns become typed attributes, and null values are omitted. Each element is written on its own line.
    """
    require_columns(nodes.columns, NODE_COLUMNS, "The node table")
    require_columns(edges.columns, ["source", "target"], "The edge table")
    edges = edges.withColumn("id", element_id("source", "target"))
    node_types = {
        name: dtype for name, dtype in nodes.dtypes if name not in NODE_COLUMNS
    }
    edge_types = {
        name: dtype for name, dtype in edges.dtypes if name not in EDGE_COLUMNS
    }
    header = "\n".join(
        [
            GEXF_HEADER,
            *_render_attribute_declarations("node", node_types),
            *_render_attribute_declarations("edge", edge_types),
            "<nodes>",
        ]
    )
    single_row_df = nodes.sparkSession.range(1, numPartitions=1)
    sections = [
        (single_row_df, F.lit(header)),
        (nodes, _render_element("node", NODE_COLUMNS, node_types)),
        (single_row_df, F.lit("</nodes>\n<edges>")),
        (
            edges,
            _render_element(
                "edge",
                tuple(name for name in EDGE_COLUMNS if name in edges.columns),
                edge_types,
            ),
        ),
        (single_row_df, F.lit("</edges>\n</graph>\n</gexf>")),
    ]
    # A union preserves the partition order of its inputs, so the part files are ordered without a sort.
    lines = union_by_name(
        *(df.select(line.alias("line")).coalesce(_MAX_PARTS) for df, line in sections)
    )
    safe_overwrite_writer(lines, directory).option("maxRecordsPerFile", 0).text(
        directory, lineSep="\n"
    )


def read_gexf(
    spark: SparkSession,
    directory: str,
    node_attributes: Mapping[str, str] | None = None,
    edge_attributes: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the nodes and edges written by ``write_gexf``, with attributes specified as ``{name: Spark type}``."""
    lines = spark.read.text(directory, lineSep="\n")
    nodes = _parse_elements(lines, "node", NODE_COLUMNS, node_attributes or {})
    edges = _parse_elements(lines, "edge", EDGE_COLUMNS, edge_attributes or {})
    return nodes, edges.withColumn("weight", F.col("weight").cast("double"))


def _render_attribute_declarations(element: str, types: Mapping[str, str]) -> list[str]:
    declarations = [
        f'<attribute id={quoteattr(name)} title={quoteattr(name)} type="{ATTRIBUTE_TYPES.get(dtype, "string")}"/>'
        for name, dtype in types.items()
    ]
    return (
        [
            f'<attributes class="{element}" mode="static">',
            *declarations,
            "</attributes>",
        ]
        if declarations
        else []
    )


def _render_element(
    tag: str, core_columns: tuple[str, ...], attributes: Mapping[str, str]
) -> Column:
    def wrap_value(prefix: str, name: str, suffix: str) -> Column:
        return F.concat(
            F.lit(prefix), xml_attribute(column(name).cast("string")), F.lit(suffix)
        )

    start_tag = [
        F.lit(f"<{tag}"),
        *(wrap_value(f' {name}="', name, '"') for name in core_columns),
        F.lit(">"),
    ]
    values = [
        wrap_value(f'<attvalue for={quoteattr(name)} value="', name, '"/>')
        for name in attributes
    ]
    body = [F.lit("<attvalues>"), *values, F.lit("</attvalues>")] if values else []
    return F.concat_ws("", *start_tag, *body, F.lit(f"</{tag}>"))


def _parse_elements(
    lines: DataFrame,
    tag: str,
    core_columns: tuple[str, ...],
    attributes: Mapping[str, str],
) -> DataFrame:
    fields = "".join(f"_{name} string, " for name in core_columns)
    schema = (
        fields + "attvalues struct<attvalue array<struct<_for string, _value string>>>"
    )
    options = {
        "ignoreSurroundingSpaces": "false",
        "valueTag": "text",
        "mode": "FAILFAST",
    }
    parsed_df = lines.filter(F.col("value").startswith(f"<{tag} ")).select(
        F.inline(F.array(F.from_xml("value", schema, options)))
    )
    values = F.map_from_entries("attvalues.attvalue")
    return parsed_df.select(
        *(F.col(f"_{name}").alias(name) for name in core_columns),
        *(
            F.try_element_at(values, F.lit(name)).cast(dtype).alias(name)
            for name, dtype in attributes.items()
        ),
    )
