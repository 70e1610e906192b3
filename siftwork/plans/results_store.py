"""Ingest search results from raw CSV files, upsert them into stored tables and export them for curators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.search import parse_timestamp
from siftwork.operators.columns import ensure_columns, union_by_name
from siftwork.operators.hits import (
    ensure_labels,
    filter_hits_with_entity,
    get_latest_per_search,
    normalize_searches,
    upsert_hits,
)
from siftwork.operators.ordering import descending_order, with_position
from siftwork.sources.csv import read_written_csv, write_csv
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.search_results import EntityKind, Snapshots, get_input_locations
from siftwork.sources.tables import write_table
from siftwork.sources.versions import SnapshotStore, load_or_build


def ingest_csv(
    spark: SparkSession,
    kind: EntityKind,
    files: Sequence[str],
    output: str,
    multiline: bool = True,
) -> DataFrame:
    """Load raw CSV files into the typed table ``results``, routing invalid rows to ``quarantine``.

    Returns the union of both, with a ``problem`` column. ``misfits`` counts the values that failed type conversion.
    """
    validate_no_path_overlap(spark, output, files)
    null_defaults = {
        field.name: F.lit(None).cast(field.dataType) for field in kind.table.schema
    }
    quarantine_reason = F.when(F.isnull(kind.key), "no_entity").when(
        F.isnull("search_query"), "no_query"
    )
    df, cast_failures = kind.table.read_csv(spark, files, multiline=multiline)
    write_table(cast_failures, f"{output}/misfits")
    flagged_df = ensure_columns(df, null_defaults).withColumn(
        "problem", quarantine_reason
    )
    valid_df = write_table(
        flagged_df.filter("problem is null").drop("problem"), f"{output}/results"
    )
    return union_by_name(
        valid_df,
        write_table(flagged_df.filter("problem is not null"), f"{output}/quarantine"),
    )


def export_csv(
    spark: SparkSession, kind: EntityKind, results: str, output: str
) -> DataFrame:
    """Write results as CSV under the entity kind's name and return the rows read back from the files."""
    validate_no_path_overlap(spark, output, [results])
    df = kind.table.read(spark, results)
    write_csv(df, f"{output}/{kind.name}")
    return read_written_csv(spark, f"{output}/{kind.name}", df.schema)


def upsert_results(
    spark: SparkSession, inputs: Sequence[Snapshots], output: str
) -> DataFrame:
    """Upsert the fresh crawl into a new version of ``stored``, which is initialized from the saved snapshot."""
    validate_no_path_overlap(spark, output, get_input_locations(inputs))
    previous_version = SnapshotStore(spark, f"{output}/stored").latest()
    snapshots = [source.read(spark, previous_version) for source in inputs]
    updates = union_by_name(*(hits.fresh for hits in snapshots))

    def build_initial_version() -> DataFrame:
        saved = union_by_name(
            updates.filter(F.lit(False)), *(hits.saved for hits in snapshots)
        )
        return get_latest_per_search(
            ensure_labels(normalize_searches(filter_hits_with_entity(saved)))
        )

    stored = load_or_build(spark, f"{output}/stored", build_initial_version)
    return SnapshotStore(spark, f"{output}/stored").write(
        upsert_hits(stored, normalize_searches(filter_hits_with_entity(updates)))
    )


def write_newest_first(
    spark: SparkSession, kind: EntityKind, results: str, output: str
) -> DataFrame:
    """Write all results with their ``sort_position`` to ``newest_first``. File name order matches the sort order."""
    validate_no_path_overlap(spark, output, [results])
    df = kind.table.read(spark, results).withColumn(
        "query_time", parse_timestamp(F.col("search_query_time"))
    )
    sorted_df = with_position(
        df, descending_order("query_time", "ord"), position="sort_position"
    )
    return write_table(sorted_df, f"{output}/newest_first")
