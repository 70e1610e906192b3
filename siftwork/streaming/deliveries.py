"""Incrementally update tables as search results, crawled pages and loan events arrive.

Each ``follow_`` job has a ``read_`` function that returns its table as of the last committed batch, even mid-run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.operators.columns import union_by_name
from siftwork.operators.dedupe import keep_last
from siftwork.operators.hits import (
    filter_hits_with_entity,
    get_latest_per_search,
    normalize_searches,
)
from siftwork.operators.joins import semi_join
from siftwork.operators.projection import compute_edge_weight_deltas, build_memberships
from siftwork.plans import directory
from siftwork.runtime import materialize
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.search_results import EntityKind
from siftwork.sources.tables import BORROW_EVENTS, SITE_PAGES
from siftwork.streaming.runner import (
    KeyedState,
    MergeOnReadTable,
    TriggerConfig,
    run_stream,
)


def follow_results(
    spark: SparkSession,
    kind: EntityKind,
    results: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each batch into ``latest``, which holds the latest hit per entity and search with its ``hits`` count."""
    validate_no_path_overlap(spark, output, [results])
    latest_table = _latest_table(spark, output)
    stream_df = kind.to_hits(
        kind.table.read_stream(spark, results, pace.files_per_batch)
    )
    hits_df = normalize_searches(filter_hits_with_entity(stream_df)).withColumn(
        "hits", F.lit(1)
    )
    run_stream(hits_df, output, latest_table.add, latest_table.changes, pace)
    return read_results(spark, output)


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest hits that ``follow_results`` maintains under ``output``."""
    return _latest_table(spark, output).current()


def follow_directory(
    spark: SparkSession, pages: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Incrementally update the listings under ``directory``.

    Each page is parsed once on arrival. Its records are stored under ``parsed`` and listed once an index links to
    them. Each batch rewrites all listings of the affected sites, which drops people who have been removed.
    """
    validate_no_path_overlap(spark, output, [pages])
    get_latest_fetches = partial(keep_last, keys=["site", "url"], order="page_id")
    page_state = KeyedState(
        spark, f"{output}/parsed", F.col("site"), get_latest_fetches
    )
    directory_table = _directory_table(spark, output)

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        current_df = new_df = materialize(
            directory.parse_pages(batch_df, "areas", "people")
        )
        affected_sites_df = new_df.select("site").distinct()
        existing_df = page_state.around(new_df, version - 1)
        if existing_df is not None:
            current_df = materialize(
                get_latest_fetches(
                    new_df.unionByName(
                        semi_join(existing_df, affected_sites_df, ["site"], "page_id")
                    )
                )
            )
        page_state.add(new_df, version)
        # A marker row with no person records each site's new edition, even if the site has no listings left.
        edition_df = union_by_name(directory.listings(current_df), affected_sites_df)
        directory_table.add(edition_df.withColumn("edition", F.lit(version)), version)

    run_stream(
        SITE_PAGES.read_stream(spark, pages, pace.files_per_batch),
        output,
        apply_batch,
        directory_table.changes,
        pace,
    )
    return read_directory(spark, output)


def read_directory(spark: SparkSession, output: str) -> DataFrame:
    """Read the listings that ``follow_directory`` maintains under ``output``."""
    return (
        _directory_table(spark, output)
        .current()
        .dropna(subset=["person_index"])
        .drop("edition")
    )


def follow_co_borrowing(
    spark: SparkSession, events: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain the weighted co-borrowing graph under ``edges``. Only new member-item pairs add edge weight."""
    validate_no_path_overlap(spark, output, [events])
    loan_state = KeyedState(spark, f"{output}/loans", F.col("group"))
    edge_table = _edge_table(spark, output)

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        new_df = build_memberships(batch_df, "member_id", "item_uri")
        existing_df = loan_state.around(new_df, version - 1)
        if existing_df is not None:
            existing_df = materialize(semi_join(existing_df, new_df, ["group"], "node"))
            new_df = materialize(
                new_df.join(existing_df, ["node", "group"], "left_anti")
            )
        loan_state.add(new_df, version)
        edge_table.add(compute_edge_weight_deltas(new_df, existing_df), version)

    run_stream(
        BORROW_EVENTS.read_stream(spark, events, pace.files_per_batch),
        output,
        apply_batch,
        edge_table.changes,
        pace,
    )
    return read_co_borrowing(spark, output)


def read_co_borrowing(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``(source, target, weight)`` edges that ``follow_co_borrowing`` maintains under ``output``."""
    return _edge_table(spark, output).current()


def _latest_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        f"{output}/latest",
        lambda df: get_latest_per_search(df, F.sum("hits").alias("hits")),
    )


def _directory_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    def keep_latest_editions(df: DataFrame) -> DataFrame:
        latest_editions_df = df.groupBy("site").agg(F.max("edition").alias("edition"))
        with_position_df = df.withColumn(
            "_place", F.struct("area_index", "person_index")
        )
        return semi_join(
            with_position_df, latest_editions_df, ["site", "edition"], "_place"
        ).select(*df.columns)

    return MergeOnReadTable(spark, f"{output}/directory", keep_latest_editions)


def _edge_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    total_weight = F.sum("weight").alias("weight")
    return MergeOnReadTable(
        spark,
        f"{output}/edges",
        lambda df: df.groupBy("source", "target").agg(total_weight),
    )
