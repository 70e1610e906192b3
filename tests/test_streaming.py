"""Tests that streaming jobs match batch results regardless of input splits, duplicates, restarts and replays."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from siftwork import runtime
from siftwork.queries import (
    catalogue_sql,
    loans_sql,
    people_sql,
    results_sql,
    review_sql,
)
from siftwork.sources import tables
from siftwork.sources.files import exists
from siftwork.sources.search_results import REPOSITORY
from siftwork.sources.versions import SnapshotStore
from siftwork.streaming import decisions, deliveries
from siftwork.streaming.runner import (
    KeyedState,
    MergeOnReadTable,
    TriggerConfig,
    run_stream,
)
from tests.brute_force import ParsedCrawl
from tests.helpers import (
    assert_same_records,
    assert_same_rows,
    configured,
    run_sql,
    write_table_rows,
    read_table_rows,
)


@pytest.fixture
def deliver(spark, awkward_folder, tmp_path, monkeypatch):
    """Stream a table's shuffled rows to a job in three files. The second batch is written but not committed, forcing a replay."""

    def run_stream_with_failure(stream, output, apply_batch, result, pace):
        def apply_and_fail_on_second_batch(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            assert batch_id != 2, "stopped on purpose"

        run_stream(stream, output, apply_and_fail_on_second_batch, result, pace)

    def run(table, job, *static_tables):
        rows = read_table_rows(table, awkward_folder)
        random.Random(8).shuffle(rows)
        paths = [
            str(tmp_path / "inbox"),
            *(static_table.location(awkward_folder) for static_table in static_tables),
            str(tmp_path / "out"),
        ]
        run_job = partial(job, *paths, pace=TriggerConfig(files_per_batch=1))
        for part in (0, 1):
            write_table_rows(
                table, rows[part::3], tmp_path / "inbox" / f"{part}.parquet"
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            for module in (decisions, deliveries):
                patch.setattr(module, "run_stream", run_stream_with_failure)
            run_job()
        write_table_rows(table, rows[2::3], tmp_path / "inbox" / "2.parquet")
        return run_job()

    return run


@pytest.mark.parametrize(
    ("job", "inputs", "sql"),
    [
        (
            decisions.follow_entity_decisions,
            (tables.ENTITY_DECISIONS, tables.REPO_RESULTS, tables.USER_RESULTS),
            review_sql.DECIDED_HITS,
        ),
        (
            decisions.follow_row_decisions,
            (tables.ROW_DECISIONS, tables.PEOPLE_ROWS),
            people_sql.CLEANED_PEOPLE,
        ),
        (
            decisions.follow_feature_decisions,
            (tables.FEATURE_DECISIONS, tables.COLUMN_PROFILES),
            catalogue_sql.CLASSIFIED_PROFILE,
        ),
        (
            decisions.follow_review_pace,
            (tables.ENTITY_DECISIONS,),
            review_sql.DAILY_DECISIONS,
        ),
        (
            deliveries.follow_co_borrowing,
            (tables.BORROW_EVENTS,),
            loans_sql.CO_BORROWERS,
        ),
    ],
    ids=["entities", "rows", "features", "pace", "loans"],
)
def test_restarted_stream_matches_batch_result(
    spark, awkward_folder, tmp_path, deliver, job, inputs, sql
):
    result_df = deliver(inputs[0], partial(job, spark), *inputs[1:])
    expected = run_sql(sql, awkward_folder)
    assert_same_rows(result_df.select(*expected.column_names), expected.to_pylist())
    if len(inputs) > 1:
        assert len(list((tmp_path / "out" / "snapshots").iterdir())) == 3


def test_restarted_results_stream_counts_each_hit_exactly_once(
    spark, awkward_folder, deliver
):
    latest_df = deliver(
        tables.REPO_RESULTS, partial(deliveries.follow_results, spark, REPOSITORY)
    )
    actual_df = latest_df.select(
        "entity",
        "cleaned_search_query",
        "ord",
        "query_time",
        "entity_text",
        "size",
        "hits",
    )
    assert_same_rows(
        actual_df,
        run_sql(results_sql.NEWEST_REPOSITORY_HITS, awkward_folder).to_pylist(),
    )


def test_restarted_directory_stream_uses_latest_fetches(spark, awkward_folder, deliver):
    listings_df = deliver(
        tables.SITE_PAGES, partial(deliveries.follow_directory, spark)
    )
    assert_same_records(
        listings_df,
        ParsedCrawl(read_table_rows(tables.SITE_PAGES, awkward_folder)).listings,
    )


def test_people_are_listed_only_while_index_links_to_their_page(spark, tmp_path):
    # These pages are synthetic test data.
    fetches = [
        (
            "/maps",
            '<li class="personnel-list__person-item"><div class="personnel-list__person-name">Ada',
            [],
        ),
        (
            "/research/areas",
            '<li class="taxonomy-term"><a class="taxonomy-term__link" href="/maps">Maps',
            ["Ada"],
        ),
        ("/maps", None, ["Ada"]),
        ("/research/areas", "<p>No areas this year", []),
    ]
    for page_id, (path, html, expected_names) in enumerate(fetches):
        page = {"page_id": page_id, "site": "s", "url": "s" + path, "html": html}
        write_table_rows(
            tables.SITE_PAGES, [page], tmp_path / "inbox" / f"{page_id}.parquet"
        )
        listings_df = deliveries.follow_directory(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
        assert [row.name for row in listings_df.collect()] == expected_names


def test_snapshot_matches_base_table_before_any_decisions(
    spark, awkward_folder, tmp_path
):
    (tmp_path / "inbox").mkdir()
    people_path = tables.PEOPLE_ROWS.location(awkward_folder)
    snapshot_df = decisions.follow_row_decisions(
        spark, str(tmp_path / "inbox"), people_path, str(tmp_path / "out")
    )
    assert_same_records(
        snapshot_df, read_table_rows(tables.PEOPLE_ROWS, awkward_folder)
    )


def test_existing_output_without_checkpoint_is_rejected(
    spark, awkward_folder, tmp_path
):
    SnapshotStore(spark, str(tmp_path / "snapshots")).write(spark.range(1), 1)
    input_paths = [
        table.location(awkward_folder)
        for table in (tables.ROW_DECISIONS, tables.PEOPLE_ROWS)
    ]
    with pytest.raises(FileNotFoundError, match="no progress"):
        decisions.follow_row_decisions(spark, *input_paths, str(tmp_path))


def test_compaction_preserves_results(spark, tmp_path):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        lambda df: df.agg(F.sum("id").alias("id")),
        compact_every=2,
    )
    for batch_id in (1, 2, 2, 3, 4, 5):
        table.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert list(SnapshotStore(spark, str(tmp_path / "runs_of_2")).complete()) == [2, 4]
    assert [table.read(batch_id).first().id for batch_id in range(1, 6)] == [
        1,
        3,
        6,
        10,
        15,
    ]


def test_compaction_does_not_rewrite_larger_runs(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), compact_every=2)
    for batch_id in range(8):
        table.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(
        SnapshotStore(spark, str(tmp_path / "runs_of_2")).latest().collect()
    ) == [(5,), (6,)]
    assert sorted(row.id for row in table.current().collect()) == list(range(8))
    assert len({file.rpartition("/")[0] for file in table.current().inputFiles()}) == 4


def test_restart_with_reassigned_row_ids_is_rejected(spark, tmp_path):
    write_table_rows(
        tables.ROW_DECISIONS,
        [{"seq": 1, "row_id": 0, "corrected_name": "Ada L"}],
        tmp_path / "inbox" / "1.parquet",
    )

    def run_job(*names: str):
        people_path = tmp_path / f"{'-'.join(names)}.parquet"
        write_table_rows(
            tables.PEOPLE_ROWS,
            [{"row_id": i, "name": name} for i, name in enumerate(names)],
            people_path,
        )
        return decisions.follow_row_decisions(
            spark, str(tmp_path / "inbox"), str(people_path), str(tmp_path / "out")
        )

    run_job("Ada", "Bo")
    run_job("Ada", "Cy")
    with pytest.raises(ValueError, match="1 answered rows have changed"):
        run_job("Bo", "Ada")


def test_batch_reads_and_compacts_only_state_buckets_for_its_keys(spark, tmp_path):
    open_state = partial(
        KeyedState, spark, str(tmp_path), F.col("key"), compact_every=3
    )
    with configured(spark, {runtime.STATE_BUCKETS_CONF: 8}):
        open_state().add(spark.range(100).selectExpr("id as key", "0 as batch"), 0)
    state = open_state()
    for batch_id in (1, 2, 2, 3, 4, 5):
        batch_df = spark.range(1).selectExpr("7L as key", f"{batch_id} as batch")
        state_df = state.around(batch_df, batch_id - 1)
        assert sorted(
            row.batch for row in state_df.filter("key = 7").collect()
        ) == list(range(batch_id))
        assert (
            len({file.split("/")[-2] for file in state_df.inputFiles()}) == 1
            and len(state_df.inputFiles()) < 3
        )
        state.add(batch_df, batch_id)
    (compacted_bucket,) = {
        bucket_dir.name for bucket_dir in tmp_path.glob("compacted/*/bucket_*")
    }
    assert compacted_bucket.startswith("bucket_of_8=")


def test_intermediate_tables_are_cleaned_up_between_batches(spark, tmp_path):
    for seq in range(3):
        write_table_rows(
            tables.ROW_DECISIONS, [{"seq": seq}], tmp_path / "inbox" / f"{seq}.parquet"
        )
    store = SnapshotStore(spark, str(tmp_path / "out" / "saved"))
    intermediate_files = []
    leaked_files = []

    def apply_batch(batch_df, batch_id):
        leaked_files.extend(file for file in intermediate_files if exists(spark, file))
        materialized_df = runtime.materialize(batch_df)
        intermediate_files.extend(materialized_df.inputFiles())
        store.write(materialized_df, batch_id)

    stream = tables.ROW_DECISIONS.read_stream(
        spark, str(tmp_path / "inbox"), files_per_batch=1
    )
    run_stream(stream, str(tmp_path / "out"), apply_batch, store, TriggerConfig())
    assert len(intermediate_files) == len(store.complete()) == 3 and not leaked_files
