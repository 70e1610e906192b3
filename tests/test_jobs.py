"""End-to-end tests for job outputs and rerun behaviour. All accounts are synthetic."""

import csv
import shutil
from collections import Counter, defaultdict
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from siftwork import cli
from siftwork.plans import features, results_store, review
from siftwork.plans.directory import build_network, export_people
from siftwork.plans.people import clean_people
from siftwork.plans.preview import load_csv
from siftwork.queries import people_sql, results, results_sql, review_sql
from siftwork.sources import tables
from siftwork.sources.search_results import ACCOUNT, KINDS, REPOSITORY, Snapshots
from siftwork.sources.versions import SnapshotStore
from tests.helpers import (
    assert_same_rows,
    configured,
    read_csv_rows,
    read_gexf_document,
    records,
    run_sql,
    write_table_rows,
    read_table_rows,
)

# Rows retained by reconciliation, with harmonized labels, before language detection and the labelling rules run.
MERGED_ROWS_SQL = f"""{results_sql.WITH_HITS}, merged AS (
    SELECT *, list_position(['saved', 'older', 'fresh'], snapshot) AS rank
    FROM labelled SEMI JOIN ({results_sql.MERGED_HISTORY}) USING (kind, ord) WHERE entity IS NOT NULL
)
SELECT * REPLACE (
    first_value(detected_language IGNORE NULLS) OVER whole AS detected_language,
    max(detected_language_confidence) OVER whole AS detected_language_confidence,
    first_value(finalized_language IGNORE NULLS) OVER whole AS finalized_language,
    first_value(keep_resource IGNORE NULLS) OVER whole AS keep_resource
) FROM merged
WINDOW whole AS (PARTITION BY kind, entity ORDER BY rank, ord ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER (
    PARTITION BY kind, entity, cleaned_search_query ORDER BY query_time DESC NULLS LAST, rank, ord
) = 1"""

FIRST_RUN_ROWS_SQL = f"""{results_sql.WITH_HITS}
SELECT * REPLACE (
    NULL AS detected_language, NULL AS detected_language_confidence, NULL AS finalized_language, true AS keep_resource
) FROM labelled WHERE entity IS NOT NULL AND in_scope AND snapshot IN ('older', 'fresh')
QUALIFY row_number() OVER (
    PARTITION BY kind, entity, cleaned_search_query ORDER BY query_time DESC NULLS LAST, snapshot DESC, ord
) = 1"""

FIRST_ROWS_SQL = f"""{results_sql.WITH_HITS}
SELECT * FROM labelled QUALIFY ord = min(ord) OVER (PARTITION BY kind, entity, cleaned_search_query)"""


def get_input_snapshots(folder: str) -> list[Snapshots]:
    return [Snapshots.in_one_table(kind, kind.table.location(folder)) for kind in KINDS]


def write_hits(rows: list[dict], folder) -> str:
    for kind in KINDS:
        kind_rows = (
            {**row, kind.key: row["entity"]} for row in rows if row["kind"] == kind.name
        )
        write_table_rows(kind.table, kind_rows, kind.table.location(folder))
    return str(folder)


@pytest.mark.parametrize(
    ("query", "sql", "kind"),
    [
        (results.reconcile_repo_results, MERGED_ROWS_SQL, "repo"),
        (results.reconcile_user_results, MERGED_ROWS_SQL, "user"),
        (results.reconcile_first_run, FIRST_RUN_ROWS_SQL, None),
        (results.label_incrementally, FIRST_ROWS_SQL, None),
    ],
    ids=["repositories", "accounts", "first run", "first hits"],
)
def test_reconciled_labels_derive_from_detected_languages(
    spark, folder, tmp_path, query, sql, kind
):
    result_df = query(spark, folder)
    actual = records(result_df)
    actual_by_key = {(row.get("kind", kind), row["ord"]): row for row in actual}
    expected = {
        (row["kind"], row["ord"]): row
        for row in run_sql(sql, folder).to_pylist()
        if kind in (None, row["kind"])
    }
    for key, row in expected.items():
        has_letters = any(map(str.isalpha, row["entity_text"] or ""))
        row["newly_detected"] = (
            has_letters
            and row["detected_language"] is None
            and row["finalized_language"] is None
        )
        if row["newly_detected"]:
            row.update(
                {
                    name: actual_by_key[key][name]
                    for name in ("detected_language", "detected_language_confidence")
                }
            )
            assert (
                row["detected_language"]
                and 0 <= row["detected_language_confidence"] <= 1
            )
    for finalized in run_sql(
        results_sql.FINAL_LANGUAGES, write_hits(list(expected.values()), tmp_path)
    ).to_pylist():
        expected[finalized["kind"], finalized["ord"]].update(finalized)
    assert_same_rows(
        actual, [[row[name] for name in result_df.columns] for row in expected.values()]
    )


def test_reconcile_uses_previous_output_as_saved_state(spark, tmp_path):
    required = [
        name
        for name in tables.USER_RESULTS.schema.names[1:]
        if name not in tables.USER_RESULTS.optional
    ]

    def write_crawl_csv(filename: str, *hits: tuple[str, str, str]) -> str:
        with (tmp_path / filename).open("w", newline="") as file:
            writer = csv.DictWriter(file, [*required, "owner.id"])
            writer.writeheader()
            for login, query, query_time in hits:
                search_fields = {
                    "search_query": query,
                    "search_query_time": query_time,
                    "search_term_source": "Maps",
                }
                writer.writerow(
                    {"login": login, "owner.id": login.upper(), **search_fields}
                )
        return str(tmp_path / filename)

    def run_reconcile(
        fresh: str, saved: str, output: str, *extra_args: str
    ) -> list[tuple]:
        path_args = [
            "--user-fresh",
            fresh,
            "--user-saved",
            str(tmp_path / saved),
            "--output",
            str(tmp_path / output),
        ]
        assert cli.main(["reconcile", *path_args, "--terms", "Maps", *extra_args]) == 0
        columns = (
            "login",
            "snapshot",
            "cleaned_search_query",
            "keep_resource",
            "owner.id",
        )
        return sorted(
            tuple(map(row.get, columns))
            for row in read_csv_rows(tmp_path / output / "user")
        )

    first_csv = write_crawl_csv(
        "first.csv",
        ("ada", "q=Maps&page=1", "2023-01-01"),
        ("ada", "q=Maps&page=2", "2023-01-02"),
    )
    assert run_reconcile(first_csv, "nothing yet", "one") == [
        ("ada", "fresh", "q=Maps", "true", "ADA")
    ]
    second_csv = write_crawl_csv(
        "second.csv",
        ("ada", "q=Maps", "2022-01-01"),
        ("bo", "q=aps", ""),
        ("bo", "q=Maps&page=3", ""),
    )
    assert run_reconcile(second_csv, "one/user", "two", "--trigger", "q=aps") == [
        ("ada", "saved", "q=Maps", "true", "ADA"),
        ("bo", "fresh", "q=Maps&page=3", "", "BO"),
    ]


def test_cleaning_reviews_reconciled_rows_and_resumes_from_checkpoint(
    spark, awkward_folder, tmp_path, monkeypatch
):
    log_path = tables.ENTITY_DECISIONS.location(awkward_folder)
    output = tmp_path / "out"
    cleaned = records(
        review.clean_search_results(
            spark, get_input_snapshots(awkward_folder), log_path, str(output)
        )
    )
    (checkpoint_dir,) = output.glob("reconciled/*/hits/v*")
    folder = write_hits(
        [
            {**row, "snapshot": "saved"}
            for row in pq.read_table(checkpoint_dir).to_pylist()
        ],
        tmp_path / "reconciled",
    )
    shutil.copy(log_path, folder)
    monkeypatch.setattr(
        review, "reconcile", Mock(side_effect=AssertionError("reconciled again"))
    )
    assert_same_rows(
        review.clean_search_results(
            spark, get_input_snapshots(awkward_folder), log_path, str(output)
        ),
        cleaned,
    )
    for kind in KINDS:
        kind_rows = [row for row in cleaned if row["kind"] == kind.name]
        actual = [
            (row["ord"], row["entity"], row["finalized_language"], row["keep_resource"])
            for row in kind_rows
        ]
        expected = run_sql(
            f"{review_sql.FULLY_REVIEWED} WHERE kind = '{kind.name}'", folder
        )
        assert_same_rows(actual, expected.drop_columns("kind").to_pylist())
        assert sorted(
            int(row["ord"]) for row in read_csv_rows(output / kind.name)
        ) == sorted(row["ord"] for row in kind_rows)


def test_publish_excludes_rejected_entities(spark, folder, tmp_path):
    log_path = tables.ENTITY_DECISIONS.location(folder)
    cleaned = records(
        review.clean_search_results(
            spark, get_input_snapshots(folder), log_path, str(tmp_path / "cleaned")
        )
    )
    published = records(
        review.publish_kept_entities(
            spark, str(tmp_path / "cleaned"), str(tmp_path / "out")
        )
    )
    rows_by_entity, expected = defaultdict(list), []
    for row in cleaned:
        if row["keep_resource"] is not False:
            rows_by_entity[row["kind"], row["entity"]].append(row)
    for entity, rows in rows_by_entity.items():
        latest_row = max(
            rows,
            key=lambda row: (
                bool(row["query_time"]),
                row["query_time"] or 0,
                -row["ord"],
            ),
        )
        labels = {row["finalized_language"] for row in rows}
        latest_values = map(
            latest_row.get, ("ord", "query_time", "html_url", "entity_text")
        )
        expected.append(
            (
                *entity,
                *latest_values,
                len(rows),
                labels.pop() if len(labels) == 1 else None,
            )
        )
    assert_same_rows(published, expected)
    decisions = sorted(
        read_table_rows(tables.ENTITY_DECISIONS, folder), key=lambda row: row["seq"]
    )
    latest_answers = {
        (row["entity_kind"], row["entity_key"]): row["keep_answer"]
        for row in decisions
        if row["stage"] == "review"
    }
    assert "n" in latest_answers.values() and "n" not in map(
        latest_answers.get, rows_by_entity
    )


def test_review_reports_unapplied_decisions(spark, tmp_path):
    hits = [
        {"ord": 0, "login": "open"},
        {"ord": 1, "login": "settled", "finalized_language": "en"},
    ]
    rejection = {"entity_kind": "user", "stage": "review", "keep_answer": "n"}
    decisions = [
        {**rejection, "seq": seq, "entity_key": key}
        for seq, key in enumerate(["open", "settled", "stranger"])
    ]
    inputs = [
        Snapshots(
            ACCOUNT,
            write_table_rows(tables.USER_RESULTS, hits, tmp_path / "hits.parquet"),
        )
    ]
    review.review_results(
        spark,
        inputs,
        write_table_rows(tables.ENTITY_DECISIONS, decisions, tmp_path / "log"),
        str(tmp_path / "out"),
    )
    unapplied = pq.read_table(
        tmp_path / "out" / "unapplied", columns=["entity", "reason"]
    )
    assert_same_rows(
        unapplied.to_pylist(),
        [("settled", "not_queued"), ("stranger", "unknown_entity")],
    )


def test_row_ordinals_increase_across_files_and_runs(spark, tmp_path):
    required = [
        name
        for name in tables.USER_RESULTS.schema.names[1:]
        if name not in tables.USER_RESULTS.optional
    ]
    for name, logins in {"saved": "ab", "fresh": ["c", "a", ""], "later": "d"}.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([",".join(required), *(f"{login},bio" for login in logins)])
        )
    for crawl_name in ("fresh", "fresh", "later"):
        inputs = [
            Snapshots(
                ACCOUNT,
                str(tmp_path / f"{crawl_name}.csv"),
                saved=str(tmp_path / "saved.csv"),
            )
        ]
        state = (
            review.resume_state(spark, inputs, str(tmp_path / "out"))
            .orderBy("ord")
            .collect()
        )
    assert [row.entity for row in state] == ["a", "b", "c", None, "d"] and len(
        {row.ord for row in state}
    ) == 5


def test_review_writes_pending_queue_evidence_and_conflicts(
    spark, awkward_folder, tmp_path
):
    inputs = [
        Snapshots(kind, kind.table.location(awkward_folder), tagged=True)
        for kind in KINDS
    ]
    log_path = tables.ENTITY_DECISIONS.location(awkward_folder)
    reviewed = records(
        review.review_results(spark, inputs, log_path, str(tmp_path / "out"))
    )
    rows_with_text = [
        {**row, "description": row["entity_text"], "bio": row["entity_text"]}
        for row in reviewed
    ]
    folder = write_hits(rows_with_text, tmp_path / "reviewed")
    assert {row["snapshot"] for row in reviewed} == {"fresh"}
    sql_by_output = {
        "queue": review_sql.REVIEW_QUEUE,
        "evidence": review_sql.ENTITY_EVIDENCE,
        "conflicts": review_sql.CONFLICTING_ENTITIES,
    }
    for name, sql in sql_by_output.items():
        expected = run_sql(sql, folder)
        assert expected.num_rows
        assert_same_rows(
            pq.read_table(
                tmp_path / "out" / name, columns=expected.column_names
            ).to_pylist(),
            expected.to_pylist(),
        )


@pytest.mark.parametrize("job", [review.resume_state, results_store.upsert_results])
def test_crawl_ingestion_is_idempotent(spark, awkward_folder, tmp_path, job):
    first_df = job(spark, get_input_snapshots(awkward_folder), str(tmp_path))
    second_df = job(spark, get_input_snapshots(awkward_folder), str(tmp_path))
    assert not set(first_df.inputFiles()) & set(second_df.inputFiles())
    assert_same_rows(second_df.select(*first_df.columns), records(first_df))


def test_results_are_globally_sorted_across_part_files(spark, sample_folder, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        results_store.write_newest_first(
            spark,
            REPOSITORY,
            tables.REPO_RESULTS.location(sample_folder),
            str(tmp_path),
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "newest_first").glob("part-*"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(
        range(len(read_table_rows(tables.REPO_RESULTS, sample_folder)))
    )


def test_directory_job_writes_table_and_graphs_idempotently(
    spark, small_folder, tmp_path
):
    for _ in range(2):
        links_df = build_network(
            spark, tables.SITE_PAGES.location(small_folder), str(tmp_path)
        )
    people = {
        (row["site"], row["name"])
        for row in read_csv_rows(tmp_path / "people")
        if row["name"]
    }
    for name in ("affiliation_graph", "person_network"):
        document = read_gexf_document(tmp_path / name)
        nodes = {
            node.get("id"): node.attrib
            | {v.get("for"): v.get("value") for v in node.iterfind(".//{*}attvalue")}
            for node in document.iterfind(".//{*}node")
        }
        edges = [
            (nodes[e.get("source")], nodes[e.get("target")], e.get("weight"))
            for e in document.iterfind(".//{*}edge")
        ]
        id_counts = Counter(
            element.get("id")
            for tag in ("node", "edge")
            for element in document.iterfind(f".//{{*}}{tag}")
        )
        assert max(id_counts.values()) == 1
        assert {
            (node["site"], node["label"])
            for node in nodes.values()
            if node["bipartite"] == "0"
        } == people
    assert_same_rows(
        links_df,
        [(a["site"], a["label"], b["label"], int(weight)) for a, b, weight in edges],
    )


def test_exported_row_ids_are_stable_across_partition_counts(
    spark, small_folder, tmp_path
):
    exports = []
    for num_partitions in (4, 7):
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        with configured(spark, conf):
            export_people(
                spark, tables.SITE_PAGES.location(small_folder), str(tmp_path)
            )
            exports.append(
                records(tables.PEOPLE_ROWS.read(spark, str(tmp_path / "people")))
            )
    assert_same_rows(*exports)


def test_rejects_decisions_for_different_people_table_version(spark, tmp_path):
    log_path = write_table_rows(
        tables.ROW_DECISIONS,
        [{"seq": 1, "row_id": 0, "corrected_name": "Ada"}],
        tmp_path / "log.parquet",
    )
    v1_path, v2_path = (
        write_table_rows(tables.PEOPLE_ROWS, [{"row_id": 0, "name": n}], tmp_path / n)
        for n in ("Adda", "Bo")
    )
    clean_people(spark, v1_path, None, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="another version"):
        clean_people(spark, v2_path, log_path, str(tmp_path / "out"))


def test_clean_people_from_csv_writes_new_snapshot_per_run(
    spark, small_folder, tmp_path
):
    rows = read_table_rows(tables.PEOPLE_ROWS, small_folder)
    with (tmp_path / "people.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([list(rows[0]), *(row.values() for row in rows)])
    output = tmp_path / "out"
    for _ in range(2):
        clean_people(
            spark,
            str(tmp_path / "people.csv"),
            tables.ROW_DECISIONS.location(small_folder),
            str(output),
        )
    cleaned = run_sql(people_sql.CLEANED_PEOPLE, small_folder).to_pylist()
    snapshots = SnapshotStore(spark, str(output / "cleaned")).complete()
    assert len(snapshots) == 2
    for snapshot in snapshots.values():
        assert_same_rows(
            read_csv_rows(snapshot),
            [["" if v is None else str(v) for v in row.values()] for row in cleaned],
        )
    assert [int(row["row_id"]) for row in read_csv_rows(output / "preview")] == sorted(
        row["row_id"] for row in rows
    )[:5]
    assert (
        pq.read_table(output / "mismatches").num_rows
        == run_sql(people_sql.MISMATCH_QUEUE, small_folder).num_rows
    )


def test_saved_combined_profile_loads_without_source_profiles(
    spark, small_folder, tmp_path
):
    profile_df = features.load_or_build_combined_profile(
        spark, tables.COLUMN_PROFILES.location(small_folder), str(tmp_path / "out")
    )
    assert_same_rows(
        features.load_or_build_combined_profile(
            spark, str(tmp_path / "gone"), str(tmp_path / "out")
        ),
        records(profile_df),
    )


def test_ingest_quarantines_invalid_rows(spark, tmp_path):
    header = "full_name,search_query,description,size,html_url,search_query_time,search_term,search_term_source"
    (tmp_path / "raw.csv").write_text(
        f"{header},natural_language\na/b,q,,3.0\nNone,q,,large\nc/d,N/A\n"
    )
    results_store.ingest_csv(
        spark, REPOSITORY, [str(tmp_path / "raw.csv")], str(tmp_path / "out")
    )
    valid = pq.read_table(
        tmp_path / "out" / "results",
        columns=["ord", "full_name", "size", "keep_resource"],
    )
    quarantined = pq.read_table(
        tmp_path / "out" / "quarantine", columns=["ord", "problem"]
    )
    assert_same_rows(valid.to_pylist(), [(0, "a/b", 3, None)])
    assert_same_rows(quarantined.to_pylist(), [(1, "no_entity"), (2, "no_query")])
    assert_same_rows(
        pq.read_table(tmp_path / "out" / "misfits").to_pylist(), [("size", 1)]
    )


def test_load_csv_infers_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        "whole,a.fraction,flag,mixed,empty\n1,1.5,True,1,\nNA,2e1,false,x,null\n"
    )
    assert (
        cli.main(
            [
                "load-csv",
                "--files",
                str(tmp_path / "any.csv"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "table"))
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_same_rows(
        loaded_df, [(1, 1.5, True, "1", None), (None, 20.0, False, "x", None)]
    )


def test_load_csv_infers_numeric_types_by_range_and_reports_stats(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        f"id,huge,zero,padded\n{2**63 - 1},{2**63},-0.0, 1\n,-Infinity,0.0,1\n"
    )
    expected = [
        ("id", 0, "bigint", 1, 1, 1, 2.0**63),
        ("huge", 1, "double", 2, 0, 2, float("-inf")),
        ("zero", 2, "double", 2, 0, 1, 0.0),
        ("padded", 3, "string", 2, 0, 2, None),
    ]
    assert_same_rows(
        load_csv(spark, [str(tmp_path / "any.csv")], str(tmp_path / "out")), expected
    )


def test_feature_sheets_accepts_one_profile_file_per_corpus(
    spark, small_folder, tmp_path
):
    options = ["--output", str(tmp_path / "out")]
    for corpus, rows in {
        "tw": "same,1,low\nsize,5,low",
        "serials": "size,900,high\nsame,2,low",
    }.items():
        (tmp_path / f"{corpus}.csv").write_text(
            f"column_name,unique_values,category\n{rows}"
        )
        options += [f"--{corpus}-profile", str(tmp_path / f"{corpus}.csv")]
    for option, table in {
        "--mapping": tables.COLUMN_MAPPING,
        "--records": tables.SERIAL_RECORDS,
    }.items():
        options += [option, table.location(small_folder)]
    assert cli.main(["feature-sheets", *options]) == 0
    columns = ["tw_profile_id", "serials_profile_id", "column_name", "category"]
    sheets = pq.read_table(tmp_path / "out" / "sheets", columns=columns)
    assert_same_rows(
        sheets.to_pylist(), [(1, 0, "size", "low"), (1, 0, "size", "high")]
    )


def test_cli_reports_invalid_input(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "export-people",
                "--pages",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert (
        cli.main(
            ["reconcile", "--repo-saved", "state", "--output", str(tmp_path / "out")]
        )
        == 1
    )
    stderr = capsys.readouterr().err
    assert "There is no site_pages table" in stderr and "--repo-fresh" in stderr
