"""Tests for readers, writers and versioned snapshots. The malformed files used here are synthetic."""

import csv
import gzip
import os
from datetime import datetime
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from siftwork.operators.columns import MissingColumnsError
from siftwork.runtime import materialize, get_checkpoint_dir
from siftwork.sources import files
from siftwork.sources.csv import read_csv, write_csv
from siftwork.sources.files import fingerprint_files, validate_no_path_overlap
from siftwork.sources.gexf import read_gexf, write_gexf
from siftwork.sources.tables import COMMITTEE_SEATS, FEATURE_DECISIONS, PEOPLE_ROWS
from siftwork.sources.versions import SnapshotStore, load_or_build
from tests.helpers import (
    assert_same_rows,
    configured,
    read_csv_rows,
    read_gexf_document,
)

TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    " padded ",
    "  ",
    "\t",
    '"',
    'a\\"b',
    "\\",
    "#hash",
    "a,b",
    "\U0001f600",
    "None",
]


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("id bigint, text string, keep boolean")


def test_write_csv_uses_standard_format_and_overwrites_on_rerun(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, float("nan")) for text in [*TEXTS, "", None]],
        "text string, number double",
    )
    for _ in range(2):
        write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_csv_rows(tmp_path / "out"), [(text, "") for text in [*TEXTS, "", ""]]
    )


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_read_csv_preserves_values_written_by_other_tools(
    spark, tmp_path, schema, line_end, encoding
):
    with (tmp_path / "their file [1].csv").open(
        "w", newline="", encoding=encoding
    ) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "text"), *enumerate(TEXTS)]
        )
    assert_same_rows(
        read_csv(spark, [str(tmp_path)], schema, ["keep"], missing_tokens=[""]),
        enumerate(TEXTS),
    )


def test_csv_round_trip_preserves_timestamp_microseconds(spark, tmp_path):
    timestamp = "2024-01-02 03:04:05.123456"
    df = spark.range(1).selectExpr(
        f"timestamp_ntz'{timestamp}' as local", f"timestamp'{timestamp}' as zoned"
    )
    write_csv(df, str(tmp_path / "out"))
    assert read_csv(spark, [str(tmp_path / "out")], df.schema).collect() == df.collect()


def test_read_csv_reads_one_header_per_set_of_part_files(
    spark, tmp_path, schema, monkeypatch
):
    write_csv(
        spark.range(8, numPartitions=8).selectExpr("id", "'a' as text"),
        str(tmp_path / "many"),
    )
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(b"text,id\nb,8\n"))
    first_line_spy = Mock(wraps=files.first_line)
    monkeypatch.setattr("siftwork.sources.csv.first_line", first_line_spy)
    assert_same_rows(
        read_csv(spark, [str(tmp_path)], schema, ["keep"]), enumerate("aaaaaaaab")
    )
    assert first_line_spy.call_count == 2


def test_non_multiline_csv_is_splittable_and_keeps_sequential_row_ids(
    spark, tmp_path, schema
):
    (tmp_path / "long.csv").write_text(
        "text\r\n" + "".join(f'"row, {i}"\r\n' for i in range(900))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        read = partial(
            read_csv, spark, [str(tmp_path)], schema, ["id", "keep"], multiline=False
        )
        assert read().selectExpr("spark_partition_id()").distinct().count() > 3
        assert_same_rows(read(row_id="id"), [(i, f"row, {i}") for i in range(900)])


def test_csv_files_are_matched_by_column_name(spark, tmp_path, schema):
    (tmp_path / "a.csv").write_text(",keep,text,id\n0,True,NA,1.0\n1,maybe,na,2\n")
    (tmp_path / "b.csv").write_text("id,text,unknown\n3,null,x\n")
    df = read_csv(spark, [str(tmp_path)], schema, ["keep"])
    assert_same_rows(df, [(1, None, True), (2, "na", None), (3, None, None)])


def test_csv_rows_without_ids_are_numbered_in_file_order(spark, tmp_path, schema):
    (tmp_path / "b.csv").write_text("text\nthird\n")
    (tmp_path / "a.csv").write_text("text\nzero\nfirst\nsecond\n")
    df = read_csv(spark, [str(tmp_path)], schema, ["keep"], row_id="id")
    assert_same_rows(df, enumerate(["zero", "first", "second", "third"]))


def test_blank_source_answer_in_csv_is_read_as_empty_string(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        ",".join(FEATURE_DECISIONS.schema.names) + "\n1,title,,,2,2024-01-02 03:04:05\n"
    )
    decisions_df = FEATURE_DECISIONS.read(spark, str(tmp_path))
    assert_same_rows(
        decisions_df, [(1, "title", None, "", "2", datetime(2024, 1, 2, 3, 4, 5))]
    )


def test_file_fingerprint_detects_same_size_edit(spark, tmp_path):
    file = tmp_path / "crawl.csv"
    file.write_text("old")
    os.utime(file, (0, 0))
    original_fingerprint = fingerprint_files(spark, str(tmp_path))
    assert fingerprint_files(spark, str(tmp_path)) == original_fingerprint
    file.write_text("new")
    assert fingerprint_files(spark, str(tmp_path)) != original_fingerprint


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path, schema, small_folder):
    (tmp_path / "short.csv").write_text("id\n1\n")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "junk.parquet").write_text("not Parquet")
    with pytest.raises(
        MissingColumnsError, match=r"short\.csv lacks the column\(s\) text"
    ):
        read_csv(spark, [str(tmp_path / "short.csv")], schema, ["keep"])
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_csv(spark, [str(tmp_path / "nowhere")], schema)
    with pytest.raises(ValueError, match="no CSV header"):
        PEOPLE_ROWS.read(spark, str(tmp_path / "empty.csv"))
    with pytest.raises(ValueError, match="neither"):
        PEOPLE_ROWS.read(spark, str(tmp_path / "junk.parquet"))
    with pytest.raises(MissingColumnsError, match="row_id"):
        PEOPLE_ROWS.read(spark, COMMITTEE_SEATS.location(small_folder))


def test_outputs_never_overwrite_inputs_or_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
    for output_path in (
        f"file:{tmp_path}/in",
        f"{tmp_path}/in/deeper",
        f"{tmp_path}/other/..",
    ):
        with pytest.raises(ValueError, match="overlaps"):
            validate_no_path_overlap(spark, output_path, [f"{tmp_path}/in"])
    validate_no_path_overlap(spark, f"{tmp_path}/in2", [f"{tmp_path}/in", None])


def test_load_or_build_reuses_complete_snapshot_and_rebuilds_after_partial_write(
    spark, tmp_path
):
    build = Mock(return_value=spark.range(3))
    assert (
        load_or_build(spark, str(tmp_path), build).count()
        == load_or_build(spark, str(tmp_path), build).count()
        == 3
    )
    assert build.call_count == 1
    incomplete_dir = tmp_path / "other" / "v0000000000-stopped"
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-00000.parquet").write_text("cut off")
    assert SnapshotStore(spark, str(incomplete_dir.parent)).latest() is None
    assert load_or_build(spark, str(incomplete_dir.parent), build).count() == 3


def test_gexf_round_trip(spark, tmp_path):
    labels = [*TEXTS, "<&>", ""]
    nodes = [
        (str(i), label, label if i % 2 else None, i) for i, label in enumerate(labels)
    ]
    edges = [("0", "1", 2.0, "via <x>"), ("1", "2", 1.0, None)]
    write_gexf(
        spark.createDataFrame(
            nodes, "id string, label string, note string, side bigint"
        ).repartition(5),
        spark.createDataFrame(
            edges, "source string, target string, weight double, why string"
        ),
        str(tmp_path),
    )
    document = read_gexf_document(tmp_path)
    assert (
        document.get("version"),
        document.find("{*}graph").get("defaultedgetype"),
    ) == ("1.2", "undirected")
    attribute_types = {
        attribute.get("title"): attribute.get("type")
        for attribute in document.iterfind(".//{*}attribute")
    }
    assert attribute_types == {"note": "string", "side": "long", "why": "string"}
    assert sorted(
        node.get("label") for node in document.iterfind(".//{*}nodes/{*}node")
    ) == sorted(labels)
    nodes_df, edges_df = read_gexf(
        spark, str(tmp_path), {"note": "string", "side": "bigint"}, {"why": "string"}
    )
    assert_same_rows(nodes_df, nodes)
    assert_same_rows(edges_df.drop("id"), edges)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(2)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
