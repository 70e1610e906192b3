"""End-to-end CLI tests for the corpus jobs. The credential used here is fake."""

import pyarrow.parquet as pq
import pytest

from siftwork.llm import cli
from siftwork.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from tests.helpers import write_table_rows
from tests.llm.test_packing import vocabulary


@pytest.mark.parametrize(
    ("command", "table", "name", "expected"),
    [
        ("extract-text --pages {pages}", "texts", "text", ["a\nb"]),
        (
            "filter-urls --pages {pages} --block test --allow Site.test/docs/",
            "verdicts",
            "rule",
            ["site.test/docs/"],
        ),
        (
            "identify-languages --documents {docs} --labelled {labelled}",
            "documents",
            "lang_pred",
            ["en"] * 3,
        ),
        ("judge-quality --documents {labelled}", "verdicts", "n_words", [2]),
        ("deduplicate --documents {docs}", "documents", "doc_id", [0, 2]),
        ("link-similar --documents {docs}", "groups", "n_links", [0, 1, 1]),
        (
            "redact --documents {docs}",
            "documents",
            "text",
            ["A b", "a b", "token=[REDACTED]"],
        ),
        (
            "mix --documents {docs} --labels {labels} --weights web=1",
            "rates",
            "copies",
            [1, 1, 1],
        ),
        (
            "find-neighbours --vectors {vectors} --queries {vectors} --count 1",
            "neighbours",
            "vec_id",
            [0, 1],
        ),
        (
            "pack --documents {docs} --tokenizer {tokenizer} --end-id 2 --length 32",
            "sequences",
            "sequence_id",
            [0],
        ),
        ("shard --documents {docs} --shards 2", "shards", "shard", [0, 1, 1]),
    ],
    ids=list(cli.JOBS),
)
def test_job_writes_output_table(spark, tmp_path, command, table, name, expected):
    (tmp_path / "docs.csv").write_text("text\na b\nA b\ntoken=abcdefgh\n")
    (tmp_path / "labels.csv").write_text("doc_id,domain\n0,web\n")
    input_paths = {
        "docs": tmp_path / "docs.csv",
        "labels": tmp_path / "labels.csv",
        "labelled": write_table_rows(
            DOCUMENTS,
            [{"doc_id": 0, "text": "some words", "lang": "en"}],
            tmp_path / "labelled",
        ),
        "pages": write_table_rows(
            PAGES,
            [{"url": "http://site.test/docs/1", "html": "<p>a<p>b"}],
            tmp_path / "pages",
        ),
        "vectors": write_table_rows(
            EMBEDDINGS,
            [{"vec_id": i, "embedding": [1, i]} for i in (0, 1)],
            tmp_path / "vectors",
        ),
        "tokenizer": vocabulary(),
    }
    assert (
        cli.main(
            [
                *(arg.format(**input_paths) for arg in command.split()),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "out" / table)[name].to_pylist()) == expected


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "redact",
                "--documents",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "There is no documents table" in capsys.readouterr().err
