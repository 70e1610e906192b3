"""Test helpers for reading, writing and comparing small tables."""

import csv
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from siftwork.sources.tables import Table


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(table: Table, folder: str) -> list[dict]:
    return pq.read_table(table.location(folder)).to_pylist()


def write_table_rows(table: Table, rows: Iterable[dict], path: Path | str) -> str:
    """Write rows to a single Parquet file with the table's schema, filling missing columns with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )
    return str(path)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_csv_rows(folder: Path | str) -> list[dict]:
    """Read the CSV part files in a folder with the standard library parser."""
    rows = []
    for path in sorted(Path(str(folder).removeprefix("file:")).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_gexf_document(folder: Path) -> ElementTree.Element:
    """Concatenate the GEXF part files in filename order and parse them with the standard library."""
    return ElementTree.fromstring(
        b"".join(path.read_bytes() for path in sorted(folder.glob("part-*")))
    )


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets. Rows may be tuples or dicts; values are compared by position."""
    actual_counts = _to_multiset(
        records(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"


def assert_same_records(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that rows match by column name. In expected rows, extra keys are ignored and missing keys are null."""
    assert_same_rows(
        actual, [tuple(row.get(name) for name in actual.columns) for row in expected]
    )


def _to_multiset(rows: Iterable) -> Counter:
    return Counter(
        tuple(map(_to_hashable, row.values() if isinstance(row, dict) else row))
        for row in rows
    )


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value + 1e-13:.9f}"
    return tuple(value) if isinstance(value, list) else value
