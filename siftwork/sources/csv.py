"""Read and write CSV in a portable dialect: UTF-8, a header row, doubled quotes and multiline quoted fields."""

import csv
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from siftwork.functions.text import column, nan_to_null, sentinels_to_null
from siftwork.operators.columns import require_columns, union_by_name
from siftwork.operators.ordering import with_position
from siftwork.sources.files import (
    escape_glob,
    exists,
    first_line,
    list_files,
    safe_overwrite_writer,
)

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = ("", "NA", "N/A", "None", "NaN", "nan", "NULL", "null")

# Candidate types for schema inference, and the pattern their values must match.
INFERRED_TYPES = {
    "bigint": r"\A[-+]?\d+\z",
    "double": r"\A[-+]?((\d++(\.\d*+)?|\.\d++)([eE][-+]?\d+)?|Infinity)\z",
    "boolean": r"(?i)\A(true|false)\z",
}

DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default timestamp formats only have millisecond precision.
_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIME_FORMATS = {
    "timestampNTZFormat": _MICROSECONDS,
    "timestampFormat": f"{_MICROSECONDS}XXX",
}

# Column metadata key marking a row id as generated rather than read from a file.
NUMBERED = "numbered_in_file_order"

# Part files from one Spark write share a header, and their names differ only in the part number.
_PART_NUMBER_PATTERN = r"(?<=/part-)\d+(?=-[0-9a-f-]{36}[^/]*\z)"
_HEADER_READERS = 16


def write_csv(df: DataFrame, directory: str) -> None:
    """Write a CSV directory, overwriting previous output. Nulls, empty strings and NaN become empty fields."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    df = df.withColumns({name: nan_to_null(column(name)) for name in float_columns})
    safe_overwrite_writer(df, directory).options(
        **DIALECT, **TIME_FORMATS, emptyValue="", nullValue="", lineSep="\n"
    ).csv(directory)


def read_written_csv(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv`` using the schema it was written with."""
    options = {
        **DIALECT,
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(directory)


def read_csv(
    spark: SparkSession,
    locations: Sequence[str],
    schema: StructType,
    optional: Collection[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    row_id: str | None = None,
    keep_undeclared: bool = False,
    multiline: bool = True,
    misfits: str | None = None,
) -> DataFrame:
    """Read CSV files whose headers may differ, matching columns to a declared schema by name.

    Values that match ``missing_tokens`` or fail to cast become null. An ``optional`` column is null for files that
    lack it, and omitted if all do. If no file has the ``row_id`` column, ids are generated in file order.
    With ``keep_undeclared``, extra named columns are appended as strings. ``misfits`` names an additional column that
    lists the columns that failed to cast in each row. Each file is read by a single task unless ``multiline`` is
    disabled, which is only safe when no field spans lines.
    """
    file_groups = _group_files_by_header(spark, locations)
    source_columns = dict.fromkeys(
        name for names, _, _ in file_groups for name in names if name
    )
    needs_row_id = row_id is not None and row_id not in source_columns
    required = [
        name
        for name in schema.names
        if name not in optional and not (needs_row_id and name == row_id)
    ]
    if keep_undeclared:
        schema = StructType(
            [
                *schema,
                *(
                    StructField(name, StringType())
                    for name in source_columns
                    if name not in schema.names
                ),
            ]
        )
    group_dfs = []
    for names, line_sep, files in file_groups:
        require_columns(names, required, files[0])
        raw_schema = StructType(
            [
                StructField(_resolve_column_name(names, index, schema), StringType())
                for index in range(len(names))
            ]
        )
        reader = spark.read.schema(raw_schema).options(
            **DIALECT, recursiveFileLookup=True
        )
        raw_df = (
            reader.options(multiLine=True, lineSep=line_sep) if multiline else reader
        ).csv(files)
        fields = [field for field in schema if field.name in names]
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        extra_columns = [sort_key.alias("_place")] if needs_row_id else []
        extra_columns += (
            [_misfits(fields, missing_tokens).alias(misfits)] if misfits else []
        )
        group_dfs.append(
            raw_df.select(
                *(
                    _cast_field(field, missing_tokens).alias(field.name)
                    for field in fields
                ),
                *extra_columns,
            )
        )
    df = union_by_name(*group_dfs)
    if needs_row_id:
        df = with_position(df, ["_place"], position=row_id).withMetadata(
            row_id, {NUMBERED: True}
        )
    return df.select(
        *(column(name) for name in (*schema.names, misfits) if name in df.columns)
    )


def count_malformed_cells(df: DataFrame, misfits: str) -> DataFrame:
    """Count cast failures per column as ``(column_name, cells)``, using the ``misfits`` column from ``read_csv``."""
    return (
        df.select(F.explode(misfits).alias("column_name"))
        .groupBy("column_name")
        .agg(F.count("*").alias("cells"))
    )


def read_csv_with_inferred_schema(
    spark: SparkSession, locations: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read CSV files without a declared schema, casting each column to the first type that matches all its values."""
    raw_df = read_csv(
        spark, locations, StructType(), keep_undeclared=True, multiline=multiline
    )

    def all_match_type(value: Column, dtype: str) -> Column:
        return F.bool_and(
            value.rlike(INFERRED_TYPES[dtype])
            & (value.isNull() | value.try_cast(dtype).isNotNull())
        )

    type_exprs = [
        F.coalesce(
            *(
                F.when(all_match_type(column(n), dtype), dtype)
                for dtype in INFERRED_TYPES
            )
        )
        for n in raw_df.columns
    ]
    column_types = zip(raw_df.columns, raw_df.agg(*type_exprs).first())
    return raw_df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in column_types if dtype}
    )


def _group_files_by_header(
    spark: SparkSession, locations: Sequence[str]
) -> list[tuple[list[str], str, list[str]]]:
    """Return ``(column names, line separator, glob patterns)`` for each distinct header.

    Reads only the first line of each file, and opens only one part file per Spark write.
    """
    for location in locations:
        if not exists(spark, location):
            raise FileNotFoundError(f"There is no CSV input at {location}.")
    files = list_files(spark, locations).filter("length > 0")
    write_groups = (
        files.groupBy(F.split("path", _PART_NUMBER_PATTERN))
        .agg(F.min("path"))
        .collect()
    )
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        headers = list(
            pool.map(
                partial(first_line, spark),
                (sample_path for _, sample_path in write_groups),
            )
        )
    patterns_by_header: dict[str, list[str]] = {}
    for (path_parts, _), header in zip(write_groups, headers):
        patterns_by_header.setdefault(header, []).append(
            "*".join(map(escape_glob, path_parts))
        )
    if not patterns_by_header:
        raise ValueError(f"There is no CSV header in {', '.join(locations)}.")
    if len(patterns_by_header) == 1:
        patterns_by_header = {headers[0]: list(map(escape_glob, locations))}
    return [
        (
            _parse_header(header, patterns[0]),
            "\r\n" if header.endswith("\r") else "\n",
            patterns,
        )
        for header, patterns in sorted(patterns_by_header.items())
    ]


def _parse_header(header: str, file: str) -> list[str]:
    try:
        return next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")]))
    except csv.Error as error:
        raise ValueError(f"{file} does not start with a CSV header.") from error


def _resolve_column_name(names: Sequence[str], index: int, schema: StructType) -> str:
    """Return the header name, or a placeholder for a duplicate or undeclared column to drop (e.g. an unnamed index)."""
    return (
        names[index]
        if names[index] in schema.names and names.index(names[index]) == index
        else f"_unused{index}"
    )


def _cast_field(field: StructField, missing_tokens: Sequence[str]) -> Column:
    value = sentinels_to_null(column(field.name), missing_tokens)
    if isinstance(field.dataType, IntegralType):
        # Tools without nullable integers write 12 as 12.0 in columns that contain nulls.
        value = F.regexp_replace(value, r"\.0+\z", "")
    return value.try_cast(field.dataType)


def _misfits(fields: Sequence[StructField], missing_tokens: Sequence[str]) -> Column:
    cast_failures = [
        F.when(
            _cast_field(field, missing_tokens).isNull()
            & ~column(field.name).isin(list(missing_tokens)),
            field.name,
        )
        for field in fields
        if field.dataType != StringType()
    ]
    return F.array_compact(F.array(*cast_failures).cast("array<string>"))
