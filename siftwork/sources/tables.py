"""Input table definitions, with their readers and writers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwork.operators.columns import require_columns
from siftwork.runtime import materialize, repartition_if_small
from siftwork.sources.csv import (
    MISSING_TOKENS,
    NUMBERED,
    count_malformed_cells,
    read_csv,
)
from siftwork.sources.files import exists, find_first_data_file, safe_overwrite_writer

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    ``optional`` columns may be absent, and ``row_id`` names the row position column. An ``extensible`` table may have
    extra columns, which jobs pass through. Empty CSV fields are read as null, except in ``meaningful_blanks`` columns.
    """

    name: str
    ddl: str
    optional: tuple[str, ...] = ()
    row_id: str | None = None
    extensible: bool = False
    meaningful_blanks: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def location(self, directory: str) -> str:
        """Return the table's path within a directory of Parquet tables."""
        return f"{str(directory).rstrip('/')}/{self.name}.parquet"

    def load(
        self, spark: SparkSession, directory: str, spread: bool = False
    ) -> DataFrame:
        """Read the table from a directory of Parquet tables. ``spread`` repartitions small inputs for costly steps."""
        df = spark.read.schema(self.ddl).parquet(self.location(directory))
        return repartition_if_small(df) if spread else df

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table from a Parquet or CSV file or directory, validating that it has the required columns."""
        file_name = (
            find_first_data_file(spark, location) if exists(spark, location) else None
        )
        if file_name is None:
            raise FileNotFoundError(f"There is no {self.name} table at {location}.")
        if "csv" in file_name.lower().split(".")[1:]:
            return self.read_csv(spark, [location], missing_tokens=[""])[0]
        try:
            actual_schema = spark.read.parquet(location).schema
        except Py4JJavaError as error:
            raise ValueError(
                f"{location} is neither readable Parquet nor named as a CSV file."
            ) from error
        declared_schema = self.schema
        require_columns(
            actual_schema.names,
            [name for name in declared_schema.names if name not in self.optional],
            location,
        )
        fields = [
            field for field in declared_schema if field.name in actual_schema.names
        ]
        fields += [
            field
            for field in actual_schema
            if self.extensible and field.name not in declared_schema.names
        ]
        return spark.read.schema(StructType(fields)).parquet(location)

    def read_if_given(self, spark: SparkSession, location: str | None) -> DataFrame:
        """Read the table, or return an empty DataFrame if ``location`` is None (e.g. no decisions are logged yet)."""
        if location is None:
            return spark.createDataFrame([], self.schema).limit(0)
        return self.read(spark, location)

    def read_csv(
        self,
        spark: SparkSession,
        locations: Sequence[str],
        missing_tokens: Sequence[str] = MISSING_TOKENS,
        multiline: bool = True,
    ) -> tuple[DataFrame, DataFrame]:
        """Parse CSV files once, returning the rows and per-column counts of values nulled by a failed cast."""
        read_args = (
            self.schema,
            self.optional,
            missing_tokens,
            self.row_id,
            self.extensible,
        )
        df = materialize(read_csv(spark, locations, *read_args, multiline, "_misfits"))
        malformed_counts = count_malformed_cells(df, "_misfits")
        for name, count in malformed_counts.collect():
            logger.warning(
                "%d cells of %s in %s do not fit its type and became null.",
                count,
                name,
                locations[0],
            )
        return (
            df.drop("_misfits").fillna("", list(self.meaningful_blanks)),
            malformed_counts,
        )

    def read_stream(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files as they arrive in a directory. A single file is read as a one-file stream."""
        if not exists(spark, location):
            raise FileNotFoundError(f"There is no {self.name} table at {location}.")
        # By default, Spark skips files that are more than a week older than the newest file.
        reader = spark.readStream.schema(self.ddl).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        parent, slash, name = location.rstrip("/").rpartition("/")
        # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{parent}{slash}{{{name}}}")


def offset_row_ids(df: DataFrame, existing_df: DataFrame, row_id: str) -> DataFrame:
    """Offset row ids past the maximum in ``existing_df``, unless they came from the source and do not collide."""
    if (
        not df.schema[row_id].metadata.get(NUMBERED)
        and df.join(existing_df, row_id, "left_semi").isEmpty()
    ):
        return df
    (min_id,), (max_existing_id,) = (
        df.agg(F.min(row_id)).first(),
        existing_df.agg(F.max(row_id)).first(),
    )
    if min_id is None or max_existing_id is None or min_id > max_existing_id:
        return df
    return df.withColumn(row_id, F.col(row_id) + (max_existing_id + 1 - min_id))


def write_table(df: DataFrame, directory: str) -> DataFrame:
    """Write Parquet, overwriting previous output, and return a DataFrame that reads the written table."""
    safe_overwrite_writer(df, directory).parquet(directory)
    return df.sparkSession.read.schema(df.schema).parquet(directory)


LABEL_COLUMNS = (
    "detected_language",
    "detected_language_confidence",
    "finalized_language",
    "keep_resource",
)

_SEARCH_DDL = """html_url string, search_query_time string, search_query string, search_term string,
    search_term_source string, natural_language string, detected_language string,
    detected_language_confidence double, finalized_language string, keep_resource boolean"""

_FEATURES = """f008_lang f008_place f008_start f008_freq f022_a f035_a f041_a f043_a f082_a f245_a
    f260 f300_c f310_a f362_a f500_a f650 f710_a f866_open f880_a f999_a""".split()

SITE_PAGES = Table(
    "site_pages",
    "page_id bigint, site string, url string, html string",
    row_id="page_id",
)
WEB_PAGES = Table("pages", "page_id bigint, url string, html string", row_id="page_id")
PEOPLE_ROWS = Table(
    "people_rows",
    """row_id bigint, site string, name string, description string, url string, research_area string,
    research_url string, research_description string, committee_member string, committee_title string""",
    row_id="row_id",
    extensible=True,
)
COMMITTEE_SEATS = Table(
    "committee_seats",
    "seat_id bigint, site string, committee_title string, committee_member string",
    row_id="seat_id",
)
REPO_RESULTS = Table(
    "repo_results",
    f"ord bigint, snapshot string, full_name string, description string, size bigint, {_SEARCH_DDL}",
    optional=("snapshot", *LABEL_COLUMNS),
    row_id="ord",
    extensible=True,
)
USER_RESULTS = Table(
    "user_results",
    f"ord bigint, snapshot string, login string, bio string, type string, location string, {_SEARCH_DDL}",
    optional=("snapshot", *LABEL_COLUMNS),
    row_id="ord",
    extensible=True,
)
SERIAL_RECORDS = Table(
    "serial_records",
    "record_id bigint, classification string, "
    + ", ".join(f"{name} string" for name in _FEATURES),
    optional=tuple(_FEATURES),
    row_id="record_id",
    extensible=True,
)
COLUMN_PROFILES = Table(
    "column_profiles",
    "profile_id bigint, corpus string, column_name string, unique_values bigint, category string",
    row_id="profile_id",
)
CORPUS_PROFILE = Table(
    "corpus_profile",
    "profile_id bigint, column_name string, unique_values bigint, category string",
    row_id="profile_id",
)
COLUMN_MAPPING = Table(
    "column_mapping",
    "mapping_id bigint, cleaned_column_name string, column_name string",
    row_id="mapping_id",
)
BORROW_EVENTS = Table(
    "borrow_events",
    """event_id bigint, member_id bigint, item_uri string, member_name string, item_title string, item_year int,
    borrowed_at timestamp_ntz, returned_at timestamp_ntz""",
    optional=("member_name", "item_title", "item_year", "borrowed_at", "returned_at"),
    row_id="event_id",
    extensible=True,
)
ORDER_LINES = Table("lineitem", "l_orderkey bigint, l_suppkey bigint")
ENTITY_DECISIONS = Table(
    "entity_decisions",
    """seq bigint, entity_kind string, entity_key string, stage string, keep_answer string, language_answer string,
    corrected_language string, decided_at timestamp_ntz""",
)
ROW_DECISIONS = Table(
    "row_decisions",
    "seq bigint, row_id bigint, corrected_name string, additional_areas string, decided_at timestamp_ntz",
)
FEATURE_DECISIONS = Table(
    "feature_decisions",
    """seq bigint, column_name string, keep_answer string, source_answer string, category_answer string,
    decided_at timestamp_ntz""",
    meaningful_blanks=("source_answer",),
)
