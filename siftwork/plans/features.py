"""Profile a serials catalogue, triage its disputed columns, and extract the features selected by curators."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.literals import (
    as_variant,
    parse_literal,
    typed_item,
    typed_items,
)
from siftwork.operators import profiling, triage
from siftwork.operators.columns import (
    filter_values,
    melt,
    require_columns,
    union_by_name,
)
from siftwork.operators.profiling import CORPORA, RECORD_COLUMNS
from siftwork.runtime import materialize, repartition_if_small
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.tables import (
    COLUMN_MAPPING,
    COLUMN_PROFILES,
    CORPUS_PROFILE,
    FEATURE_DECISIONS,
    SERIAL_RECORDS,
    write_table,
)
from siftwork.sources.versions import SnapshotStore, load_or_build

# The path to a table with both corpora's profiles, or a mapping from corpus short name to path.
Profiles = str | Mapping[str, str]


def load_or_build_combined_profile(
    spark: SparkSession, profiles: Profiles, output: str
) -> DataFrame:
    """Load the joined profiles of both corpora from ``combined``, building the table on first use."""
    validate_no_path_overlap(
        spark, output, [profiles] if isinstance(profiles, str) else profiles.values()
    )
    return load_or_build(
        spark,
        f"{output}/combined",
        lambda: triage.compare_profiles(_read_profiles(spark, profiles)),
    )


def triage_features(
    spark: SparkSession,
    profiles: Profiles,
    mapping: str,
    records: str,
    decisions: str | None,
    output: str,
) -> DataFrame:
    """Apply the decisions to the combined profile, write it as a new CSV snapshot under ``classified``, and return it.

    Also writes the ranked ``value_counts`` of all disputed columns, the ``queue`` of undecided columns, and the same
    ``sheets`` as ``lay_out_disputes``.
    """
    disputes = _Disputes(spark, profiles, mapping, records, decisions, output)
    names = disputes.names
    value_counts = disputes.counts
    log = disputes.log
    disputes.save_sheets(output)
    write_table(
        triage.build_feature_queue(triage.filter_undecided(names, log), value_counts),
        f"{output}/queue",
    )
    classified = triage.classify_features(disputes.combined, log)
    classified = materialize(
        triage.with_evidence(classified, names, value_counts, disputes.features)
    )
    SnapshotStore(spark, f"{output}/classified").write_csv(classified)
    return classified


def lay_out_disputes(
    spark: SparkSession,
    profiles: Profiles,
    mapping: str,
    records: str,
    decisions: str | None,
    output: str,
) -> DataFrame:
    """Return a review sheet per disputed column, with both categories and counts. Write pending ones to ``sheets``."""
    return _Disputes(spark, profiles, mapping, records, decisions, output).save_sheets(
        output
    )


def profile_corpora(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Write one column profile per corpus under its short name, and return their union."""
    validate_no_path_overlap(spark, output, [records])
    profile = materialize(
        profiling.profile_columns(SERIAL_RECORDS.read(spark, records))
    )
    corpus_profiles = [
        write_table(
            filter_values(profile, {"classification": [label]}), f"{output}/{corpus}"
        )
        for corpus, label in CORPORA.items()
    ]
    return union_by_name(*corpus_profiles)


def type_records(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Parse the catalogue's list, dict and tuple literals into typed columns. Write and return the ``typed`` table."""
    validate_no_path_overlap(spark, output, [records])
    literal_types = {
        "f041_a": "list",
        "f650": "list",
        "f260": "dict",
        "f362_a": "tuple",
        "f866_open": "boolean",
    }
    catalogue = SERIAL_RECORDS.read(spark, records)
    require_columns(catalogue.columns, literal_types, records)
    raw = repartition_if_small(catalogue).select("record_id", *literal_types)
    parsed = raw.withColumns(
        {
            name: as_variant(parse_literal(F.col(name)), kind)
            for name, kind in literal_types.items()
        }
    )
    imprint, years = F.col("f260"), F.col("f362_a")
    is_year_range = F.array_size(F.try_variant_get(years, "$", "array<variant>")) == 2
    typed = parsed.select(
        "record_id",
        typed_items(F.col("f041_a"), "$", "string").alias("text_languages"),
        typed_items(F.col("f650"), "$.a", "string").alias("subjects"),
        typed_item(imprint, "$.a", "string").alias("imprint_place"),
        typed_item(imprint, "$.b", "string").alias("imprint_publisher"),
        typed_item(imprint, "$.c", "bigint").alias("imprint_year"),
        F.when(is_year_range, typed_item(years, "$[0]", "bigint")).alias("first_year"),
        F.when(is_year_range, typed_item(years, "$[1]", "bigint")).alias("last_year"),
        typed_item(F.col("f866_open"), "$", "boolean").alias("still_received"),
    )
    return write_table(typed, f"{output}/typed")


def keep_features(
    spark: SparkSession, records: str, mapping: str, decisions: str, output: str
) -> DataFrame:
    """Write ``features``, with one decoded column per selected name, and return its non-null values in long format.

    Selected names with no matching catalogue column are written to ``unmapped``.
    """
    validate_no_path_overlap(spark, output, [records, mapping, decisions])
    catalogue = repartition_if_small(SERIAL_RECORDS.read(spark, records))
    selected_names = triage.get_kept_names(FEATURE_DECISIONS.read(spark, decisions))
    names = materialize(
        triage.with_corpus_column(selected_names, COLUMN_MAPPING.read(spark, mapping))
    )
    sources = triage.get_feature_sources(names, catalogue)
    headers = _make_headers_unique(list(sources))
    write_table(
        names.filter(~F.col("column_name").isin(list(sources))), f"{output}/unmapped"
    )
    decoded = profiling.decode_columns(catalogue, dict(zip(headers, sources.values())))
    unpivoted = melt(
        write_table(decoded, f"{output}/features"),
        RECORD_COLUMNS,
        headers,
        "column_name",
    )
    header_to_name = {
        header: name for header, name in zip(headers, sources) if header != name
    }
    unpivoted = (
        unpivoted.replace(header_to_name, subset=["column_name"])
        if header_to_name
        else unpivoted
    )
    return unpivoted.dropna(subset=["value"]).select(
        "record_id", "column_name", "classification", "value"
    )


class _Disputes:
    """Shared triage inputs: the disputed columns with their catalogue mappings, value counts and decision log."""

    def __init__(
        self,
        spark: SparkSession,
        profiles: Profiles,
        mapping: str,
        records: str,
        decisions: str | None,
        output: str,
    ):
        validate_no_path_overlap(spark, output, [mapping, records, decisions])
        self.combined = load_or_build_combined_profile(spark, profiles, output)
        self.log = FEATURE_DECISIONS.read_if_given(spark, decisions)
        catalogue = SERIAL_RECORDS.read(spark, records)
        column_mapping = COLUMN_MAPPING.read(spark, mapping)
        self.names = materialize(
            triage.with_corpus_column(
                triage.get_disputed_names(self.combined), column_mapping
            )
        )
        self.features = triage.get_mapped_features(self.names, catalogue)
        self.counts = materialize(profiling.value_counts(catalogue, self.features))

    def save_sheets(self, output: str) -> DataFrame:
        ranked = profiling.rank_values(self.counts).orderBy(
            *profiling.FEATURE, "value_rank"
        )
        ranked = write_table(ranked, f"{output}/value_counts")
        sheets = materialize(
            triage.build_review_sheets(
                self.combined, self.names, ranked, self.features, self.log
            )
        )
        write_table(sheets.filter("pending"), f"{output}/sheets")
        return sheets


def _read_profiles(spark: SparkSession, profiles: Profiles) -> DataFrame:
    if isinstance(profiles, str):
        return COLUMN_PROFILES.read(spark, profiles)
    return union_by_name(
        *(
            CORPUS_PROFILE.read(spark, profiles[c]).withColumn("corpus", F.lit(c))
            for c in CORPORA
        )
    )


def _make_headers_unique(names: list[str]) -> list[str]:
    """Append underscores to empty or duplicate names, ignoring case because column names are case-insensitive."""
    used_names, headers = set(RECORD_COLUMNS), []
    for header in names:
        while not header or header.lower() in used_names:
            header += "_"
        used_names.add(header.lower())
        headers.append(header)
    return headers
