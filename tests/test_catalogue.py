"""Tests for catalogue decoding, profiling and triage. The malformed and malicious values are synthetic."""

import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftwork.functions.literals import LITERAL_START, read_literal
from siftwork.queries import catalogue, catalogue_sql
from siftwork.sources.tables import COLUMN_MAPPING, FEATURE_DECISIONS, SERIAL_RECORDS
from tests.brute_force import decode, parse_literal
from tests.helpers import (
    assert_same_records,
    assert_same_rows,
    records,
    run_sql,
    read_table_rows,
)

FEATURES = [
    name
    for name in re.findall(r"(\w+) string", SERIAL_RECORDS.ddl)
    if name != "classification"
]
LITERAL_PIECES = [
    *"\t\n\r\f\\ #'\"()[]{}+-.,1rRuUb\N{BYTE ORDER MARK}",
    "None",
    "True",
    "'a'",
]
CORPORA = ("third_world_serials", "sampled_serials")


def count_values(serials: list[dict], parse_cell) -> dict[tuple[str, str], Counter]:
    counts = {
        (corpus, feature): Counter() for corpus in CORPORA for feature in FEATURES
    }
    for (corpus, feature), values in counts.items():
        cells = (
            row[feature]
            for row in serials
            if row["classification"] == corpus and row[feature] is not None
        )
        values.update(value for value in map(parse_cell, cells) if value is not None)
    return counts


@pytest.fixture
def serials(folder):
    return read_table_rows(SERIAL_RECORDS, folder)


@pytest.fixture
def counts(serials):
    return count_values(serials, lambda cell: decode(cell)[1])


@pytest.fixture
def raw_counts(serials):
    return count_values(
        serials, lambda cell: None if cell in ("", " ", "None") else cell
    )


@pytest.fixture
def targets(folder) -> dict[str, str | None]:
    mappings_desc = sorted(
        read_table_rows(COLUMN_MAPPING, folder), key=lambda row: -row["mapping_id"]
    )
    return {row["cleaned_column_name"]: row["column_name"] for row in mappings_desc}


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ("['a', None]", ("list", '["a",null]')),
        ("4, 6", ("tuple", "[4,6]")),
        ("{'z': 1.50, \"é\": (True,)}", ("dict", '{"z":1.5,"é":[true]}')),
        ("'it\\'s'", ("string", "it's")),
        ("7.0", ("float", "7.0")),
        ("None", ("none", None)),
        *((cell, None) for cell in ("050", "123-45", "1e999", "[{1: 2}]", "{1}")),
        *((cell, None) for cell in ("b'x'", "1j", "...", "exit()", "\x00")),
        ("[" * 5000, None),
        ("9" * 5000, None),
    ],
    ids=lambda value: ascii(value)[:20],
)
def test_known_literals(cell, expected):
    assert read_literal(cell) == expected


@pytest.mark.filterwarnings("ignore")
@settings(deadline=None, database=None, max_examples=3000)
@given(st.lists(st.sampled_from(LITERAL_PIECES), max_size=5))
def test_literal_prefilter_has_no_false_negatives(tokens):
    cell = "".join(tokens)
    assert re.match(LITERAL_START, cell, re.ASCII) or read_literal(cell) is None


def test_decoded_cells(spark, folder, serials):
    expected = [
        (row["record_id"], name, *decode(row[name]))
        for row in serials
        for name in FEATURES
        if row[name] is not None
    ]
    assert_same_rows(catalogue.decode_literals(spark, folder), expected)


def test_typed_records(spark, folder, serials):
    def get_if_type(dtype, value):
        fits_bigint = type(value) is not int or -(2**63) <= value < 2**63
        return value if type(value) is dtype and fits_bigint else None

    def filter_strings(items):
        return (
            None if items is None else [item for item in items if isinstance(item, str)]
        )

    expected = []
    for row in serials:
        subjects, imprint = (
            get_if_type(list, parse_literal(row["f650"])),
            get_if_type(dict, parse_literal(row["f260"])) or {},
        )
        years = get_if_type(tuple, parse_literal(row["f362_a"])) or ()
        expected.append(
            (
                row["record_id"],
                filter_strings(get_if_type(list, parse_literal(row["f041_a"]))),
                filter_strings(
                    subjects
                    and [item.get("a") for item in subjects if isinstance(item, dict)]
                ),
                *(
                    get_if_type(dtype, imprint.get(name))
                    for dtype, name in ((str, "a"), (str, "b"), (int, "c"))
                ),
                *(
                    get_if_type(int, year)
                    for year in (years if len(years) == 2 else (None, None))
                ),
                get_if_type(bool, parse_literal(row["f866_open"])),
            )
        )
    assert_same_rows(catalogue.typed_serial_records(spark, folder), expected)


def test_value_counts(spark, folder, counts):
    expected = [
        (*group, value, count, values.total(), rank)
        for group, values in counts.items()
        for rank, (value, count) in enumerate(
            sorted(values.items(), key=lambda entry: (-entry[1], entry[0])), start=1
        )
    ]
    assert_same_rows(catalogue.feature_value_counts(spark, folder), expected)


def test_column_profile(spark, folder, serials, counts):
    corpus_sizes = Counter(row["classification"] for row in serials)
    expected = [
        (
            *group,
            corpus_sizes[group[0]],
            values.total(),
            len(values),
            list(values.values()).count(1),
        )
        for group, values in counts.items()
    ]
    assert_same_rows(catalogue.corpus_column_profile(spark, folder), expected)


def test_distribution_gap(spark, folder, counts):
    expected = []
    for feature in FEATURES:
        a, b = (counts[corpus, feature] for corpus in CORPORA)
        totals = a.total(), b.total()
        tv_distance = (
            sum(abs(a[value] / totals[0] - b[value] / totals[1]) for value in a | b) / 2
            if a and b
            else None
        )
        expected.append((feature, *totals, len(a & b), tv_distance))
    assert_same_rows(catalogue.feature_distribution_gap(spark, folder), expected)


def test_cardinality_estimates(spark, folder, raw_counts):
    estimates = catalogue.column_cardinality_approx(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*group, values.total()) for group, values in raw_counts.items()
    )
    for corpus, feature, non_null_count, estimate in estimates:
        exact = len(raw_counts[corpus, feature])
        assert (
            abs(estimate - exact) <= max(2, 0.05 * exact)
            and min(non_null_count, 1) <= estimate <= non_null_count
        )


def test_frequent_value_estimates(spark, folder, raw_counts):
    reported = defaultdict(set)
    for (
        corpus,
        feature,
        value,
        estimate,
        non_null_count,
    ) in catalogue.frequent_values_approx(spark, folder).collect():
        exact = raw_counts[corpus, feature]
        assert non_null_count == exact.total() and exact[
            value
        ] >= 0.005 * non_null_count >= abs(estimate - exact[value])
        reported[corpus, feature].add(value)
    for group, values in raw_counts.items():
        non_null_count = values.total()
        assert {
            value for value, count in values.items() if count > 0.01 * non_null_count
        } <= reported[group]


def test_disputed_feature_queue(spark, folder, counts, targets):
    disputed = {
        row["column_name"]
        for row in run_sql(catalogue_sql.COMBINED_PROFILE, folder).to_pylist()
        if row["disputed"]
    }
    queued = sorted(
        disputed
        - {row["column_name"] for row in read_table_rows(FEATURE_DECISIONS, folder)}
    )
    expected = []
    for position, name in enumerate(queued):
        values = [
            (corpus, *entry)
            for corpus in CORPORA
            for entry in counts.get((corpus, targets.get(name)), {}).items()
        ]
        expected += [
            (name, position, len(queued), targets.get(name), *entry)
            for entry in values or [(None,) * 3]
        ]
    assert expected
    assert_same_rows(catalogue.disputed_feature_queue(spark, folder), expected)


def test_review_sheets(spark, folder, counts, targets):
    disputed_sql = f"FROM ({catalogue_sql.COMBINED_PROFILE}) WHERE disputed ORDER BY column_name, 1, 2"
    pairs = run_sql(disputed_sql, folder).to_pylist()
    expected = []
    reviewed_columns = {
        row["column_name"] for row in read_table_rows(FEATURE_DECISIONS, folder)
    }
    for position, pair in enumerate(pairs):
        target = targets.get(pair["column_name"])
        pending = pair["column_name"] not in reviewed_columns
        sheet = {
            **pair,
            "sheet_position": position,
            "sheets": len(pairs),
            "pending": pending,
            "corpus_column": target,
        }
        for corpus, category in zip(
            CORPORA, (pair["tw_category"], pair["serials_category"])
        ):
            values = counts.get((corpus, target))
            corpus_row = {**sheet, "classification": corpus, "category": category}
            corpus_row["filled"] = None if values is None else values.total()
            ranked = enumerate(
                sorted((-count, value) for value, count in (values or {}).items()),
                start=1,
            )
            expected += [
                dict(corpus_row, value=value, records=-n, value_rank=rank)
                for rank, (n, value) in ranked
            ] or [corpus_row]
    assert expected
    assert_same_records(catalogue.feature_review_sheets(spark, folder), expected)


def test_feature_triage(spark, folder, counts, targets):
    joined_sql = f"FROM ({catalogue_sql.COMBINED_PROFILE}) NATURAL JOIN ({catalogue_sql.CLASSIFIED_PROFILE})"
    expected = run_sql(joined_sql, folder).to_pylist()
    for pair in expected:
        pair["corpus_column"] = (
            targets.get(pair["column_name"]) if pair["disputed"] else None
        )
        if pair["corpus_column"] in FEATURES:
            pair["tw_filled"], pair["serials_filled"] = (
                counts[c, pair["corpus_column"]].total() for c in CORPORA
            )
    assert_same_records(catalogue.feature_triage(spark, folder), expected)


def test_kept_features(spark, folder, serials, targets):
    sorted_decisions = sorted(
        read_table_rows(FEATURE_DECISIONS, folder), key=lambda row: row["seq"]
    )
    latest_answers = {
        row["column_name"]: row["keep_answer"] for row in sorted_decisions
    }
    selected = [
        name
        for name, answer in latest_answers.items()
        if answer == "y" and targets.get(name) in FEATURES
    ]
    cells = [
        (row, name, decode(row[targets[name]] or "")[1])
        for row in serials
        for name in selected
    ]
    expected = [
        (row["record_id"], name, row["classification"], value)
        for row, name, value in cells
        if value is not None
    ]
    assert expected
    assert_same_rows(records(catalogue.kept_feature_table(spark, folder)), expected)
