"""Tests for physical plan properties that cannot be verified from query results on small tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from siftwork.plans import directory
from siftwork.queries import catalogue, pages, results, review
from siftwork.sources.tables import SITE_PAGES


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        results.harmonize_entities,
        results.dedupe_latest,
        results.repair_queries,
        results.finalize_language,
        review.apply_entity_decisions,
        review.decision_log_audit,
    ],
)
def test_entity_queries_avoid_windows_cross_joins_and_python_udfs(
    spark, small_folder, tiny_tasks, query
):
    operators = " ".join(get_plan_operators(query(spark, small_folder)))
    assert "Aggregate" in operators and not re.search(
        "Window|Cartesian|NestedLoop|Python|Arrow", operators
    )


@pytest.mark.parametrize(
    "query",
    [
        pages.research_area_extract,
        pages.committee_roster_extract,
        pages.web_page_sections,
        catalogue.decode_literals,
    ],
)
def test_plan_has_single_python_udf_operator(spark, small_folder, query):
    assert [
        name
        for name in get_plan_operators(query(spark, small_folder))
        if "Python" in name
    ] == ["ArrowEvalPython"]


def test_normalize_queries_prunes_columns_and_avoids_shuffle(spark, small_folder):
    plan = get_query_plan(results.normalize_queries(spark, small_folder))
    read_schemas = set(re.findall("ReadSchema: (.*)", plan))
    assert (
        read_schemas
        == {"struct<ord:bigint,search_query_time:string,search_query:string>"}
        and "Exchange" not in plan
    )


def test_search_term_filter_is_pushed_down(spark, small_folder):
    assert "EqualTo(search_term_source,Digital Humanities)" in get_query_plan(
        results.merge_history(spark, small_folder)
    )


def test_html_is_scanned_once_and_never_shuffled(spark, small_folder, tiny_tasks):
    plan = get_query_plan(directory.parse_pages(SITE_PAGES.load(spark, small_folder)))
    exchanges = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert exchanges and not any("html" in columns for columns in exchanges)
    assert len(re.findall("ReadSchema: .*html", plan)) == 1
