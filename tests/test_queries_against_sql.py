"""Check that every query expressible in SQL returns the same columns and rows as its DuckDB reference."""

import pytest

from siftwork.queries import (
    catalogue,
    catalogue_sql,
    loans,
    loans_sql,
    names,
    names_sql,
    people,
    people_sql,
    results,
    results_sql,
    review,
    review_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_REFERENCE_CASES = [
    (names.exact_name_merge, names_sql.EXACT_NAME_MERGE),
    (people.people_preview, people_sql.FIRST_ROWS),
    (people.people_long, people_sql.UNPIVOTED_PEOPLE),
    (people.row_decision_audit, people_sql.AUDITED_CORRECTIONS),
    (people.person_network_export, people_sql.EXPORTED_PERSON_LINKS),
    (people.missing_affiliation_links, people_sql.NULL_AFFILIATION_LINKS),
    (people.name_mismatch_queue, people_sql.MISMATCH_QUEUE),
    (people.research_area_queue, people_sql.AREA_QUEUE),
    (people.people_cleaning, people_sql.CLEANED_PEOPLE),
    (people.row_decisions_stream, people_sql.CORRECTED_COLUMNS),
    (people.affiliation_nodes, people_sql.AFFILIATION_NODES),
    (people.affiliation_graph_export, people_sql.EXPORTED_AFFILIATIONS),
    (people.people_projection, people_sql.PERSON_LINKS),
    (people.affiliation_projection, people_sql.AFFILIATION_LINKS),
    (people.cleaned_people_network, people_sql.PERSON_LINKS_BEFORE_AND_AFTER),
    (people.bipartite_sides, people_sql.GRAPH_SIDES),
    (loans.borrow_bipartite_network, loans_sql.LOAN_GRAPH),
    (loans.borrow_member_network, loans_sql.MEMBER_NETWORK),
    (loans.borrow_book_network, loans_sql.BOOK_NETWORK),
    (loans.cooccurrence_edges, loans_sql.BOOK_SEQUENCES),
    (loans.co_borrowed_books, loans_sql.TOP_BOOK_NEIGHBOURS),
    (loans.co_borrowing_stream, loans_sql.CO_BORROWERS),
    (loans.borrow_components, loans_sql.MEMBER_COMPONENTS),
    (loans.supplier_projection, loans_sql.SUPPLIER_LINKS),
    (results.normalize_queries, results_sql.NORMALIZED_SEARCHES),
    (results.merge_history, results_sql.MERGED_HISTORY),
    (results.harmonize_entities, results_sql.HARMONIZED_HITS),
    (results.dedupe_first, results_sql.FIRST_HITS),
    (results.dedupe_latest, results_sql.NEWEST_HITS),
    (results.repair_queries, results_sql.REPAIRED_QUERIES),
    (results.finalize_language, results_sql.FINAL_LANGUAGES),
    (results.consistency_report, results_sql.INCONSISTENT_ENTITIES),
    (results.language_coverage, results_sql.LANGUAGE_COVERAGE),
    (results.detection_confusion, results_sql.DETECTION_CONFUSION),
    (results.results_csv_export, results_sql.EXPORTED_ACCOUNTS),
    (results.results_upsert, results_sql.UPSERTED_REPOSITORIES),
    (results.results_newest_first, results_sql.REPOSITORIES_NEWEST_FIRST),
    (results.latest_results_stream, results_sql.NEWEST_REPOSITORY_HITS),
    (review.suggest_language, review_sql.SUGGESTED_LANGUAGES),
    (review.review_queue, review_sql.REVIEW_QUEUE),
    (review.entity_evidence, review_sql.ENTITY_EVIDENCE),
    (review.resume_review, review_sql.RESUMED_HITS),
    (review.apply_entity_decisions, review_sql.DECIDED_HITS),
    (review.entity_decisions_stream, review_sql.DECIDED_HITS),
    (review.conflicting_entities, review_sql.CONFLICTING_ENTITIES),
    (review.conflict_evidence, review_sql.CONFLICT_EVIDENCE),
    (review.resolve_conflicts, review_sql.RESOLVED_HITS),
    (review.review_progress, review_sql.REVIEW_PROGRESS),
    (review.review_pace_stream, review_sql.DAILY_DECISIONS),
    (review.decision_log_audit, review_sql.AUDITED_DECISIONS),
    (review.review_repo_results, review_sql.REVIEWED_REPOSITORIES),
    (review.review_user_results, review_sql.REVIEWED_ACCOUNTS),
    (review.conflict_review_queue, review_sql.OPEN_CONFLICT_SHEETS),
    (catalogue.compare_profiles, catalogue_sql.COMBINED_PROFILE),
    (catalogue.feature_decisions_stream, catalogue_sql.CLASSIFIED_PROFILE),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    SQL_REFERENCE_CASES,
    ids=[query.__name__ for query, _ in SQL_REFERENCE_CASES],
)
def test_query_matches_sql_reference(spark, folder, query, sql):
    actual_df = query(spark, folder)
    expected = run_sql(sql, folder)
    assert expected.num_rows > 0
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected.to_pylist())
