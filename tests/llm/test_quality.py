"""Tests for text quality metrics and adaptive thresholds. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

from siftwork.llm import queries, queries_sql
from siftwork.llm.quality import judge_quality, measure_texts
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    generate_text,
    capture_python_plan_nodes,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "a ", "a\n", "b\t", "#\U0001f600", "\xa0", "\r\n", "<|"]
    texts = [
        "a " * 8,
        "a " * 9,
        *("".join(rng.choices(parts, k=rng.randint(0, 70))) for _ in range(600)),
    ]
    texts.append(generate_text(rng, 30_000) * 2)
    metrics = measure_texts(
        spark.createDataFrame(
            [(i, text, "", "") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
        )
    )
    actual = metrics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(actual, [(i, *counts(text)) for i, text in enumerate(texts)])


def test_outlier_thresholds_are_computed_per_group(spark, tiny_tasks):
    rng = random.Random(2)

    def generate_table_text() -> str:
        return generate_text(rng, 80).replace(" ", "| ")

    baseline_rows = [(generate_text(rng, 80), "kal", "news") for _ in range(500)]
    baseline_rows += [
        (generate_table_text(), *group)
        for group in (("kal", "tables"), (None, None))
        for _ in range(60)
    ]
    expected_failed_rules = {
        ("kal", "news"): ["symbols"],
        ("kal", "tables"): [],
        (None, None): [],
        ("kal", "too small"): ["symbols"],
        (None, "too small"): [],
        ("too small", "tables"): ["symbols"],
    }
    rows = [(0, *row) for row in baseline_rows] + [
        (1, generate_table_text(), *group) for group in expected_failed_rules
    ]
    results = judge_quality(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    assert all(row.kept for row in results if row.doc_id == 0) and len(results) == len(
        rows
    )
    assert {
        (row.lang, row.source): row.failed_rules for row in results if row.doc_id == 1
    } == expected_failed_rules
    assert all(row.kept != bool(row.failed_rules) for row in results)


def test_handles_edge_case_rows(spark):
    valid_text = generate_text(random.Random(3), 40)
    rows = [
        (1, None, None, None),
        (2, "", "kal", "a"),
        (None, valid_text, "kal", None),
        *[(3, valid_text, "kal", "b")] * 2,
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "words",
        "kept",
        "bounds",
        "n_words",
    )
    expected = [
        (1, 0, False),
        (2, 0, False),
        (None, 40, True),
        (3, 40, True),
        (3, 40, True),
    ]
    assert_same_rows(
        judge_quality(docs, reach=0).select("doc_id", "n_words", "kept"), expected
    )
    assert judge_quality(docs.limit(0)).collect() == []


def test_quality_verdicts_query_matches_sql_and_labels_without_python_udfs(
    spark, sample_folder
):
    rows = []
    assert not capture_python_plan_nodes(
        spark,
        lambda: rows.extend(queries.quality_verdicts(spark, sample_folder).collect()),
    )
    assert_same_rows(
        [row[:7] for row in rows],
        run_sql(queries_sql.TEXT_COUNTS, sample_folder).to_pylist(),
    )
    quality_labels = {
        row["doc_id"]: row["quality"]
        for row in run_sql("FROM labels", sample_folder).to_pylist()
    }
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
