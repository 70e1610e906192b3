"""Tests for the trained models, including evaluation on held-out data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from siftwork.operators import classifier, languages
from siftwork.plans import models as jobs
from siftwork.queries import models, results_sql
from siftwork.sources import tables
from tests.brute_force import auc
from tests.helpers import assert_same_rows, records, run_sql, read_table_rows

TEXT_LABELS_SQL = f"""{results_sql.WITH_HITS}
SELECT entity_text, first(language ORDER BY language IS NULL, votes DESC, language) AS label
FROM (SELECT entity_text, finalized_language AS language, count(*) AS votes FROM labelled GROUP BY ALL)
WHERE entity_text IS NOT NULL GROUP BY entity_text"""

REJECTIONS_SQL = """
SELECT full_name, rejected FROM (SELECT DISTINCT full_name FROM repo_results WHERE full_name IS NOT NULL) LEFT JOIN (
    SELECT entity_key AS full_name, last(keep_answer ORDER BY seq) IS NOT DISTINCT FROM 'n' AS rejected
    FROM entity_decisions WHERE entity_kind = 'repo' AND stage = 'review' GROUP BY entity_key
) USING (full_name)"""


def has_letter(text: str) -> bool:
    return any(character.isalpha() for character in text)


def get_table_locations(folder: str, *inputs: tables.Table) -> list[str]:
    return [table.location(folder) for table in inputs]


def test_detects_known_language_for_every_text_with_letters(spark, folder):
    actual = models.detect_language(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in actual], run_sql(TEXT_LABELS_SQL, folder).to_pylist()
    )
    labels = {row.label for row in actual} - {None}
    for text, _, language, confidence in actual:
        if has_letter(text):
            assert language in labels and 0 <= confidence <= 1
        else:
            assert language is None and confidence is None


def test_saved_detector_labels_unseen_text(spark, sample_folder, tmp_path):
    input_paths = get_table_locations(
        sample_folder, tables.REPO_RESULTS, tables.USER_RESULTS
    )
    detected_df = jobs.learn_languages(spark, *input_paths, str(tmp_path)).dropna()
    assert (
        detected_df.agg(
            F.avg((F.col("label") == F.col("detected_language")).cast("int"))
        ).first()[0]
        > 0.9
    )
    unseen_df = detected_df.select(
        F.concat("entity_text", F.lit(" 2")).alias("entity_text"),
        F.col("detected_language").alias("before"),
    )
    predictions_df = languages.detect_languages(
        unseen_df, spark.read.parquet(str(tmp_path / "detector"))
    )
    assert predictions_df.filter("not before <=> detected_language").isEmpty()


def test_detector_is_accurate_on_held_out_texts(spark, sample_folder, tmp_path):
    input_paths = get_table_locations(
        sample_folder, tables.REPO_RESULTS, tables.USER_RESULTS
    )
    predictions = jobs.validate_detector(spark, *input_paths, str(tmp_path)).collect()
    texts = run_sql(TEXT_LABELS_SQL, sample_folder).to_pylist()
    labelled = [row for row in texts if row["label"] and has_letter(row["entity_text"])]
    assert_same_rows([row[:2] for row in predictions], labelled)
    fold_sizes = Counter(row.fold for row in predictions)
    assert all(0.1 <= fold_sizes[fold] / len(predictions) <= 0.3 for fold in range(5))
    is_correct = [row.label == row.predicted_language for row in predictions]
    assert (
        sum(is_correct) / len(predictions) > 0.88
        and auc(is_correct, [row.confidence for row in predictions]) > 0.5
    )
    english_metrics = (
        spark.read.parquet(str(tmp_path / "report")).filter("label = 'en'").first()
    )
    true_positives = sum(
        row.label == row.predicted_language == "en" for row in predictions
    )
    assert english_metrics.recall == true_positives / sum(
        row.label == "en" for row in predictions
    )
    assert english_metrics.precision == true_positives / sum(
        row.predicted_language == "en" for row in predictions
    )


def test_cross_validation_has_no_label_leakage(spark):
    texts_df = spark.range(80).selectExpr(
        "concat('word ', repeat('x', id + 1)) as entity_text", "string(id) as label"
    )
    predictions = languages.cross_validate_detector(texts_df).collect()
    fold_by_label = {row.label: row.fold for row in predictions}
    assert len(predictions) == 80 and all(
        fold_by_label[row.detected_language] != row.fold for row in predictions
    )


def test_detector_returns_null_without_usable_training_labels(spark):
    texts_df = spark.createDataFrame(
        [("some words", None), ("123", "en")], "entity_text string, label string"
    )
    detected_df = languages.detect_languages(
        texts_df, languages.train_detector(texts_df)
    )
    assert_same_rows(
        detected_df, [("some words", None, None, None), ("123", "en", None, None)]
    )


def test_predicts_rejection_probability_for_every_repository(spark, folder):
    actual = models.keep_decision_model(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in actual], run_sql(REJECTIONS_SQL, folder).to_pylist()
    )
    assert all(0 <= row.reject_probability <= 1 for row in actual)


def test_predicts_corpus_probability_for_every_record(spark, folder):
    actual = models.serial_classifier(spark, folder).collect()
    corpus_labels = {"third_world_serials": True, "sampled_serials": False}
    expected = [
        (row["record_id"], corpus_labels.get(row["classification"]))
        for row in read_table_rows(tables.SERIAL_RECORDS, folder)
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(0 <= row.tw_probability <= 1 for row in actual)


@pytest.mark.parametrize(
    ("learn", "score", "inputs"),
    [
        (
            jobs.learn_rejections,
            jobs.score_repositories,
            (tables.REPO_RESULTS, tables.ENTITY_DECISIONS),
        ),
        (
            jobs.learn_corpora,
            jobs.score_records,
            (tables.SERIAL_RECORDS, tables.COLUMN_MAPPING, tables.FEATURE_DECISIONS),
        ),
    ],
    ids=["rejections", "corpora"],
)
def test_held_out_auc_exceeds_threshold_and_matches_report(
    spark, sample_folder, tmp_path, learn, score, inputs
):
    input_paths = get_table_locations(sample_folder, *inputs)
    keys, labels, scores = zip(*learn(spark, *input_paths, str(tmp_path)).collect())
    (report,) = records(spark.read.parquet(str(tmp_path / "report")))
    assert auc(labels, scores) > 0.75
    assert report["auc"] == pytest.approx(auc(labels, scores), abs=1e-12)
    saved_model_scores = dict(
        score(
            spark, input_paths[0], str(tmp_path / "model"), str(tmp_path / "later")
        ).collect()
    )
    assert auc(labels, [saved_model_scores[key] for key in keys]) > auc(labels, scores)


def test_predictions_match_when_model_is_too_large_to_broadcast(spark, request):
    documents_df = spark.range(60).selectExpr(
        "id",
        "id % 2 = 0 as label",
        "array(string(id % 2), concat('w', id div 2)) as tokens",
    )
    tokens_df = classifier.explode_tokens(
        documents_df, ["id", "label"], F.col("tokens")
    )
    model = classifier.train(tokens_df)
    broadcast_predictions = records(
        classifier.predict(tokens_df, "id", model).drop("probabilities")
    )
    request.getfixturevalue("tiny_tasks")
    assert all(
        row["prediction"] == (row["id"] % 2 == 0) for row in broadcast_predictions
    )
    assert_same_rows(
        classifier.predict(tokens_df, "id", model).drop("probabilities"),
        broadcast_predictions,
    )
