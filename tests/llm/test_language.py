"""Tests for language identification, evaluated on held-out texts."""

import random
import zlib
from unittest import mock

import numpy as np
import pytest

from siftwork.llm import queries
from siftwork.llm.language import (
    identify_languages,
    fit_rejection_threshold,
    train_language_model,
)
from siftwork.llm.tables import DOCUMENTS
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    capture_python_plan_nodes,
    add_conflicting_columns,
)

EXAMPLE_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [10, 2, 1], k=600)
    rows = [
        (generate_text(rng, rng.randint(2, 60), language), language)
        for language in languages
    ]
    return spark.createDataFrame(
        [*rows, rows[0], (None, "kal"), ("123", "digits"), ("unlabelled", None)],
        EXAMPLE_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples)


def test_identifies_short_texts_in_rare_languages(model):
    rng = random.Random(2)
    assert model.languages == tuple(sorted(SYLLABLES))
    assert all(
        model.predict(generate_text(rng, 4, language).upper())[0] == language
        for language in [*SYLLABLES] * 50
    )


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    assert (
        model.predict(
            f"{generate_text(rng, 20_000)} {generate_text(rng, 100_000, 'vør')}"
        )[0]
        == "vør"
    )


def test_rejects_unknown_script(spark, model):
    texts = [
        "αυτή είναι μια άγνωστη γλώσσα για το μοντέλο",
        generate_text(random.Random(4), 9),
    ]
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    assert_same_rows(predictions.select("doc_id", "rejected"), [(0, True), (1, False)])


def test_training_is_independent_of_partitioning(examples, model):
    assert train_language_model(examples.repartition(7)).weights == pytest.approx(
        model.weights
    )


def test_training_collects_only_averaged_model(examples, model):
    collected_sizes = []
    original_collect = type(examples).collect

    def collect_spy(df):
        rows = original_collect(df)
        collected_sizes.append(
            sum(
                len(value)
                for row in rows
                for value in row
                if isinstance(value, (bytes, bytearray))
            )
        )
        return rows

    with mock.patch.object(type(examples), "collect", collect_spy):
        retrained_model = train_language_model(examples)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)
    assert max(collected_sizes) == model.embeddings.nbytes + model.weights.nbytes


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(5)
    true_languages = rng.choices(["kal", "vør"], k=3000)
    rows = [
        (
            generate_text(rng, 60, language),
            language if rng.random() < 0.6 else rng.choice(["kal", "vør"]),
        )
        for language in true_languages
    ]
    noisy_model = train_language_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    assert np.mean(
        [
            noisy_model.predict(generate_text(rng, 60, language))[1]
            for language in true_languages[:200]
        ]
    ) == pytest.approx(0.8, abs=0.05)


def test_threshold_rejects_only_unreliable_scores():
    scores = np.repeat([0.605, 0.955], [200, 800])
    is_correct = np.repeat([False, True, False], [100, 880, 20])
    assert fit_rejection_threshold(
        scores, is_correct, error_cost=2, floor=0.5
    ) == pytest.approx(0.61)
    assert fit_rejection_threshold(scores, is_correct, error_cost=0.5, floor=0.5) == 0.5


def test_handles_edge_case_rows(spark, model):
    docs = add_conflicting_columns(
        documents(spark, [(1, None), (2, ""), (3, "1 ² !"), *[(None, "жима")] * 2]),
        "Score",
        "found",
    )
    predictions = identify_languages(docs, model)
    expected = [
        *((doc_id, "und", True) for doc_id in (1, 2, 3)),
        *[(None, "жим", False)] * 2,
    ]
    assert_same_rows(predictions.select("doc_id", "lang_pred", "rejected"), expected)
    assert predictions.columns == [
        *docs.drop("Score").columns,
        "lang_pred",
        "score",
        "rejected",
    ]
    assert identify_languages(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("ka", "kal")], ("kal", 1.0))]
)
def test_trains_on_empty_or_single_row_input(spark, rows, expected):
    assert (
        train_language_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA)).predict("lo")
        == expected
    )


def test_filtering_on_rejected_evaluates_udf_once(spark, small_folder, model):
    accepted = identify_languages(DOCUMENTS.load(spark, small_folder), model).filter(
        "not rejected"
    )
    assert capture_python_plan_nodes(spark, accepted.collect) == ["ArrowEvalPython"]


def test_language_id_query_is_accurate_on_held_out_split(spark, sample_folder):
    predictions = {
        row.doc_id: row for row in queries.language_id(spark, sample_folder).collect()
    }
    docs = read_table_rows(DOCUMENTS, sample_folder)
    assert all(
        predictions[doc["doc_id"]].held_out
        == (zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1)
        for doc in docs
    )
    labelled = [
        (predictions[doc["doc_id"]], doc["lang"])
        for doc in docs
        if doc["text"] and doc["lang"]
    ]
    assert (
        np.mean(
            [row.lang_pred == language for row, language in labelled if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row, _ in labelled]) < 0.01 and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
