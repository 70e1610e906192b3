"""Tests for the domain classifier and sampling rate fitting."""

import random
from collections import Counter

import numpy as np
import pytest

from siftwork.llm import queries
from siftwork.llm.mixing import (
    domain_posteriors,
    sample_mixture,
    fit_rates,
    mix_domains,
    train_domain_model,
)
from siftwork.llm.tables import DOCUMENTS, LABELS
from tests.llm.corpus import (
    documents,
    generate_text,
    capture_python_plan_nodes,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, domain string"


def create_soft_labelled_documents(
    spark, posteriors: np.ndarray, token_counts: np.ndarray
):
    rows = [
        (i, int(num_tokens), dict(zip("abc", posterior.tolist())))
        for i, (num_tokens, posterior) in enumerate(zip(token_counts, posteriors))
    ]
    return spark.createDataFrame(
        rows, "doc_id long, n_tokens long, posterior map<string, double>"
    )


def test_rates_meet_targets_with_soft_labels(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 4000)
    token_counts = rng.integers(10, 500, 4000)
    targets = np.array([0.25, 0.45, 0.3]) * 600_000
    mixture = fit_rates(
        create_soft_labelled_documents(spark, posteriors, token_counts),
        "abc",
        {"a": 5, "b": 9, "c": 6},
        600_000,
    )
    rates, copies = np.array(
        mixture.rates.orderBy("doc_id").select("rate", "copies").collect()
    ).T
    assert (token_counts * rates) @ posteriors == pytest.approx(targets, rel=0.005)
    assert list(mixture.expected.values()) == pytest.approx(
        (token_counts * rates) @ posteriors
    )
    assert (token_counts * copies) @ posteriors == pytest.approx(targets, rel=0.05)
    assert (
        rates.min() == 0 and 1 < rates.max() <= 4 and np.all(np.abs(copies - rates) < 1)
    )


def test_infeasible_targets_return_closest_rates_and_log_warning(spark, caplog):
    posteriors = create_soft_labelled_documents(
        spark, np.eye(3), np.array([1000, 10, 500])
    )
    mixture = fit_rates(
        posteriors, "abc", {"a": 0.5, "b": 0.5, "unknown": 1}, 400, max_rate=3
    )
    assert [
        row.rate for row in mixture.rates.orderBy("doc_id").collect()
    ] == pytest.approx([0.2, 3, 0])
    assert "out of reach" in caplog.text


def test_keep_whole_domain_is_not_downsampled_to_match_scarce_domain(spark):
    posteriors = create_soft_labelled_documents(
        spark, np.eye(3), np.array([800, 10, 500])
    )
    weights = {"a": 8, "b": 1, "c": 1}
    rates = (
        fit_rates(posteriors, "abc", weights, max_rate=1, keep_whole="a")
        .rates.orderBy("doc_id")
        .collect()
    )
    assert [row.rate for row in rates] == pytest.approx([1, 1, 0.2], abs=1e-3)
    with pytest.raises(ValueError, match="kept whole"):
        fit_rates(posteriors, "abc", weights, total_tokens=100, keep_whole="a")


def test_classifier_beats_baseline_on_held_out_labels(spark, sample_folder):
    docs = DOCUMENTS.load(spark, sample_folder)
    labels = queries.domain_labels(LABELS.load(spark, sample_folder))
    model = train_domain_model(docs, labels.filter("doc_id % 3 > 0"))
    held_out = (
        domain_posteriors(docs, model)
        .join(labels.dropna().filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    accuracy = np.mean(
        [max(row.posterior, key=row.posterior.get) == row.domain for row in held_out]
    )
    assert accuracy > np.mean([row.domain == "clean" for row in held_out]) + 0.1


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    languages = ["kal"] * 160 + ["vør"] * 40
    rows = [
        (i, generate_text(rng, 30, language)) for i, language in enumerate(languages)
    ]
    rows += [
        (900, None),
        (901, ""),
        (None, generate_text(rng, 30)),
        rows[-1],
        (902, "ka " * 50_000),
    ]
    labels = spark.createDataFrame(
        [*enumerate(languages), (0, "kal"), (1, None), (None, "x"), (5000, "y")],
        LABEL_SCHEMA,
    )
    docs = add_conflicting_columns(
        documents(spark, rows), "rate", "copies", "domain", "tokens"
    )
    mixture = mix_domains(docs, labels, {"kal": 1, "vør": 1}, total_tokens=4 * 41 * 30)
    rates = {row.doc_id: row for row in mixture.rates.collect()}
    assert [rates[doc_id].n_tokens for doc_id in (900, 901, None, 199, 902)] == [
        0,
        0,
        30,
        60,
        50_000,
    ]
    assert rates[900].rate == rates[901].rate == 1
    sampled = sample_mixture(docs, mixture)
    assert sampled.columns == docs.columns
    assert Counter(row.doc_id for row in sampled.collect()) == Counter(
        doc_id for doc_id, _ in rows for _ in range(rates[doc_id].copies)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text")]], ids=["no documents", "no labels"]
)
def test_mixing_is_noop_without_training_data(spark, rows):
    docs = documents(spark, rows)
    assert (
        sample_mixture(
            docs, mix_domains(docs, spark.createDataFrame([], LABEL_SCHEMA), {"a": 1})
        ).collect()
        == rows
    )


def test_domain_mix_query_meets_target_weights_without_python_udfs(
    spark, sample_folder
):
    rows = []
    assert not capture_python_plan_nodes(
        spark, lambda: rows.extend(queries.domain_mix(spark, sample_folder).collect())
    )
    domain_tokens = [
        sum(row.n_tokens * row.rate * row[f"p_{domain}"] for row in rows)
        for domain in queries.DOMAIN_WEIGHTS
    ]
    assert np.divide(domain_tokens, sum(domain_tokens)) == pytest.approx(
        list(queries.DOMAIN_WEIGHTS.values()), abs=0.002
    )
    assert len(rows) == DOCUMENTS.load(spark, sample_folder).count()
