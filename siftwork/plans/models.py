"""Train models on curated data: language detection, rejection prediction and corpus classification.

Each training job saves its model as a Parquet table, so later runs can score without retraining.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.text import column, words
from siftwork.operators import classifier, languages, profiling, review, triage
from siftwork.operators.columns import union_by_name
from siftwork.operators.hits import clean_labels, ensure_labels
from siftwork.runtime import repartition_evenly, materialize, repartition_if_small
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.search_results import ACCOUNT, REPOSITORY
from siftwork.sources.tables import (
    COLUMN_MAPPING,
    ENTITY_DECISIONS,
    FEATURE_DECISIONS,
    REPO_RESULTS,
    SERIAL_RECORDS,
    write_table,
)


def learn_languages(
    spark: SparkSession, repos: str, users: str, output: str
) -> DataFrame:
    """Train and save a ``detector`` on the reviewed texts, and write a prediction per distinct text to ``texts``."""
    validate_no_path_overlap(spark, output, [repos, users])
    texts = materialize(_load_training_texts(spark, repos, users))
    detector = write_table(languages.train_detector(texts), f"{output}/detector")
    return write_table(languages.detect_languages(texts, detector), f"{output}/texts")


def validate_detector(
    spark: SparkSession, repos: str, users: str, output: str
) -> DataFrame:
    """Write out-of-fold predictions to ``texts`` and per-language precision and recall to ``report``."""
    validate_no_path_overlap(spark, output, [repos, users])
    predictions = languages.cross_validate_detector(
        _load_training_texts(spark, repos, users)
    )
    held_out = write_table(
        predictions.withColumnRenamed("detected_language", "predicted_language"),
        f"{output}/texts",
    )
    write_table(
        classifier.precision_and_recall(held_out, "label", "predicted_language"),
        f"{output}/report",
    )
    return held_out


def learn_rejections(
    spark: SparkSession, repos: str, decisions: str, output: str
) -> DataFrame:
    """Train a repository rejection classifier and write its ``model``, out-of-fold ``scores`` and ``report``."""
    validate_no_path_overlap(spark, output, [repos, decisions])
    results = REPO_RESULTS.read(spark, repos)
    review_decisions = review.answers(
        ENTITY_DECISIONS.read(spark, decisions), review.REVIEW_STAGE
    )
    labels = review_decisions.filter(F.col("kind") == REPOSITORY.name).selectExpr(
        "entity as full_name", "rejected as label"
    )
    documents = _distinct_repositories(results).join(labels, "full_name", "left")
    documents = materialize(
        documents.withColumn("fold", classifier.assign_fold("full_name"))
    )
    doc_tokens = materialize(
        classifier.join_tokens(documents, _tokenize_repositories(results), "full_name")
    )
    return _cross_fit(
        documents, doc_tokens, ["full_name", "rejected", "reject_probability"], output
    )


def score_repositories(
    spark: SparkSession, repos: str, model: str, output: str
) -> DataFrame:
    """Predict each crawled repository's rejection probability with a saved model and write it to ``scores``."""
    validate_no_path_overlap(spark, output, [repos, model])
    results = REPO_RESULTS.read(spark, repos)
    documents = materialize(_distinct_repositories(results))
    doc_tokens = classifier.join_tokens(
        documents, _tokenize_repositories(results), "full_name"
    )
    scores = classifier.predict_probability(
        documents, doc_tokens, "full_name", spark.read.parquet(model)
    )
    return write_table(
        scores.toDF("full_name", "reject_probability"), f"{output}/scores"
    )


def learn_corpora(
    spark: SparkSession, records: str, mapping: str, decisions: str, output: str
) -> DataFrame:
    """Train a corpus classifier on the kept features and write its ``model``, out-of-fold ``scores`` and ``report``."""
    validate_no_path_overlap(spark, output, [records, mapping, decisions])
    catalogue = repartition_if_small(SERIAL_RECORDS.read(spark, records))
    kept_names = triage.get_kept_names(FEATURE_DECISIONS.read(spark, decisions))
    features = triage.get_mapped_features(
        triage.with_corpus_column(kept_names, COLUMN_MAPPING.read(spark, mapping)),
        catalogue,
    )
    corpus = F.col("classification")
    label = F.when(
        corpus.isin(*profiling.CORPORA.values()), corpus == profiling.CORPORA["tw"]
    )
    documents = materialize(
        _tokenize_records(catalogue, features).select(
            "record_id", label.alias("label"), "tokens"
        )
    )
    with_folds = documents.withColumn("fold", classifier.assign_fold("tokens"))
    doc_tokens = classifier.explode_tokens(
        with_folds, ["record_id", "label", "fold"], F.col("tokens")
    )
    return _cross_fit(
        documents, doc_tokens, ["record_id", "is_tw", "tw_probability"], output
    )


def score_records(
    spark: SparkSession, records: str, model: str, output: str
) -> DataFrame:
    """Predict each record's probability of being in the ``tw`` corpus with a saved model and write it to ``scores``."""
    validate_no_path_overlap(spark, output, [records, model])
    catalogue = repartition_if_small(SERIAL_RECORDS.read(spark, records))
    # Tokenizing all features is safe: the model gives no weight to those that were not kept.
    documents = materialize(
        _tokenize_records(catalogue, profiling.get_feature_names(catalogue))
    )
    doc_tokens = classifier.explode_tokens(documents, ["record_id"], F.col("tokens"))
    ids = documents.select("record_id")
    scores = classifier.predict_probability(
        ids, doc_tokens, "record_id", spark.read.parquet(model)
    )
    return write_table(scores.toDF("record_id", "tw_probability"), f"{output}/scores")


def _load_training_texts(
    spark: SparkSession, repos_path: str, users_path: str
) -> DataFrame:
    hits = union_by_name(
        REPOSITORY.read_hits(spark, repos_path), ACCOUNT.read_hits(spark, users_path)
    )
    return languages.build_training_texts(clean_labels(ensure_labels(hits)))


def _distinct_repositories(results: DataFrame) -> DataFrame:
    return results.select("full_name").dropna().distinct()


def _tokenize_repositories(results: DataFrame) -> DataFrame:
    """Return ``(full_name, token)`` for description words, size buckets and searches. The keep flag is never used."""
    search_cols = ["search_term_source", "natural_language"]
    size_bucket = F.floor(F.log2(F.abs(F.col("size").cast("double")) + 1)).alias("size")
    valid_results = results.dropna(subset=["full_name"])
    metadata = valid_results.select("full_name", size_bucket, *search_cols)
    texts = repartition_evenly(
        valid_results.select("full_name", "description").distinct(),
        "full_name",
        "description",
    )
    text_tokens = F.coalesce(
        words(F.col("description")), F.array(F.lit("no description"))
    )
    token_dfs = [
        df.select("full_name", F.explode(tokens).alias("token"))
        for df, tokens in (
            (texts, text_tokens),
            (metadata, F.array(*map(_feature_token, ["size", *search_cols]))),
        )
    ]
    return union_by_name(*token_dfs).distinct()


def _tokenize_records(records: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``(record_id, classification, tokens)``, with one token per non-null decoded value of ``features``."""
    tokens = F.array_compact(
        F.array(
            *(
                F.when(column(name).isNotNull(), _feature_token(name))
                for name in features
            )
        )
    )
    decoded = profiling.decode_columns(records, {name: name for name in features})
    return decoded.select(
        *profiling.RECORD_COLUMNS, tokens.cast("array<string>").alias("tokens")
    )


def _feature_token(name: str) -> Column:
    return F.concat_ws("=", F.lit(f"#{name}"), column(name))


def _cross_fit(
    documents: DataFrame, doc_tokens: DataFrame, output_cols: Sequence[str], output: str
) -> DataFrame:
    """Score labelled documents out of fold, and unlabelled documents with the full model.

    ``output_cols`` names the key, label and probability columns of the saved scores.
    """
    key_col = output_cols[0]
    models = classifier.train_folds(doc_tokens)
    write_table(classifier.select_full_model(models), f"{output}/model")
    scores = classifier.predict_probability(
        documents.select(key_col, "label"), doc_tokens, key_col, models
    )
    saved_scores = write_table(scores.toDF(*output_cols), f"{output}/scores")
    write_table(
        classifier.area_under_roc(saved_scores.toDF(*scores.columns)),
        f"{output}/report",
    )
    return saved_scores
