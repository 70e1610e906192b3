"""Queries that train models on curated data."""

from pyspark.sql import DataFrame, SparkSession

from siftwork.plans import models
from siftwork.runtime import new_scratch_path
from siftwork.sources import tables


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a language and confidence for every description and biography, training on the reviewed ones."""
    paths = tables.REPO_RESULTS.location(folder), tables.USER_RESULTS.location(folder)
    return models.learn_languages(spark, *paths, new_scratch_path(spark, "languages"))


def language_detector_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detector's out-of-fold predictions on reviewed texts, using five-fold cross-validation."""
    paths = tables.REPO_RESULTS.location(folder), tables.USER_RESULTS.location(folder)
    return models.validate_detector(spark, *paths, new_scratch_path(spark, "languages"))


def keep_decision_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each repository's rejection probability, so that likely rejections can be reviewed first."""
    paths = tables.REPO_RESULTS.location(folder), tables.ENTITY_DECISIONS.location(
        folder
    )
    return models.learn_rejections(spark, *paths, new_scratch_path(spark, "rejections"))


def serial_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each record's probability of being in the ``tw`` corpus, using only the kept features."""
    input_tables = (
        tables.SERIAL_RECORDS,
        tables.COLUMN_MAPPING,
        tables.FEATURE_DECISIONS,
    )
    paths = [table.location(folder) for table in input_tables]
    return models.learn_corpora(spark, *paths, new_scratch_path(spark, "corpora"))
