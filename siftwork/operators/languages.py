"""Detect the language of search hits and finalize it by rule where no manual review is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.text import has_letter, words
from siftwork.operators import classifier
from siftwork.operators.columns import conditional_update
from siftwork.operators.hits import CONFIDENCE_COLUMN
from siftwork.operators.skew import lookup_join
from siftwork.runtime import materialize, task_count

# Detected language codes that are finalized without review.
TRUSTED_LANGUAGES = ("en", "ny", "ha", "ig", "lb", "mg", "sm", "sn", "st", "tl", "yo")

# A search term recorded under both of these languages is ambiguous, so the detected language is used.
AMBIGUOUS_TERM_LANGUAGE = "xh, zu"

# Letter, word and suffix features are highly correlated, which would otherwise make the detector overconfident.
TEMPERATURE = 4.0
SMOOTHING = 1.0


def extract_language_tokens(text: Column) -> Column:
    """Tokenize text into distinct words, suffixes (for unseen words) and letters (for scripts without spaces)."""
    lowercased = F.lower(text)
    suffixes = F.regexp_extract_all(
        F.concat(F.array_join(words(text), " "), F.lit(" ")), F.lit(r"[^ ]{3} "), 0
    )
    return F.array_distinct(
        F.concat(
            words(text), suffixes, F.regexp_extract_all(lowercased, F.lit(r"\p{L}"), 0)
        )
    )


def build_training_texts(hits: DataFrame) -> DataFrame:
    """Return ``(entity_text, label)`` with each text's most frequent final language, breaking ties by sort order."""
    label = F.mode("finalized_language", deterministic=True).alias("label")
    return hits.dropna(subset=["entity_text"]).groupBy("entity_text").agg(label)


def train_detector(texts: DataFrame) -> DataFrame:
    """Train a language detector on ``build_training_texts`` output and return the model as a DataFrame."""
    return classifier.train(
        _extract_token_occurrences(_repartition_texts(texts)), SMOOTHING
    )


def detect_languages(texts: DataFrame, detector: DataFrame) -> DataFrame:
    """Add ``detected_language`` and ``confidence`` to distinct texts. Both are null for texts with no letters."""
    return (
        _with_text_id(texts)
        .join(_predict(_repartition_texts(texts), detector), "_text_id", "left")
        .drop("_text_id")
    )


def cross_validate_detector(texts: DataFrame) -> DataFrame:
    """Assign each labelled text a ``fold`` and add its out-of-fold prediction."""
    labelled = texts.filter(F.isnotnull("label") & has_letter(F.col("entity_text")))
    with_folds = materialize(
        labelled.withColumn("fold", classifier.assign_fold("entity_text"))
    )
    return detect_languages(
        with_folds,
        classifier.train_folds(
            _extract_token_occurrences(_repartition_texts(with_folds)), SMOOTHING
        ),
    )


def detect_missing_languages(hits: DataFrame, detector: DataFrame) -> DataFrame:
    """Detect the language of unlabelled rows that have text, once per distinct text, and flag ``newly_detected``."""
    needs_detection = (
        F.isnull("detected_language")
        & F.isnull("finalized_language")
        & has_letter(F.col("entity_text"))
    )
    flagged = hits.withColumn("newly_detected", needs_detection)
    pending = flagged.filter("newly_detected").drop(
        "detected_language", CONFIDENCE_COLUMN
    )
    distinct_texts = _repartition_texts(pending.select("entity_text")).dropDuplicates(
        ["_text_id"]
    )
    predictions = _predict(distinct_texts, detector).withColumnRenamed(
        "confidence", CONFIDENCE_COLUMN
    )
    detected = lookup_join(
        _with_text_id(pending), predictions, ["_text_id"], ["ord"]
    ).drop("_text_id")
    return flagged.filter("not newly_detected").unionByName(materialize(detected))


def finalize_language(
    hits: DataFrame, trusted_languages: Sequence[str] = TRUSTED_LANGUAGES
) -> DataFrame:
    """Apply the following rules, in order, to hits with cleaned labels.

    1. Fill a null final language with the detected language if it is trusted or matches the search term's language.
    2. Set Chinese hits to their detected variant if any Chinese hit of the same ``kind`` still has no final language.
    3. Set French hits to ``fr`` if any French hit of the same ``kind`` still has no final language.
    4. Fill a null final language with the detected language if the search term's language is ambiguous.
    """
    term_lang = F.col("natural_language")
    detected_lang = F.col("detected_language")
    final_lang = F.col("finalized_language")
    is_accepted = final_lang.isNull() & (
        detected_lang.isin(*trusted_languages) | (detected_lang == term_lang)
    )
    hits = conditional_update(hits, is_accepted, {"finalized_language": detected_lang})
    is_chinese = detected_lang.contains("zh") & (term_lang == "zh")
    is_french = detected_lang.contains("fr") & term_lang.contains("fr")
    # No row is both Chinese and French, so one pass computes both flags. The result has one row per entity kind.
    unresolved_by_kind = hits.filter(
        final_lang.isNull() & (is_chinese | is_french)
    ).groupBy("kind")
    rule_flags = unresolved_by_kind.agg(
        F.bool_or(is_chinese).alias("_chinese_open"),
        F.bool_or(is_french).alias("_french_open"),
    )
    resolved_lang = (
        F.when(is_chinese & F.col("_chinese_open"), detected_lang)
        .when(is_french & F.col("_french_open"), "fr")
        .when(
            final_lang.isNull() & (term_lang == AMBIGUOUS_TERM_LANGUAGE), detected_lang
        )
        .otherwise(final_lang)
    )
    flagged = hits.join(F.broadcast(rule_flags), "kind", "left")
    return flagged.withColumn("finalized_language", resolved_lang).drop(
        "_chinese_open", "_french_open"
    )


def reject_empty_repositories(hits: DataFrame) -> DataFrame:
    """Set ``keep_resource`` to false for repositories with no content, no description and no language."""
    if "size" not in hits.columns:
        return hits
    is_blank = F.isnull(
        F.coalesce("detected_language", "finalized_language", "entity_text")
    )
    return conditional_update(
        hits, is_blank & (F.col("size") < 1), {"keep_resource": F.lit(False)}
    )


def label_incrementally(hits: DataFrame, detector: DataFrame) -> DataFrame:
    """Detect missing languages, then apply all rules. Materialize ``hits`` first, as it is read several times."""
    return reject_empty_repositories(
        finalize_language(detect_missing_languages(hits, detector))
    )


def _with_text_id(texts: DataFrame) -> DataFrame:
    """Add a hash key for each text to avoid copying and comparing the full text once per token."""
    return texts.withColumn("_text_id", F.sha1("entity_text"))


def _repartition_texts(texts: DataFrame) -> DataFrame:
    valid_texts = _with_text_id(texts.filter(has_letter(F.col("entity_text"))))
    return valid_texts.repartition(task_count(texts.sparkSession), "_text_id")


def _extract_token_occurrences(partitioned_texts: DataFrame) -> DataFrame:
    keep_cols = [name for name in partitioned_texts.columns if name != "entity_text"]
    return classifier.explode_tokens(
        partitioned_texts, keep_cols, extract_language_tokens(F.col("entity_text"))
    )


def _predict(partitioned_texts: DataFrame, detector: DataFrame) -> DataFrame:
    predictions = classifier.predict(
        _extract_token_occurrences(partitioned_texts), "_text_id", detector, TEMPERATURE
    )
    return predictions.select(
        "_text_id", F.col("prediction").alias("detected_language"), "confidence"
    )
