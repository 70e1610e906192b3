"""A naive Bayes classifier implemented with joins and aggregations.

The input is token *occurrences*: one row per document and token, with the document's ``label`` (null if unknown).
Training counts tokens per label, and the model is a ``(token, label, weight)`` table. Each label is smoothed towards
the pooled token frequencies, so an unseen pair has a weight of exactly 0 and the model stays sparse. Because counts
are additive, the models for all cross-validation folds are trained in a single pass over the documents.
"""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwork.operators.columns import union_by_name
from siftwork.operators.ordering import with_position
from siftwork.operators.skew import find_hot_keys, lookup_join
from siftwork.runtime import is_small, materialize

FOLDS = 5
ALL_FOLDS = -1

# Pseudocount added to each token's observed count, spread over the labels in proportion to their token totals.
SMOOTHING = 5.0

# Up to this many labels are pivoted into columns, giving one row per occurrence instead of one per occurrence and label.
MAX_LABEL_COLUMNS = 64

# Synthetic token present in every document. Its weights are the label priors.
_PRIOR_TOKEN = 0


def explode_tokens(
    documents: DataFrame, keep_cols: Sequence[str], tokens: Column
) -> DataFrame:
    """Build token occurrences from an array expression holding each document's distinct tokens."""
    with_prior = F.array_append(tokens, F.lit(None).cast("string"))
    return _hash_tokens(
        documents.select(*keep_cols, F.explode(with_prior).alias("token"))
    )


def join_tokens(documents: DataFrame, tokens: DataFrame, key: str) -> DataFrame:
    """Build token occurrences from distinct ``(key, token)`` rows, with any number of tokens per document."""
    return _hash_tokens(
        union_by_name(
            lookup_join(tokens, documents, [key], ["token"], "inner"), documents
        )
    )


def assign_fold(*cols: Column | str) -> Column:
    """Assign each labelled document a deterministic fold by hashing ``cols``, so duplicates cannot leak across folds."""
    return F.when(F.isnull("label"), ALL_FOLDS).otherwise(
        F.pmod(F.xxhash64(*cols), F.lit(FOLDS)).cast("int")
    )


def train(occurrences: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Train a model on the labelled documents."""
    counts = (
        occurrences.dropna(subset=["label"])
        .groupBy(F.lit(ALL_FOLDS).alias("fold"), "token", "label")
        .count()
    )
    return _compute_weights(counts, smoothing).drop("fold")


def train_folds(occurrences: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Train one model per ``fold`` on all other folds, plus one on all labelled documents under ``ALL_FOLDS``."""
    model_folds = F.explode(
        F.array_remove(F.sequence(F.lit(ALL_FOLDS), F.lit(FOLDS - 1)), F.col("fold"))
    )
    counts = (
        occurrences.dropna(subset=["label"])
        .groupBy("fold", "token", "label")
        .count()
        .withColumn("fold", model_folds)
    )
    return materialize(
        _compute_weights(
            counts.groupBy("fold", "token", "label").agg(F.sum("count").alias("count")),
            smoothing,
        )
    )


def select_full_model(models: DataFrame) -> DataFrame:
    """Select the model trained on all folds from the output of ``train_folds``. Equivalent to the result of ``train``."""
    return models.filter(F.col("fold") == ALL_FOLDS).drop("fold")


def predict(
    occurrences: DataFrame, key: str, model: DataFrame, temperature: float = 1.0
) -> DataFrame:
    """Return ``(key, prediction, confidence, probabilities)`` for each document.

    ``model`` must be materialized; an empty model yields no rows. Given the output of ``train_folds``, each document
    is scored by the model for its ``fold``. Naive Bayes is overconfident when tokens are correlated; a ``temperature``
    above 1 compensates for this.
    """
    best = F.col("ranked")[0]
    odds = F.transform(
        "ranked.score", lambda score: F.exp((score - best["score"]) / temperature)
    )
    probabilities = F.transform("odds", lambda x: x / F.col("all"))
    return (
        _score_labels(occurrences, key, model)
        .withColumn("ranked", F.sort_array("scores", asc=False))
        .withColumn("odds", odds)
        .withColumn("all", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .select(
            key,
            best["label"].alias("prediction"),
            (1 / F.col("all")).alias("confidence"),
            F.map_from_arrays("ranked.label", probabilities).alias("probabilities"),
        )
    )


def predict_probability(
    documents: DataFrame, occurrences: DataFrame, key: str, model: DataFrame
) -> DataFrame:
    """Add each document's positive-class ``probability`` from a model with boolean labels, or 0.5 if it is empty."""
    default_probability = F.when(F.isnull("probabilities"), 0.5).otherwise(0.0)
    probability = F.coalesce(
        F.try_element_at("probabilities", F.lit(True)), default_probability
    )
    scored = documents.join(predict(occurrences, key, model), key, "left")
    return scored.select(*documents.columns, probability.alias("probability"))


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Return one ``(positives, negatives, auc)`` row computed from exact ranks. Tied scores get their average rank."""
    ranked = with_position(
        scores.dropna(subset=["label"]), ["probability", F.xxhash64(*scores.columns)]
    )
    ties = ranked.groupBy("probability").agg(
        F.count_if("label").alias("right"),
        F.count_if(~F.col("label")).alias("wrong"),
        F.avg("position").alias("rank"),
    )
    positives = F.zeroifnull(F.sum("right"))
    negatives = F.zeroifnull(F.sum("wrong"))
    u_statistic = F.sum(F.col("right") * F.col("rank")) - positives / 2 * (
        positives - 1
    )
    auc = F.try_divide(u_statistic, positives.cast("double") * negatives)
    return ties.agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
    )


def precision_and_recall(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return ``(label, labelled, predicted, correct, precision, recall)`` for each class in either column."""
    stacked = F.stack(
        F.lit(2), label_col, F.lit(True), prediction_col, F.lit(False)
    ).alias("value", "is_label")
    counts = (
        df.select(
            stacked, (F.col(label_col) == F.col(prediction_col)).alias("is_right")
        )
        .dropna(subset=["value"])
        .groupBy(F.col("value").alias("label"))
        .agg(
            F.count_if("is_label").alias("labelled"),
            F.count_if(~F.col("is_label")).alias("predicted"),
            F.count_if(F.col("is_label") & F.col("is_right")).alias("correct"),
        )
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("correct", "predicted"),
            "recall": F.try_divide("correct", "labelled"),
        }
    )


def _score_labels(occurrences: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """Return ``(key, scores)`` with one ``struct(score, label)`` per label in the document's model."""
    join_keys = ["fold", "token"] if "fold" in model.columns else ["token"]

    def join_weights(weights: DataFrame) -> DataFrame:
        if is_small(model):
            return occurrences.select(key, *join_keys).join(
                F.broadcast(weights), join_keys
            )
        return lookup_join(
            occurrences.select(key, *join_keys), weights, join_keys, [key], "inner"
        )

    def build_score_entry(weight_col: str, label: Column) -> Column:
        # Round so that floating-point summation order cannot break a tie.
        return F.struct(
            F.round(F.sum(weight_col), 6).alias("score"), label.alias("label")
        )

    labels = [
        row.label
        for row in model.select("label").distinct().take(MAX_LABEL_COLUMNS + 1)
    ]
    if not 0 < len(labels) <= MAX_LABEL_COLUMNS:
        entries = (
            join_weights(model)
            .groupBy(key, "label")
            .agg(build_score_entry("weight", F.col("label")).alias("entry"))
        )
        return entries.groupBy(key).agg(F.collect_list("entry").alias("scores"))
    pivot_cols = {f"weight{i}": F.lit(label) for i, label in enumerate(labels)}
    pivoted = model.groupBy(*join_keys).agg(
        *(
            F.max(F.when(F.col("label") == label, F.col("weight"))).alias(name)
            for name, label in pivot_cols.items()
        )
    )
    entries = (
        join_weights(pivoted)
        .groupBy(key)
        .agg(F.array(*starmap(build_score_entry, pivot_cols.items())).alias("entries"))
    )
    return entries.select(
        key,
        F.filter("entries", lambda entry: entry["score"].isNotNull()).alias("scores"),
    )


def _hash_tokens(occurrences: DataFrame) -> DataFrame:
    """Replace tokens with 64-bit hashes so that model rows have a fixed size. Null maps to the prior token."""
    return occurrences.withColumn(
        "token", F.when(F.isnull("token"), _PRIOR_TOKEN).otherwise(F.xxhash64("token"))
    )


def _compute_weights(counts: DataFrame, smoothing: float) -> DataFrame:
    counts = materialize(counts)
    label_keys = ["fold", "label"]
    label_stats = counts.groupBy(*label_keys).agg(
        F.sum("count").alias("mass"), F.count("*").alias("vocabulary")
    )
    shares = label_stats.select(
        *label_keys,
        (F.col("mass") / F.sum("mass").over(Window.partitionBy("fold"))).alias("share"),
    )
    log_lift = F.log1p(F.col("count") / (smoothing * F.col("share")))
    weight = F.when(F.col("token") == _PRIOR_TOKEN, F.log("count")).otherwise(log_lift)
    joined = lookup_join(
        counts,
        shares,
        label_keys,
        ["token"],
        hot=find_hot_keys(label_stats, label_keys, F.col("vocabulary")),
    )
    return joined.select("fold", "token", "label", weight.alias("weight"))
