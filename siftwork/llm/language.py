"""Language identification by averaged subword embeddings and a linear softmax (after Joulin and others, EACL 2017).

Tasks train on their shares of a bounded sample by stochastic gradient descent, and their models are averaged after each
epoch. A part of the sample that no task trained on then sets the softmax's temperature and the score below which a
prediction is rejected. The model's size depends on its parameters alone, so it can be broadcast.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from siftwork.functions.text import column, has_letter
from siftwork.llm.arrays import run_bounds
from siftwork.runtime import materialize

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
TRAINING_TASKS = 8
MIN_STEPS_PER_EPOCH = 1000
# One distinct text in this many is set aside for calibration.
CALIBRATION_FOLDS = 5
# The tasks' models are averaged in slices of this many parameters, so that no process holds them all.
PARAMETERS_PER_SLICE = 1 << 14

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """``softmax(mean(embeddings[subwords]) @ weights)`` over ``languages``, accepted from ``threshold`` on."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    threshold: float

    def logits(self, text: str | None) -> np.ndarray | None:
        """The evidence for each language in a whole text, or None if it has no letter."""
        buckets, shares = extract_subword_features(text, len(self.embeddings))
        return (
            shares @ self.embeddings.take(buckets, axis=0) @ self.weights
            if len(buckets)
            else None
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability. A tie goes to the first language in sorted order."""
        logits = self.logits(text) if self.languages else None
        if logits is None:
            return UNDETERMINED, 0.0
        return self.languages[logits.argmax()], float(
            _softmax(logits.astype(float)).max()
        )


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_size: int = 20_000,
    buckets: int = 1 << 16,
    dimensions: int = 16,
    epochs: int = 3,
    learning_rate: float = 0.2,
    error_cost: float = 1.0,
    min_score: float = 0.5,
) -> LanguageModel:
    """Learn from about ``sample_size`` whole texts at most, an equal number per language, chosen by their hash.

    Accepting a wrong language costs ``error_cost`` times as much as rejecting a right one, and the threshold is the
    cheapest on the calibration texts, from ``min_score`` up. Rows without a label or a letter teach nothing, and
    repeated rows count once. Without any usable row the model knows no language.
    """
    usable = labelled.select(
        column(text).alias("text"), column(label).alias("label")
    ).where("label is not null")
    counts = dict(usable.groupBy("label").count().collect())
    rate = F.lit(0.0)
    if counts:
        shares = [sample_size / len(counts) / count for count in counts.values()]
        rate = F.map_from_arrays(F.lit(list(counts)), F.lit(shares))[F.col("label")]
    drawn = usable.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    sample = materialize(
        drawn.where(
            (F.col("draw") / 2.0**63 < rate) & has_letter(F.col("text"))
        ).distinct()
    )

    # A language that has no text outside the calibration fold is learned from that fold.
    in_fold = F.col("draw") % CALIBRATION_FOLDS == 0
    outside = dict(sample.groupBy("label").agg(F.count_if(~in_fold)).collect())
    set_aside = in_fold & F.col("label").isin(
        [language for language, count in outside.items() if count]
    )
    weights = (
        np.random.default_rng(0)
        .normal(0, dimensions**-0.5, (dimensions, len(outside)))
        .astype(np.float32)
    )
    model = LanguageModel(
        tuple(sorted(outside)),
        np.zeros((buckets, dimensions), np.float32),
        weights,
        min_score,
    )
    if not outside:
        return model
    tasks = min(TRAINING_TASKS, 1 + sum(outside.values()) // (50 * len(outside)))
    training = sample.where(~set_aside).withColumn(
        "task", F.pmod(F.xxhash64("draw"), F.lit(tasks)).cast("int")
    )
    for epoch in range(epochs):
        model = _train_epoch(
            training, model, learning_rate * (1 - epoch / epochs), epoch
        )
    return _calibrate(sample.where(set_aside), model, error_cost)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and whether that is low enough to be ``rejected``.

    Only the text, all of it, decides. A text that is null or has no letter, and any text under a model without
    languages, is ``und`` with score 0 and rejected. Repeated rows get equal answers, and columns with the three new
    names are replaced. Nothing is shuffled. A tie goes to the first language in sorted order. An empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_language(texts: pa.Array) -> pa.Array:
        own = LanguageModel(**shared.value)
        return pa.array([own.predict(text.as_py()) for text in texts], _PREDICTION_TYPE)

    # As a deterministic function it would be copied into a later filter, and run twice.
    found = predict_language.asNondeterministic()(column(text)).alias("found")
    added = {
        "lang_pred": F.col("found.lang_pred"),
        "score": F.col("found.score"),
        "rejected": (F.col("found.score") == 0)
        | (F.col("found.score") < model.threshold),
    }
    kept = F.struct(
        *(column(name) for name in docs.columns if name.lower() not in added)
    ).alias("row")
    return docs.select(kept, found).select(
        "row.*", *(value.alias(name) for name, value in added.items())
    )


def extract_subword_features(
    text: str | None, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets of a text's lower-case letter n-grams, word ends included, and their shares in its mean.

    Shares follow the square root of the counts, or a few common letters would drown the subwords that tell most.
    """
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(points.view("<U1"))
    symbols = np.where(is_letter, points, np.uint32(ord(" ")))
    hashes = symbols * _HASH_MULTIPLIER
    found = [hashes[is_letter]]
    inside = is_letter[:-1] | is_letter[1:]
    for extra in range(1, MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] ^ symbols[extra:]) * _HASH_MULTIPLIER
        found.append(hashes[inside])
        inside = inside[:-1] & is_letter[extra:-1]
    ordered = np.sort(np.concatenate(found) // np.uint32(-(-(2**32) // buckets)))
    bounds = run_bounds(ordered)
    weights = np.sqrt(np.diff(bounds), dtype=np.float32)
    return ordered[bounds[:-1]], weights / weights.sum()


def _train_epoch(
    training: DataFrame, model: LanguageModel, rate: float, epoch: int
) -> LanguageModel:
    shared = training.sparkSession.sparkContext.broadcast(
        (model.languages, model.embeddings, model.weights)
    )

    def descend(share: pa.Table) -> pa.Table:
        languages = shared.value[0]
        embeddings = shared.value[1].copy()
        weights = shared.value[2].copy()
        share = share.sort_by([("draw", "ascending"), ("label", "ascending")])
        examples = [
            extract_subword_features(text.as_py(), len(embeddings))
            for text in share["text"]
        ]
        labels = [languages.index(label) for label in share["label"].to_pylist()]
        for at in np.random.default_rng(epoch).permutation(
            max(len(share), MIN_STEPS_PER_EPOCH)
        ) % len(share):
            buckets, shares = examples[at]
            rows = embeddings.take(buckets, axis=0)
            hidden = shares @ rows
            error = _softmax(hidden @ weights)
            error[labels[at]] -= 1
            # The step is normalised, so that a text's mean embedding moves equally far whatever its length.
            embeddings[buckets] = rows - np.outer(
                rate * shares / (shares @ shares), weights @ error
            )
            weights -= np.outer(rate * hidden / max(hidden @ hidden, 1), error)
        parameters = np.concatenate([embeddings, weights], axis=None)
        starts = range(0, len(parameters), PARAMETERS_PER_SLICE)
        slices = [
            parameters[start : start + PARAMETERS_PER_SLICE].tobytes()
            for start in starts
        ]
        numbers = np.arange(len(slices), dtype=np.int32)
        return pa.table(
            {
                "task": pa.repeat(share["task"][0], len(slices)),
                "slice": numbers,
                "values": slices,
            }
        )

    def average(copies: pa.Table) -> pa.Table:
        values = [
            np.frombuffer(own, np.float32)
            for own in copies.sort_by("task")["values"].to_pylist()
        ]
        mean = np.mean(values, axis=0, dtype=float).astype(np.float32)
        return pa.table({"slice": copies["slice"][:1], "values": [mean.tobytes()]})

    trained = _group_round_robin(training, "task").applyInArrow(
        descend, "task int, slice int, values binary"
    )
    averaged = (
        _group_round_robin(trained, "slice")
        .applyInArrow(average, "slice int, values binary")
        .collect()
    )
    shared.unpersist()
    parameters = np.concatenate(
        [np.frombuffer(values, np.float32) for _, values in sorted(averaged)]
    )
    embeddings = parameters[: model.embeddings.size].reshape(model.embeddings.shape)
    return replace(
        model,
        embeddings=embeddings,
        weights=parameters[embeddings.size :].reshape(model.weights.shape),
    )


def _group_round_robin(rows: DataFrame, number: str) -> GroupedData:
    """Numbered groups, dealt to the training tasks in turn. A hash would give some tasks several and most none."""
    return rows.repartitionById(TRAINING_TASKS, number).groupBy(number)


def _calibrate(
    unseen: DataFrame, model: LanguageModel, error_cost: float
) -> LanguageModel:
    shared = unseen.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("array<float>")
    def language_logits(texts: pa.Array) -> pa.Array:
        own = LanguageModel(**shared.value)
        return pa.array(
            [own.logits(text.as_py()) for text in texts], pa.list_(pa.float32())
        )

    rows = unseen.select(language_logits("text"), "label").collect()
    shared.unpersist()
    if not rows:
        return model
    logits = np.array([row[0] for row in rows])
    labels = np.array([model.languages.index(row[1]) for row in rows])
    # One imagined text per language keeps the temperature finite when every prediction is right, as in Platt scaling.
    targets = (np.eye(len(model.languages))[labels] * len(rows) + 1) / (
        len(rows) + len(model.languages)
    )
    scale = min(
        np.geomspace(0.1, 10, 81),
        key=lambda by: -np.sum(targets * np.log(_softmax(by * logits) + 1e-300)),
    )
    scores = _softmax(scale * logits).max(axis=1)
    threshold = fit_rejection_threshold(
        scores, logits.argmax(axis=1) == labels, error_cost, model.threshold
    )
    return replace(
        model, weights=np.float32(scale) * model.weights, threshold=threshold
    )


def fit_rejection_threshold(
    scores: np.ndarray, right: np.ndarray, error_cost: float, floor: float
) -> float:
    """The lowest threshold from ``floor`` up that minimises the cost of wrong acceptances and needless rejections."""

    def cost(threshold: float) -> float:
        return error_cost * np.sum(~right & (scores >= threshold)) + np.sum(
            right & (scores < threshold)
        )

    return float(min(np.linspace(floor, 1, 50, endpoint=False), key=cost))


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)
